"""Operators for preparing text corpora: deduplication, tokenising, scoring,
filtering, formatting, search and packing. Each module holds one operator with a
general interface and, where a table folder is enough to run it, a job
``(spark, tables_dir) -> DataFrame`` that reports its result as short digests."""
