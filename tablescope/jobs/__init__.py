"""Named jobs over a folder of the service's tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and applies the library's operators with
the parameters a data team runs them with.
"""
