"""Structured Streaming jobs: running quality, daily rollups and upload intake.

Common pattern: the source is a folder of Parquet files read with
``readStream``; each micro-batch is reduced to partial results inside
``foreachBatch`` and written to ``<table>/batch_id=<id>``. Writing a batch
overwrites exactly its own folder, so a batch replayed after a failure or
restart replaces its earlier attempt instead of being counted twice, and the
checkpoint makes sure every source file is processed in some committed batch.
The table's current state is computed from the partials on reading. They are keyed
by session or by row where deliveries repeat, so a record counts once however late
or often it comes, without a watermark that would drop it.
"""
