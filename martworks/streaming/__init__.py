"""Structured Streaming versions of the ingest and mart jobs.

Sources are file streams over the landed tables; progress and aggregation
state live in checkpoint folders under ``spark.checkpoint.dir``, so a stopped
query resumes where it left off.  Sinks are exactly-once: the Parquet file sink
commits through its metadata log, and ``foreachBatch`` writers store each
micro-batch under its batch id, so a replayed batch overwrites itself.
"""
