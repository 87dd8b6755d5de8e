"""martworks: layered warehouse loads and brokerage marts as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   -- readers and writers (Parquet tables, headed CSV, landed JSON
  rate documents, JDBC).
* ``functions`` -- column expressions (name, phone and address cleaning,
  strict timestamp parsing, row fingerprints, money rounding).
* ``operators`` -- relational building blocks (latest rows, keyed upserts,
  dense surrogate ids, type-2 merges, per-group top-k, as-of lookups,
  connected components).
* ``plans``     -- the jobs and marts composed from them; every public job takes
  ``(spark, source_dir, ...)`` and returns a lazy DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest and mart jobs.
"""

__version__ = "0.1.0"
