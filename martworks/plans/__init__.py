"""Jobs and marts.  Every public job takes ``(spark, source_dir, ...)`` and returns a lazy DataFrame."""
