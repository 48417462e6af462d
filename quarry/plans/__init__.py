"""Named jobs over the landed tables.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""
