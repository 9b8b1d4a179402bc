"""End-to-end jobs.  Each public query is a function ``(spark, data_dir) -> DataFrame``
that reads the landed tables under ``data_dir`` and returns a lazy plan."""
