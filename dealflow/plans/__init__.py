"""End-to-end jobs.  Each job is a function ``job(spark, data_dir, **options)``
that reads the input tables stored as ``<name>.parquet`` in ``data_dir`` and
returns its result as a DataFrame.  Jobs that publish a table also write it.

Where a job's result can be stated in plain SQL, the module keeps that SQL as
a constant named for what it computes (DuckDB dialect, input tables as views
under their own names); the tests compare the job with it.
"""
