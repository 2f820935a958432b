"""Runnable jobs: each takes ``(spark, data_dir)``, reads its tables and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, an equivalent DuckDB query is
defined next to it as ``<JOB>_SQL``, and the tests compare the two results.
"""
