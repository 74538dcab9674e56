"""Ready-to-run jobs over a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. A job that writes output also takes
``out_dir``; without it, the job writes to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql.py`` with DuckDB reference queries for its jobs. The jobs do not
use these queries; the tests compare the results of the two.
"""
