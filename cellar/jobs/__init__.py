"""Runnable jobs. Each takes ``(spark, data_dir)`` plus keyword options, reads the input
tables of ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame.

Jobs that write create a fresh folder under the session's shared checkpoint folder
unless an output folder is given.
"""

DEFAULT_RUN_DATE = "2024-03-21"  # run day of the bundled sample tables
DEFAULT_ZONE = "Asia/Shanghai"  # local zone of the retail logs
