"""Named queries that run the jobs and reports against the tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. The companion
``*_sql`` modules define equivalent DuckDB SQL queries for independent validation.
"""

from datetime import datetime

# Fixed as-of time for the named queries that require one.
RUN_TIME = datetime(2024, 1, 25, 12)
NEXT_PERIOD = datetime(2024, 2, 22)
