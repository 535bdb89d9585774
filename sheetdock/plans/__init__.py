"""Jobs and reports composed from sources, operators and the warehouse.

Every function with the signature ``(spark, data_dir)`` reads its input tables from ``data_dir``
and returns a DataFrame. Jobs that write also take a ``warehouse``; if it is omitted, they do a dry
run in a new scratch warehouse. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""

from datetime import date

# Default job parameters. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2024, 1, 31)
DEFAULT_USER = "etl"
DEFAULT_DB_PREFIX = "prd"
