"""Reading the billing table from a relational database in parallel ranges.

Connection settings come from the environment (``DB_URL`` or
``DB_HOST``/``DB_NAME``, and ``DB_USER``, ``DB_PASS``), never from code.
The read is split into ranges of a numeric column by explicit predicates,
plus one predicate for rows whose split column is NULL, so the union of the
ranges covers every row exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.schema import BILL_COLUMNS, BILLS


def connection_from_env(env: Mapping[str, str] | None = None, driver: str | None = None) -> tuple[str, dict[str, str]]:
    """JDBC URL and properties from the environment."""
    env = os.environ if env is None else env
    url = env.get("DB_URL")
    if not url:
        host, name = env.get("DB_HOST"), env.get("DB_NAME")
        if not host or not name:
            raise ValueError("set DB_URL, or DB_HOST and DB_NAME, in the environment")
        url = f"jdbc:mysql://{host}/{name}"
    props = {}
    if env.get("DB_USER"):
        props["user"] = env["DB_USER"]
    if env.get("DB_PASS"):
        props["password"] = env["DB_PASS"]
    if driver or env.get("DB_DRIVER"):
        props["driver"] = driver or env["DB_DRIVER"]
    return url, props


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses splitting [lower, upper] into ``parts`` ranges, open at both ends, plus NULLs."""
    parts = max(1, parts)
    step = max(1, -(-(upper - lower + 1) // parts))
    bounds = list(range(lower, upper + 1, step))[1:]
    preds = []
    previous = None
    for b in bounds:
        preds.append(f"{column} < {b}" if previous is None else f"{column} >= {previous} AND {column} < {b}")
        previous = b
    preds.append(f"{column} >= {previous}" if previous is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_bills_jdbc(
    spark: SparkSession,
    table: str = "gas_bills",
    split_column: str = "bill_id",
    parts: int = 16,
    env: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every row of the billing table, read in parallel ranges of ``split_column``.

    The range bounds come from one MIN/MAX query pushed to the database.
    Columns are cast to the declared bill schema.
    """
    url, props = connection_from_env(env)
    # Rows come a few thousand at a time; some databases need a cursor for that.
    props = {"fetchsize": "10000", "useCursorFetch": "true", **props}
    bounds_query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        preds = ["1 = 1"]
    else:
        preds = range_predicates(split_column, int(lo), int(hi), parts)
    raw = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BILLS.fields]).select(*BILL_COLUMNS)
