"""The bills table: Parquet partitioned by billing month, with load, merge and replace jobs.

Each valid month ``yyyyMM`` has its own partition folder,
``billing_period=<month>``; rows whose month is missing or malformed share
the partition ``billing_period=invalid``. ``Billing_Month`` itself is kept
as a data column, so every value, '' and NULL included, reads back exactly.
Jobs rewrite only the months they touch, and switch them all at once
(``sources.month_folders``).
"""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsight.functions.expressions import is_valid_month
from billsight.operators.quality import rejected_bill_rows, valid_bill_rows
from billsight.operators.restatements import BILL_KEY, current_versions
from billsight.schema import BILL_COLUMNS, BILLS
from billsight.sources.month_folders import PARTITION, current_months, read_months, write_months

INVALID_PERIOD = "invalid"

TABLE_SCHEMA = T.StructType([*BILLS.fields, T.StructField(PARTITION, T.StringType())])
QUARANTINE_SCHEMA = T.StructType([*BILLS.fields, T.StructField("reason", T.StringType())])

# Rows that one task merges and writes as one file of a month, some 100 MB in memory.
ROWS_PER_FILE = 250_000


def period_of(month_col: Column) -> Column:
    return F.when(is_valid_month(month_col), month_col).otherwise(F.lit(INVALID_PERIOD))


def period_value(month: str) -> str:
    """Partition value holding rows of ``month``."""
    return month if re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month or "") else INVALID_PERIOD


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A Parquet table at ``path`` with ``schema``, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_bills_table(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Bill rows of the table, optionally of one month (reads only its partition)."""
    table = read_months(spark, path, TABLE_SCHEMA, None if month is None else [period_value(month)])
    if table is None:
        return spark.createDataFrame([], BILLS)
    if month is not None:
        table = table.where((F.col(PARTITION) == F.lit(period_value(month))) & (F.col("Billing_Month") == F.lit(month)))
    return table.select(*BILL_COLUMNS)


def _partitioned(rows: DataFrame) -> DataFrame:
    return rows.select(*BILL_COLUMNS).withColumn(PARTITION, period_of(F.col("Billing_Month")))


def write_bills_table(rows: DataFrame, path: str) -> None:
    """Write bill rows as a new bills table (fails if one exists at ``path``)."""
    if current_months(rows.sparkSession, path)[0]:
        raise ValueError(f"there is a bills table at {path} already")
    write_months(_partitioned(rows), path)


def touched_periods(rows: DataFrame) -> list[str]:
    """Distinct partition values of a set of bill rows.

    At most one per calendar month plus 'invalid', so the list is small
    whatever the number of rows; filtering the table by it prunes the scan
    to those partitions.
    """
    return [r[0] for r in _partitioned(rows).select(PARTITION).distinct().collect()]


def load_bill_extract(spark: SparkSession, extract: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Validate an extract, append its distinct valid rows and quarantine the rest.

    A row is valid when its month is a well-formed yyyyMM (nothing trimmed)
    and its AREA is neither NULL nor ''. Whole-row repeats are kept once;
    restated bills, with new bill_ids, all stay. Rows already loaded (equal
    bill_id) are skipped, so a rerun changes nothing.
    """
    rows = extract.select(*BILL_COLUMNS)
    quarantine_bills(spark, rows, quarantine_path)
    valid = _partitioned(valid_bill_rows(rows))
    loaded = read_months(spark, table_path, TABLE_SCHEMA, touched_periods(valid))
    write_months(valid if loaded is None else valid.join(loaded.select("bill_id").distinct(), "bill_id", "left_anti"), table_path)


def quarantine_bills(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the rows that a load rejects, each with its reason; those already there are skipped."""
    rejected, held = rejected_bill_rows(rows), read_table(spark, path, QUARANTINE_SCHEMA)
    if held is not None:
        rejected = rejected.join(held.select("bill_id").distinct(), "bill_id", "left_anti")
    rejected.write.mode("append").parquet(path)


def merged_months(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The current version of each bill, dealt by month as the table's files need it.

    Whole rows are wide, so they are shuffled once for both the merge and the
    write: all versions of a bill go to one task, and a task holds one part of
    one month. A small job counts the rows of each month first. The versions of a
    bill are read one after the other, so many of them need no more memory.
    """
    rows = _partitioned(rows)
    parts = {r[0]: -(-r[1] // rows_per_file) for r in rows.groupBy(PARTITION).count().collect()}
    if not parts:
        return current_versions(rows, [PARTITION])
    # At most one entry per calendar month, plus 'invalid'.
    first = dict(zip(parts, accumulate(parts.values(), initial=0)))
    month = F.create_map(*[F.lit(x) for p in parts for x in (p, F.struct(F.lit(first[p]).alias("first"), F.lit(parts[p]).alias("parts")))])
    place = F.element_at(month, F.col(PARTITION))
    task = place["first"] + F.pmod(F.xxhash64(*BILL_KEY), place["parts"])
    dealt = rows.withColumn("_task", task.cast("int")).repartitionById(sum(parts.values()), "_task")
    return current_versions(dealt, [PARTITION, "_task"]).drop("_task")


def merge_restatements(
    spark: SparkSession, batch: DataFrame, table_path: str, periods: list[str] | None = None
) -> DataFrame:
    """Merge a batch into a current-versions table; only touched months are rewritten.

    Returns the new contents of those months. ``periods`` may pass the batch's
    partition values when the caller already has them.
    """
    batch = batch.select(*BILL_COLUMNS).where(F.col("Billing_Month").isNotNull())
    periods = touched_periods(batch) if periods is None else periods
    current = read_months(spark, table_path, TABLE_SCHEMA, periods)
    rows = batch if current is None else current.select(*BILL_COLUMNS).unionByName(batch)
    write_months(merged_months(rows), table_path, replaced=periods, grouped=True)
    return read_months(spark, table_path, TABLE_SCHEMA, periods)


def replace_bill_month(spark: SparkSession, extract: DataFrame, table_path: str, month: str) -> None:
    """Replace month ``month`` with the distinct extract rows of that month.

    Other months' files are not touched. Rerunning with the same extract gives
    the same table.
    """
    period = period_value(month)
    rows = extract.select(*BILL_COLUMNS).where(F.col("Billing_Month") == F.lit(month)).distinct()
    existing = read_months(spark, table_path, TABLE_SCHEMA, [period])
    if existing is not None:
        # Rows sharing the partition but not the month (only in the 'invalid' partition).
        rows = rows.unionByName(existing.where(~F.col("Billing_Month").eqNullSafe(F.lit(month))).select(*BILL_COLUMNS))
    write_months(_partitioned(rows), table_path, replaced=[period])
