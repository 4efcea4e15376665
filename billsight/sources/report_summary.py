"""Keep the stored summary up to date with the billing extracts that arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsight.operators.quality import valid_bill_rows
from billsight.operators.stored_summary import STORED, summary_rows
from billsight.schema import BILL_COLUMNS
from billsight.sources.bills_table import merge_restatements, period_of, quarantine_bills, touched_periods
from billsight.sources.month_folders import PARTITION, read_months, write_months


def refresh_report_summary(
    spark: SparkSession, extract: DataFrame, activities: DataFrame, bills_path: str, quarantine_path: str, summary_path: str
) -> None:
    """Take an extract into the current bills, and renew the summary of the months it touches.

    Invalid rows go to the quarantine with their reason. Of restated bills the
    latest extract counts, so extracts may be split, repeated or come in any
    order. All other months stay as they are; after the activity table has
    changed, deliver the months that are to follow it again.
    """
    rows = extract.select(*BILL_COLUMNS)
    quarantine_bills(spark, rows, quarantine_path)
    valid = valid_bill_rows(rows)
    if periods := touched_periods(valid):
        current = merge_restatements(spark, valid, bills_path, periods)
        write_months(summary_rows(activities, current).withColumn(PARTITION, period_of(F.col("Billing_Month"))), summary_path, replaced=periods)


def read_report_summary(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """The stored summary, or only one month of it."""
    schema = T.StructType([*STORED.fields, T.StructField(PARTITION, T.StringType())])
    table = read_months(spark, path, schema, None if month is None else [month])
    return (spark.createDataFrame([], schema) if table is None else table).drop(PARTITION)
