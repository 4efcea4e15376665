"""Load jobs: billing extracts, restatements, month replacement and activity intake.

Each job writes to table folders given as arguments; when none are given,
fresh folders under the session's checkpoint folder are used, and the
written table is read back as the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.schema import ACTIVITY_COLUMNS
from billsight.session import work_path
from billsight.sources import activities_table, bills_table, report_summary
from billsight.sources.tables import read_activities, read_bills, read_entries, table_path


def load_bill_extract(
    spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Validate the billing extract, quarantine bad rows, load the rest by month."""
    table = table or work_path(spark, "bills")
    quarantine = quarantine or work_path(spark, "bills-quarantine")
    bills_table.load_bill_extract(spark, read_bills(spark, data_dir), table, quarantine)
    return bills_table.read_bills_table(spark, table)


def upsert_bill_restatements(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the extract into a current-versions table: latest extract per consumer and month."""
    table = table or work_path(spark, "current-bills")
    bills_table.merge_restatements(spark, read_bills(spark, data_dir), table)
    return bills_table.read_bills_table(spark, table)


def replace_bill_month(spark: SparkSession, data_dir: str, table: str, month: str = "202406") -> DataFrame:
    """Replace one month of an existing bills table with the extract's rows of that month."""
    bills_table.replace_bill_month(spark, read_bills(spark, data_dir), table, month)
    return bills_table.read_bills_table(spark, table)


def load_field_activities(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Check a field-activity delivery against the declared schema and load it."""
    table = table or work_path(spark, "activities")
    delivery = spark.read.parquet(table_path(data_dir, "field_activities"))
    activities_table.load_field_activities(spark, delivery, table)
    return spark.read.parquet(table).select(*ACTIVITY_COLUMNS)


def append_activity_entries(
    spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Conform form submissions and append each accepted form once."""
    table = table or work_path(spark, "entered-activities")
    quarantine = quarantine or work_path(spark, "entries-quarantine")
    activities_table.append_activity_entries(spark, read_entries(spark, data_dir), table, quarantine)
    return activities_table.read_activity_table(spark, table)


def refresh_report_summary(
    spark: SparkSession, data_dir: str, bills: str | None = None, quarantine: str | None = None, summary: str | None = None
) -> DataFrame:
    """Take the billing extract into the stored summary that answers every report filter set."""
    bills = bills or work_path(spark, "summary-bills")
    quarantine = quarantine or work_path(spark, "summary-quarantine")
    summary = summary or work_path(spark, "report-summary")
    report_summary.refresh_report_summary(spark, read_bills(spark, data_dir), read_activities(spark, data_dir), bills, quarantine, summary)
    return report_summary.read_report_summary(spark, summary)
