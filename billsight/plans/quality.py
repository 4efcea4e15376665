"""Data-quality jobs over the raw extracts in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.operators import activity, entries, quality
from billsight.sources.tables import read_activities, read_bills, read_entries


def bill_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of billing-extract rows failing each check."""
    return quality.bill_validation_summary(read_bills(spark, data_dir))


def rejected_bill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct billing-extract rows a load quarantines, with the first rule broken."""
    return quality.rejected_bill_rows(read_bills(spark, data_dir))


def rejected_activity_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions that cannot become activities, with the first reason."""
    return entries.rejected_entries(read_entries(spark, data_dir))


def late_bill_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills per month by how many days after month end they were extracted."""
    return quality.late_bill_arrivals(read_bills(spark, data_dir))


def area_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes that differ only by blanks or leading zeros, with rows on each side."""
    return quality.area_code_variants(read_activities(spark, data_dir), read_bills(spark, data_dir))


def restated_bill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each restated bill with its changes from the previous one."""
    return quality.restated_bill_changes(read_bills(spark, data_dir))


def activity_status_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity counts per label path, month, status and type, for the dashboard."""
    return activity.activity_status_by_area(read_activities(spark, data_dir))


def account_activity_without_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer accounts with field activity in a month but no bill for that month."""
    return activity.activity_without_bills(read_activities(spark, data_dir), read_bills(spark, data_dir))
