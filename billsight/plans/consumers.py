"""Consumer and field-office jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.operators import activity, consumers, entries
from billsight.session import work_path
from billsight.sources.tables import read_activities, read_bills, read_entries


def accounts_in_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers in arrears on their latest bill, to plan recovery visits."""
    return consumers.accounts_in_arrears(read_bills(spark, data_dir), read_activities(spark, data_dir))


def usage_around_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed gas before and after each field activity."""
    return consumers.usage_around_activities(read_activities(spark, data_dir), read_bills(spark, data_dir))


def billed_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by region, each current bill counted once."""
    return consumers.billed_revenue_by_region(read_bills(spark, data_dir), read_activities(spark, data_dir))


def area_path_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each area belonged to which unit, region, zone and subzone."""
    return activity.area_path_history(read_activities(spark, data_dir))


def officer_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field officer's forms per month."""
    return entries.officer_entry_report(read_entries(spark, data_dir))


def remove_double_entries(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the activity table without records entered twice, and read it back."""
    table = table or work_path(spark, "cleaned-activities")
    cleaned = activity.without_double_entries(read_activities(spark, data_dir))
    cleaned.write.parquet(table)
    return spark.read.schema(cleaned.schema).parquet(table)
