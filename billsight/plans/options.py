"""Option-list and hierarchy jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.operators import options as ops
from billsight.sources.tables import read_activities, read_bills, read_report_tables

DEFAULT_MONTH = "202406"


def billing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing months offered in the report form, newest first, at most 100."""
    return ops.billing_months(read_bills(spark, data_dir))


def customer_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer classes offered in the report form, at most 100."""
    return ops.customer_classes(read_bills(spark, data_dir))


def _level(spark: SparkSession, data_dir: str, level: str, month: str, parent: str | None, cust_class: str | None) -> DataFrame:
    acts, bills = read_report_tables(spark, data_dir)
    return ops.level_options(acts, bills, level, month, parent, cust_class)


def unit_options(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, cust_class: str | None = None) -> DataFrame:
    """Units with bills in the month: the first drill-down list."""
    return _level(spark, data_dir, "unit", month, None, cust_class)


def region_options(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, unit: str = "U2", cust_class: str | None = None
) -> DataFrame:
    """Regions under one unit with bills in the month."""
    return _level(spark, data_dir, "region", month, unit, cust_class)


def zone_options(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, region: str = "R102", cust_class: str | None = None
) -> DataFrame:
    """Zones under one region with bills in the month."""
    return _level(spark, data_dir, "zone", month, region, cust_class)


def subzone_options(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, zone: str = "Z1021", cust_class: str | None = None
) -> DataFrame:
    """Subzones under one zone with bills in the month."""
    return _level(spark, data_dir, "subzone", month, zone, cust_class)


def area_options(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, subzone: str = "S10211", cust_class: str | None = None
) -> DataFrame:
    """Areas under one subzone with bills in the month."""
    return _level(spark, data_dir, "area", month, subzone, cust_class)


def drilldown_paths_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geographic path the drill-down can offer, for every billing month."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.drilldown_paths_by_month(acts, bills)


def hierarchy_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose label or parent is not unique."""
    return ops.hierarchy_label_conflicts(read_activities(spark, data_dir))


def activities_with_sales(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, cust_class: str = "DOM") -> DataFrame:
    """Activities whose area has a bill of the month and class, each once."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.activities_with_bills(acts, bills, month, cust_class)


def unique_accounts_by_level(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct accounts with activity in areas billed that month, per unit."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.unique_accounts_by_level(acts, bills, month, "unit")


def unique_accounts_all_levels(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Exact distinct accounts at every label level, for areas billed that month."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.unique_accounts_all_levels(acts, bills, month)


def approx_unique_accounts(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Estimated distinct accounts per full label path, for areas billed that month."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.approx_unique_accounts(acts, bills, month, "area")


def approx_unique_accounts_all_levels(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Estimated distinct accounts at every label level, for areas billed that month."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.approx_unique_accounts_all_levels(acts, bills, month)


def area_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes found in activities, bills or both."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.area_match_report(acts, bills)
