"""Summary, chart and count reports over the billing tables in a data folder.

Each function reads ``field_activities`` and ``gas_bills`` from ``data_dir``
with their declared schemas and returns a lazy DataFrame; the defaults are
the report's usual parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.operators import aggregates
from billsight.operators.filters import ReportFilters
from billsight.sources.tables import read_report_tables

DEFAULT_MONTH = "202406"


def summary_report(
    spark: SparkSession,
    data_dir: str,
    level: str,
    month: str = DEFAULT_MONTH,
    cust_class: str | None = None,
    **codes: str,
) -> DataFrame:
    """Summary metrics at one level; ``codes`` are unit/region/zone/subzone/area."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.summary(acts, bills, ReportFilters.of(month, cust_class, **codes), level)


def summary_by_unit(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Billing totals and averages for one month by unit label."""
    return summary_report(spark, data_dir, "unit", month)


def summary_by_region(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, cust_class: str | None = "DOM"
) -> DataFrame:
    """Billing totals and averages for one month and class by unit and region label."""
    return summary_report(spark, data_dir, "region", month, cust_class)


def summary_by_zone(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, unit: str = "U2") -> DataFrame:
    """Billing totals and averages by label path down to zone, within one unit."""
    return summary_report(spark, data_dir, "zone", month, unit=unit)


def summary_by_subzone(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, region: str = "R102"
) -> DataFrame:
    """Billing totals and averages by label path down to subzone, within one region."""
    return summary_report(spark, data_dir, "subzone", month, region=region)


def summary_by_area(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Billing totals and averages by the full label path."""
    return summary_report(spark, data_dir, "area", month)


def summary_all_levels(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, cust_class: str | None = "DOM"
) -> DataFrame:
    """All five summary levels in one drill-down report pack."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.summary_all_levels(acts, bills, ReportFilters.of(month, cust_class))


def summary_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-level summary for every billing month, as trend data."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.summary_every_month(acts, bills, "region")


def chart_totals(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, level: str = "Region_Descr"
) -> DataFrame:
    """Chart data: the nine totals by one label for a month."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.chart_totals(acts, bills, ReportFilters.of(month), level)


def chart_totals_all_levels(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Chart totals for all five labels at once, for a dashboard."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.chart_totals_all_levels(acts, bills, ReportFilters.of(month))


def chart_totals_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart totals by region label for every billing month."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.chart_totals_every_month(acts, bills, "Region_Descr")


def detail_count(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    cust_class: str | None = "DOM",
    region: str | None = "R102",
) -> DataFrame:
    """The pair count shown above every detail-report page."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.detail_count(acts, bills, ReportFilters.of(month, cust_class, region=region))


def detail_counts_by_month_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-report pair counts for every month and class at once."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.detail_counts_by_month_class(acts, bills)


def join_fanout_by_area(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per area, how many report pairs the month's join makes."""
    acts, bills = read_report_tables(spark, data_dir)
    return aggregates.join_fanout_by_area(acts, bills, month)
