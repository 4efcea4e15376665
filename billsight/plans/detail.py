"""Detail-report jobs over a data folder: pairs, display text, search and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.operators import detail as ops
from billsight.operators.filters import ReportFilters, filter_activities, filter_bills
from billsight.operators.joins import join_area, join_area_left_filtered
from billsight.sources.tables import read_activities, read_bills, read_report_tables

DEFAULT_MONTH = "202406"
DEFAULT_SUBZONE = "S10211"
DEFAULT_SEARCH = "leak"
# Columns a user picks for a narrow detail export, in the order they were ticked.
DEFAULT_CHOSEN_LABELS = ("Total Net Bill", "Account ID", "Gas Charges", "Area", "Billing Month")


def join_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity paired with every bill of its area, over both whole tables."""
    acts, bills = read_report_tables(spark, data_dir)
    pairs = join_area(acts.select("activity_id", "Area_Cd"), bills.select("bill_id", "AREA"))
    return pairs.select("activity_id", "bill_id", "Area_Cd")


def chart_join_rows(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, region: str = "R102") -> DataFrame:
    """The chart's left join with its month and region filters: (activity_id, bill_id) pairs."""
    acts, bills = read_report_tables(spark, data_dir)
    acts = acts.where(F.col("Region_Cd") == F.lit(region)).select("activity_id", "Area_Cd")
    joined = join_area_left_filtered(acts, bills.select("bill_id", "AREA", "Billing_Month"), month)
    return joined.select("activity_id", "bill_id")


def filtered_bills(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, cust_class: str | None = "DOM") -> DataFrame:
    """Bill rows of one month and class, all columns."""
    return filter_bills(read_bills(spark, data_dir), month, cust_class)


def filtered_activities(
    spark: SparkSession,
    data_dir: str,
    region: str = "R102",
    fa_status: str = "CLOSED",
    date_from: str = "2024-01-01",
    date_to: str = "2024-12-31",
) -> DataFrame:
    """Activities of one region and status within an inclusive date range."""
    return filter_activities(
        read_activities(spark, data_dir), {"Region_Cd": region}, None, fa_status, date_from, date_to
    )


def activities_for_account(spark: SparkSession, data_dir: str, account_id: str | None = None) -> DataFrame:
    """Every activity of one account; by default the account of the earliest activity with one."""
    acts = read_activities(spark, data_dir)
    if account_id is None:
        first_account = (
            acts.where(F.col("Account_ID").isNotNull())
            .agg(F.min_by("Account_ID", "activity_id"))
            .scalar()
        )
        return acts.where(F.col("Account_ID") == first_account)
    return acts.where(F.col("Account_ID") == F.lit(account_id))


def _filters(month: str, subzone: str | None, cust_class: str | None = None) -> ReportFilters:
    return ReportFilters.of(month, cust_class, subzone=subzone)


def detail_rows(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, subzone: str = DEFAULT_SUBZONE) -> DataFrame:
    """The detail report's pairs with all activity columns and the bill's columns."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.detail_rows(acts, bills, _filters(month, subzone))


def detail_display(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, subzone: str = DEFAULT_SUBZONE) -> DataFrame:
    """The detail report as the 41 labelled text cells users see."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.display_pairs(acts, bills, _filters(month, subzone))


def detail_columns(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    subzone: str = DEFAULT_SUBZONE,
    labels: tuple[str, ...] = DEFAULT_CHOSEN_LABELS,
) -> DataFrame:
    """A chosen subset of the display columns, in report order."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.choose_columns(ops.display_pairs(acts, bills, _filters(month, subzone), labels=labels), labels)


def detail_search(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, subzone: str = DEFAULT_SUBZONE, text: str = DEFAULT_SEARCH
) -> DataFrame:
    """Detail rows whose display cells contain the text, case ignored."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.display_pairs(acts, bills, _filters(month, subzone), text)


def search_count(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, subzone: str = DEFAULT_SUBZONE, text: str = DEFAULT_SEARCH
) -> DataFrame:
    """How many detail rows the search keeps, counted without building the pairs."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.search_count(acts, bills, _filters(month, subzone), text)


def detail_page(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    subzone: str = DEFAULT_SUBZONE,
    page: int = 3,
    size: int = 100,
) -> DataFrame:
    """One page of pairs in (activity_id, bill_id) order, with positions."""
    acts, bills = read_report_tables(spark, data_dir)
    filters = _filters(month, subzone)
    filters.require_month()
    return ops.page_pairs(acts, bills, filters, page, ops.page_size(size)).drop("copy")


def page_info(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    subzone: str = DEFAULT_SUBZONE,
    page: int = 2,
    size: int = 7,
) -> DataFrame:
    """The page figures under a detail report: total, pages, first and last record."""
    acts, bills = read_report_tables(spark, data_dir)
    filters = _filters(month, subzone)
    filters.require_month()
    return ops.page_info(ops.detail_count(acts, bills, filters), page, size)


def detail_page_numbers(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, subzone: str = DEFAULT_SUBZONE, size: int = 100
) -> DataFrame:
    """Every pair numbered in report order, with its page."""
    acts, bills = read_report_tables(spark, data_dir)
    filters = _filters(month, subzone)
    filters.require_month()
    return ops.page_numbers(acts, bills, filters, size).select("row_number", "page_number", "activity_id", "bill_id")


def search_detail_page(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    subzone: str = DEFAULT_SUBZONE,
    text: str = DEFAULT_SEARCH,
    page: int = 1,
    size: int = 25,
) -> DataFrame:
    """The first page of search matches and the number of all matches."""
    acts, bills = read_report_tables(spark, data_dir)
    return ops.search_page(acts, bills, _filters(month, subzone), text, page, size)


def serve_detail_page(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    cust_class: str | None = "DOM",
    subzone: str = DEFAULT_SUBZONE,
    page: int = 2,
    size: int = 25,
) -> DataFrame:
    """One page request: the page's pairs with the report's total and page count."""
    acts, bills = read_report_tables(spark, data_dir)
    served = ops.serve_page(acts, bills, _filters(month, subzone, cust_class), page, size)
    return served.select("row_number", "activity_id", "bill_id", "total_records", "total_pages")
