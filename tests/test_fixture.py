"""Hand-worked answers on the small fixture: fan-out, NULL means, shared labels, unmatched areas."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from billsight.operators import aggregates, charts, options
from billsight.operators.filters import ReportFilters
from fixture_tables import activities, bills

MONTH = "202506"


def test_billing_months_newest_first(spark):
    assert [r[0] for r in options.billing_months(bills(spark)).collect()] == ["202506", "202505"]


def test_customer_classes_skip_blank_and_null(spark):
    assert [r[0] for r in options.customer_classes(bills(spark)).collect()] == ["COM", "DOM", "IND"]


def test_regions_under_unit_need_label_and_bill(spark):
    got = options.level_options(activities(spark), bills(spark), "region", MONTH, "u2").collect()
    assert [tuple(r) for r in got] == [("r2", "Central")]


def test_missing_month_or_parent_gives_empty_list(spark):
    assert options.level_options(activities(spark), bills(spark), "region", None, "u2").count() == 0
    assert options.level_options(activities(spark), bills(spark), "region", MONTH, "").count() == 0


def test_detail_count_counts_pairs(spark):
    acts, bls = activities(spark), bills(spark)
    assert aggregates.detail_count(acts, bls, ReportFilters.of(MONTH)).first()["total"] == 8
    assert aggregates.detail_count(acts, bls, ReportFilters.of(MONTH, "DOM")).first()["total"] == 5


def test_detail_count_is_zero_without_pairs(spark):
    got = aggregates.detail_count(activities(spark), bills(spark), ReportFilters.of("199901")).collect()
    assert [r["total"] for r in got] == [0]


def test_region_summary(spark):
    got = aggregates.summary(activities(spark), bills(spark), ReportFilters.of(MONTH), "region").collect()
    rows = [(r.Unit_Descr, r.Region_Descr, r.Total_Records, r.Total_Gas_Charges, r.Avg_Gas_Charges) for r in got]
    assert rows == [
        ("North", "Central", 6, Decimal("300.00"), 75.0),
        ("South", None, 1, Decimal("0.00"), 0.0),
        ("South", "Central", 1, Decimal("100.00"), 100.0),
    ]
    assert all(r.Zone_Descr is None and r.Area_Descr is None for r in got)


def test_chart_totals_merge_labels_and_name_null_all(spark):
    got = aggregates.chart_totals(activities(spark), bills(spark), ReportFilters.of(MONTH), "region").collect()
    assert [(r.group_name, r.Total_Records, r.Total_Gas_Charges) for r in got] == [
        ("All", 1, Decimal("0.00")),
        ("Central", 7, Decimal("400.00")),
    ]


def test_pie_shares_and_value_labels(spark):
    totals = aggregates.chart_totals(activities(spark), bills(spark), ReportFilters.of(MONTH), "region")
    series = charts.chart_series(totals)
    shares = {(r.metric, r.group_name): r.share_text for r in charts.chart_pie_shares(series).collect()}
    assert shares[("Total_Records", "All")] == "12.5%"
    assert shares[("Total_Records", "Central")] == "87.5%"
    labels = {(r.metric, r.group_name): r.value_label for r in charts.chart_value_labels(series).collect()}
    assert labels[("Total_Gas_Charges", "All")] == "Rs. 0"
    assert labels[("Total_Gas_Charges", "Central")] == "Rs. 400"
    assert labels[("Total_Records", "Central")] == "7"


def test_unique_accounts_by_unit(spark):
    got = options.unique_accounts_by_level(activities(spark), bills(spark), MONTH, "unit").orderBy("Unit_Descr")
    assert [tuple(r) for r in got.collect()] == [("North", 1), ("South", 2)]


def test_summary_levels_add_up(spark):
    acts, bls = activities(spark), bills(spark)
    pack = aggregates.summary_all_levels(acts, bls, ReportFilters.of(MONTH))
    per_level = {r.level: r.total for r in pack.groupBy("level").agg(F.sum("Total_Records").alias("total")).collect()}
    assert per_level == {1: 8, 2: 8, 3: 8, 4: 8, 5: 8}
