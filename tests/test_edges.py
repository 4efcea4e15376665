"""Edge cases that need their own small inputs: caps, ties, labels, pages, formats, search."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from billsight.operators import aggregates, charts, options
from billsight.operators.filters import ReportFilters
from billsight.schema import DISPLAY_NAMES
from fixture_tables import activities, bills

MONTH = "202506"


def test_option_cap_keeps_first_hundred_by_label_then_code(spark):
    # 130 areas under one subzone; labels repeat so ties fall across the cut.
    acts = activities(
        spark,
        [
            dict(activity_id=i, SubZone_Cd="s1", Area_Cd=f"A{i:03d}", Area_Descr=f"Area {i // 3:03d}")
            for i in range(130)
        ],
    )
    bls = bills(spark, [dict(bill_id=i, AREA=f"A{i:03d}", Billing_Month=MONTH) for i in range(130)])
    got = [tuple(r) for r in options.level_options(acts, bls, "area", MONTH, "s1").collect()]
    want = sorted(((f"A{i:03d}", f"Area {i // 3:03d}") for i in range(130)), key=lambda t: (t[1], t[0]))[:100]
    assert got == want


def test_code_with_two_labels_gives_two_options(spark):
    acts = activities(
        spark,
        [
            dict(activity_id=1, Unit_Cd="u1", Region_Cd="r1", Region_Descr="Lake", Area_Cd="a1"),
            dict(activity_id=2, Unit_Cd="u1", Region_Cd="r1", Region_Descr="Lake ", Area_Cd="a1"),
        ],
    )
    bls = bills(spark, [dict(bill_id=1, AREA="a1", Billing_Month=MONTH)])
    got = [tuple(r) for r in options.level_options(acts, bls, "region", MONTH, "u1").collect()]
    assert got == [("r1", "Lake"), ("r1", "Lake ")]


def test_real_all_label_stays_apart_from_null(spark):
    acts = activities(
        spark,
        [
            dict(activity_id=1, Region_Descr="All", Area_Cd="a1"),
            dict(activity_id=2, Region_Descr=None, Area_Cd="a1"),
        ],
    )
    bls = bills(spark, [dict(bill_id=1, AREA="a1", Billing_Month=MONTH, Gas_Charges=Decimal("5.00"))])
    got = aggregates.chart_totals(acts, bls, ReportFilters.of(MONTH), "region").collect()
    assert [(r.group_name, r.Total_Records) for r in got] == [("All", 1), ("All", 1)]


def test_unknown_level_is_rejected(spark):
    with pytest.raises(ValueError):
        aggregates.summary(activities(spark), bills(spark), ReportFilters.of(MONTH), "street")


def test_pie_share_is_null_for_negative_value_or_zero_total(spark):
    series = spark.createDataFrame(
        [("neg", "a", Decimal("5")), ("neg", "b", Decimal("-1")), ("zero", "a", Decimal("0")), ("ok", "a", Decimal("1"))],
        "metric string, group_name string, value decimal(38,3)",
    )
    got = {(r.metric, r.group_name): (r.share, r.share_text) for r in charts.chart_pie_shares(series).collect()}
    assert got[("neg", "a")] == (None, None) and got[("neg", "b")] == (None, None)
    assert got[("zero", "a")] == (None, None)
    assert got[("ok", "a")] == (100.0, "100.0%")


def _display_of(spark, cells: dict[str, str]):
    row = {name: "" for name in DISPLAY_NAMES}
    row.update(cells)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in DISPLAY_NAMES])
    return spark.createDataFrame([tuple(row[n] for n in DISPLAY_NAMES)], schema)


def test_exported_option_lists_cap_each_parent_at_a_hundred(spark):
    acts = activities(
        spark,
        [
            dict(activity_id=i, Unit_Cd="u1", Unit_Descr="North", Region_Cd="r1", Region_Descr="Lake",
                 Zone_Cd="z1", Zone_Descr="Z", SubZone_Cd="s1" if i < 130 else "s2", SubZone_Descr="S",
                 Area_Cd=f"A{i:03d}", Area_Descr=f"Area {i // 3:03d}")
            for i in range(140)
        ],
    )
    bls = bills(spark, [dict(bill_id=i, AREA=f"A{i:03d}", Billing_Month=MONTH) for i in range(140)])
    lists = options.option_lists(acts, bls, MONTH).where(F.col("list") == "area")
    per_parent = {r.parent_code: r["count"] for r in lists.groupBy("parent_code").count().collect()}
    assert per_parent == {"s1": 100, "s2": 10}
    kept = sorted(r.value for r in lists.where(F.col("parent_code") == "s1").collect())
    want = sorted((f"Area {i // 3:03d}", f"A{i:03d}") for i in range(130))[:100]
    assert kept == sorted(code for _, code in want)


def test_consumer_numbers_from_account_ids(spark):
    from billsight.operators.activity import consumer_number

    # Account numbers made up for the test.
    ids = ["0002737152", "00-02737152", "P-9049733", " 0002737152", "000273715", None, "12-3456789A"]
    df = spark.createDataFrame([(i,) for i in ids], "Account_ID string")
    got = [r[0] for r in df.select(consumer_number("Account_ID")).collect()]
    assert got == ["0002737152", "0002737152", None, None, None, None, None]


def test_activity_without_bills_matches_consumer_and_month(spark):
    import datetime as dt

    from billsight.operators.activity import activity_without_bills

    acts = activities(
        spark,
        [
            dict(activity_id=1, Account_ID="00-00000001", Activity_Date=dt.date(2025, 6, 3)),
            dict(activity_id=2, Account_ID="0000000001", Activity_Date=dt.date(2025, 6, 9)),
            dict(activity_id=3, Account_ID="0000000002", Activity_Date=dt.date(2025, 6, 9)),
            dict(activity_id=4, Account_ID="P-1234567", Activity_Date=dt.date(2025, 6, 9)),
            dict(activity_id=5, Account_ID="0000000002", Activity_Date=None),
        ],
    )
    bls = bills(spark, [dict(bill_id=1, Consumer_No="0000000002", Billing_Month="202506")])
    got = [tuple(r) for r in activity_without_bills(acts, bls).collect()]
    assert got == [("0000000001", "202506", 2)]


def test_lateness_buckets_at_their_edges(spark):
    import datetime as dt

    from billsight.operators.quality import late_bill_arrivals

    # June 2025 ends on the 30th; each bill is extracted a set number of days later.
    end = dt.datetime(2025, 6, 30, 12, 0)
    days = {1: -1, 2: 0, 3: 5, 4: 6, 5: 200, 6: 201}
    rows = [dict(bill_id=i, Billing_Month="202506", extracted_at=end + dt.timedelta(days=d)) for i, d in days.items()]
    rows.append(dict(bill_id=2, Billing_Month="202506", extracted_at=end))
    rows.append(dict(bill_id=7, Billing_Month="2025-6", extracted_at=end))
    got = {r.lateness: r.bills for r in late_bill_arrivals(bills(spark, rows)).collect()}
    assert got == {"before_month_end": 1, "0-5": 2, "6-30": 1, "91-200": 1, "over_200": 1}
