"""Property tests: the pair-free aggregates equal brute force over explicit pairs.

Random small tables with few areas, NULL keys, NULL measures and shared
labels are generated; pandas builds every pair and aggregates them.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billsight.operators import aggregates
from billsight.operators.filters import ReportFilters
from billsight.operators.numbering import number_rows
from billsight.operators.restatements import upsert
from fixture_tables import activities, bills

AREAS = st.sampled_from(["a1", "a2", "a3", None])
LABELS = st.sampled_from(["North", "South", "", None])
MONTHS = st.sampled_from(["202506", "202505", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False))

act_rows = st.lists(st.tuples(AREAS, LABELS, LABELS), min_size=0, max_size=12)
bill_rows = st.lists(st.tuples(AREAS, MONTHS, AMOUNTS), min_size=0, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _tables(spark, acts, bls):
    a = activities(
        spark,
        [dict(activity_id=i, Area_Cd=area, Unit_Descr=u, Region_Descr=r) for i, (area, u, r) in enumerate(acts)],
    )
    b = bills(
        spark,
        [dict(bill_id=i, AREA=area, Billing_Month=m, Gas_Charges=g) for i, (area, m, g) in enumerate(bls)],
    )
    return a, b


def _pairs(acts, bls):
    a = pd.DataFrame(acts, columns=["area", "unit", "region"]).reset_index().rename(columns={"index": "activity_id"})
    b = pd.DataFrame(bls, columns=["area", "month", "gas"]).reset_index().rename(columns={"index": "bill_id"})
    a, b = a[a["area"].notna()], b[b["area"].notna()]
    return a.merge(b, on="area")


@SETTINGS
@given(acts=act_rows, bls=bill_rows)
def test_region_summary_equals_brute_force(spark, acts, bls):
    a, b = _tables(spark, acts, bls)
    got = aggregates.summary(a, b, ReportFilters.of("202506"), "region").collect()
    pairs = _pairs(acts, bls)
    pairs = pairs[pairs["month"] == "202506"]
    want = {}
    for (u, r), g in pairs.groupby(["unit", "region"], dropna=False):
        values = [v for v in g["gas"] if v is not None and not (isinstance(v, float) and pd.isna(v))]
        key = (None if pd.isna(u) else u, None if pd.isna(r) else r)
        total = sum(values, Decimal("0"))
        want[key] = (len(g), total, float(total) / len(values) if values else 0.0)
    assert len(got) == len(want)
    for row in got:
        n, total, mean = want[(row.Unit_Descr, row.Region_Descr)]
        assert row.Total_Records == n and row.Total_Gas_Charges == total
        assert abs(row.Avg_Gas_Charges - mean) < 1e-9


@SETTINGS
@given(acts=act_rows, bls=bill_rows)
def test_count_and_every_level_agree(spark, acts, bls):
    a, b = _tables(spark, acts, bls)
    filters = ReportFilters.of("202506")
    total = aggregates.detail_count(a, b, filters).first()["total"]
    pairs = _pairs(acts, bls)
    assert total == int((pairs["month"] == "202506").sum())
    pack = aggregates.summary_all_levels(a, b, filters)
    for level, n in pack.groupBy("level").agg(F.sum("Total_Records")).collect():
        assert n == total, level


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=30), max_size=60))
def test_distributed_numbering_matches_sorted_positions(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k int, i int").repartition(5)
    got = sorted((r.row_number, r.k) for r in number_rows(df, ["k"]).collect())
    assert [g[0] for g in got] == list(range(1, len(values) + 1))
    assert [g[1] for g in got] == sorted(values)


versions = st.lists(
    st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["202506", "", "2025-6"]), st.integers(0, 5), st.integers(1, 9)),
    max_size=10,
)


@SETTINGS
@given(rows=versions, split=st.integers(0, 10))
def test_upsert_ignores_batch_split_and_order(spark, rows, split):
    import datetime as dt

    def frame(part):
        return bills(
            spark,
            [
                dict(bill_id=bid * 10 + day, Consumer_No=c, Billing_Month=m, AREA="a1",
                     extracted_at=dt.datetime(2025, 7, 1 + day), Gas_Charges=Decimal(bid))
                for c, m, day, bid in part
            ],
        )

    empty = frame([])
    whole = upsert(empty, frame(rows))
    first, second = rows[:split], rows[split:]
    in_order = upsert(upsert(empty, frame(first)), frame(second))
    reversed_order = upsert(upsert(empty, frame(second)), frame(first))
    again = upsert(whole, frame(rows))
    key = lambda df: sorted(tuple(r) for r in df.select("Consumer_No", "Billing_Month", "bill_id").collect())
    assert key(whole) == key(in_order) == key(reversed_order) == key(again)


@SETTINGS
@given(acts=act_rows, bls=bill_rows)
def test_chart_totals_and_month_counts_equal_brute_force(spark, acts, bls):
    a, b = _tables(spark, acts, bls)
    pairs = _pairs(acts, bls)
    month_pairs = pairs[pairs["month"] == "202506"]
    got = {
        (r.group_name, r.Total_Records)
        for r in aggregates.chart_totals(a, b, ReportFilters.of("202506"), "region").collect()
    }
    want = set()
    for region, g in month_pairs.groupby("region", dropna=False):
        want.add(("All" if pd.isna(region) else region, len(g)))
    assert got == want
    counts = {
        (r.Billing_Month, r.Cust_Cl_Cd): r.pair_count
        for r in aggregates.detail_counts_by_month_class(a, b).collect()
    }
    brute = {}
    for month in pairs["month"]:
        key = (None if pd.isna(month) else month, None)
        brute[key] = brute.get(key, 0) + 1
    assert counts == brute
