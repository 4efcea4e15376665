"""Sinks and loads: round trips, quarantine, reruns that change nothing, partition-only rewrites."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from billsight.schema import ACTIVITY_COLUMNS, ENTRIES
from billsight.sources import activities_table, bills_table
from billsight.sources.jdbc import connection_from_env, range_predicates
from billsight.sources.tables import read_entries
from fixture_tables import activities, bills


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _files(path):
    found = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                found[p] = os.stat(p).st_mtime_ns
    return found


def _extract(spark):
    ts = dt.datetime(2025, 7, 3)
    return bills(
        spark,
        [
            dict(bill_id=1, AREA="a1", Billing_Month="202506", extracted_at=ts),
            dict(bill_id=1, AREA="a1", Billing_Month="202506", extracted_at=ts),
            dict(bill_id=2, AREA="a1 ", Billing_Month="202505", extracted_at=ts),
            dict(bill_id=3, AREA="a1", Billing_Month=" 202505", extracted_at=ts),
            dict(bill_id=4, AREA="", Billing_Month="202506", extracted_at=ts),
            dict(bill_id=5, AREA="a2", Billing_Month="", extracted_at=ts),
            dict(bill_id=6, AREA="a2", Billing_Month="202513", extracted_at=ts),
        ],
    )


def test_replace_month_rewrites_only_that_partition(spark, tmp_path):
    table = str(tmp_path / "bills")
    base = bills(spark, [dict(bill_id=i, AREA="a1", Billing_Month=m) for i, m in enumerate(["202505", "202506", "", None, "x"])])
    bills_table.write_bills_table(base, table)
    before = {p: t for p, t in _files(table).items() if "202506" not in p}
    fresh = bills(spark, [dict(bill_id=90, AREA="a9", Billing_Month="202506"), dict(bill_id=90, AREA="a9", Billing_Month="202506")])
    bills_table.replace_bill_month(spark, fresh, table, "202506")
    after = _files(table)
    assert all(after.get(p) == t for p, t in before.items())
    got = _rows(bills_table.read_bills_table(spark, table), ["bill_id", "Billing_Month"])
    assert got == sorted([(0, "202505"), (2, ""), (3, None), (4, "x"), (90, "202506")], key=lambda t: (t[0], str(t[1])))
    bills_table.replace_bill_month(spark, fresh, table, "202506")
    assert _rows(bills_table.read_bills_table(spark, table), ["bill_id", "Billing_Month"]) == got


def test_merge_restatements_keeps_latest_and_reruns_unchanged(spark, tmp_path):
    table = str(tmp_path / "current")
    day = lambda d: dt.datetime(2025, 7, d)
    first = bills(spark, [dict(bill_id=1, Consumer_No="c1", Billing_Month="202506", extracted_at=day(1), Gas_Charges=Decimal("1.00")),
                          dict(bill_id=2, Consumer_No="c2", Billing_Month="202505", extracted_at=day(1))])
    later = bills(spark, [dict(bill_id=3, Consumer_No="c1", Billing_Month="202506", extracted_at=day(9), Gas_Charges=Decimal("9.00")),
                          dict(bill_id=4, Consumer_No="c1", Billing_Month=None, extracted_at=day(9))])
    bills_table.merge_restatements(spark, first, table)
    bills_table.merge_restatements(spark, later, table)
    bills_table.merge_restatements(spark, first, table)
    got = _rows(bills_table.read_bills_table(spark, table), ["Consumer_No", "Billing_Month", "bill_id"])
    assert got == [("c1", "202506", 3), ("c2", "202505", 2)]


def test_merge_shuffles_whole_bills_once(spark, tmp_path, monkeypatch):
    plans = []
    write = bills_table.write_months
    monkeypatch.setattr(bills_table, "write_months", lambda rows, path, **kw: (plans.append((rows, kw)), write(rows, path, **kw)))
    rows = bills(spark, [dict(bill_id=i, Consumer_No=f"c{i % 40}", Billing_Month=f"20250{i % 3 + 1}") for i in range(240)])
    bills_table.merge_restatements(spark, rows, str(tmp_path / "current"))
    (merged, kw), = plans
    shuffles = merged._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    assert shuffles + (not kw.get("grouped")) == 1
    parts = bills_table.merged_months(rows, rows_per_file=30)
    assert parts.rdd.getNumPartitions() == 9
    assert sorted(r.bill_id for r in parts.collect()) == list(range(120, 240))


def test_activity_load_checks_schema_and_passes_extras(spark, tmp_path):
    table = str(tmp_path / "activities")
    delivery = activities(spark).withColumn("crew", F.lit("night"))
    activities_table.load_field_activities(spark, delivery, table)
    activities_table.load_field_activities(spark, delivery, table)
    written = spark.read.parquet(table)
    assert written.columns == [*ACTIVITY_COLUMNS, "crew"] and written.count() == 6
    with pytest.raises(ValueError):
        activities_table.conform_delivery(delivery.drop("FA_Status"))
    mistyped = delivery.withColumn("activity_id", F.when(F.col("activity_id") == 3, "three").otherwise(F.col("activity_id").cast("string")))
    with pytest.raises(Exception, match="does not fit activity_id"):
        activities_table.conform_delivery(mistyped).collect()


def test_entry_append_is_idempotent(spark, sf001, tmp_path):
    table, quarantine = str(tmp_path / "acts"), str(tmp_path / "quarantine")
    entries = read_entries(spark, sf001)
    activities_table.append_activity_entries(spark, entries, table, quarantine)
    first = spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()
    activities_table.append_activity_entries(spark, entries, table, quarantine)
    assert (spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()) == first
    tokens = entries.select("client_token").distinct().count()
    assert first[0] + first[1] == tokens


def _submissions(spark, rows):
    """Form submissions made up for the test, from (entry_id, client_token, minute, area_cd)."""
    form = lambda area: (*[None] * 8, area, None, None, None, None, "2024-05-01", None)
    start = dt.datetime(2024, 5, 3)
    return spark.createDataFrame([(i, t, "officer", start + dt.timedelta(minutes=m), form(a)) for i, t, m, a in rows], ENTRIES)


def test_a_form_sent_again_in_a_later_delivery_adds_no_row(spark, tmp_path):
    table, quarantine = str(tmp_path / "acts"), str(tmp_path / "quarantine")
    deliveries = [
        [(1, "a", 0, "A1"), (2, "b", 1, None), (3, "c", 2, "A1")],
        [(4, "a", 900_000, "A2"), (5, "b", 5, "A2"), (6, "d", 6, "A2"), (3, "c", 2, "A1")],
        [(7, "c", 1, "A3"), (8, "d", 7, None)],
    ]
    for rows in deliveries:
        activities_table.append_activity_entries(spark, _submissions(spark, rows), table, quarantine)
    assert sorted(r.activity_id for r in spark.read.parquet(table).collect()) == [1, 3, 6]
    assert [r.entry_id for r in spark.read.parquet(quarantine).collect()] == [2]


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_a_delivery_that_stops_is_completed_by_a_rerun(spark, tmp_path, monkeypatch, stop):
    """Stopped before the activities, before the quarantine, or when all is written."""
    table, quarantine = str(tmp_path / "acts"), str(tmp_path / "quarantine")
    rows = _submissions(spark, [(1, "a", 0, "A1"), (2, "b", 1, None), (3, "c", 2, "A1"), (4, "a", 3, "A1")])
    append, calls = activities_table.append_new_ids, []

    def stopping(*args):
        if len(calls) == stop:
            raise RuntimeError("stopped")
        calls.append(args)
        append(*args)

    with monkeypatch.context() as patched:
        patched.setattr(activities_table, "append_new_ids", stopping)
        if stop < 2:
            with pytest.raises(RuntimeError):
                activities_table.append_activity_entries(spark, rows, table, quarantine)
        else:
            activities_table.append_activity_entries(spark, rows, table, quarantine)
    activities_table.append_activity_entries(spark, rows, table, quarantine)
    assert sorted(r.activity_id for r in spark.read.parquet(table).collect()) == [1, 3]
    assert [r.entry_id for r in spark.read.parquet(quarantine).collect()] == [2]


def test_jdbc_ranges_cover_every_value_and_nulls():
    preds = range_predicates("bill_id", 1, 100, 7)
    assert preds[-1] == "bill_id IS NULL"
    covering = []
    for v in range(-5, 120):
        hits = [p for p in preds[:-1] if eval(p.replace("AND", "and").replace("bill_id", str(v)))]
        covering.append(len(hits))
    assert set(covering) == {1}


def test_jdbc_settings_come_from_the_environment():
    # Connection settings made up for the test.
    url, props = connection_from_env({"DB_HOST": "db.example", "DB_NAME": "billing", "DB_USER": "u", "DB_PASS": "p"})
    assert url == "jdbc:mysql://db.example/billing" and props == {"user": "u", "password": "p"}
    with pytest.raises(ValueError):
        connection_from_env({})
