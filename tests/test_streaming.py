"""Streams fed slice by slice, stopped and restarted, equal their batch counterparts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billsight.operators import aggregates
from billsight.operators.entries import accepted_activities, quarantined_forms
from billsight.operators.restatements import current_versions
from billsight.schema import ACTIVITY_COLUMNS
from billsight.sources.tables import read_activities, read_bills, read_entries
from billsight.streaming import bills as bill_streams
from billsight.streaming.entries import start_entry_intake
from fixture_tables import bills


def _feed(df, time_col, landing, start, parts=3, restart_after=1):
    """Land time-ordered slices one at a time; stop and restart the query once."""
    seconds = F.col(time_col).cast("double")
    cuts = df.select(seconds.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    query = None
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (seconds > lo)
        if hi is not None:
            cond = cond & (seconds <= hi)
        df.where(cond).write.mode("append").parquet(landing)
        query = query or start()
        query.processAllAvailable()
        if i == restart_after:
            query.stop()
            query = None
    if query is not None:
        query.stop()


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_entry_stream_equals_batch_intake(spark, sf001, tmp_path):
    entries = read_entries(spark, sf001)
    table, quarantine, tokens = str(tmp_path / "acts"), str(tmp_path / "quarantine"), str(tmp_path / "tokens")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    _feed(entries, "submitted_at", landing, lambda: start_entry_intake(spark, landing, table, quarantine, tokens, ckpt))
    got = spark.read.parquet(table)
    assert _rows(got, ACTIVITY_COLUMNS) == _rows(accepted_activities(entries), ACTIVITY_COLUMNS)
    assert _rows(spark.read.parquet(quarantine), ["entry_id", "reason"]) == _rows(quarantined_forms(entries), ["entry_id", "reason"])


def test_region_stream_equals_batch_summary(spark, sf001, tmp_path):
    acts, bls = read_activities(spark, sf001), read_bills(spark, sf001)
    result, landing, ckpt = str(tmp_path / "result"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    _feed(bls, "extracted_at", landing, lambda: bill_streams.start_region_summary(spark, landing, acts, result, ckpt))
    cols = ["Billing_Month", "Unit_Descr", "Region_Descr", "Total_Records", "Total_Gas_Charges", "Total_Net_Bill"]
    want = aggregates.summary_every_month(acts, bls, "region")
    assert _rows(spark.read.parquet(result), cols) == _rows(want, cols)


def test_current_totals_follow_restatements(spark, tmp_path):
    day = lambda d: dt.datetime(2025, 7, d)
    early = bills(spark, [
        dict(bill_id=1, Consumer_No="c1", Billing_Month="202506", Cust_Cl_Cd="DOM", extracted_at=day(1), Gas_Charges=Decimal("10.00")),
        dict(bill_id=2, Consumer_No="c2", Billing_Month="202506", Cust_Cl_Cd="DOM", extracted_at=day(2), Gas_Charges=None),
    ])
    late = bills(spark, [
        dict(bill_id=3, Consumer_No="c1", Billing_Month="202506", Cust_Cl_Cd="COM", extracted_at=day(20), Gas_Charges=Decimal("7.50")),
        dict(bill_id=3, Consumer_No="c1", Billing_Month="202506", Cust_Cl_Cd="COM", extracted_at=day(20), Gas_Charges=Decimal("7.50")),
    ])
    landing, current, result, ckpt = (str(tmp_path / n) for n in ("landing", "current", "result", "ckpt"))
    query = None
    for i, batch in enumerate([early, late]):
        batch.write.mode("append").parquet(landing)
        query = bill_streams.start_current_bill_totals(spark, landing, current, result, ckpt)
        query.processAllAvailable()
        query.stop()
    got = _rows(bill_streams.read_current_bill_totals(spark, result), ["Billing_Month", "Cust_Cl_Cd", "bills", "gas_charges"])
    assert got == [("202506", "COM", 1, Decimal("7.50")), ("202506", "DOM", 1, Decimal("0.00"))]


def test_current_totals_stream_equals_batch(spark, sf001, tmp_path):
    bls = read_bills(spark, sf001)
    landing, current, result, ckpt = (str(tmp_path / n) for n in ("landing", "current", "result", "ckpt"))
    _feed(bls, "extracted_at", landing, lambda: bill_streams.start_current_bill_totals(spark, landing, current, result, ckpt))
    want = bill_streams.month_class_totals(current_versions(bls)).drop("billing_period")
    cols = ["Billing_Month", "Cust_Cl_Cd", "bills", "gas_charges", "total_scm"]
    assert _rows(bill_streams.read_current_bill_totals(spark, result), cols) == _rows(want, cols)
