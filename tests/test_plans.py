"""Plan shape: filters reach the scan, aggregates sit below the join, no Python or cross products."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal
from billsight.plans import detail, options, summaries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_summary_pushes_month_and_class_into_the_scan(spark, sf001):
    plan = _plan(summaries.summary_by_region(spark, sf001))
    assert "EqualTo(Billing_Month,202406)" in plan
    assert "EqualTo(Cust_Cl_Cd,DOM)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_summary_reads_only_needed_columns(spark, sf001):
    plan = _plan(summaries.summary_by_unit(spark, sf001))
    activity_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<Unit_Descr")]
    assert activity_schema and "Description" not in activity_schema[0]


def test_summary_aggregates_each_side_before_the_join(spark, sf001):
    plan = _plan(summaries.summary_by_area(spark, sf001))
    initial = plan.split("== Initial Plan ==")[-1].split("\n\n")[0]
    join_line = next(i for i, line in enumerate(initial.splitlines()) if "Join" in line)
    below = "\n".join(initial.splitlines()[join_line:])
    assert below.count("HashAggregate") >= 4


def test_options_use_a_semi_join(spark, sf001):
    plan = _plan(options.region_options(spark, sf001))
    assert "LeftSemi" in plan
    assert "EqualTo(Unit_Cd,U2)" in plan


def test_option_lists_scan_the_activities_once(spark, sf001):
    from billsight.operators.options import option_lists
    from billsight.sources.tables import read_activities, read_bills

    plan = _plan(option_lists(read_activities(spark, sf001), read_bills(spark, sf001), "202406"))
    assert sum("Unit_Descr:string" in line for line in plan.splitlines() if "ReadSchema" in line) == 1


def test_pair_join_is_an_equi_join(spark, sf001):
    plan = _plan(detail.join_by_area(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<bill_id:bigint,AREA:string>" in plan


def test_chart_left_join_becomes_inner(spark, sf001):
    plan = _plan(detail.chart_join_rows(spark, sf001))
    assert "LeftOuter" not in plan.split("== Initial Plan ==")[-1]


def test_month_read_of_the_bills_table_prunes_partitions(spark, sf001, tmp_path):
    from billsight.sources.bills_table import read_bills_table, write_bills_table
    from billsight.sources.tables import read_bills

    table = str(tmp_path / "bills")
    write_bills_table(read_bills(spark, sf001), table)
    plan = _plan(read_bills_table(spark, table, month="202406"))
    assert "PartitionFilters: [isnotnull(billing_period" in plan and "202406" in plan
