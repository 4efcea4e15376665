"""Input that is nearly right: a month with a line break, values that lose part in a cast, lists without entries."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from billsight.functions.expressions import is_valid_month
from billsight.operators.quality import late_bill_arrivals
from billsight.session import work_path
from billsight.sources.activities_table import conform_delivery
from billsight.sources.tables import read_activities


def test_a_month_with_a_line_break_is_invalid(spark):
    bills = spark.createDataFrame([(1, "202405\n"), (2, "202405")], "bill_id long, Billing_Month string")
    assert [r.bill_id for r in bills.where(is_valid_month("Billing_Month")).collect()] == [2]
    late = late_bill_arrivals(bills.withColumn("extracted_at", F.lit("2024-06-02 00:00:00").cast("timestamp")))
    assert [tuple(r) for r in late.collect()] == [("202405", "0-5", 1)]


@pytest.mark.parametrize(("column", "value"), [("activity_id", "1.5D"), ("Activity_Date", "timestamp'2024-06-02 10:30:00'")])
def test_a_delivery_that_would_lose_part_of_a_value_fails(spark, sf001, column, value):
    with pytest.raises(Exception, match="does not fit"):
        conform_delivery(read_activities(spark, sf001).limit(3).withColumn(column, F.expr(value))).collect()


def test_a_session_without_settings_gets_one_work_folder(tmp_path):
    code = (
        "from billsight.session import build_session, work_path\n"
        "spark = build_session('local[1]')\n"
        "a, b = work_path(spark, 'x'), work_path(spark, 'x')\n"
        "spark.range(3).write.parquet(a)\n"
        "assert a != b and a.rsplit('/', 1)[0] == b.rsplit('/', 1)[0]\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
