"""A stored summary that answers every report filter set without touching bills or activities.

One row per month, class and geographic path holds the sums over the
activity-bill pairs, and how many pairs have a value, so rows can be added up
to any report. It grows with the number of paths, not of bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsight.operators.aggregates import metric_column, pair_totals
from billsight.operators.filters import ReportFilters, apply_activity_filters
from billsight.schema import CHART_METRICS, LABEL_PATH, LEVELS, SUMMARY_METRICS, level_named, measure_type

_KEYS = ["Billing_Month", "Cust_Cl_Cd", *(c for lv in LEVELS for c in (lv.code, lv.label))]
_SUMS = {m.source: m for m in CHART_METRICS if m.source}
# Measures that a report also shows as a mean, which needs the number of values.
_AVERAGED = [m.source for m in SUMMARY_METRICS if m.kind == "avg"]

STORED = T.StructType(
    [T.StructField(c, T.StringType()) for c in _KEYS]
    + [T.StructField(m.name, T.DecimalType(38, measure_type(m.source).scale) if m.source else T.LongType()) for m in CHART_METRICS]
    + [T.StructField(f"{m}_Values", T.LongType()) for m in _AVERAGED]
)


def summary_rows(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """The stored summary of these activities and bills; NULL, '' and every spelling stay apart."""
    keyed = activities.withColumn("own_area", F.col("Area_Cd"))
    paths = ["own_area" if c == "Area_Cd" else c for c in _KEYS[2:]]
    totals = pair_totals(keyed, bills, paths, _KEYS[:2], list(_SUMS)).withColumnRenamed("own_area", "Area_Cd")
    values = [F.coalesce(F.col(f"cnt__{m}"), F.lit(0)).cast("bigint").alias(f"{m}_Values") for m in _AVERAGED]
    return totals.select(*_KEYS, *map(metric_column, CHART_METRICS), *values)


def report_from_stored(stored: DataFrame, filters: ReportFilters, level: str = "region") -> DataFrame:
    """The summary report of a filter set, as ``aggregates.summary`` gives it, from stored rows."""
    keys = LABEL_PATH[: LEVELS.index(level_named(level)) + 1]
    rows = apply_activity_filters(stored.where(filters.bill_predicate()), filters)
    sums = [F.sum(m.name).alias("pairs" if m.kind == "count" else f"sum__{m.source}") for m in CHART_METRICS]
    totals = rows.groupBy(*keys).agg(*sums, *(F.sum(f"{m}_Values").alias(f"cnt__{m}") for m in _AVERAGED))
    padded = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in LABEL_PATH]
    return totals.select(*padded, *map(metric_column, SUMMARY_METRICS)).orderBy(*keys)
