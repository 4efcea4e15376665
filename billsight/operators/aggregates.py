"""Report aggregates over activity-bill pairs, computed without building the pairs.

Every report metric is a count, sum or average over the pairs of the area
join. Because each filter touches one table only, the aggregates can be
taken on each side first and combined after joining the two small results
(eager aggregation, Yan and Larson, VLDB 1995):

1. activities, filtered, grouped by area and the output labels: weight ``w``;
2. bills, filtered, grouped by area and the output bill keys: row count ``n``,
   and for each measure the sum and the count of non-NULL values;
3. join the two on area and group by the output keys:
   ``COUNT(*) = sum(w*n)``, ``SUM(x) = sum(w*sum_x)``,
   ``AVG(x) = sum(w*sum_x) / sum(w*count_x)``.

The pairs grow with the product of the tables (80.9 million in the
scale-0.1 sample tables, of which the busiest area alone contributes 47.8
million), while both partial results are bounded by the number of areas
times the number of groups.
Map-side partial aggregation keeps a hot area from loading one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsight.operators.filters import ReportFilters, apply_activity_filters
from billsight.schema import (
    CHART_METRICS,
    LABEL_PATH,
    LEVELS,
    SUMMARY_METRICS,
    Metric,
    level_named,
    measure_type,
)

PAIRS = "pairs"


def _sum_col(measure: str) -> str:
    return f"sum__{measure}"


def _cnt_col(measure: str) -> str:
    return f"cnt__{measure}"


def pair_totals(
    activities: DataFrame,
    bills: DataFrame,
    activity_keys: Sequence[str] = (),
    bill_keys: Sequence[str] = (),
    measures: Sequence[str] = (),
    with_counts: bool = True,
) -> DataFrame:
    """Totals over the area-join pairs, grouped by activity and bill keys.

    Returns the keys, ``pairs`` (the pair count) and, per measure, the sum
    over pairs (``sum__<m>``, NULL when no value is present) and, when
    ``with_counts``, the number of pairs with a non-NULL value (``cnt__<m>``).
    ``activities`` and ``bills`` should already carry their filters.
    """
    activity_keys = list(activity_keys)
    bill_keys = list(bill_keys)
    acts = (
        activities.where(F.col("Area_Cd").isNotNull())
        .groupBy("Area_Cd", *activity_keys)
        .agg(F.count(F.lit(1)).alias("w"))
    )
    bill_aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        bill_aggs.append(F.sum(m).alias(_sum_col(m)))
        if with_counts:
            bill_aggs.append(F.count(m).alias(_cnt_col(m)))
    bls = bills.where(F.col("AREA").isNotNull()).groupBy("AREA", *bill_keys).agg(*bill_aggs)

    joined = acts.join(bls, acts["Area_Cd"] == bls["AREA"], "inner")
    w = F.col("w")
    out_aggs = [F.sum(w * F.col("n")).alias(PAIRS)]
    for m in measures:
        out_aggs.append(F.sum(w * F.col(_sum_col(m))).alias(_sum_col(m)))
        if with_counts:
            out_aggs.append(F.sum(w * F.col(_cnt_col(m))).alias(_cnt_col(m)))
    return joined.groupBy(*activity_keys, *bill_keys).agg(*out_aggs)


def reaggregate(totals: DataFrame, measures: Sequence[str], with_counts: bool = True) -> list[Column]:
    """Aggregates that merge pair totals further (for rollups and grouping sets)."""
    aggs = [F.sum(PAIRS).alias(PAIRS)]
    for m in measures:
        aggs.append(F.sum(_sum_col(m)).alias(_sum_col(m)))
        if with_counts:
            aggs.append(F.sum(_cnt_col(m)).alias(_cnt_col(m)))
    return aggs


def metric_column(metric: Metric) -> Column:
    """A report metric from pair totals; a sum or mean of no values is 0."""
    if metric.kind == "count":
        return F.coalesce(F.col(PAIRS), F.lit(0)).cast("bigint").alias(metric.name)
    dtype = measure_type(metric.source)
    total = F.col(_sum_col(metric.source))
    if metric.kind == "sum":
        out_type = f"decimal(38,{dtype.scale})"
        return F.coalesce(total.cast(out_type), F.lit(0).cast(out_type)).alias(metric.name)
    mean = F.try_divide(total.cast("double"), F.col(_cnt_col(metric.source)).cast("double"))
    return F.coalesce(mean, F.lit(0.0)).alias(metric.name)


def _measures_of(metrics: Sequence[Metric]) -> list[str]:
    return sorted({m.source for m in metrics if m.source})


def _filtered(activities: DataFrame, bills: DataFrame, filters: ReportFilters) -> tuple[DataFrame, DataFrame]:
    return apply_activity_filters(activities, filters), bills.where(filters.bill_predicate())


def summary(activities: DataFrame, bills: DataFrame, filters: ReportFilters, level: str = "region") -> DataFrame:
    """The 13 summary metrics grouped by the label path down to ``level``.

    Labels below the level are NULL; NULL, '' and each spelling are separate
    groups, and equal labels under different parents stay apart. Sorted by
    the path, NULLs first. No pairs give no rows.
    """
    depth = LEVELS.index(level_named(level)) + 1
    keys = LABEL_PATH[:depth]
    acts, bls = _filtered(activities, bills, filters)
    totals = pair_totals(acts, bls, keys, (), _measures_of(SUMMARY_METRICS), True)
    padded = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in LABEL_PATH]
    return totals.select(*padded, *[metric_column(m) for m in SUMMARY_METRICS]).orderBy(*keys)


def summary_all_levels(activities: DataFrame, bills: DataFrame, filters: ReportFilters) -> DataFrame:
    """All five summary levels in one result, from one pass over the pairs.

    Totals are taken once by the full label path, then rolled up; the rollup
    runs over that small table. ``level`` is 1 (unit) to 5 (area).
    """
    acts, bls = _filtered(activities, bills, filters)
    measures = _measures_of(SUMMARY_METRICS)
    by_path = pair_totals(acts, bls, LABEL_PATH, (), measures, True)
    rolled = by_path.rollup(*LABEL_PATH).agg(*reaggregate(by_path, measures), F.grouping_id().alias("gid"))
    # grouping_id sets one bit per rolled-up label; the grand total has all five.
    depth = F.lit(len(LABEL_PATH)) - F.bit_count(F.col("gid"))
    return rolled.where(F.col("gid") != F.lit(2 ** len(LABEL_PATH) - 1)).select(
        depth.cast("int").alias("level"), *LABEL_PATH, *[metric_column(m) for m in SUMMARY_METRICS]
    )


def summary_every_month(activities: DataFrame, bills: DataFrame, level: str = "region") -> DataFrame:
    """Summary metrics by billing month and label path, for every non-blank month."""
    depth = LEVELS.index(level_named(level)) + 1
    keys = LABEL_PATH[:depth]
    bls = bills.where(F.col("Billing_Month").isNotNull() & (F.col("Billing_Month") != F.lit("")))
    totals = pair_totals(activities, bls, keys, ["Billing_Month"], _measures_of(SUMMARY_METRICS), True)
    return totals.select("Billing_Month", *keys, *[metric_column(m) for m in SUMMARY_METRICS])


def chart_totals(activities: DataFrame, bills: DataFrame, filters: ReportFilters, level: str = "Region_Descr") -> DataFrame:
    """The nine chart metrics grouped by one label alone.

    Equal labels under different parents merge. After grouping, a NULL label
    becomes 'All' (a real 'All' stays a separate row); '' stays ''. Sorted by
    ``group_name``.
    """
    label = level_named(level).label
    acts, bls = _filtered(activities, bills, filters)
    totals = pair_totals(acts, bls, [label], (), _measures_of(CHART_METRICS), False)
    group_name = F.coalesce(F.col(label), F.lit("All")).alias("group_name")
    return totals.select(group_name, *[metric_column(m) for m in CHART_METRICS]).orderBy("group_name")


def chart_totals_all_levels(activities: DataFrame, bills: DataFrame, filters: ReportFilters) -> DataFrame:
    """Chart totals for each of the five labels, as grouping sets over one pass."""
    acts, bls = _filtered(activities, bills, filters)
    measures = _measures_of(CHART_METRICS)
    by_path = pair_totals(acts, bls, LABEL_PATH, (), measures, False)
    sets = [[F.col(label)] for label in LABEL_PATH]
    grouped = by_path.groupingSets(sets, *LABEL_PATH).agg(
        *reaggregate(by_path, measures, False), F.grouping_id().alias("gid")
    )
    # Exactly one label is kept per set: its bit is the only one clear in gid.
    full = 2 ** len(LABEL_PATH) - 1
    level_name = F.lit(None).cast("string")
    group_label = F.lit(None).cast("string")
    for i, label in enumerate(LABEL_PATH):
        bit = 2 ** (len(LABEL_PATH) - 1 - i)
        kept = F.col("gid") == F.lit(full - bit)
        level_name = F.when(kept, F.lit(label)).otherwise(level_name)
        group_label = F.when(kept, F.col(label)).otherwise(group_label)
    return grouped.select(
        level_name.alias("level"),
        F.coalesce(group_label, F.lit("All")).alias("group_name"),
        *[metric_column(m) for m in CHART_METRICS],
    )


def chart_totals_every_month(activities: DataFrame, bills: DataFrame, level: str = "Region_Descr") -> DataFrame:
    """Chart totals by billing month and one label, for every non-blank month."""
    label = level_named(level).label
    bls = bills.where(F.col("Billing_Month").isNotNull() & (F.col("Billing_Month") != F.lit("")))
    totals = pair_totals(activities, bls, [label], ["Billing_Month"], _measures_of(CHART_METRICS), False)
    return totals.select(
        "Billing_Month",
        F.coalesce(F.col(label), F.lit("All")).alias("group_name"),
        *[metric_column(m) for m in CHART_METRICS],
    )


def detail_count(activities: DataFrame, bills: DataFrame, filters: ReportFilters) -> DataFrame:
    """Number of pairs in the detail report: always one row, 0 when none."""
    acts, bls = _filtered(activities, bills, filters)
    totals = pair_totals(acts, bls)
    return totals.agg(F.coalesce(F.sum(PAIRS), F.lit(0)).cast("bigint").alias("total"))


def detail_counts_by_month_class(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Pair counts for every (billing month, customer class), values as stored."""
    totals = pair_totals(activities, bills, (), ["Billing_Month", "Cust_Cl_Cd"])
    return totals.select("Billing_Month", "Cust_Cl_Cd", F.col(PAIRS).cast("bigint").alias("pair_count"))


def join_fanout_by_area(activities: DataFrame, bills: DataFrame, month: str) -> DataFrame:
    """Per area, activity rows, bill rows of the month, and the pairs they make."""
    acts = activities.where(F.col("Area_Cd").isNotNull()).groupBy(F.col("Area_Cd").alias("area_code")).agg(
        F.count(F.lit(1)).alias("activity_rows")
    )
    bls = (
        bills.where((F.col("Billing_Month") == F.lit(month)) & F.col("AREA").isNotNull())
        .groupBy(F.col("AREA").alias("area_code"))
        .agg(F.count(F.lit(1)).alias("bill_rows"))
    )
    return acts.join(bls, "area_code", "inner").select(
        "area_code",
        "activity_rows",
        "bill_rows",
        (F.col("activity_rows") * F.col("bill_rows")).alias("pair_rows"),
    )
