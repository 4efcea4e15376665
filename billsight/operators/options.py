"""Drop-down option lists of the report form, and the geographic drill-down.

Lists are distinct values, sorted, capped at 100. Geographic lists keep the
activities whose area has a qualifying bill (a semi-join, with the bill side
first reduced to distinct areas), then take the distinct (code, label) pairs
under the immediate parent. The cap is a top-k: Spark keeps at most 100 rows
per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billsight.functions.expressions import is_present
from billsight.operators.filters import ReportFilters, non_blank
from billsight.operators.joins import join_area_semi
from billsight.schema import CODE_PATH, LABEL_PATH, LEVELS, OPTION_LIMIT, level_named


def billing_months(bills: DataFrame, limit: int = OPTION_LIMIT) -> DataFrame:
    """Distinct non-blank billing months, newest first as text."""
    return (
        non_blank(bills.select("Billing_Month"), "Billing_Month")
        .distinct()
        .orderBy(F.col("Billing_Month").desc())
        .limit(limit)
    )


def customer_classes(bills: DataFrame, limit: int = OPTION_LIMIT) -> DataFrame:
    """Distinct non-blank customer classes over all months, ascending as text."""
    return (
        non_blank(bills.select("Cust_Cl_Cd"), "Cust_Cl_Cd")
        .distinct()
        .orderBy("Cust_Cl_Cd")
        .limit(limit)
    )


def activities_with_bills(activities: DataFrame, bills: DataFrame, month: str | None, cust_class: str | None = None) -> DataFrame:
    """Activities whose area has a bill of the month (and class, when given); each once."""
    bill_set = bills.where(ReportFilters(month, cust_class).bill_predicate())
    return join_area_semi(activities, bill_set)


def level_options(
    activities: DataFrame,
    bills: DataFrame,
    level: str,
    month: str | None,
    parent_code: str | None = None,
    cust_class: str | None = None,
    limit: int = OPTION_LIMIT,
) -> DataFrame:
    """Distinct (code, label) options at ``level`` with a bill in the month.

    Below the unit level only the immediate parent's code is tested. A missing
    month or parent gives an empty list. Sorted by label, then code.
    """
    lv = level_named(level)
    depth = LEVELS.index(lv)
    empty = activities.select(lv.code, lv.label).limit(0)
    if month in (None, ""):
        return empty
    if depth > 0:
        if parent_code in (None, ""):
            return empty
        activities = activities.where(F.col(LEVELS[depth - 1].code) == F.lit(parent_code))
    kept = activities_with_bills(activities, bills, month, cust_class)
    return (
        non_blank(kept.select(lv.code, lv.label), lv.code, lv.label)
        .distinct()
        .orderBy(lv.label, lv.code)
        .limit(limit)
    )


def drilldown_paths_by_month(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Every (month, geographic path) the drill-down can offer, with no cap.

    The join runs between distinct (month, area) pairs of the bills and
    distinct (area, path) rows of the activities, both reduced first.
    """
    months = (
        bills.where(is_present("Billing_Month") & F.col("AREA").isNotNull())
        .select("Billing_Month", "AREA")
        .distinct()
    )
    path_cols = [c for lv in LEVELS for c in (lv.code, lv.label)]
    paths = activities.where(F.col("Area_Cd").isNotNull()).select(*path_cols).distinct()
    return (
        months.join(paths, months["AREA"] == paths["Area_Cd"], "inner")
        .select("Billing_Month", *path_cols)
        .distinct()
    )


def option_lists(activities: DataFrame, bills: DataFrame, month: str, limit: int = OPTION_LIMIT) -> DataFrame:
    """All form option lists in one long frame: (list, value, label, parent_code).

    'month' and 'class' hold distinct non-blank values; each geographic list
    holds distinct (code, label, parent code) of activities billed in the
    month. Each list keeps, per parent, its first ``limit`` options in list
    order; Spark applies the per-parent limit before the shuffle.
    """
    month_opts = billing_months(bills, limit).select(
        F.lit("month").alias("list"),
        F.col("Billing_Month").alias("value"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("parent_code"),
    )
    class_opts = customer_classes(bills, limit).select(
        F.lit("class").alias("list"),
        F.col("Cust_Cl_Cd").alias("value"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("parent_code"),
    )
    kept = activities_with_bills(activities, bills, month)
    # One scan gives the options of all levels: each path is taken apart into five.
    paths = kept.select(*CODE_PATH, *LABEL_PATH).distinct()
    parents = [F.lit(None).cast("string"), *map(F.col, CODE_PATH)]
    options = [
        F.struct(F.lit(lv.name).alias("list"), F.col(lv.code).alias("value"), F.col(lv.label).alias("label"), parent.alias("parent_code"))
        for lv, parent in zip(LEVELS, parents, strict=False)
    ]
    levels = non_blank(paths.select(F.inline(F.array(*options))), "value", "label").distinct()
    rank = F.row_number().over(Window.partitionBy("list", "parent_code").orderBy("label", "value"))
    capped = levels.withColumn("rank", rank).where(F.col("rank") <= F.lit(limit)).drop("rank")
    return month_opts.unionByName(class_opts).unionByName(capped)


def unique_accounts_by_level(activities: DataFrame, bills: DataFrame, month: str, level: str = "unit") -> DataFrame:
    """Distinct non-NULL accounts among activities billed in the month, per label path."""
    depth = LEVELS.index(level_named(level)) + 1
    keys = LABEL_PATH[:depth]
    kept = activities_with_bills(activities, bills, month)
    return kept.groupBy(*keys).agg(F.count_distinct("Account_ID").alias("Unique_Accounts"))


def unique_accounts_all_levels(activities: DataFrame, bills: DataFrame, month: str) -> DataFrame:
    """Exact distinct accounts at all five label levels in one pass.

    Activities billed in the month are rolled up over the label path; level
    is 1 (unit) to 5 (area) and labels below it are NULL. The distinct count
    is taken per (group, account) before the final count, so a busy group
    never gathers its accounts in one task.
    """
    kept = activities_with_bills(activities, bills, month)
    rolled = kept.rollup(*LABEL_PATH).agg(
        F.count_distinct("Account_ID").alias("Unique_Accounts"), F.grouping_id().alias("gid")
    )
    depth = F.lit(len(LABEL_PATH)) - F.bit_count(F.col("gid"))
    return rolled.where(F.col("gid") != F.lit(2 ** len(LABEL_PATH) - 1)).select(
        depth.cast("int").alias("level"), *LABEL_PATH, F.col("Unique_Accounts").cast("bigint")
    )


def approx_unique_accounts_all_levels(activities: DataFrame, bills: DataFrame, month: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts at all five label levels in one rollup.

    Each group keeps a fixed-size HyperLogLog++ sketch (relative standard
    deviation ``rsd``) that merges map-side, so no group ever holds its
    accounts; the set of groups is exact.
    """
    kept = activities_with_bills(activities, bills, month)
    rolled = kept.rollup(*LABEL_PATH).agg(
        F.approx_count_distinct("Account_ID", rsd).alias("Unique_Accounts"), F.grouping_id().alias("gid")
    )
    depth = F.lit(len(LABEL_PATH)) - F.bit_count(F.col("gid"))
    return rolled.where(F.col("gid") != F.lit(2 ** len(LABEL_PATH) - 1)).select(
        depth.cast("int").alias("level"), *LABEL_PATH, F.col("Unique_Accounts").cast("bigint")
    )


def approx_unique_accounts(
    activities: DataFrame, bills: DataFrame, month: str, level: str = "area", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct accounts per label path (HyperLogLog++, relative std. dev. ``rsd``).

    The set of groups is exact; only the counts are estimates. At rsd 0.01 an
    error of 5% lies five standard deviations out.
    """
    depth = LEVELS.index(level_named(level)) + 1
    keys = LABEL_PATH[:depth]
    kept = activities_with_bills(activities, bills, month)
    return kept.groupBy(*keys).agg(F.approx_count_distinct("Account_ID", rsd).alias("Unique_Accounts"))


def hierarchy_label_conflicts(activities: DataFrame) -> DataFrame:
    """Codes whose label or parent code is not unique, per level.

    NULL and '' count as values when present. The five levels are stacked
    into one long frame so one aggregation covers them all.
    """
    stacked = None
    for i, lv in enumerate(LEVELS):
        parent = F.col(CODE_PATH[i - 1]) if i > 0 else F.lit(None).cast("string")
        frame = activities.where(F.col(lv.code).isNotNull()).select(
            F.lit(lv.name).alias("level"),
            F.col(lv.code).alias("code"),
            F.col(lv.label).alias("label"),
            parent.alias("parent"),
            F.lit(i > 0).alias("has_parent"),
        )
        stacked = frame if stacked is None else stacked.unionByName(frame)
    distinct_values = stacked.distinct()

    def distinct_count(c: str):
        # count_distinct skips NULL, so a present NULL adds one.
        return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))

    counted = distinct_values.groupBy("level", "code").agg(
        distinct_count("label").alias("label_count"),
        F.when(F.first("has_parent"), distinct_count("parent")).otherwise(F.lit(0)).alias("parent_count"),
    )
    return counted.where((F.col("label_count") > 1) | (F.col("parent_count") > 1)).select(
        "level", "code", F.col("label_count").cast("bigint"), F.col("parent_count").cast("bigint")
    )


def area_match_report(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Each non-NULL area code with its activity and bill row counts, and which side has it."""
    acts = (
        activities.where(F.col("Area_Cd").isNotNull())
        .groupBy(F.col("Area_Cd").alias("area_code"))
        .agg(F.count(F.lit(1)).alias("activity_rows"))
    )
    bls = (
        bills.where(F.col("AREA").isNotNull())
        .groupBy(F.col("AREA").alias("area_code"))
        .agg(F.count(F.lit(1)).alias("bill_rows"))
    )
    joined = acts.join(bls, "area_code", "full_outer")
    status = (
        F.when(F.col("activity_rows").isNotNull() & F.col("bill_rows").isNotNull(), F.lit("both"))
        .when(F.col("activity_rows").isNotNull(), F.lit("activities_only"))
        .otherwise(F.lit("bills_only"))
    )
    return joined.select(
        "area_code",
        F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
        F.coalesce("bill_rows", F.lit(0)).cast("bigint").alias("bill_rows"),
        status.alias("status"),
    )
