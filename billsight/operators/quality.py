"""Data checks on a billing extract: the rules a load applies and their counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsight.functions.expressions import is_blank, is_valid_month

# Rules a bill row must pass to be loaded, in the order they are reported.
LOAD_RULES = ["month_missing", "month_malformed", "area_missing"]

# Checks of the extract's quality report, in report order.
QUALITY_CHECKS = ["month_missing", "month_malformed", "area_missing", "class_missing", "repeated_row", "restated"]


def first_broken_rule() -> Column:
    """The first load rule a bill row breaks, or NULL for a valid row.

    A valid month is exactly six digits yyyyMM, MM 01 to 12, with nothing
    trimmed; AREA must be neither NULL nor ''.
    """
    return (
        F.when(is_blank("Billing_Month"), F.lit("month_missing"))
        .when(~is_valid_month("Billing_Month"), F.lit("month_malformed"))
        .when(is_blank("AREA"), F.lit("area_missing"))
    )


def rejected_bill_rows(bills: DataFrame) -> DataFrame:
    """Distinct rows breaking a load rule, with ``reason`` = the first rule broken."""
    flagged = bills.withColumn("reason", first_broken_rule())
    return flagged.where(F.col("reason").isNotNull()).distinct()


def valid_bill_rows(bills: DataFrame) -> DataFrame:
    """Distinct rows passing every load rule."""
    return bills.where(first_broken_rule().isNull()).distinct()


def bill_validation_summary(bills: DataFrame) -> DataFrame:
    """Six rows (check, row_count): how many extract rows fail each check.

    Row checks count rows as stored. 'repeated_row' counts the extra copies
    of whole-row repeats (copies share their bill_id); 'restated' counts rows
    whose (Consumer_No, Billing_Month) holds more than one bill_id.
    """
    month_blank = is_blank("Billing_Month")
    row_checks = bills.agg(
        F.count_if(month_blank).alias("month_missing"),
        F.count_if(~month_blank & ~is_valid_month("Billing_Month")).alias("month_malformed"),
        F.count_if(is_blank("AREA")).alias("area_missing"),
        F.count_if(is_blank("Cust_Cl_Cd")).alias("class_missing"),
        (F.count(F.lit(1)) - F.count_distinct("bill_id")).alias("repeated_row"),
    )
    per_key = bills.groupBy("Consumer_No", "Billing_Month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("bill_id").alias("ids")
    )
    restated = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("ids") > 1, F.col("rows"))), F.lit(0)).alias("restated")
    )
    long_rows = row_checks.unpivot([], QUALITY_CHECKS[:5], "check", "row_count")
    long_restated = restated.unpivot([], ["restated"], "check", "row_count")
    return long_rows.unionByName(long_restated).select("check", F.col("row_count").cast("bigint"))


# Lateness buckets of a bill extract, in days after its month's last day.
LATENESS_BUCKETS = [
    ("before_month_end", None, -1),
    ("0-5", 0, 5),
    ("6-30", 6, 30),
    ("31-90", 31, 90),
    ("91-200", 91, 200),
    ("over_200", 201, None),
]


def late_bill_arrivals(bills: DataFrame) -> DataFrame:
    """Distinct bills per valid month and lateness bucket (days from month end to extract).

    Sizes the window that late rows need in the streaming jobs. Whole-row
    repeats count once.
    """
    month_end = F.last_day(F.try_to_date(F.concat(F.col("Billing_Month"), F.lit("01")), "yyyyMMdd"))
    days = F.datediff(F.to_date("extracted_at"), month_end)
    bucket = F.lit(None).cast("string")
    for name, lo, hi in reversed(LATENESS_BUCKETS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= F.lit(lo))
        if hi is not None:
            cond = cond & (days <= F.lit(hi))
        bucket = F.when(cond, F.lit(name)).otherwise(bucket)
    valid = bills.where(is_valid_month("Billing_Month")).select("bill_id", "Billing_Month", "extracted_at").distinct()
    return valid.groupBy("Billing_Month", bucket.alias("lateness")).agg(F.count(F.lit(1)).alias("bills"))


def area_code_key(c: str) -> Column:
    """An area code with surrounding blanks and leading zeros removed."""
    return F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), r"^0+", "")


def area_code_variants(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Area codes that differ only by blanks or leading zeros, with rows on each side.

    The area join compares codes exactly, so each extra spelling splits an
    area's activities from its bills. One row per spelling of every key that
    has more than one spelling across both tables.
    """
    acts = (
        activities.where(F.col("Area_Cd").isNotNull())
        .groupBy(F.col("Area_Cd").alias("area_code"))
        .agg(F.count(F.lit(1)).alias("activity_rows"))
    )
    bls = bills.where(F.col("AREA").isNotNull()).groupBy(F.col("AREA").alias("area_code")).agg(
        F.count(F.lit(1)).alias("bill_rows")
    )
    codes = acts.join(bls, "area_code", "full_outer").select(
        area_code_key("area_code").alias("area_key"),
        "area_code",
        F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
        F.coalesce("bill_rows", F.lit(0)).cast("bigint").alias("bill_rows"),
    )
    spellings = codes.groupBy("area_key").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1)
    return codes.join(spellings.select("area_key"), "area_key", "left_semi")


def restated_bill_changes(bills: DataFrame) -> DataFrame:
    """Each version of every restated bill, in extract order, with its changes.

    A bill is restated when its (Consumer_No, Billing_Month) holds more than
    one bill_id; NULL months are left out and whole-row repeats count once.
    Versions are numbered from 1 by (extracted_at, bill_id); the changes are
    from the previous version (NULL for the first, or when either is NULL).
    """
    versions = (
        bills.where(F.col("Billing_Month").isNotNull())
        .select("Consumer_No", "Billing_Month", "bill_id", "extracted_at", "Gas_Charges", "Total_Net_Bill")
        .distinct()
    )
    restated = (
        versions.groupBy("Consumer_No", "Billing_Month")
        .agg(F.count_distinct("bill_id").alias("ids"))
        .where(F.col("ids") > 1)
        .select("Consumer_No", "Billing_Month")
    )
    kept = versions.join(restated, ["Consumer_No", "Billing_Month"], "left_semi")
    order = Window.partitionBy("Consumer_No", "Billing_Month").orderBy("extracted_at", "bill_id")
    return kept.select(
        "Consumer_No",
        "Billing_Month",
        F.row_number().over(order).cast("int").alias("version"),
        "bill_id",
        "extracted_at",
        "Gas_Charges",
        (F.col("Gas_Charges") - F.lag("Gas_Charges").over(order)).alias("gas_change"),
        "Total_Net_Bill",
        (F.col("Total_Net_Bill") - F.lag("Total_Net_Bill").over(order)).alias("net_change"),
    )
