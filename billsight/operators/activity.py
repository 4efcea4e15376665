"""Field-activity reports: status counts for the dashboard, and activity without billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsight.functions.expressions import is_present
from billsight.schema import LABEL_PATH

# A consumer number as billing writes it: ten digits. Field officers
# sometimes write a hyphen after the first two; prospects are 'P-' numbers.
CONSUMER_NUMBER_PATTERN = r"^[0-9]{10}$"


def activity_status_by_area(activities: DataFrame) -> DataFrame:
    """Activities per label path, activity month (yyyyMM), status and type.

    Activities without a date are left out; the placeholder date 1900-01-01
    is kept as month 190001 so it stays visible.
    """
    dated = activities.where(F.col("Activity_Date").isNotNull())
    return dated.groupBy(
        *LABEL_PATH,
        F.date_format("Activity_Date", "yyyyMM").alias("Activity_Month"),
        "FA_Status",
        "Activity_Type",
    ).agg(F.count(F.lit(1)).alias("activities"))


def consumer_number(account: str | Column) -> Column:
    """The ten-digit consumer number of an Account_ID, or NULL for prospects and other text.

    The hyphen some officers write after the first two digits is removed.
    """
    c = F.col(account) if isinstance(account, str) else account
    digits = F.regexp_replace(c, r"^([0-9]{2})-([0-9]{8})$", "$1$2")
    return F.when(digits.rlike(CONSUMER_NUMBER_PATTERN), digits)


def activity_without_bills(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Consumer accounts with field activity in a month but no bill for that month.

    The activity month is the month of Activity_Date; a bill matches on
    Consumer_No and Billing_Month exactly. Both sides are reduced to distinct
    (consumer, month) keys before the anti-join, so repeated rows and busy
    accounts cost nothing extra.
    """
    active = (
        activities.select(
            consumer_number("Account_ID").alias("Consumer_No"),
            F.date_format("Activity_Date", "yyyyMM").alias("Activity_Month"),
        )
        .where(F.col("Consumer_No").isNotNull() & F.col("Activity_Month").isNotNull())
        .groupBy("Consumer_No", "Activity_Month")
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    billed = (
        bills.where(F.col("Billing_Month").isNotNull())
        .select("Consumer_No", F.col("Billing_Month").alias("Activity_Month"))
        .distinct()
    )
    return active.join(billed, ["Consumer_No", "Activity_Month"], "left_anti")


def area_path_history(activities: DataFrame) -> DataFrame:
    """Periods in which an area kept its place under unit, region, zone and subzone.

    A day's place is that of its last activity. A period lasts until the day
    before the next begins; the last one has no end. Rows with a missing code,
    no date or the placeholder date are left out.
    """
    upper = ["Unit_Cd", "Region_Cd", "Zone_Cd", "SubZone_Cd"]
    known = activities.where(F.col("Activity_Date") != F.lit("1900-01-01").cast("date"))
    for code in [*upper, "Area_Cd"]:
        known = known.where(is_present(code))
    days = known.groupBy("Area_Cd", F.col("Activity_Date").alias("valid_from")).agg(F.max(F.struct("activity_id", *upper)).alias("last"))
    days = days.select("Area_Cd", "valid_from", F.struct(*[f"last.{c}" for c in upper]).alias("path"))
    # One row for each area and day, so a busy area has no large window.
    order = Window.partitionBy("Area_Cd").orderBy("valid_from")
    starts = days.withColumn("_same", F.col("path").eqNullSafe(F.lag("path").over(order))).where(~F.col("_same"))
    until = F.date_sub(F.lead("valid_from").over(order), 1)
    return starts.select("Area_Cd", "valid_from", until.alias("valid_to"), "path.*")


def without_double_entries(activities: DataFrame) -> DataFrame:
    """One row per record entered, that with the smallest activity_id, and ``copies``, the rows it stands for."""
    record = [c for c in activities.columns if c != "activity_id"]
    merged = activities.groupBy(*record).agg(F.min("activity_id").alias("activity_id"), F.count(F.lit(1)).alias("copies"))
    return merged.select(*activities.columns, "copies")
