"""Reports on consumers' current bills: arrears, usage around field activities, revenue by region.

A restated bill counts once, in its latest version, and a bill is never
repeated for the activities of its area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsight.functions.expressions import is_present, is_valid_month
from billsight.operators.restatements import BILL_KEY

REVENUE = {"gas_charges": "Gas_Charges", "net_bill": "Total_Net_Bill", "last_payment": "Last_Payment", "total_scm": "Total_SCM"}


def current_bills(bills: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(Consumer_No, Billing_Month, columns) of the latest version of each bill with a valid month."""
    latest = F.max(F.struct("extracted_at", "bill_id", *columns)).alias("latest")
    merged = bills.where(is_valid_month("Billing_Month")).groupBy(*BILL_KEY).agg(latest)
    return merged.select(*BILL_KEY, *[f"latest.{c}" for c in columns])


def _consumer_of(account: str) -> Column:
    return F.replace(F.col(account), F.lit("-"), F.lit(""))


def accounts_in_arrears(bills: DataFrame, activities: DataFrame) -> DataFrame:
    """Consumers whose latest bill shows arrears, since when, and the last disconnection since then.

    The run of bills in arrears goes back to the last bill without; a month
    without a bill does not end it.
    """
    owing = F.coalesce(F.col("Arrears") > 0, F.lit(False))
    # A consumer has one current bill a month, so these windows stay small.
    cleared = F.max(F.when(~owing, F.col("Billing_Month"))).over(Window.partitionBy("Consumer_No"))
    run = current_bills(bills, ["Arrears"]).withColumn("_cleared", cleared)
    run = run.where(F.col("_cleared").isNull() | (F.col("Billing_Month") > F.col("_cleared")))
    debtors = run.groupBy("Consumer_No").agg(
        F.min("Billing_Month").alias("first_month"),
        F.max("Billing_Month").alias("latest_month"),
        F.count(F.lit(1)).alias("months_in_arrears"),
        F.max_by("Arrears", "Billing_Month").alias("arrears"),
    )
    cut_off = activities.where(F.col("Activity_Type") == "DISCONNECTION").groupBy(_consumer_of("Account_ID").alias("Consumer_No"))
    since = F.date_format("_last", "yyyyMM") >= F.col("first_month")
    return debtors.join(cut_off.agg(F.max("Activity_Date").alias("_last")), "Consumer_No", "left").select(
        *debtors.columns, F.when(since, F.col("_last")).alias("last_disconnection")
    )


def usage_around_activities(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Each activity with its consumer's billed gas in the last month before it and the first month after.

    Activities without a bill on either side are left out.
    """
    used = current_bills(bills, ["Total_SCM"]).where(F.col("Total_SCM").isNotNull())
    # One entry a month, so a consumer's history is a short array.
    history = used.groupBy("Consumer_No").agg(F.sort_array(F.collect_list(F.struct("Billing_Month", "Total_SCM"))).alias("_bills"))
    month = F.date_format("Activity_Date", "yyyyMM")
    acts = activities.select("activity_id", "Activity_Type", _consumer_of("Account_ID").alias("Consumer_No"), month.alias("_month"))
    found = acts.where(F.col("_month").isNotNull()).join(history, "Consumer_No").select(
        "activity_id",
        "Activity_Type",
        F.try_element_at(F.filter("_bills", lambda b: b["Billing_Month"] < F.col("_month")), F.lit(-1)).alias("before"),
        F.try_element_at(F.filter("_bills", lambda b: b["Billing_Month"] > F.col("_month")), F.lit(1)).alias("after"),
    )
    return found.where(F.col("before").isNotNull() & F.col("after").isNotNull()).select(
        "activity_id",
        "Activity_Type",
        F.col("before.Billing_Month").alias("month_before"),
        F.col("before.Total_SCM").alias("scm_before"),
        F.col("after.Billing_Month").alias("month_after"),
        F.col("after.Total_SCM").alias("scm_after"),
        (F.col("after.Total_SCM") - F.col("before.Total_SCM")).alias("scm_change"),
    )


def _area_key(area: str) -> Column:
    """An area code without surrounding spaces and leading zeros; NULL if nothing is left."""
    return F.nullif(F.ltrim(F.trim(F.col(area)), F.lit("0")), F.lit(""))


def billed_revenue_by_region(bills: DataFrame, activities: DataFrame) -> DataFrame:
    """Revenue, collections and consumption per month and region, with the gas charges of a year before.

    An area belongs to the region of its last entered activity; bills of
    areas without one are summed under a NULL region.
    """
    placed = activities.where(is_present("Region_Cd")).groupBy(_area_key("Area_Cd").alias("_area"))
    regions = placed.agg(F.max(F.struct("Entered_At", "activity_id", "Region_Cd"))["Region_Cd"].alias("Region_Cd"))
    # Summed per area first, so a busy area is one row when it meets its region.
    per_area = current_bills(bills, ["AREA", *REVENUE.values()]).groupBy("Billing_Month", _area_key("AREA").alias("_area"))
    per_area = per_area.agg(F.count(F.lit(1)).alias("bills"), *[F.sum(c).alias(name) for name, c in REVENUE.items()])
    totals = per_area.join(regions, "_area", "left").groupBy("Billing_Month", "Region_Cd").agg(
        F.sum("bills").alias("bills"),
        *[
            F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,3)" if name == "total_scm" else "decimal(38,2)").alias(name)
            for name in REVENUE
        ],
    )
    before = totals.select(
        F.col("Billing_Month").alias("_month"), F.col("Region_Cd").alias("_region"), F.col("gas_charges").alias("gas_charges_year_before")
    )
    year_ago = F.lpad((F.col("Billing_Month").cast("int") - 100).cast("string"), 6, "0")
    return totals.join(before, (F.col("_month") == year_ago) & F.col("_region").eqNullSafe(F.col("Region_Cd")), "left").drop("_month", "_region")
