"""Conforming data-entry form submissions to the activity schema.

Every form field is trimmed; '' becomes NULL. Submissions sharing a
``client_token`` are one form, and the earliest submission wins (ties to the
smallest ``entry_id``). The winner is chosen with a ``min`` over a struct,
an aggregate Spark combines map-side, so a token submitted many times never
loads one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsight.functions.expressions import strict_iso_date, trimmed_or_null
from billsight.schema import ACTIVITY_COLUMNS, FORM_FIELDS

# Form field that fills each activity column, for the fields copied as typed.
FIELD_OF_COLUMN = {
    "Account_ID": "account_id",
    "Unit_Cd": "unit_cd",
    "Unit_Descr": "unit_descr",
    "Region_Cd": "region_cd",
    "Region_Descr": "region_descr",
    "Zone_Cd": "zone_cd",
    "Zone_Descr": "zone_descr",
    "SubZone_Cd": "subzone_cd",
    "SubZone_Descr": "subzone_descr",
    "Area_Cd": "area_cd",
    "Area_Descr": "area_descr",
    "FA_Status": "fa_status",
    "Description": "description",
}


def trimmed_fields(entries: DataFrame) -> DataFrame:
    """One row per submission: ids, time, and each form field trimmed or NULL."""
    return entries.select(
        "entry_id",
        "client_token",
        "submitted_at",
        *[trimmed_or_null(F.col("form").getField(name)).alias(name) for name in FORM_FIELDS],
    )


def rejection_reason() -> Column:
    """First reason a trimmed submission cannot become an activity, or NULL."""
    return (
        F.when(F.col("area_cd").isNull(), F.lit("area_missing"))
        .when(F.col("activity_date").isNull(), F.lit("date_missing"))
        .when(strict_iso_date("activity_date").isNull(), F.lit("date_invalid"))
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Each failing submission once (entry_id, client_token, reason)."""
    flagged = trimmed_fields(entries).select("entry_id", "client_token", rejection_reason().alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).distinct()


def forms(entries: DataFrame) -> DataFrame:
    """One row per client_token: its earliest submission, trimmed, with ``reason``."""
    fields = trimmed_fields(entries)
    ordered = F.struct("submitted_at", "entry_id", *FORM_FIELDS)
    first = fields.groupBy("client_token").agg(F.min(ordered).alias("first"))
    return first.select("client_token", "first.*").withColumn("reason", rejection_reason())


def as_activities(form_rows: DataFrame) -> DataFrame:
    """Accepted forms as activity rows (the 17 activity columns)."""
    exprs = {
        "activity_id": F.col("entry_id"),
        "Activity_Type": F.upper(F.col("activity_type")),
        "Activity_Date": strict_iso_date("activity_date"),
        "Entered_At": F.col("submitted_at"),
    }
    for column, field in FIELD_OF_COLUMN.items():
        exprs[column] = F.col(field)
    return form_rows.select(*[exprs[c].alias(c) for c in ACTIVITY_COLUMNS])


def accepted_activities(entries: DataFrame) -> DataFrame:
    """Activity rows of all valid forms."""
    return as_activities(forms(entries).where(F.col("reason").isNull()))


def quarantined_forms(entries: DataFrame) -> DataFrame:
    """Invalid forms with their reason: the winning submission's ids and fields."""
    return forms(entries).where(F.col("reason").isNotNull())


def officer_entry_report(entries: DataFrame) -> DataFrame:
    """Forms per field officer and month: accepted, rejected, sent again, and the median delay in days.

    A form counts for the officer and UTC month of its first submission. The
    delay runs from the activity's date to the day the form was sent.
    """
    fields = entries.select(
        "client_token",
        "entry_id",
        F.struct(
            "submitted_at",
            "entry_id",
            "submitted_by",
            *[trimmed_or_null(F.col("form").getField(name)).alias(name) for name in ("area_cd", "activity_date")],
        ).alias("sent"),
    )
    first = fields.groupBy("client_token").agg(
        F.min("sent").alias("first"), (F.min("entry_id") != F.max("entry_id")).alias("again")
    )
    accepted = F.col("reason").isNull()
    # Whatever the session's time zone, this shows the time of day in UTC.
    utc = F.to_utc_timestamp("submitted_at", F.current_timezone())
    delay = F.datediff(utc.cast("date"), strict_iso_date("activity_date"))
    return (
        first.select("first.*", "again")
        .withColumn("reason", rejection_reason())
        .groupBy("submitted_by", F.date_format(utc, "yyyyMM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("forms"),
            F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted).alias("rejected"),
            F.count_if("again").alias("resubmitted"),
            F.median(F.when(accepted, delay)).alias("median_delay_days"),
        )
    )
