"""The ledger of entry forms: which submission of each form was taken, by any delivery.

A form can be submitted again at any time. Deliveries and the intake stream
record a form's ``client_token`` here before they write anything else, so a
later submission is known to be a repeat, and a job that stopped halfway finds
its own forms again and completes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsight.sources.bills_table import read_table
from billsight.sources.month_folders import rebalanced

LEDGER = T.StructType(
    [
        T.StructField("client_token", T.StringType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("first_submitted_at", T.TimestampType()),
        T.StructField("first_month", T.StringType()),
    ]
)


def taken_forms(spark: SparkSession, path: str, since: Column | None = None) -> DataFrame | None:
    """The ledger's forms, or those first submitted from ``since`` on, reading only their months."""
    ledger = read_table(spark, path, LEDGER)
    if ledger is None or since is None:
        return ledger
    # A day of margin keeps the partition filter safe whatever the session time zone.
    first_month = F.date_format(F.date_sub(F.to_date(since), 1), "yyyy-MM")
    return ledger.where((F.col("first_month") >= first_month) & (F.col("first_submitted_at") >= since))


def take_forms(spark: SparkSession, forms: DataFrame, path: str, since: Column | None = None) -> DataFrame:
    """Record the forms that are new, and return those that count: recorded with this very submission, now or before."""
    known = taken_forms(spark, path, since)
    if known is None:
        fresh = own = forms
    else:
        marked = forms.join(known.select("client_token", F.col("entry_id").alias("taken")), "client_token", "left")
        fresh, own = marked.where("taken IS NULL"), marked.where("taken IS NULL OR taken = entry_id").drop("taken")
    rows = fresh.select(
        "client_token", "entry_id", F.col("submitted_at").alias("first_submitted_at"), F.date_format("submitted_at", "yyyy-MM").alias("first_month")
    )
    rebalanced(rows, "first_month").write.mode("append").partitionBy("first_month").parquet(path)
    return own
