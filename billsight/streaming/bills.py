"""Streaming billing totals: region totals per month, and totals over current bill versions.

Bill rows arrive as Parquet files in a landing folder, in extracted_at
order, some of them months late. Neither job drops late rows. Region totals
keep their state (one row per month and label path) in the stream's state
store and rewrite the small result whole each micro-batch; current-version
totals keep their state in a current-versions table. Progress lives in the
checkpoint folder, and every batch write is idempotent, so a stop and
restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from billsight.functions.expressions import is_present
from billsight.schema import BILLS
from billsight.session import work_path
from billsight.sources.bills_table import merge_restatements, period_of, touched_periods
from billsight.sources.month_folders import PARTITION, read_months, write_months

MONTH_TOTALS = T.StructType(
    [
        T.StructField("Billing_Month", T.StringType()),
        T.StructField("Cust_Cl_Cd", T.StringType()),
        T.StructField("bills", T.LongType()),
        T.StructField("gas_charges", T.DecimalType(38, 2)),
        T.StructField("total_scm", T.DecimalType(38, 3)),
        T.StructField(PARTITION, T.StringType()),
    ]
)


def _bill_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(BILLS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _overwrite_result(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write_batch


def region_paths(activities: DataFrame) -> DataFrame:
    """One weighted row per (area, unit label, region label): how many activities share it."""
    return (
        activities.where(F.col("Area_Cd").isNotNull())
        .groupBy("Area_Cd", "Unit_Descr", "Region_Descr")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def region_totals(bill_stream: DataFrame, paths: DataFrame) -> DataFrame:
    """Running (month, unit label, region label) totals over activity-bill pairs.

    ``paths`` holds the activities reduced to weighted label paths per area
    (``region_paths``), so each bill joins only the few label paths of its
    area, never the area's individual activities.
    """
    bills = bill_stream.where(is_present("Billing_Month") & F.col("AREA").isNotNull())
    pairs = bills.join(paths, bills["AREA"] == paths["Area_Cd"], "inner")
    w = F.col("w")
    totals = pairs.groupBy("Billing_Month", "Unit_Descr", "Region_Descr").agg(
        F.sum(w).alias("Total_Records"),
        F.sum(w * F.col("Gas_Charges")).alias("gas"),
        F.sum(w * F.col("Total_Net_Bill")).alias("net"),
    )
    return totals.select(
        "Billing_Month",
        "Unit_Descr",
        "Region_Descr",
        F.col("Total_Records").cast("bigint").alias("Total_Records"),
        F.coalesce(F.col("gas").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("Total_Gas_Charges"),
        F.coalesce(F.col("net").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("Total_Net_Bill"),
    )


def start_region_summary(
    spark: SparkSession,
    landing_dir: str,
    activities: DataFrame,
    result_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep region totals per month in ``result_path`` up to date as bills stream in.

    The activities are reduced to weighted label paths once, written under
    the checkpoint folder, and read back as the stream's static side, so no
    micro-batch rescans the activity table. After the activity table has
    changed, start anew over all bills, with a new checkpoint and result
    folder: the sums so far rest on the old activities.
    """
    paths_path = work_path(spark, "region-paths")
    region_paths(activities).write.parquet(paths_path)
    paths = spark.read.parquet(paths_path)
    totals = region_totals(_bill_stream(spark, landing_dir, files_per_batch), paths)
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_result(result_path))
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def month_class_totals(current: DataFrame) -> DataFrame:
    """Totals per (month, class) over current bill versions, with the month's partition value."""
    totals = current.groupBy("Billing_Month", "Cust_Cl_Cd").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("Gas_Charges").alias("gas_charges"),
        F.sum("Total_SCM").alias("total_scm"),
    )
    return totals.select(
        "Billing_Month",
        "Cust_Cl_Cd",
        F.col("bills").cast("bigint").alias("bills"),
        F.coalesce(F.col("gas_charges").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("gas_charges"),
        F.coalesce(F.col("total_scm").cast("decimal(38,3)"), F.lit(0).cast("decimal(38,3)")).alias("total_scm"),
        period_of(F.col("Billing_Month")).alias(PARTITION),
    )


def start_current_bill_totals(
    spark: SparkSession,
    landing_dir: str,
    current_table: str,
    result_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep totals over current bill versions in ``result_path`` as bills stream in.

    Each micro-batch merges its rows into the current-versions table
    (latest extract per consumer and month; only the months the batch
    touches are rewritten), then recomputes the totals of those months from
    it and switches just their months in the result. Both steps are
    idempotent, so a replayed batch leaves the same tables. Everything runs
    on the JVM: the per-bill state is the current-versions table itself.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("Billing_Month").isNotNull())
        periods = touched_periods(batch)
        if not periods:
            return
        current = merge_restatements(spark, batch, current_table, periods)
        write_months(month_class_totals(current), result_path, replaced=periods)

    return (
        _bill_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def read_current_bill_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest totals written by the stream."""
    table = read_months(spark, result_path, MONTH_TOTALS)
    return (spark.createDataFrame([], MONTH_TOTALS) if table is None else table).drop(PARTITION)
