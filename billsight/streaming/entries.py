"""Streaming intake of data-entry form submissions into the activity table.

Submissions arrive as Parquet files in a landing folder, in submitted_at
order. Each micro-batch is appended as a delivery is
(``sources.activities_table``), with the same ledger of forms. Resubmissions
arrive within an hour of the first, so only the ledger's months of that last
hour are read. A micro-batch replayed after a failure writes nothing twice,
and the stream's checkpoint folder carries its progress across stops and
restarts. All of it runs on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billsight.schema import ENTRIES
from billsight.sources.activities_table import append_activity_entries

# Resubmissions of a form arrive within this long of its first submission.
WINDOW_SECONDS = 3600


def intake_batch(spark: SparkSession, batch: DataFrame, table_path: str, quarantine_path: str, ledger_path: str) -> None:
    """Take one micro-batch of submissions into the activity table and quarantine."""
    # The window start is a scalar subquery, evaluated once when the scan runs.
    since = batch.select(F.min("submitted_at") - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).scalar()
    append_activity_entries(spark, batch, table_path, quarantine_path, ledger_path, since)


def start_entry_intake(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    quarantine_path: str,
    ledger_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the intake stream; call ``processAllAvailable`` or let it run."""
    reader = spark.readStream.schema(ENTRIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        intake_batch(spark, batch, table_path, quarantine_path, ledger_path)

    return (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
