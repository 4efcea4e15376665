"""Exact, distributed row numbering in a global order.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. Instead the frame is range-partitioned and sorted by the order
keys, each row takes ``monotonically_increasing_id()`` (partition index in
the upper bits, position within the partition in the lower 33 bits), and the
sorted frame is checkpointed so the ids are fixed. A second, tiny pass
counts rows per partition; the running total over partitions (one row per
partition, so a proven size bound) is broadcast back as each partition's
offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsight.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33

# Bits of a key that one window of a running total covers: at most 4 million narrow rows.
_LEVEL_BITS = 22


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..N in the order given; ties get distinct, arbitrary numbers."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    counts = staged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    return (
        staged.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(1)).cast("bigint"))
        .drop("_pid", "_off", "_mid")
    )


def key_levels(key: str) -> Column:
    """How many levels of ranges ``with_total_before`` needs for a bigint column, as an aggregate."""
    span = lambda shift: F.shiftright(F.max(key), shift) - F.shiftright(F.min(key), shift)
    fits = F.lit(1 << _LEVEL_BITS)
    return F.when(F.max(key) / 2 - F.min(key) / 2 < fits / 2, 1).when(span(_LEVEL_BITS) < fits, 2).otherwise(3)


def with_total_before(df: DataFrame, key: str, weight: str, within: Sequence[str] = (), levels: int = 3) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over the rows with a smaller ``key``, per ``within``.

    ``key`` is a bigint that does not repeat per ``within``; neither is NULL.
    Keys are summed in ranges, ranges in wider ranges, and each window covers
    the ranges of one parent only, so no task holds the whole order however
    many rows there are or however the keys are spread. ``levels`` may be
    lowered to what ``key_levels`` gives, which saves the wider ranges.
    """
    parent = F.shiftright(key, _LEVEL_BITS) if levels > 1 else F.lit(0).cast("bigint")
    rows = df.withColumn("_parent", parent)
    siblings = Window.partitionBy(*within, "_parent").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum(weight).over(siblings), F.lit(0)))
    if levels == 1:
        return rows.drop("_parent")
    ranges = df.groupBy(*within, F.shiftright(key, _LEVEL_BITS).alias("_range")).agg(F.sum(weight).alias("_weight"))
    above = with_total_before(ranges, "_range", "_weight", within, levels - 1)
    above = above.select(*within, F.col("_range").alias("_parent"), F.col("before").alias("_above"))
    return rows.join(above, [*within, "_parent"]).withColumn("before", F.col("before") + F.col("_above")).drop("_parent", "_above")
