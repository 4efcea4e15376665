"""The activity-to-bill join on area code, and its semi-join form.

Every report pairs an activity with each bill of its area: ``Area_Cd = AREA``
exactly, NULLs never matching. An area with m activities and n bills gives
m x n pairs, so pairs are only materialised by the row-level reports;
aggregates are taken before the join (see ``operators.aggregates``).

The busiest area can hold a large share of both tables, and its pairs grow
with the product of its rows: inputs small enough to pass any skew check can
still yield most of the output in one task. The pair join therefore measures
each side per area first (map-side combined, one row per area). A side of
measured small size is broadcast, and the other side is spread round-robin
over as many tasks as the pair count needs. Otherwise the areas whose pair
count exceeds a per-task target are laid out as a grid: a hash of the row id
deals the activities to its rows and the bills to its columns, and each cell
joins one part of either. The grid is shaped so that a cell reads as many
activities as bills, the fewest rows for its pairs. A row is copied to each
cell that it meets, so very long pair lists get larger cells, not more of them:
the rows shuffled then grow with the tables, not with their pairs. Every pair is produced
exactly once, and the cells are dealt to the tasks in order of size. The semi-join first
reduces the bill side to its distinct areas, which map-side aggregation
makes immune to skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pairs one join task should produce at most, for the pair join.
PAIRS_PER_TASK = 2_000_000

# Bytes of pairs one join task should produce at most: wide pairs (long text
# on either side) need more tasks than their count alone suggests.
OUTPUT_BYTES_PER_TASK = 128 * 1024 * 1024

# Tasks that a grid is laid out for at most, or four for each core if these are more.
GRID_TASKS = 256

# Bytes of activities a cell should hold in memory at most; larger ones are split further.
HELD_BYTES = 64 * 1024 * 1024

# A join side measured below this many bytes is broadcast; the other side then
# stays split by its input files, so a hot area cannot load one task.
BROADCAST_BYTES = 32 * 1024 * 1024

# Bills that meet an activity together, on average. Their report lines, some
# 450 bytes each, then repeat within the 32 KB that gzip looks back.
BILLS_PER_BLOCK = 32


def _row_bytes(df: DataFrame) -> Column:
    """Estimated in-memory size of a row: string bytes plus 8 bytes per other value."""
    size = F.lit(0)
    for name, dtype in df.dtypes:
        if dtype == "string":
            size = size + F.coalesce(F.octet_length(F.col(name)), F.lit(0))
        else:
            size = size + F.lit(8)
    return size


def area_fanout(
    activities: DataFrame,
    bills: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
    activity_key: str = "Area_Cd",
    bill_key: str = "AREA",
    bytes_per_task: int = OUTPUT_BYTES_PER_TASK,
) -> DataFrame:
    """Per area: rows and bytes on each side, and the grid of cells that its pairs need."""
    m = activities.where(F.col(activity_key).isNotNull()).groupBy(F.col(activity_key).alias("_area")).agg(
        F.count(F.lit(1)).alias("_m"), F.sum(_row_bytes(activities)).alias("_bytes_a")
    )
    n = bills.where(F.col(bill_key).isNotNull()).groupBy(F.col(bill_key).alias("_area")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_row_bytes(bills)).alias("_bytes_b")
    )
    # A full outer join keeps areas found on one side only: they make no pairs,
    # but their rows count towards that side's size.
    m_rows, n_rows = F.coalesce(F.col("_m"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0))
    bytes_a, bytes_b = F.coalesce(F.col("_bytes_a"), F.lit(0)), F.coalesce(F.col("_bytes_b"), F.lit(0))
    pairs = m_rows * n_rows
    # Each activity row appears once per bill of its area, and vice versa.
    out_bytes = n_rows * bytes_a + m_rows * bytes_b
    buckets = F.greatest(
        F.lit(1),
        F.ceil(pairs / F.lit(pairs_per_task)),
        F.ceil(out_bytes / F.lit(bytes_per_task)),
    )
    return m.join(n, "_area", "full_outer").select(
        "_area",
        m_rows.alias("_m"),
        n_rows.alias("_n"),
        bytes_a.alias("_bytes_a"),
        bytes_b.alias("_bytes_b"),
        out_bytes.alias("_out_bytes"),
        buckets.cast("int").alias("_buckets"),
    ).withColumns(_grid())


def _grid() -> dict[str, Column]:
    """Parts of an area's activities and of its bills, so that a cell of both reads about as many rows of either."""
    cells, most_a, most_b = F.col("_buckets"), F.greatest("_m", F.lit(1)), F.greatest("_n", F.lit(1))
    parts = F.greatest(F.lit(1), F.least(cells, most_a, F.round(F.sqrt(cells * most_a / most_b)))).cast("int")
    return {"_parts_a": parts, "_parts_b": F.greatest(F.lit(1), F.least(most_b, F.ceil(cells / parts))).cast("int")}


def _grid_tasks(cores: int, pairs: int, activities: int, activity_bytes: int) -> int:
    """Tasks that keep all cores busy, and more only where a cell's activities would not fit in memory."""
    # A cell reads as many activities as bills, so it holds the root of its pairs.
    held = HELD_BYTES * activities / max(activity_bytes, 1)
    return max(GRID_TASKS, 4 * cores, math.ceil(pairs / max(held, 1) ** 2))


def _cells(fanout: DataFrame, tasks: int) -> DataFrame:
    """Each area's grid, and the number of its first cell when the largest areas come first."""
    # One row per area, whatever the number of activities and bills.
    before = Window.orderBy(F.desc(F.col("_m") * F.col("_n") / (F.col("_parts_a") * F.col("_parts_b"))), "_area")
    first = F.coalesce(F.sum(F.col("_parts_a") * F.col("_parts_b")).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    made = fanout.where((F.col("_m") > 0) & (F.col("_n") > 0))
    blocks = F.ceil(F.col("_n") / F.col("_parts_b") / BILLS_PER_BLOCK).cast("int")
    place = F.pmod(first, F.lit(tasks)).cast("int")
    return made.select("_area", "_parts_a", "_parts_b", blocks.alias("_blocks"), place.alias("_first"))


def _part(row_id: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(F.col(row_id)), F.col(parts)).cast("int").alias("_part")


def _in_blocks(bills: DataFrame, key: str, row_id: str, cells: DataFrame) -> DataFrame:
    """The bills of each part of an area, in arrays of about ``BILLS_PER_BLOCK``."""
    tagged = bills.join(F.broadcast(cells), F.col(key) == F.col("_area"))
    block = F.pmod(F.xxhash64(F.lit("block"), F.col(row_id)), F.col("_blocks")).alias("_block")
    return tagged.groupBy(*cells.columns, _part(row_id, "_parts_b"), block).agg(F.collect_list(F.struct(*bills.columns)).alias("_bills"))


def _placed(df: DataFrame, columns: list[str], cell: Column, others: str, tasks: int) -> DataFrame:
    """Copy each row to the cells of its part, and send every cell to its task."""
    met = df.withColumn("_met", F.explode(F.sequence(F.lit(0), F.col(others) - 1))).withColumn("_cell", cell)
    task = F.pmod(F.col("_first") + F.col("_cell"), F.lit(tasks)).cast("int")
    return met.select(*columns, F.col("_area"), "_cell", task.alias("_task")).repartitionById(tasks, "_task")


def _join_grid(
    activities: DataFrame, bills: DataFrame, cells: DataFrame, tasks: int, activity_key: str, bill_key: str, activity_id: str, bill_id: str
) -> DataFrame:
    """Every pair, cell by cell: each block of bills with one activity after the other."""
    tagged = activities.join(F.broadcast(cells), F.col(activity_key) == F.col("_area"))
    tagged = tagged.select("*", _part(activity_id, "_parts_a"))
    acts = _placed(tagged, activities.columns, F.col("_part") * F.col("_parts_b") + F.col("_met"), "_parts_b", tasks)
    blocks = _in_blocks(bills, bill_key, bill_id, cells)
    blocks = _placed(blocks, ["_bills"], F.col("_met") * F.col("_parts_b") + F.col("_part"), "_parts_a", tasks)
    # The hint keeps the blocks on the outside; the other way round, an activity would meet all bills of its cell in turn.
    return blocks.join(acts.hint("shuffle_hash"), ["_task", "_area", "_cell"]).select(
        *activities.columns, F.explode("_bills").alias("_bill")
    ).select(*activities.columns, *[F.col("_bill")[c].alias(c) for c in bills.columns])


def join_area(
    activities: DataFrame,
    bills: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
    broadcast_bytes: int = BROADCAST_BYTES,
    activity_key: str = "Area_Cd",
    bill_key: str = "AREA",
    activity_id: str = "activity_id",
    bill_id: str = "bill_id",
    measure: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner equi-join on area; keeps every pair, duplicates included.

    One small job measures both sides per area (bytes, rows, pairs). If some
    area would give one task more than ``pairs_per_task`` pairs, its rows are
    split over a grid (of larger cells, if they would need more tasks than
    ``GRID_TASKS``); otherwise a side measured below ``broadcast_bytes`` is
    broadcast and the other spread over as many tasks as the pairs need;
    otherwise it is a plain shuffle join. The result holds the activity columns, then the
    bill columns, by name. Key and id columns may be renamed. ``measure``
    gives cheaper stand-ins of the two sides to measure (same rows, keys and
    ids; for example the raw columns behind formatted text).
    """
    measured_a, measured_b = measure if measure is not None else (activities, bills)
    fanout = area_fanout(measured_a, measured_b, pairs_per_task, activity_key, bill_key)
    stats = fanout.agg(
        F.coalesce(F.sum("_bytes_a"), F.lit(0)).alias("a"),
        F.coalesce(F.sum("_bytes_b"), F.lit(0)).alias("b"),
        F.coalesce(F.sum("_m"), F.lit(0)).alias("activities"),
        F.coalesce(F.max("_buckets"), F.lit(1)).alias("buckets"),
        F.coalesce(F.sum(F.col("_m") * F.col("_n")), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum("_out_bytes"), F.lit(0)).alias("out_bytes"),
    ).first()
    on = F.col(activity_key) == F.col(bill_key)
    columns = [*activities.columns, *bills.columns]
    # The join's partition count follows its output, not its input: a small
    # input can make most of the pairs, and adaptive execution would merge
    # partitions whose inputs are small, so the count is set explicitly.
    shuffle_default = int(activities.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    needed = max(
        -(-int(stats["pairs"]) // pairs_per_task),
        -(-int(stats["out_bytes"]) // OUTPUT_BYTES_PER_TASK),
        int(stats["buckets"]),
    )
    parts = max(shuffle_default, needed)
    spread = stats["pairs"] > pairs_per_task or stats["out_bytes"] > OUTPUT_BYTES_PER_TASK
    if stats["buckets"] > 1:
        most = _grid_tasks(activities.sparkSession.sparkContext.defaultParallelism, stats["pairs"], stats["activities"], stats["a"])
        if needed > most:
            parts = max(shuffle_default, most)
            larger = max(pairs_per_task, -(-int(stats["pairs"]) // most))
            wider = max(OUTPUT_BYTES_PER_TASK, -(-int(stats["out_bytes"]) // most))
            fanout = area_fanout(measured_a, measured_b, larger, activity_key, bill_key, wider)
        cells = _cells(fanout, parts)
        return _join_grid(activities, bills, cells, parts, activity_key, bill_key, activity_id, bill_id).select(*columns)
    if stats["a"] <= broadcast_bytes and stats["a"] <= stats["b"]:
        probe = bills.repartition(parts) if spread else bills
        return F.broadcast(activities).join(probe, on, "inner").select(*columns)
    if stats["b"] <= broadcast_bytes:
        probe = activities.repartition(parts) if spread else activities
        return probe.join(F.broadcast(bills), on, "inner").select(*columns)
    acts = activities.repartition(parts, activity_key)
    bls = bills.repartition(parts, bill_key)
    return acts.join(bls, on, "inner").select(*columns)


def billed_areas(bills: DataFrame) -> DataFrame:
    """Distinct non-NULL area codes of a bill set, as column ``AREA``."""
    return bills.where(F.col("AREA").isNotNull()).select("AREA").distinct()


def join_area_semi(activities: DataFrame, bills: DataFrame) -> DataFrame:
    """Activities whose area has at least one bill in ``bills``; each activity once."""
    areas = billed_areas(bills)
    return activities.join(areas, activities["Area_Cd"] == areas["AREA"], "left_semi")


def join_area_left_filtered(activities: DataFrame, bills: DataFrame, month: str) -> DataFrame:
    """The chart's join: a left join, then the month test on the bill side.

    Unmatched activities carry a NULL month and fail the test, so the result
    is the inner join of the activities with the month's bills; it runs as
    that pair join.
    """
    return join_area(activities, bills.where(F.col("Billing_Month") == F.lit(month)))
