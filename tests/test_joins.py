"""The pair join gives the same pairs whichever way it runs: broadcast, plain shuffle or salted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billsight.operators import joins
from billsight.sources.tables import read_activities, read_bills


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_join_paths_agree(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    acts = read_activities(spark, data_dir).select("activity_id", "Area_Cd")
    bills = read_bills(spark, data_dir).select("bill_id", "AREA")
    plain = acts.join(bills, F.col("Area_Cd") == F.col("AREA"))
    variants = {
        "broadcast": joins.join_area(acts, bills),
        "shuffle": joins.join_area(acts, bills, broadcast_bytes=0, pairs_per_task=10**15),
        "salted": joins.join_area(acts, bills, broadcast_bytes=0, pairs_per_task=1000),
    }
    want = _fingerprint(plain)
    for name, df in variants.items():
        assert df.columns == ["activity_id", "Area_Cd", "bill_id", "AREA"], name
        assert _fingerprint(df) == want, name


def _fingerprint(df):
    """Row count and two independent sums of row hashes: equal multisets give equal values."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in df.columns]
    h1 = F.xxhash64(*cols)
    h2 = F.xxhash64(F.lit("salt"), *cols)
    row = df.agg(F.count(F.lit(1)), F.sum(h1.cast("decimal(38,0)")), F.sum(h2.cast("decimal(38,0)"))).first()
    return tuple(row)


def test_salting_spreads_a_hot_area(spark):
    acts = spark.range(0, 300).select(F.col("id").alias("activity_id"), F.lit("hot").alias("Area_Cd"))
    bills = spark.range(0, 2000).select(F.col("id").alias("bill_id"), F.lit("hot").alias("AREA"))
    fanout = joins.area_fanout(acts, bills, pairs_per_task=10_000).first()
    assert fanout["_buckets"] == 60 and (fanout["_parts_a"], fanout["_parts_b"]) == (3, 20)
    salted = joins.join_area(acts, bills, broadcast_bytes=0, pairs_per_task=10_000)
    per_task = salted.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
    assert salted.count() == 600_000
    assert per_task <= 2 * 600_000 / 60
    # A square area reads the fewest rows for its pairs: 2 million from about 1,414 of either side.
    square = joins._grid()
    sides = spark.createDataFrame([(1_000_000, 1_000_000, 500_000)], "_m long, _n long, _buckets int").withColumns(square).first()
    assert 1_000_000 / sides["_parts_a"] + 1_000_000 / sides["_parts_b"] < 3_000


def test_side_size_counts_areas_without_partners(spark):
    acts = spark.range(0, 500).select(
        F.col("id").alias("activity_id"),
        F.when(F.col("id") < 5, F.lit("a1")).otherwise(F.lit("lonely")).alias("Area_Cd"),
    )
    bills = spark.range(0, 5).select(F.col("id").alias("bill_id"), F.lit("a1").alias("AREA"))
    sizes = joins.area_fanout(acts, bills).agg(F.sum("_bytes_a"), F.sum("_m"), F.sum(F.col("_m") * F.col("_n"))).first()
    assert sizes[1] == 500 and sizes[2] == 25
    assert sizes[0] == 500 * (8 + len("lonely")) - 5 * (len("lonely") - len("a1"))


def test_stored_pairs_of_a_hot_area_stay_small(spark, tmp_path):
    acts = spark.range(0, 2999).select((F.col("id") * 7919).alias("activity_id"), F.lit("hot").alias("Area_Cd"))
    bills = spark.range(0, 2999).select((F.col("id") * 104729).alias("bill_id"), F.lit("hot").alias("AREA"))
    joins.join_area(acts, bills).select("activity_id", "bill_id").write.parquet(str(tmp_path / "pairs"))
    stored = spark.read.parquet(str(tmp_path / "pairs"))
    assert stored.count() == stored.distinct().count() == 2999**2
    # Less than half a byte a pair, where two plain ids take 16.
    assert sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet")) < 2999**2 / 2


def test_rows_copied_to_the_grid_grow_with_the_tables(spark, monkeypatch):
    monkeypatch.setattr(joins, "GRID_TASKS", 40)
    copied = []
    for rows in (2_000, 8_000):
        acts = spark.range(0, rows).select(F.col("id").alias("activity_id"), F.lit("hot").alias("Area_Cd"))
        bills = spark.range(0, rows).select(F.col("id").alias("bill_id"), F.lit("hot").alias("AREA"))
        layouts = []
        monkeypatch.setattr(joins, "_join_grid", lambda a, b, cells, *_: layouts.append(cells.first()) or a.crossJoin(b))
        joins.join_area(acts, bills, pairs_per_task=20_000)
        copied.append(rows * (layouts[0]["_parts_a"] + layouts[0]["_parts_b"]))
    assert copied[1] <= 1.2 * 4 * copied[0]
    monkeypatch.undo()
    monkeypatch.setattr(joins, "GRID_TASKS", 3)
    pairs = joins.join_area(acts.limit(900), bills.limit(700), pairs_per_task=10_000)
    assert pairs.count() == pairs.distinct().count() == 900 * 700


def test_cells_stay_small_enough_for_memory():
    # A cell of 2 million activities of 1 KB would hold 2 GB.
    tasks = joins._grid_tasks(8, 10**15, 10**8, 10**11)
    assert (10**15 / tasks) ** 0.5 * 1000 <= joins.HELD_BYTES
    assert joins._grid_tasks(8, 10**10, 10**6, 10**8) == joins.GRID_TASKS
