"""Shuffle documents into shards for training, with a two-pass external shuffle.

The first pass scatters the rows by seeded hashes into buckets small enough
for one task's memory. The second shuffles each bucket (Fisher-Yates) and
writes it. A document's shard depends on nothing but its id and the number of
shards, so a repeated run or a grown corpus puts it in the same place, and one
more shard takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsight.llm.staging import small_side, stage, unused_name
from billsight.session import work_path

_OWN = ["shard", "bucket", "place"]


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard whose hash with the key is highest (rendezvous hashing)."""
    draws = [F.struct(F.xxhash64(F.lit(i), key).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_bytes(text: str | Column) -> Column:
    """Size of a row: the text's UTF-8 bytes (none for NULL) and eight for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(8)).cast("bigint")


def write_shards(docs: DataFrame, path: str, shards: int = 24, seed: int = 17, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write ``docs`` as Parquet to ``path``/shard=N in random order, and read them back.

    Needs ``doc_id`` and ``text``; further columns are kept, except any named
    shard, bucket or place, which are replaced. Added are the shard, the bucket
    within it and the place within the bucket; a shard is read in order of
    bucket and place. The order depends on the seed and the rows alone. NULL
    ids share a shard and NULL texts are kept. An empty table gives no rows.

    Rows alike in id and text share a bucket, unless there are so many that
    they weigh in their shard; those are spread over its buckets.
    """
    key = unused_name(docs, "_row")
    docs = docs.drop(*_OWN).withColumn("shard", shard_of("doc_id", shards)).withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text"))
    # One row per shard: its size, and any row repeated often enough to fill a bucket.
    measured = docs.groupBy("shard").agg(
        F.sum(text_bytes("text")).alias("size"), F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, 50, 5000)").alias("top")
    ).collect()
    buckets, repeated = [1] * shards, []
    for row in measured:
        buckets[row.shard] = -(-row.size // bucket_bytes)
        repeated += [x["item"] for x in row.top if x["count"] > max(100, row.n // 1000)]
    firsts = np.cumsum([0, *buckets]).tolist()
    salt = F.when(F.col(key).isin(repeated), F.spark_partition_id()).otherwise(0) if repeated else F.lit(0)
    count = F.element_at(F.array(*map(F.lit, buckets)), F.col("shard") + 1)
    scattered = docs.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), key, salt), count).cast("int"))
    first = F.element_at(F.array(*map(F.lit, firsts)), F.col("shard") + 1)
    scattered = scattered.repartitionById(firsts[-1], (first + F.col("bucket")).cast("int"))

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if bucket is None or not len(bucket):
            return
        number = firsts[bucket["shard"][0].as_py()] + bucket["bucket"][0].as_py()
        # Rows arrive in any order; a fixed one first makes the shuffle repeatable.
        settled = np.argsort(bucket[key].to_numpy(), kind="stable")
        order = settled[np.random.default_rng([seed, number]).permutation(len(bucket))]  # Fisher-Yates
        bucket = bucket.drop_columns([key]).take(pa.array(order))
        yield from bucket.append_column("place", pa.array(np.arange(len(bucket)))).to_batches(max_chunksize=2000)

    kept = [f for f in scattered.schema.fields if f.name != key]
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept) + ", place bigint"
    scattered.mapInArrow(shuffled, schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, each row's gapless position in its shard, from the row counts of the buckets."""
    counts = stage(sharded.groupBy("shard", "bucket").count(), "buckets")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (
        sharded.join(small_side(stage(starts, "starts")), ["shard", "bucket"])
        .withColumn("slot", F.col("start") + F.col("place"))
        .drop("start")
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle all documents into 24 shards, and list where each went and where a 25th shard would put it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = write_shards(docs, work_path(spark, "shards"), shards)
    return with_slots(written).select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )
