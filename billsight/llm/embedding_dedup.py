"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a string of random bits, one for each side of a
random plane it can lie on. The planes go through the label's mean, as vectors
that point in similar directions would else lie on one side. Close vectors
share long beginnings, so after sorting by the bits they stand near each other,
and each is compared with a window of neighbours before it. The first pass also
measures how crowded each label is, and so how many more it needs; a label that
fits into the window needs none. The sorted rows are dealt to blocks by their
place, each with the window before it, so no task grows with a label and no
pair is lost between two tasks.

The verified pairs make the families; within a family all vectors are then
compared block by block, so the number of links is exact there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.components import connected_components
from billsight.llm.staging import frees_memory, small_side, stage
from billsight.llm.wordhash import lists
from billsight.operators.numbering import number_rows

_BITS = 60
_BLOCK = 1000
_CROWDED = 0.9  # the passes suffice for this share of a label's rows, its most crowded ones left out


def _unit(column: pa.Array) -> np.ndarray:
    """The rows' vectors, all of one length, in double precision and scaled to length 1."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of very large numbers would be infinite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose vectors have one length each."""
    sizes = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def _centres(vectors: DataFrame) -> DataFrame:
    """The mean of the unit vectors of each label and length."""

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same in _by_size(batch, "vector"):
                labels, place, rows = np.unique(same.column("label").to_numpy(), return_inverse=True, return_counts=True)
                unit = _unit(same.column("vector"))[np.argsort(place, kind="stable")]
                sums = np.add.reduceat(unit, np.cumsum(rows) - rows)
                size = np.full(len(labels), unit.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(size.astype(np.int32)), pa.array(rows), lists(sums.ravel(), size)], names=["label", "size", "rows", "sums"])

    sums = vectors.select("label", "vector").mapInArrow(of, "label int, size int, rows long, sums array<double>")
    means = sums.select("label", "size", "rows", F.posexplode("sums").alias("at", "x")).groupBy("label", "size", "at").agg((F.sum("x") / F.sum("rows")).alias("mean"))
    return stage(means.groupBy("label", "size").agg(F.sort_array(F.collect_list(F.struct("at", "mean")))["mean"].alias("centre")), "centres")


def _with_bits(vectors: DataFrame, seed: int) -> DataFrame:
    """The bits of each vector in the passes from ``start`` up to ``stop``, by planes through ``centre``."""

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same in _by_size(batch, "vector"):
                start, stop = same.column("start").to_numpy(), same.column("stop").to_numpy()
                centred = _unit(same.column("vector")) - same.column("centre").flatten().to_numpy().reshape(len(same), -1)
                for k in range(start.min(), stop.max()):
                    own = (start <= k) & (k < stop)
                    planes = np.random.default_rng([seed, centred.shape[1], k]).normal(size=(centred.shape[1], _BITS))
                    bits = (centred[own] @ planes > 0) @ (1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64))
                    kept = same.filter(pa.array(own))
                    yield pa.RecordBatch.from_arrays(
                        [kept.column("print"), kept.column("label"), kept.column("size"), pa.array(np.full(len(bits), k, np.int32)), pa.array(bits)],
                        names=["print", "label", "size", "pass", "bits"],
                    )

    return vectors.select("print", "label", "size", "vector", "centre", "start", "stop").mapInArrow(of, "print long, label int, size int, pass int, bits long")


def _connected_rows(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the lowest row it is connected with."""
    np.fill_diagonal(near, True)
    lowest, before = np.arange(len(near)), None
    while before is None or (lowest != before).any():
        before, lowest = lowest, np.where(near, lowest[None, :], len(near)).min(1)
    return lowest


def _neighbour_links(bits: DataFrame, vectors: DataFrame, window: int, cosine: float) -> DataFrame:
    """Sort each pass by its bits, and compare each row with up to ``window`` rows before it.

    Returns links (a, b) that connect what all pairs found do, and rows without
    them that say how crowded a label is: ``rows`` of its rows share ``depth`` - 1
    leading bits with the row a window before them, so a partner that shares
    one more stands within the window. Rows close to that row don't count.
    """
    size = 2 * window
    place = F.col("place") - 1
    own = F.floor(place / size)
    placed = number_rows(bits, ["pass", "label", "size", "bits", "print"], "place")
    # The last rows of a block also lead the next one.
    placed = placed.withColumn("block", F.explode(F.when(place % size >= size - window, F.array(own, own + 1)).otherwise(F.array(own))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        fresh = (table["place"].to_numpy() - 1) // size == table["block"].to_numpy()
        keys = np.stack([table[c].to_numpy() for c in ("pass", "label", "size")])
        opens = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        links, depths = [], []
        for first, last in zip(opens, np.append(opens[1:], len(table)), strict=True):
            part = table.slice(first, last - first)
            unit, prints, bits = _unit(part["vector"].combine_chunks()), part["print"].to_numpy(), part["bits"].to_numpy()
            places = np.arange(len(part))
            near = (unit @ unit.T >= cosine) & (np.abs(places[:, None] - places) <= window)
            ahead = places[window:]
            shared = _BITS - np.searchsorted(1 << np.arange(_BITS, dtype=np.int64), bits[ahead] ^ bits[ahead - window], side="right")
            strangers = fresh[first + ahead] & ~near[ahead, ahead - window]
            free = np.count_nonzero(fresh[first : first + window][: len(part)])
            counts = np.bincount(shared[strangers] + 1, minlength=1)
            counts[0] += free
            depths += [(keys[1, first], keys[2, first], depth, counts[depth]) for depth in np.flatnonzero(counts)]
            lowest = _connected_rows(near)
            tied = lowest != places
            links.append(np.stack([prints[tied], prints[lowest[tied]]]))
        a, b = np.concatenate(links, axis=1)
        label, length, depth, rows = np.array(depths, np.int64).reshape(-1, 4).T
        none, nothing = pa.nulls(len(rows), pa.int64()), pa.nulls(len(a), pa.int32())
        ints = [pa.concat_arrays([nothing, pa.array(x.astype(np.int32))]) for x in (label, length, depth)]
        columns = [pa.concat_arrays([pa.array(a), none]), pa.concat_arrays([pa.array(b), none]), *ints, pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(rows)])]
        return pa.table(columns, names=["a", "b", "label", "size", "depth", "rows"])

    met = placed.join(vectors.select("print", "vector"), "print")
    return stage(met.groupBy("block").applyInArrow(compare, "a long, b long, label int, size int, depth int, rows long"), "neighbours")


def _close_pairs(vectors: DataFrame, window: int, cosine: float, recall: float, seed: int) -> DataFrame:
    """Links (a, b) from as many passes as each label needs."""
    keys = ["label", "size"]
    centres = _centres(vectors)
    first = vectors.join(small_side(centres), keys).withColumns({"start": F.lit(0), "stop": F.lit(1)})
    found = _neighbour_links(_with_bits(first, seed), vectors, window, cosine)
    crowds = found.where(F.col("a").isNull()).groupBy(*keys).agg(F.percentile("depth", F.lit(_CROWDED), F.col("rows")).alias("depth"))
    # The chance that a plane leaves a pair just at the threshold on one side. Where most pairs are
    # closer than that, the pair is no closer than others, and one half is the least.
    spread = F.greatest(1 - F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x), F.lit(1e-9))
    agree = 1 - F.acos(F.greatest(F.lit(0.0), 1 - (1 - cosine) / spread)) / np.pi
    passes = F.ceil(np.log(1 - recall) / F.log1p(-F.least(F.pow(agree, "depth"), F.lit(0.999)))).cast("int")
    more = stage(centres.join(crowds, keys).select(*keys, "centre", F.lit(1).alias("start"), passes.alias("stop")).where("stop > 1"), "crowded")
    links = found.where(F.col("a").isNotNull()).select("a", "b")
    if more.isEmpty():
        return links
    again = _neighbour_links(_with_bits(vectors.join(small_side(more), keys), seed), vectors, window, cosine)
    return links.union(again.where(F.col("a").isNotNull()).select("a", "b"))


def _in_blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the rows with equal keys to blocks; every two blocks i <= j meet in a group of their own.

    So no group grows with the rows of a key.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks")


def _links_within(members: DataFrame, cosine: float) -> DataFrame:
    """For each row of a component, the copies of it and of the vectors it is close to."""
    met = _in_blocks(members, ["component"]).select("component", "i", "j", "own", "print", "copies", "vector")

    def count(table: pa.Table) -> pa.Table:
        unit, own = _unit(table["vector"].combine_chunks()), table["own"].to_numpy()
        copies, found = table["copies"].to_numpy(), np.zeros(len(table), np.int64)
        rows = np.flatnonzero(own == table["i"][0].as_py())
        others = np.flatnonzero(own == table["j"][0].as_py())
        near = unit[rows] @ unit[others].T >= cosine
        found[rows] = near @ copies[others]
        if table["i"][0].as_py() != table["j"][0].as_py():
            found[others] = copies[rows] @ near
        else:  # a vector's own copies are counted apart, as rounding may put them below the threshold
            found[rows] -= near.diagonal() * copies[rows]
        return pa.table({"print": table["print"], "near": found})

    return met.groupBy("component", "i", "j").applyInArrow(count, "print long, near long").groupBy("print").agg(F.sum("near").alias("near"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93, window: int = 500, recall: float = 0.99, seed: int = 11) -> DataFrame:
    """Link vectors with equal labels and a cosine similarity of at least ``cosine``.

    ``vectors`` needs vec_id, embedding and label. Returns per row: vec_id,
    n_links (other rows linked to it), component_id (smallest vec_id reachable
    over links, itself included) and kept (it is that one). Rows without a
    label, and vectors that are NULL, empty, all 0 or hold a NULL, NaN or
    infinite component, link with nothing; nor do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur. A pair
    just at the threshold is found with a chance of about ``recall``, closer ones
    more often, and all of them in labels of up to ``window`` different vectors.
    """
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("print", F.when(F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)), F.xxhash64("label", "vector")))
    usable = rows.where(F.col("print").isNotNull())
    counts = usable.groupBy("print").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = stage(usable.select("print", "label", "vector", F.size("vector").alias("size")).dropDuplicates(["print"]), "vectors")

    links = _close_pairs(distinct, window, cosine, recall, seed)
    components = connected_components(links)
    members = stage(components.withColumnRenamed("node", "print").join(counts, "print").join(distinct.select("print", "vector"), "print"), "families")
    smallest = members.groupBy("component").agg(F.min("first").alias("family"))
    linked = members.select("print", "component").join(smallest, "component").join(_links_within(members, cosine), "print")
    labels = stage(counts.join(linked.select("print", "family", "near"), "print", "left"), "linked")
    component = F.coalesce("family", "first", "vec_id")
    return rows.select("vec_id", "print").join(labels, "print", "left").select(
        "vec_id",
        (F.coalesce("near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its family."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
