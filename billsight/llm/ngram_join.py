"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

A grouped prefix join. Two sets of n-grams can only be similar enough if
they share one of their rarest members, so each document is looked up by a
short prefix of its n-grams, rarest first. Documents with the same prefix
and size form one group; groups that share a prefix member and pass the size
and position bounds are paired, and only then are their members' whole texts
compared.

Only who is connected with whom is wanted, not every pair. So for each
prefix member all groups are first compared with one of them, the pivot.
What that connects needs no further pairs; the rest is paired in full. A
family of thousands of copies thus costs as many comparisons as it has
documents, and no link between two families is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.components import connected_components
from billsight.llm.staging import frees_memory, small_side, stage, summed_arrays, unused_name
from billsight.llm.wordhash import lists, mix, shingles_of, signed, text_slices, words_of

# Counters that rank n-grams by how common they are; hashes share counters.
_COUNTER_BITS = 18


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each row, in hash order."""
    for part in text_slices(column):
        words = words_of(part)
        for row in range(len(part)):
            yield np.unique(shingles_of(words, words.first[row], words.first[row + 1], size))


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part in text_slices(batch.column(0)):
            words = words_of(part)
            for row in range(len(part)):
                grams = shingles_of(words, words.first[row], words.first[row + 1], size)
                np.add.at(total, _counter(grams), 1)

    return summed_arrays(docs.select("text"), add, 1 << _COUNTER_BITS, "int64")


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: set size, fingerprint of the set, its group, and the group's prefix."""
    ranks = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, groups, prefixes = [], [], [], []
            for grams in _sets(batch.column("text"), size):
                n = len(grams)
                order = np.argsort(ranks.value[_counter(grams)], kind="stable")
                prefix = grams[order[: n - (percent * n + 99) // 100 + 1]] if n else grams
                counts.append(n)
                prints.append(np.bitwise_xor.reduce(mix(grams)) + np.uint64(n))
                places = np.arange(len(prefix), dtype=np.uint64)
                groups.append(np.bitwise_xor.reduce(mix(prefix + mix(places))) + np.uint64(n))
                prefixes.append(prefix)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(signed(np.array(prints, np.uint64))),
                    pa.array(signed(np.array(groups, np.uint64))),
                    lists(signed(np.concatenate([np.zeros(0, np.uint64), *prefixes])), [len(p) for p in prefixes]),
                ],
                names=["doc_id", "row_key", "n_shingles", "print", "group", "prefix"],
            )

    return stage(
        docs.mapInArrow(of, "doc_id long, row_key long, n_shingles long, print long, `group` long, prefix array<long>"), "prefixes"
    )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that meet first at these prefix positions can still be similar enough."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    shared = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (shared * (100 + percent) >= percent * (n + m)) & (n * 100 >= m * percent) & (m * 100 >= n * percent)


def similar_pairs(docs: DataFrame, members: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) of set fingerprints whose texts are similar enough.

    ``members`` names one row of ``docs`` (by ``row_key``) for each fingerprint.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
    keys = small_side(stage(members.select("print", "row_key").join(wanted, "print", "left_semi"), "wanted"))
    texts = stage(docs.select("row_key", "text").join(keys, "row_key").select("print", "text"), "texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch.column("text_a"), size), _sets(batch.column("text_b"), size), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stage(both.mapInArrow(of, "a long, b long"), "similar")


def _paired(groups: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Expand pairs of groups (g, h) into pairs (a, b) of their members that aren't connected yet."""
    x = left.select(F.col("group").alias("g"), F.col("print").alias("a"), F.col("component").alias("ca"))
    y = right.select(F.col("group").alias("h"), F.col("print").alias("b"), F.col("component").alias("cb"))
    found = groups.join(x, "g").join(y, "h").where(F.col("ca") != F.col("cb"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _connected(members: DataFrame, links: DataFrame) -> DataFrame:
    """Set each member's component by the links found so far."""
    found = connected_components(links).withColumnRenamed("node", "print").withColumnRenamed("component", "found")
    return stage(
        members.drop("component").join(found, "print", "left").withColumn("component", F.coalesce("found", "print")).drop("found"),
        "members",
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent``/100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, n_shingles (size of the set) and
    component_id, the smallest doc_id reachable over links between similar
    documents; row_key identifies the row by its id and text. A text with fewer words than ``size`` is one shingle; a NULL or
    blank text has none and links with nothing, so it keeps its own doc_id.
    Rows that repeat a doc_id are compared by their own texts. NULL ids are
    skipped when the smallest is taken.
    """
    docs = docs.select("doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    sets = _prefixes(docs, size, percent)
    filled = sets.where(F.col("n_shingles") > 0)
    members = stage(
        filled.groupBy("print", "group", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"))
        .withColumn("component", F.col("print")),
        "members",
    )

    groups = filled.select("group", "n_shingles", "prefix").dropDuplicates(["group"])
    postings = groups.select("group", "n_shingles", F.posexplode("prefix").alias("pos", "gram"))
    shared = postings.groupBy("gram").count().where(F.col("count") > 1).select("gram")
    postings = stage(postings.join(shared, "gram", "left_semi"), "postings")

    # The pivot of a prefix member: where it stands earliest, so with the fewest rarer n-grams before it.
    pivots = postings.groupBy("gram").agg(F.min(F.struct("pos", "group", "n_shingles")).alias("p")).select("gram", "p.*")
    met = pivots.alias("p").join(postings.alias("q"), "gram").where(F.col("p.group") != F.col("q.group"))
    met = met.where(_may_link("p", "q", percent)).select(F.col("p.group").alias("g"), F.col("q.group").alias("h")).distinct()
    leads = members.groupBy("group").agg(F.min("print").alias("print"), F.count(F.lit(1)).alias("sets"))
    alone = leads.where(F.col("sets") > 1).select(F.col("group").alias("g"), F.col("group").alias("h"))
    leads = leads.select("group", "print", F.col("print").alias("component"))
    links = similar_pairs(docs, members, stage(_paired(met.union(alone), leads, members), "pairs"), size, percent)
    members = _connected(members, links)

    # Whatever the pivots left apart is paired in full.
    span = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stage(postings.join(span, "group"), "placed")
    main = placed.groupBy("gram").agg(F.min(F.struct("pos", "group", "low")).alias("p")).select("gram", F.col("p.low").alias("main"))
    apart = placed.join(main, "gram").where((F.col("low") != F.col("main")) | (F.col("high") != F.col("main"))).drop("main")
    rest = apart.alias("p").join(placed.alias("q"), "gram").where(
        (F.col("p.group") != F.col("q.group"))
        & ((F.col("p.low") != F.col("q.high")) | (F.col("p.high") != F.col("q.low")))
        & _may_link("p", "q", percent)
    )
    rest = rest.select(F.least("p.group", "q.group").alias("g"), F.greatest("p.group", "q.group").alias("h")).distinct()
    mixed = span.where(F.col("low") != F.col("high")).select(F.col("group").alias("g"), F.col("group").alias("h"))
    more = similar_pairs(docs, members, stage(_paired(rest.union(mixed), members, members), "pairs"), size, percent)
    if more.head(1):
        members = _connected(members, links.union(more))

    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(smallest, "component").select("print", "n_shingles", "component_id")
    return sets.join(labels, ["print", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "row_key"
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id; all columns stay.

    Blank and NULL texts belong to no group and stay. Of rows alike in id and text one stays.
    """
    rows = stage(near_duplicates(docs, size, percent), "groups")
    filled = rows.where(F.col("n_shingles") > 0)
    kept = filled.groupBy(F.col("component_id").alias("group")).agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("kept"))
    gone = filled.join(kept, F.col("component_id").eqNullSafe(F.col("group"))).where(F.col("row_key") != F.col("kept"))
    row = unused_name(docs, "_row")
    gone = small_side(stage(gone.select(F.col("row_key").alias(row)).distinct(), "gone"))
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    left = keyed.join(gone, row, "left_anti")
    again = stage(filled.groupBy("row_key").count().where(F.col("count") > 1).select(F.col("row_key").alias(row)), "again")
    if again.head(1):
        again = small_side(again)
        left = left.join(again, row, "left_anti").unionByName(left.join(again, row, "left_semi").dropDuplicates([row]))
    return left.select(*docs.columns)


def document_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its family of near-copies: sets of 4-word shingles that agree by 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)
