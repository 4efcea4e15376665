"""Find benchmark items in documents, word for word or slightly changed.

Every run of words as long as an item gets a 64-bit SimHash, and so does the
item; similar runs differ in few bits. The bits are cut into four blocks. Two
fingerprints within the radius have a block that differs in at most one bit,
so a lookup of the blocks misses none of them. What is met is then compared
by its shingles, of which those that many different items share weigh less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from billsight.llm.staging import frees_memory, small_side, stage, unused_name
from billsight.llm.wordhash import Words, lists, run_hashes, shingles_of, signed, text_slices, words_of

_SHINGLE = 5
RADIUS = 7  # four blocks: at least one differs in 7 // 4 = 1 bit at most
_ITEMS_AT_ONCE = 2000
_WORDS_AT_ONCE = 1 << 13
_NEAR = np.append(0, 1 << np.arange(16))


def _window(words: int) -> int:
    """The window for an item of so many words: the next lower of 1, 2, 3, ... growing by about a fifth."""
    size = 1
    while (after := max(size + 1, size * 6 // 5)) <= words:
        size = after
    return size


def _fingerprints(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each window size, the SimHash of every window over the words, by its first word."""
    signs = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * 2 - 1
    # Sums of up to 127 signs are right in 8 bits even where the running total wraps.
    for kind, own in ((np.int8, [s for s in sizes if s <= 127]), (np.int32, [s for s in sizes if s > 127])):
        if own:
            total = np.zeros((len(signs) + 1, 64), kind)
            np.cumsum(signs, axis=0, dtype=kind, out=total[1:])
        for size in own:
            if size <= len(signs):
                yield size, np.packbits(total[size:] - total[:-size] > 0, axis=1).view(np.uint64).ravel()


@dataclass
class ItemIndex:
    """Fingerprints of some benchmark items, found by any 16-bit block that differs in one bit at most."""

    ids: list[int]
    shingles: list[np.ndarray]
    weights: list[np.ndarray]
    lengths: np.ndarray
    # By window size: fingerprints, their items, where in the item they begin, and the items listed by each block's value.
    prints: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]

    @classmethod
    def of(cls, items: list[Row]) -> ItemIndex:
        """From rows of item_id, text and grams, the shingles with the number of items that hold each."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        shingles, weights, lengths = [], [], []
        for number, item in enumerate(items):
            words = next(words_of(part) for part in text_slices(pa.array([item.text])))
            count = len(words.hash)
            lengths.append(count)
            shingles.append(np.array([g.gram for g in item.grams], np.int64).view(np.uint64))
            weights.append(1 / np.array([g.items for g in item.grams]))
            if count:
                size = _window(count)
                ((_, prints),) = _fingerprints(words.hash, [size])
                for start in {0, count - size}:
                    found.setdefault(size, []).append((int(prints[start]), number, start))
        tables = {}
        for size, rows in found.items():
            prints = np.array([r[0] for r in rows], np.uint64)
            blocks = []
            for values in prints.view(np.uint16).reshape(-1, 4).T:
                near = (values[:, None] ^ _NEAR).ravel()
                order = np.argsort(near, kind="stable")
                blocks.append((np.searchsorted(near[order], np.arange(65537)), order // len(_NEAR)))
            tables[size] = (prints, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), blocks)
        return cls([i.item_id for i in items], shingles, weights, np.array(lengths), tables)

    def similarity(self, item: int, words: Words, first: int, last: int) -> float:
        """Weighted Jaccard similarity of the item's shingles and those of words first..last-1.

        Shingles that the item lacks weigh as much as its own do on average.
        """
        own, other = self.weights[item], np.unique(shingles_of(words, first, last, _SHINGLE))
        both = np.isin(self.shingles[item], other, assume_unique=True)
        return own[both].sum() / (own.sum() + (len(other) - both.sum()) * own.mean())

    def search(self, words: Words, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(row, item, similarity) for every window that is similar enough to an item."""
        row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        sizes, seen = sorted(self.prints), set()
        for start in range(0, len(row), _WORDS_AT_ONCE):
            stop = start + _WORDS_AT_ONCE
            for size, prints in _fingerprints(words.hash[start : stop + max(sizes) - 1], sizes):
                prints = prints[:_WORDS_AT_ONCE]
                known, items, starts, blocks = self.prints[size]
                for k, values in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
                    firsts, listed = blocks[k]
                    low, high = firsts[values], firsts[values.astype(np.int32) + 1]
                    places = np.flatnonzero(high > low)
                    counts = (high - low)[places]
                    windows = np.repeat(places, counts)
                    offsets = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
                    fits = listed[np.repeat(low[places], counts) + offsets]
                    near = np.bitwise_count(prints[windows] ^ known[fits]) <= RADIUS
                    for window, fit in zip((windows[near] + start).tolist(), fits[near].tolist(), strict=True):
                        own = row[window]
                        first = max(window - starts[fit], words.first[own])
                        last = min(first + self.lengths[items[fit]], words.first[own + 1])
                        key = (first, last, items[fit])
                        if row[window + size - 1] == own and key not in seen:
                            seen.add(key)
                            if (found := self.similarity(items[fit], words, first, last)) >= threshold:
                                yield own, items[fit], found


def _weighed_items(benchmark: DataFrame) -> DataFrame:
    """Items with words, as item_id, text and grams: their shingles, each with the number of different texts that hold it."""

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part)
                own = [np.unique(shingles_of(words, words.first[r], words.first[r + 1], _SHINGLE)) for r in range(len(part))]
                rows = batch.slice(part.first_row, len(part))
                grams = lists(signed(np.concatenate(own)), [len(g) for g in own])
                prints = pa.array(signed(run_hashes(words, words.first[:-1], words.first[1:])))
                yield pa.RecordBatch.from_arrays([*rows.columns, prints, grams], names=["item_id", "text", "print", "grams"])

    items = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item_id", "text")
    items = stage(items.mapInArrow(of, "item_id long, text string, print long, grams array<long>"), "items")
    counts = items.dropDuplicates(["print"]).select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("items"))
    held = items.dropDuplicates(["item_id", "print"]).select("item_id", "text", "print", F.explode("grams").alias("gram")).join(counts, "gram")
    held = held.groupBy("item_id", "print").agg(F.first("text").alias("text"), F.collect_list(F.struct("gram", "items")).alias("grams"))
    return stage(held.drop("print"), "weighed")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, as rows of doc_id, item_id, similarity (the best place's) and row_key.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. The items
    are a fixed, small set; they are sent to every task 2,000 at a time.
    Similarity is the weighted Jaccard similarity of 5-word shingles between
    the item and a run of as many words. Items and documents without words
    match nothing; an item shorter than five words only matches itself.
    """
    docs = docs.select("doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    spark, schema = docs.sparkSession, "doc_id long, item_id long, similarity double, row_key long"

    def search(items: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex.of(items))

        @frees_memory
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in text_slices(batch.column("text")):
                    found = [(part.first_row + r, index.ids[i], s) for r, i, s in index.search(words_of(part), similarity)]
                    rows = pa.array([f[0] for f in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(rows),
                            pa.array([f[1] for f in found], pa.int64()),
                            pa.array([f[2] for f in found], pa.float64()),
                            batch.column("row_key").take(rows),
                        ],
                        names=["doc_id", "item_id", "similarity", "row_key"],
                    )

        return docs.mapInArrow(of, schema)

    found, block = spark.createDataFrame([], schema), []
    for item in _weighed_items(benchmark).toLocalIterator():
        block.append(item)
        if len(block) == _ITEMS_AT_ONCE:
            found, block = found.union(search(block)), []
    if block:
        found = found.union(search(block))
    return found.groupBy("doc_id", "row_key", "item_id").agg(F.max("similarity").alias("similarity")).select("doc_id", "item_id", "similarity", "row_key")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Drop the documents that hold a benchmark item; all columns stay."""
    row = unused_name(docs, "_row")
    hits = stage(benchmark_matches(docs, benchmark, similarity).select(F.col("row_key").alias(row)).distinct(), "hits")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return keyed.join(small_side(hits), row, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items).drop("row_key")
