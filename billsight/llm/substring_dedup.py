"""Find and remove passages that repeat across documents.

Every run of ``min_words`` words that two documents share is found, wherever
it stands and however its lines break; overlapping runs make up the whole
passage. Only runs around a few repeated words can be shared: each run is
named after the smallest hash of the short word groups in it, its anchor, and
runs whose anchor occurs once are left out early. Equal runs have equal
anchors, so they meet in one place.

Paragraphs (lines) that differ a little are compared by MinHash banding:
similar ones very likely agree in at least one band, and those that do are
then compared exactly. The first occurrence stays, and what touches is joined
to one span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsight.llm.components import connected_components
from billsight.llm.ngram_join import similar_pairs
from billsight.llm.staging import frees_memory, small_side, stage, unused_name
from billsight.llm.wordhash import Words, lists, mix, run_hashes, shingles_of, signed, text_slices, words_of

_SHINGLE = 5
_ROWS = 2  # MinHash values to a band
_BLOCK = 500  # paragraphs compared at once, with as many others
_ANCHOR = 8  # words in an anchor
_FILTER_BITS = 28  # at most 32 MB are sent to every executor
_CHUNK_BITS = 19
_UNITS = "doc_id long, row_key long, first int, last int, start int, `end` int, print long, bands array<long>"
_SPAN = ["doc_id", "row_key", "first", "last", "start", "end", "removed", "first_doc_id"]


def bands_for(similarity: float, recall: float, rows: int = _ROWS) -> int:
    """Bands that let a pair just at the threshold meet with a chance of ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every run of ``min_words`` words within a row, its anchor, and where a new group of runs begins.

    Neighbours with one anchor make a group. All runs of a group overlap.
    """
    size = min(_ANCHOR, min_words)
    reach, count = min_words - size + 1, len(words.hash) - min_words + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none
    places = np.arange(len(words.hash) - size + 1)
    grams = run_hashes(words, places, places + size)
    anchor = reduce(np.minimum, (grams[i : i + count] for i in range(reach)))
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    first = np.flatnonzero(row[:count] == row[min_words - 1 :])
    anchor = anchor[first]
    opens = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[first[1:]] != row[first[:-1]]))[: len(first)])
    since = np.arange(len(first)) - np.repeat(opens, np.diff(np.append(opens, len(first))))
    return first, anchor, np.flatnonzero(since % reach == 0)


def _repeated_anchors(docs: DataFrame, min_words: int) -> np.ndarray:
    """A bit for the low bits of each anchor that occurs more than once; others may share its bit."""

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                _, anchor, opens = _runs(words_of(part), min_words)
                yield pa.RecordBatch.from_arrays([pa.array(signed(anchor[opens]))], names=["anchor"])

    counts = docs.select("text").mapInArrow(of, "anchor long").groupBy("anchor").count()
    repeated = stage(counts.where("count > 1").select("anchor"), "anchors")
    bits = min(_FILTER_BITS, max(_CHUNK_BITS, (64 * repeated.count()).bit_length()))
    places = repeated.select(F.col("anchor").bitwiseAND(F.lit((1 << bits) - 1)).alias("place")).distinct()

    def pack(table: pa.Table) -> pa.Table:
        place = table["place"].to_numpy()
        held = np.zeros(1 << _CHUNK_BITS, bool)
        held[place & (len(held) - 1)] = True
        return pa.table({"chunk": [int(place[0]) >> _CHUNK_BITS], "held": [np.packbits(held, bitorder="little").tobytes()]})

    found = np.zeros((1 << bits - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    chunks = places.withColumn("chunk", F.shiftright("place", _CHUNK_BITS)).groupBy("chunk").applyInArrow(pack, "chunk long, held binary")
    for row in chunks.toLocalIterator():
        found[row.chunk] = np.frombuffer(row.held, np.uint8)
    return found.ravel()


def _shared_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Spans of words that another document holds word for word, in parts that overlap."""
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, min_words))

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part)
                first, anchor, opens = _runs(words, min_words)
                place = anchor[opens] & np.uint64(8 * len(held) - 1)
                known = (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                counts = np.diff(np.append(opens, len(first)))
                first, opens, counts = first[np.repeat(known, counts)], opens[known], counts[known]
                leads = first[np.cumsum(counts) - counts]
                own = np.searchsorted(words.first, leads, side="right") - 1
                base = np.repeat(part.offsets[own], counts)
                rows = pa.array(part.first_row + own)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(anchor[opens])),
                        batch.column("doc_id").take(rows),
                        batch.column("row_key").take(rows),
                        pa.array((leads - words.first[own]).astype(np.int32)),
                        lists(signed(run_hashes(words, first, first + min_words)), counts),
                        lists((words.start[first] - base).astype(np.int32), counts),
                        lists((words.end[first + min_words - 1] - base).astype(np.int32), counts),
                    ],
                    names=["anchor", "doc_id", "row_key", "lead", "prints", "starts", "ends"],
                )

    columns = "anchor long, doc_id long, row_key long, lead int, prints array<long>, starts array<int>, ends array<int>"
    # All that follows groups by the anchor and more, so the runs are shuffled once.
    runs = docs.mapInArrow(of, columns).repartition("anchor").select("*", F.posexplode("prints").alias("at", "print"))
    runs = runs.select("anchor", "doc_id", "row_key", "lead", "at", "print", F.get("starts", "at").alias("start"), F.get("ends", "at").alias("end"))
    equal = Window.partitionBy("anchor", "print")
    runs = runs.select("*", *(f.over(equal).alias(n) for n, f in (("low", F.min("row_key")), ("high", F.max("row_key")), ("first_doc_id", F.min("doc_id")))))
    runs = runs.where(F.col("low") != F.col("high")).withColumn("removed", ~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
    return runs.groupBy("anchor", "row_key", "lead", "removed").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.col("lead") + F.col("at")).alias("first"), F.max(F.col("lead") + F.col("at") + min_words).alias("last"),
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
    ).select(*_SPAN)


def _units(docs: DataFrame, min_words: int, bands: int) -> DataFrame:
    """Paragraphs of at least ``min_words`` words, with their bands."""

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part)
                count = len(words.hash)
                if not count:
                    continue
                row = np.repeat(np.arange(len(part)), np.diff(words.first))
                line = np.searchsorted(np.flatnonzero(part.data == 10), words.start)
                opens = np.append(True, (row[1:] != row[:-1]) | (line[1:] != line[:-1]))
                first = np.flatnonzero(opens)
                last = np.append(first[1:], count)
                long = last - first >= min_words
                first, last = first[long], last[long]

                # The smallest MinHash of each paragraph's shingles, for every function.
                padded = np.append(words.hash, np.zeros(_SHINGLE, np.uint64))
                grams = reduce(lambda total, i: mix(total) + padded[i : i + count], range(_SHINGLE), np.zeros(count, np.uint64))
                edges = np.stack([first, np.maximum(last - _SHINGLE + 1, first + 1)], 1).ravel()
                values = np.zeros((len(first), bands), np.uint64)
                for k in range(bands * _ROWS if len(first) else 0):
                    hashed = np.append(mix(grams ^ mix(np.array([k], np.uint64))), np.uint64(0))
                    values[:, k // _ROWS] = mix(values[:, k // _ROWS] + np.minimum.reduceat(hashed, edges)[::2])
                values += np.arange(bands, dtype=np.uint64)

                own = row[first]
                base = words.first[own]
                rows = pa.array(part.first_row + own)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("row_key").take(rows),
                        pa.array((first - base).astype(np.int32)),
                        pa.array((last - base).astype(np.int32)),
                        pa.array((words.start[first] - part.offsets[own]).astype(np.int32)),
                        pa.array((words.end[last - 1] - part.offsets[own]).astype(np.int32)),
                        pa.array(signed(run_hashes(words, first, last))),
                        lists(signed(values.ravel()), np.full(len(first), bands)),
                    ],
                    names=["doc_id", "row_key", "first", "last", "start", "end", "print", "bands"],
                )

    return stage(docs.mapInArrow(of, _UNITS), "passages")


def _paragraph_texts(docs: DataFrame, units: DataFrame, prints: DataFrame) -> DataFrame:
    """(row_key, text) of one paragraph for each print wanted, with the print as its row_key."""
    one = units.join(small_side(prints), "print", "left_semi").groupBy("print").agg(F.min(F.struct("row_key", "start", "end")).alias("at"))
    places = one.groupBy("at.row_key").agg(F.collect_list(F.struct("at.start", "at.end", "print")).alias("places"))
    held = docs.select("row_key", "text").join(small_side(stage(places, "places")), "row_key").dropDuplicates(["row_key"])

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                data = text.as_py().encode()
                found = [(p["print"], data[p["start"] : p["end"]].decode()) for p in places.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found]), pa.array([t for _, t in found])], names=["row_key", "text"])

    return stage(held.mapInArrow(of, "row_key long, text string"), "paragraphs")


def _similar_paragraphs(docs: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """Links between the prints of different paragraphs that are similar enough."""
    banded = units.select("print", F.explode("bands").alias("band"))
    full = banded.groupBy("band").agg(F.min("print").alias("low"), F.max("print").alias("high")).where(F.col("low") != F.col("high"))
    met = stage(banded.join(small_side(stage(full.select("band"), "bands")), "band").groupBy("band", "print").count(), "met")
    # The commonest paragraph of a band is the likeliest source of the others.
    pivots = met.groupBy("band").agg(F.max(F.struct("count", "print"))["print"].alias("pivot"))
    met = stage(met.select("band", "print").join(pivots, "band"), "met")
    prints = stage(met.select("print").distinct(), "prints")
    texts = _paragraph_texts(docs, units, prints)
    members = prints.withColumn("row_key", F.col("print"))
    pairs = met.where(F.col("pivot") != F.col("print")).select(F.col("pivot").alias("a"), F.col("print").alias("b")).distinct()
    links = similar_pairs(texts, members, pairs, _SHINGLE, percent)
    # Where a band's pivot doesn't connect all of it, all are compared with each other.
    found = connected_components(links)
    placed = met.join(found.toDF("print", "found"), "print", "left").withColumn("component", F.coalesce("found", "print"))
    placed = stage(placed.join(found.toDF("pivot", "main"), "pivot", "left").withColumn("main", F.coalesce("main", "pivot")), "placed")
    mixed = placed.where(F.col("component") != F.col("main")).select("band").distinct()
    placed = placed.join(mixed, "band", "left_semi").select("band", "print", (F.col("component") != F.col("main")).alias("apart"))
    return found.union(_links_in_blocks(texts, placed, percent))


def _links_in_blocks(texts: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Compare each band's paragraphs that stand ``apart`` with all of the band.

    The others are connected already. Both kinds are dealt to blocks, and every
    two blocks of which one stands apart meet in a group of their own, so no
    task grows with the band. Each group returns at most one link for each
    paragraph; these connect the same paragraphs as all similar pairs do.
    """
    sizes = met.groupBy("band").agg(F.count_if(~F.col("apart")).alias("joined"), F.count_if("apart").alias("loose"))
    whole = F.col("joined") + F.col("loose") <= _BLOCK  # one block holds the band
    blocks = {c: F.ceil(F.col(c) / _BLOCK).cast("int") for c in ("joined", "loose")}
    dealt = met.join(sizes.select("band", whole.alias("whole"), *(n.alias(c) for c, n in blocks.items())), "band")
    place = F.xxhash64("print")
    own = F.when(F.col("apart"), F.col("joined") + F.pmod(place, F.col("loose"))).otherwise(F.pmod(place, F.col("joined")))
    partners = F.sequence(F.when(F.col("apart"), 0).otherwise(F.col("joined")), F.col("joined") + F.col("loose") - 1)
    dealt = dealt.withColumn("own", F.when(F.col("whole"), 0).otherwise(own).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.when(F.col("whole"), F.array(F.lit(0))).otherwise(partners)))
    # Two blocks that meet are also compared within, so a block meets itself only where it is the only one.
    dealt = dealt.where((F.col("own") != F.col("other")) | (F.col("joined") + F.col("loose") == 1) | F.col("whole"))
    dealt = dealt.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    groups = dealt.join(texts.withColumnRenamed("row_key", "print"), "print")

    def connect(table: pa.Table) -> pa.Table:
        own = []
        for part in text_slices(table["text"]):
            words = words_of(part)
            own += [np.unique(shingles_of(words, words.first[r], words.first[r + 1], _SHINGLE)) for r in range(len(part))]
        counts = np.array([len(x) for x in own])
        grams, places, seen = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        column = np.cumsum(seen > 1) - 1  # only shingles of two paragraphs or more can be shared
        rows, shared = np.repeat(np.arange(len(own)), counts), seen[places] > 1
        rows, columns = rows[shared], column[places[shared]]
        both = np.zeros((len(own), len(own)), np.float32)
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        for start in range(0, int(column[-1]) + 1, 4096):
            low, high = np.searchsorted(columns, [start, start + 4096])
            held = np.zeros((len(own), 4096), np.float32)
            held[rows[low:high], columns[low:high] - start] = 1
            both += held @ held.T
        near = 100 * both >= percent * (counts[:, None] + counts[None, :] - both)
        np.fill_diagonal(near, True)
        label, before = np.arange(len(own)), None
        while before is None or (label != before).any():
            before, label = label, np.where(near, label[None, :], len(own)).min(1)
        prints = table["print"].to_numpy()
        linked = label != np.arange(len(own))
        return pa.table({"a": prints[linked], "b": prints[label[linked]]})

    return stage(groups.groupBy("band", "i", "j").applyInArrow(connect, "a long, b long"), "linked")


def repeated_passages(docs: DataFrame, min_words: int = 20, percent: int = 80, recall: float = 0.99) -> DataFrame:
    """Spans of at least ``min_words`` words that occur in more than one document, the same or nearly so.

    Word for word, every such passage is found whole, also within or across lines.

    ``docs`` needs doc_id and text. Returns per span: doc_id, start and end
    (bytes of the UTF-8 text), words, removed (false where the passage occurs
    first, by doc_id), first_doc_id, the document that keeps it, and row_key,
    which identifies the row by its id and text. Paragraphs count as the same
    from a Jaccard similarity of ``percent``/100 of their 5-word shingles.
    Repeats within one document only are left alone. NULL and blank texts have
    no passages.
    """
    docs = docs.select("doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    units = _units(docs, min_words, bands_for(percent / 100, recall))
    found = stage(connected_components(_similar_paragraphs(docs, units, percent)).toDF("print", "component"), "similar")
    copies = units.drop("bands").join(small_side(found), "print")
    kept = copies.groupBy("component").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"), F.min("doc_id").alias("first_doc_id"))
    kept = stage(kept.where(F.col("low") != F.col("high")).select("component", "first_doc_id"), "kept")
    copies = copies.join(small_side(kept), "component").withColumn("removed", ~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
    repeats = copies.select(*_SPAN).union(_shared_runs(docs, min_words))

    # Join what touches or overlaps. A window holds the passages of one document.
    order = Window.partitionBy("row_key", "removed").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = repeats.withColumn("opens", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1))).withColumn("span", F.sum("opens").over(order))
    return (
        islands.groupBy("row_key", "removed", "span")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("last") - F.min("first")).alias("words"), F.min("first_doc_id").alias("first_doc_id"),
        )
        .where(F.col("words") >= min_words)
        .select("doc_id", "start", "end", "words", "removed", "first_doc_id", "row_key")
    )


def without_repeated_passages(docs: DataFrame, min_words: int = 20, percent: int = 80) -> DataFrame:
    """Cut repeated passages out of the texts, except where they occur first; all columns stay.

    A document of which nothing but white space is left goes. ``n_chars``, if there, is set anew for texts that change.
    """
    spans = repeated_passages(docs, min_words, percent).where("removed")
    row, places = unused_name(docs, "_row"), unused_name(docs, "_cuts")
    cuts = spans.groupBy(F.col("row_key").alias(row)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(places))
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text")).join(small_side(stage(cuts, "cuts")), row, "left")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, cuts, strict=True):
            if places.is_valid:
                data, at, left = text.as_py().encode(), 0, []
                for place in places.as_py():
                    left.append(data[at : place["start"]])
                    at = max(at, place["end"])
                out.append(b"".join([*left, data[at:]]).decode())
            else:
                out.append(text.as_py())
        return pa.array(out, pa.string())

    changed = F.col(places).isNotNull()
    left = keyed.withColumn("text", cut("text", places)).where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 20 words or more that documents share, with the document that keeps it."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_key")
