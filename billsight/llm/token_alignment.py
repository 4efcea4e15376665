"""Align the tokens of two tokenizers on the same texts, and count which stand for each other.

Both tokenizers cut a text at byte offsets. Offsets where both cut split the
text into groups; within a group, tokens whose bytes overlap are linked. Most
groups are one token of either kind with the same bytes. For those a map made
once from the two vocabularies names the partner, and they are counted in an
array as long as the vocabulary. Only the pairs of other groups are shuffled.

Texts are cut at spaces first, as no token of either kind runs across one from
behind another character, and each distinct part of a batch is tokenized once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.byte_bpe import SPLIT_PATTERN
from billsight.llm.staging import frees_memory, stage, summed_arrays
from billsight.llm.wordhash import lists, text_slices

_PARTS = re.compile(r"(?<=\S) (?=[\s\S])")
_SLICE = 2 << 20  # bytes of text tokenized at once
_JOINED = 1000  # parts handed to a tokenizer in one text
_HOT_PAIRS = 1 << 20  # at most 16 MB of pair counts are sent to every executor
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE tokenizer (JSON) and of a SentencePiece model; parsed where they are used."""

    first: str
    second: bytes

    @classmethod
    def read(cls, first: str, second: str) -> Tokenizers:
        """Read both from their paths on this machine; tasks get the contents."""
        return cls(Path(first).read_text(encoding="utf-8"), Path(second).read_bytes())

    @cached_property
    def a(self) -> tiktoken.Encoding:
        """The first tokenizer. Its ids must rise in the order of its merges, as they then serve as ranks."""
        vocabulary = json.loads(self.first)["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in json.loads(self.first)["model"]["merges"])
        merged = [vocabulary[left + right] for left, right in merges]
        if merged != sorted(merged):
            raise ValueError("the ids don't follow the merges")
        kept = {*merged, *(vocabulary[c] for c in _byte_characters())}
        ranks = {data: i for i, data in enumerate(self.bytes_a) if i in kept}
        return tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.second)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        read, characters = json.loads(self.first), _byte_characters()
        ids = {i: token for token, i in read["model"]["vocab"].items()} | {t["id"]: t["content"] for t in read.get("added_tokens", [])}
        tokens = [ids.get(i, "") for i in range(max(ids) + 1)]
        return [bytes(map(characters.__getitem__, token)) if all(c in characters for c in token) else token.encode() for token in tokens]

    @cached_property
    def bytes_b(self) -> list[bytes]:
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        found = map(_BYTE_PIECE.fullmatch, pieces)
        return [bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for p, m in zip(pieces, found, strict=True)]

    @cached_property
    def kind(self) -> type:
        """How ids are packed: in two bytes each, if both vocabularies allow it."""
        return np.uint16 if max(len(self.bytes_a), len(self.bytes_b)) <= 1 << 16 else np.uint32

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))

    @cached_property
    def partner(self) -> np.ndarray:
        """For each id of the first vocabulary the id of the second with the same bytes; -1 if there is none."""
        ids = {data: i for i, data in reversed(list(enumerate(self.bytes_b)))}
        return np.array([ids.get(data, -1) for data in self.bytes_a])

    @cached_property
    def written(self) -> pa.Array:
        """Every id as text, followed by what stands behind it in a group: for either vocabulary first inside, then at the end."""
        n, m = len(self.bytes_a), len(self.bytes_b)
        return pa.array([f"{i}{end}" for size, ends in ((n, ",|"), (m, ",;")) for end in ends for i in range(size)], pa.large_string())


@cache
def _loaded(tokenizers: Tokenizers) -> Tokenizers:
    """One copy of the vocabularies for each Python worker, not for each task; what is sent to tasks stays small."""
    return Tokenizers(tokenizers.first, tokenizers.second)


def default_tokenizers() -> Tokenizers:
    folder = os.environ["TOKENIZER_DIR"]
    return Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def _spread(firsts: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The places of all members of the runs chosen, end to end."""
    lengths = lengths[runs]
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[runs] - (ends - lengths), lengths)


def _packed(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ids of each row as bytes."""
    offsets = np.append(0, np.cumsum(counts)) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and their number in each row."""
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int32)[column.offset : column.offset + len(column) + 1]
    ids = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if offsets[-1] > offsets[0] else np.zeros(0, kind)
    return ids.astype(np.int32), np.diff(offsets) // np.dtype(kind).itemsize


def _by_part(parts: list[str], closed: int, own: Tokenizers) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For both tokenizers the ids of all parts end to end, and their number for each part; which parts come back whole.

    The first ``closed`` parts end in no white space, so they can be joined by spaces and tokenized together.
    """
    firsts = [*range(0, closed, _JOINED), *range(closed, len(parts))]
    data = [b" " + part.encode() for part in parts]
    sizes = np.array(list(map(len, data)))
    ends = np.cumsum(sizes)
    all_ids, all_counts, whole = [], [], np.ones(len(parts), bool)
    for encode, tokens, lengths in (
        (lambda text: own.a.encode_ordinary(" " + text), own.bytes_a, own.lengths[0]),
        (own.b.encode, own.bytes_b, own.lengths[1]),
    ):
        ids, counts = [], np.zeros(len(parts), np.int64)
        for first, last in zip(firsts, [*firsts[1:], len(parts)], strict=False):
            block = slice(first, last)
            found = np.array(encode(" ".join(parts[block])), np.int32)
            cuts = np.cumsum(lengths[found])
            if b"".join(map(tokens.__getitem__, found.tolist())) == b"".join(data[block]):
                counts[block] = np.diff(np.searchsorted(cuts, ends[block] - ends[first] + sizes[first], side="right"), prepend=0)
                ids.append(found)
                continue
            # A part doesn't come back as it was, so the offsets can't be told from the joined text.
            for number in range(first, last):
                found = np.array(encode(parts[number]), np.int32)
                whole[number] &= b"".join(map(tokens.__getitem__, found.tolist())) == data[number]
                counts[number] = len(found)
                ids.append(found)
        all_ids.append(np.concatenate([np.zeros(0, np.int32), *ids]))
        all_counts.append(counts)
    return all_ids, all_counts, whole


def encode_with_both(docs: DataFrame, tokenizers: Tokenizers | None = None) -> DataFrame:
    """Rows (doc_id, row, a_ids, b_ids) with the tokens of each whole text, a space put before it.

    The ids are packed, two or four bytes each (``Tokenizers.kind``), as they make up most of what is stored.
    ``docs`` needs doc_id and text. ``row`` numbers the rows. Strings of special
    tokens are ordinary text. Texts that are NULL or empty have no tokens, nor
    have those that either tokenizer can't give back byte for byte.
    """
    tokenizers = tokenizers or default_tokenizers()

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(tokenizers)
        for batch in batches:
            for piece in text_slices(batch.column("text"), _SLICE):
                rows = batch.slice(piece.first_row, len(piece))
                split = [_PARTS.split(text) if text else [] for text in rows.column("text").to_pylist()]
                counts = np.array(list(map(len, split)))
                codes, parts = pd.factorize(np.array([part for text in split for part in text], object))
                ajar = np.array([part[-1].isspace() for part in parts], bool)
                order = np.argsort(ajar, kind="stable")
                codes = np.argsort(order)[codes]
                ids, sizes, whole = _by_part(list(parts[order]), int((~ajar).sum()), own)
                document = np.repeat(np.arange(len(split)), counts)
                broken = np.bincount(document[~whole[codes]], minlength=len(split)) > 0
                kept = ~broken[document]
                document, codes = document[kept], codes[kept]
                columns = [
                    _packed(i[_spread(np.cumsum(s) - s, s, codes)].astype(own.kind), np.bincount(document, s[codes], minlength=len(split)).astype(np.int64))
                    for i, s in zip(ids, sizes, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "a_ids", "b_ids"])

    encoded = docs.select("doc_id", "text").mapInArrow(of, "doc_id long, a_ids binary, b_ids binary")
    return stage(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")


class _Links:
    """All links of a batch of rows: their token ids, their rows, and which are groups of one known pair."""

    def __init__(self, batch: pa.RecordBatch, own: Tokenizers) -> None:
        self.ids, self.counts = zip(*(_unpacked(batch.column(name), own.kind) for name in ("a_ids", "b_ids")), strict=True)
        cuts = [np.cumsum(lengths[i]) for lengths, i in zip(own.lengths, self.ids, strict=True)]
        size = int(cuts[0][-1]) + 1 if len(cuts[0]) else 1
        cut_a, cut_b = np.zeros(size, bool), np.zeros(size, bool)
        cut_a[cuts[0]], cut_b[cuts[1]] = True, True
        # Each stretch between two cuts of any kind lies in one token of either kind, and is a link.
        ends = np.flatnonzero(cut_a | cut_b)
        self.in_a, self.in_b = cut_a[ends], cut_b[ends]
        self.at_a = np.cumsum(self.in_a) - self.in_a
        self.a, self.b = self.ids[0][self.at_a], self.ids[1][np.cumsum(self.in_b) - self.in_b]
        self.closes = self.in_a & self.in_b
        alone = self.closes & np.append(True, self.closes[:-1])[: len(ends)]
        self.known = alone & (own.partner[self.a] == self.b)
        self.row = np.repeat(np.arange(batch.num_rows), self.counts[0])[self.at_a]

    def digests(self, own: Tokenizers) -> list[str]:
        """SHA-256 of each row's groups, written a1,a2|b1;a3|b2; '' for rows without tokens."""
        n, m = len(own.bytes_a), len(own.bytes_b)
        group = np.cumsum(self.closes) - self.closes
        group_a, group_b = group[self.in_a], group[self.in_b]
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        groups = int(self.closes.sum())
        before_a = np.cumsum(np.bincount(group_a, minlength=groups))
        before_b = np.append(0, np.cumsum(np.bincount(group_b, minlength=groups)))
        order = np.zeros(len(group_a) + len(group_b), np.int64)
        order[np.arange(len(group_a)) + before_b[group_a]] = self.ids[0] + n * last_a
        order[np.arange(len(group_b)) + before_a[group_b]] = self.ids[1] + 2 * n + m * last_b
        text = own.written.take(pa.array(order))
        offsets = np.frombuffer(text.buffers()[1], np.int64)[np.cumsum([0, *(self.counts[0] + self.counts[1])])].tolist()
        data = memoryview(text.buffers()[2] or b"")
        return [sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(offsets, offsets[1:], strict=False)]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, rows) for batch in batches for first in range(0, batch.num_rows, rows))


def linked_pairs(encoded: DataFrame, tokenizers: Tokenizers | None = None) -> DataFrame:
    """Rows (pair, n): how many links of the whole corpus hold token a and token b; pair is a * 2**32 + b."""
    tokenizers = tokenizers or default_tokenizers()

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        own = _loaded(tokenizers)
        for part in _slices(iter([batch])):
            links = _Links(part, own)
            total += np.bincount(links.a[links.known], minlength=len(total))

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(tokenizers)
        for part in _slices(batches):
            links = _Links(part, own)
            pairs = links.a[~links.known].astype(np.int64) << 32 | links.b[~links.known]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(pairs, return_counts=True))), names=["pair", "n"])

    ids = encoded.select("a_ids", "b_ids")
    own = _loaded(tokenizers)
    known = summed_arrays(ids, add, len(own.bytes_a), "int64")
    found = np.flatnonzero(known)
    rows = pd.DataFrame({"pair": found << 32 | own.partner[found], "n": known[found]})
    others = ids.mapInArrow(of, "pair long, n long")
    counted = others.union(encoded.sparkSession.createDataFrame(rows, "pair long, n long")).groupBy("pair").agg(F.sum("n").alias("n"))
    return stage(counted, "pairs")


def _split_by_count(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs with the highest counts, as many as may be broadcast, and all others."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = {row.level: row["count"] for row in pairs.groupBy(level.alias("level")).count().collect()}
    lowest, held = 64, 0
    for n in sorted(sizes, reverse=True):
        held += sizes[n]
        if held > _HOT_PAIRS:
            break
        lowest = n
    return pairs.where(level >= lowest), pairs.where(level < lowest)


def aligned_documents(encoded: DataFrame, tokenizers: Tokenizers | None = None) -> DataFrame:
    """How well the two tokenizations of each row of ``encode_with_both`` agree, measured on the whole corpus.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links of a
    pair that is the most frequent of its second token, ties included),
    count_sum (over the links, how many links of the corpus hold the same pair)
    and groups_sha256. Rows without tokens have zeros and ''.

    The counts of frequent pairs are sent to every executor, so that no task
    gathers all places of one; links of the other pairs look theirs up by a join.
    """
    tokenizers = tokenizers or default_tokenizers()
    spark = encoded.sparkSession
    pairs = linked_pairs(encoded, tokenizers)
    best = pairs.groupBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")).agg(F.max("n").alias("best"))
    # One row for each id of the second vocabulary at most.
    highest = best.toPandas()
    hot, others = _split_by_count(pairs)
    hot = hot.toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((hot["pair"].to_numpy(), hot["n"].to_numpy(), highest["b"].to_numpy(), highest["best"].to_numpy()))

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(tokenizers)
        hot, counts, b, best = shared.value
        top = np.zeros(len(own.bytes_b), np.int64)
        top[b] = best
        for part in _slices(batches):
            links = _Links(part, own)
            pair = links.a.astype(np.int64) << 32 | links.b
            if len(hot):
                place = np.minimum(np.searchsorted(hot, pair), len(hot) - 1)
                known = hot[place] == pair
                n = np.where(known, counts[place], 0)
            else:
                known, n = np.zeros(len(pair), bool), np.zeros(len(pair), np.int64)
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, links.row, n)
            rest = ~known

            def count(which: np.ndarray, rows: np.ndarray = links.row, size: int = part.num_rows) -> pa.Array:
                return pa.array(np.bincount(rows[which], minlength=size))

            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("row"),
                    *(pa.array(c.astype(np.int64)) for c in links.counts),
                    count(links.closes),
                    count(np.ones(len(pair), bool)),
                    count(known & (n == top[links.b])),
                    pa.array(total),
                    pa.array(links.digests(own)),
                    lists(pair[rest], np.bincount(links.row[rest], minlength=part.num_rows)),
                ],
                names=[*_SCORED, "rest"],
            )

    scored = stage(encoded.mapInArrow(of, ", ".join(f"{name} {kind}" for name, kind in _SCORED.items()) + ", rest array<long>"), "scored")
    rest = scored.select("row", F.explode("rest").alias("pair")).join(others, "pair")
    rest = rest.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))).join(F.broadcast(best), "b")
    rest = rest.groupBy("row").agg(F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("best")).alias("more_best"))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


_SCORED = {
    "doc_id": "long", "row": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
    "n_best": "long", "count_sum": "long", "groups_sha256": "string",
}


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece vocabulary align on every document."""
    return aligned_documents(encode_with_both(spark.read.parquet(f"{sf_dir}/documents.parquet")))
