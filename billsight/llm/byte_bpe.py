"""Encode texts into the tokens of a byte-level BPE vocabulary, and decode them.

Tokens are made by replaying the vocabulary's merges over a whole batch of
text at once. The batch's distinct words are laid end to end, an inverted
index leads from each mergeable pair to the places where it stands, and the
merges are applied in rank order, each at all of its places. Only the pairs
next to a merge change, and only those are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.staging import frees_memory
from billsight.llm.wordhash import CASED, TextSlice, lists, text_slices, words_of

# How a text is split before merging; no merge crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = np.arange(256) == 32
# First bytes of white space in UTF-8, and of some other characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3])
_MERGED_BYTES = 2 << 20  # text whose merges are replayed at once
_NO_PAIR = np.iinfo(np.int32).max


def _spread(firsts: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The places of all members of the runs chosen, end to end; run r has lengths[r] members from firsts[r] on."""
    lengths = lengths[runs]
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[runs] - (ends - lengths), lengths)


@dataclass
class Vocabulary:
    """Token bytes end to end with their offsets, and every pair of tokens that merges into a third."""

    data: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    lowest_next: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file of lines "base64 token, rank"; the ranks must run from 0 without gaps."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if list(ranks[t] for t in tokens) != list(range(len(tokens))):
            raise ValueError("the ranks have gaps")
        found = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs, merged = np.array(sorted(found), np.int64).reshape(-1, 2).T
        lowest = np.full(len(tokens), _NO_PAIR, np.int64)
        np.minimum.at(lowest, pairs >> 32, merged)
        np.minimum.at(lowest, pairs & 0xFFFFFFFF, merged)
        return cls(
            np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), pairs.copy(), merged.astype(np.int32), lowest
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; ``_NO_PAIR`` if it doesn't."""
        keys = left.astype(np.int64) << 32 | right
        places = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[places] == keys, self.merged[places], _NO_PAIR)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words end to end, and the number of tokens of each word."""
        single = np.zeros(256, np.int32)
        single[self.data[self.offsets[np.flatnonzero(np.diff(self.offsets) == 1)]]] = np.flatnonzero(np.diff(self.offsets) == 1)
        token = np.append(single[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
        end = len(token) - 1  # a last place that belongs to no word
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.append(np.repeat(np.arange(len(words), dtype=np.int32), sizes), -1)
        after = np.arange(1, end + 2)
        before = np.arange(-1, end)
        last = np.cumsum(sizes) - 1
        after[last] = end
        before[last - sizes + 1] = end
        pair = np.full(end + 1, _NO_PAIR, np.int32)
        inner = np.flatnonzero(after[:end] != end)
        pair[inner] = self.rank_of(token[inner], token[inner + 1])

        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def file(places: np.ndarray) -> None:
            found = pair[places]
            places, found = places[found != _NO_PAIR], found[found != _NO_PAIR]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            starts = [0, *cuts.tolist()] if len(found) else []
            for start, stop, rank in zip(starts, [*starts[1:], len(found)], found[starts].tolist() if starts else [], strict=False):
                if rank not in index:
                    heapq.heappush(ranks, rank)
                index[rank].append(places[start:stop])

        file(inner)
        while ranks:
            rank = heapq.heappop(ranks)
            filed = index.pop(rank)
            at = np.unique(np.concatenate(filed)) if len(filed) > 1 else filed[0]
            at = at[pair[at] == rank]
            if not len(at):
                continue
            # In a run such as "aaaa" the places overlap: merge every other one, from the left.
            joined = np.append(False, after[at[:-1]] == at[1:])
            if joined.any():
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(joined, 0, number))) % 2 == 0]
            # A merge may open a pair of lower rank, which comes first: then merge one place a word at a time.
            rest = at[:0]
            if self.lowest_next[rank] < rank:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                at, rest = at[first], at[~first]
            gone = after[at]
            following = after[gone]
            token[at] = rank
            token[gone] = -1
            pair[gone] = _NO_PAIR
            after[at] = following
            before[following] = at
            leading = before[at]
            inside = following != end
            pair[at] = np.where(inside, self.rank_of(token[at], token[following]), _NO_PAIR)
            leading, tail = leading[leading != end], at[leading != end]
            pair[leading] = self.rank_of(token[leading], token[tail])
            file(np.concatenate([at, leading, rest]))
        kept = np.flatnonzero(token[:end] >= 0)
        return token[kept].astype(np.int32), np.bincount(word[kept], minlength=len(words))

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts end to end, and the number of tokens of each text."""
        split = regex.compile(SPLIT_PATTERN).findall
        words = words_of(part, _SPACE, CASED)
        row = np.repeat(np.arange(len(part)), np.diff(words.first))
        # Where a space stands before a word, the split pattern always cuts, so equal words split alike
        # and each is split once. Texts with other white space behind a space are split whole.
        begins = np.zeros(len(part.data) + 1, bool)
        begins[part.offsets] = True
        after = np.flatnonzero(part.data == 32) + 1
        odd = after[begins[after] | _MAY_BE_SPACE[np.append(part.data, 32)[after]]] - 1
        whole = np.zeros(len(part), bool)
        whole[np.searchsorted(part.offsets, odd, side="right") - 1] = True

        simple = np.flatnonzero(~whole[row])
        leads = words.start[simple] > part.offsets[row[simple]]
        codes, known = pd.factorize(words.hash[simple] ^ (leads * np.uint64(0x9E3779B97F4A7C15)))
        example = np.zeros(len(known), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        data = part.data.tobytes()
        spans = zip((words.start[simple] - leads)[example].tolist(), words.end[simple][example].tolist(), strict=True)
        numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers))
        pieces, counts = [], []
        for start, end in spans:
            own = split(data[start:end].decode())
            pieces += own
            counts.append(len(own))
        rows, units = [row[simple]], [codes]
        for number in np.flatnonzero(whole):
            own = split(data[part.offsets[number] : part.offsets[number + 1]].decode())
            rows.append(np.full(len(own), number))
            units.append(np.arange(len(counts), len(counts) + len(own)))
            pieces += own
            counts += [1] * len(own)
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(len(part), np.int64)

        places = np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces))
        tokens, sizes = self.encode_words([piece.encode() for piece in numbers])
        ends = np.append(0, np.cumsum(sizes[places]))[np.cumsum([0, *counts])]
        tokens = tokens[_spread(np.cumsum(sizes) - sizes, sizes, places)]
        row, unit = np.concatenate(rows), np.concatenate(units)
        if whole.any():
            order = np.argsort(row, kind="stable")
            row, unit = row[order], unit[order]
        lengths = np.diff(ends)
        return tokens[_spread(ends[:-1], lengths, unit)], np.bincount(row, lengths[unit], minlength=len(part)).astype(np.int64)

    def decode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, and where each token's begin (with the end added)."""
        lengths = (self.offsets[1:] - self.offsets[:-1])[tokens]
        ends = np.append(0, np.cumsum(lengths))
        return self.data[_spread(self.offsets, np.diff(self.offsets), tokens)], ends


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _with_column(docs: DataFrame, name: str, kind: str, column: str, make: callable) -> DataFrame:
    """Add a column that ``make`` derives from another, batch by batch; one of that name is replaced."""
    docs = docs.drop(name)
    names = [*docs.columns, name]

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from make(batch, column, names)

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(of, f"{schema}, {name} {kind}")


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids``, the tokens of the whole ``text``; a NULL or empty text has none. Special tokens are ordinary text."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()))

    def make(batch: pa.RecordBatch, column: str, names: list[str]) -> Iterator[pa.RecordBatch]:
        texts = batch.column(batch.schema.get_field_index(column))
        for part in text_slices(texts, _MERGED_BYTES):
            rows = batch.slice(part.first_row, len(part))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists(*shared.value.encode(part))], names=names)

    return _with_column(docs, "ids", "array<int>", "text", make)


def decode_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; NULL ids give none."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()))

    def make(batch: pa.RecordBatch, column: str, names: list[str]) -> Iterator[pa.RecordBatch]:
        step = 500
        for first in range(0, batch.num_rows, step):
            rows = batch.slice(first, step)
            ids = rows.column(rows.schema.get_field_index(column))
            counts = np.array([len(x) if x.is_valid else 0 for x in ids])
            data, ends = shared.value.decode(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            offsets = ends[np.cumsum([0, *counts])].astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], names=names)

    return _with_column(docs, "decoded", "binary", "ids", make)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, counted and as digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs).drop("text")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
