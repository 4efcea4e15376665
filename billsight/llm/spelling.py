"""Group the spelling variants of a corpus's words around their commonest form.

Words one edit apart are found over a reduced alphabet: each letter is hashed
to one of a few symbols, so a word has far fewer neighbours than over the full
alphabet. Every reduced word's whole neighbourhood of one edit is made, looked
up among the reduced words of the corpus, and the words behind each hit are
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsight.llm.staging import frees_memory, small_side, stage
from billsight.llm.wordhash import mix, signed, text_slices

# Maximal runs of these are words; only A to Z have a lower case here.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 16  # bytes of words whose neighbourhoods are made at once
_BITMAP_ROW = 1 << 15  # bits in each of Spark's bitmaps
_MOST_BITS = 28  # at most 32 MB are sent to every executor


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Rows (word, n): the distinct lower-cased words of all texts that are long and common enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"))).alias("run")).groupBy("run").count()
    words = runs.where(F.length("run") >= min_length).groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return words.where(F.col("n") >= min_count)


class _Reduced:
    """Words over the reduced alphabet, end to end, with what is needed to hash any change of them."""

    def __init__(self, words: list[str], symbols: int) -> None:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.symbol = mix(letters) % np.uint64(symbols) + np.uint64(1)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.end = np.cumsum(self.lengths)
        self.start = self.end - self.lengths
        longest = int(self.lengths.max(initial=0)) + 2
        self.power = np.multiply.accumulate(np.append(np.uint64(1), np.full(longest, _BASE, np.uint64)))
        # Where each letter stands in its word, and the hash of the letters before and after it.
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(letters)) - self.start[self.word]
        # A prefix is a plain sum of symbol * base ** place; sums run on over words, so the word's start is taken off.
        terms = np.append(np.uint64(0), np.cumsum(self.symbol * self.power[self.place]))
        self.before = terms[:-1] - terms[self.start][self.word]
        self.whole = terms[self.end] - terms[self.start]

    def keys(self) -> np.ndarray:
        """A hash for each reduced word."""
        return mix(self.whole + self.lengths.astype(np.uint64))

    def neighbours(self, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and hashes of all reduced words at most one edit away, a part at a time."""
        word, place = self.word, self.place
        length = self.lengths.astype(np.uint64)
        own, base = self.power[place], np.uint64(_BASE)
        inverse = np.uint64(pow(_BASE, -1, 1 << 64))
        after = self.whole[word] - self.before - self.symbol * own
        yield np.arange(len(length)), self.keys()
        yield word, mix(self.before + after * inverse + length[word] - np.uint64(1))
        for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
            yield word, mix(self.before + symbol * own + after + length[word])
            rest = self.whole[word] - self.before
            yield word, mix(self.before + symbol * own + rest * base + length[word] + np.uint64(1))
            yield np.arange(len(length)), mix(self.whole + symbol * self.power[self.lengths] + length + np.uint64(1))


def _with_keys(words: DataFrame, symbols: int) -> DataFrame:
    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _Reduced(batch.column("word").to_pylist(), symbols).keys()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signed(keys))], names=["word", "n", "key"])

    return stage(words.mapInArrow(of, "word string, n long, key long"), "words")


def _key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for the low bits of each key; others may share its bit."""
    bits = min(_MOST_BITS, max(15, (32 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1)) + 1  # Spark numbers its bitmaps from place 1 on
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held"))
    found = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows.toLocalIterator():
        first = (row["row"] - 1) * _BITMAP_ROW // 8
        found[first : first + _BITMAP_ROW // 8] = np.frombuffer(row.held, np.uint8)
    return found


def _near_keys(words: DataFrame, symbols: int) -> DataFrame:
    """Pairs (key, near) of reduced words at most one edit apart; a few ``near`` belong to no word."""
    reduced = words.groupBy("key").agg(F.min("word").alias("word"))
    shared = words.sparkSession.sparkContext.broadcast(_key_bitmap(reduced.select("key")))

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            for part in text_slices(batch.column("word"), _SLICE):
                own = batch.slice(part.first_row, len(part))
                found = []
                for word, hashes in _Reduced(own.column("word").to_pylist(), symbols).neighbours(symbols):
                    place = hashes & np.uint64(8 * len(held) - 1)
                    known = (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    found.append(np.stack([own.column("key").to_numpy()[word[known]], signed(hashes[known])], 1))
                pairs = np.concatenate(found)
                pairs = pairs[np.lexsort(pairs.T)]
                pairs = pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(1))[: len(pairs)]]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["key", "near"])

    return reduced.select("word", "key").mapInArrow(of, "key long, near long")


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) from rows (word, form): where the forms lead, found in steps that double."""
    steps = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = small_side(steps).select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(after, "root", "left_semi").head(1):
            return steps
        steps = stage(steps.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2, symbols: int = 8) -> DataFrame:
    """Every word of the texts with the commoner form that it is probably a variant of.

    ``docs`` needs ``text``; other columns are ignored. Words are runs of Latin
    letters of at least ``min_length`` code points that occur ``min_count``
    times or more. Returns one row per distinct word: word, n (occurrences),
    n_near (words that differ by one inserted, deleted or replaced code point),
    form (the commonest of those, by code points among equals, if it occurs
    ``factor`` times as often, else NULL), form_n, and root, to which the forms
    lead. NULL and empty texts hold no words, and an empty table gives no rows.

    ``symbols`` is the size of the reduced alphabet: more symbols mean longer
    neighbourhoods and fewer words to compare. It doesn't change the result.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead in a circle")
    words = _with_keys(word_counts(docs, min_length, min_count), symbols)
    other = words.select(F.col("key").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = _near_keys(words, symbols).join(other, "near").join(words, "key")
    pairs = pairs.where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    best = best.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = words.select("word", "n").join(best, "word", "left")
    common = F.col("form_n") >= factor * F.col("n")
    found = found.withColumns({"form": F.when(common, F.col("form")), "form_n": F.when(common, F.col("form_n"))})
    found = stage(found.withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("bigint"))), "variants")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
