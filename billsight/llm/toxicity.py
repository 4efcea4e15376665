"""Score documents for toxicity with a sparse linear model over hashed words, word pairs and skip-grams.

The model is a logistic regression trained by FTRL-proximal: every feature
has its own learning rate, and an L1 penalty keeps features that don't help
at exactly zero. What is left is a small table of weights, which every task
gets for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.quality import fold_of
from billsight.llm.staging import frees_memory, small_side, stage
from billsight.llm.wordhash import PUNCTUATION, mix, text_slices, words_of

FEATURE_BITS = 20
_BIAS = 1 << FEATURE_BITS
_MODELS = -1  # not a feature: each trained model counts itself here


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of rows: its first row, its number of rows, and row and feature of everything found in it."""
    for part in text_slices(column):
        words = words_of(part, PUNCTUATION)
        rows = np.repeat(np.arange(len(part)), np.diff(words.first))
        found, places = [words.hash], [rows]
        for gap, salt in ((1, 3), (2, 5)):  # neighbours, and words with one between them
            same = rows[gap:] == rows[:-gap]
            found.append(mix(words.hash[:-gap] * np.uint64(salt) + words.hash[gap:])[same])
            places.append(rows[gap:][same])
        features = (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        yield part.first_row, len(part), np.concatenate(places), features


def _ftrl(rows: list[np.ndarray], labels: np.ndarray, order: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights after seeing the rows (their distinct features) in the order given."""
    z, n = np.zeros(_BIAS + 1), np.zeros(_BIAS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for row in order:
        at = rows[row]
        w = weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[row]
        after = n[at] + gradient * gradient
        z[at] += gradient - (np.sqrt(after) - np.sqrt(n[at])) / alpha * w
        n[at] = after
    return weights(slice(None))


def train_toxicity(
    labelled: DataFrame, parts: int = 2, passes: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1, seed: int = 3
) -> dict[int, float]:
    """Weights by feature, from rows of doc_id, text and ``toxic`` (0 or 1).

    The rows are dealt to ``parts`` tasks, each trains on its own in
    ``passes`` over them, and the weights are averaged. A task keeps its rows'
    features in memory, so the caller bounds the number of rows.
    """

    @frees_memory
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, rows = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            labels += batch.column(2).to_pylist()
            for _, count, places, features in _features(batch.column(1)):
                order = np.argsort(places, kind="stable")
                for own in np.split(features[order], np.searchsorted(places[order], np.arange(1, count))):
                    rows.append(np.append(np.unique(own), _BIAS))
        if not rows:
            return
        settled, random = np.argsort(np.array(ids), kind="stable"), np.random.default_rng(seed)
        order = np.concatenate([settled[random.permutation(len(rows))] for _ in range(passes)])
        toxic = np.array(labels, float)
        # The penalty picks the features, but also shrinks their weights: train those left once more without it.
        kept = _ftrl(rows, toxic, order, alpha, beta, l1, l2) != 0
        kept[_BIAS] = True
        weights = _ftrl([row[kept[row]] for row in rows], toxic, order, alpha, beta, 0, l2)
        used = np.append(np.flatnonzero(weights), _MODELS)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.append(weights[used[:-1]], 1.0))], names=["feature", "weight"])

    dealt = labelled.select("doc_id", "text", "toxic").repartitionById(parts, F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    trained = dealt.mapInArrow(train, "feature long, weight double").groupBy("feature").agg(F.sum("weight").alias("weight"))
    summed = {row.feature: row.weight for row in trained.collect()}  # at most 2**20 + 2 rows
    models = summed.pop(_MODELS, 1)
    return {feature: weight / models for feature, weight in summed.items()}


def scored(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) for every row; a NULL or empty text gets the base rate's."""
    table = np.zeros(_BIAS + 1, np.float32)
    table[list(weights)] = list(weights.values())
    used = np.flatnonzero(table)
    shared = docs.sparkSession.sparkContext.broadcast((used, table[used]))

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_BIAS + 1)
        table[shared.value[0]] = shared.value[1]
        for batch in batches:
            total = np.full(batch.num_rows, table[_BIAS])
            for first, count, places, features in _features(batch.column(1)):
                heavy = table[features] != 0
                once = np.unique(places[heavy] * _BIAS + features[heavy])
                total[first : first + count] += np.bincount(once // _BIAS, table[once % _BIAS], minlength=count)
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str, training_rows: int = 40_000) -> DataFrame:
    """Every document's toxicity score, and whether its fold was held out of the training.

    At most about ``training_rows`` labelled documents, chosen by a hash of
    their ids, are used to train; every document is scored.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col("toxic").isin(0, 1) & (fold_of("doc_id", 5) != 0))
    share = min(1.0, training_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "toxic")
    weights = train_toxicity(docs.join(small_side(stage(chosen, "chosen")), "doc_id"))
    return scored(docs, weights).select(
        "doc_id",
        F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
