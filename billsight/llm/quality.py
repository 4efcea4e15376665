"""Score documents for quality from statistics of their text.

Random Fourier features stand in for a Gaussian kernel over the statistics,
so the kernel model is a linear one. Its normal equations are sums over
rows: every task adds up its own part, and what is solved at the end has the
same size for any number of documents. Isotonic regression on labelled rows
kept out of the fit then turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.staging import frees_memory, stage, summed_arrays
from billsight.llm.wordhash import lists, shingles_of, text_slices, words_of

# Classes of bytes whose shares are statistics: upper case, lower case, digits,
# sentence marks, other ASCII marks, line ends, and bytes outside ASCII.
_CLASSES = np.zeros((256, 7))
for _k, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:?'\"-", b"!#$%&()*+/<=>@[\\]^_`{|}~", b"\n", range(128, 256))):
    _CLASSES[list(_bytes), _k] = 1
STATISTICS = 20


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each text; all 0 for a NULL or blank one."""
    out = np.zeros((len(column), STATISTICS))
    for part in text_slices(column):
        words = words_of(part)
        lengths = words.end - words.start
        # Words with a mark other than a sentence mark as their last byte, and words all in upper case.
        marked = _CLASSES[part.data[words.end - 1], 4] if len(words.end) else lengths
        upper = (_CLASSES[part.data[words.start], 0] * _CLASSES[part.data[(words.start + words.end) // 2], 0]) if len(words.end) else lengths
        for row in range(len(part)):
            first, last = words.first[row], words.first[row + 1]
            n = last - first
            if not n:
                continue
            data = part.data[part.offsets[row] : part.offsets[row + 1]]
            shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
            hashes, long = words.hash[first:last], lengths[first:last]
            _, counts = np.unique(hashes, return_counts=True)
            grams = shingles_of(words, first, last, 3)
            breaks = shares[5] * len(data) + 1
            out[part.first_row + row] = (
                *shares,
                np.log1p(n),
                long.mean() / 10,
                np.log1p(long.std()),
                np.log1p(long.max()),
                len(counts) / n,
                np.log(len(counts)) / np.log(n + 1),
                counts.max() / n,
                len(np.unique(grams)) / len(grams),
                np.mean(hashes[1:] == hashes[:-1]) if n > 1 else 0,
                marked[first:last].mean(),
                upper[first:last].mean(),
                np.log1p(n / breaks),
                1,
            )
    return out


def statistics_table(docs: DataFrame) -> DataFrame:
    """doc_id and the text's statistics for every row, from one pass over the texts."""

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1))
            column = lists(values.ravel(), np.full(len(values), STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["doc_id", "statistics"])

    return stage(docs.select("doc_id", "text").mapInArrow(of, "doc_id long, statistics array<double>"), "statistics")


@dataclass
class QualityModel:
    """Everything a score needs; a few hundred kilobytes."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(scaled), 1))])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing fit to ``values``: each block's mean, and the blocks' sizes in values (pool adjacent violators)."""
    means, masses, sizes = [], [], []
    for value, weight in zip(values, weights, strict=True):
        means.append(value), masses.append(weight), sizes.append(1)
        while len(means) > 1 and means[-2] >= means[-1]:
            mass = masses[-2] + masses[-1]
            means[-2:] = [(means[-2] * masses[-2] + means[-1] * masses[-1]) / mass]
            masses[-2:], sizes[-2:] = [mass], [sizes[-2] + sizes[-1]]
    return np.array(means), np.array(sizes)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def train_quality(labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Fit on rows of statistics, ``good`` (0 or 1) and ``calibrate`` (true: kept for the calibration).

    ``width`` is the kernel's, in standard deviations. All rows count; nothing
    is sampled. Without labelled rows every score is 0.5.
    """
    labelled = labelled.select("statistics", F.col("good").cast("double").alias("good"), "calibrate")

    def moments(batch: pa.RecordBatch, total: np.ndarray) -> None:
        x = _matrix(batch.column(0))
        total += np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    sums = summed_arrays(labelled, moments, 1 + 2 * STATISTICS)
    n = max(sums[0], 1)
    centre = sums[1 : 1 + STATISTICS] / n
    spread = np.sqrt(np.maximum(sums[1 + STATISTICS :] / n - centre**2, 1e-6))
    random = np.random.default_rng(seed)
    model = QualityModel(
        centre, spread, random.normal(size=(STATISTICS, waves)) / width, random.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]),
    )
    size = waves + 1

    def equations(batch: pa.RecordBatch, total: np.ndarray) -> None:
        z = model.features(_matrix(batch.column(0)))
        total[: size * size] += (z.T @ z).ravel()
        total[size * size :] += z.T @ batch.column(1).to_numpy(zero_copy_only=False)

    sums = summed_arrays(labelled.where(~F.col("calibrate")), equations, size * size + size)
    scale = max(sums[size * size - 1], 1)
    gram = sums[: size * size].reshape(size, size) / scale
    weights = np.linalg.solve(gram + ridge / waves * np.eye(size), sums[size * size :] / scale)
    model.weights = weights

    edges = np.linspace(-0.5, 1.5, 401)

    def bins(batch: pa.RecordBatch, total: np.ndarray) -> None:
        place = np.clip(np.digitize(model.raw_score(_matrix(batch.column(0))), edges), 0, 400)
        np.add.at(total, place, 1)
        np.add.at(total, 401 + place, batch.column(1).to_numpy(zero_copy_only=False))

    counted = summed_arrays(labelled.where("calibrate"), bins, 802)
    full = np.flatnonzero(counted[:401])
    if len(full):
        rates, sizes = isotonic(counted[401 + full] / counted[full], counted[full])
        ends = np.cumsum(sizes)
        middles = np.array([edges[np.minimum(full[a:b], 400)].mean() for a, b in zip(ends - sizes, ends, strict=True)])
        # The outermost points lead to 0 and 1, so that scores beyond them still rank.
        model.raw = np.concatenate([[min(middles[0], 0) - 1], middles, [max(middles[-1], 1) + 1]])
        model.calibrated = np.concatenate([[rates[0] / 2], rates, [(1 + rates[-1]) / 2]])
    return model


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) from a statistics table."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(of, "doc_id long, score double")


def text_score(model: QualityModel, text: str | Column) -> Column:
    """The score as a column, straight from a text column."""

    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(column)))

    return of(text)


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds).cast("int")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the labelled documents of folds 0, 1 and 3 of four; fold 3 calibrates, and fold 2 is never seen."""
    fold = fold_of("doc_id", 4)
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("good"))
    labels = labels.where(fold != 2).withColumn("calibrate", fold == 3)
    return train_quality(stage(statistics.join(labels, "doc_id"), "labelled"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether its fold was held out of the training."""
    statistics = statistics_table(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    model = fit_quality(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored(statistics, model).select(
        "doc_id",
        F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
