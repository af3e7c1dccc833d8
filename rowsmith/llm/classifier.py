"""Document quality scores: a Gaussian-kernel ridge classifier over text statistics.

Every whole text is measured once (:func:`text_statistics`). Random Fourier
features, cosines of random projections, make a linear model over them act like
one with a Gaussian kernel. Each task sums the normal equations of its training
rows; the sums, whose size depends on the number of features alone, are added and
solved on the driver. Labelled rows set apart from that fit turn raw outputs into
probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table, stored

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1.0
SEED = 11
#: About so many labelled rows, chosen by a hash of their id, fit the model.
TRAINING_ROWS = 1_000_000
POSITIVE_SCORE = 0.7

_TASKS = 16
_BINS = 2000  # steps in which raw outputs from -1 to 2 are calibrated

_BYTE_CLASSES = (
    range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), (0x20,), (0x0A,), b".,;:'\"-()", b"!", b"?", b"|",
    b"#*$%&<>=+@^~_/\\", range(0x80, 0x100),
)
_CLASS_OF_BYTE = np.zeros((256, len(_BYTE_CLASSES)))
for _i, _members in enumerate(_BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_members), _i] = 1
N_STATISTICS = len(_BYTE_CLASSES) + 5


def text_statistics(text: str | None) -> np.ndarray:
    """Sizes and shares that tell prose from junk; null counts as empty."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.splitlines()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return np.concatenate([
        np.sqrt(counts @ _CLASS_OF_BYTE / max(len(raw), 1)),
        [
            np.log1p(len(raw)) / 4, np.log1p(len(words)) / 4, len(set(words)) / max(len(words), 1),
            np.log1p(len(raw) / max(len(words), 1)), len(set(lines)) / max(len(lines), 1),
        ],
    ])


def _statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts], dtype=object)

    return measured(text)


@dataclass
class QualityModel:
    """Random features, their weights and the calibration curve; a few thousand numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def __post_init__(self) -> None:
        random = np.random.default_rng(SEED)
        self.projection = random.normal(size=(len(self.mean), FOURIER_FEATURES)) / KERNEL_WIDTH
        self.phase = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.projection + self.phase)
        return np.column_stack([waves * np.sqrt(2 / FOURIER_FEATURES), np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(statistics))
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.curve)


def _rows(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(float) if len(values) else np.zeros((0, N_STATISTICS))


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum over ``rows`` (statistics, label) of features' products with each other and the label."""
    width = FOURIER_FEATURES + 1

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            z = model.features(_rows(batch["statistics"]))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.repartition(_TASKS).mapInPandas(summed, "sums binary").toLocalIterator()
    return sum((np.frombuffer(p.sums).reshape(width, width + 1) for p in parts), np.zeros((width, width + 1)))


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit to ``y`` over ascending ``x``: mean x and y of each pooled block."""
    blocks: list[list[float]] = []  # weight, weighted x, weighted y
    for xi, yi, wi in zip(x, y, weight):
        blocks.append([wi, wi * xi, wi * yi])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][0] >= blocks[-1][2] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, xs, ys = np.array(blocks).T
    return xs / total, ys / total


def _calibration(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    @F.pandas_udf("long")
    def binned(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.clip((model.raw(_rows(statistics)) + 1) / 3 * _BINS, 0, _BINS).astype("int64"))

    counts = rows.select(binned("statistics").alias("bin"), "label").groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")
    ).orderBy("bin").toPandas()
    if counts.empty:
        return QualityModel.curve
    return isotonic(counts["bin"].to_numpy() / _BINS * 3 - 1, counts["rate"].to_numpy(float), counts["n"].to_numpy(float))


def fit_quality_model(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on rows ``(statistics, label, part)``, label 0 or 1: even ``part`` values
    fit the weights, odd ones the calibration. Without rows every score is 0.5."""
    n = labelled.count()
    if n > training_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("part", "statistics"), F.lit(1 << 20)) < (1 << 20) * training_rows / n)
    labelled = stored(labelled, "labelled-statistics")
    moments = labelled.select(*[
        f(F.col("statistics")[i]).alias(f"{name}{i}")
        for name, f in (("mean", F.avg), ("scale", F.stddev_pop)) for i in range(N_STATISTICS)
    ]).first()
    value = lambda name, default: np.array([moments[f"{name}{i}"] or default for i in range(N_STATISTICS)])
    model = QualityModel(value("mean", 0.0), value("scale", 1.0))
    sums = _normal_equations(labelled.where("part % 2 = 0"), model)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(len(sums)), sums[:, -1])
    model.curve = _calibration(labelled.where("part % 2 = 1"), model)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    positive_score: float = POSITIVE_SCORE,
) -> DataFrame:
    """``(<id_col>, held_out, score, predicted)`` for every row of ``docs``.

    A quarter of the ids, by checksum (crc32 of the id as text, modulo 4, equal to
    2), is held out: their labels are not used. ``score``, from 0 to 1, rises with
    the likelihood of label 1 and depends on the text alone; null and empty texts
    are scored like any other. Rows may repeat; a null id is not held out and its
    label not used. Other columns of ``docs`` are left out."""
    part = F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(4))
    measured = stored(
        docs.select(F.col(id_col).alias("id"), _statistics(F.col(text_col)).alias("statistics")), "text-statistics"
    ).withColumn("part", part)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("of_id"), F.col(label_col).alias("label"))
    # parts 0 and 1 fit the weights, part 3 the calibration
    labelled = measured.where("part != 2").join(known, F.col("id") == F.col("of_id")).select(
        "statistics", "label", F.when(F.col("part") == 3, 1).otherwise(0).alias("part")
    )
    model = fit_quality_model(labelled)

    @F.pandas_udf("double")
    def scored(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_rows(statistics)))

    return measured.select(
        F.col("id").alias(id_col), F.coalesce(F.col("part") == 2, F.lit(False)).alias("held_out"), scored("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= positive_score).cast("int"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
