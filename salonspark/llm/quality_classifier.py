"""Quality classifier: ridge regression on random Fourier features, calibrated by isotonic regression.

Random cosines of a text's statistics approximate a Gaussian kernel, so a linear fit draws curved boundaries.
The fit needs only sums over rows: each task adds up its part of the normal equations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import labelled_texts, saved
from salonspark.llm.statistics import SHAPE, shape

FEATURES, BANDWIDTH, RIDGE, SEED = 256, 2.5, 1e-3, 7

#: Tasks that add up the normal equations, and so the tables the fit receives.
PARTS = 16


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: The calibration curve: margins and the chance of good quality at each.
    margins: np.ndarray
    chances: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Chances between 0 and 1; where the curve is flat, the margin still orders texts."""
        margin = fourier((stats - self.centre) / self.spread) @ self.weights
        return 0.998 * np.interp(margin, self.margins, self.chances) + 0.002 / (1 + np.exp(-4 * (margin - 0.5)))


def fourier(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant."""
    random = np.random.default_rng(SEED)
    directions = random.normal(0, 1 / BANDWIDTH, (stats.shape[1], FEATURES))
    waves = np.cos(np.clip(stats, -8, 8) @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(stats), 1))])


def isotonic(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising calibration curve by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for margin, label in sorted(zip(margins, labels, strict=True)):
        blocks.append([label, 1, margin])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, rows, total = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + rows, blocks[-1][2] + total]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


def fit(docs: DataFrame, sample: DataFrame) -> QualityModel | None:
    """A model from the documents that `sample` (doc_id, label; of bounded size) labels; None without both labels."""

    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stats": [shape(t) for t in batch["text"]], "label": batch["label"], "calibrates": batch["calibrates"]})

    texts = labelled_texts(docs, sample).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0)
    rows = saved(texts.mapInPandas(describe, "stats array<double>, label int, calibrates boolean").repartition(PARTS))
    at = [F.col("stats")[k] for k in range(len(SHAPE))]
    moments = rows.agg(F.count_distinct("label"), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    if moments[0] < 2:
        return None
    centre, spread = np.array(moments[1 : len(at) + 1]), np.maximum(np.array(moments[len(at) + 1 :]), 1e-3)

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                waves = fourier((np.stack(batch["stats"]) - centre) / spread)
                total += waves.T @ np.column_stack([waves, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.where("not calibrates").mapInPandas(add_up, "sums binary").collect()
    total = sum(np.frombuffer(part["sums"]).reshape(FEATURES + 1, FEATURES + 2) for part in parts)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * max(1.0, total[-1, -2]) * np.eye(FEATURES + 1), total[:, -1])
    held = rows.where("calibrates").select("stats", "label").toPandas()
    if not len(held):
        return QualityModel(centre, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    margins = fourier((np.stack(held["stats"]) - centre) / spread) @ weights
    return QualityModel(centre, spread, weights, *isotonic(margins, held["label"].to_numpy(float)))


def with_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", into: str = "quality") -> DataFrame:
    """Adds the chance that a text is of good quality; null and empty texts are scored as texts without words.

    Without a model (no labels to learn from) every text scores 0.5. A column named `into` is replaced.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack([shape(t) for t in texts])) if len(texts) else [], dtype=float)

    return docs.withColumn(into, score(F.col(text)))
