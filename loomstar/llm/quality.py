"""Text quality scores by a kernel classifier on document statistics.

A document is described by statistics of its whole text: shares of kinds of
characters, lengths of words and lines, and how much of it repeats. Random Fourier
features turn these into a space where a linear score approximates a Gaussian kernel.
The score is fitted by ridge regression: every partition sums its part of the normal
equations, and only their sum, whose size is fixed, reaches the driver. A fifth of the
labelled documents takes no part in this; on them, isotonic regression turns scores
into probabilities.

Null text is empty text and gets a score like any other. Rows without a label are
scored but not learned from. Without any labelled row every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import stored

#: Bytes counted together, each as a share of the text.
BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!", b"?",
    b"|", b"$#%&*@^~", b"=+-_/\\<>", b"\"'`;:", b"()[]{}")
STATISTICS = len(BYTE_KINDS) + 7
SCORE_BINS = 200


def byte_kind_table() -> np.ndarray:
    """256 rows that turn counts of bytes into counts of their kinds; the last kind is all bytes beyond ASCII."""
    table = np.zeros((256, len(BYTE_KINDS) + 1))
    for kind, members in enumerate(BYTE_KINDS):
        table[list(members), kind] = 1
    table[128:, -1] = 1
    return table


def text_statistics(text: str, kinds: np.ndarray) -> np.ndarray:
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ kinds
    words, lines = data.split(), data.split(b"\n")
    n, rows = max(len(words), 1), max(len(lines), 1)
    return np.concatenate((counts / max(len(data), 1), [
        np.log1p(len(data)), (len(data) - counts[3] - counts[4]) / n / 10, np.log1p(n / rows),
        len(set(words)) / n, len(set(lines)) / rows, sum(map(bytes.isupper, words)) / n]))


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row of ``docs``."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = byte_kind_table()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "statistics": [text_statistics(text or "", kinds) for text in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """``centre`` and ``spread`` of the statistics, the random features, their weights and the calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        even = np.clip((statistics - self.centre) / self.spread, -5, 5)
        waves = np.cos(even @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate((waves, np.ones((len(waves), 1))), axis=1)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.levels, self.chances)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares: falling neighbours are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            before = pools[-1]
            pools[-1] = [(before[0] * before[1] + value * weight) / (before[1] + weight), before[1] + weight, before[2] + n]
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def fit_quality_model(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on all rows of ``labelled`` (doc_id, statistics, label 0 or 1), which must be a stored table."""
    moments = labelled.select(F.posexplode("statistics")).groupBy("pos").agg(
        F.avg("col").alias("centre"), F.stddev_pop("col").alias("spread")).orderBy("pos").collect()
    random = np.random.default_rng(0)
    plain = QualityModel(
        np.array([row["centre"] for row in moments] or [0.0] * STATISTICS),
        np.array([row["spread"] or 1.0 for row in moments] or [1.0] * STATISTICS),
        random.standard_normal((STATISTICS, features)) / width, random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    if not moments:
        return plain
    for_scores = F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for frame in frames:
            x = plain.features(np.stack(frame["statistics"]))
            total += x.T @ np.column_stack((x, frame["label"]))
        yield pd.DataFrame({"row": range(features + 1), "part": TaskContext.get().partitionId() % 64, "sums": list(total)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.iloc[:1].assign(sums=[np.sum(np.stack(frame["sums"]), axis=0)])

    kind = "row int, part int, sums array<double>"
    parts = labelled.where(for_scores).mapInPandas(equations, kind)
    summed = parts.groupBy("row", "part").applyInPandas(add, kind).groupBy("row").applyInPandas(add, kind)
    system = np.stack([row["sums"] for row in sorted(summed.collect())])
    square, target = system[:, :-1], system[:, -1]
    weights = np.linalg.solve(square + ridge * max(square[-1, -1], 1) * np.eye(len(square)), target)
    fitted = QualityModel(plain.centre, plain.spread, plain.directions, plain.phases, weights, plain.levels, plain.chances)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            place = np.clip(np.round((fitted.raw(np.stack(frame["statistics"])) + 0.5) / 2 * SCORE_BINS), 0, SCORE_BINS)
            yield pd.DataFrame({"bin": place.astype(int), "label": frame["label"]})

    bins = labelled.where(~for_scores).mapInPandas(scored, "bin int, label int").groupBy("bin").agg(
        F.avg("label").alias("share"), F.count("*").alias("rows")).orderBy("bin").collect()
    if not bins:
        return fitted
    place, share, rows = (np.array([row[k] for row in bins], float) for k in ("bin", "share", "rows"))
    return QualityModel(plain.centre, plain.spread, plain.directions, plain.phases, weights,
                        place / SCORE_BINS * 2 - 0.5, rising(share, rows))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: the chance that it is of quality 1.

    ``labels`` has doc_id and quality; only its rows with quality 0 or 1 count.
    """
    described = stored(document_statistics(docs), "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit_quality_model(stored(described.join(known, "doc_id"), "labelled-statistics"))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.probability(np.stack(frame["statistics"]))})

    return described.mapInPandas(batches, "doc_id long, score double")
