"""Whitening embeddings: uncorrelated components of equal variance, most telling first.

Components are rounded down to whole steps first, so that sums over any number of rows come out the
same in any order. Every partition adds up its rows' products around the mean; only these sums, one
for each pair of dimensions, meet and reach the driver, where the leading eigenvectors are found
(``spectrum``). Whitened values and their covariance are then computed from the rows themselves.

Rows whose vector is null or holds null or non-finite components are left out, and so are those of a
rarer length. Repeated rows count as often as they stand there. Components without variance cannot be
scaled and are left out, so a table of equal vectors, or an empty one, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.spectrum import leading_eigenpairs
from loomstar.session import stored

#: Larger steps than any that embeddings have; what lies beyond counts as this.
FARTHEST_STEP = 2.0 ** 40
#: A component with less than this share of all variance is rounding.
LEAST_SHARE = 1e-12
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of all usable rows, as a stored table."""
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usual = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return stored(whole.where(F.size("embedding") == (usual["width"] if usual else 0)), "sound-vectors")


def whole_steps(batch: pa.RecordBatch, steps: int, origin: int) -> np.ndarray:
    """The vectors of ``batch`` as rows of whole numbers: ``steps`` to one, counted from ``-origin``."""
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    with np.errstate(over="ignore"):
        return np.floor(np.clip(steps * values, -FARTHEST_STEP, FARTHEST_STEP)).astype(np.int64) + origin


def summed_products(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """Sums over all ``rows`` of the products of any two of the ``width`` columns that ``values`` gives."""
    a, b = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = values(batch)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])],
                                         ["a", "b", "total"])

    sums = rows.mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((width, width))
    out[sums["a"], sums["b"]] = out[sums["b"], sums["a"]] = sums["total"]
    return out


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64, origin: int = 1_000_000) -> DataFrame:
    """One row for each usable row of ``vectors`` (vec_id, embedding) and each leading component, from 1.

    ``whitened`` is the row's value on the component, with mean 0 and variance 1 over all rows;
    ``explained`` the component's share of all variance. ``deviation`` is the exact squared distance of
    the row's n-fold steps from the sum of all rows, null if it doesn't fit a long. ``identity_error`` says
    how far the covariance of all whitened values is from the identity at most. Vectors may have up to a
    few thousand dimensions, whose covariance the driver holds.
    """
    sound = sound_vectors(vectors)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = whole_steps(batch, steps, origin).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total), pa.array(np.full(len(total), len(batch)))],
                ["at", "total", "n"])

    sums = (sound.mapInArrow(added, "at int, total long, n long").groupBy("at")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("at").collect())
    if not sums:
        return sound.sparkSession.createDataFrame([], WHITENED)
    n, totals, width = sums[0]["n"], [int(row["total"]) for row in sums], len(sums)
    centre, rest = np.array([total // n for total in totals]), np.array([total % n / n for total in totals])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return whole_steps(batch, steps, origin) - centre - rest

    covariance = summed_products(sound, centred, width) / n
    values, directions = leading_eigenpairs(covariance, min(components, width))
    varying = values > LEAST_SHARE * max(np.trace(covariance), np.finfo(float).tiny)
    explained = values[varying] / max(np.trace(covariance), np.finfo(float).tiny)
    scaled = directions[:, varying] / np.sqrt(values[varying])
    if not len(explained):
        return sound.sparkSession.createDataFrame([], WHITENED)
    spread = summed_products(sound, lambda batch: centred(batch) @ scaled, len(explained)) / n
    identity_error = float(np.abs(spread - np.eye(len(explained))).max())
    remainders = np.array([total % n for total in totals])

    def deviations(batch: pa.RecordBatch) -> pa.Array:
        apart = whole_steps(batch, steps, origin) - centre
        about = ((apart * float(n) - remainders) ** 2).sum(axis=1)
        return pa.array(((apart * n - remainders) ** 2).sum(axis=1), mask=about > 9.2e18)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                some = batch.slice(at, 2000)
                each = pa.array(np.repeat(np.arange(len(some)), k))
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(some))),
                     pa.array(np.full(len(each), n)), deviations(some).take(each), pa.array((centred(some) @ scaled).ravel()),
                     pa.array(np.tile(explained, len(some))), pa.array(np.full(len(each), identity_error))],
                    [field.split()[0] for field in WHITENED.split(", ")])

    return sound.mapInArrow(rows, WHITENED)
