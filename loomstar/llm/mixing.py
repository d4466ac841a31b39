"""Mixing sources to target weights by Poisson replication.

Every source has a target share of the mixed corpus. Dividing it by the source's
present size gives the mean number of times its documents should appear. A document's
own number of copies is drawn from the Poisson distribution with that mean, by
inverting it at a number hashed from doc_id and a seed, so each run gives the same
copies. The copies are then shuffled over the whole corpus by another hash.

A null source is a source of its own. Null or empty texts are mixed like others.
Repeated rows get equal numbers of copies. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import stored


def poisson_steps(rate: float) -> np.ndarray:
    """The distribution function of the Poisson distribution with mean ``rate`` at 0, 1, 2 ..., until it is 1."""
    if rate <= 0:
        return np.ones(1)
    counts = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
    logs = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, len(counts))))))
    return np.minimum(np.cumsum(np.exp(counts * np.log(rate) - rate - logs)), 1.0)


def replication_rates(docs: DataFrame, weights: dict[str, float] | None, flatten: float) -> DataFrame:
    """(source, rate, steps) with the mean number of copies of each source's documents.

    Without ``weights`` a source's share is its number of rows to the power ``flatten``. Sources that
    ``weights`` leaves out get none. The mix has as many rows as ``docs``, on average.
    """
    counts = stored(docs.groupBy("source").agg(F.count("*").alias("rows")), "source-rows")
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("rows", F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighed = counts.join(given, "source").where("weight > 0")
    all_rows = counts.agg(F.sum("rows")).first()[0] or 0
    all_weight = weighed.agg(F.sum("weight")).first()[0] or 1.0
    rates = weighed.select("source", (F.col("weight") / F.col("rows") * F.lit(all_rows / all_weight)).alias("rate"))

    def with_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(steps=[poisson_steps(rate) for rate in frame["rate"]])

    return stored(rates.mapInPandas(with_steps, "source string, rate double, steps array<double>"), "source-rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated or left out by its source's target weight, in random order."""
    rates = replication_rates(docs, weights, flatten).select(
        F.col("source").alias("_source"), F.col("steps").alias("_steps"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(f"copies {seed}")), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("_steps", lambda step: step <= draw))
    placed = (docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies)))
              .where(F.col("_copy") > 0)
              .withColumn("_place", F.xxhash64("doc_id", "_copy", F.lit(f"order {seed}"))))
    return placed.repartition("_place").sortWithinPartitions("_place").select(docs.columns)
