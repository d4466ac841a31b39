"""Placing rows by their rank within a group, without bringing a group into one task.

Packing and sharding both decide on a small histogram how many rows of each
group go where. The decision is a plan of rank ranges; rows then look up their
range by group and rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(rows: DataFrame, group: str, order: list[str], rank: str) -> DataFrame:
    """Add ``rank``: 0, 1, 2 ... within each value of ``group``, unique and without gaps.

    Each group is dealt into slices by a hash of ``order``; rows are numbered within
    their slice, and slices are offset by the sizes of those before them. Rows that
    agree in all of ``order`` are interchangeable. ``rows`` is read twice and must
    give the same rows both times.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    local = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (dealt.withColumn("_local", local).join(starts, [group, "_slice"])
            .withColumn(rank, (F.col("_start") + F.col("_local") - 1).cast("long"))
            .drop("_slice", "_local", "_start"))


def place_by_rank(ranked: DataFrame, plan: DataFrame, group: str, rank: str) -> DataFrame:
    """Join each row to the row of ``plan`` with its ``group`` and ``rank_from <= rank < rank_to``."""
    return (ranked.join(plan, group)
            .where((F.col(rank) >= F.col("rank_from")) & (F.col(rank) < F.col("rank_to"))))
