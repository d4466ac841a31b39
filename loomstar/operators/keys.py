"""Surrogate keys that do not depend on partitioning or task order.

``assign_dense_ids`` gives ``base + row_number() OVER (ORDER BY order_cols)``
without a single-partition window: rows are range-partitioned and sorted on the
ordering columns, each row's position inside its partition is read from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33), and per-partition row counts are turned into offsets. The
offsets table has one row per range partition, a number this function chooses,
so broadcasting it is bounded.

The tagged rows are checkpointed to the shared checkpoint folder before they are
counted and numbered. Range bounds come from sampling, and the order in which a
shuffle's blocks arrive is not fixed, so two evaluations could draw different
bounds; reading one materialised copy keeps positions and counts consistent and
survives a lost executor. Given unique ordering keys the ids equal
``base + row_number()`` in key order for any partition count and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import StorageLevel

from loomstar.session import materialize, stored

_LOCAL_BITS = 33
#: So many rows are sorted by a single task without trouble.
ONE_TASK_ROWS = 100_000
#: So many hashes of keys fit into the memory of every executor (some 100 MB).
BROADCAST_HASHES = 2_000_000
#: So many ids with the digests of their keys fit there too.
BROADCAST_IDS = 1_000_000


def key_digest(columns: list[str]) -> Column:
    """16 bytes of SHA-256 that stand for a natural key in joins of many rows; NULL if a part of the key is NULL."""
    parts = F.concat(*[F.sha2(F.col(c).cast("string"), 256) for c in columns])
    return F.substring(F.unhex(F.sha2(parts, 256)), 1, 16)


def with_id(rows: DataFrame, digest: str, dimension: DataFrame, key: list[str], id_col: str, how: str = "inner") -> DataFrame:
    """``rows`` with the ids of the dimension rows that have their key, whose ``key_digest`` is in the column ``digest``.

    The rows, of which there may be many more than members, are never sorted for it. A customer with a large share
    of them fills no task's memory.
    """
    ids = dimension.select(key_digest(key).alias(digest), id_col)
    ids = F.broadcast(ids) if dimension.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")
    return rows.join(ids, digest, how).drop(digest)


def key_hashes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Short hashes of the keys in ``rows``, for ``maybe_among`` and ``surely_not_among``; NULLs are hashed like values."""
    hashes = stored(rows.select(F.hash(*columns).alias("_hash")).distinct(), "key-hashes")
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes


def maybe_among(df: DataFrame, hashes: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose key has one of the ``hashes``: all with such a key, and perhaps a few others.

    Where few rows have such a key, this keeps the others from being moved by the exact join that follows.
    """
    return df.join(hashes, F.hash(*[df[c] for c in columns]) == hashes["_hash"], "left_semi")


def surely_not_among(df: DataFrame, hashes: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``maybe_among`` leaves out."""
    return df.join(hashes, F.hash(*[df[c] for c in columns]) == hashes["_hash"], "left_anti")


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str = "id", base: int = 0,
                     num_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    # The range partitioner samples its input before shuffling it; caching the
    # input keeps that to one evaluation.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = materialize(
        source.repartitionByRange(max(n, 1), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    source.unpersist()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    with_ids = tagged.join(F.broadcast(offsets), "_part", "inner")
    return with_ids.withColumn(
        id_col, (F.lit(int(base)) + F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    ).drop("_mid", "_part", "_local", "_offset")


def number_stored_rows(df: DataFrame, n: int, order_cols: list[str], id_col: str, base: int = 0) -> DataFrame:
    """The ids of ``assign_dense_ids`` for a stored table of ``n`` rows; a few are numbered in one task."""
    if n > ONE_TASK_ROWS:
        return assign_dense_ids(df, order_cols, id_col, base)
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(id_col, (F.row_number().over(order) + F.lit(int(base))).cast("bigint"))


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest existing id, or 0 for an empty table. A scalar, the only value taken to the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
