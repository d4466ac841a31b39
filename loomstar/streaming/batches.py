"""Exactly-once ``foreachBatch`` sinks over plain Parquet.

Structured Streaming's checkpoint replays a micro-batch with the same batch id
after a failure. A sink here writes everything a batch produces under folders
named by that batch id (overwriting, so a replay is harmless), and only then
appends the id to a small commit log. Readers take the newest committed batch,
so a batch that stopped half way is never seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), False)])


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest committed batch id (optionally strictly before ``before``), or None."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < F.lit(before))
    value = log.agg(F.max("batch_id")).first()[0]
    return int(value) if value is not None else None


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], COMMIT_SCHEMA).write.mode("append").parquet(f"{root}/{COMMITS}")


def read_version(spark: SparkSession, root: str, name: str, batch_id: int | None, schema) -> DataFrame:
    """The table ``name`` as written by ``batch_id``, or an empty table before the first batch."""
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, name, batch_id))


def read_all_batches(spark: SparkSession, root: str, name: str, schema, upto: int | None) -> DataFrame:
    """Union of the per-batch parts of ``name`` for committed batches up to ``upto`` (inclusive)."""
    if upto is None:
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    parts = spark.read.schema(full).parquet(f"{root}/{name}")
    return parts.where(F.col("batch_id") <= F.lit(upto)).drop("batch_id")
