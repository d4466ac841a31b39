"""Each operator applied to the tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm import (
    audit, fingerprints, language, mixing, neighbours, packing, quality, repeats, secrets, sharding, simhash, whitening)
from loomstar.session import stored
from loomstar.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def in_training_fold(doc_id: str = "doc_id"):
    """Two thirds of all documents, by a checksum of their id; the rest is held out to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 != 1, F.lit(True))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), ranks)
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(stored(summed, "pieces")).withColumn("length", F.col("length").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the training fold's labels."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.where(in_training_fold()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (~in_training_fold()).alias("held_out"), "lang_pred", "score", "runs")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the training fold's labels."""
    labels = read(spark, tables_dir, "labels").where(in_training_fold())
    scored = quality.score_quality(read(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", (~in_training_fold()).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans, with a checksum of those the patterns alone give."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "mixed")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["widely_copied"])).cast("long").alias("n_widely_copied"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equally many rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.deal_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited text and of the next document."""
    return fingerprints.compare_with_edits(read(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with large sources toned down: shares follow the square root of their sizes."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copies(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of more than 50 words that stand in more than one document."""
    return repeats.shared_passages(read(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, scaled to equal variance."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of the filters."""
    return audit.audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
