"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with the
same columns; the last returns packed sequences. ``run`` writes every stage's result
under the shared folder and reads it back for the next, so a lost executor costs no
more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loomstar.llm import language, mixing, packing, secrets, simhash
from loomstar.session import stored
from loomstar.sources.tables import table_path

#: Documents with less than this share of their words in one language are rejected.
LEAST_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words and those in no language for the most part.

    Without a labelled document no language is known, and all documents stay.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    found = language.identify_languages(docs, model, keep=docs.columns)
    known = found.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SHARE))
    return known.select("doc.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that are no widely copied examples."""
    return secrets.mask_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that shares of sources follow the square root of their sizes."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens: every piece's ids with its sequence and offset there."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.place_pieces(stored(packing.token_pieces(docs, ranks), "pieces", "zstd"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("secrets", mask_live_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
