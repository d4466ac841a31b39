import os

import corpus_pipeline
from pyspark.sql import functions as F

from loomstar.session import stored
from tests.llm.rows import documents, odd_documents, words


def test_stages_take_effect_and_keep_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    # Made-up rows: a credential after a long text, a text without words and a copy of an existing text.
    secret = "password = " + "Zx9" * 8
    one = docs.where("n_chars > 500").orderBy("doc_id").first()
    added = [(-1, one["text"] + "\n" + secret + " " + words(1, 80), "en", "s", 1), (-2, "12 ## 34", None, "s", 8), (-3, one["text"], one["lang"], "s", 1)]
    docs = docs.union(spark.createDataFrame(added, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, data_dir)
        assert after.columns == docs.columns
        assert name != "secrets" or after.where(F.col("text").contains("Zx9Zx9")).count() == 0
        docs, kept[name] = stored(after, "stage"), {row["doc_id"] for row in after.select("doc_id").collect()}
    assert -2 not in kept["language"] and {-1, -3} <= kept["language"]
    assert len({-3, one["doc_id"]} & kept["near copies"]) == 1
    assert kept["secrets"] == kept["near copies"] >= kept["mixing"]
    packed = corpus_pipeline.STAGES[4][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == len(kept["mixing"])


def test_documents_without_labels_go_through(spark, tmp_path):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 11
    os.makedirs(tmp_path / "tables")
    documents(spark, []).write.parquet(f"{tmp_path}/tables/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/tables").count() == 0
