from itertools import product

import numpy as np
from pyspark.sql import functions as F

from loomstar.llm import queries
from loomstar.llm.language import fit_language_model, identify_languages, word_probabilities
from loomstar.llm.quality import rising, score_quality
from tests.llm.rows import documents, odd_documents


def test_held_out_languages_and_code_switching(spark, data_dir):
    docs = queries.read(spark, f"{data_dir}/sf0.01", "documents")
    held_out = docs.where(~queries.in_training_fold())
    model = fit_language_model(docs.where(queries.in_training_fold()), texts_per_language=40)
    found = identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    first = {row["lang"]: " ".join(row["text"].split()[:60]) for row in held_out.where("n_chars > 900").collect()}
    switched = identify_languages(documents(spark, [first["en"] + " " + first["de"]]), model).first()
    long = [run["lang"] for run in switched["runs"] if run["words"] > 30]
    assert long == ["en", "de"]
    odd = {row["doc_id"]: row for row in identify_languages(odd_documents(spark), model).collect()}
    assert len(odd) == 10 and {k for k, row in odd.items() if row["lang_pred"] == "und"} == {1, 2, 3, 7}
    assert all(0 <= row["score"] <= 1 for row in odd.values())


def test_languages_with_only_short_texts_are_learned(spark):
    # Made-up titles and chat lines of two to four words.
    short = {"de": ["guten morgen", "der hund schläft", "das ist gut", "wo ist der hund"],
             "en": ["good morning", "the dog sleeps", "this is good", "where is the dog"],
             "fr": ["bonjour madame", "le chien dort", "cela est bon", "où est le chien"]}
    rows = [(k, text, lang) for k, (lang, text) in enumerate((lang, text) for lang in short for text in short[lang])]
    labelled = spark.createDataFrame(rows + [(100 + k, "12 34", "en") for k in range(50)], "doc_id long, text string, lang string")
    model = fit_language_model(labelled, texts_per_language=4)
    found = {row["doc_id"]: row for row in identify_languages(labelled.where("doc_id < 100"), model).collect()}
    assert all(found[k]["lang_pred"] == lang and found[k]["score"] > 0.5 for k, _, lang in rows)


def test_word_probabilities_match_all_paths():
    chance = np.random.default_rng(1)
    scores, change, start = chance.normal(size=(9, 3)), chance.normal(size=(3, 3)), chance.normal(size=3)
    begins = (0, 4)
    expected = np.zeros((9, 3))
    for path in product(range(3), repeat=9):
        total = sum(scores[t, lang] + (start[lang] if t in begins else change[path[t - 1], lang]) for t, lang in enumerate(path))
        expected[range(9), path] += np.exp(total)
    found, _, _ = word_probabilities(scores, np.isin(range(9), begins), change, start)
    assert np.allclose(found, expected / expected.sum(axis=1, keepdims=True))


def test_long_texts_in_parts_and_texts_without_letters(spark):
    # Made-up text that switches between two languages, and signs that are no letters.
    lines = {"en": "the dog sleeps in the house and this is good ", "de": "der hund schläft und das ist nicht gut "}
    labelled = spark.createDataFrame([(k, line * 3, lang) for k, (lang, line) in enumerate(lines.items())], "doc_id long, text string, lang string")
    model = fit_language_model(labelled)
    docs = documents(spark, [" ".join(lines["de" if k % 7 < 3 else "en"] * (k % 5 + 1) for k in range(60)), "² ½ ①", "m² the dog"])
    whole, parts = (sorted(identify_languages(docs, model, words_at_once=n).collect()) for n in (100_000, 256))
    for a, b in zip(whole, parts, strict=True):
        assert (a["lang_pred"], a["runs"]) == (b["lang_pred"], b["runs"]) and abs(a["score"] - b["score"]) < 1e-9
    assert len(whole[0]["runs"]) > 10 and [row["lang_pred"] for row in whole[1:]] == ["und", "en"]


def test_without_labels(spark):
    docs = odd_documents(spark)
    model = fit_language_model(docs.where("false"))
    assert {row["lang_pred"] for row in identify_languages(docs, model).collect()} == {"und"}
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {row["score"] for row in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(documents(spark, []), none).count() == 0


def test_held_out_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = queries.document_quality(spark, folder).join(queries.read(spark, folder, "labels"), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_isotonic_pools():
    assert rising(np.array([1.0, 0.0, 3.0, 2.0, 4.0]), np.array([1.0, 3, 1, 1, 1])).tolist() == [0.25, 0.25, 2.5, 2.5, 4]
