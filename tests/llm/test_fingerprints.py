import hashlib

from pyspark.sql import functions as F

from loomstar.llm.fingerprints import add_fingerprints, compare_with_edits, likeness, passage_sums, remove_passages
from tests.llm.rows import documents, odd_documents, words


def test_passages_can_be_reordered_added_and_removed(spark):
    parts = [words(k, 12) for k in range(5)]
    rows = spark.createDataFrame([("\n".join(parts), "\n".join(parts[::-1]), "\n".join(parts[:3]), "\n".join(parts[3:]))],
                                 "all string, back string, head string, tail string")
    found = rows.select(*[passage_sums(F.col(c)).alias(c) for c in rows.columns]).select(
        "*", add_fingerprints(F.col("head"), F.col("tail")).alias("sum"),
        remove_passages(F.col("all"), F.col("tail")).alias("rest")).first()
    assert found["all"] == found["back"] == found["sum"]
    assert found["rest"] == found["head"] != found["all"]


def test_edited_texts_and_likeness(spark):
    texts = ["\n".join(words(100 * k + j, 9) for j in range(30)) for k in range(8)] + [None, "", "é✓漢"]
    found = {row["doc_id"]: row for row in compare_with_edits(documents(spark, texts)).collect()}
    for k, text in enumerate(text or "" for text in texts):
        row, after = found[k + 1], texts[k - 1] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if 0 < k < 8:
            assert row["near_edited"] > 0.4 > row["near_next"] >= 0
    assert found[9]["fingerprint"] == found[10]["fingerprint"] == found[9]["edited_fingerprint"]
    assert found[10]["near_next"] == 1


def test_likeness_of_texts_with_very_many_passages(spark):
    one, other = ("\n".join(f"{name}{k}" for k in range(70_000)) for name in "ab")
    rows = spark.createDataFrame([(one, other), ("same\n" * 40_000, "same\n" * 20_000)], "a string, b string")
    sums = rows.select(passage_sums(F.col("a")).alias("a"), passage_sums(F.col("b")).alias("b"))
    unrelated, repeated = (row[0] for row in sums.select(likeness(F.col("a"), F.col("b"))).collect())
    assert unrelated < 0.4 and repeated > 0.999


def test_odd_rows(spark):
    found = compare_with_edits(odd_documents(spark)).collect()
    assert len(found) == 11
    assert len({row["fingerprint"] for row in found if row["doc_id"] in (5, 6)}) == 1
    assert all(0 <= row[name] <= 1 for row in found for name in ("near_edited", "near_next"))
    assert compare_with_edits(documents(spark, [])).count() == 0
