"""Small invented documents with every odd case that tables hold."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, sequence_id string, score string, "
          "shard string, fingerprint string, found string, steps string, rate string, id string, place string")


def words(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 7))) for _ in range(n))


def documents(spark, texts, first_id=1):
    """Rows with columns named like the operators' results; a missing source now and then."""
    rows = [(first_id + k, text, "en" if k % 2 else None, None if k % 7 == 3 else f"s{k % 3}", len(text or ""), *["x"] * 9)
            for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null, empty and blank texts, one very long text, equal texts, a repeated row and a row without id."""
    texts = [None, "", " \n\t", words(1, 60_000), words(2, 80), words(2, 80), "1234", "Ünïcode ✓ 漢字", words(3, 200)]
    docs = documents(spark, texts)
    extra = docs.where("doc_id = 9")
    return docs.union(extra).union(extra.selectExpr("cast(null as long)", *docs.columns[1:]))
