import hashlib
import re

from loomstar.llm import queries
from loomstar.llm.secrets import find_secrets, mask_secrets
from tests.llm.rows import documents, odd_documents

# All credentials in this file are made up for the test.
KEY = "AKIA" + "ABCDEFGHIJ0123456789"


def plain_spans(text):
    """The patterns as defined: every match is taken, then short ones are dropped."""
    assign = (r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
              r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], a, b) for a, kind, b in sorted(found)]


def test_base_spans_match_the_plain_patterns(spark):
    texts = [f"é✓ Token = '{'0a' * 20}' and {KEY}", "token=secret:abcdefghijklmnop", "API_KEY:short passwd=" + "x.y" * 5,
             "AKIAAKIA" + "Z" * 9, "ſecret=abcdefghijklmnop", "f" * 15 + "g" + "f" * 16, None]
    for row in find_secrets(documents(spark, texts)).collect():
        assert [tuple(span[:3]) for span in row["found"] if span["kind"] != "mixed"] == plain_spans(texts[row["doc_id"] - 1] or "")


def test_all_documents_get_their_checksum(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {row["doc_id"]: row["text"] or "" for row in queries.read(spark, folder, "documents").collect()}
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        listed = ",".join(":".join(map(str, span)) for span in plain_spans(texts[row["doc_id"]]))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_owners_separate_examples_from_live_credentials(spark):
    mixed = "aB3" * 10
    texts = [f"see {KEY} here"] * 9 + [f"mine {'1f' * 12} and {mixed}"]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "concat('o', doc_id) AS source", "n_chars")
    found = {row["doc_id"]: row["found"] for row in find_secrets(docs).collect()}
    assert [span["widely_copied"] for span in found[1]] == [True] and found[1][0]["owners"] == 9
    assert [(span["kind"], span["widely_copied"]) for span in found[10]] == [("hex", False), ("mixed", False)]
    masked = {row["doc_id"]: row for row in mask_secrets(docs).collect()}
    assert masked[1]["text"] == texts[0]
    assert masked[10]["text"] == "mine <secret> and <secret>" and masked[10]["n_chars"] == 26


def test_mixed_strings_of_a_few_owners_are_live_credentials(spark):
    texts = [f"few {'aB3' * 10}"] * 4 + [f"many {'cD4' * 10}"] * 5
    docs = documents(spark, texts).selectExpr("doc_id", "text", "concat('o', doc_id) AS source", "n_chars")
    found = {row["doc_id"]: [(s["kind"], s["owners"], s["widely_copied"]) for s in row["found"]] for row in find_secrets(docs).collect()}
    assert found == {k: [("mixed", 4, False)] if k < 5 else [] for k in range(1, 10)}
    assert {row["text"] for row in mask_secrets(docs).collect()} == {"few <secret>", texts[-1]}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert find_secrets(docs).count() == mask_secrets(docs).count() == 11
    assert mask_secrets(docs).columns == docs.columns
    assert find_secrets(documents(spark, [])).count() == mask_secrets(documents(spark, [])).count() == 0
