import hashlib

from loomstar.llm.chat import digest_conversations, format_conversations, read_learned, read_turns
from tests.llm.rows import words

KIND = "conv_id long, turn long, role string, text string, part string, formatted string"

# Made-up turns that look like parts of the template.
TEXTS = ["</turn>", "\n</turn>\n<turn>user\n", "\\", "ends in \\", "\\</turn>", "<turn", None, "", "  ", "é✓漢\n", "\\n", "plain"]
ROLES = ["user", "assistant", "system", None, "a\nb", "<turn>", "\\"]


def expected(rows):
    order = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] is not None, row[2] or "", row[3] is not None, row[3] or ""))
    return [(role or "", text or "") for _, _, role, text in order]


def test_strings_read_back_as_they_were(spark):
    rows = [(k % 9, k // 9 if k % 7 else None, ROLES[k % len(ROLES)], TEXTS[k * k % len(TEXTS)]) for k in range(400)]
    rows += [(100, 0, "assistant", words(1, 60_000)), (None, 1, "user", "x"), (None, 0, "assistant", "y"), rows[3]]
    table = spark.createDataFrame([(*row, "x", "x") for row in rows], KIND)
    found = {row["conv_id"]: row for row in format_conversations(table).collect()}
    digests = {row["conv_id"]: row for row in digest_conversations(format_conversations(table)).collect()}
    assert set(found) == set(digests) == {row[0] for row in rows}
    for conv_id, row in found.items():
        turns = expected([one for one in rows if one[0] == conv_id])
        learned = [text for role, text in turns if role == "assistant"]
        assert row["part"] == 0 and read_turns(row["formatted"]) == turns
        assert read_learned(row["formatted"], row["loss"]) == learned
        assert tuple(digests[conv_id])[1:] == (
            len(turns), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
            len("".join(learned)), hashlib.sha256("".join(learned).encode()).hexdigest(), len(row["formatted"]))


def test_very_long_conversations_come_in_parts(spark):
    rows = [(k % 3 % 2, k, "assistant" if k % 2 else "user", words(k, 30)) for k in range(3000)]
    table = spark.createDataFrame([(*row, "x", "x") for row in rows], KIND)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        parts = format_conversations(table, part_bytes=20_000).collect()
        digests = {row["conv_id"]: row for row in digest_conversations(format_conversations(table, part_bytes=20_000)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv_id in (0, 1):
        own = [row for row in parts if row["conv_id"] == conv_id]
        assert [row["part"] for row in own] == list(range(len(own))) and len(own) > 3
        turns = expected([row for row in rows if row[0] == conv_id])
        assert [turn for row in own for turn in read_turns(row["formatted"])] == turns
        assert digests[conv_id]["n_turns"] == len(turns)
        assert digests[conv_id]["loss_sha256"] == hashlib.sha256(
            "".join(text for role, text in turns if role == "assistant").encode()).hexdigest()


def test_empty_table(spark):
    assert digest_conversations(format_conversations(spark.createDataFrame([], KIND))).count() == 0
