import random
from itertools import combinations

import numpy as np
import xxhash

from loomstar.llm.repeats import shared_passages
from loomstar.llm.simhash import (
    fingerprint, fingerprint_links, keep_one_of_each_group, near_codeword_errors, near_copies, segment_keys)
from loomstar.operators.graph import linked_components
from tests.llm.rows import documents, odd_documents, words


def plain_fingerprint(text):
    """The definition, bit by bit."""
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").replace("\t", " ").split(" ")
    parts = [part for part in parts if part]
    shingles = [" ".join(parts[k:k + 3]) for k in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", "One", "One two", "One two\tTHREE", "É a É a É a É", words(5, 300) + "\n" + words(6, 10)):
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_words_two_bits_apart_share_a_codeword():
    errors = near_codeword_errors()
    assert sorted({int((row >= 0).sum()) for row in errors}) == [1, 6]
    base = np.random.default_rng(3).integers(-2**63, 2**63, 20)
    flips = [0] + [1 << a for a in range(64)] + [1 << a | 1 << b for a, b in combinations(range(64), 2)]
    for value in base.tolist():
        near = np.array([(value % 2**64) ^ flip for flip in flips], np.uint64).view(np.int64)
        rows, keys = segment_keys(near, errors)
        own = set(keys[rows == 0].tolist())
        assert {int(row) for row, key in zip(rows, keys, strict=True) if key in own} == set(range(len(near)))


def test_links_give_the_components_of_all_close_pairs(spark):
    chance = np.random.default_rng(4)
    centres = chance.integers(-2**62, 2**62, 12)
    values = {int(c) for c in centres}
    for centre in centres.tolist():
        values |= {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in chance.integers(0, 62, (15, 2))}
    values = sorted(values)
    label = {value: value for value in values}
    for _ in values:
        for a, b in combinations(values, 2):
            if ((a ^ b) % 2**64).bit_count() <= 2:
                label[a] = label[b] = min(label[a], label[b])
    table = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    for pair_up_to in (64, 2):
        found = {row["node"]: row["label"] for row in linked_components(fingerprint_links(table, pair_up_to)).collect()}
        assert {value: found.get(value, value) for value in values} == label


def test_near_copies_of_odd_rows(spark):
    found = near_copies(odd_documents(spark)).collect()
    assert len(found) == 11
    group = {row["doc_id"]: row["component_id"] for row in found if row["doc_id"]}
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    kept = keep_one_of_each_group(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 1, 4, 5, 7, 8, 9]
    assert near_copies(documents(spark, [])).count() == 0


def test_shared_passages_are_found_and_nothing_else(spark):
    passage, short = words(20, 52), words(21, 45)
    texts = [f"{words(k, 40 + 9 * k)} {passage} {words(50 + k, 30)}" for k in range(6)]
    texts += [f"{words(70 + k, 60)} {short} {words(80 + k, 60)}" for k in range(3)]
    texts += [words(90, 70) + " " + words(90, 70), passage]
    found = {row["doc_id"]: row for row in shared_passages(documents(spark, texts)).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6, 11}
    for doc_id, row in found.items():
        start = 40 + 9 * (doc_id - 1) if doc_id < 7 else 0
        assert start - 1 <= row["first_word"] <= start and 52 <= row["words"] <= 54
        assert row["other_id"] != doc_id


def test_copies_in_any_number_are_shared_passages(spark):
    texts = [words(1, 300)] * 150 + [None, "", "short"] + [words(k, 100) for k in range(2, 40)]
    found = shared_passages(documents(spark, texts)).collect()
    assert sorted((row["doc_id"], row["first_word"], row["words"]) for row in found) == [(k, 0, 300) for k in range(1, 151)]
    assert {row["doc_id"] for row in shared_passages(odd_documents(spark)).collect()} == {5, 6}
    assert shared_passages(documents(spark, [])).count() == 0


def test_passages_that_end_in_a_stock_phrase_or_repeat_within_a_document_are_found(spark):
    phrase, passage, block = words(30, 45), words(31, 10), words(32, 60)
    texts = [f"{words(100 + k, 60)} {phrase} {words(1100 + k, 60)}" for k in range(400)]
    for k in range(0, 400, 40):
        texts[k] = f"{words(100 + k, 60)} {words(2000 + k, 10)} {phrase} {words(1100 + k, 60)}"
        texts[k + 20] = f"{words(3000 + k, 60)} {words(2000 + k, 10)} {phrase} {words(4000 + k, 60)}"
    texts += [" ".join(f"{block} {words(5000 + k, 3)}" for k in range(20)), f"{passage} {block}"]
    found = {(row["doc_id"], row["first_word"], row["words"]) for row in shared_passages(documents(spark, texts)).collect()}
    assert found == ({(k + 1, 60, 55) for k in range(0, 400, 20)} | {(401, 63 * k, 60) for k in range(20)} | {(402, 10, 60)})


def plain_passages(texts, least):
    """(doc_id, first word, words) of all passages that another text has too, window by window."""
    split = {k: (text or "").split() for k, text in enumerate(texts, 1)}
    holders = {}
    for k, parts in split.items():
        for at in range(len(parts) - least + 1):
            holders.setdefault(tuple(parts[at:at + least]), set()).add(k)
    found = set()
    for k, parts in split.items():
        begin = end = None
        for at in range(len(parts) - least + 1):
            if len(holders[tuple(parts[at:at + least])]) > 1:
                if end is None or at > end:
                    found |= {(k, begin, end - begin)} if end else set()
                    begin = at
                end = at + least
        found |= {(k, begin, end - begin)} if end else set()
    return found


def test_passages_match_brute_force(spark):
    chance = random.Random(8)
    blocks = [words(k, chance.randint(5, 70)) for k in range(12)]
    texts = [" ".join(chance.choice(blocks) for _ in range(chance.randint(1, 6))) for _ in range(80)] + [None, "", "a " * 200, "a " * 90]
    found = {(row["doc_id"], row["first_word"], row["words"]) for row in shared_passages(documents(spark, texts)).collect()}
    assert found == plain_passages(texts, 51)


def test_a_common_phrase_alone_is_no_passage(spark):
    # Each row has its own random words around one phrase of 30.
    word = "substring(sha2(concat(id, '-', k), 256), 1, 6)"
    around = [f"array_join(transform(sequence({a}, {a + 29}), k -> {word}), ' ')" for a in (0, 50)]
    docs = spark.range(100_000).selectExpr("id AS doc_id", f"concat_ws(' ', {around[0]}, '{words(7, 30)}', {around[1]}) AS text")
    assert shared_passages(docs).count() == 0
