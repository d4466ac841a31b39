import random
import re
from itertools import permutations

import numpy as np

from loomstar.llm.audit import audit_filters, count_bits
from tests.llm.rows import documents, odd_documents, words


def fails_plainly(row, rows):
    text = row["text"] or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any((other["text"] or "") == text and other["doc_id"] < row["doc_id"] for other in rows)}
    return {letter for letter, failed in tests.items() if failed}


def test_bits_are_counted_like_one_by_one():
    for n in (0, 1, 2, 3, 7, 1000):
        numbers = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert count_bits(numbers).tolist() == [int((numbers >> bit & 1).sum()) for bit in range(32)]


def test_every_order_matches_filters_applied_one_by_one(spark):
    chance = random.Random(4)
    pool = [words(1, 60), words(2, 60).upper(), words(3, 10) * 9, "a b " * 60, words(4, 70) + " #1", words(5, 20) + "%", None, "", "É\u00a0Ü " * 55]
    docs = documents(spark, [chance.choice(pool) for _ in range(60)] + [words(k, 80) for k in range(10, 30)])
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0), "x") for k in range(1, 70, 2)] + [(3, None, None, "x")],
                                   "doc_id long, quality int, toxic int, part string")
    rows = docs.collect()
    fails = {row["doc_id"]: fails_plainly(row, rows) for row in rows}
    found = {(row["part"], row["filter_order"], row["step"]): row for row in audit_filters(docs, labels).collect()}
    parts = {row["source"] or "" for row in rows}
    assert len(found) == len(parts) * 600
    for part in parts:
        ids = [row["doc_id"] for row in rows if (row["source"] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, letter in enumerate(order, 1):
                row, gone = found[part, order, step], [k for k in left if letter in fails[k]]
                redundant = sum(letter in fails[k] for k in ids) - len(gone)
                left = [k for k in left if letter not in fails[k]]
                removed_by[letter] += len(gone)
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(gone), redundant)
                assert row["unique_fails"] == sum(fails[k] == {letter} for k in ids)
                assert row["good_lost"] == sum(k % 2 for k in gone if k < 70)
                assert row["toxic_lost"] == sum(k % 2 == 1 and k % 5 == 0 for k in gone if k < 70)
        assert all(row["shapley"] == removed_by[order[step - 1]] for (p, order, step), row in found.items() if p == part)


def test_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = audit_filters(odd_documents(spark), none).where("filter_order = 'EABCD' AND step = 1").collect()
    # Copied: the empty text after the null one, one of two equal texts, and the row without an id.
    assert sum(row["kept"] + row["removed"] for row in found) == 11 and sum(row["removed"] for row in found) == 3
    assert {row["good_lost"] for row in found} == {0}
    assert audit_filters(documents(spark, []), none).count() == 0
