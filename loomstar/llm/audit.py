"""How text filters overlap: what each removes alone, in any order, and at what cost.

Every document gets a word of 32 bits, one for each subset of the five filters: the bit is set if
the document survives that subset. Summed over documents, the bits give the survivors of every
subset, and from these follow all 120 orders in which the filters can be applied, without applying
any of them. Bits are counted by carry-save adders, which take whole columns of words in threes,
so a word costs a few operations instead of 32.

Filters, by letter:

* A, too short: fewer than 50 words
* B, repetitive: fewer than 65 distinct words in 100
* C, shouting: more than 5 capital letters A-Z in 100 characters
* D, markup: any of the characters # $ % & * |
* E, copied: an earlier document (by doc_id) has the same text

Words are runs of anything but ASCII white space, case-sensitive. Null text is empty text, which is
too short, and a null source counts as an empty one. Documents without labels are neither good nor
toxic; of several labels of a document the larger values count. Rows without doc_id come
after those that have one; of rows with the same doc_id and text neither is the earlier one. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import stored

FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in STEP_COUNTS)


def own_failures(text: str) -> int:
    """The filters from A to D that ``text`` fails, as bits."""
    data = text.encode()
    words = data.split()
    return ((len(words) < 50)
            | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text)) << 2
            | (len(data.translate(None, MARKUP)) < len(data)) << 3)


def survival_words(fails: np.ndarray) -> np.ndarray:
    """For each set of failed filters the word whose bit t is set if no filter of subset t is among them."""
    subsets = np.arange(SUBSETS)
    table = ((subsets[:, None] & subsets) == 0) @ (1 << subsets.astype(np.uint64))
    return table.astype(np.uint32)[fails]


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` have each of the 32 bits set.

    A full adder turns three words into one of sums and one of carries, which count twice as much.
    """
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate((a ^ b ^ c, words[3 * third:]))
        total += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of every row of ``docs``; the texts themselves are read once and never move."""

    @F.pandas_udf("int")
    def fails(texts: pd.Series) -> pd.Series:
        return pd.Series([own_failures(text or "") for text in texts], dtype="int32")

    text = F.coalesce("text", F.lit(""))
    hashes = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"), F.octet_length(text).alias("bytes"))
    rows = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), fails("text").alias("own"),
                              hashes.alias("hashes")), "own-failures")
    # Written, so that Spark may split the join where very many documents have one text.
    first = stored(rows.groupBy("hashes").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
                   .drop("n"), "repeated-texts")
    copied = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return rows.join(first, "hashes", "left").select(
        "doc_id", "part", F.when(copied, F.col("own") + COPIED).otherwise(F.col("own")).alias("fails"))


def count_survivors(judged: DataFrame) -> DataFrame:
    """Per part and subset of filters the documents that survive it: all, good and toxic ones.

    ``judged`` has part, fails, good and toxic.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            if not len(batch):
                continue
            part, words = parts.indices.to_numpy(), survival_words(batch["fails"].to_numpy())
            good, toxic = (batch[name].to_numpy(zero_copy_only=False) for name in ("good", "toxic"))
            order = np.argsort(part, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1)
            counts = [np.concatenate([count_bits(words[rows[some[rows]]]) for rows in groups])
                      for some in (np.ones(len(batch), bool), good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(np.repeat([part[rows[0]] for rows in groups], SUBSETS))),
                 pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(groups))), *map(pa.array, counts)],
                ["part", "subset", "all", "good", "toxic"])

    return judged.select("part", "fails", "good", "toxic").mapInArrow(
        counted, "part string, subset int, all long, good long, toxic long").groupBy("part", "subset").agg(
        *[F.sum(name).alias(name) for name in ("all", "good", "toxic")])


def steps_of_orders(everyone: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """All orders of the filters and their steps, from the survivors of every subset."""
    rows = []
    shapley = dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            after = before | own
            removed = everyone[before] - everyone[after]
            shapley[letter] += removed
            rows.append(("".join(order), step, everyone[after], removed, everyone[0] - everyone[own] - removed,
                         everyone[SUBSETS - 1 - own] - everyone[SUBSETS - 1], good[before] - good[after],
                         toxic[before] - toxic[after]))
            before = after
    found = pd.DataFrame(rows, columns=["filter_order", "step", *STEP_COUNTS[:-1]])
    return found.assign(shapley=[shapley[order[step - 1]] for order, step, *_ in rows])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (source) of ``docs``, order of the filters and step.

    Counts of the part's documents: ``kept`` after the step and ``removed`` in it; ``redundant``, which
    fail its filter but were removed before; ``unique_fails``, which fail no other filter; the
    good (quality 1) and toxic ones removed; and ``shapley``, what the filter removes, summed over all orders.
    """
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = failed_filters(docs).join(known, "doc_id", "left").select(
        "part", "fails", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")])
    counts = count_survivors(judged)

    def orders(frame: pd.DataFrame) -> pd.DataFrame:
        by_subset = frame.sort_values("subset")
        found = steps_of_orders(*(by_subset[name].to_numpy() for name in ("all", "good", "toxic")))
        return found.assign(part=frame["part"].iloc[0])[["part", "filter_order", "step", *STEP_COUNTS]]

    return counts.groupBy("part").applyInPandas(orders, AUDIT)
