"""Passages that several documents share, by sparse suffixes.

Two documents share a passage of ``least_words`` words if one of them has a window of so
many words that the other has too. Windows are not compared one by one: each belongs to
the suffix that begins at its minimiser, the word position in it whose next few words
have the smallest hash. The choice depends on the window's words alone, so equal windows
belong to suffixes that begin with the same words. One row a suffix holds its windows'
hashes, and only suffixes whose first words another document has too are looked into.

Every window that stands in two documents is found, whatever surrounds it, also where
thousands share it or its stock phrases, and however often one document repeats it. Groups
are only ever counted, never compared pair by pair, and what they share is written before it is joined
to them, so that Spark may split them: none has to fit in one task.

Passages repeated only within one document do not count. Rows without doc_id are left out;
null or short texts have no passages. Windows are the same if two 64-bit hashes are: that of all their
words and that of the words from their minimiser on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import stored

SUFFIX = "doc_id long, key long, start int, lead int, windows binary"
#: Words whose hash decides which suffix a window belongs to.
GRAM_WORDS = 8
#: Bytes kept of a window's hash.
WINDOW_BYTES = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_sums(words: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` consecutive words their sum, weighted by powers of ``FACTOR``."""
    if length == 1:
        return words
    half = length // 2
    part = run_sums(words, half)
    total = part[:-half] * np.uint64(pow(int(FACTOR), half, 1 << 64)) + part[half:]
    return total[:-1] * FACTOR + words[length - 1:] if length % 2 else total


def run_hash(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    total = run_sums(words, length)
    return (total ^ total >> np.uint64(29)) * FACTOR


def suffixes(text: str, key_words: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Each suffix's hash of its first words, its first window and its place there; then the hashes of all windows."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().split()), np.uint64)
    if len(words) < least_words:
        return None
    order = run_hash(words, GRAM_WORDS)[:len(words) - key_words + 1]
    choices = sliding_window_view(order, least_words - key_words + 1)
    lead = choices.argmin(axis=1)
    suffix = lead + np.arange(len(choices))
    first = np.flatnonzero(np.r_[True, suffix[1:] != suffix[:-1]])
    return run_hash(words, key_words)[suffix[first]], first, lead[first], run_hash(words, least_words)


def in_two_documents(rows: DataFrame, by: str, *more: Column) -> DataFrame:
    """The values of ``by`` that two documents have, with the smallest and largest doc_id and ``more`` aggregates."""
    return (rows.groupBy(by).agg(F.min("doc_id").alias("low_id"), F.max("doc_id").alias("high_id"), *more)
            .where("low_id < high_id"))


def shared_passages(docs: DataFrame, least_words: int = 51, key_words: int = 25) -> DataFrame:
    """(doc_id, first_word, words, other_id): passages of ``docs`` that another document has too.

    Overlapping matches are joined. Words are runs of anything but white space, counted from 0;
    ``other_id`` is one document that shares part of the passage.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if found := suffixes(text, key_words, least_words):
                    keys, first, lead, windows = found
                    ends = WINDOW_BYTES * np.append(first, len(windows)).astype(np.int32)
                    hashes = np.ascontiguousarray(windows.view(np.uint8).reshape(-1, 8)[:, -WINDOW_BYTES:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), doc_id)), pa.array(keys.view(np.int64)), pa.array(first.astype(np.int32)),
                         pa.array(lead.astype(np.int32)),
                         pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])],
                        ["doc_id", "key", "start", "lead", "windows"])

    # Computed for both uses: stored, all windows' hashes would take more room than the texts.
    kept = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(keep, SUFFIX)
    content = F.xxhash64("lead", "windows")
    keys = stored(in_two_documents(kept, "key", (F.min(content) == F.max(content)).alias("alike")), "shared-keys")
    other = F.when(F.col("doc_id") == F.col("low_id"), F.col("high_id")).otherwise(F.col("low_id")).alias("other_id")
    # Where all suffixes with a key have the same windows, they are shared as a whole.
    near = stored(kept.join(keys, "key").select(
        "doc_id", "key", "start", "lead", (F.octet_length("windows") / WINDOW_BYTES).cast("int").alias("count"),
        F.when(~F.col("alike"), F.col("windows")).alias("windows"), other), "shared-suffixes")
    whole = near.where("windows IS NULL").select(
        "doc_id", "start", (F.col("start") + F.col("count") + least_words - 1).alias("end"), "other_id")

    hashes = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda k: F.xxhash64(
        "key", F.col("lead") - k, F.substring("windows", WINDOW_BYTES * k + 1, F.lit(WINDOW_BYTES))))
    single = (near.where("windows IS NOT NULL").select("doc_id", "start", F.posexplode(hashes).alias("place", "window"))
              .select("doc_id", (F.col("start") + F.col("place")).alias("start"), "window"))
    parts = single.join(stored(in_two_documents(single, "window"), "shared-windows"), "window").select(
        "doc_id", "start", (F.col("start") + least_words).alias("end"), other)
    spans = whole.union(parts)

    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "other_id")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    return (spans.withColumn("reached", reached).withColumn("passage", F.sum(begins).over(earlier))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("words"), F.min("other_id").alias("other_id"))
            .drop("passage"))
