"""Near copies by SimHash, found through Golay codewords.

A document's 64-bit fingerprint has a bit set when more than half of its word
shingles have it set in their hash. Two documents are linked when their
fingerprints differ in few bits, and linked documents form one group.

Linked fingerprints are found without comparing all of them. The 64 bits are cut
into three segments. With at most two differing bits, one segment agrees fully and
the next has at most two differences. The binary Golay code of length 23 turns the
latter into equality: two words that differ in at most two bits always have a
codeword in common among the codewords within four bits of each. A word has one or
six of these. So each fingerprint gets keys from an exact segment and a nearby
codeword, fingerprints join on them, and their distance is verified.

Equal fingerprints count once, however many documents have them. Where very many
different fingerprints share a key, they are not paired with each other. Each of
them names all words within one bit of itself instead; those that name the same
word differ in at most two bits, and are linked through the smallest of them.

Texts without words have fingerprint zero and are linked like others. Null text is
empty text. Repeated rows and ties fall into one group. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.graph import linked_components
from loomstar.session import stored

LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
GOLAY_GENERATOR = 0b101011100011
GOLAY_BITS = 23
#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 2


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``shingle_words`` words, as unsigned integers; repeats stay."""
    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[:last + 1].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist(), strict=True)
    return np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer."""
    hashes = shingle_hashes(text, shingle_words)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials over two elements, by the code's generator."""
    left = words.astype(np.int64)
    for bit in range(GOLAY_BITS - 1, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY_GENERATOR << (bit - 11)), left)
    return left


def near_codeword_errors() -> np.ndarray:
    """For each remainder the differences to all codewords within four bits, the row filled up with -1."""
    errors = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(GOLAY_BITS), n)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for error, remainder in zip(errors.tolist(), syndromes(errors).tolist(), strict=True):
        found[remainder].append(error)
    return np.array([row + [-1] * (6 - len(row)) for row in found])


def segment_keys(fingerprints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fingerprints`` and their keys: which segment, its bits, and a codeword near the next one."""
    unsigned = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(unsigned >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows, keys = [], []
    for k, exact in enumerate(parts):
        fuzzy = parts[(k + 1) % len(parts)]
        near = errors[syndromes(fuzzy)]
        row, column = np.nonzero(near >= 0)
        codewords = fuzzy[row] ^ near[row, column]
        rows.append(row)
        keys.append(k << 40 | exact[row] << 12 | codewords >> 11)
    return np.concatenate(rows), np.concatenate(keys)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = [fingerprint(text or "", shingle_words) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": np.array(bits, np.int64)})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, fingerprint long")


def fingerprint_links(distinct: DataFrame, pair_up_to: int = 64) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``fingerprint`` at most two bits apart.

    Keys with up to ``pair_up_to`` fingerprints give their verified pairs. Fingerprints under
    larger keys are linked through the words within one bit of them, which is as exact.
    """

    def with_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = near_codeword_errors()
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            rows, keys = segment_keys(values, errors)
            yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})

    keyed = stored(distinct.select("fingerprint").mapInPandas(with_keys, "key long, fingerprint long"), "keys")
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = stored(keyed.join(sizes, "key"), "shared-keys")

    few = shared.where(F.col("count") <= pair_up_to)
    pairs = (few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)))

    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {bit})") for bit in range(64)])
    named = (shared.where(F.col("count") > pair_up_to).select("fingerprint").distinct()
             .select("fingerprint", F.explode(flips).alias("flip"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word")))
    hubs = named.groupBy("word").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    through = named.join(hubs, "word").select(F.col("fingerprint").alias("a"), "b").where("a != b")
    return pairs.select("a", "b").union(through)


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Each row's doc_id, fingerprint and component_id, the smallest doc_id of its group."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = linked_components(fingerprint_links(distinct))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "label").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest doc_id.

    Of repeated rows with that doc_id one stays. Rows without doc_id all stay. Columns are those of ``docs``.
    """
    kept = near_copies(docs, shingle_words).where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(stored(kept, "kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.select(docs.columns).union(docs.where("doc_id IS NULL"))
