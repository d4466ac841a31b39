"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's passages.

A text is cut into passages at line ends and sentence ends. Every passage is hashed to
a wide vector of zeros and ones, and a document's fingerprint is the sum of the
vectors of its passages, with each packed word of lanes taken modulo a power of two.
So the order of passages does not matter, equal texts have equal fingerprints, and a
passage is added or removed by adding or subtracting its own vector.

Two fingerprints also tell how much their texts share: centred on their means, the
vectors of different passages are nearly orthogonal, so the cosine of two sums
estimates the share of common passages. Everything is computed by Spark's own
functions inside each row, whatever the length of the text.

Null text is empty text, whose fingerprint is all zeros.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.operators.keys import assign_dense_ids

PASSAGE_END = r"\n|(?<=[.!?]) "
#: No text has so many passages that a lane of this width overflows.
LANE_BITS = 30
LANES_IN_WORD = 2
#: Two hashes of a passage give 2 x 30 words with two lanes each.
WORDS = 2 * LANE_BITS
FIRST_LANE = (1 << LANE_BITS) - 1
ONE_IN_EACH_LANE = sum(1 << LANE_BITS * lane for lane in range(LANES_IN_WORD))
MODULUS = 1 << LANE_BITS * LANES_IN_WORD
HEX_DIGITS = LANE_BITS * LANES_IN_WORD // 4


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed a single time however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def passage_sums(text: Column) -> Column:
    """The fingerprint as an array: the number of passages, then the summed words of lanes."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    hashes = F.transform(passages, lambda p: F.array(F.xxhash64(p), F.xxhash64(p, F.lit(1))))
    zero = F.lit(0).cast("long")

    def word(hashes: Column, n: int) -> Column:
        return F.aggregate(hashes, zero, lambda total, h: (total + F.shiftright(h[n // LANE_BITS], n % LANE_BITS)
                                                          .bitwiseAND(F.lit(ONE_IN_EACH_LANE)))
                           .bitwiseAND(F.lit(MODULUS - 1)))

    return computed_once(hashes, lambda once: F.array(
        F.size(once).cast("long"), *[word(once, n) for n in range(WORDS)]))


def add_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' passages together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS - 1)))


def remove_passages(a: Column, b: Column) -> Column:
    """The fingerprint of the passages that remain of ``a`` without those of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS - 1)))


def as_text(sums: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), HEX_DIGITS, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common passages of two fingerprints, from 0 to 1; exactly 1 if they are equal."""

    def lanes(sums: Column) -> Column:
        counts = F.flatten(F.transform(F.slice(sums, 2, WORDS), lambda x: F.array(
            *[F.shiftright(x, LANE_BITS * lane).bitwiseAND(F.lit(FIRST_LANE)) for lane in range(LANES_IN_WORD)])))
        return F.transform(counts, lambda count: (2 * count - sums[0]).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    def cosine(pair: Column) -> Column:
        x, y = pair[0], pair[1]
        return computed_once(F.sqrt(dot(x, x) * dot(y, y)), lambda size: F.when(size == 0, 0.0).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(x, y) / size))))

    return F.when(a == b, 1.0).otherwise(computed_once(F.array(lanes(a), lanes(b)), cosine))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "sums") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``name``."""
    return docs.withColumn(name, passage_sums(F.col(text)))


def with_tail_of_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, edited, sums, next_sums): each text, and the text after a large edit.

    The last third of a text is replaced by as many of the first characters of the next document, by
    falling doc_id; the last document is followed by the first. Repeated doc_ids hold one place in this
    order, where the smallest text stands. Rows without doc_id have no next document and only lose
    their last third.
    """
    whole = with_fingerprints(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = whole.where("doc_id IS NOT NULL")
    third = F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 3).cast("int")
    places = assign_dense_ids(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(third).alias("wanted")),
                              ["doc_id"], "place")
    last = places.agg(F.max("place")).first()[0]
    before = places.select(F.col("doc_id").alias("reader"), "wanted", (F.col("place") - 1).alias("place"))
    before = before.withColumn("place", F.when(F.col("place") == 0, F.lit(last)).otherwise(F.col("place")))
    readers = places.select("doc_id", "place").join(before, "place").drop("place")
    heads = (rows.join(readers, "doc_id")
             .select("reader", F.struct(F.expr("substring(text, 1, wanted)").alias("head"), "sums").alias("next"))
             .groupBy("reader").agg(F.min("next").alias("next")))
    kept = F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 3) as int))")
    added = F.expr("substring(coalesce(next.head, ''), 1, cast(floor(char_length(text) / 3) as int))")
    # Both joins take the same rows by doc_id, so the texts are shuffled once.
    followed = rows.join(heads, F.col("doc_id") == F.col("reader")).select(
        "doc_id", "text", F.concat(kept, added).alias("edited"), "sums", F.col("next.sums").alias("next_sums"))
    alone = whole.where("doc_id IS NULL").select(
        "doc_id", "text", kept.alias("edited"), "sums", F.lit(None).cast("array<bigint>").alias("next_sums"))
    return followed.union(alone)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited form, and how alike the text is to that and to the next document."""
    rows = with_fingerprints(with_tail_of_next(docs), "edited", "edited_sums")
    return rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sums")).alias("fingerprint"), as_text(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        F.coalesce(likeness(F.col("sums"), F.col("next_sums")), F.lit(0.0)).alias("near_next"))
