"""Packing documents into training sequences of fixed length.

Documents are tokenised and cut into pieces of at most one sequence. Which pieces
share a sequence is decided on the histogram of piece lengths alone, by
shortest-pack-first: lengths are taken longest first, and each goes to the packs
that are least full. The histogram has one entry per possible length, so the
decision takes the same small work for any number of documents. Every decision
covers a range of ranks within a length; pieces find theirs by length and rank.

A null text counts as empty and gives one piece holding only the end token. Equal
or repeated documents are packed like any others. An empty table gives an empty
result.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomstar.llm.ranking import place_by_rank, rank_within
from loomstar.session import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_COLUMNS = "doc_id long, start long, length int, doc_tokens long, ids binary"


def read_encoding(rank_file: str) -> Callable[[str], list[int]]:
    """Ids of a text by the byte-pair vocabulary of ``rank_file``, with the added tokens of its JSON file beside it."""
    json_file = os.path.splitext(rank_file)[0] + ".json"
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(json_file, encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # Its pattern runs out of stack in about a million white-space characters.
            return Tokenizer.from_file(json_file).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, rank_file: str, sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it into pieces of at most ``sequence_tokens``.

    Gives doc_id, start (the document's ids before the piece), length, doc_tokens (all ids of the
    document) and ids (little-endian unsigned 32-bit integers). ``rank_file`` is a byte-pair
    vocabulary as lines of base64 token and rank, at the same path on every executor. The name of an
    added token in a text, such as ``<|endoftext|>``, becomes that token's id.
    """
    step = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = read_encoding(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), end_id], "<u4").tobytes()
                rows += [(doc_id, at // 4, len(part := ids[at:at + step]) // 4, len(ids) // 4, part)
                         for at in range(0, len(ids), step)]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                if rows else [pa.array([], kind) for kind in kinds],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_COLUMNS)


def shortest_pack_first(histogram: dict[int, int], sequence_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, rank_from, rank_to, first_sequence, offset) that place every piece of ``histogram``.

    Packs with the same contents are kept as one range of sequences. When fewer pieces than packs
    are left of a length, the range is split.
    """
    plan, packs, opened = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        grown = []
        while left:
            if packs and packs[0][0] + length <= sequence_tokens:
                filled, first, count = heapq.heappop(packs)
                if count > left:
                    heapq.heappush(packs, (filled, first + left, count - left))
                    count = left
            else:
                filled, first, count = 0, opened, left
                opened += left
            plan.append((length, rank, rank + count, first, filled))
            if filled + 2 * length <= sequence_tokens:
                heapq.heappush(packs, (filled + length, first, count))
            elif filled + length < sequence_tokens:
                grown.append((filled + length, first, count))
            rank, left = rank + count, left - count
        for pack in grown:
            heapq.heappush(packs, pack)
    return plan


def place_pieces(pieces: DataFrame, sequence_tokens: int = 1024) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` needs doc_id, start and length, is read twice and must be a stored table. Its other
    columns are kept.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        shortest_pack_first(histogram, sequence_tokens),
        "length int, rank_from long, rank_to long, first_sequence long, offset long")
    ranked = rank_within(pieces, "length", ["doc_id", "start"], "_rank")
    return (place_by_rank(ranked, plan, "length", "_rank")
            .withColumn("sequence_id", F.expr("first_sequence + _rank - rank_from"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, rank_file: str, sequence_tokens: int = 1024) -> DataFrame:
    """Training sequences of ``docs``: sequence_id, ids (the tokens in order) and the doc_ids they come from."""
    pieces = stored(token_pieces(docs, rank_file, sequence_tokens), "pieces", "zstd")
    in_order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (place_pieces(pieces, sequence_tokens).groupBy("sequence_id").agg(in_order.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))
