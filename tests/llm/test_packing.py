import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from loomstar.llm import queries
from loomstar.llm.packing import pack_documents, place_pieces, shortest_pack_first, token_pieces
from loomstar.session import stored
from tests.llm.rows import documents, odd_documents


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_plan_places_every_piece_once_without_overflow():
    histogram = {1024: 5, 700: 9, 600: 4, 324: 20, 100: 3, 7: 40, 1: 1000}
    packs, placed = defaultdict(list), defaultdict(list)
    for length, start, end, first, offset in shortest_pack_first(histogram, 1024):
        placed[length] += range(start, end)
        for k in range(end - start):
            packs[first + k].append((offset, length))
    assert {length: sorted(ranks) for length, ranks in placed.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for parts in packs.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_pieces_hold_the_tokenizer_s_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {row["doc_id"]: row["text"] for row in queries.read(spark, folder, "documents").collect()}
    ids = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in texts.items()}
    sequences, seen = defaultdict(list), defaultdict(int)
    for row in queries.packed_pieces(spark, folder).collect():
        piece = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert len(piece) == row["length"] and len(ids[row["doc_id"]]) == row["doc_tokens"]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == row["ids_crc32"]
        seen[row["doc_id"]] += row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert seen == {k: len(v) for k, v in ids.items()}
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert sum(seen.values()) > 0.97 * 1024 * len(sequences)


def test_odd_rows_come_back_whole_from_the_sequences(spark):
    docs = odd_documents(spark)
    pieces = stored(token_pieces(docs, ranks(), 64), "pieces")
    assert place_pieces(pieces, 64).count() == pieces.count()
    packed = pack_documents(docs, ranks(), 64).collect()
    assert sum(len(row["ids"]) for row in packed) == 4 * pieces.selectExpr("sum(length)").first()[0]
    assert max(len(row["ids"]) for row in packed) <= 4 * 64


def test_added_tokens_and_very_long_white_space_get_the_tokenizer_s_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one  <|endoftext|>  two<|endoftext|><|endoftext|>", "<|endoftext|", "a <|endoftext|>\n\n b",
             "before" + " " * 1_100_000 + "after<|endoftext|>"]
    found = defaultdict(list)
    for row in sorted(token_pieces(documents(spark, texts), ranks()).collect(), key=lambda row: row["start"]):
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for doc_id, text in enumerate(texts, 1):
        assert found[doc_id] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), ranks()).count() == 0
