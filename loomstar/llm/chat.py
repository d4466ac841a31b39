"""Conversations as training strings, with the parts that a model learns to say.

Every turn becomes ``<turn>role``, a new line, its text, and ``</turn>`` on a line of its own.
A backslash before every backslash and every ``<turn`` or ``</turn`` of a text keeps it apart
from the template, and is taken away again when a string is read back.

Strings are put together by columns: the lengths of all headers, texts and endings of many turns
give the place of each in one buffer, and one gather fills it. Nothing is joined turn by turn.

Rows go by conv_id and turn, rows without a turn last; those that agree in both go by role, then
text, and repeated rows are repeated turns. Null roles and texts are empty. Rows without conv_id are
one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

OPENING, ENDING = "<turn>", "\n</turn>\n"
HEADER = re.compile(r"<turn>((?:\\.|[^\\\n])*)\n", re.DOTALL)
FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
#: Bytes gathered at once.
BLOCK = 1 << 21


def escape(texts: pa.Array, controls: str = r"\\|</?turn") -> pa.Array:
    """``texts`` (null: empty) with a backslash before all ``controls``."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), f"({controls})", r"\\\1")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, and where each begins and the last one ends."""
    texts = texts.cast(pa.large_string())
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], at - at[0]


def gather(source: np.ndarray, starts: np.ndarray, begins: np.ndarray, out: np.ndarray) -> None:
    """Fill ``out`` with segments of ``source``: each begins at ``starts`` there and at ``begins`` in ``out``."""
    ends = np.append(begins[1:], len(out))
    for at in range(0, len(out), BLOCK):
        upto = min(at + BLOCK, len(out))
        some = slice(np.searchsorted(ends, at, "right"), np.searchsorted(begins, upto, "left"))
        lengths = np.minimum(ends[some], upto) - np.maximum(begins[some], at)
        out[at:upto] = source[np.arange(at, upto) + np.repeat(starts[some] - begins[some], lengths)]


def assemble(rows: pa.Table, firsts: np.ndarray, learned_role: str) -> tuple[pa.Array, pa.Array]:
    """One string for each conversation that begins at ``firsts``, and the byte ranges of the learned texts in it."""
    roles = pc.fill_null(rows["role"], "").combine_chunks().dictionary_encode()
    headers = pc.binary_join_element_wise(OPENING, escape(roles.dictionary, r"\\|\n|</?turn"), "\n", "")
    frame, frame_at = text_bytes(pa.concat_arrays([headers, pa.array([ENDING])]))
    texts, text_at = text_bytes(escape(rows["text"].combine_chunks()))
    role = roles.indices.to_numpy()

    starts = np.stack((frame_at[role], len(frame) + text_at[:-1], np.full(len(role), frame_at[-2])), axis=1).ravel()
    lengths = np.stack((np.diff(frame_at)[role], np.diff(text_at), np.full(len(role), len(ENDING))), axis=1).ravel()
    ends = np.cumsum(lengths)
    buffer = pa.allocate_buffer(int(ends[-1]))
    gather(np.concatenate((frame, texts)), starts, ends - lengths, np.frombuffer(buffer, np.uint8))
    places = np.append((ends - lengths)[3 * firsts], ends[-1])
    strings = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(places.astype(np.int32)), buffer)

    learned = np.flatnonzero(pc.equal(roles.dictionary, learned_role).to_numpy(zero_copy_only=False)[role])
    conversation = np.searchsorted(firsts, learned, "right") - 1
    spans = [ends[3 * learned + end] - places[conversation] for end in (0, 1)]
    counts = np.searchsorted(learned, np.append(firsts, len(role)))
    kind = FORMATTED.field("loss").type
    ranges = pa.StructArray.from_arrays([pa.array(span.astype(np.int32)) for span in spans], fields=list(kind.value_type))
    return strings, pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), ranges, type=kind)


def format_conversations(turns: DataFrame, learned_role: str = "assistant", part_bytes: int = 1 << 26) -> DataFrame:
    """(conv_id, part, formatted, loss) of all conversations in ``turns`` (conv_id, turn, role, text).

    ``loss`` lists the byte ranges of the texts of ``learned_role``. A conversation is one string,
    part 0, unless its texts exceed ``part_bytes``; then it goes on in further parts, each of whole
    turns, so a task never holds more than that and one batch. Its parts follow each other.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, begun = None, None  # rows of the last conversation; the one whose first parts are out, and its next part

        def put(rows: pa.Table, firsts: np.ndarray) -> pa.RecordBatch:
            ids = rows["conv_id"].combine_chunks().take(pa.array(firsts))
            parts = np.zeros(len(firsts), np.int32)
            if begun and ids[0].as_py() == begun[0]:
                parts[0] = begun[1]
            return pa.RecordBatch.from_arrays([ids, pa.array(parts), *assemble(rows, firsts, learned_role)], schema=FORMATTED)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            if not len(rows):
                continue
            code = rows["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            firsts = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            held = rows[firsts[-1]:]
            if len(firsts) > 1:
                yield put(rows[:firsts[-1]], firsts[:-1])
                begun = None
            if held.nbytes > part_bytes:
                out = put(held, np.zeros(1, np.int64))
                yield out
                held, begun = None, (out["conv_id"][0].as_py(), out["part"][0].as_py() + 1)
        if held:
            yield put(held, np.zeros(1, np.int64))

    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text").mapInArrow(formatted, from_arrow_schema(FORMATTED)))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted string."""
    turns = formatted.split(ENDING)[:-1]
    return [(unescape(header[1]), unescape(turn[header.end():])) for turn in turns for header in [HEADER.match(turn)]]


def read_learned(formatted: str, loss: list[dict[str, int]]) -> list[str]:
    """The texts under the loss ranges."""
    data = formatted.encode()
    return [unescape(data[span["start"]:span["end"]].decode()) for span in loss]


@dataclass
class Digest:
    """What has been read back of one conversation so far."""

    conv_id: int | None
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0

    def __post_init__(self):
        self.turns, self.loss = sha256(), sha256()

    def add(self, formatted: str, loss: list[dict[str, int]]) -> None:
        for role, text in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        for text in read_learned(formatted, loss):
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Checksums of what a reader of formatted ``conversations`` gets back, one row each.

    ``turns_sha256`` covers every turn's role and text, each with a new line after it, ``loss_sha256``
    the learned texts with nothing between. Takes the result of ``format_conversations`` as it comes,
    with all parts of a conversation in order.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def rows(done: list[Digest]) -> pa.RecordBatch:
            columns = zip(*[(one.conv_id, one.n_turns, one.turns.hexdigest(), one.loss_chars, one.loss.hexdigest(),
                             one.formatted_chars) for one in done], strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, DIGESTS.types, strict=True)], schema=DIGESTS)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    done += [now] if now else []
                    now = Digest(row["conv_id"])
                now.add(row["formatted"], row["loss"])
            if done:
                yield rows(done)
        if now:
            yield rows([now])

    return conversations.mapInArrow(digests, from_arrow_schema(DIGESTS))
