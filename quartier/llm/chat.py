"""Conversations as training text, with a mask of what the model learns to say.

A turn is written as ``<|role|>``, a line feed, its text, ``<|end|>`` and a
line feed. A text that itself holds the start of a marker gets a backslash
inserted (``<|`` becomes ``<\\|``, and ``<\\|`` becomes ``<\\\\|``), which reading
takes out again, so no text can end its turn or start another.

Texts are assembled by column: the lengths of all headers, contents and ends
of a batch give every segment's offset in the result, and each kind of
segment is copied into one preallocated Arrow buffer by index arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
LEARNED_ROLE = "assistant"
# A longer conversation is written in several parts, cut between turns.
PART_BYTES = 1 << 25

_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                    ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _copy(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy the segments of ``data`` to the places ``at`` of ``out``."""
    shift = np.repeat(at - offsets[:-1], np.diff(offsets))
    out[shift + np.arange(offsets[0], offsets[-1])] = data[offsets[0]:offsets[-1]]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8), offsets


def assemble(turns: pa.Table, part: int = 0) -> pa.RecordBatch:
    """Format turns (``conv_id, role, text``), in order, into a row per conversation."""
    conv = turns.column("conv_id").combine_chunks()
    changed = np.ones(len(turns), bool)
    changed[1:] = pc.fill_null(pc.not_equal(pc.fill_null(conv[1:], 0), pc.fill_null(conv[:-1], 0)), True)
    changed[1:] |= conv.is_null()[1:].to_numpy(False) != conv.is_null()[:-1].to_numpy(False)
    first = np.flatnonzero(changed)

    roles = turns.column("role").combine_chunks().dictionary_encode()
    names = roles.dictionary.to_pylist()
    headers = [f"<|{quote(name)}|>\n".encode() for name in names]
    role = roles.indices.to_numpy(zero_copy_only=False)
    contents = escape(turns.column("text").combine_chunks())
    data, offsets = _bytes(contents)

    head = np.array([len(h) for h in headers])[role]
    length = np.diff(offsets)
    turn = np.append(0, np.cumsum(head + length + len(END)))
    buffer = pa.allocate_buffer(int(turn[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for i, header in enumerate(headers):
        at = turn[:-1][role == i]
        out[at[:, None] + np.arange(len(header))] = np.frombuffer(header, np.uint8)
    _copy(out, turn[:-1] + head, data, offsets)
    out[(turn[1:] - len(END))[:, None] + np.arange(len(END))] = np.frombuffer(END.encode(), np.uint8)
    texts = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.append(turn[first], turn[-1])), buffer).cast(pa.string())

    # The mask in characters: every turn's place within its conversation.
    characters = pc.utf8_length(contents).to_numpy(zero_copy_only=False).astype(np.int64)
    place = np.append(0, np.cumsum(head + characters + len(END)))
    start = place[:-1] + head - np.repeat(place[first], np.diff(np.append(first, len(turns))))
    learned = role == (names.index(LEARNED_ROLE) if LEARNED_ROLE in names else -1)
    bounds = pa.array(np.append(0, np.cumsum(learned))[np.append(first, len(turns))], pa.int32())
    spans = [pa.ListArray.from_arrays(bounds, pa.array(x[learned], pa.int64()))
             for x in (start, start + characters)]
    parts = np.zeros(len(first), np.int64)
    parts[0] = part
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), pa.array(parts), texts, *spans],
                                      schema=_PARTS)


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations as text: ``conv_id, part, text, loss_starts, loss_ends``.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns go
    by ``turn`` (null first), then by role and text; repeated rows are
    repeated turns. Null roles and texts are empty, and rows without
    ``conv_id`` form one conversation. The spans are character positions of
    the assistant's texts within ``text``. A conversation is one row
    (``part`` 0) unless it exceeds ``PART_BYTES``; then its parts follow
    each other, so no task holds more than that of any conversation.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, unfinished = None, 0, None
        for batch in batches:
            for start in range(0, len(batch), 2000):
                table = pa.Table.from_batches([batch.slice(start, 2000)])
                table = table if held is None else pa.concat_tables([held, table])
                # The last conversation may go on in the next rows.
                conv = table.column("conv_id").to_pylist()
                if part and conv[0] != unfinished:
                    part = 0
                cut = len(conv)
                while cut and conv[cut - 1] == conv[-1]:
                    cut -= 1
                if cut:
                    yield assemble(table.slice(0, cut), part)
                    part = 0
                held = table.slice(cut)
                if held.nbytes > PART_BYTES:
                    yield assemble(held, part)
                    held, part, unfinished = None, part + 1, conv[-1]
        if held is not None and len(held):
            yield assemble(held, part)

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(rows, "conv_id long, part long, text string, loss_starts array<long>, "
                              "loss_ends array<long>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns ``(role, text)`` of a formatted conversation."""
    turns = [turn[2:].partition("|>\n") for turn in text.split(END)[:-1]]
    texts = unescape(pa.array([t[2] for t in turns], pa.string())).to_pylist()
    return [(unquote(t[0]), x) for t, x in zip(turns, texts, strict=True)]


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` over role, line feed, text
    and line feed of every turn; ``loss_chars`` and ``loss_sha256`` of the
    text under the mask, unescaped; ``formatted_chars``. A conversation of
    several parts is read part by part.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        finish = lambda: [at, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["part"] == 0:
                    if state:
                        done.append(finish())
                    at, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["text"]
                turns = read_turns(text)
                state[0] += len(turns)
                state[1].update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                spans = zip(row["loss_starts"], row["loss_ends"], strict=True)
                learned = "".join(unescape(pa.array([text[a:b] for a, b in spans], pa.string())).to_pylist())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield _rows(done, columns)
        if state:
            yield _rows([finish()], columns)

    return (chats.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))


def _rows(rows: list[list], columns: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    values = zip(*rows, strict=True) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], columns)
