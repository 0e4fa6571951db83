"""Token ids of documents in seekable, compressed binary files.

A file holds one independent Zstandard frame per document (its ids as
little-endian unsigned 32-bit integers), then a frame with the documents'
ids (little-endian signed 64-bit), then a seek table: a skippable frame that
lists every frame's compressed size, size and checksum, in the seekable
variant of the Zstandard format. A reader fetches the end of a file and then
only the frames of the documents it wants.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quartier.llm.corpus import run_dir, stored, whole_text
from quartier.llm.files import locate, new_file
from quartier.llm.hashing import text_chunks

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Stands for a null document id in a file.
NO_ID = -(1 << 63)

# Stems whose ids a worker remembers within a task, and those it keeps beyond.
CACHED_STEMS = 600_000
KEPT_STEMS = 100_000
# Bytes of text encoded at a time; a longer text is encoded on its own.
CHUNK_BYTES = 4 << 20
# Stands between words that are encoded in one call.
_MARK = "|"
# Words that differ from their stem in case or in a stop at the end alone.
_INFLECTED = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+[.,]?$"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    # Runs between spaces and line feeds, and the position of each text's first one.
    inside = (data != 0x20) & (data != 0x0A)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after)
    places = np.append(0, np.cumsum(ends + 1 - starts)).astype(np.int64)
    return (pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[inside])),
            np.searchsorted(starts, offsets))


class Encoder:
    """Encodes whole texts with a tokenizer file, as little-endian 32-bit ids.

    For a tokenizer that drops white space, each word's ids do not depend on
    its neighbours; then the distinct words of many texts are encoded once and
    the texts are put together from their ids, column by column. If it also
    ignores case and sets punctuation apart, ``The`` and ``the.`` are made from
    the ids of ``the``. Any other tokenizer gets the texts as they are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = [self._ids(w) for w in ("ab", "cd", "ef.", _MARK)]
        self.by_word = self._ids(f" ab  cd\nef. {_MARK} ") == b"".join(parts) and len(parts[-1]) == 4
        self.mark = int.from_bytes(parts[-1][:4], "little")
        stops = [self._ids(c) for c in ".,"]
        self.by_stem = self.by_word and all(len(i) == 4 for i in stops) and all(
            self._ids(f"Ab{c} \u00c9t\u00e9{c}") == self._ids("ab") + i + self._ids("\u00e9t\u00e9") + i
            for c, i in zip(".,", stops, strict=True))
        self.stops = np.frombuffer(b"".join(stops), "<u4")[:2]
        # A stem's place, and there its first id and their number in one long array.
        self.known: dict[str, int] = {}
        self.flat, self.first, self.size = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def trim(self) -> None:
        """Keep only the stems met first, which are mostly common ones, and their ids."""
        self.known = dict(islice(self.known.items(), KEPT_STEMS))
        n = len(self.known)
        self.flat = self.flat[:int(self.size[:n].sum())].copy()
        self.first, self.size = self.first[:n].copy(), self.size[:n].copy()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, stems: list[str]) -> None:
        plain = [s for s in stems if _MARK not in s]
        flat, sizes = [], []
        for start in range(0, len(plain), 2000):
            joined = f" {_MARK} ".join(plain[start:start + 2000])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            sizes.append(np.diff(ends, prepend=-1) - 1)
            flat.append(ids[ids != self.mark])
        for stem in stems:
            if _MARK in stem:
                plain.append(stem)
                flat.append(np.frombuffer(self._ids(stem), "<u4"))
                sizes.append(np.array([len(flat[-1])]))
        self.known.update(zip(plain, range(len(self.known), len(self.known) + len(plain)), strict=True))
        new = np.concatenate(sizes)
        self.first = np.append(self.first, len(self.flat) + np.cumsum(new) - new)
        self.size, self.flat = np.append(self.size, new), np.concatenate([self.flat, *flat])

    def _stems(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        # Each word's stem, and which stop follows it (-1: none).
        stop = np.full(len(words), -1)
        if not self.by_stem:
            return words, stop
        inflected = pc.match_substring_regex(words, _INFLECTED)
        for k, c in enumerate(".,"):
            stop[pc.and_(inflected, pc.ends_with(words, c)).to_numpy(zero_copy_only=False)] = k
        return pc.if_else(inflected, pc.utf8_lower(pc.utf8_rtrim(words, ".,")), words), stop

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text."""
        if not self.by_word:
            yield from (self._ids(t) for t in texts.to_pylist())
            return
        for _, data, offsets in text_chunks(texts, CHUNK_BYTES):
            words, first = _words(data, offsets)
            words = words.dictionary_encode()
            place = words.indices.to_numpy()
            stems, stop = self._stems(words.dictionary)
            stems = stems.dictionary_encode()
            names = stems.dictionary.to_pylist()
            if len(self.known) > CACHED_STEMS:
                self.trim()
            if new := [s for s in names if s not in self.known]:
                self._learn(new)
            stem = np.array([self.known[s] for s in names], np.int64)[stems.indices.to_numpy()]
            # The ids of every distinct word, then of all words in their order.
            sizes = self.size[stem] + (stop >= 0)
            ends = np.cumsum(sizes)
            table = np.zeros(sizes.sum(), "<u4")
            table[_ranges(ends - sizes, self.size[stem])] = self.flat[_ranges(self.first[stem], self.size[stem])]
            table[ends[stop >= 0] - 1] = self.stops[stop[stop >= 0]]
            ids = table[_ranges((ends - sizes)[place], sizes[place])].tobytes()
            cuts = 4 * np.append(0, np.cumsum(sizes[place]))[first]
            yield from (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    # A worker process keeps its encoder, with common stems, between tasks.
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class FileWriter:
    """Writes frames to a stream and, on ``close``, the ids frame and the seek table."""

    def __init__(self, out, level: int = 3):
        self.out, self.entries, self.ids = out, [], []
        self.packer = zstandard.ZstdCompressor(level=level)

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        self._frame(np.array(self.ids, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        number = len(self.entries).to_bytes(4, "little")
        self.out.write(SKIPPABLE.to_bytes(4, "little") + (len(table) + 9).to_bytes(4, "little")
                       + table + number + bytes([WITH_CHECKSUMS]) + SEEKABLE.to_bytes(4, "little"))


class FileReader:
    """Reads single documents of one file; checks every frame it reads."""

    def __init__(self, path: str):
        system, name = locate(path)
        self.file = system.open_input_file(name)
        self.unpacker = zstandard.ZstdDecompressor()
        size = self.file.size()
        footer = self.file.read_at(9, size - 9)
        if int.from_bytes(footer[5:], "little") != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        n = int.from_bytes(footer[:4], "little")
        self.entries = np.frombuffer(self.file.read_at(12 * n, size - 9 - 12 * n), ENTRY)
        self.starts = np.append(0, np.cumsum(self.entries["packed"], dtype=np.int64))
        self.ids = np.frombuffer(self.frame(n - 1), "<i8")

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self.entries[i].tolist()
        data = self.unpacker.decompress(self.file.read_at(packed, int(self.starts[i])), size or 1)
        if len(data) != size or _checksum(data) != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        for i, doc_id in enumerate(self.ids.tolist()):
            yield None if doc_id == NO_ID else doc_id, self.frame(i)

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of the documents with this id, reading no other frame."""
        return [self.frame(i) for i in np.flatnonzero(self.ids == doc_id).tolist()]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. A
    null text is empty and gets only ``end_id``, which closes every
    document. Rows without ``doc_id`` come first; rows that repeat one are
    all written. ``tokenizer`` is a ``tokenizers`` file that every machine
    can read. Returns one row per file: ``path``, ``shard`` (its place in
    the order), ``n_documents``, ``n_tokens`` and ``start``, the number of
    ids in the files before it. An empty table writes no file.
    """
    folder = folder or run_dir(docs.sparkSession, "token-files")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        encoder, tokens = _encoder(tokenizer), 0
        path = f"{folder}/tokens-{shard:06d}.zst"
        with new_file(path) as out:
            writer = FileWriter(out)
            while batch is not None:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                    tokens += len(ids) // 4 + 1
                    writer.add(doc_id, ids + end)
                batch = next(batches, None)
            writer.close()
        # Idle workers hold little memory that other work on the machine needs.
        encoder.trim()
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist([{"path": path, "shard": shard, "n_documents": len(writer.ids),
                                           "n_tokens": tokens}])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    files = stored(texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
        write, "path string, shard long, n_documents long, n_tokens long"), "token-file-list")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of token files, one row each: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` is binary,
    little-endian unsigned 32-bit.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, out, size = row["start"], [], 0
                for doc_id, ids in FileReader(row["path"]).documents():
                    out.append({"doc_id": doc_id, "start": at, "ids": ids})
                    at, size = at + len(ids) // 4, size + len(ids)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, size = [], 0
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def default_tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
