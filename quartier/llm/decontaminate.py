"""Finding passages of benchmark items in documents, up to small edits.

The search follows the q-gram lemma. If a window of ``w`` characters of an
item occurs in a text with at most ``e`` edits, both share at least
``w + 1 - q * (e + 1)`` runs of ``q`` characters, and these lie on at most
``e + 1`` neighbouring diagonals (text position minus item position). So
shared runs are counted in bands of diagonals, which overlap so that every
such alignment lies wholly in one of them; where a band has too few, no match
is possible. What is left is confirmed by an alignment that only fills the
band.

Texts and items are compared in lower case and with every run of white space
as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.corpus import whole_text

GRAM = 10
WINDOW = 80
EDITS = 5
# Characters of benchmark items that are sent to the tasks at a time; a
# larger benchmark takes several passes over the documents.
BLOCK_CHARACTERS = 20_000_000
# Characters that an item counts besides its text, for its number and name.
ITEM_CHARACTERS = 100
# Characters of documents handled at a time; a longer text is handled on its own.
CHUNK_CHARACTERS = 1 << 20

# Each character of the basic plane in lower case, where that is one character.
_lower = np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20


def plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compared characters of several texts in one array.

    Returns the characters (a zero ends each text), the position of each in
    the joined texts, and where each text starts among them.
    """
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
    codes = np.where(codes < len(_lower), _lower[codes & 0xFFFF], codes)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes[space] = 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[:1] = True
    at = np.flatnonzero(keep)
    return codes[at], at, np.searchsorted(at, starts)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    n = max(0, len(codes) - GRAM + 1)
    total = np.zeros(n, np.uint64)
    wide = codes.astype(np.uint64)
    for j in range(GRAM if n else 0):
        total *= _FACTOR
        total += wide[j:j + n]
    return (total ^ (total >> np.uint64(29))) * _FACTOR


def edit_distances(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Per row the fewest edits that turn an item's window into some stretch of text.

    Each row of ``texts`` is the window's band: the window may start at any
    of its first ``texts.shape[1] - items.shape[1] + 1`` characters and
    drifts no further than that.
    """
    length = items.shape[1]
    width = texts.shape[1] - length + 1
    steps = np.arange(width)
    row = np.zeros((len(items), width), np.int64)
    for i in range(length):
        new = row + (texts[:, i:i + width] != items[:, i:i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1)


@dataclass
class Match:
    """A passage: item, its first compared character, the text's first and last, edits."""

    item: int
    item_start: int
    start: int
    end: int
    edits: int


class Index:
    """The character runs of one block of benchmark items."""

    def __init__(self, texts: list[str]):
        self.codes, _, self.starts = plain(texts)
        lengths = np.diff(self.starts) - 1
        # Short items are compared whole, with edits in proportion.
        self.window = np.minimum(lengths, WINDOW)
        self.edits = np.minimum(self.window * EDITS // WINDOW, np.maximum(0, (self.window + 1) // GRAM - 2))
        self.least = np.maximum(1, self.window + 1 - GRAM * (self.edits + 1))
        # Items without a run of GRAM characters are compared with whole texts.
        self.short: dict[bytes, list[int]] = {}
        for n in np.flatnonzero(lengths < GRAM + 2).tolist():
            if len(item := self._inner(self.codes, self.starts, n)) < GRAM:
                self.short.setdefault(item.tobytes(), []).append(n)
        self.short.pop(b"", None)
        # Fewest hits that a match with any of the other items has.
        self.fewest = int(self.least[lengths >= GRAM].min(initial=WINDOW))
        hashes = gram_hashes(self.codes)
        item = np.searchsorted(self.starts, np.arange(len(hashes)), "right") - 1
        inside = np.arange(len(hashes)) + GRAM < self.starts[item + 1]
        position = np.flatnonzero(inside)
        order = np.argsort(hashes[position], kind="stable")
        self.position, self.item = position[order], item[position[order]]
        self.hashes, self.first, self.copies = np.unique(hashes[self.position], return_index=True,
                                                         return_counts=True)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._slots(self.hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    @staticmethod
    def _inner(codes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        # The n-th text without a space at either end.
        text = codes[starts[n]:starts[n + 1] - 1]
        return text[int(text[:1].tolist() == [32]):len(text) - int(text[1:][-1:].tolist() == [32])]

    def search(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, list[Match]]]:
        """Matches per text of an array made by ``plain``, where there are any."""
        for text in np.flatnonzero(np.diff(starts) < GRAM + 3).tolist() if self.short else []:
            inner = self._inner(codes, starts, text)
            if len(inner) and (same := self.short.get(inner.tobytes())):
                yield text, [Match(n, 0, 0, len(inner), 0) for n in same]
        if not len(self.hashes):
            return
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.table[self._slots(hashes)])
        known = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[known] == hashes[at]
        at, known = at[same], known[same]
        # Texts in which enough hits lie close together for any item.
        k, span = self.fewest, WINDOW - GRAM + EDITS
        n = max(0, len(at) - k + 1)
        dense = at[:n][at[k - 1:] - at[:n] <= span]
        for text in np.unique(np.searchsorted(starts, dense, "right") - 1).tolist():
            a, b = np.searchsorted(at, starts[text:text + 2])
            copies = self.copies[known[a:b]]
            which = np.repeat(self.first[known[a:b]] - np.append(0, np.cumsum(copies)[:-1]), copies)
            which += np.arange(len(which))
            place = np.repeat(at[a:b], copies) - starts[text]
            found = self._matches(codes[starts[text]:starts[text + 1] - 1], place, self.item[which],
                                  self.position[which] - self.starts[self.item[which]])
            if found:
                yield text, found

    def _matches(self, text: np.ndarray, place: np.ndarray, item: np.ndarray,
                 position: np.ndarray) -> list[Match]:
        # Every hit counts in two bands, each twice as wide as the drift allowed.
        step = self.edits[item] + 1
        band = (place - position) // step
        item, position, step = (np.concatenate([x, x]) for x in (item, position, step))
        band = np.concatenate([band, band - 1])
        order = np.lexsort((position, band, item))
        item, position, band, step = item[order], position[order], band[order], step[order]
        ahead = np.arange(len(item)) + self.least[item] - 1
        inside = np.minimum(ahead, len(item) - 1)
        enough = ((ahead < len(item)) & (item[inside] == item) & (band[inside] == band)
                  & (position[inside] - position <= self.window[item] - GRAM))
        # The windows of an item that a band's hits allow, confirmed together.
        enough = np.flatnonzero(enough)
        cuts = np.flatnonzero((np.diff(item[enough]) != 0) | (np.diff(band[enough]) != 0)) + 1
        found: list[Match] = []
        for hits in np.split(enough, cuts) if len(enough) else []:
            n, diagonal = int(item[hits[0]]), int(band[hits[0]] * step[hits[0]])
            w, e = int(self.window[n]), int(self.edits[n])
            last = int(self.starts[n + 1] - self.starts[n]) - 1 - w
            allowed = np.zeros(last + 2, np.int64)
            np.add.at(allowed, np.clip(position[inside[hits]] + GRAM - w, 0, last), 1)
            np.add.at(allowed, np.clip(position[hits], 0, last) + 1, -1)
            starts = np.flatnonzero(np.cumsum(allowed[:-1]))
            edits = self._edits(text, n, starts, diagonal, w, 2 * (e + 1))
            near = np.flatnonzero(edits <= e)
            for run in np.split(near, np.flatnonzero(np.diff(starts[near]) > w) + 1) if len(near) else []:
                low, high = int(starts[run[0]]), int(starts[run[-1]])
                self._add(found, Match(n, low, max(low + diagonal, 0),
                                       min(high + diagonal + w + 2 * e, len(text)), int(edits[run].min())))
        return found

    def _edits(self, text: np.ndarray, n: int, starts: np.ndarray, diagonal: int, w: int,
               width: int) -> np.ndarray:
        # What lies outside the text matches nothing.
        items = self.codes[self.starts[n] + starts[:, None] + np.arange(w)]
        at = starts[:, None] + diagonal + np.arange(w + width - 1)
        inside = (at >= 0) & (at < len(text))
        return edit_distances(items, np.where(inside, text[np.clip(at, 0, len(text) - 1)], 0))

    @staticmethod
    def _add(found: list[Match], new: Match) -> None:
        # Windows of one passage follow each other; they are reported as one match.
        for m in found:
            if m.item == new.item and new.start <= m.end and m.start <= new.end:
                m.item_start = min(m.item_start, new.item_start)
                m.start, m.end = min(m.start, new.start), max(m.end, new.end)
                m.edits = min(m.edits, new.edits)
                return
        found.append(new)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item", pa.int64()), ("item_start", pa.int64()),
                     ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    A document matches an item when a window of ``WINDOW`` characters of the
    item (the whole item, if it is shorter) occurs in it with at most
    ``EDITS`` edits (fewer for short items, in proportion). Returns one row
    per passage found: ``doc_id``, ``item_id``, ``start`` and ``end`` (about
    where the passage lies in the text, in characters) and ``edits`` (the
    fewest in a window). Documents without a match have no row. Null texts
    are empty and match nothing. An item of fewer than ``GRAM`` characters is
    too common to look for inside texts: it matches a text that holds nothing
    else. A very long text is searched whole; repeated rows each give their own
    matches, and repeated items one match each. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    items = benchmark.select("item_id", whole_text().alias("text"))
    size = items.agg(F.sum(F.length("text") + ITEM_CHARACTERS)).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(part)],
            "item long, item_id " + items.schema["item_id"].dataType.simpleString())
        matches = (docs.mapInArrow(_searcher([r.text for r in part]),
                                   "doc_id long, item long, item_start long, start long, end long, edits long")
                   .join(F.broadcast(names), "item")
                   .select("doc_id", "item_id", "start", "end", "edits"))
        found = matches if found is None else found.union(matches)
    return found


def _searcher(items: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(items)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            first, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= CHUNK_CHARACTERS or i + 1 == len(texts):
                    yield _found(index, ids[first:i + 1], texts[first:i + 1])
                    first, size = i + 1, 0
    return rows


def _found(index: Index, ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    codes, at, starts = plain(texts)
    out = []
    for text, matches in index.search(codes, starts):
        first = at[starts[text]]
        place = lambda k: int(at[min(starts[text] + k, len(at) - 1)] - first)
        out += [{"doc_id": ids[text], "item": m.item, "item_start": m.item_start, "start": place(m.start),
                 "end": min(place(m.end), len(texts[text])), "edits": m.edits} for m in matches]
    return pa.RecordBatch.from_pylist(out, _SCHEMA)
