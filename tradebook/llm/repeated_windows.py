"""Find windows of a fixed length that occur more than once in a corpus.

The windows of all documents are the edges of a De Bruijn graph. Neighbouring
windows that share an anchor, the smallest hash of a short string in them, form
a path, and equal text is always cut into the same paths. So the graph is
compacted while it is read: one row stands for a path, not for each window, and
the paths of a repeated passage are equal as a whole except at its ends. Only
paths that share their anchor with a different path are opened again.

A document is named by its id and a digest of its text. Rows that share an id
but not the text count as different documents; rows that share both count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.texts import slices

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Symbols handled at once; a longer document is read in pieces that overlap by a window.
PIECE = 1 << 20

# A path's place packs the start and the number of windows, so that it sorts by start.
COUNT_BITS = 8
PATHS = "key long, path long, doc long, digest long, place long"
PATH_NAMES = ["key", "path", "doc", "digest", "place"]
FOUND = "doc long, digest long, place long, size long, opened boolean"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]))


class Hasher:
    """Hashes of any stretch of a run of symbols."""

    up = powers(BASE, PIECE + (1 << 16))
    down = powers(BASE_INVERSE, PIECE + (1 << 16))

    def __init__(self, symbols: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * self.up[:len(symbols)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


@dataclass(frozen=True)
class Windows:
    """Length of the windows and of the anchors in them, a power of two, in symbols."""

    length: int
    anchor: int

    def paths(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of windows, anchor hash and path hash of every path. ``ends``: each symbol's text end."""
        places = len(symbols) - self.length + 1
        if places <= 0:
            return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        anchors, size, power = symbols, 1, BASE
        while size < self.anchor:
            anchors = anchors[:-size] * np.uint64(power) + anchors[size:]
            size, power = 2 * size, power * power % (1 << 64)
        # The leftmost of the smallest hashes wins: position breaks ties.
        ranked = mixed(anchors) & ~np.uint64(0xFFFFFF) | np.arange(len(anchors), dtype=np.uint64)
        least, size, reach = ranked, 1, self.length - self.anchor + 1
        while 2 * size <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < reach:
            least = np.minimum(least[:size - reach], least[reach - size:])
        chosen = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        whole = np.arange(places) + self.length <= ends[:places]
        new = whole & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | ~whole[:-1]])
        start = np.flatnonzero(new)
        stop = np.flatnonzero(whole & np.concatenate([new[1:] | ~whole[1:], [True]])) + 1
        return start, stop - start, anchors[chosen[start]], Hasher(symbols).of(start, stop + self.length - 1)


def named_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, with the document's name: ``doc`` and ``digest``.

    A null id comes before all others. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64(text).alias("digest"))


def placed(start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return start << COUNT_BITS | count


def settled(doc: np.ndarray, digest: np.ndarray, place: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Stretches known to start earlier too, as rows of PATHS: count 0, and the length in place of the path's hash."""
    spread = mixed((doc ^ digest).view(np.uint64) * np.uint64(BASE) + place.view(np.uint64))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (spread.view(np.int64), size, doc, digest, place)], PATH_NAMES)


def window_names(symbols: np.ndarray, start: np.ndarray, length: int) -> list[np.ndarray]:
    """Two hashes of the windows at ``start``, which name each as a path of its own: key and path."""
    return [Hasher(s).of(start, start + length).view(np.int64) for s in (symbols, mixed(symbols))]


def counted_up(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each of the counts, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def after_first(first: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Rows that stand elsewhere than the first row of their group. ``first`` marks where the groups begin."""
    origin = np.flatnonzero(first)[np.cumsum(first) - 1]
    return np.logical_or.reduce([c != c[origin] for c in columns])


def pieces(batch: pa.RecordBatch, symbols_of: Callable[[str], np.ndarray],
           overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to runs of about PIECE symbols: the symbols, and per text its row, offset and end in the run."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(batch["text"].to_pylist()):
        symbols = symbols_of(text or "")
        for offset in range(0, max(1, len(symbols) - overlap), PIECE):
            part = symbols[offset:offset + PIECE + overlap]
            if parts and size + len(part) > PIECE + overlap:
                yield np.concatenate(parts), np.array(rows), np.array(offsets), np.cumsum([len(p) for p in parts])
                rows, offsets, parts, size = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            parts.append(part)
            size += len(part)
    if parts:
        yield np.concatenate(parts), np.array(rows), np.array(offsets), np.cumsum([len(p) for p in parts])


def read_paths(docs: DataFrame, windows: Windows, make: Callable[[], Callable[[str], np.ndarray]]) -> DataFrame:
    """The paths of all texts of ``docs(doc, digest, text)``; ``make()`` gives a function from text to symbols.

    Copies within one run of texts are settled at once, so a passage that many
    documents share sends one row per run, however often it occurs. A settled
    stretch has count 0 and its length in place of the path's hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols_of = make()
        for batch in batches:
            for part in slices(batch, "text"):
                doc, digest = part["doc"].to_numpy(), part["digest"].to_numpy()
                for symbols, rows, offsets, stops in pieces(part, symbols_of, windows.length - 1):
                    lengths = np.diff(stops, prepend=0)
                    start, count, key, path = windows.paths(symbols, np.repeat(stops, lengths))
                    text = np.searchsorted(stops, start, "right")
                    own, at = rows[text], start - (stops - lengths)[text] + offsets[text]
                    columns = key.view(np.int64), path.view(np.int64), doc[own], digest[own], placed(at, count)
                    order = np.lexsort(columns[::-1])
                    ordered = [c[order] for c in columns]
                    later = np.zeros(len(order), bool)
                    later[order] = after_first(changes(*ordered[:2]), *ordered[2:])
                    yield pa.RecordBatch.from_arrays([pa.array(c[~later]) for c in columns], PATH_NAMES)
                    # Neighbouring settled paths of a text join to one stretch.
                    at, count, own, text = at[later], count[later], own[later], text[later]
                    if len(at):
                        opens = np.concatenate([[True], (text[1:] != text[:-1]) | (at[1:] != (at + count)[:-1])])
                        length = np.add.reduceat(count, np.flatnonzero(opens))
                        yield settled(doc[own[opens]], digest[own[opens]], placed(at[opens], 0), length)

    return docs.select("doc", "digest", "text").mapInArrow(run, PATHS)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the row before in any column; the first row does."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def settle(paths: DataFrame) -> DataFrame:
    """What equal paths tell: stretches that also start earlier, and paths to open as others share their anchor.

    Rows of a path follow each other in order of document and start, so the first
    one is the source of all others. Tasks keep one row in memory between batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None  # first row of the path that the last batch ended in, and whether it was opened
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            done = columns[-1] & (1 << COUNT_BITS) - 1 == 0
            if done.any():
                _, length, *where = (c[done] for c in columns)
                yield found(where, length, False)
            columns = [c[~done] for c in columns]
            if not len(columns[0]):
                continue
            told = False
            if carried is not None:
                columns, told = [np.append(c, rest) for c, rest in zip(carried[0], columns, strict=True)], carried[1]
            key, path, *where = columns
            count = where[-1] & (1 << COUNT_BITS) - 1
            first = changes(key, path)
            later = after_first(first, *where)
            yield found([c[later] for c in where], count[later], False)
            firsts = np.flatnonzero(first)
            shared = ~changes(key[firsts])
            opened = shared | np.append(shared[1:], False)
            opened[0] |= told
            carried = [c[firsts[-1]] for c in columns], bool(opened[-1])
            opened[0] &= not told
            chosen = firsts[opened]
            yield found([c[chosen] for c in where], count[chosen], True)

    def found(where: list[np.ndarray], size: np.ndarray, opened: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, where), pa.array(size), pa.array(np.full(len(size), opened))],
                                          ["doc", "digest", "place", "size", "opened"])

    return paths.repartition("key").sortWithinPartitions(*PATH_NAMES).mapInArrow(run, FOUND)


def by_document(found: DataFrame, name: str) -> DataFrame:
    """The stretches of each document as one array of start and number of windows."""
    start = F.shiftright("place", COUNT_BITS)
    return found.groupBy("doc", "digest").agg(F.collect_list(F.struct(start.alias("start"), "size")).alias(name))


def stretches(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts and sizes for each row of an array that :func:`by_document` made; none for a null."""
    values = column.values
    start, size = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    offsets = column.offsets.to_numpy()
    return [(start[a:b], size[a:b]) if ok else (start[:0], size[:0]) for a, b, ok in
            zip(offsets[:-1], offsets[1:], column.is_valid().to_numpy(zero_copy_only=False), strict=True)]


def covered(length: int, start: np.ndarray, size: np.ndarray, window: int) -> np.ndarray:
    """Which of ``length`` symbols lie in one of the stretches' windows."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
