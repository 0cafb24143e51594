"""Remove strings that documents repeat byte for byte, with suffix arrays.

One suffix array of a large corpus fits no machine. So suffixes are first grouped
by anchors (see :mod:`tradebook.llm.repeated_windows`): equal windows always share
one. Text whose anchor occurs once needs no sorting, and equal stretches are
sorted once. For the others, each task builds suffix arrays of bounded runs of
groups and reads repeated windows off the common prefixes of neighbours. A group
too large for one suffix array is divided by the hashes of its whole windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradebook.llm import repeated_windows as repeats
from tradebook.llm.shared_storage import stored
from tradebook.llm.suffix_array import later_windows
from tradebook.llm.texts import slices

# Shorter strings recur by chance, and every text that shares one would have to be sorted.
ANCHOR_BYTES = 32
# Bytes sorted in one suffix array.
SORTED_BYTES = 1 << 20


# Anchor, document, digest of its text, place and bytes.
Stretch = tuple[int, int, int, int, bytes]
BYTE_HASHES = repeats.mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(repeats.BASE))


def byte_hashes(raw: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(raw, np.uint8)]


def text_hashes() -> Callable[[str], np.ndarray]:
    return lambda text: byte_hashes(text.encode())


def opened_stretches(opened: DataFrame, windows: repeats.Windows) -> DataFrame:
    """The bytes of every opened path, with its anchor."""
    length = windows.length
    at_once = repeats.PIECE // length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                doc, digest = part["doc"].to_numpy(), part["digest"].to_numpy()
                for row, (text, (starts, sizes)) in enumerate(
                        zip(part["text"].to_pylist(), repeats.stretches(part["opened"]), strict=True)):
                    raw = text.encode()
                    for first in range(0, len(starts), at_once):
                        start, size = starts[first:first + at_once], sizes[first:first + at_once]
                        cut = [raw[a:b] for a, b in zip(start.tolist(), (start + size + length - 1).tolist(), strict=True)]
                        # All windows of a path have the same anchor, so its first window tells it.
                        firsts = byte_hashes(b"".join([c[:length] for c in cut]))
                        anchors = windows.paths(firsts, np.repeat(np.arange(1, len(cut) + 1) * length, length))[2]
                        text_name = [np.full(len(cut), c[row]) for c in (doc, digest)]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, (anchors.view(np.int64), *text_name, repeats.placed(start, 0))),
                             pa.array(cut, pa.binary())], ["key", "doc", "digest", "place", "bytes"])

    return opened.select("doc", "digest", "text", "opened").mapInArrow(
        run, "key long, doc long, digest long, place long, bytes binary")


def sort_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """Windows of the stretches that also start earlier, found group by group of equal anchors.

    The windows of a group above SORTED_BYTES become paths of their own, so equal
    ones meet again wherever they stand, and no task holds the group.
    """
    def later(rows: list[Stretch]) -> pa.RecordBatch:
        docs, digests, places, sizes = ([np.zeros(0, np.int64)] for _ in range(4))
        for (_, doc, digest, place, _), starts in zip(rows, later_windows([r[-1] for r in rows], length), strict=True):
            if len(starts):
                opens = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
                docs.append(np.full(len(opens), doc))
                digests.append(np.full(len(opens), digest))
                places.append(place + (starts[opens] << repeats.COUNT_BITS))
                sizes.append(np.diff(np.append(opens, len(starts))))
        return repeats.settled(*(np.concatenate(c) for c in (docs, digests, places, sizes)))

    def single(rows: list[Stretch]) -> pa.RecordBatch:
        _, doc, digest, place, cut = zip(*rows, strict=True)
        sizes = np.array([len(c) for c in cut])
        counts = sizes - length + 1
        at = repeats.counted_up(counts)
        names = repeats.window_names(byte_hashes(b"".join(cut)), np.repeat(np.cumsum(sizes) - sizes, counts) + at, length)
        docs, digests, places = (np.repeat(np.array(c), counts) for c in (doc, digest, place))
        places += repeats.placed(at, 1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*names, docs, digests, places)], repeats.PATH_NAMES)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[Stretch], int, bool]]:
        """Rows with one anchor, their bytes, and whether they are only a part of the group."""
        rows, size, divided = [], 0, False
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and row[:-1] == rows[-1][:-1]:
                    continue  # from another row with the same id and text
                new = bool(rows) and row[0] != rows[-1][0]
                if new or size >= SORTED_BYTES:
                    divided |= not new
                    yield rows, size, divided
                    rows, size, divided = [], 0, divided and not new
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield rows, size, divided

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for rows, size, divided in groups(batches):
            if divided:
                yield single(rows)
                continue
            if waiting and held + size > SORTED_BYTES:
                yield later(waiting)
                waiting, held = [], 0
            waiting += rows
            held += size
        if waiting:
            yield later(waiting)

    ordered = stretches.repartition("key").sortWithinPartitions("key", "doc", "digest", "place")
    found = ordered.mapInArrow(run, repeats.PATHS)
    return repeats.settle(found).where("not opened")


def remove_repeats(docs: DataFrame, window_bytes: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row of ``docs(doc_id, text)``.

    A byte of the UTF-8 text goes if it lies in a string of ``window_bytes`` bytes
    that also starts earlier: in a document with a smaller id, or further up in
    the same one. Strings are judged on the input, and overlap. ``n_spans`` counts
    the stretches removed and ``kept`` holds the other bytes. A null text is empty.
    Rows without an id come first. Rows that share an id are ordered by a digest of
    their text; rows that share the text as well are one document and treated alike.
    """
    texts = repeats.named_texts(docs)
    windows = repeats.Windows(window_bytes, ANCHOR_BYTES)
    found = stored(repeats.settle(repeats.read_paths(texts, windows, text_hashes)), "repeated-bytes")
    opened = texts.join(repeats.by_document(found.where("opened"), "opened").hint("shuffle_hash"), ["doc", "digest"])
    later = found.where("not opened").union(sort_stretches(opened_stretches(opened, windows), window_bytes))
    marked = texts.join(repeats.by_document(later, "later").hint("shuffle_hash"), ["doc", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, removed, spans, kept = [], [], [], []
                for text, (start, size) in zip(part["text"].to_pylist(), repeats.stretches(part["later"]), strict=True):
                    raw = np.frombuffer(text.encode(), np.uint8)
                    gone = repeats.covered(len(raw), start, size, window_bytes)
                    sizes.append(len(raw))
                    removed.append(int(gone.sum()))
                    spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                    kept.append(raw[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "later").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
