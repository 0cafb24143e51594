"""Remove passages that documents repeat word for word.

The search follows :mod:`tradebook.llm.repeated_windows`: the corpus is a De
Bruijn graph of word windows, compacted to paths. Repeated paths are removed as a
whole at the coordinates of their later copies. Where paths branch, their single
windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tradebook.llm import repeated_windows as repeats
from tradebook.llm.shared_storage import stored
from tradebook.llm.texts import slices

CACHED_WORDS = 400_000
# Words in an anchor. Shorter ones are common by chance, longer ones cut the text into more paths.
ANCHOR_WORDS = 4


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value

    def of(self, text: str) -> np.ndarray:
        words = text.encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hashes() -> Callable[[str], np.ndarray]:
    return WordHashes().of


def single_windows(opened: DataFrame, window: int) -> DataFrame:
    """Each window of the opened paths as a path of its own, named by two hashes of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols_of = word_hashes()
        for batch in batches:
            for part in slices(batch, "text"):
                doc, digest = part["doc"].to_numpy(), part["digest"].to_numpy()
                for row, (text, (start, size)) in enumerate(
                        zip(part["text"].to_pylist(), repeats.stretches(part["opened"]), strict=True)):
                    symbols = symbols_of(text)
                    at = np.repeat(start, size) + repeats.counted_up(size)
                    for first in range(0, len(symbols), repeats.PIECE):
                        piece = symbols[first:first + repeats.PIECE + window]
                        own = at[(at >= first) & (at < first + repeats.PIECE)]
                        names = repeats.window_names(piece, own - first, window)
                        text_name = [np.full(len(own), c[row]) for c in (doc, digest)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c) for c in (*names, *text_name, repeats.placed(own, 1))], repeats.PATH_NAMES)

    return opened.select("doc", "digest", "text", "opened").mapInArrow(run, repeats.PATHS)


def remove_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs(doc_id, text)``.

    A word goes if it lies in ``window_words`` consecutive words that also start
    earlier: in a document with a smaller id, or further up in the same one.
    Windows are judged on the input, and overlap. ``kept`` joins the other words by
    one space. Words stand between ASCII white space. A null text has none. Rows
    without an id come first. Rows that share an id are ordered by a digest of
    their text; rows that share the text as well are one document and treated alike.
    """
    texts = repeats.named_texts(docs)
    windows = repeats.Windows(window_words, ANCHOR_WORDS)
    found = stored(repeats.settle(repeats.read_paths(texts, windows, word_hashes)), "repeated-words")
    opened = texts.join(repeats.by_document(found.where("opened"), "opened").hint("shuffle_hash"), ["doc", "digest"])
    later = found.where("not opened").union(repeats.settle(single_windows(opened, window_words)).where("not opened"))
    marked = texts.join(repeats.by_document(later, "later").hint("shuffle_hash"), ["doc", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, removed, kept = [], [], []
                for text, (start, size) in zip(part["text"].to_pylist(), repeats.stretches(part["later"]), strict=True):
                    words = text.encode().split()
                    gone = repeats.covered(len(words), start, size, window_words)
                    counts.append(len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "later").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_removed long, kept string")
