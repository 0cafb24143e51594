"""Byte-pair encoding by speculation, and decoding.

Greedy longest matches propose the tokens of each new word. The proposal is the
true encoding exactly if no merge would join pieces across any boundary of two
neighbouring tokens, which is checked for all pairs of a batch at once. Only
words that fail are merged step by step. Workers remember the words they have
encoded.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField

from tradebook.llm.texts import map_texts
from tradebook.llm.tokenizer_file import ids_of, load_tokenizer, read_tokenizer

# Words a worker remembers before it starts its cache anew, and the longest of them in bytes: 40 MB at most. A word
# is remembered once it has been seen in a second batch, which one of so many marks shows, as most words never come back.
CACHED_WORDS = 200_000
CACHED_WORD_BYTES = 64
SEEN_MARKS = 1 << 21
NEVER = np.int64(1 << 40)
# Stands for the end of a word in the matched text; byte-level pieces never hold a line break.
WORD_END = "\n"


class PairCheck:
    """Which neighbouring tokens stay apart under the merge rules.

    Undoing the later of the two tokens' merges, step by step, visits every
    state in which their boundary pieces lie side by side. A merge of those two
    pieces that ranks before the merge that next consumes one of them would
    have crossed the boundary.
    """

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], size: int):
        left, right = np.array([[vocab[a], vocab[b]] for a, b in merges], np.int64).reshape(-1, 2).T
        merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.size = size
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.full(size, -1, np.int64)  # rank of the merge that makes a token; -1: a single character
        self.left, self.right = np.arange(size), np.arange(size)
        ranks = np.arange(len(merges), dtype=np.int64)
        self.made[merged], self.left[merged], self.right[merged] = ranks, left, right
        # A token can stand in an encoding if its own merges happen undisturbed.
        several = [t for t, n in Counter(merged.tolist()).items() if n > 1]
        sound = (self.made[left] < ranks) & (self.made[right] < ranks) & self.apart(left, right, ranks)
        self.usable = np.ones(size, bool)
        self.usable[several] = False
        for token, a, b, ok in zip(merged.tolist(), left.tolist(), right.tolist(), sound.tolist(), strict=True):
            self.usable[token] &= ok and self.usable[a] and self.usable[b]

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins ``a`` and ``b`` before rank ``limit``."""
        result = np.ones(len(a), bool)
        rows, a, b = np.arange(len(a)), a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if limit is None else limit.copy()
        while len(rows):
            crossed = self.rank(a, b) < limit
            result[rows[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            rows, a, b, made_a, made_b = rows[go], a[go], b[go], made_a[go], made_b[go]
            # Equal merges run from left to right, so the right one is undone first.
            undo_left = made_a > made_b
            limit = np.where(undo_left, made_a, made_b + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return result


class BpeCodec:
    """Encode and decode texts as the tokenizer does."""

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        described = json.loads(spec)
        self.specials = [t["content"] for t in described["added_tokens"]]
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        size = self.tokenizer.get_vocab_size()
        self.names = [self.tokenizer.id_to_token(i) for i in range(size)]
        suffix = described["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        merges = [(a, b) for a, b in merges]
        self.check = PairCheck(vocab, merges, size)
        self.widths = np.zeros(size, np.int64)
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            form = token.removesuffix(suffix) + WORD_END if token.endswith(suffix) else token
            self.matcher.add_word(form, i)
            self.widths[i] = len(form)
        self.matcher.make_automaton()
        self.known: dict[bytes, bytes] = {}
        self.seen = bytearray(SEEN_MARKS)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.encode().split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.seen = {}, bytearray(SEEN_MARKS)
        known, seen = self.known, self.seen
        missing = [w for w in set(chain.from_iterable(split)) if w not in known]
        known.update(zip(missing, self.encode_words([w.decode() for w in missing]), strict=True))
        result = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in missing:
            mark = hash(word) % SEEN_MARKS
            if not seen[mark] or len(word) > CACHED_WORD_BYTES:
                seen[mark] = 1
                del known[word]
        return result

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The tokens of each word. Words with a special token or unusual white space inside go to the library."""
        together = "".join(words)
        if together.split() == [together] and not any(s in " ".join(words) for s in self.specials):
            odd = set()
        else:
            odd = {i for i, w in enumerate(words) if len(w.split()) != 1 or any(s in w for s in self.specials)}
        plain = [w for i, w in enumerate(words) if i not in odd] if odd else words
        shown = self.tokenizer.normalizer.normalize_str(" ".join(plain))
        pieces, spans = zip(*self.tokenizer.pre_tokenizer.pre_tokenize_str(shown), strict=True) if shown else ((), ())
        distinct = list(set(pieces))
        ids = dict(zip(distinct, self.encode_pieces(distinct), strict=True))
        # Pieces come in text order, so each word owns those that start before its end.
        ends = np.cumsum([len(w) + 1 for w in shown.split(" ")])
        bounds = np.searchsorted([start for start, _ in spans], ends).tolist()
        found = [ids[p] for p in pieces]
        encoded = iter([found[a] if b == a + 1 else b"".join(found[a:b])
                        for a, b in zip([0, *bounds], bounds, strict=False)])
        return [np.array(ids_of(self.tokenizer, w), "<u4").tobytes() if i in odd else next(encoded)
                for i, w in enumerate(words)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The tokens of each piece: proposed, checked in pairs, and merged exactly where the check fails."""
        if not pieces:
            return []
        stops = np.cumsum([len(p) + 1 for p in pieces])
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(WORD_END.join(pieces) + WORD_END)), np.int64)
        ends, tokens = found.reshape(-1, 2).T
        ends = ends + 1
        starts = ends - self.widths[tokens]
        owner = np.searchsorted(stops, ends)
        # Sound pieces are covered without a gap by usable tokens that stay apart.
        covered = np.bincount(owner, self.widths[tokens], len(pieces)) == np.diff(stops, prepend=0)
        covered[owner[~self.check.usable[tokens]]] = False
        covered[owner[starts < np.append(0, stops)[owner]]] = False
        pairs = np.flatnonzero((owner[1:] == owner[:-1]) & covered[owner[1:]])
        covered[owner[pairs[~self.check.apart(tokens[pairs], tokens[pairs + 1])]]] = False
        raw = tokens.astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(owner, np.arange(len(pieces) + 1))).tolist()
        return [raw[bounds[i]:bounds[i + 1]] if sound
                else np.array([t.id for t in self.tokenizer.model.tokenize(pieces[i])], "<u4").tobytes()
                for i, sound in enumerate(covered.tolist())]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The text of each row of ids. Without a decoder of its own the tokenizer joins its tokens by spaces."""
        if self.tokenizer.decoder is None:
            return [" ".join(map(self.names.__getitem__, np.frombuffer(e, "<u4").tolist())) for e in encoded]
        return [self.tokenizer.decode(np.frombuffer(e, "<u4").tolist(), skip_special_tokens=False) for e in encoded]


@lru_cache(maxsize=1)
def worker_codec(spec: str) -> BpeCodec:
    """The codec of this worker process, which keeps its words from task to task."""
    return BpeCodec(spec)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``token_ids`` and the ``decoded`` text of every row.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the usual form of
    training files. Whole texts are encoded, without begin or end tokens; the
    strings of special tokens inside a text become those tokens. A null or empty
    text has no ids and decodes to ''. Repeated rows and null ids are each
    returned; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def make():
        codec = worker_codec(shared.value)

        def compute(texts: list[str]) -> tuple[pa.Array, pa.Array]:
            ids = codec.encode(texts)
            return pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.string())

        return compute

    return map_texts(docs, make, [StructField("token_ids", BinaryType()), StructField("decoded", StringType())], keep)
