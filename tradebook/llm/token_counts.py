"""Count the tokens of every document with a map-side lookup in two tiers.

The first tier is a broadcast table with the token counts of frequent words:
the whole-word entries of the vocabulary, which the tokenizer's own training
picked for their frequency. Its size is bounded by the vocabulary. Other words
are encoded once and remembered in a cache of each worker. No word is shuffled,
and the corpus is read once.
"""

from __future__ import annotations

import os
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from tradebook.llm.texts import map_texts
from tradebook.llm.tokenizer_file import load_tokenizer, read_tokenizer

# Words a worker remembers before it starts its cache anew, and the longest of them in bytes.
CACHED_WORDS = 400_000
CACHED_WORD_BYTES = 64


def frequent_word_lengths(spec: str) -> dict[bytes, int]:
    """Token counts of the vocabulary's whole-word entries, as written in lower case and with a capital."""
    tokenizer = load_tokenizer(spec)
    suffix = tokenizer.model.end_of_word_suffix or ""
    entries = [t.removesuffix(suffix) for t in tokenizer.get_vocab() if t.endswith(suffix)]
    words = list(dict.fromkeys(form for w in entries if w.isascii() and w.isalpha() for form in (w, w.capitalize())))
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return {w.encode(): len(e.ids) for w, e in zip(words, encoded, strict=True)}


class WordLengths:
    """Token counts of words: the shared frequent table first, then this worker's cache."""

    def __init__(self, spec: str, frequent: dict[bytes, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self.tokenizer = load_tokenizer(spec)
        self.frequent = frequent
        self.known = dict(frequent)

    def counts(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """UTF-8 bytes and tokens of each text."""
        raw = [t.encode() for t in texts]
        split = [r.split() for r in raw]
        if len(self.known) > len(self.frequent) + CACHED_WORDS:
            self.known = dict(self.frequent)
        known = self.known
        missing = [w for w in set(chain.from_iterable(split)) if w not in known]
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in missing], add_special_tokens=False)
        known.update(zip(missing, map(len, encoded), strict=True))
        totals = [sum(map(known.__getitem__, words)) for words in split]
        for word in missing:
            if len(word) > CACHED_WORD_BYTES:
                del known[word]
        return [len(r) for r in raw], totals


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``, as the tokenizer's library counts them.

    Whole texts are counted, without begin or end tokens; the strings of special
    tokens inside a text count as those tokens. A null or empty text has 0 bytes
    and 0 tokens. Repeated rows and null ids are each returned; an empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    spec = read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast((spec, frequent_word_lengths(spec)))
    return map_texts(docs, lambda: WordLengths(*shared.value).counts,
                     [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
