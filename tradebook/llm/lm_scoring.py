"""Score texts with a language model trained on a corpus.

The probability of a word is that of its unit after the words before it, times
its share of that unit's tokens. Frequent words are units of their own; the
others share one with words that start alike. A log-bilinear network predicts
units, normalised over all of them. Word counts cover every document and stay
in Spark: tasks hold only words that make up more than a fixed share of the
tokens, and the others are joined to their counts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from tradebook.llm.log_bilinear import LogBilinear
from tradebook.llm.shared_storage import stored
from tradebook.llm.texts import map_texts, slices

# Units of single words, and units shared by the words with equal first bytes.
OWN_UNITS, SHARED_UNITS, START_BYTES = 96, 160, 2
# Words with at least one in so many tokens are sent to every task, so there are never more words than this.
SENT_WORDS = 1_000_000
SENT_WORD_BYTES = 64
# Distinct words a task counts before it hands them on.
COUNTED_WORDS = 300_000
SMOOTHING = 0.1
# Follows the last word of each text; no word is empty.
END = b""
# Network parameters are averaged in whole numbers of this size, whatever the order of the sum.
GRAIN = 1e-6


def words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, with A-Z in lower case, and an end."""
    return [*(text or "").encode().lower().split(), END]


def shared_unit(word: bytes) -> int:
    return OWN_UNITS + zlib.crc32(word[:START_BYTES]) % SHARED_UNITS


@dataclass
class Vocabulary:
    """The words that every task knows, with the unit and the count of each, and the totals of all units."""

    places: dict[bytes, int]
    units: np.ndarray
    counts: np.ndarray
    unit_tokens: np.ndarray
    unit_words: np.ndarray

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """All words in one run: where each text ends, each word's place (-1: unknown here) and unit, and the words."""
        split = [words(t) for t in texts]
        run = list(chain.from_iterable(split))
        places = np.fromiter(map(self.places.get, run, repeat(-1)), np.int32, len(run))
        units = self.units[places]
        others = np.flatnonzero(places < 0)
        units[others] = [shared_unit(run[i]) for i in others.tolist()]
        return np.cumsum([len(s) for s in split]), places, units, run


@dataclass
class LanguageModel:
    """Word counts of a corpus (``word, count``), their totals, and a network that predicts units."""

    word_counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: Vocabulary
    network: LogBilinear


def count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` over all rows of ``texts``. Words are added up in each task before they are sent on."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def table(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                          schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                found.update(chain.from_iterable(map(words, part.column("text").to_pylist())))
                if len(found) > COUNTED_WORDS:
                    yield table(found)
                    found = Counter()
        yield table(found)

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def vocabulary(word_counts: DataFrame, tokens: int) -> Vocabulary:
    """The words sent to every task, and the tokens and distinct words of each unit over the whole corpus."""
    sent = word_counts.where((F.col("count") * SENT_WORDS >= tokens) & (F.length("word") <= SENT_WORD_BYTES)).collect()
    sent = sorted(((bytes(r["word"]), r["count"]) for r in sent), key=lambda r: (-r[1], r[0]))
    units = np.array([i if i < OWN_UNITS else shared_unit(w) for i, (w, _) in enumerate(sent)] + [0], np.int32)
    start = F.expr(f"substring(word, 1, {START_BYTES})")
    totals = np.zeros((2, OWN_UNITS + SHARED_UNITS))
    for unit, count, distinct in word_counts.groupBy(F.crc32(start) % SHARED_UNITS).agg(
            F.sum("count"), F.count(F.lit(1))).collect():
        totals[:, OWN_UNITS + unit] = count, distinct
    for i, (word, count) in enumerate(sent[:OWN_UNITS]):
        totals[:, shared_unit(word)] -= count, 1
        totals[:, i] = count, 1
    return Vocabulary({w: i for i, (w, _) in enumerate(sent)}, units, np.array([c for _, c in sent] + [0]), *totals)


def train(texts: DataFrame, vocabulary: Vocabulary, rate: float = 0.05, seed: int = 7) -> LogBilinear:
    """A network trained on every row of ``texts``: each task learns from its own rows, and the results are averaged."""
    start = LogBilinear(vocabulary.unit_tokens + SMOOTHING, seed=seed)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, start))
    schema = pa.schema([("place", pa.int32()), ("value", pa.int64()), ("tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = shared.value
        network = first.copy()
        rng, squares, tokens = np.random.default_rng(seed), network.fresh_squares(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ends, _, units, _ = known.read(part.column("text").to_pylist())
                network.learn(np.split(units, ends[:-1]), rng, squares, rate)
                tokens += len(units)
        if tokens:
            values = np.rint(network.values() / GRAIN).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values),
                                              pa.array(np.full(len(values), tokens))], schema=schema)

    learnt = texts.select("text").mapInArrow(run, "place int, value long, tokens long")
    weight = F.col("tokens").cast("decimal(20,0)")
    averages = learnt.groupBy("place").agg((F.sum(F.col("value") * weight) / F.sum(weight)).cast("double")).collect()
    return start.with_values(np.array([value for _, value in sorted(averages)]) * GRAIN) if averages else start


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Count the words of every row of ``texts`` (``text``) and train the network on all of them.

    A null text counts as an empty one, which holds an end. The network depends a
    little on how the rows are divided among tasks. Without rows every word is unknown.
    """
    word_counts = stored(count_words(texts), "word-counts")
    tokens, distinct = word_counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    known = vocabulary(word_counts, tokens)
    return LanguageModel(word_counts, tokens, distinct, known, train(texts, known))


def score_texts(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_tokens, n_known, base_score, score`` of every whole text.

    ``n_tokens`` counts words and the end, ``n_known`` those that the model's corpus
    has. ``score`` is the log10 probability of the text, ``base_score`` the one that
    smoothed word counts alone give it. Null and empty texts consist of an end.
    Repeated rows and null ids are each returned; an empty table gives an empty
    result. A kept column that has the name of a new one is replaced by it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network))
    new = ("n_tokens", "n_known", "base_score", "score")
    kept = tuple(c for c in keep if c not in new)
    rare = StructType([StructField("word", BinaryType()), StructField("n", LongType())])

    def make():
        known, network = shared.value
        log_counts = np.log10(known.counts + SMOOTHING)
        log_counts[-1] = 0.0  # the place of words that are looked up in Spark
        log_units = np.log10(known.unit_tokens + SMOOTHING * (known.unit_words + 1))

        def compute(texts: list[str]) -> tuple:
            ends, places, units, run = known.read(texts)
            starts = np.append(0, ends[:-1])
            predicted = network.log_probabilities(np.split(units, ends[:-1])) / math.log(10)
            others = np.flatnonzero(places < 0)
            bounds = np.searchsorted(others, np.append(0, ends)).tolist()
            others = others.tolist()
            found = [Counter([run[i] for i in others[a:b]]) for a, b in zip(bounds, bounds[1:], strict=False)]
            rare_words = pa.StructArray.from_arrays([pa.array(chain.from_iterable(found), pa.binary()), pa.array(
                chain.from_iterable(f.values() for f in found), pa.int64())], ["word", "n"])
            return (ends - starts, np.add.reduceat((places >= 0).astype(np.int64), starts),
                    np.add.reduceat(log_counts[places], starts), predicted - np.add.reduceat(log_units[units], starts),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32), rare_words))

        return compute

    fields = [StructField("__tokens", LongType()), StructField("__known", LongType()), StructField("__counts", DoubleType()),
              StructField("__units", DoubleType()), StructField("__rare", ArrayType(rare))]
    read = stored(map_texts(docs, make, fields, kept).withColumn("__row", F.monotonically_increasing_id()), "scored")
    looked_up = (read.select("__row", F.explode("__rare").alias("__found")).select("__row", "__found.*")
                 .join(model.word_counts, "word", "left").groupBy("__row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("__rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("__rare_counts")))
    counts = F.col("__counts") + F.coalesce("__rare_counts", F.lit(0.0))
    all_words = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return read.drop("__rare").join(looked_up, "__row", "left").select(
        *kept, F.col("__tokens").alias("n_tokens"),
        (F.col("__known") + F.coalesce("__rare_known", F.lit(0))).alias("n_known"),
        (counts - F.col("__tokens") * all_words).alias("base_score"), (counts + F.col("__units")).alias("score"))
