"""Score texts for toxicity with a convolutional classifier trained on labelled documents.

Every text is scored once. Its score is stored beside it, and only ids, languages
and scores are joined to the labels to set the thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from tradebook.llm.shared_storage import stored
from tradebook.llm.text_cnn import TextCnn, WordSlots
from tradebook.llm.texts import map_texts

# The classifier learns from at most so many labelled documents of each class, drawn by a hash of their ids.
ROWS_PER_CLASS = 6000
# With fewer documents of a class to learn from, they help to set the thresholds too, by cross-validation.
FEW, FOLDS = 100, 4
# A language's own threshold counts as much as the common one once it has so many toxic documents.
COMMON_WEIGHT = 20
# Thresholds are set from counts of logits: so many bins for each unit, up to this distance from 0.
BINS, FARTHEST = 64, 64


def best_cut(values: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The value that separates toxic from clean texts with the best F1, halfway between two neighbouring values.

    ``values`` are numbers of bins, and ``toxic`` and ``clean`` the weights of the texts in them.
    """
    order = np.argsort(-values)
    values, hits, alarms = values[order], np.cumsum(toxic[order]), np.cumsum(clean[order])
    best = int((2 * hits / (hits + alarms + toxic.sum())).argmax())
    return float(values[best] + np.append(values, values[-1] - 1)[best + 1] + 1) / 2


def binned(logits: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(logits.astype(np.float64) * BINS), -BINS * FARTHEST, BINS * FARTHEST)


@dataclass
class Lesson:
    """A classifier, the ids and labels it learnt from, and ``(lang, bin, toxic, clean)`` of those scored by folds."""

    network: TextCnn
    ids: list
    toxic: np.ndarray
    tried: list[tuple[str, float, int, int]]


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, __toxic`` of every labelled id. An id with both labels is toxic."""
    return labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("__toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS, seed: int = 7) -> Lesson | None:
    """A classifier trained on at most ``rows_per_class`` whole documents of each class, or None without both classes.

    A fifth of the labelled documents is kept from training. Rows without an id, label or text are left out.
    """
    to_learn = known_labels(labels).where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) != 0)
    drawn = [to_learn.where(F.col("__toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
             for c in (0, 1)]
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", "text", "lang")

    def make():
        slots = WordSlots()
        return lambda texts: [pa.array([slots.of(t).tobytes() for t in texts], pa.binary())]

    # Two bounded classes: small enough to send to every machine.
    rows = map_texts(texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"), make,
                     [StructField("slots", BinaryType())], ["doc_id", "lang", "__toxic"]).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["slots"]))
    toxic = np.array([r["__toxic"] for r in rows], np.float32)
    if len(set(toxic.tolist())) < 2:
        return None
    slots = [np.frombuffer(r["slots"], np.int32) for r in rows]
    tried = []
    if min(toxic.sum(), len(toxic) - toxic.sum()) < FEW:
        # Folds take every class in turn, so that each holds its share of the rarer one.
        fold = np.empty(len(rows), int)
        fold[np.argsort(toxic, kind="stable")] = np.arange(len(rows)) % FOLDS
        for k in range(FOLDS):
            learnt, left = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            network = TextCnn(seed=seed).fit([slots[i] for i in learnt], toxic[learnt], seed=seed)
            bins = binned(network.logits([slots[i] for i in left]))
            tried += [(rows[i]["lang"] or "", b, int(toxic[i]), int(1 - toxic[i])) for i, b in zip(left, bins, strict=True)]
    return Lesson(TextCnn(seed=seed).fit(slots, toxic, seed=seed), sorted({r["doc_id"] for r in rows}), toxic, tried)


def thresholds(logits: DataFrame, labels: DataFrame, lesson: Lesson) -> tuple[float, dict[str, float]]:
    """The logit that best separates the labelled documents, and one for each language, drawn towards the common one.

    ``logits`` holds ``doc_id, lang, __logit``. Labelled documents that the classifier learnt from are left out.
    """
    learnt = logits.sparkSession.createDataFrame([(i,) for i in lesson.ids], labels.select("doc_id").schema)
    left = known_labels(labels).join(F.broadcast(learnt), "doc_id", "left_anti")
    edge = F.lit(float(BINS * FARTHEST))
    place = F.greatest(-edge, F.least(edge, F.floor(F.col("__logit") * BINS).cast("double")))
    counts = logits.join(left, "doc_id").groupBy(F.coalesce("lang", F.lit("")), place).agg(
        F.sum("__toxic"), F.sum(1 - F.col("__toxic"))).collect()
    counts = [tuple(r) for r in counts]
    found = counts + lesson.tried
    if not found:
        return 0.0, {}
    languages = np.array([r[0] for r in found], object)
    bins, toxic, clean = np.array([r[1:] for r in found], np.float64).T
    if not lesson.tried:
        # Training takes a larger share of the rarer class, so what is left is weighed up to all labels.
        toxic = toxic * (1 + lesson.toxic.sum() / max(1, toxic.sum()))
        clean = clean * (1 + (1 - lesson.toxic).sum() / max(1, clean.sum()))
    if not (toxic.sum() and clean.sum()):
        return 0.0, {}

    values, rows = np.unique(bins, return_inverse=True)
    common = [np.bincount(rows, part) for part in (toxic, clean)]

    def cut(own: np.ndarray) -> float:
        share = COMMON_WEIGHT / common[0].sum()
        parts = [np.bincount(rows, part * own) + share * whole for part, whole in zip((toxic, clean), common, strict=True)]
        return best_cut(values, *parts) / BINS

    return cut(np.ones(len(bins))), {language: cut(languages == language) for language in sorted(set(languages))}


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), name: str = "score",
                   limit: str = "limit", rows_per_class: int = ROWS_PER_CLASS, seed: int = 7) -> DataFrame:
    """The columns ``keep`` of ``docs`` and, as ``name``, the toxicity of every whole text from 0 to 1.

    The classifier learns from the documents that ``labels(doc_id, toxic)`` marks
    0 or 1; see :func:`fit_toxicity`. Only the text enters the score, which is 0.5 at the threshold that
    separates all labelled documents best. ``limit`` is the score from which a text of
    its language counts as toxic. Null and empty texts are scored as texts without words. Repeated rows and null
    ids are each returned. Without documents of both classes to learn from, every text scores 0.
    """
    lesson = fit_toxicity(docs, labels, rows_per_class, seed)
    if lesson is None:
        return docs.select(*keep, F.lit(0.0).alias(name), F.lit(0.5).alias(limit))
    shared = docs.sparkSession.sparkContext.broadcast(lesson.network)

    def make():
        slots = WordSlots()
        return lambda texts: [shared.value.logits([slots.of(t) for t in texts])]

    columns = tuple(dict.fromkeys([*keep, "doc_id", "lang"]))
    scored = stored(map_texts(docs, make, [StructField("__logit", DoubleType())], columns), "toxicity")
    common, by_language = thresholds(scored.select("doc_id", "lang", "__logit"), labels, lesson)

    def score(logit: Column) -> Column:
        return 1 / (1 + F.exp(F.lit(common) - logit))

    own = F.lit(0.5)
    for language, threshold in by_language.items():
        own = F.when(F.coalesce("lang", F.lit("")) == language, score(F.lit(threshold))).otherwise(own)
    return scored.select(*keep, score(F.col("__logit")).alias(name), own.alias(limit))


def reject_toxic(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """The rows of ``docs`` whose score stays below the threshold of their language, in the same columns."""
    scored = score_toxicity(docs, labels, tuple(docs.columns), "__toxicity", "__limit", rows_per_class)
    return scored.where(F.col("__toxicity") < F.col("__limit")).select(*docs.columns)
