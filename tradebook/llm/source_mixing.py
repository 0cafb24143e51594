"""Mix documents so that the tokens of each domain match target weights.

A document may belong to several domains in part. A naive Bayes classifier,
fitted on labelled documents, predicts these memberships from hashed words.
Projected gradient steps then fit a nonnegative rate for every document, so
that the expected tokens of each domain meet its target. All work on rows is
done by Spark SQL expressions; only one sum per domain comes back per step.
"""

from __future__ import annotations

import json
import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.shared_storage import stored

# Hash buckets for words. The classifier's table has this many rows for each domain, whatever the corpus.
BUCKETS = 4096
# Longer texts count as this many words of evidence, so that memberships stay soft.
EVIDENCE_WORDS = 4.0


def _words(text: str | Column) -> Column:
    """Words between spaces; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), F.lit(" ")), lambda w: w != "")


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(F.lower(word)), F.lit(BUCKETS))


def _literal(values: list, kind: str) -> Column:
    """A constant array that is parsed once, not built from thousands of literals."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def fit_domains(labelled: DataFrame) -> tuple[list[str], list[float], list[list[float]]]:
    """Domains in order, their log shares, and the log probability of each word bucket in each.

    ``labelled`` holds ``text`` and ``domain``; rows without a domain are left out.
    """
    known = labelled.where("domain is not null")
    counts = (known.select("domain", F.explode(_words("text")).alias("word"))
              .groupBy("domain", _bucket(F.col("word")).alias("bucket")).count().collect())
    shares = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(shares)
    table = {d: [1.0] * BUCKETS for d in domains}
    for row in counts:
        table[row["domain"]][row["bucket"]] += row["count"]
    total = sum(shares.values())
    return (domains, [math.log(shares[d] / total) for d in domains],
            [[math.log(c / sum(table[d])) for c in table[d]] for d in domains])


def memberships(docs: DataFrame, model: tuple[list[str], list[float], list[list[float]]],
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, with ``tokens`` (words) and ``membership``, one share per domain."""
    domains, shares, tables = model
    # Differences to the first domain say all; one array lookup per word and further domain.
    buckets = docs.select(*keep, F.transform(_words("text"), lambda w: _bucket(w) + 1).alias("__buckets"))
    evidence = F.least(F.lit(1.0), F.lit(EVIDENCE_WORDS) / F.greatest(F.size("__buckets"), F.lit(1)))

    def gain(table: list[float]) -> Column:
        gains = _literal([round(a - b, 6) for a, b in zip(table, tables[0], strict=True)], "array<double>")
        return F.aggregate("__buckets", F.lit(0.0), lambda total, b: total + F.element_at(gains, b))

    scores = [F.lit(share - shares[0]) + evidence * gain(table)
              for share, table in zip(shares[1:], tables[1:], strict=True)]
    odds = F.transform(F.array(F.lit(0.0), *scores), lambda s: F.exp(F.least(s, F.lit(500.0))))
    return (buckets.select(*keep, F.size("__buckets").cast("long").alias("tokens"), odds.alias("__odds"))
            .withColumn("__sum", F.aggregate("__odds", F.lit(0.0), lambda a, b: a + b))
            .select(*keep, "tokens", F.transform("__odds", lambda o: o / F.col("__sum")).alias("membership")))


def even_weights(tokens: dict[str, float], power: float = 0.7) -> dict[str, float]:
    """Weights that lift small domains: each domain's tokens to ``power``, scaled to sum to 1."""
    raised = {d: t ** power for d, t in tokens.items() if t > 0}
    return {d: r / sum(raised.values()) for d, r in raised.items()}


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                   keep: tuple[str, ...] = ("doc_id",), tolerance: float = 1e-4, steps: int = 60,
                   growth: float = 3.0) -> DataFrame:
    """The columns ``keep`` of ``docs``, ``tokens``, ``membership`` and ``rate``.

    ``rate`` says how often a document should be read. Weighted by it, the
    expected tokens of each domain of ``labelled(text, domain)`` have the shares
    ``weights``, within ``tolerance``; a warning tells if ``steps`` steps don't come
    that near. Without ``weights``, small domains are lifted by :func:`even_weights`.
    Rates are scaled so that the smallest positive one is 1 and nothing is lost,
    unless the weights leave no place for it or the expected tokens would exceed
    ``growth`` times those of ``docs``: then they are scaled to that total, and some
    rates are below 1. Texts without words have the rate 1. Every row of
    ``docs`` is returned, repeated ones too. With fewer than two labelled domains
    all rates are 1. ``keep`` may not hold ``tokens``, ``membership`` or ``rate``.
    """
    model = fit_domains(labelled)
    domains = model[0]
    if len(domains) < 2:
        return docs.select(*keep, F.size(_words("text")).cast("long").alias("tokens"),
                           F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>").alias("membership"),
                           F.lit(1.0).alias("rate"))
    members = stored(memberships(docs, model, keep), "memberships")

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("tokens") * F.col("membership")[i]) for i in range(len(domains))]
        return [value or 0.0 for value in members.agg(*sums).first()]

    size = totals(F.lit(1.0))
    goal = weights or even_weights(dict(zip(domains, size, strict=True)))
    wanted = [goal.get(d, 0.0) / sum(goal.values()) * sum(size) for d in domains]
    # A gradient step moves every rate by its memberships times the domains' errors. The steps add up to one
    # price per domain, and the rates are projected to 0 and above from their sum.
    prices = [0.0] * len(domains)

    def rate() -> Column:
        change = sum((F.col("membership")[i] * F.lit(p) for i, p in enumerate(prices)), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.lit(1.0) - change)

    for step in range(steps + 1):
        now = totals(rate()) if step else size
        errors = [a - b for a, b in zip(now, wanted, strict=True)]
        if max(map(abs, errors)) <= tolerance * sum(size):
            break
        if step < steps:
            prices = [p + e / max(s, 1.0) for p, e, s in zip(prices, errors, size, strict=True)]
    else:
        missed = {d: round(n / max(sum(now), 1.0), 4) for d, n in zip(domains, now, strict=True)}
        warnings.warn(f"the target weights are out of reach; the domains have the shares {missed}", stacklevel=2)
    least = members.where("tokens > 0").agg(F.min(F.when(rate() > 0, rate()))).first()[0] or 1.0
    scale = min(1 / least, growth * sum(size) / sum(now)) if sum(now) else 1.0
    return members.withColumn("rate", F.when(F.col("tokens") > 0, rate() * F.lit(scale)).otherwise(1.0))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, growth: float = 3.0) -> DataFrame:
    """``docs`` with each row repeated as its rate says, in the same columns, whatever their names.

    The whole part of a rate is a number of copies; the rest is the chance of one
    more, decided by a hash of the row's text and id. See :func:`document_rates` for ``growth``.
    """
    rows = docs.select("text", F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("hash"))
    rated = document_rates(rows, labelled, weights, keep=("row", "hash"), growth=growth)
    chance = F.pmod("hash", F.lit(1_000_003)) / F.lit(1_000_003)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    return rated.select("row", F.explode(F.array_repeat(F.lit(True), copies)).alias("copy")).select("row.*")
