"""Group near-duplicate texts by their SimHash fingerprints.

Candidates come from covering locality-sensitive hashing: structured bit masks
of which at least one hides all differing bits of any pair within the radius,
so no such pair is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tradebook.llm.components import components
from tradebook.llm.shared_storage import stored
from tradebook.llm.texts import map_texts

BITS = 64
# Shingles whose bits are counted at once, which bounds the memory that a long text takes.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int, seed: int) -> int:
    """Majority vote of the shingle hashes' bits, as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for start in range(0, last, COUNTED_AT_ONCE):
        shingles = [b" ".join(words[i:i + shingle_words]) for i in range(start, min(last, start + COUNTED_AT_ONCE))]
        hashes = np.array([digest(s, seed) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the ``fingerprint`` of every row: A-Z in lower case, words between ASCII white space, repeats counted.

    A text with fewer words than a shingle is one shingle. A text without words,
    or a null one, has fingerprint 0.
    """
    def make():
        return lambda texts: [pa.array([fingerprint(t, shingle_words, seed) for t in texts], pa.int64())]

    return map_texts(docs, make, [StructField("fingerprint", LongType())], keep)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks; for any ``radius`` bits one of them leaves out all of these bits.

    Bit i gets a nonzero vector over GF(2) of radius + 1 entries. Mask v keeps the
    bits whose vector has an odd product with v. ``radius`` vectors never span
    the space, so some v is orthogonal to all of them.
    """
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def close_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` differing bits.

    Every such pair shares the bucket of a mask that hides its differing bits, and
    links are looked for in buckets alone. Two fingerprints that have a bucket to
    themselves are compared. In a fuller one, each lists the values within half the
    radius of it over the hidden bits: two fingerprints within an even radius
    share such a midpoint, and whatever shares one is within the radius. Each is
    linked to the least of a midpoint, so a bucket of any size gives rows in
    proportion to its members, never its pairs.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = covering_masks(radius)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"))
    buckets = stored(keyed.groupBy("mask", "key").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"), F.count("*").alias("members"))
        .where("low < high"), "buckets")
    pairs = buckets.where("members = 2").where(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= radius).select(
        F.col("high").alias("a"), F.col("low").alias("b"))

    # A bit that several masks hide from a fingerprint is turned over once.
    hidden = F.element_at(F.array(*[F.lit(signed(~m % (1 << BITS))) for m in masks]), F.col("mask") + 1)
    crowded = keyed.join(buckets.where("members > 2").select("mask", "key"), ["mask", "key"]).groupBy("fingerprint").agg(
        F.bit_or(hidden).alias("hidden"))
    flips = F.array(*[F.lit(signed(sum(1 << i for i in chosen)))
                      for n in range(radius // 2 + 1) for chosen in combinations(range(BITS), n)])
    midpoints = crowded.select("fingerprint", F.explode(F.filter(
        flips, lambda flip: flip.bitwiseAND(F.col("hidden")) == flip)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"))
    least = midpoints.groupBy("midpoint").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("high"))
    return (midpoints.join(least.where("b < high"), "midpoint")
            .where("fingerprint > b").select(F.col("fingerprint").alias("a"), "b").union(pairs).distinct())


def with_roots(groups: DataFrame, radius: int) -> DataFrame:
    """``groups``, one row for each ``fingerprint``, and the ``root`` that all fingerprints have which links connect."""
    reached = components(close_links(groups.select("fingerprint"), radius)).withColumnsRenamed(
        {"id": "fingerprint", "component_id": "root"})
    return groups.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by ``radius`` or fewer differing bits.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Equal fingerprints are grouped first, so copies count once. Rows
    with a repeated id are each returned, with one component. A row without an id takes
    part; its component has a null id only if no member has one.
    """
    prints = stored(with_fingerprints(docs, shingle_words, seed), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = with_roots(groups, radius)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("fingerprint", "root").join(named, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near-duplicates the one with the smallest id.

    Rows that share an id are told apart by a digest of their text, and each belongs to the group of its text.
    A row without an id stays only if no row of its group has one, and then the one with the smallest digest.
    """
    row = ["__unnamed", "__id", "__digest"]
    keyed = docs.withColumns({"__unnamed": F.col("doc_id").isNull(), "__id": F.coalesce("doc_id", F.lit(0)),
                              "__digest": F.xxhash64("text")})
    # Equal texts without an id are one row from here on. They are combined before they are shuffled.
    named = keyed.where("not __unnamed").union(keyed.where("__unnamed").dropDuplicates(["__digest"]))
    prints = stored(with_fingerprints(named, shingle_words, seed, tuple(row)), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(F.struct(*row)).alias("first"))
    first = with_roots(groups, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    copy = Window.partitionBy(*row).orderBy("__digest")
    kept = named.join(first.hint("shuffle_hash"), row).withColumn("__copy", F.row_number().over(copy))
    return kept.where("__copy = 1").select(*docs.columns)
