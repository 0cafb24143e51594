"""Corpus jobs over a folder of tables stored as Parquet: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import (
    bpe_codec,
    centroid_clustering,
    embedding_dedup,
    fill_in_middle,
    lm_scoring,
    nearest_neighbours,
    secret_scan,
    simhash,
    source_mixing,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from tradebook.llm import token_counts as counts

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows the context of a model."""
    counted = counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints within two bits."""
    groups = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, radius=2, seed=42)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest to compare scans by."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    plain = ("assign", "access", "hex")
    counted = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counted, F.sha2(listed(of_kind(*plain)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text they decode to."""
    coded = bpe_codec.encode_and_decode(read(spark, tables_dir, "documents"), tokenizer_path())
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be read so that small languages get more weight.

    Reviewed documents, which have a row in ``labels``, teach the languages; texts
    that mix languages belong to several in part.
    """
    docs = read(spark, tables_dir, "documents")
    return source_mixing.document_rates(docs, reviewed(docs, read(spark, tables_dir, "labels")),
                                        keep=("doc_id", "source"))


def reviewed(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """Text and language of at most ``rows`` documents that ``labels`` covers, drawn by a hash of their ids."""
    drawn = labels.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.join(F.broadcast(drawn), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids, set by their checksum, is held out from training."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")

    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))

    return toxicity.score_toxicity(docs, labels.where(~held_out("doc_id"))).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding; the first vector of a group is the one to keep."""
    groups = embedding_dedup.near_duplicates(read(spark, tables_dir, "embeddings"), threshold=0.95)
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_neighbours.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_word_spans_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once runs of 20 words that occur earlier are removed."""
    kept = substring_dedup.remove_repeats(read(spark, tables_dir, "documents"), window_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_spans_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are removed."""
    kept = suffix_dedup.remove_repeats(read(spark, tables_dir, "documents"), window_bytes=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut in three and rearranged, with digests of the new text and of the one restored from it."""
    moved = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and a digest of that centroid."""
    found = centroid_clustering.cluster_vectors(read(spark, tables_dir, "embeddings"))
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(listed, 256).alias("centroid_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of the corpus, from which a tenth of the ids is held out."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = lm_scoring.fit_language_model(docs.where(~held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
