"""Prepare a corpus for training a language model, stage by stage.

Toxic documents go, one of each group of near-duplicates stays, secrets are
blanked out, small languages are repeated to get more weight, and the texts
become token ids. Every stage works on all that the one before it kept, and its
result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import jobs
from tradebook.llm.bpe_codec import encode_and_decode
from tradebook.llm.secret_scan import redact_secrets
from tradebook.llm.shared_storage import stored
from tradebook.llm.simhash import keep_one_of_each_group
from tradebook.llm.source_mixing import mix
from tradebook.llm.toxicity import reject_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` doesn't reject."""
    return reject_toxic(docs, jobs.read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints within two bits, over shingles of three words."""
    return keep_one_of_each_group(docs, shingle_words=3, radius=2, seed=42)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each secret in its place."""
    return redact_secrets(docs)


def weigh_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small languages repeated in part."""
    return mix(docs, jobs.reviewed(docs, jobs.read(spark, sf_dir, "labels")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    coded = encode_and_decode(docs, jobs.tokenizer_path(), keep=("doc_id", "lang", "source"))
    return coded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", blank_out_secrets),
    ("mixing sources to target weights", weigh_languages),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the results are kept in the folder of ``spark.checkpoint.dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
