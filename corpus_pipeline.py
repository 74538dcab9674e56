"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.llm import jobs
from addonkeys.llm.credentials import redact_secrets
from addonkeys.llm.simhash import drop_near_duplicates
from addonkeys.runtime.scratch import materialize, release


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return jobs.fit_language_model(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated credential fields with a redaction marker."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count."""
    return jobs.build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with its token IDs and position in a training sequence."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = jobs.read(spark, sf_dir, "documents")
    to_release = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    return docs
