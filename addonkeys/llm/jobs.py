"""Jobs that run each corpus operator with production parameters on the full tables in a data directory.

The tables are ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality``),
``pages`` (``page_id, url, html``) and ``embeddings`` (``vec_id, embedding``), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from addonkeys.llm.credentials import STRONG_KINDS, scan_secrets
from addonkeys.llm.descent import build_graph
from addonkeys.llm.graph_search import nearest_neighbours
from addonkeys.llm.grid_join import embedding_groups
from addonkeys.llm.language import LanguageModel, fit_languages
from addonkeys.llm.mixing import Mix, mix_sources
from addonkeys.llm.packing import pack_documents
from addonkeys.llm.quality import fit_quality, score_quality, text_statistics
from addonkeys.llm.repeats import remove_repeats
from addonkeys.llm.simhash import simhash_groups
from addonkeys.llm.url_rules import ALLOW, BLOCK, Rule
from addonkeys.llm.urls import filter_urls
from addonkeys.runtime.scratch import materialize

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

MIN_COSINE = 0.9

QUERY_SAMPLE_MODULUS = 20
N_NEIGHBOURS = 20

MIN_QUALITY = 0.3

PASSAGE_BYTES = 400

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# (number of folds, fold held out from training)
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the reason.

    Returns ``page_id, host, path, rule, verdict, blocked_alias``.
    """
    return filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group.

    Returns ``vec_id, n_links, component_id, kept``.
    """
    return embedding_groups(read(spark, data_dir, "embeddings"), MIN_COSINE)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose id is a multiple of 20.

    Returns ``query_id, rank, vec_id, score, recall``.
    """
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_MODULUS == 0),
        N_NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score how likely each document is to be high quality.

    Returns ``doc_id, held_out, score, predicted``.
    """
    features = materialize(text_statistics(read(spark, data_dir, "documents")))
    model = fit_quality(
        features, read(spark, data_dir, "labels").filter(~held_out(*QUALITY_FOLD))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return score_quality(features, model).select(
        "doc_id",
        held_out(*QUALITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. ``spans`` lists all findings as
    ``kind:start:end``. The counts and the digest cover only ``STRONG_KINDS``, which are reported
    without needing a corroborating match.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into token sequences and report the position of each chunk.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, padding``.
    """
    return packed_pieces(read(spark, data_dir, "documents"), tokenizer_dir).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document.

    Returns ``doc_id, size, source_size, target, taken, source``.
    """
    return build_training_mix(read(spark, data_dir, "documents")).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate passages and summarize the result for each document.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    return remove_repeats(
        read(spark, data_dir, "documents"), PASSAGE_BYTES, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hex-encoded SimHash fingerprint and near-duplicate group.

    Returns ``doc_id, fingerprint, component_id``.
    """
    groups = simhash_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected.

    Returns ``doc_id, held_out, lang_pred, score, rejected``.
    """
    docs = read(spark, data_dir, "documents")
    predictions = fit_language_model(docs).predict(docs)
    return predictions.select(
        "doc_id",
        held_out(*LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language dictionaries on the documents outside the held-out fold."""
    return fit_languages(docs.filter(~held_out(*LANGUAGE_FOLD)))


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix the same size as the corpus, assigning source weights 1, 2 and 3 round-robin."""
    return mix_sources(docs, SOURCE_WEIGHTS, max_repeats=MAX_REPEATS)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, producing one row per packed chunk.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, padding, ids``.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
        "ids",
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id``, cast to string, maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
