"""Score text quality with a sparse rule ensemble over text statistics."""

from __future__ import annotations

import string
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from addonkeys.llm.rules import RuleEnsemble, fit_rules
from addonkeys.llm.tasks import apply_text_udf, values

# Character classes for the statistics lower_share through bar_share.
_SYMBOLS = "#$%&*+<=>@[\\]^_{}~"
_ASCII_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    _SYMBOLS,
    "|",
)
_CLASS_MEMBERSHIP = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _ASCII_CLASSES], float
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


class Statistics(NamedTuple):
    """Input features for the quality model. A share is 0 when its denominator is 0."""

    n_bytes: float
    n_words: float
    n_lines: float
    lower_share: float
    upper_share: float
    digit_share: float
    punctuation_share: float
    exclamation_share: float
    symbol_share: float
    bar_share: float
    byte_entropy: float
    mean_word_bytes: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    words_per_line: float
    repeated_line_share: float
    repeated_line_byte_share: float
    sentence_line_share: float


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :class:`Statistics` of the full ``text`` for every row.

    Null text is treated as empty, so all its statistics are 0. Ids may be null or duplicated, other
    columns are ignored, and empty input gives empty output.
    """
    return_type = pa.struct([(name, pa.float64()) for name in Statistics._fields])
    statistics = apply_text_udf(docs.sparkSession, lambda: measure, return_type)
    return docs.select("doc_id", statistics.alias("statistics")).select(
        "doc_id", "statistics.*"
    )


def fit_quality(
    statistics: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble to :func:`text_statistics` output and ``doc_id, quality`` labels.

    Training uses a deterministic sample of at most ``max_rows`` rows. Labels other than 0 and 1, or
    with no matching document, are ignored. Duplicate rows count once, and a document with both
    labels counts toward both classes. With no labels at all, every text scores 0.5.
    """
    labels = labels.select("doc_id", col("quality").cast("double")).filter(
        col("quality").isin(0, 1)
    )
    labelled = statistics.join(labels.distinct(), "doc_id")
    sample_hash = xxhash64("doc_id")
    sample = labelled.filter(
        pmod(sample_hash, lit(labelled.count() or 1)) < max_rows
    ).distinct()
    training_table = (
        sample.orderBy(sample_hash, *sample.columns).limit(max_rows).toArrow()
    )
    features = np.column_stack(
        [values(training_table, name) for name in Statistics._fields]
    )
    return fit_rules(features, values(training_table, "quality"), Statistics._fields)


def score_quality(statistics: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id, score`` for every :func:`text_statistics` row, where ``score`` is the probability of label 1."""
    return statistics.select("doc_id", model.probability().alias("score"))


def measure(text: bytes) -> Statistics:
    """Compute the statistics for a single text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / (
        len(text) or 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    distinct_lines = set(lines)
    per_word = 1 / (len(words) or 1)
    per_line = 1 / (len(lines) or 1)
    return Statistics(
        len(text),
        len(words),
        len(lines),
        *(_CLASS_MEMBERSHIP @ byte_freqs).tolist(),
        byte_entropy=float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        mean_word_bytes=int(word_lengths.sum()) * per_word,
        short_word_share=np.count_nonzero(word_lengths <= 3) * per_word,
        distinct_word_share=len(word_counts) * per_word,
        top_word_share=max(word_counts.values(), default=0) * per_word,
        doubled_word_share=sum(map(eq, words, words[1:])) * per_word,
        words_per_line=len(words) * per_line,
        repeated_line_share=(len(lines) - len(distinct_lines)) * per_line,
        repeated_line_byte_share=(sum(map(len, lines)) - sum(map(len, distinct_lines)))
        / (len(text) or 1),
        sentence_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        * per_line,
    )
