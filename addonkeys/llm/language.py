"""Compression-based language identification.

Each language has a zstandard raw-content dictionary. A text is compressed with every dictionary and
assigned the language with the smallest output. The prediction is rejected if the runner-up is too close.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, row_number, xxhash64

from addonkeys.llm.tasks import (
    Batches,
    make_batch,
    map_batches,
    apply_text_udf,
    text_bytes,
)

UNDETERMINED = "und"

# Together with the dictionary size, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 512

# Lower compression levels do not search thoroughly enough to find short dictionary matches.
_LEVEL = 6
# Compress in chunks of this size so that back-references within a long text do not outweigh the dictionary.
_PART_BYTES = 2048
# Maximum dictionary entry size. Longer words, common in scripts without spaces, are split into chunks.
_WORD_BYTES = 24
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_PREDICTION = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries and the minimum margin required to accept a prediction."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.01

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language using only its full ``text``.

        Returns ``doc_id, lang_pred, score, rejected``. ``score`` is the margin: the relative reduction
        in compressed size of the best dictionary over the runner-up. A single-language model is
        compared against compression without a dictionary. Ties resolve to the first language by
        name, with score 0.

        The prediction is ``und`` and rejected if the text is null or has no letters, or if the model
        has no languages. Ids may be null or duplicated; other columns are ignored.
        """
        return docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("p")
        ).select("doc_id", "p.*")

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`predict` rejects, leaving the rest unchanged."""
        return docs.filter(~self._prediction(docs.sparkSession)["rejected"])

    def _prediction(self, spark: SparkSession) -> Column:
        return apply_text_udf(spark, self._classifier, _PREDICTION)

    def _classifier(self) -> Callable[[bytes], tuple[str, float, bool]]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in self.dictionaries.items()
        }
        baseline_compressor = _build_compressor(None)

        def classify(text: bytes) -> tuple[str, float, bool]:
            normalized_text = _normalize_text(text)
            if not normalized_text or not compressors:
                return UNDETERMINED, 0.0, True
            chunks = _pieces(normalized_text, _PART_BYTES)
            (best_size, lang), *others = sorted(
                (sum(map(len, map(compress, chunks))), lang)
                for lang, compress in compressors.items()
            )
            runner_up_size = (
                others[0][0]
                if others
                else sum(map(len, map(baseline_compressor, chunks)))
            )
            margin = max(0.0, 1 - best_size / runner_up_size)
            return lang, margin, margin < self.min_margin

        return classify


def fit_languages(
    docs: DataFrame,
    max_documents: int = 2_000,
    dictionary_words: int = 2_000,
    min_margin: float = 0.01,
) -> LanguageModel:
    """Fit a compression dictionary for each non-null ``lang`` from ``doc_id, text, lang`` rows.

    Each dictionary holds the language's top ``dictionary_words`` words by document frequency, with
    the most frequent last, where back-references are cheapest. Frequencies are computed over the full
    texts of a deterministic sample of at most ``max_documents`` rows per language. Texts without
    letters contribute no words; if no text has letters, the model has no languages.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        "doc_id", "lang", text_bytes().alias("text")
    )
    language_counts = (
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if language_counts.num_rows > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    sampled_df = (
        labelled_df.join(
            broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .withColumn("draw", xxhash64("doc_id", "text"))
        .filter(pmod("draw", col("count")) < max_documents)
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= max_documents)
        .select("lang", "text")
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n_texts"), "word")
    dictionaries = (
        map_batches(
            sampled_df, _count_words, "lang string, word binary, n_texts bigint"
        )
        .groupBy("lang", "word")
        .agg(F.sum("n_texts").alias("n_texts"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= dictionary_words)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, word)), false).word"))
    )
    return LanguageModel(
        {lang: b" ".join([b"", *words, b""]) for lang, words in dictionaries.collect()},
        min_margin,
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        counts_by_lang: dict[str, Counter[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words = {
                chunk
                for word in set(_normalize_text(text.as_py()).split())
                for chunk in _pieces(word, _WORD_BYTES)
            }
            counts_by_lang.setdefault(lang, Counter()).update(words)
        for lang, words in counts_by_lang.items():
            yield make_batch(
                lang=pa.repeat(lang, len(words)),
                word=pa.array(words.keys(), pa.binary()),
                n_texts=pa.array(words.values(), pa.int64()),
            )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and collapse ASCII non-letters to single spaces. Return empty bytes if it has no letters."""
    decoded = text.decode("utf-8", "replace")
    if not any(map(str.isalpha, decoded)):
        return b""
    return b" ".join(
        [b"", *decoded.lower().encode("utf-8").translate(_TO_SPACES).split(), b""]
    )


def _pieces(data: bytes, chunk_size: int) -> list[bytes]:
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]


def _build_compressor(content: bytes | None) -> Callable[[bytes], bytes]:
    dictionary = content and zstandard.ZstdCompressionDict(
        content, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        _LEVEL, dictionary, write_content_size=False, write_dict_id=False
    ).compress
