"""Exact substring deduplication using suffix arrays and longest previous factors.

Building one global suffix array would shuffle many times the corpus size. However, only suffixes
with a common prefix of ``length`` bytes matter, and those have the same minimizer. The array is
therefore built in buckets, one per minimizer:

1. Split texts into *segments*, runs of suffixes with the same minimizer, and shuffle only their
   positions and digests. Most are in singleton buckets and contain no repeats unless they are periodic.
2. Deduplicate identical segments, keeping the first occurrence. This collapses groups of exact duplicates.
3. For buckets with several distinct segments, or a periodic one, fetch the segment bytes and sort
   their suffixes. A suffix's longest previous factor shows whether it has an earlier occurrence.
4. A bucket too large for one task holds a passage that occurs in many contexts. Repeat these steps
   on its segments with a narrower minimizer, finally falling back to the hash of the whole substring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, xxhash64
from xxhash import xxh3_64_intdigest

from addonkeys.llm.documents import duplicate_index
from addonkeys.llm.suffix_arrays import (
    longest_previous_factors,
    minimizers,
    suffix_array,
)
from addonkeys.llm.tasks import (
    Batches,
    make_batch,
    map_batches,
    run_bounds,
    text_bytes,
    values,
    rebatch_by_key,
)
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import salted_lookup_join

# A document is keyed by its id and text hash; a chunk's key also includes its start offset.
_DOCUMENT_KEY = ["doc", "tag"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "base"]
_SEGMENT_SCHEMA = "doc bigint, tag bigint, base int, start int, n_suffixes int, bucket bigint, digest bigint, periodic boolean"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_WIDTH_REDUCTION_FACTOR = 16
_BYTES_PER_CHUNK = 1 << 16
_SUFFIXES_PER_BATCH = 2048


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    bucket_suffixes: int = 100_000,
) -> DataFrame:
    """Remove repeated substrings from ``doc_id, text``, returning ``doc_id, n_bytes, spans, kept`` per row.

    Text is processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``length`` bytes
    that also occurs earlier, ordered by id and offset; without ``keep_first``, if it occurs anywhere
    else. Matches may overlap and may be in the same document, but never cross document boundaries.
    ``spans`` holds the maximal removed ranges as ``start, end``, and ``kept`` the remaining bytes,
    which may be cut in the middle of a multibyte character. ``bucket_suffixes`` caps the size of any
    bucket sorted by a task and does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` bytes is unchanged. Null ids sort
    last. Rows that share an id, or are identical, are separate documents. Other columns are ignored,
    and empty input gives empty output.
    """
    corpus = docs.selectExpr("bigint(doc_id) AS doc_id", "text").select(
        "doc_id",
        coalesce("doc_id", lit(2**63 - 1)).alias("doc"),
        xxhash64("text").alias("tag"),
        text_bytes().alias("data"),
    )
    chunks = corpus.select(*_DOCUMENT_KEY, lit(0).alias("base"), "data").filter(
        F.length("data") >= length
    )
    span_dfs = []
    for width in _minimizer_widths(length):
        segments = _find_candidate_segments(chunks, length, width)
        distinct_segments = materialize(_deduplicate_segments(segments))
        candidates = materialize(
            _with_segment_bytes(
                _find_partial_match_candidates(distinct_segments), chunks, length
            )
        )
        within_limit = (col("bucket_size") <= bucket_suffixes) | lit(width == 1)
        duplicate_spans = _find_duplicate_segment_spans(
            segments, distinct_segments, length, keep_first
        )
        span_dfs.append(
            materialize(
                duplicate_spans.unionByName(
                    _find_bucket_matches(
                        candidates.filter(within_limit), length, keep_first
                    )
                )
            )
        )
        release(segments, distinct_segments)
        chunks = candidates.filter(~within_limit).select(
            *_DOCUMENT_KEY, col("start").alias("base"), "data"
        )
        if chunks.isEmpty():
            release(candidates)
            break
    return _remove_spans(corpus, union_all(*span_dfs), length)


def _minimizer_widths(length: int) -> Iterator[int]:
    """Yield decreasing minimizer widths. Larger widths give fewer segments; smaller ones give smaller buckets."""
    width = length * 16 // 25
    while width > 1:
        yield width
        width //= _WIDTH_REDUCTION_FACTOR
    yield 1


def _find_candidate_segments(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Return the segments that are periodic or share a bucket with another segment."""
    segments = materialize(
        map_batches(
            chunks,
            partial(_segment_batches, length=length, width=width),
            _SEGMENT_SCHEMA,
        )
    )
    candidate_buckets = materialize(
        segments.groupBy("bucket")
        .agg(_may_contain_repeats())
        .filter("may_repeat")
        .select("bucket")
    )
    candidates = materialize(
        salted_lookup_join(segments, candidate_buckets, ["bucket"], "left_semi")
    )
    release(segments, candidate_buckets)
    return candidates


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return ``bucket, digest, periodic, n_copies, first``, where ``first`` locates the earliest occurrence."""
    position = struct(*_DOCUMENT_KEY, "start", "base", "n_suffixes")
    grouped = segments.groupBy("bucket", "digest", "periodic")
    return grouped.agg(count("*").alias("n_copies"), F.min(position).alias("first"))


def _find_duplicate_segment_spans(
    segments: DataFrame, distinct_segments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return ``doc, tag, start, end`` for segments that are exact duplicates."""
    duplicates = salted_lookup_join(
        segments, distinct_segments.filter("n_copies > 1"), ["bucket", "digest"]
    )
    if keep_first:
        duplicates = duplicates.filter(
            "(doc, tag, start) != (first.doc, first.tag, first.start)"
        )
    return duplicates.selectExpr(
        *_DOCUMENT_KEY, "start", f"start + n_suffixes + {length - 1} AS end"
    )


def _find_partial_match_candidates(distinct_segments: DataFrame) -> DataFrame:
    """Return the first occurrence of each segment that may partially match, with its bucket's suffix count."""
    bucket_sizes = distinct_segments.groupBy("bucket").agg(
        _may_contain_repeats(), F.sum("first.n_suffixes").alias("bucket_size")
    )
    candidates = salted_lookup_join(
        distinct_segments, materialize(bucket_sizes.filter("may_repeat")), ["bucket"]
    )
    return candidates.select("bucket", "bucket_size", "first.*")


def _may_contain_repeats() -> Column:
    """Return an aggregate expression that is true if a bucket's segments may contain a repeated substring."""
    return expr("count(*) > 1 OR bool_or(periodic) AS may_repeat")


def _with_segment_bytes(
    segments: DataFrame, chunks: DataFrame, length: int
) -> DataFrame:
    """Add each segment's bytes. Segments are grouped by chunk first, so each chunk's text is joined only once."""
    segments_by_chunk = segments.groupBy(*_CHUNK_KEY).agg(
        expr("collect_list((bucket, bucket_size, start, n_suffixes)) AS wanted")
    )
    data_expr = f"substr(data, s.start - base + 1, s.n_suffixes + {length - 1}) AS data"
    return (
        chunks.join(segments_by_chunk, _CHUNK_KEY)
        .withColumn("copy", duplicate_index(*_CHUNK_KEY))
        .filter("copy = 0")
        .selectExpr(
            *_DOCUMENT_KEY,
            f"inline(transform(wanted, s -> struct(s.bucket, s.bucket_size, s.start, {data_expr})))",
        )
    )


def _find_bucket_matches(
    segments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return ``doc, tag, start, end`` for runs of suffixes that match another suffix in the same bucket."""

    def match_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, ["bucket"]):
            bounds = run_bounds(values(batch, "bucket"))
            sub_batch_ids = (
                np.cumsum(values(batch, "bucket_size")[bounds[:-1]])
                // _SUFFIXES_PER_BATCH
            )
            for start, end in pairwise(bounds[run_bounds(sub_batch_ids)]):
                yield _find_matching_runs(batch[start:end], length, keep_first)

    partitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return map_batches(
        partitioned, match_partition, "doc bigint, tag bigint, start int, end int"
    )


def _remove_spans(corpus: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
        expr("sort_array(collect_list((start, end))) AS spans")
    )
    full_span_expr = "array(named_struct('start', 0, 'end', length(data)))"
    docs_with_spans = (
        corpus.join(spans_by_doc, _DOCUMENT_KEY, "left")
        .withColumn("copy", duplicate_index(*_DOCUMENT_KEY))
        .selectExpr(
            "doc_id",
            "data",
            f"IF(copy > 0 AND length(data) >= {length}, {full_span_expr}, spans) AS spans",
        )
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_batches(docs_with_spans, _remove_spans_from_batches, schema)


def _segment_batches(batches: Batches, length: int, width: int) -> Batches:
    for batch in batches:
        segments_per_row = [
            np.fromiter(_segment_text(text.as_py(), length, width), (np.int64, 5))
            for text in batch["data"]
        ]
        row_indices = np.repeat(
            np.arange(len(segments_per_row)), list(map(len, segments_per_row))
        )
        starts, n_suffixes, buckets, digests, periodic = np.concatenate(
            segments_per_row
        ).T
        yield make_batch(
            **{name: batch[name].take(row_indices) for name in _CHUNK_KEY},
            start=(values(batch, "base")[row_indices] + starts).astype(np.int32),
            n_suffixes=n_suffixes.astype(np.int32),
            bucket=buckets,
            digest=digests,
            periodic=periodic.astype(bool),
        )


def _segment_text(
    text: bytes, length: int, width: int
) -> Iterator[tuple[int, int, int, int, bool]]:
    """Yield ``start, n_suffixes, bucket, digest, periodic`` for each segment of a text.

    A segment has at most ``width`` suffixes, so its substrings all overlap in a common region. If two
    of them are equal, that region occurs again later in the segment; ``periodic`` flags whether it does.
    """
    for offset in range(0, len(text) - length + 1, _BYTES_PER_CHUNK):
        data = text[offset : offset + _BYTES_PER_CHUNK + length - 1]
        buckets = minimizers(np.frombuffer(data, np.uint8), length, width)
        bounds = run_bounds(buckets)
        for bucket, (run_start, run_end) in zip(
            buckets[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            for start in range(run_start, run_end, width):
                n_suffixes = min(width, run_end - start)
                segment = data[start : start + n_suffixes + length - 1]
                periodic = (
                    segment.find(segment[n_suffixes - 1 : length], n_suffixes) >= 0
                )
                yield offset + start, n_suffixes, bucket, xxh3_64_intdigest(
                    segment
                ) - 2**63, periodic


def _find_matching_runs(
    segments: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    """Find runs of repeated suffixes using a suffix array over a batch of complete buckets.

    Segments are sorted in corpus order, so a suffix's index serves as its position.
    """
    segments = segments.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
    )
    data = np.frombuffer(b"".join(values(segments, "data")), np.uint8)
    n_suffixes = pc.binary_length(segments["data"]).to_numpy() - (length - 1)
    segment_ids = np.repeat(np.arange(len(n_suffixes)), n_suffixes)
    order, lcp = suffix_array(
        data, np.arange(len(segment_ids)) + segment_ids * (length - 1), length
    )

    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = longest_previous_factors(order, lcp, length) > 0
    if not keep_first:
        is_repeated[order] |= longest_previous_factors(-order, lcp, length) > 0

    bounds = run_bounds(segment_ids, is_repeated)
    is_match = is_repeated[bounds[:-1]]
    run_starts = bounds[:-1][is_match]
    run_lengths = np.diff(bounds)[is_match]
    run_segments = segment_ids[run_starts]
    start = (
        values(segments, "start")[run_segments]
        + run_starts
        - (np.cumsum(n_suffixes) - n_suffixes)[run_segments]
    )
    return make_batch(
        **{name: values(segments, name)[run_segments] for name in _DOCUMENT_KEY},
        start=start.astype(np.int32),
        end=(start + run_lengths + length - 1).astype(np.int32),
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    """Merge each text's sorted spans and remove those byte ranges."""
    for batch in batches:
        removed_spans, kept_bytes = [], []
        for text, spans in zip(batch["data"], batch["spans"]):
            data, merged = text.as_py(), (
                _merge_spans(spans.values) if spans.is_valid else []
            )
            removed_spans.append(merged)
            kept_bytes.append(
                b"".join(
                    data[start:end]
                    for (_, start), (end, _) in pairwise(
                        [(0, 0), *merged, (len(data), 0)]
                    )
                )
            )
        yield make_batch(
            doc_id=batch["doc_id"],
            n_bytes=pc.binary_length(batch["data"]).cast(pa.int64()),
            spans=pa.array(removed_spans, _SPANS_TYPE),
            kept=pa.array(kept_bytes, pa.binary()),
        )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts = spans.field("start").to_numpy()
    max_ends = np.maximum.accumulate(spans.field("end").to_numpy())
    gaps = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            max_ends[np.append(gaps, True)].tolist(),
        )
    )
