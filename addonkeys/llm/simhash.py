"""Near-duplicate detection with SimHash, pruning candidate pairs by the pigeonring principle.

The 64 bits are split into ``m = max_distance + 1`` segments that form a ring. If two fingerprints
differ in at most ``max_distance`` bits, there is a starting segment from which every chain of ``l``
consecutive segments has at most ``l * max_distance / m`` differing bits (Qin and Xiao,
"Pigeonring", 2018). This allows none in the first segment and one in the first two, so one half
of the second segment must also match. Those bits form the shuffle key; for large corpora, the key
includes halves of more segments to keep buckets small. The chain bounds then prune each bucket's
candidate pairs before the full Hamming distance is computed. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from addonkeys.llm.components import (
    Pairs,
    components,
    build_spanning_forests,
    assign_component_ids,
)
from addonkeys.llm.documents import duplicate_index, pack_keyed_rows, row_key
from addonkeys.llm.tasks import (
    Batches,
    make_batch,
    map_batches,
    apply_text_udf,
    run_bounds,
    values,
    rebatch_by_key,
)
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import salted_lookup_join

HASH_SEED = 42

_SHINGLES_PER_CHUNK = 50_000
_MAX_KEY_LENGTH = 5
_BUCKET_KEY = ["start", "variant", "bits"]
_TILE_KEY = [*_BUCKET_KEY, "low_lane", "high_lane"]


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, lane_size: int = 256
) -> DataFrame:
    """Cluster near-duplicate ``doc_id, text`` rows, returning ``doc_id, fingerprint, component_id`` per row.

    ``fingerprint`` is the result of :func:`fingerprint` as a bigint. Fingerprints within Hamming distance
    ``max_distance`` are linked, and ``component_id`` is the smallest id in the connected component.

    Null and blank texts have fingerprint zero and are linked as usual. Duplicate rows each produce an
    output row. Rows with null ids are linked but never supply the ``component_id``, which is null if
    every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words).selectExpr(
        "key.doc_id", "node"
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("doc_id").alias("id")))
    component_ids = assign_component_ids(
        nodes, hamming_links(nodes, max_distance, lane_size)
    )
    return salted_lookup_join(
        fingerprints, materialize(component_ids), ["node"]
    ).selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, lane_size: int = 256
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`simhash_groups` group, preserving all columns.

    Null ids sort last. If several rows share the smallest id, only one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    min_key = expr("min_by(key, struct(isnull(key.doc_id), key)) AS key")
    nodes = materialize(fingerprints.groupBy("node").agg(min_key))
    node_components = nodes.join(
        components(hamming_links(nodes, max_distance, lane_size)), "node", "left"
    )
    keys_to_keep = materialize(
        node_components.groupBy(coalesce("component", "node"))
        .agg(min_key)
        .select("key")
    )
    rows = pack_keyed_rows(docs, "text").join(keys_to_keep, "key", "left_semi")
    return (
        rows.withColumn("copy", duplicate_index("key"))
        .filter("copy = 0")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        shingles = zip(
            *[
                words[offset + i : offset + i + _SHINGLES_PER_CHUNK]
                for i in range(width)
            ]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, lane_size: int
) -> DataFrame:
    """Return edges ``a, b`` that connect all distinct fingerprints (``node``) within ``max_distance`` bits.

    Buckets larger than ``lane_size`` are salted into sub-buckets (lanes) of about that size, which are
    first searched independently. This connects most of a large near-duplicate cluster in linear time.
    Only the bucket's remaining fingerprints are then compared with every lane. Tasks return spanning forests.
    """
    ring = Ring(max_distance)
    key_length = ring.key_length(n_buckets=4 * fingerprints.count() / lane_size)
    bucket_exprs = ", ".join(
        f"named_struct('start', {start}Y, 'variant', {variant}Y, 'bits', node & {_to_signed_int64(mask)}L)"
        for start in range(ring.n_segments)
        for variant, mask in enumerate(ring.key_masks(start, key_length))
    )
    entries = fingerprints.selectExpr("node", f"inline(array({bucket_exprs}))")
    lane_counts = entries.groupBy(*_BUCKET_KEY).agg(
        ceil(count("*") / lane_size).alias("n_lanes")
    )
    skewed_buckets = materialize(lane_counts.filter("n_lanes > 1"))
    lane = pmod(xxhash64("node", *_BUCKET_KEY), coalesce("n_lanes", lit(1)))
    intra_lane_links = _find_links_in_tiles(
        salted_lookup_join(entries, skewed_buckets, _BUCKET_KEY, "left"),
        lane,
        array(lane),
        ring,
    )
    if skewed_buckets.isEmpty():
        return intra_lane_links
    intra_lane_links = materialize(intra_lane_links)
    skewed_entries = salted_lookup_join(
        entries, skewed_buckets, _BUCKET_KEY, "left_semi"
    ).join(components(intra_lane_links), "node", "left")
    skewed_entries = materialize(
        skewed_entries.withColumn("component", coalesce("component", "node"))
    )
    return intra_lane_links.union(_link_skewed_buckets(skewed_entries, lane_size, ring))


@dataclass(frozen=True)
class Ring:
    """The segment layout of a fingerprint and the Hamming distance budgets for chains of segments."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32:
            raise ValueError("The distance must be from 0 to 31 bits.")

    @property
    def n_segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the proportional share of ``max_distance`` allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def chain_masks(self, length: int) -> np.ndarray:
        """Return the bitmask of each chain of ``length`` segments, indexed by starting segment."""
        starts = range(self.n_segments)
        return np.array(
            [
                sum(_to_bitmask(self._bits(start + i)) for i in range(length))
                for start in starts
            ],
            np.uint64,
        )

    def key_length(self, n_buckets: float) -> int:
        """Return the shortest chain length giving about ``n_buckets`` key values. Longer chains need more keys."""
        lengths = range(
            min(2, self.n_segments), min(_MAX_KEY_LENGTH, self.n_segments) + 1
        )
        return next(
            (
                n
                for n in lengths
                if 2 ** self.key_masks(0, n)[0].bit_count() >= n_buckets
            ),
            lengths[-1],
        )

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return bucket key bitmasks, at least one of which matches exactly if the chain is within its budgets.

        Each mask omits ``length - 1`` half segments from the chain, with no prefix omitting more than its budget.
        """
        halves = [
            (i, _to_bitmask(self._bits(start + i)[half::2]))
            for i in range(1, length)
            for half in (0, 1)
        ]
        return [
            int(self.chain_masks(length)[start]) - sum(mask for _, mask in omitted)
            for omitted in combinations(halves, length - 1)
            if all(
                n_omitted <= self.budget(i + 1)
                for n_omitted, (i, _) in enumerate(omitted, 1)
            )
        ]

    def _bits(self, segment: int) -> range:
        segment %= self.n_segments
        return range(
            64 * segment // self.n_segments, 64 * (segment + 1) // self.n_segments
        )


def _link_skewed_buckets(entries: DataFrame, lane_size: int, ring: Ring) -> DataFrame:
    """Find links in skewed buckets, skipping pairs within each bucket's largest known ``component`` (``core``)."""
    largest_components = (
        entries.groupBy(*_BUCKET_KEY, "component")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            max_by("component", "count").alias("core"),
            ceil(F.max("count") / lane_size).alias("n_core"),
            ceil((F.sum("count") - F.max("count")) / lane_size).alias("n_fringe"),
        )
        .filter("n_fringe > 0")
    )
    lane = expr(
        "IF(component = core, n_fringe + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_fringe))"
    )
    target_lanes = expr("sequence(0, n_fringe + IF(component = core, 0, n_core) - 1)")
    return _find_links_in_tiles(
        salted_lookup_join(entries, materialize(largest_components), _BUCKET_KEY),
        lane,
        target_lanes,
        ring,
    )


def _find_links_in_tiles(
    entries: DataFrame, lane: Column, target_lanes: Column, ring: Ring
) -> DataFrame:
    """Replicate each entry to one tile (pair of lanes) per target lane, then find the links within each tile."""
    tiles = (
        entries.select(
            *_BUCKET_KEY,
            "node",
            lane.alias("lane"),
            explode(target_lanes).alias("other"),
        )
        .selectExpr(
            *_BUCKET_KEY,
            "least(lane, other) AS low_lane",
            "greatest(lane, other) AS high_lane",
            "lane",
            "node",
        )
        .repartition(get_shuffle_partitions(entries.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "lane")
    )

    def link_partition(batches: Batches) -> Batches:
        close_pairs = (
            pairs
            for batch in rebatch_by_key(batches, _TILE_KEY)
            for pairs in _find_close_pairs(batch, ring)
        )
        return (
            make_batch(a=nodes, b=roots)
            for nodes, roots in build_spanning_forests(close_pairs)
        )

    return (
        map_batches(tiles, link_partition, "a bigint, b bigint")
        .filter("a != b")
        .distinct()
    )


def _find_close_pairs(batch: pa.RecordBatch, ring: Ring) -> Iterator[Pairs]:
    """Yield the pairs in complete tiles that are within every chain budget. The last chain checks the full distance."""
    fingerprints = values(batch, "node")
    starts = values(batch, "start")
    chains = [
        (ring.chain_masks(length), ring.budget(length))
        for length in range(2, ring.n_segments + 1)
    ]
    for left, right in _iter_tile_pairs(batch):
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        for masks, budget in chains:
            within_budget = np.flatnonzero(
                np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
            )
            left = left[within_budget]
            right = right[within_budget]
            diff_bits = diff_bits[within_budget]
        if len(left):
            yield fingerprints[left], fingerprints[right]


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield row indices of the candidate pairs in all tiles, with one candidate per left row in each iteration."""

    def get_run_ends(keys: list[str]) -> np.ndarray:
        bounds = run_bounds(*[values(batch, key) for key in keys])
        return np.repeat(bounds[1:], np.diff(bounds))

    left = np.arange(batch.num_rows)
    tile_end = get_run_ends(_TILE_KEY)
    right = np.where(
        values(batch, "low_lane") == values(batch, "high_lane"),
        left + 1,
        get_run_ends([*_TILE_KEY, "lane"]),
    )
    while (in_bounds := right < tile_end[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        yield left, right
        right = right + 1


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key and SimHash fingerprint as ``key, node``."""
    fingerprint_col = apply_text_udf(
        docs.sparkSession,
        lambda: partial(fingerprint, shingle_words=shingle_words),
        pa.int64(),
    )
    return materialize(
        docs.select(row_key("text").alias("key"), fingerprint_col.alias("node"))
    )


def _to_bitmask(bits: range) -> int:
    return sum(1 << bit for bit in bits)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
