"""Near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al. 2001).

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other, even after projection onto the leading principal axes. Vectors are sorted by their cell in a
grid of that width, so a contiguous interval has a small bounding box. The sorted sequence is then
self-joined recursively: interval pairs whose bounding boxes are more than ``epsilon`` apart are
pruned, and the rest are split. Spark joins recurse down to blocks, and tasks recurse within them.

The result is exact, but pruning depends on the data. If vectors are spread evenly over many
dimensions, no block pairs can be pruned and the cost is quadratic, though balanced across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from addonkeys.llm.components import Pairs, build_spanning_forests, assign_component_ids
from addonkeys.llm.tasks import Batches, make_batch, map_batches, run_bounds, values
from addonkeys.llm.vectors import (
    to_list_array,
    sort_and_index,
    is_valid_embedding,
    get_max_dimension,
    to_matrix,
)
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import salted_lookup_join

# Number of subintervals per interval at each level of the Spark-side recursion.
_FAN_OUT = 8
# Interval size at which a task stops splitting and compares vectors by matrix multiplication.
_LEAF_SIZE = 256
# Maximum vector components per block (32 MB in double precision). Each task holds two blocks.
_BLOCK_COMPONENTS = 1 << 22
# Prevents rounding errors from pruning a pair that lies exactly at the threshold.
_TOLERANCE = 1e-9


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    grid_dims: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Group near-duplicate ``vec_id, embedding`` rows, returning ``vec_id, n_links, component_id, kept`` for each.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` is the row's degree, ``component_id`` is the smallest id in its connected component,
    and ``kept`` flags the row with that id. Identical vectors are deduplicated before the join.
    ``block_size`` affects only the execution plan and by default is derived from the input size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Short vectors are zero-padded. Rows with null or duplicate ids are linked normally, but a null id
    never identifies a component and is never kept. Other columns are ignored. Empty input returns
    an empty result.
    """
    digest = struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )
    hashed_df = vectors.select(
        "vec_id", "embedding", when(is_valid_embedding(), digest).alias("digest")
    )
    distinct_df = materialize(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("id"), count("*").alias("n_copies"))
    )
    n_dims = get_max_dimension(distinct_df)
    axes = _compute_principal_axes(distinct_df, n_dims)[:, :grid_dims]
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine) + _TOLERANCE)
    grid_cell = transform("point", lambda coordinate: floor(coordinate / reach))
    sorted_df, n_vectors = sort_and_index(
        _project_onto_axes(distinct_df, axes), [grid_cell, "point"]
    )
    release(distinct_df)

    n_axes = axes.shape[1]
    block_size = block_size or _choose_block_size(
        vectors.sparkSession, n_vectors, n_dims + n_axes
    )
    block_rows = sorted_df.selectExpr(
        f"node div {block_size} AS block", "node", "n_copies", "embedding", "point"
    )
    blocks = materialize(
        block_rows.groupBy("block").agg(*_bounding_box("point", "point", n_axes))
    )
    block_pairs = find_nearby_block_pairs(
        blocks, math.ceil(n_vectors / block_size), n_axes, reach
    )
    block_links = materialize(
        _join_blocks(
            block_pairs,
            block_rows.drop("point"),
            lambda table: _find_block_links(table, axes, min_cosine, reach),
        )
    )

    degrees = block_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    links = block_links.selectExpr("node AS a", "root AS b").filter("a != b").distinct()
    components = assign_component_ids(
        sorted_df.select("node", "id", "digest", "n_copies"), links
    )
    return (
        salted_lookup_join(
            hashed_df.drop("embedding"),
            materialize(components.join(degrees, "node", "left")),
            ["digest"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) + zeroifnull(n_copies - 1) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("(vec_id = component_id) <=> true"))
    )


def find_nearby_block_pairs(
    blocks: DataFrame, n_blocks: int, n_axes: int, reach: float
) -> DataFrame:
    """Return block pairs ``a, b`` with ``a <= b`` whose bounding boxes are within distance ``reach``.

    ``blocks`` must have the columns ``block, low, high``.
    """
    span = 1
    while span < n_blocks:
        span *= _FAN_OUT
    squared_distance_sql = " + ".join(
        f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
        for i in range(n_axes)
    )
    pairs = blocks.filter("block = 0").selectExpr("block AS a", "block AS b")
    while span := span // _FAN_OUT:
        boxes = blocks.groupBy(expr(f"block div {span}")).agg(
            *_bounding_box("low", "high", n_axes)
        )
        for side in "ab":
            first_child = col(side) * _FAN_OUT
            expanded_pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = expanded_pairs.join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = (
            pairs.filter("a <= b")
            .filter(expr(squared_distance_sql) <= reach**2)
            .select("a", "b")
        )
    return pairs


@dataclass
class _Interval:
    """A contiguous range of sorted vectors. Its halves and bounding box are cached for reuse across comparisons."""

    nodes: np.ndarray
    n_copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    # The unit vectors in single precision.
    rough: np.ndarray
    points: np.ndarray
    n_links: np.ndarray

    @cached_property
    def halves(self) -> list[_Interval]:
        midpoint = len(self.nodes) // 2
        row_slices = (
            (slice(midpoint), slice(midpoint, None))
            if len(self.nodes) > _LEAF_SIZE
            else (slice(None),)
        )
        return [
            _Interval(*[getattr(self, field.name)[row_slice] for field in fields(self)])
            for row_slice in row_slices
        ]

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self.points.min(axis=0), self.points.max(axis=0)

    def distance(self, other: _Interval) -> float:
        """Return the Euclidean distance between the two intervals' bounding boxes."""
        (low, high), (other_low, other_high) = self.box, other.box
        return float(
            np.linalg.norm(np.maximum(low - other_high, other_low - high).clip(min=0))
        )

    def cosine_bound(self, other: _Interval) -> np.ndarray:
        """Return an upper bound on each vector's cosine similarity to any in ``other``, allowing for rounding error."""
        rounding_error = (self.rough.shape[1] + 4) * np.finfo(np.float32).eps
        return (other.rough @ self.rough.T).max(axis=0) + rounding_error


def _compute_principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, in order of decreasing variance.

    Only the aggregated moments are collected to the driver.
    """

    def sum_moments(batches: Batches) -> Batches:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(batch.num_rows), _l2_normalize(batch["embedding"], n_dims)]
            )
            moments += augmented.T @ augmented
        yield make_batch(entry=np.arange(moments.size), moment=moments.ravel())

    partial_sums = map_batches(
        vectors.select("embedding"), sum_moments, "entry bigint, moment double"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    if not sums.num_rows:
        return np.eye(n_dims)
    moments = sums.sort_by("entry")["moment"].to_numpy().reshape(n_dims + 1, n_dims + 1)
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1]


def _project_onto_axes(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add a ``point`` column with each normalized embedding projected onto ``axes``."""

    def project(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "point",
                to_list_array(_l2_normalize(batch["embedding"], len(axes)) @ axes),
            )

    return map_batches(
        vectors, project, f"{vectors.schema.toDDL()}, point array<double>"
    )


def _choose_block_size(spark: SparkSession, n_vectors: int, n_components: int) -> int:
    """Return the largest block size that fits in task memory and gives each core two block pairs.

    Larger blocks reduce shuffle volume, since a vector is replicated for every pair its block is in.
    """
    n_blocks = math.ceil(2 * math.sqrt(spark.sparkContext.defaultParallelism))
    return max(
        _LEAF_SIZE,
        min(math.ceil(n_vectors / n_blocks), _BLOCK_COMPONENTS // n_components),
    )


def _bounding_box(low_col: str, high_col: str, n_axes: int) -> list[Column]:
    return [
        array(*[F.min(col(low_col)[i]) for i in range(n_axes)]).alias("low"),
        array(*[F.max(col(high_col)[i]) for i in range(n_axes)]).alias("high"),
    ]


def _join_blocks(
    block_pairs: DataFrame,
    block_rows: DataFrame,
    find_links: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Shuffle the rows of each pair's one or two blocks to a single task and apply ``find_links``."""
    required_blocks = block_pairs.selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS block"
    )
    return (
        block_rows.join(materialize(required_blocks), "block")
        .repartition(get_shuffle_partitions(block_pairs.sparkSession), "a", "b")
        .groupBy("a", "b")
        .applyInArrow(find_links, "node bigint, root bigint, n_links bigint")
    )


def _find_block_links(
    block_rows: pa.Table, axes: np.ndarray, min_cosine: float, reach: float
) -> pa.Table:
    """Return a spanning forest of a block pair's links and each node's linked row count as ``node, root, n_links``."""
    block_rows = block_rows.sort_by("node")
    intervals = [
        _build_interval(block_rows[start:end], axes)
        for start, end in pairwise(run_bounds(values(block_rows, "block")))
    ]

    def join_intervals(left: _Interval, right: _Interval) -> Iterator[Pairs]:
        if left.nodes[0] > right.nodes[-1] or left.distance(right) > reach:
            return
        if max(len(left.nodes), len(right.nodes)) > _LEAF_SIZE:
            yield from (
                pairs
                for a in left.halves
                for b in right.halves
                for pairs in join_intervals(a, b)
            )
            return
        candidates = np.flatnonzero(left.cosine_bound(right) >= min_cosine)
        if len(candidates):
            adjacency = (
                left.vectors[candidates]
                @ right.vectors.T
                / np.outer(left.norms[candidates], right.norms)
                >= min_cosine
            )
            adjacency &= left.nodes[candidates, None] < right.nodes
            left.n_links[candidates] += adjacency @ right.n_copies
            right.n_links[:] += left.n_copies[candidates] @ adjacency
            i, j = np.nonzero(_sparsify_links(adjacency))
            yield left.nodes[candidates[i]], right.nodes[j]

    chunks = [
        (nodes, roots, np.zeros_like(nodes))
        for nodes, roots in build_spanning_forests(
            join_intervals(intervals[0], intervals[-1])
        )
    ]
    chunks += [
        np.array([interval.nodes, interval.nodes, interval.n_links])[
            :, interval.n_links > 0
        ]
        for interval in intervals
    ]
    return pa.table(list(np.concatenate(chunks, axis=1)), ["node", "root", "n_links"])


def _sparsify_links(adjacency: np.ndarray) -> np.ndarray:
    """Drop redundant links while preserving connectivity.

    The highest-degree row keeps all its links. Every other row keeps at most one link to that row's neighbours.
    """
    hub_row = adjacency.sum(axis=1).argmax()
    redundant_links = adjacency & adjacency[hub_row]
    redundant_links[np.arange(len(adjacency)), redundant_links.argmax(axis=1)] = False
    redundant_links[hub_row] = False
    return adjacency & ~redundant_links


def _build_interval(block_rows: pa.Table, axes: np.ndarray) -> _Interval:
    nodes = values(block_rows, "node")
    n_copies = values(block_rows, "n_copies")
    vectors = _rescale(block_rows["embedding"].combine_chunks(), len(axes))
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    return _Interval(
        nodes,
        n_copies,
        vectors,
        norms,
        unit_vectors.astype(np.float32),
        unit_vectors @ axes,
        np.zeros_like(nodes),
    )


def _rescale(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow or underflow when squaring. Cosine similarity is unchanged."""
    matrix = to_matrix(embeddings, n_dims)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = _rescale(embeddings, n_dims)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
