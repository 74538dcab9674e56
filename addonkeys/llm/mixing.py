"""Mix sources to target weights by sampling fixed-length blocks into shards.

1. Concatenate each source's documents and split them into blocks with a fixed word count.
2. Sample a source for each slot of each output shard, in proportion to the source targets. Sampling
   is without replacement from one shared pool, so the totals are exact and a shard's counts are
   multinomial conditioned on them.
3. Number each source's slots across shards and map them to its block indexes through a pseudorandom
   permutation, using a new permutation for each epoch (pass over the source).
4. Join the blocks to the slots on source and index.

Only DataFrame expressions, windows and joins are used, so no Python runs on the executors. All
randomness is hash-based, so results are deterministic across reruns, task retries and input partitionings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from addonkeys.llm.documents import (
    duplicate_index,
    pack_keyed_rows,
    row_key,
    unpack_with_text,
)
from addonkeys.runtime.ordered import with_running_columns
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import salted_lookup_join

_WORD = r"\S+"
_WORD_AND_SPACE = r"\S+\s*"
_SWAP_STEPS = 48
_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a source mix; see :func:`mix_sources`."""

    docs: DataFrame
    # Each row's word range within its source: key, copy, origin, size, start, source_size, target.
    layout: DataFrame
    # The word range assigned to each slot: shard, slot, origin, epoch, block_start, block_end.
    slots: DataFrame
    block_words: int

    def shards(self) -> DataFrame:
        """List the document spans that make up each output block.

        Returns ``shard, slot, offset, source, doc_id, first_word, n_words``.
        """
        return self._pieces().select(
            "shard",
            "slot",
            "offset",
            "origin.source",
            "key.doc_id",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Count the words sampled from each input row.

        Returns ``doc_id, size, source_size, target, taken, source``. ``taken`` includes repeats.
        """
        sampled_counts = (
            self._pieces().groupBy("key", "copy").agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(sampled_counts, ["key", "copy"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document per epoch.

        If an epoch samples only some blocks of a document, the text is trimmed to those words and
        ``n_chars``, if present, is updated to match. Repeated documents keep their ``doc_id``.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        epochs_by_key = (
            self._pieces()
            .groupBy("key", "copy", "epoch")
            .agg(when(F.sum("n_words") < F.max("size"), spans).alias("runs"))
            .groupBy("key")
            .agg(collect_list(struct("copy", "runs")).alias("passes"))
        )
        sampled_df = (
            pack_keyed_rows(self.docs, "source", "text")
            .join(epochs_by_key, "key")
            .withColumn("copy", duplicate_index("key"))
            .selectExpr(
                "row", "explode(filter(passes, pass -> pass.copy = copy).runs) AS runs"
            )
        )

        def concat_spans(words: Column) -> Column:
            word_slices = transform(
                "runs", lambda span: F.slice(words, span.first_word + 1, span.n_words)
            )
            return array_join(flatten(word_slices), "")

        # Bind the word array to a lambda argument so the text is split once rather than once per span.
        trimmed_text = transform(
            array(regexp_extract_all("row.text", lit(_WORD_AND_SPACE), 0)), concat_spans
        )[0]
        return unpack_with_text(sampled_df, when(col("runs").isNotNull(), trimmed_text))

    def _pieces(self) -> DataFrame:
        """Join each slot to the document spans that fall within its block."""
        step = self.block_words
        blocks = self.layout.filter("size > 0").withColumn(
            "block_start",
            expr(
                f"explode(sequence(start - start % {step}, start + size - 1, {step}))"
            ),
        )
        start_sql = "greatest(start, block_start)"
        end_sql = "least(start + size, block_end)"
        return (
            blocks.join(self.slots, ["origin", "block_start"])
            .filter("start < block_end")
            .selectExpr(
                "*",
                f"int({start_sql} - block_start) AS offset",
                f"int({start_sql} - start) AS first_word",
                f"int({end_sql} - {start_sql}) AS n_words",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    size_ratio: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``doc_id, text, source`` rows with ``size_ratio`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is cycled over the sources in code point order. Each target is capped at ``max_repeats`` times the
    source's size, and the excess is redistributed to the other sources by weight. Each source
    contributes its target, rounded to a whole number of words.

    Words are delimited by ASCII whitespace. Null and blank texts have size 0 and are never sampled.
    Null is treated as a separate source and sorts last. Rows with null or duplicate ids, and fully
    duplicate rows, each count as a document. Other columns are ignored. Empty input returns an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            row_key("source", "text").alias("key"),
            # Wrap the source in a struct to make it a null-safe join key.
            struct(col("source").cast("string").alias("source")).alias("origin"),
            zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint").alias("size"),
        )
    )
    sources = materialize(
        _allocate_source_quotas(
            _compute_source_targets(doc_sizes, weights, size_ratio, max_repeats),
            block_words,
        )
    )
    slots = _map_slots_to_blocks(
        _sample_sources(sources, shard_blocks, seed), sources, block_words, seed
    )
    return Mix(
        docs, materialize(_assign_row_offsets(doc_sizes, sources)), slots, block_words
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which needs neither a lookup table
    nor a sort and is a bijection for any size.
    """

    def apply_swap_round(position: Column, round_index: Column) -> Column:
        swap_position = pmod(shiftright(xxhash64(key, round_index), 1) - position, size)
        return when(
            xxhash64(key, round_index, greatest(position, swap_position)) < 0,
            swap_position,
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_STEPS)), index.cast("bigint"), apply_swap_round
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    size_ratio: float,
    max_repeats: int,
) -> DataFrame:
    """Compute each source's target word count, returning ``origin, source_size, target``."""
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight = coalesce(
            *[when(source.eqNullSafe(name), float(w)) for name, w in weights.items()],
            lit(0.0),
        )
    else:
        sources = _add_prefix_sums(sources, [source.isNull(), source], place=lit(1))
        weight = lit([float(w) for w in weights])[
            (col("place") % len(weights)).cast("int")
        ]
    sources = sources.withColumns(
        {"weight": weight, "cap": col("source_size") * max_repeats}
    )
    total_words, total_weight = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(weight))"
    ).first()

    # Water-filling: sources reach their caps in order of cap / weight. Assuming all earlier sources
    # are capped gives each source a candidate rate in words per unit weight; the true rate is the maximum.
    cap, weight = col("cap"), col("weight")
    cumulative_caps = _add_prefix_sums(
        sources.filter(weight > 0),
        [cap / weight, source],
        capped=cap,
        capped_weight=weight,
    )
    candidate_rate = try_divide(
        size_ratio * total_words - col("capped"), total_weight - col("capped_weight")
    )
    words_per_weight = cumulative_caps.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.select(
        "origin", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def _allocate_source_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block count, slot count and start index in the shared sampling pool."""
    partial_epoch_blocks_sql = (
        f"(quota % source_size + {block_words - 1}) div {block_words}"
    )
    quotas = (
        sources.withColumn("quota", expr("bigint(round(target))"))
        .withColumn(
            "n_blocks", expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "n_draws",
            expr(
                f"IF(quota = 0, 0, quota div source_size * n_blocks + {partial_epoch_blocks_sql})"
            ),
        )
    )
    return _add_prefix_sums(quotas, [col("origin")], first_ticket=col("n_draws"))


def _add_prefix_sums(
    sources: DataFrame, order_by: Sequence[Column], **terms: Column
) -> DataFrame:
    """Add an exclusive prefix sum over the sources for each term. Large inputs are summed in parallel slices."""
    running_totals = with_running_columns(
        sources.withColumn("corpus", lit(0)), ["corpus"], order_by, terms
    )
    return running_totals.withColumns(
        {name: col(name) - term for name, term in terms.items()}
    ).drop("corpus")


def _assign_row_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Assign each row its starting word offset within its source, ordering rows by hash.

    One source may dominate the corpus, so to avoid skew the running sum has two levels: within
    hash-prefix buckets, then across buckets. Each window covers about the square root of the row count.
    """
    bucket_bits = doc_sizes.count().bit_length() // 2 or 1
    bucketed_df = doc_sizes.withColumn(
        "bucket", shiftright("key.digest", 64 - bucket_bits)
    )
    bucket_offsets = (
        bucketed_df.groupBy("origin", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "base",
            expr("sum(words) OVER (PARTITION BY origin ORDER BY bucket) - words"),
        )
        .join(sources, "origin")
    )
    bucket_window = Window.partitionBy("origin", "bucket").orderBy(
        "key.digest", "key.doc_id"
    )
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    copy_index = row_number().over(bucket_window) - rank().over(bucket_window)
    return (
        bucketed_df.withColumns(
            {"start": running_size - col("size"), "copy": copy_index}
        )
        .join(bucket_offsets, ["origin", "bucket"])
        .selectExpr(
            "key",
            "copy",
            "origin",
            "size",
            "base + start AS start",
            "source_size",
            "target",
        )
    )


def _sample_sources(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample a source for every slot, returning ``shard, origin, n_slots, slots`` per shard and source."""
    n_slots = sources.agg(F.sum("n_draws")).first()[0] or 1
    sampling_pool = (
        sources.filter("n_draws > 0")
        .selectExpr("origin", "first_ticket", "first_ticket + n_draws - 1 AS last")
        .selectExpr(
            "origin",
            "last",
            f"explode(sequence(first_ticket, last, {_TICKETS_PER_ROW})) AS first",
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "first")
        .selectExpr(
            "origin",
            f"explode(sequence(first, least(first + {_TICKETS_PER_ROW - 1}, last))) AS ticket",
        )
    )
    return (
        sampling_pool.withColumn(
            "place", permute_index(col("ticket"), lit(n_slots), lit(seed))
        )
        .selectExpr(
            f"place div {shard_blocks} AS shard",
            f"int(place % {shard_blocks}) AS slot",
            "origin",
        )
        .groupBy("shard", "origin")
        .agg(
            count("*").alias("n_slots"), sort_array(collect_list("slot")).alias("slots")
        )
    )


def _map_slots_to_blocks(
    slot_assignments: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Map each source's slots to its blocks.

    A partial block always comes last in its epoch, and the final slot is truncated to the quota.
    """
    running_counts = with_running_columns(
        materialize(slot_assignments),
        ["origin"],
        ["shard"],
        {"n_so_far": col("n_slots")},
    )
    epoch_position = col("turn")
    n_full_blocks = col("n_full")
    return (
        salted_lookup_join(running_counts, sources, ["origin"])
        # These rows are small but expensive to process, so repartition explicitly to prevent AQE coalescing.
        .repartition(
            get_shuffle_partitions(slot_assignments.sparkSession), "shard", "origin"
        )
        .withColumn("cursor", col("n_so_far") - col("n_slots"))
        .select("*", posexplode("slots").alias("nth", "slot"))
        .selectExpr(
            "*",
            "(cursor + nth) div n_blocks AS epoch",
            "(cursor + nth) % n_blocks AS turn",
        )
        .selectExpr(
            "*",
            f"source_size div {block_words} AS n_full",
            f"xxhash64({seed}, origin, epoch) AS order",
        )
        .withColumn(
            "block",
            when(
                epoch_position < n_full_blocks,
                permute_index(epoch_position, n_full_blocks, col("order")),
            ).otherwise(epoch_position),
        )
        .withColumn(
            "length",
            expr(
                f"least({block_words}, quota - epoch * source_size - turn * {block_words})"
            ),
        )
        .withColumn("block_start", col("block") * block_words)
        .selectExpr(
            "shard",
            "slot",
            "origin",
            "epoch",
            "block_start",
            "block_start + length AS block_end",
        )
    )
