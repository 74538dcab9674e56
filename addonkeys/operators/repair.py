"""Resolve badly formatted, outdated or mistyped identifiers to their intended add-ons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from addonkeys.functions.identifiers import (
    ascii_lower,
    is_non_empty,
    lookup_key,
    trim_identifier,
)
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    distinct_names,
    key_by_declared_kind,
    live,
)
from addonkeys.operators.misses import unmatched
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_many_to_many_join, salted_lookup_join
from addonkeys.sources.catalog import Catalog

# Positions are 1-based, so deleting position 0 leaves the string unchanged.
_WHOLE = 0

# More blocking keys (frames) per string mean more rows to shuffle but fewer false-positive candidates.
_N_FRAMES = 4


def repair_identifiers(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``input_kind, identifier, id, cleaned`` for unmatched values that match after cleaning.

    Cleaning strips padding, quotes and separators from both ends. The cleaned value is matched
    ignoring ASCII case, and guids are also tried wrapped in braces.
    """
    cleaned = _find_unmatched_values(lines, catalog).withColumn(
        "cleaned", trim_identifier(col("identifier"))
    )
    unmatched_values = materialize(cleaned.filter(is_non_empty("cleaned")))
    normalized_key = lookup_key(col("kind"), ascii_lower(col("cleaned")))
    braced_key = when(col("kind") == "guid", concat(lit("{"), normalized_key, lit("}")))
    candidates = unmatched_values.withColumn(
        "key", explode(array(normalized_key, braced_key))
    ).filter(is_non_empty("key"))
    names = addon_names(live(catalog.addons)).select(
        "kind", ascii_lower(col("key")).alias("key"), "id"
    )
    return salted_many_to_many_join(names, candidates, JOIN_KEY).select(
        col("kind").alias("input_kind"), "identifier", "id", "cleaned"
    )


def redirect_tombstoned(
    lines: DataFrame, catalog: Catalog, successors: DataFrame
) -> DataFrame:
    """Map unmatched values that refer to a tombstone to the live add-on that took over its guid.

    ``successors`` comes from :func:`addonkeys.graph.pointers.tombstone_successors`. Returns
    ``input_kind, identifier, id, successor_id, successor_guid``, where ``id`` is the tombstone's id.
    """
    tombstones = catalog.addons.join(successors.filter("outcome = 'live'"), "id")
    return salted_lookup_join(
        addon_names(tombstones), _find_unmatched_values(lines, catalog), JOIN_KEY
    ).select(
        col("kind").alias("input_kind"),
        "identifier",
        "id",
        "successor_id",
        "successor_guid",
    )


def suggest_slugs(
    ids: DataFrame, catalog: Catalog, hot_key_threshold: int = 64
) -> DataFrame:
    """Return ``identifier, id, slug`` for every live slug at edit distance 1 from an unmatched slug.

    An edit inserts, deletes or replaces one code point. It affects one of the slug's four segments and
    leaves the surrounding prefix and suffix unchanged, so their hash (``frame``) serves as a blocking key.
    An equi-join on four such keys per slug avoids a cross join. Keys shared by more than ``hot_key_threshold``
    unmatched values are joined on deletion variants instead; this affects the plan but not the result.
    """
    length = F.length("identifier")
    inputs_with_lengths = unmatched(ids, catalog, "slug").withColumn(
        "length", explode(sequence(length - 1, length + 1))
    )
    inputs = materialize(_explode_frames(inputs_with_lengths, "identifier"))
    addons_with_slug = live(catalog.addons).filter(
        is_non_empty("slug") & col("id").isNotNull()
    )
    slugs = _explode_frames(
        addons_with_slug.select("id", "slug", F.length("slug").alias("length")), "slug"
    )
    hot_keys = materialize(
        inputs.groupBy("frame")
        .count()
        .filter(col("count") > hot_key_threshold)
        .select("frame")
    )

    unskewed_inputs = salted_lookup_join(
        inputs.drop("inside"), hot_keys, ["frame"], "left_anti"
    )
    candidate_pairs = salted_lookup_join(
        slugs.drop("inside"), unskewed_inputs, ["frame"]
    ).select("identifier", "id", "slug")
    if not hot_keys.isEmpty():
        skewed_sides = [
            materialize(salted_lookup_join(side, hot_keys, ["frame"], "left_semi"))
            for side in (inputs, slugs)
        ]
        candidate_pairs = candidate_pairs.union(
            _join_on_deletion_variants(*skewed_sides)
        )
    # Candidates were matched on hashes only, so verify the edit distance on the actual strings.
    return candidate_pairs.filter(levenshtein("identifier", "slug", 1) == 1).distinct()


def _find_unmatched_values(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``kind, key, identifier`` for the distinct declared values that match no live add-on."""
    values = key_by_declared_kind(lines).select(*JOIN_KEY, "identifier").distinct()
    return values.join(
        distinct_names(live(catalog.addons)), list(JOIN_KEY), "left_anti"
    )


def _explode_frames(df: DataFrame, text_col: str) -> DataFrame:
    """Explode to one row per segment of a slug of ``length`` characters, replacing ``length`` with ``frame, inside``.

    ``frame`` is the blocking key, a hash of the prefix and suffix around the segment; ``inside`` is the text between them.
    """
    length, segment, start, stop = map(col, ("length", "quarter", "start", "stop"))
    bounds = {"start": segment, "stop": segment + 1}
    return (
        df.withColumn("quarter", explode(lit(list(range(_N_FRAMES)))))
        .withColumns(
            {
                name: (length / _N_FRAMES * bound).cast("int")
                for name, bound in bounds.items()
            }
        )
        .filter(start < stop)
        .withColumn(
            "frame",
            xxhash64(
                length, segment, left(text_col, start), right(text_col, length - stop)
            ),
        )
        .withColumn(
            "inside",
            substr(text_col, start + 1, F.length(text_col) - start - (length - stop)),
        )
        .drop("length", "quarter", *bounds)
    )


def _join_on_deletion_variants(inputs: DataFrame, slugs: DataFrame) -> DataFrame:
    """Return ``identifier, id, slug`` for pairs that share a blocking key and whose hashes indicate a single edit.

    Two distinct strings are one edit apart if and only if deleting a character from one yields the
    other, or deleting the same position from both makes them equal.
    """
    inputs = inputs.withColumn("typed", xxhash64("identifier"))
    same_position = col("typed_gap") == col("id_gap")
    either_unmodified = least("typed_gap", "id_gap") == _WHOLE
    matches = salted_many_to_many_join(
        _generate_deletion_variants(inputs, "typed"),
        _generate_deletion_variants(slugs, "id"),
        ["variant"],
    ).filter(same_position | either_unmodified)
    pairs = materialize(matches.select("typed", "id").distinct())
    with_identifiers = salted_lookup_join(
        pairs, inputs.select("typed", "identifier").distinct(), ["typed"]
    )
    with_slugs = salted_lookup_join(
        with_identifiers, slugs.select("id", "slug").distinct(), ["id"], like=pairs
    )
    return with_slugs.select("identifier", "id", "slug")


def _generate_deletion_variants(df: DataFrame, key_col: str) -> DataFrame:
    """Hash each string and each single-character deletion within ``inside``, one row per variant with its ``key_col``.

    The result is materialized; otherwise the optimizer would estimate one row per string and broadcast it.
    """
    deletion_pos = col(f"{key_col}_gap")
    variant_text = concat(
        left("inside", deletion_pos - 1), substr("inside", deletion_pos + 1)
    )
    with_positions = df.withColumn(
        f"{key_col}_gap", explode(sequence(lit(_WHOLE), F.length("inside")))
    )
    return materialize(
        with_positions.select(
            key_col, deletion_pos, xxhash64("frame", variant_text).alias("variant")
        )
    )
