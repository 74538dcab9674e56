"""Predict a list's kind with a classifier trained on lists whose senders declared one.

The rule in :func:`addonkeys.detect_kind` fails on a single non-matching line and cannot distinguish
user ids from add-on ids. Here each value is categorized by its format and its catalog matches.
Naive Bayes learns how often each category occurs in lists of each kind.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from addonkeys.functions.identifiers import FORMATS
from addonkeys.learning.holdout import assign_split
from addonkeys.operators.matching import addon_names, key_by_inferred_kind
from addonkeys.operators.partitioning import drop_blank
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

# The SQL predicate for each count feature. Every non-blank value matches exactly one.
FEATURES = {
    "addon_number": "kind = 'id' AND is_id AND NOT is_user_id",
    "user_number": "kind = 'id' AND is_user_id AND NOT is_id",
    "either_number": "kind = 'id' AND is_id AND is_user_id",
    "slug_number": "kind = 'id' AND NOT (is_id OR is_user_id) AND is_slug",
    "unknown_number": "kind = 'id' AND NOT (is_id OR is_user_id OR is_slug)",
    "known_guid": "kind != 'id' AND is_guid",
    "known_slug": "kind != 'id' AND is_slug AND NOT is_guid",
    "unknown_guid": "kind = 'guid' AND NOT (is_guid OR is_slug)",
    "unknown_text": "kind = 'slug' AND NOT (is_guid OR is_slug)",
}

# The vote expression for each kind, used when there is no training data.
_FALLBACK_VOTES = {
    "id": "addon_number + either_number + unknown_number",
    "guid": "known_guid + unknown_guid",
    "slug": "known_slug + slug_number + unknown_text",
    "user_id": "2 * user_number",
}


def predict_list_kinds(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``list_id, split, declared_kind, predicted_kind`` for each list with a non-blank value.

    A list is labelled if all its lines declare the same one of the four formats. The model is
    fitted on the ``train`` split only.
    """
    labelled = _build_count_features(lines, catalog).join(
        _get_declared_kinds(lines), "list_id"
    )
    lists = materialize(
        labelled.withColumn("split", assign_split("list_id", "declared_kind"))
    )
    train_labels = (
        lists.filter("split = 'train'").select("declared_kind").distinct().collect()
    )
    kinds = sorted(row.declared_kind for row in train_labels)
    predictions = _fit_and_predict(lists, kinds) if kinds else _predict_by_vote(lists)
    return predictions.select("list_id", "split", "declared_kind", "predicted_kind")


def held_out_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return ``n_test`` and ``accuracy`` for the test split. Accuracy is ``None`` if the split is empty."""
    test_results = predictions.filter("split = 'test'").selectExpr(
        "int(predicted_kind = declared_kind) AS is_right"
    )
    return (
        test_results.selectExpr("count(*) AS n_test", "avg(is_right) AS accuracy")
        .first()
        .asDict()
    )


def _build_count_features(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the distinct values per list that match each predicate in :data:`FEATURES`."""
    names = union_all(
        addon_names(catalog.addons), addon_names(catalog.ownership, ["user_id"])
    )
    catalog_flags = names.groupBy("key").agg(
        *[bool_or(col("kind") == kind).alias(f"is_{kind}") for kind in FORMATS]
    )
    keyed_lines = key_by_inferred_kind(drop_blank(lines)).select(
        "list_id", "kind", "key"
    )
    return (
        salted_lookup_join(
            keyed_lines.distinct(), catalog_flags, ["key"], "left", like=keyed_lines
        )
        .fillna(False)
        .groupBy("list_id")
        .agg(
            *[
                expr(f"count_if({predicate}) AS {feature}")
                for feature, predicate in FEATURES.items()
            ]
        )
    )


def _get_declared_kinds(lines: DataFrame) -> DataFrame:
    unanimous_kinds = [
        when(bool_and(col("input_kind") == kind), kind) for kind in FORMATS
    ]
    return lines.groupBy("list_id").agg(
        coalesce(*unanimous_kinds).alias("declared_kind")
    )


def _fit_and_predict(lists: DataFrame, kinds: list[str]) -> DataFrame:
    label = array_position(lit(kinds), col("declared_kind")) - 1
    examples = lists.withColumn(
        "features", array_to_vector(array(*FEATURES).cast("array<double>"))
    )
    model = NaiveBayes().fit(
        examples.filter("split = 'train'").withColumn("label", label)
    )
    return model.transform(examples).withColumn(
        "predicted_kind", lit(kinds)[col("prediction").cast("int")]
    )


def _predict_by_vote(lists: DataFrame) -> DataFrame:
    votes = [
        struct(expr(vote_expr).alias("n"), lit(kind).alias("kind"))
        for kind, vote_expr in _FALLBACK_VOTES.items()
    ]
    return lists.withColumn("predicted_kind", greatest(*votes)["kind"])
