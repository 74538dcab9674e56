"""Tests that the models are accurate on held-out data and that test labels do not leak into training."""

import pytest
from pyspark.sql.functions import expr

from addonkeys import FORMATS, Catalog
from addonkeys.learning.block_risk import held_out_auc, predict_block_risk
from addonkeys.learning.list_kind import predict_list_kinds
from addonkeys.plans.estimates import (
    expansion_review_queue,
    learn_block_risk,
    learn_list_kind,
)
from addonkeys.plans.ownership_sql import EXPANSION_PROVENANCE
from addonkeys.sources.tables import read_lines, read_table
from tests.support import at, as_multiset, report, run_sql, table, collect_tuples


def test_list_kind_model_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = learn_list_kind(spark, sample_dir, str(tmp_path))
    is_correct = [
        declared == predicted
        for _, split, declared, predicted in collect_tuples(predictions)
        if split == "test"
    ]
    assert len(is_correct) >= 100 and sum(is_correct) / len(is_correct) >= 0.9
    assert report(tmp_path) == {
        "n_test": len(is_correct),
        "accuracy": pytest.approx(sum(is_correct) / len(is_correct)),
    }

    relabel_expr = expr("IF(list_id % 5 = 0, 'slug', input_kind)")
    relabelled_lines = read_lines(spark, sample_dir).withColumn(
        "input_kind", relabel_expr
    )
    new_predictions = predict_list_kinds(
        relabelled_lines, Catalog.from_parquet(spark, sample_dir)
    )
    assert as_multiset(
        new_predictions.select("list_id", "predicted_kind")
    ) == as_multiset(predictions.select("list_id", "predicted_kind"))


def test_only_non_empty_lists_with_one_declared_kind_are_labelled(
    spark, awkward_dir, as_if_large
):
    predictions = {
        row[0]: row[1:] for row in collect_tuples(learn_list_kind(spark, awkward_dir))
    }
    assert 3 not in predictions
    assert [predictions[n][:2] for n in (1, 12, 50, 51)] == [
        ("unlabelled", None)
    ] * 2 + [("test", "slug"), ("train", "slug")]
    assert {row[2] for row in predictions.values()} <= set(FORMATS)


@pytest.mark.parametrize(
    "declared, expected", [("auto", list(FORMATS)), ("slug", ["slug"] * 4)]
)
def test_list_kind_model_handles_unlabelled_or_single_class_data(
    spark, catalog, declared, expected
):
    values = ["1", "@a", "a", "15"]
    lines = table(
        spark,
        "identifier_lines",
        [(n, 1, declared, value, at()) for n, value in enumerate(values)],
    )
    assert [
        row[3] for row in sorted(collect_tuples(predict_list_kinds(lines, catalog)))
    ] == expected


def test_block_risk_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = learn_block_risk(spark, sample_dir, str(tmp_path))
    test_rows = collect_tuples(
        predictions.filter("split = 'test'").select("blocked", "risk")
    )
    blocked_risks, cleared_risks = (
        [risk for blocked, risk in test_rows if blocked == verdict]
        for verdict in (True, False)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in blocked_risks for neg in cleared_risks
    ]
    assert len(test_rows) >= 200 and sum(pair_scores) / len(pair_scores) >= 0.72
    assert report(tmp_path) == {
        "n_test": len(test_rows),
        "auc": pytest.approx(sum(pair_scores) / len(pair_scores)),
    }

    verdicts = read_table(spark, sample_dir, "addon_verdicts")
    flipped_verdicts = verdicts.withColumn(
        "blocked", expr("blocked != (addon_id % 5 = 0)")
    )
    new_predictions = predict_block_risk(
        Catalog.from_parquet(spark, sample_dir), flipped_verdicts
    )
    assert as_multiset(new_predictions.select("id", "risk")) == as_multiset(
        predictions.select("id", "risk")
    )


def test_block_risk_model_scores_all_addons_including_edge_cases(
    spark, awkward_dir, as_if_large
):
    predictions = learn_block_risk(spark, awkward_dir)
    assert as_multiset(predictions.select("id")) == as_multiset(
        read_table(spark, awkward_dir, "addons").select("id")
    )
    assert all(0 < row[3] < 1 for row in collect_tuples(predictions))


def test_review_queue_lists_all_undecided_expanded_addons_by_descending_risk(
    spark, awkward_dir
):
    queue = collect_tuples(expansion_review_queue(spark, awkward_dir))
    undecided_query = f"FROM ({EXPANSION_PROVENANCE}) ANTI JOIN addon_verdicts ON addon_id = id AND blocked IS NOT NULL"
    assert as_multiset(
        [(addon, *provenance) for addon, _, *provenance in queue]
    ) == as_multiset(run_sql(undecided_query, awkward_dir))
    risks = [row[1] for row in queue]
    assert risks == sorted(risks, reverse=True) and risks[0] > risks[-1]


def test_single_class_training_labels_yield_constant_risk(spark, catalog):
    verdicts = table(
        spark, "addon_verdicts", [(1, False), (2, False), (5, True), (99, True)]
    )
    predictions = predict_block_risk(catalog, verdicts)
    assert as_multiset(predictions.select("risk")) == {(0.25,): 10}


def test_auc_is_exact_for_many_distinct_scores(spark):
    columns = [
        "'test' AS split",
        "pmod(hash(id), 6000) < id AS blocked",
        "id / 6000 AS risk",
    ]
    predictions = spark.range(6_000).selectExpr(*columns)
    ranks = [
        rank
        for rank, (_, blocked, _) in enumerate(collect_tuples(predictions))
        if blocked
    ]
    u_statistic = sum(ranks) - sum(range(len(ranks)))
    assert held_out_auc(predictions)["auc"] == pytest.approx(
        u_statistic / (len(ranks) * (6_000 - len(ranks))), rel=1e-12
    )
