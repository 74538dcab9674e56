import random

import numpy as np
import pyarrow as pa
import pytest

from addonkeys.llm.quality import (
    Statistics,
    fit_quality,
    measure,
    score_quality,
    text_statistics,
)
from addonkeys.llm.rules import fit_rules
from addonkeys.runtime.scratch import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import frame, physical_plan, collect_tuples

# Transformations that generate low-quality text for the tests.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text[:30]}\n" * 20,
]


def test_statistics_match_hand_computed_values():
    stats = measure(b"Go go now.\nGo go now.\n\n# 12")
    assert (stats.n_bytes, stats.n_words, stats.n_lines) == (27, 8, 3)
    assert (
        stats.upper_share,
        stats.symbol_share,
        stats.repeated_line_share,
    ) == pytest.approx((2 / 27, 1 / 27, 1 / 3))
    assert (
        stats.top_word_share,
        stats.doubled_word_share,
        stats.distinct_word_share,
    ) == (4 / 8, 2 / 8, 4 / 8)
    assert measure(b"") == (0,) * len(Statistics._fields)


def test_rule_model_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).random((2_000, 4))
    labels = ((features[:, 0] > 0.5) & (features[:, 1] <= 0.4)).astype(float)
    model = fit_rules(features[:1_500], labels[:1_500], "abcd")
    assert 0 < len(model.weights) < 30
    assert "a > 0.5" in str(model)
    columns = dict(zip("abcd", features[1_500:].T))
    log_odds = model.intercept + sum(
        weight
        * np.all(
            [(columns[name] > threshold) == above for name, above, threshold in rule],
            axis=0,
        )
        for rule, weight in model.weights.items()
    )
    scores = (
        spark.createDataFrame(pa.table(columns))
        .select(model.probability())
        .toArrow()[0]
        .to_numpy()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores > 0.5) == labels[1_500:]) > 0.98


def test_classifies_held_out_text_quality_despite_label_noise(spark):
    rng = random.Random(0)
    true_labels = [int(rng.random() > 0.25) for _ in range(600)]
    transforms = [
        str if is_clean else rng.choice(TEXT_CORRUPTIONS) for is_clean in true_labels
    ]
    texts = [
        transform(generate_text(i, rng.randint(30, 200)))
        for i, transform in enumerate(transforms)
    ]
    edge_cases = [
        (None, "no id"),
        (600, None),
        (601, ""),
        (601, ""),
        (602, generate_text(0, 100_000)),
    ]
    noisy_labels = [
        (i, is_clean ^ (i % 30 == 0)) for i, is_clean in enumerate(true_labels[:400])
    ]
    noisy_labels += [(1, None), (None, 1), (2, 7), (999, 0)]
    stats_df = materialize(
        text_statistics(documents(spark, [*enumerate(texts), *edge_cases]))
    )
    labels_df = frame(spark, noisy_labels * 2, doc_id="bigint", quality="int")
    model = fit_quality(stats_df, labels_df, max_rows=300)
    assert model == fit_quality(stats_df.repartition(5), labels_df, max_rows=300)
    scored_df = score_quality(stats_df, model)
    rows = collect_tuples(scored_df)
    assert len(rows) == 605 and all(0 < score < 1 for _, score in rows)
    assert (
        np.mean([(dict(rows)[i] >= 0.5) == true_labels[i] for i in range(400, 600)])
        > 0.97
    )
    assert "Python" not in physical_plan(scored_df)


@pytest.mark.parametrize(
    "records, labels, scores",
    [([], [], []), ([(1, "a")], [], [0.5]), ([(1, "a")], [(1, 1)], [2 / 3])],
)
def test_falls_back_to_prior_with_too_few_labels(spark, records, labels, scores):
    stats_df = text_statistics(documents(spark, records))
    model = fit_quality(stats_df, frame(spark, labels, doc_id="bigint", quality="int"))
    assert [
        score for _, score in collect_tuples(score_quality(stats_df, model))
    ] == pytest.approx(scores)
