"""Prediction of which add-ons are likely to be blocked, trained on review verdicts.

The model is a logistic regression on an add-on's naming, release and ownership features, and on
the verdicts for its owners' other add-ons.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, log1p

from addonkeys.functions.addons import is_live
from addonkeys.learning.holdout import assign_split
from addonkeys.operators.ownership import ownership_edges
from addonkeys.operators.webextensions import webextension_coverage
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

# SQL expression for each feature, evaluated per add-on. Nulls are imputed as 0.
FEATURES = {
    "is_live": "is_live",
    "guid_is_uuid": "startswith(guid, '{')",
    "guid_has_no_name": "startswith(guid, '@')",
    "slug_is_blank": "slug IS NULL OR slug = ''",
    "slug_ends_in_digit": "right(slug, 1) BETWEEN '0' AND '9'",
    "slug_length": "log1p(length(slug))",
    "has_no_version": "n_versions = 0",
    "versions": "log1p(n_versions)",
    "files_per_version": "try_divide(n_files, n_versions)",
    "webextension_share": "try_divide(n_wx_versions, n_versions)",
    "latest_is_webextension": "latest_is_wx",
    "has_no_owner": "n_owners IS NULL",
    "owners": "log1p(n_owners)",
    "smallest_portfolio": "log1p(smallest_portfolio)",
    "largest_portfolio": "log1p(largest_portfolio)",
    "best_owner_record": "best_record",
    "worst_owner_record": "worst_record",
}

# Smooth each owner's block rate with this many pseudo-observations at the overall base rate.
_PRIOR_WEIGHT = 2.0

# Floating-point sums across partitions vary slightly between runs, so round the weights for reproducibility.
_WEIGHT_DIGITS = 5


def predict_block_risk(catalog: Catalog, verdicts: DataFrame) -> DataFrame:
    """Return ``id, split, blocked, risk`` for every add-on, where ``risk`` is the predicted block probability.

    ``verdicts`` has one ``addon_id, blocked`` row per reviewed add-on. Only verdicts in the
    ``train`` split are used to build features and fit the model.
    """
    addons = materialize(
        catalog.addons.join(
            verdicts.selectExpr("addon_id AS id", "blocked"), "id", "left"
        )
        .withColumn("split", assign_split("id", "blocked"))
        .withColumn("label", F.expr("IF(split = 'train', int(blocked), NULL)"))
    )
    n_train, n_blocked = addons.selectExpr(
        "count(label)", "zeroifnull(sum(label))"
    ).first()
    base_rate = (n_blocked + 1) / (n_train + 2)
    if n_blocked in (0, n_train):
        return addons.select("id", "split", "blocked", lit(base_rate).alias("risk"))

    enriched_addons = (
        webextension_coverage(addons, catalog)
        .join(_build_owner_features(addons, catalog, base_rate), "id", "left")
        .withColumn("is_live", is_live())
    )
    feature_exprs = [
        f"zeroifnull(double({expr})) AS {name}" for name, expr in FEATURES.items()
    ]
    examples = materialize(
        enriched_addons.selectExpr("id", "split", "blocked", "label", *feature_exprs)
    )
    return examples.select(
        "id", "split", "blocked", _fit(examples.filter("split = 'train'")).alias("risk")
    )


def held_out_auc(predictions: DataFrame) -> dict[str, float | None]:
    """Return ``n_test`` and the exact ROC ``auc`` on the test split. ``auc`` is None unless both classes occur."""
    test_predictions = predictions.filter("split = 'test'").selectExpr(
        "double(blocked) AS label", "risk"
    )
    n_test, n_blocked = test_predictions.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return {
        "n_test": n_test,
        "auc": evaluator.evaluate(test_predictions) if 0 < n_blocked < n_test else None,
    }


def _build_owner_features(
    addons: DataFrame, catalog: Catalog, base_rate: float
) -> DataFrame:
    """Return each owned add-on's owner count and its owners' min and max portfolio size and log odds ratio.

    The ratio compares the odds of a block among the owner's add-ons with the overall odds. It leaves
    out the add-on's own verdict to avoid target leakage and keep training consistent with inference.
    """
    edges = materialize(ownership_edges(catalog, addons.select("id", "label")))
    owner_stats = edges.groupBy("user_id").agg(
        count("*").alias("n_owned"),
        F.expr("count_if(label = 1) AS n_blocked"),
        F.expr("count_if(label = 0) AS n_cleared"),
    )
    scaled_blocked = F.expr("n_blocked - int(label <=> 1)") / (
        _PRIOR_WEIGHT * base_rate
    )
    scaled_cleared = F.expr("n_cleared - int(label <=> 0)") / (
        _PRIOR_WEIGHT * (1 - base_rate)
    )
    log_odds_ratio = log1p(scaled_blocked) - log1p(scaled_cleared)
    return (
        salted_lookup_join(edges, owner_stats, ["user_id"])
        .groupBy("id")
        .agg(
            count("*").alias("n_owners"),
            F.min("n_owned").alias("smallest_portfolio"),
            F.max("n_owned").alias("largest_portfolio"),
            F.min(log_odds_ratio).alias("best_record"),
            F.max(log_odds_ratio).alias("worst_record"),
        )
    )


def _fit(train: DataFrame) -> Column:
    """Train the model and return it as an expression over the feature columns."""
    vectors = train.select("label", array_to_vector(array(*FEATURES)).alias("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    log_odds = lit(round(model.intercept, _WEIGHT_DIGITS))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        log_odds += round(weight, _WEIGHT_DIGITS) * col(name)
    return 1 / (1 + exp(-log_odds))
