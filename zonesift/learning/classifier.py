"""A naive Bayes classifier over sets of categorical features, with the model stored as a table.

Training is one aggregation and scoring is one join, so neither the examples nor the model have to fit on one
machine. Weights are fixed-point integers, so sums are independent of row order and scores are deterministic.
Each example has a ``domain``, a feature array (``traits``) and a ``label``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    when,
)

from zonesift.operators.joins import skew_join

# Bias feature added to every example. Its weight is the prior log odds.
_PRIOR_FEATURE = ""
_WEIGHT_SCALE = 1_000_000
# Pseudocount that smooths each feature's positive rate towards the base rate.
_SMOOTHING = 20
# Features are correlated (name servers, network and PTR reflect the same provider), so their weights are halved.
_EVIDENCE_WEIGHT = 0.5
_SCORE_BINS = 100_000


def _explode_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "trait", explode(array_append("traits", _PRIOR_FEATURE))
    ).drop("traits")


def train(examples: DataFrame) -> DataFrame:
    """Fit the model, returning counts and a log-odds ``weight`` for each feature seen in at least two examples."""
    by_feature = _explode_features(examples).groupBy("trait")
    counts = by_feature.agg(
        count("*").alias("examples"), count_if("label").alias("positives")
    )
    is_prior = col("trait") == _PRIOR_FEATURE
    base_rate = counts.agg(
        F.max(when(is_prior, expr("(positives + 1) / (examples + 2)")))
    ).scalar()
    prior = log(base_rate / (1 - base_rate))
    smoothed_positives = col("positives") + _SMOOTHING * base_rate
    evidence = (
        log(smoothed_positives / (col("examples") + _SMOOTHING - smoothed_positives))
        - prior
    )
    weight = F.round(
        _WEIGHT_SCALE * when(is_prior, prior).otherwise(_EVIDENCE_WEIGHT * evidence)
    ).cast("long")
    return counts.filter(is_prior | (col("examples") > 1)).withColumn("weight", weight)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``traits`` with a ``score`` between 0 and 1. An empty model scores every example 0.5."""
    weighted = skew_join(
        _explode_features(examples), model.select("trait", "weight"), "trait"
    )
    log_odds = coalesce(F.sum("weight"), lit(0)) / _WEIGHT_SCALE
    return weighted.groupBy(*examples.drop("traits").columns).agg(
        (1 / (1 + exp(-log_odds))).alias("score")
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the ``positives`` and ``negatives`` counts of the labelled examples.

    The AUC is computed from a histogram of scores binned to five decimal places, which bounds its size.
    """
    histogram = predictions.groupBy(
        floor(col("score") * _SCORE_BINS).alias("level")
    ).agg(
        expr("count_if(label) AS positives"), expr("count_if(NOT label) AS negatives")
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    return histogram.withColumn("beaten", negatives_below).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "try_divide(try_divide(sum(positives * beaten), sum(positives)), sum(negatives)) AS area_under_roc",
    )
