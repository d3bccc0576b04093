"""Imputation and clustering models for deprivation scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import true_condition_names
from civiclean.functions.flags import SCORE_RANGE, VALID
from civiclean.functions.numbers import clamp, fit
from civiclean.functions.recovery import fill_missing
from civiclean.operators.duplicates import rows_with_unique_key
from civiclean.operators.kmeans import cluster_points
from civiclean.operators.moments import Gaussian, Moments, ridge_estimate
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.dataset import RAW, Dataset
from civiclean.sources.schemas import SUBSCORES
from civiclean.workspace import materialize

NUM_CLUSTERS = 5
# Noise floor for each sub-score in the joint model, in score points.
SCORE_NOISE = 0.1

_FEATURES = [f"{name}_feature" for name in SUBSCORES]


def _with_features(scores: DataFrame) -> DataFrame:
    """Add a feature column per sub-score, clamped to the valid range so that an outlier cannot skew a model."""
    return scores.withColumns(
        {
            feature: clamp(name, *SCORE_RANGE)
            for feature, name in zip(_FEATURES, SUBSCORES)
        }
    )


def learn_missing_imd_score(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Estimate missing or invalid overall scores using ridge regression on the ten sub-scores."""
    scores = _with_features(Dataset(spark, source, layer).deprivation)
    is_valid = F.col("imd_score_quality_flag") == VALID
    estimate = ridge_estimate(scores.filter(is_valid), _FEATURES, "overall_imd_score")
    return (
        scores.filter(~is_valid)
        .select(
            "council_id",
            "reference_year",
            "imd_score_quality_flag",
            estimate.alias("estimated_score"),
        )
        .withColumn("estimated_score", clamp("estimated_score", *SCORE_RANGE))
    )


def impute_subscores_jointly(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Impute each missing sub-score with its conditional mean given the row's other sub-scores.

    The means come from a multivariate Gaussian that is refitted on its own estimates until convergence.
    Observed values are unchanged, and ``imputed_columns`` lists the columns that were imputed.
    """
    observed = Dataset(spark, source, layer).deprivation.select(
        "council_id", "reference_year", *SUBSCORES
    )
    scores = _with_features(observed)
    model = Gaussian.fit(Moments.of(scores, _FEATURES), SCORE_NOISE)
    imputed_scores = []
    for index, name in enumerate(SUBSCORES):
        estimate = fit(
            clamp(F.get("expected", index), *SCORE_RANGE), scores.schema[name].dataType
        )
        imputed_scores.append(fill_missing(name, estimate).alias(name))
    imputed_columns = true_condition_names(
        {name: F.isnull(name) for name in SUBSCORES}
    ).alias("imputed_columns")
    return model.with_expected(scores, "expected").select(
        "council_id", "reference_year", *imputed_scores, imputed_columns
    )


def cluster_deprivation_profiles(
    spark: SparkSession, source: str, seed: int = 0, layer: str = RAW
) -> DataFrame:
    """Cluster councils into five peer groups using k-means on their sub-scores, excluding duplicated councils.

    Missing sub-scores are imputed with the column mean. ``distance`` is the distance to the cluster centroid.
    """
    scores = rows_with_unique_key(
        Dataset(spark, source, layer).deprivation, COUNCIL_KEY
    )
    features = materialize(_with_features(scores).select("council_id", *_FEATURES))
    # Round so that floating-point error cannot turn the mean of identical scores into a distinct point.
    means = (
        features.agg(
            *[F.zeroifnull(F.round(F.avg(name), 10)).alias(name) for name in _FEATURES]
        )
        .first()
        .asDict()
    )
    points = features.fillna(means).select(
        "council_id", F.array(*_FEATURES).alias("point")
    )
    clustered = cluster_points(points, "point", NUM_CLUSTERS, seed)
    return clustered.select(
        "council_id", F.col("cluster").alias("peer_group"), "distance"
    )
