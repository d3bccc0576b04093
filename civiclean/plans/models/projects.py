"""Project register models, each trained on earlier projects and applied to the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.text import firm_key, words
from civiclean.operators.duplicates import rows_with_unique_key
from civiclean.operators.joins import lookup_join
from civiclean.operators.naive_bayes import predict_labels
from civiclean.plans.cleaning.projects import PROJECT_KEY
from civiclean.plans.dataset import RAW, Dataset
from civiclean.workspace import materialize

# Feature hashing fixes the size of the delay model regardless of project type cardinality.
NUM_HASH_FEATURES = 4096
# Shrinks each contractor effect towards the mean. The effect gets half weight at about twenty projects.
RECORD_SHRINKAGE = 5


def _projects_with_unique_key(dataset: Dataset) -> DataFrame:
    return rows_with_unique_key(dataset.flagged_projects, PROJECT_KEY)


def learn_project_type(
    spark: SparkSession, source: str, train_before: int = 2023, layer: str = RAW
) -> DataFrame:
    """Predict the type of recent or unlabelled projects from their tokenised names.

    A naive Bayes model is trained on labelled projects that start before ``train_before``. ``known_type`` is
    returned so that accuracy can be evaluated on later projects.
    """
    is_training = F.isnotnull("project_type") & (F.year("start_date") < train_before)
    projects = materialize(
        _projects_with_unique_key(Dataset(spark, source, layer))
        .dropna(subset="project_name")
        .select(
            "project_id",
            F.lower("project_type").alias("known_type"),
            words("project_name").alias("words"),
            F.equal_null(is_training, F.lit(True)).alias("training"),
        )
    )
    scoring_df = projects.filter("NOT training")
    predictions = predict_labels(
        projects.filter("training"), scoring_df, "words", "known_type", "predicted_type"
    )
    return predictions.select("project_id", "known_type", "predicted_type")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def predict_project_delay(
    spark: SparkSession, source: str, train_before: int = 2022, layer: str = RAW
) -> DataFrame:
    """Predict the probability that each recent project finishes late, using features known at its start.

    Logistic regression on type and budget gives the baseline log-odds. These are adjusted by a contractor effect,
    which measures how much more often the contractor's earlier projects were late than the regression predicts.
    """
    projects = materialize(
        _projects_with_unique_key(Dataset(spark, source, layer)).select(
            "project_id",
            F.when(F.col("status") == "Completed", F.col("delay_months") > 0).alias(
                "was_late"
            ),
            (F.year("start_date") < train_before).alias("early"),
            F.lower("project_type").alias("kind"),
            F.log("budget_gbp").alias("log_budget"),
            firm_key("contractor").alias("firm"),
        )
    ).dropna(subset=["early", "kind", "log_budget"])
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=["kind", "log_budget"],
        outputCol="features",
    )
    features_df = hasher.transform(projects).withColumn(
        "label", F.col("was_late").cast("double")
    )
    training_df = features_df.filter("early AND label IS NOT NULL")
    scoring_df = features_df.filter("NOT early")
    if training_df.select("label").distinct().count() < 2:
        return scoring_df.select(
            "project_id", "was_late", F.lit(None).cast("double").alias("risk")
        )

    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
    log_odds = vector_to_array("rawPrediction")[1]
    baseline_prob = _sigmoid(log_odds)
    firm_effect = F.sum(F.col("label") - baseline_prob) / (
        F.sum(baseline_prob * (1 - baseline_prob)) + RECORD_SHRINKAGE
    )
    firm_effects_df = (
        model.transform(training_df).groupBy("firm").agg(firm_effect.alias("record"))
    )
    risk = _sigmoid(log_odds + F.zeroifnull("record")).alias("risk")
    return lookup_join(model.transform(scoring_df), firm_effects_df, ["firm"]).select(
        "project_id", "was_late", risk
    )
