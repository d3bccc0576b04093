"""Multinomial naive Bayes implemented with DataFrame joins, so it scales to large vocabularies and label sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclean.operators.frames import union_all
from civiclean.operators.joins import lookup_join, semi_join
from civiclean.workspace import materialize

# Sentinel token appended once to every document. Its count per label is that label's document count.
_PRIOR_TOKEN = ""


def predict_labels(
    train_df: DataFrame,
    df: DataFrame,
    tokens_col: str,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Add the most probable label for each row's array of non-empty tokens, or null if ``train_df`` is empty.

    Uses Laplace (add-one) smoothing and ignores out-of-vocabulary tokens.
    """
    exploded_tokens = F.explode(F.array_append(tokens_col, _PRIOR_TOKEN)).alias("word")
    is_word = F.col("word") != _PRIOR_TOKEN
    token_counts = materialize(
        train_df.select(label_col, exploded_tokens).groupBy(label_col, "word").count()
    )
    vocabulary_size = max(
        token_counts.filter(is_word).select("word").distinct().count(), 1
    )
    smoothed_total = (
        F.sum(F.when(is_word, F.col("count")).otherwise(0)) + vocabulary_size
    )
    log_prior = F.log(F.sum(F.when(~is_word, F.col("count"))))
    label_stats = materialize(
        token_counts.groupBy(label_col).agg(
            log_prior.alias("prior"), F.log(smoothed_total).alias("word_cost")
        )
    )
    # A token never seen with a label has weight log(0 + 1) = 0, so the model needs no row for it.
    model = lookup_join(
        token_counts.filter(is_word), label_stats, [label_col]
    ).withColumn("weight", F.log1p("count"))

    def build_rank_key(weight_sum: Column) -> Column:
        score = weight_sum + F.col("prior") - F.col("known_words") * F.col("word_cost")
        return F.struct((-F.round(score, 9)).alias("cost"), label_col).alias("standing")

    df = materialize(df.withColumn("_text", F.xxhash64(tokens_col)))
    known_tokens = semi_join(
        df.select("_text", tokens_col).distinct().select("_text", exploded_tokens),
        token_counts,
        ["word"],
    )
    known_tokens = known_tokens.withColumn(
        "known_words", F.count_if(is_word).over(Window.partitionBy("_text"))
    )
    by_label = lookup_join(known_tokens, model, ["word"], "inner").groupBy(
        "_text", "known_words", *label_stats.columns
    )

    # Among labels that share no token with a document, the best depends only on its in-vocabulary token count.
    lengths = F.sequence(
        F.lit(0), F.lit(df.agg(F.max(F.size(tokens_col))).first()[0] or 0)
    )
    by_length = label_stats.withColumn("known_words", F.explode(lengths)).groupBy(
        "known_words"
    )
    fallbacks = by_length.agg(F.min(build_rank_key(F.lit(0))).alias("standing"))
    candidates = [
        by_label.agg(build_rank_key(F.sum("weight"))),
        lookup_join(known_tokens.filter(~is_word), fallbacks, ["known_words"]),
    ]
    predictions = (
        union_all(candidates)
        .groupBy("_text")
        .agg(F.min("standing")[label_col].alias(prediction_col))
    )
    return lookup_join(df, predictions, ["_text"]).drop("_text")
