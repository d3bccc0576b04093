"""Tests for the statistical operators against naive reference implementations."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclean.operators import effects, kmeans, moments
from civiclean.operators.clipping import sigma_clip
from civiclean.operators.effects import fit_additive
from civiclean.operators.frames import create_literal_df
from civiclean.operators.moments import Gaussian, Moments
from civiclean.operators.rule_mining import suggest_rules
from civiclean.operators.sampling import sample_per_stratum
from tests.support import assert_same_rows


def reference_sigma_clip(tenths: list[int]) -> tuple:
    inliers, iterations = tenths, 0
    while True:
        count, total = len(inliers), sum(inliers)
        threshold = 9 * (count * sum(x * x for x in inliers) - total**2)
        remaining = [x for x in inliers if (count * x - total) ** 2 <= threshold]
        if len(remaining) == count:
            return (
                iterations,
                count,
                len(tenths) - count,
                Decimal(min(inliers)) / 10,
                Decimal(max(inliers)) / 10,
                total / count / 10,
            )
        inliers, iterations = remaining, iterations + 1


def test_sigma_clip_is_exact_when_bounds_fall_inside_blocks(spark):
    rng = random.Random(4)
    groups = {
        "heavy tails": [
            int(1000 * rng.paretovariate(1)) * rng.choice([1, 1, -1])
            for _ in range(3000)
        ],
        "large and close": [-(10**9) + int(rng.gauss(0, 20_000)) for _ in range(2000)],
        "exactly three deviations out": [0] * 9 + [100],
        "single": [7],
    }
    rows = [(name, Decimal(x) / 10) for name, tenths in groups.items() for x in tenths]
    df = create_literal_df(
        spark,
        [*rows, ("single", None), (None, Decimal(1))],
        "name string, value decimal(10,1)",
    )
    assert_same_rows(
        sigma_clip(df, "name", "value"),
        [(name, *reference_sigma_clip(groups[name])) for name in groups],
    )


@pytest.mark.parametrize("coupled_levels", [effects.COUPLED_LEVELS, 2])
def test_additive_fit_matches_weighted_least_squares(
    spark, monkeypatch, coupled_levels
):
    monkeypatch.setattr(effects, "COUPLED_LEVELS", coupled_levels)
    rng = random.Random(6)
    keys = sorted(
        {
            (f"c{rng.randint(0, 12)}", rng.choice("xy"), rng.randint(1, 3))
            for _ in range(90)
        }
    )
    keys += [("apart", "q", 9), ("apart", None, 9), ("c1", "rare", 1)]
    cells = [
        (*key, 500 if key[0] == "c0" else rng.randint(1, 3), rng.gauss(10, 2))
        for key in keys
    ]
    levels = list({(factor, level) for key in keys for factor, level in enumerate(key)})
    design_matrix = np.array(
        [[key[factor] == level for factor, level in levels] for key in keys],
        dtype=float,
    )
    sqrt_weights = np.sqrt([cell[3] for cell in cells])
    values = np.array([cell[4] for cell in cells])
    fitted = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], values * sqrt_weights, rcond=1e-10
        )[0]
    )

    df = create_literal_df(
        spark, cells, "council string, kind string, year int, weight long, value double"
    )
    actual = fit_additive(df, "council", ["kind", "year"])
    assert_same_rows(
        actual, [(*cell, fit) for cell, fit in zip(cells, fitted.tolist())]
    )


def test_gaussian_fit_handles_values_missing_at_random(spark):
    samples = np.random.default_rng(1).multivariate_normal(
        [10, 20], [[4, 5], [5, 9]], 4000
    )
    rows = [(x, None if x > 10 else y) for x, y in samples.tolist()] + [(None, None)]
    df = create_literal_df(spark, rows, "x double, y double")
    model = Gaussian.fit(Moments.of(df, ["x", "y"]), noise=0.01)
    assert model.mean == pytest.approx([10, 20], abs=0.2)
    assert model.covariance == pytest.approx(np.array([[4, 5], [5, 9]]), rel=0.1)
    slope = model.covariance[0, 1] / model.covariance[0, 0]
    for x, y, imputed in model.with_expected(df, "expected").collect():
        x = model.mean[0] if x is None else x
        assert imputed == pytest.approx(
            [x, y or model.mean[1] + slope * (x - model.mean[0])]
        )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_kmeans_has_no_empty_clusters_and_groups_identical_points(spark, distinct):
    points_df = create_literal_df(
        spark, [([float(n % distinct), 1.0],) for n in range(30)], "point array<double>"
    )
    assignments = (
        kmeans.cluster_points(points_df, "point", 5)
        .select("point", "cluster")
        .distinct()
        .collect()
    )
    assert len(assignments) == distinct
    assert {row.cluster for row in assignments} == set(range(min(distinct, 5)))


def test_kmeans_recovers_from_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: np.array([[0.0], [1.0], [-500.0]])
    )
    points_df = create_literal_df(
        spark, [([float(x)],) for x in (0, 1, 50, 51, 100, 101)], "point array<double>"
    )
    assert [
        row.distance for row in kmeans.cluster_points(points_df, "point", 3).collect()
    ] == [0.5] * 6


def test_stratified_sample_ignores_row_order_and_weights_duplicates_equally(spark):
    rows = (
        [("large", -1)] * 3000
        + [("large", n) for n in range(6000)]
        + [("small", 1), ("small", 1), (None, None)]
    )

    def collect_sample(rows: list, seed: int) -> list:
        return sample_per_stratum(
            create_literal_df(spark, rows, "grade string, n int"), "grade", 600, seed
        ).collect()

    sampled = collect_sample(rows, seed=1)
    assert_same_rows(collect_sample(rows[::-1], seed=1), sampled)
    assert set(collect_sample(rows, seed=2)) != set(sampled)
    stratum_counts = Counter((row.grade, row.stratum_rows) for row in sampled)
    assert stratum_counts == {("large", 9000): 600, ("small", 2): 2, (None, 1): 1}
    assert sorted(row.sample_no for row in sampled if row.grade == "large") == list(
        range(1, 601)
    )
    assert not Counter((row.grade, row.n) for row in sampled) - Counter(rows)
    bucket_counts = Counter(row.n // 3000 for row in sampled if row.grade == "large")
    assert all(160 <= bucket_counts[bucket] <= 240 for bucket in (-1, 0, 1))


def test_stratified_sample_supports_large_sample_size(spark, as_if_large):
    sampled = sample_per_stratum(
        spark.range(5000).withColumn("grade", F.lit("a")), "grade", 1500
    ).collect()
    assert sorted(row.sample_no for row in sampled) == list(range(1, 1501))
    assert len({row.id for row in sampled}) == 1500


def test_gaussian_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(moments, "MAX_ITERATIONS", 2)
    df = create_literal_df(
        spark, [(1.0, 2.0), (2.0, 5.0), (3.0, 5.0), (9.0, None)], "x double, y double"
    )
    with pytest.raises(ArithmeticError, match="settle"):
        Gaussian.fit(Moments.of(df, ["x", "y"]), noise=0.01)


def test_suggested_rule_lists_all_frequent_labels(spark):
    labels = [f"Label {number}" for number in range(30)]
    df = create_literal_df(
        spark,
        [(label,) for label in [*labels * 10, "LABEL 1", "LABEL 1", "typo"]],
        "label string",
    )
    (rule,) = suggest_rules(df).filter("rule_kind = 'labels'").collect()
    assert all(f"'{label}'" in rule.rule for label in labels)
    assert rule.violations == 3


def test_labels_cannot_inject_sql(spark):
    df = create_literal_df(
        spark, [("${env:HOME}",), ("') OR true --\\",)] * 10, "label string"
    )
    (rule,) = suggest_rules(df).filter("rule_kind = 'labels'").collect()
    assert (rule.rows_checked, rule.violations) == (20, 0)


def test_moments_rejects_too_many_columns_before_collect(spark):
    wide_df = spark.range(1).select(*[F.lit(1.0).alias(f"c{n}") for n in range(13)])
    with pytest.raises(ValueError, match="at most 12"):
        Moments.of(wide_df, wide_df.columns)
