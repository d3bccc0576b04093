"""Test the ML jobs against reference implementations, held-out values and injected errors."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclean.plans.dataset import Dataset
from civiclean.plans.models import deprivation, projects, spending
from civiclean.plans.profiling.columns import suggest_quality_rules
from civiclean.plans.repairs.spending import WRONG_UNITS, repair_budget_units
from civiclean.plans.repairs.statuses import infer_statuses
from civiclean.sources.schemas import SUBSCORES
from tests.support import assert_same_rows, run_spec, write_tables


@pytest.fixture(params=["typical_source", "awkward_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def run_spec_as_pandas(source: str, spec_name: str) -> pd.DataFrame:
    return run_spec(source, spec_name).to_pandas()


def clip_subscores(scores: pd.DataFrame) -> pd.DataFrame:
    return scores[list(SUBSCORES)].astype(float).clip(0, 100)


def index_by_unique_key(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return df.dropna(subset=key).drop_duplicates(key, keep=False).set_index(key)


def starts_before(df: pd.DataFrame, year: int) -> pd.Series:
    return df["start_date"].map(
        lambda start_date: start_date is not None and start_date.year < year
    )


def test_missing_score_estimates_match_ridge_regression(spark, source):
    scores = run_spec_as_pandas(source, "clean_deprivation")
    is_valid = scores["imd_score_quality_flag"] == "Valid"
    features = (
        clip_subscores(scores)
        .fillna(clip_subscores(scores[is_valid]).mean())
        .assign(intercept=1.0)
    )
    ridge_matrix = np.vstack([features[is_valid], np.eye(11)[:10]])
    weights = np.linalg.lstsq(
        ridge_matrix, [*scores["overall_imd_score"][is_valid].astype(float), *[0] * 10]
    )[0]
    expected = zip(
        scores["council_id"][~is_valid], (features[~is_valid] @ weights).clip(0, 100)
    )
    estimated_df = deprivation.learn_missing_imd_score(spark, source)
    assert_same_rows(estimated_df.select("council_id", "estimated_score"), expected)


def test_joint_imputation_outperforms_mean_on_masked_subscores(
    spark, larger_source, tmp_path
):
    actual = (
        clip_subscores(run_spec_as_pandas(larger_source, "clean_deprivation"))
        .dropna()
        .reset_index(drop=True)
    )
    mask = np.random.default_rng(0).random(actual.shape) < 0.15
    rows = (
        actual.astype(str)
        .mask(mask, None)
        .assign(council_id=actual.index.astype(str))
        .to_dict("records")
    )
    imputed = deprivation.impute_subscores_jointly(
        spark, write_tables(tmp_path, deprivation_score=rows)
    ).toPandas()
    imputed = imputed.set_index(imputed["council_id"].astype(int)).sort_index()
    errors = (clip_subscores(imputed) - actual).to_numpy()
    assert not errors[~mask].any()
    assert (errors[mask] ** 2).mean() < 0.5 * actual.var().mean()
    assert imputed["imputed_columns"].tolist() == [
        ",".join(actual.columns[row_mask]) for row_mask in mask
    ]


def test_imputation_fills_nulls_within_range_and_preserves_existing_subscores(
    spark, awkward_source
):
    imputed_rows = deprivation.impute_subscores_jointly(spark, awkward_source).collect()
    original_rows = []
    for row in imputed_rows:
        imputed_columns = set(filter(None, row.imputed_columns.split(",")))
        assert all(0 <= row[name] <= 100 for name in imputed_columns)
        assert None not in [row[name] for name in SUBSCORES]
        original_rows.append(
            [
                row.council_id,
                *[None if name in imputed_columns else row[name] for name in SUBSCORES],
            ]
        )
    assert_same_rows(
        original_rows,
        run_spec(awkward_source, "clean_deprivation").select(
            ["council_id", *SUBSCORES]
        ),
    )


def test_peer_group_quality_is_comparable_to_k_means_with_restarts(spark, source):
    points = clip_subscores(
        index_by_unique_key(
            run_spec_as_pandas(source, "clean_deprivation"), "council_id"
        )
    )
    points = points.fillna(points.mean()).fillna(0)
    result = (
        deprivation.cluster_deprivation_profiles(spark, source)
        .toPandas()
        .set_index("council_id")
    )
    assert sorted(result.index) == sorted(points.index)
    labels = result["peer_group"][points.index].to_numpy()

    def get_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy(),
            axis=2,
        )

    def compute_k_means_inertia(seed: int) -> float:
        trial_labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            trial_labels = get_distances(trial_labels).argmin(axis=1)
        return (get_distances(trial_labels).min(axis=1) ** 2).sum()

    assert set(labels) == set(range(5))
    assert result["distance"][points.index].to_numpy() == pytest.approx(
        get_distances(labels)[range(len(points)), labels]
    )
    assert (get_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert (result["distance"] ** 2).sum() <= 1.1 * min(
        map(compute_k_means_inertia, range(10))
    )


def test_councils_differing_only_by_nulls_share_peer_group(spark, tmp_path):
    rows = [{"council_id": str(i), "crime": "0.1" if i else None} for i in range(4)]
    clusters_df = deprivation.cluster_deprivation_profiles(
        spark, write_tables(tmp_path, deprivation_score=rows)
    )
    assert_same_rows(clusters_df, [(str(i), 0, 0.0) for i in range(4)])


def test_predicted_project_types_match_naive_bayes(spark, source):
    staged = index_by_unique_key(
        run_spec_as_pandas(source, "stage_projects"), "project_id"
    ).dropna(subset="project_name")
    tokens = staged["project_name"].map(lambda name: re.findall("[a-z]+", name.lower()))
    is_train = staged["project_type"].notna() & starts_before(staged, 2023)
    docs_by_type = dict(
        list(tokens[is_train].groupby(staged["project_type"].str.lower()))
    )
    counts_by_type = {
        label: Counter(token for doc in docs for token in doc)
        for label, docs in docs_by_type.items()
    }
    vocabulary = set().union(*counts_by_type.values())
    denominators = {
        label: counts.total() + len(vocabulary)
        for label, counts in counts_by_type.items()
    }

    predictions = projects.learn_project_type(spark, source).collect()
    assert sorted(row.project_id for row in predictions) == sorted(
        staged.index[~is_train]
    )
    for row in predictions:
        known_tokens = [
            token for token in tokens[row.project_id] if token in vocabulary
        ]
        scores = {
            label: math.log(len(docs_by_type[label]))
            + sum(
                math.log((counts[token] + 1) / denominators[label])
                for token in known_tokens
            )
            for label, counts in counts_by_type.items()
        }
        assert scores[row.predicted_type] == pytest.approx(max(scores.values()))


def test_delay_risk_outperforms_type_and_budget_baseline_on_later_projects(
    spark, larger_source
):
    completed = index_by_unique_key(
        run_spec_as_pandas(larger_source, "stage_projects"), "project_id"
    )
    completed = completed.dropna(
        subset=["start_date", "project_type", "budget_gbp", "delay_months"]
    )
    completed = completed[
        (completed["status"].str.lower() == "completed") & (completed["budget_gbp"] > 0)
    ]
    is_delayed = completed["delay_months"] > 0
    is_train = starts_before(completed, 2022)
    features = pd.get_dummies(completed["project_type"].str.lower(), dtype=float)
    features["budget"] = np.log(completed["budget_gbp"].astype(float))
    weights = np.zeros(features.shape[1])
    x = features[is_train].to_numpy()
    for _ in range(10):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (is_delayed[is_train] - probs)
        )

    def compute_auc(risk: pd.Series) -> float:
        risk = risk[completed.index[~is_train]].to_numpy()
        labels = is_delayed[~is_train].to_numpy()
        return (risk[labels][:, None] > risk[~labels]).mean()

    risk = (
        projects.predict_project_delay(spark, larger_source)
        .toPandas()
        .set_index("project_id")["risk"]
    )
    assert risk.between(0, 1).all()
    assert compute_auc(risk) > compute_auc(features @ weights)


def test_delay_risk_uses_contractor_history_without_target_leakage(spark, tmp_path):
    def make_project(
        project_id: str, year: int, contractor: str | None, delay: int
    ) -> dict:
        fields = {
            "project_type": "Roads",
            "budget_gbp": "£1,000",
            "status": "completed",
            "delay_months": str(delay),
        }
        return {
            "project_id": project_id,
            "start_date": f"1/1/{year}",
            "contractor": contractor,
            **fields,
        }

    train_rows = [
        make_project(f"old {n}", 2020, "Slow & Co Ltd" if n % 2 else "Swift", n % 2)
        for n in range(60)
    ]
    test_rows = [
        make_project("slow, on time", 2023, "SLOW AND CO", 0),
        make_project("slow, late", 2023, "Slow & Co", 9),
    ]
    test_rows += [
        make_project("swift", 2023, "Swift", 9),
        make_project("unknown", 2023, None, 0),
    ]
    test_rows += [make_project("repeated", 2023, "Swift", 0)] * 2
    scored_df = projects.predict_project_delay(
        spark, write_tables(tmp_path, projects_register=train_rows + test_rows)
    )
    risk = {row.project_id: row.risk for row in scored_df.collect()}
    assert risk["swift"] < risk["unknown"] < risk["slow, on time"] == risk["slow, late"]
    assert len(risk) == 4


def test_every_eligible_edge_case_project_gets_risk_score(spark, awkward_source):
    staged = index_by_unique_key(
        run_spec_as_pandas(awkward_source, "stage_projects"), "project_id"
    )
    staged = staged.dropna(subset=["start_date", "project_type", "budget_gbp"]).query(
        "budget_gbp > 0"
    )
    scored_rows = projects.predict_project_delay(spark, awkward_source).collect()
    assert sorted(row.project_id for row in scored_rows) == sorted(
        staged.index[~starts_before(staged, 2022)]
    )
    assert all(0 <= row.risk <= 1 for row in scored_rows)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    project = {
        "project_id": "P",
        "project_name": "x",
        "project_type": "y",
        "start_date": "1/1/2024",
        "budget_gbp": "5",
    }
    source = write_tables(
        tmp_path,
        projects_register=[project],
        deprivation_score=[{"council_id": "A", "crime": "5"}],
    )
    assert_same_rows(projects.learn_project_type(spark, source), [("P", "y", None)])
    assert_same_rows(projects.predict_project_delay(spark, source), [("P", None, None)])
    assert_same_rows(
        deprivation.learn_missing_imd_score(spark, source),
        [("A", None, "Missing", None)],
    )


def test_expected_budgets_are_unbiased_by_council_category_and_year(spark, source):
    lines = run_spec_as_pandas(source, "clean_spending").query("budget_gbp > 0")
    log_groups = np.log(lines["budget_gbp"].astype(float)).groupby(
        [lines[name] for name in spending.BUDGET_FACTORS]
    )
    budgets_df = spending.expected_budgets(spark, source)
    expected = [
        (council, category, int(year), len(group), math.exp(group.mean()))
        for (council, category, year), group in log_groups
    ]
    assert_same_rows(budgets_df.drop("expected_budget"), expected)
    # The least-squares fit is defined by residuals that sum to zero within each factor level.
    bias = F.sum(
        F.col("row_count") * F.log(F.col("typical_budget") / F.col("expected_budget"))
    )
    for factor in spending.BUDGET_FACTORS:
        assert all(
            abs(total) < 1e-7
            for _, total in budgets_df.groupBy(factor).agg(bias).collect()
        )


@pytest.fixture(scope="module")
def planted_source(tmp_path_factory) -> str:
    """Write valid spending rows plus a few with injected errors, where the row ID names the error."""
    rng = np.random.default_rng(7)

    def make_row(
        spend_id: str,
        council: int,
        scale: float = 1,
        spend_ratio: float | None = None,
        **error_factors: float,
    ) -> dict:
        budget = round(1e6 * (council + 1) * scale * rng.lognormal(0, 0.3), 2)
        actual = round(budget * (spend_ratio or rng.normal(1, 0.08)), 2)
        metrics = {
            "budget_gbp": budget,
            "actual_spend_gbp": actual,
            "variance_gbp": actual - budget,
            "pct_budget_utilised": 100 * actual / budget,
            "spend_per_capita_gbp": actual / 1e5,
        }
        fields = {
            column: f"{value * error_factors.get(column, 1):.2f}"
            for column, value in metrics.items()
        }
        if spend_id == "sound" and rng.random() < 0.3:
            del fields[rng.choice(list(fields))]
        return {
            "column1": spend_id,
            "council_id": f"C{council}",
            "spend_category": "Roads",
            "spend_year": "2020",
            **fields,
        }

    rows = [make_row("sound", i % 10) for i in range(2000)] + [
        make_row("thousands", 1, scale=0.001),
        make_row("pence", 2, scale=100),
        make_row("share_spent", 3, spend_ratio=4),
        make_row("actual", 4, actual_spend_gbp=1.6),
        make_row("variance", 5, spend_ratio=0.8, variance_gbp=-1),
        make_row("utilisation", 6, pct_budget_utilised=0.01),
        make_row("per_capita", 7, spend_per_capita_gbp=3),
        {"column1": "blank"},
    ]
    councils = [{"council_id": f"C{i}", "population_2021": "100000"} for i in range(10)]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        infrastructure_spending=rows,
        local_authorities=councils,
    )


def test_injected_errors_score_highest_and_report_correct_signal(spark, planted_source):
    scored_rows = (
        spending.score_spending_anomalies(spark, planted_source)
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    expected_signals = {name: name for name in spending.SIGNALS[1:]} | dict.fromkeys(
        WRONG_UNITS, "budget_size"
    )
    assert {
        row.spend_id: row.oddest_signal for row in scored_rows[: len(expected_signals)]
    } == expected_signals
    assert scored_rows[len(expected_signals) + 10].anomaly_score < 2
    assert (scored_rows[-1].spend_id, scored_rows[-1].anomaly_score) == ("blank", None)


def test_anomaly_scoring_handles_extreme_values_without_dropping_rows(
    spark, awkward_source
):
    scores = [
        row.anomaly_score
        for row in spending.score_spending_anomalies(spark, awkward_source).collect()
    ]
    assert (
        len(scores)
        == pq.read_metadata(
            f"{awkward_source}/infrastructure_spending.parquet"
        ).num_rows
    )
    assert all(score is None or 0 <= score < math.inf for score in scores)


def test_only_rows_with_wrong_units_are_converted(spark, planted_source):
    repaired_df = repair_budget_units(spark, planted_source)
    expected_findings = [
        ("pence", "pence"),
        ("thousands", "thousands"),
        ("utilisation", "fraction"),
    ]
    assert_same_rows(repaired_df.select("spend_id", "findings"), expected_findings)
    assert repaired_df.where("repaired_budget_gbp NOT BETWEEN 1e6 AND 2e7").isEmpty()


def test_suggested_rules_include_known_rules(spark, typical_source):
    suggestions = (
        suggest_quality_rules(spark, typical_source)
        .where("table_name = 'projects_register'")
        .collect()
    )
    assert {(row.applies_to, row.rule) for row in suggestions} >= {
        ("true", "project_id is unique"),
        ("true", "council_id determines region_name"),
        ("true", "start_date <= planned_end_date"),
        ("true", "pct_complete BETWEEN 0 AND 100"),
        ("true", "status IN ('Completed', 'Delayed', 'Ongoing', 'Planning')"),
        ("status = 'Planning'", "actual_end_date IS NULL"),
        ("status = 'Completed'", "actual_end_date IS NOT NULL"),
    }


def test_suggested_rules_report_exact_violation_counts(spark, source):
    roads_df = Dataset(spark, source).roads
    suggestions = (
        suggest_quality_rules(spark, source)
        .where("table_name = 'road_conditions'")
        .collect()
    )
    predicates = [
        row for row in suggestions if row.rule_kind not in ("unique", "dependency")
    ]
    counts = roads_df.selectExpr(
        *[f"struct(count({r.rule}), count_if(NOT ({r.rule})))" for r in predicates]
    ).first()
    assert [(row.rows_checked, row.violations) for row in predicates] == list(
        map(tuple, counts)
    )
    reference_roads = run_spec_as_pandas(source, "clean_road_conditions")
    for row in suggestions:
        if row.rule_kind == "unique":
            assert (
                row.violations
                == reference_roads[row.column_name].dropna().duplicated().sum()
            )
        if row.rule_kind == "dependency":
            pair_counts = reference_roads.groupby(
                [row.rule.split()[0], row.column_name]
            ).size()
            assert (
                row.violations
                == pair_counts.sum() - pair_counts.groupby(level=0).max().sum()
            )


def test_held_out_statuses_are_inferred(spark, typical_source):
    projects_df = Dataset(spark, typical_source).flagged_projects
    is_held_out = F.xxhash64("project_id") % 5 == 0
    # Store the true status in project_id so that it is returned alongside the proposed status.
    held_out_df = projects_df.where(is_held_out).withColumn(
        "project_id", F.col("status")
    )
    predictions_df = infer_statuses(held_out_df, projects_df.where(~is_held_out))
    assert (
        predictions_df.selectExpr("avg(int(project_id = proposed_status))").first()[0]
        > 0.9
    )
