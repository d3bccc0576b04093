import random
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F

from civiclean.functions import recovery
from civiclean.plans.cleaning.roads import CONDITION_SCORE_TYPE, CONDITION_WEIGHTS
from tests.support import evaluate, round_to_decimal

# Imputation formulas for each measure, keyed by their two inputs and listed in order of precedence.
FORMULAS = {
    "b": {
        "av": lambda a, v: a - v,
        "ap": lambda a, p: 100 * a / p,
        "vp": lambda v, p: 100 * v / (p - 100),
    },
    "a": {
        "bv": lambda b, v: b + v,
        "bp": lambda b, p: b * p / 100,
        "vp": lambda v, p: p * v / (p - 100),
    },
    "v": {
        "ab": lambda a, b: a - b,
        "ap": lambda a, p: a * (p - 100) / p,
        "bp": lambda b, p: b * (p - 100) / 100,
    },
    "p": {
        "ab": lambda a, b: 100 * a / b,
        "vb": lambda v, b: 100 * v / b + 100,
        "av": lambda a, v: 100 * a / (a - v),
    },
}


def decimals(line: str) -> tuple:
    return tuple(None if token == "?" else Decimal(token) for token in line.split())


def recover(spark, rows) -> list[tuple]:
    finance_cols = recovery.FinanceColumns(*map(F.col, "bavp"))
    imputers = (
        recovery.impute_budget,
        recovery.impute_actual,
        recovery.impute_variance,
        recovery.impute_utilisation,
    )
    schema = "b decimal(18,2), a decimal(18,2), v decimal(18,2), p decimal(10,1)"
    return evaluate(
        spark, schema, rows, *[imputer(finance_cols) for imputer in imputers]
    )


def reference_recover(row: dict, measure: str) -> Decimal | None:
    if row[measure] is not None:
        return row[measure]
    for inputs, formula in FORMULAS[measure].items():
        if all(row[name] is not None for name in inputs):
            try:
                exact_value = formula(*[Fraction(row[name]) for name in inputs])
            except ZeroDivisionError:
                return None
            return round_to_decimal(
                exact_value, *((10, 1) if measure == "p" else (18, 2))
            )
    return None


def test_imputes_full_row_from_any_two_measures(spark):
    complete_row = decimals("1000 1100 100 110")
    rows = list(product(*[(value, None) for value in complete_row]))
    assert recover(spark, rows) == [
        complete_row if row.count(None) <= 2 else row for row in rows
    ]


def test_rounding_precedence_and_zero_divisors(spark):
    cases = {
        "? 100 ? 33.3": "300.30 100 -200.30 33.3",
        "2.01 ? ? 50": "2.01 1.01 -1.01 50",
        "? 1200 100 150": "1100 1200 100 150",
        "1000 1200 100 110": "1000 1200 100 110",
        "? ? 0 100": "? ? 0 100",
        "? 0 ? 0": "? 0 ? 0",
        "0 50 10 ?": "0 50 10 ?",
    }
    assert recover(spark, map(decimals, cases)) == list(map(decimals, cases.values()))


def test_imputation_is_exact_across_full_decimal_range(spark):
    rng = random.Random(3)

    def rand_decimal(precision: int, scale: int) -> Decimal | None:
        bound = 10 ** rng.randint(0, precision) - 1
        unscaled = rng.choice(
            [bound, -bound, rng.randint(-bound, bound), rng.randint(0, 40) * 50]
        )
        return None if rng.random() < 0.45 else Decimal(unscaled).scaleb(-scale)

    rows = [
        (
            rand_decimal(18, 2),
            rand_decimal(18, 2),
            rand_decimal(18, 2),
            rand_decimal(10, 1),
        )
        for _ in range(20_000)
    ]
    expected = [
        tuple(reference_recover(dict(zip("bavp", row)), measure) for measure in "bavp")
        for row in rows
    ]
    assert recover(spark, rows) == expected


def test_per_capita_spend_is_imputed_only_when_missing_and_computable(spark):
    cases = {
        "5 1100 100": "5",
        "? 1100 100": "11",
        "? -0.05 10": "-0.01",
        "? 1 0": "?",
        "? 1 ?": "?",
        "? 1e8 1": "?",
    }
    imputed = recovery.impute_per_capita(
        F.col("stated"), F.col("amount"), F.col("people").cast("int")
    )
    schema = "stated decimal(10,2), amount decimal(18,2), people decimal(10,0)"
    assert tuple(evaluate(spark, schema, map(decimals, cases), imputed)) == decimals(
        " ".join(cases.values())
    )


def test_condition_score(spark):
    cases = {
        "50 30 15 5 ?": "0.718",
        "50 30 15 5 0.12345": "0.123",
        "33.33 33.33 33.33 0 ?": "0.617",
    }
    cases["50 30 15 ? ?"] = "?"
    schema = (
        ", ".join(f"{name} decimal(10,2)" for name in CONDITION_WEIGHTS)
        + ", stated decimal(21,8)"
    )
    score = recovery.impute_weighted_score(
        "stated", CONDITION_WEIGHTS, CONDITION_SCORE_TYPE
    )
    assert tuple(evaluate(spark, schema, map(decimals, cases), score)) == decimals(
        " ".join(cases.values())
    )


def test_reconcile_durations_recomputes_both_from_original_values(spark):
    cases = {
        (12, None, 3): (15, 3),
        (12, 15, None): (15, 3),
        (12, 20, 3): (15, 8),
        (None, 20, 3): (20, 3),
    }
    cases[2**31 - 1, -5, 1] = (-5, 1)
    reconciled = recovery.reconcile_durations("planned", "actual", "delay").values()
    assert evaluate(
        spark, "planned int, actual int, delay int", cases, *reconciled
    ) == list(cases.values())
