from functools import partial

import pytest

from civiclean.functions import text
from tests.support import evaluate

EXAMPLES = {
    "regions": (
        text.canonicalize_region,
        {
            " se ENGLAND ": "South East",
            "east of england": "East of England",
            "Yorkshire & humber": "Yorkshire and The Humber",
            " atlantis ": "atlantis",
            "london\t": "london\t",
            "North  East": "North  East",
        },
    ),
    "statuses": (
        text.canonicalize_status,
        {" DELAYED": "Delayed", "complete": "complete"},
    ),
    "overrides": (
        partial(text.override_values, overrides={"AVON COUNCIL": "Avon Council"}),
        {
            "avon council  ": "Avon Council",
            " AVON COUNCIL": " AVON COUNCIL",
            "BRILL ": "BRILL ",
        },
    ),
    "trimming": (text.trim_text, {"  a b ": "a b", "\ta\xa0": "\ta\xa0"}),
    "trimming all white space": (text.trim_whitespace, {" \ta b\xa0\r\n": "a b"}),
    "bounding": (partial(text.to_bounded_text, length=3), {"é😀 cd": "é😀 ", "a": "a"}),
    "comparing": (
        partial(text.equals_ignore_case, literal="Planning"),
        {"PLANNING": True, "planning ": False},
    ),
    "folding": (text.fold_spelling, {"CAFÉ   Row": "café row"}),
    "shapes": (text.value_shape, {"£1,250.50": "£9,9.9", " 4th May é": " 9A A é"}),
    "words": (
        text.words,
        {"Mill-Lane, phase 2b": ["mill", "lane", "phase", "b"], "42": []},
    ),
    "firm keys": (
        text.firm_key,
        {
            " Ash&Elm, LTD.": "ash and elm",
            "Oak Ltd Ltd": "oak ltd",
            "Unlimited": "unlimited",
            "PLC": None,
            "É": None,
        },
    ),
}


@pytest.mark.parametrize("rule", EXAMPLES)
def test_text_rule(spark, rule):
    transform, cases = EXAMPLES[rule]
    assert evaluate(spark, "value string", [*cases, None], transform("value")) == [
        *cases.values(),
        None,
    ]


def test_region_names_and_aliases_map_to_canonical_name(spark):
    cases = {
        "EAST MIDLANDS": "East Midlands",
        "east of england": "East of England",
        "eastern england": "East of England",
        "london": "London",
        "GREATER LONDON": "London",
        "north east": "North East",
        "ne england": "North East",
        "north west": "North West",
        "nw england": "North West",
        "south east": "South East",
        "se england": "South East",
        "south west": "South West",
        "sw england": "South West",
        "west midlands": "West Midlands",
        "w midlands": "West Midlands",
        "yorkshire and the humber": "Yorkshire and The Humber",
        "yorkshire & humber": "Yorkshire and The Humber",
    }
    assert evaluate(
        spark, "value string", cases, text.canonicalize_region("value")
    ) == list(cases.values())
