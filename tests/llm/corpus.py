"""Small synthetic test corpora and pure Python reference tokenizers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Four synthetic languages in two language families.
SYLLABLES = {
    "north": "sk ar nd um br ek al st",
    "fjord": "sk ar nd um fj øy al tt",
    "coast": "la mi o ra ci ón be lu",
    "isles": "la mi o ra gh ìa be zz",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "no\u00a0break\u2003space \x00 nul \x1f \x85 unit",
    "İstanbul ÉCOLE ΟΔΟΣ 漢字かな 😀😀 e\u0301 \u0301",
    "1234 5678 !!! ...",
    "x" * 70_000,
    "it's <|endoftext|> they'll 42\n\nend\n",
    "echo " * 9_000,
]


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "north",
    source: str = "web",
) -> DataFrame:
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(
    df: DataFrame, extra_names: Sequence[str] = ()
) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    internal_names = [
        "row",
        "count",
        "key",
        "node",
        "turn",
        "rank",
        "words",
        "lines",
        "site",
        "doc",
        "a.b",
        *extra_names,
    ]
    return df.select("*", *[F.lit("mine").alias(name) for name in internal_names])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
