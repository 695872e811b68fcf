"""Synthetic text and DataFrame helpers for the text operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
FUNCTION_WORDS = "the of and to in is it for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "no break wide\u0085next\x1cfile\x00nul",
    "ÀÉÎ İstanbul ΟΔΟΣ é 🙂👍🏽 漢字かな",
    "x" * 5_000,
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(
            (word.capitalize() if not words or words[-1][-1] == "." else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in ("_work_0", "id", "row", "a.b", *names)],
    )
