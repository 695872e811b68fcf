"""Tests for the threshold-based quality rules and their text metrics."""

import random
from collections import Counter

import pytest

from flightlens.llm.frames import WORD_PATTERN
from flightlens.llm.quality_rules import Rule, apply_rules
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = ["a", "b", "a1", "1", "é", "#", "\x01", " ", " ", " ", "\n", "\r\n"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", generate_prose(0, 60_000)]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 200))) for _ in range(200)]
    for row in apply_rules(documents(spark, enumerate(texts))).collect():
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == reference_quality_counts(row.text)


def test_each_rule_flags_violations_and_accepts_clean_prose(spark):
    words = generate_prose(2, 120).split()
    cases = {
        " ".join(words): [],
        " ".join(words[:49]): ["too_short"],
        " ".join(words[:30] * 2): ["repeated_phrases"],
        " ".join(words[:75] + words[:25]): [],
        " | ".join(words): ["symbols"],
        " ".join(words) + "!" * 30: ["exclamations"],
        " ".join(words).upper(): ["capitals"],
        " ".join(word for word in words if len(word) > 4): ["stop_words"],
        " ".join(words) + "\nmore" * 5: ["repeated_lines"],
        "\n".join(f"- {word}" for word in words): ["bullet_lines"],
        " ".join(words) + "...": ["cut_off_lines"],
        " ".join(words) + " " + "z" * 2_000: ["word_length"],
    }
    results = apply_rules(documents(spark, enumerate(cases))).collect()
    assert {row.text: row.failed_rules for row in results} == cases
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_custom_rules_compile_to_single_projection_without_udfs(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "a b c"), (2, "a b c")]), "kept", "words"
    )
    result_df = apply_rules(docs, [Rule("long", "n_words", at_most=2)])
    assert [(row.kept, row.words) for row in result_df.collect()] == [
        (True, "mine"),
        (False, "mine"),
        (False, "mine"),
    ]
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and "Python" not in plan.replace(
        "PythonRDD", ""
    ).replace("applySchemaToPython", "")
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
    assert apply_rules(docs.limit(0), []).collect() == []
    with pytest.raises(ValueError, match="n_emoji"):
        apply_rules(docs, [Rule("emoji", "n_emoji")])
