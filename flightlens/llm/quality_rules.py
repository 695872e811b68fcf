"""Rule-based quality filtering: compile threshold rules into a single projection of built-in expressions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flightlens.functions.values import ratio_or_zero
from flightlens.llm.frames import WORD_PATTERN, text_or_empty, with_struct_fields


class Rule(NamedTuple):
    """A quality rule that passes when ``measure``, divided by ``per`` if set, is within ``[at_least, at_most]``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("exclamations", "n_exclamations", per="n_words", at_most=0.2),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """the be to of and a in that have it is was are for on with as at by this
    le la les de des du un une et en que qui dans pour par sur est avec au
    der die das und zu den dem mit von ist nicht ein eine auf für im als
    el los las y del se por con no una su para es al""".split()
)
SYMBOL_PATTERN = r"[#*$%&|<>]"
PHRASE_WORDS = 3
METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``entries`` whose ``key`` occurs more than once. Equal keys must be adjacent after sorting."""

    def find_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin([key(get(ordered, i + step)) for step in (-1, 1)]),
        )

    return _let(sort_array(entries), find_duplicates)


def _repeated_ngram_starts(words: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so only n-grams with equal hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + step] for step in range(PHRASE_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32).bitwiseOR(start)

    def to_ngram_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    hashed = transform(F.slice(words, PHRASE_WORDS, size(words)), pack_hash_and_start)
    candidates = _filter_to_duplicates(hashed, lambda entry: shiftright(entry, 32))
    duplicates = _filter_to_duplicates(
        transform(candidates, to_ngram_struct), lambda entry: entry["phrase"]
    )
    return sort_array(duplicates["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted positions ``starts``, counting overlaps once."""
    next_starts = F.slice(starts, 2, size(starts))
    word_counts = zip_with(
        starts, next_starts, lambda start, end: least(end - start, lit(PHRASE_WORDS))
    )
    return aggregate(word_counts, lit(0), lambda total, count: total + count)


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    case_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(case_variants))),
        "n_repeat_words": _let(_repeated_ngram_starts(words), _count_covered_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct(*[metrics[name].cast("bigint").alias(name) for name in METRIC_NAMES])


def _name_if_failed(rule: Rule, metrics: Column) -> Column:
    value = (
        ratio_or_zero(metrics[rule.measure], metrics[rule.per])
        if rule.per
        else metrics[rule.measure]
    )
    return when(~value.between(rule.at_least, rule.at_most), rule.name)


def compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Build a struct expression for ``text`` with the :data:`METRIC_NAMES` fields, ``failed_rules`` and ``kept``."""
    if unknown := {name for rule in rules for name in (rule.measure, rule.per)} - {
        None,
        *METRIC_NAMES,
    }:
        raise ValueError(
            f"Rules can use {', '.join(METRIC_NAMES)}, but not {', '.join(sorted(unknown))}."
        )

    def evaluate_rules(metrics: Column) -> Column:
        rule_results = array(*[_name_if_failed(rule, metrics) for rule in rules]).cast(
            "array<string>"
        )
        failed_rules = F.filter(rule_results, lambda name: name.isNotNull())
        fields = [metrics[name].alias(name) for name in METRIC_NAMES]
        return struct(
            *fields,
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = _let(
        all_words,
        lambda words: _let(
            lines_with_words,
            lambda lines: _compute_metrics(text, words, lines, stop_words),
        ),
    )
    return _let(metrics, evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the document-level :data:`METRIC_NAMES` columns, ``failed_rules`` and ``kept``, without a shuffle.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of earlier lines, and
    ``n_repeat_words`` counts words in repeated trigrams. All metrics are 0 for null or empty text, as are ratios with
    a zero denominator. Duplicate rows get the same result, and existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, compile_rules(text_or_empty(text), rules, stop_words)
    )
