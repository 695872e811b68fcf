"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

import random
import re

import numpy as np
import pytest

from flightlens.llm.pii.boosting import fit_boosted_trees
from flightlens.llm.pii.detection import (
    default_detector,
    find_personal_data,
    fit_detector,
    redact,
)
from flightlens.llm.pii.examples import example, generate_labelled_examples
from flightlens.llm.pii.patterns import Span, find_base_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def reference_find_spans(text):
    def is_valid_card_number(value):
        digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
        luhn_sum = sum(
            digit if i % 2 == 0 else (2 * digit - 9 * (digit > 4))
            for i, digit in enumerate(digits)
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(re.sub(r"\D", "", value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        Span(kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    )


def test_base_spans_match_regex_reference():
    rng, kinds = random.Random(0), set()
    parts = [
        *"@@...  -+(_\né٣",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "4111",
        "1111 1111",
        "4111111111111111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 20)))
        assert sorted(find_base_spans(text)) == reference_find_spans(text), text
        kinds |= {span.kind for span in find_base_spans(text)}
    assert len(kinds) == 4


def test_detector_has_high_precision_and_recall_on_held_out_examples(detector):
    n_labelled = n_predicted = n_true_positives = 0
    for sample in map(example, range(10**6, 10**6 + 3_000)):
        predicted, labels = detector.find(sample["text"]), sample["spans"]
        if not list(find_base_spans(sample["text"])):
            n_labelled = n_labelled + len(labels)
            n_predicted = n_predicted + len(predicted)
            n_true_positives += sum(
                span[1:] == (label["start"], label["end"])
                for span in predicted
                for label in labels
            )
    assert (
        n_true_positives / n_labelled > 0.97 and n_true_positives / n_predicted > 0.97
    )


@pytest.mark.parametrize(
    ("text", "value"),
    [
        (
            "You can reach Jo, jo.doe [at] example [dot] org, any time.",
            "jo.doe [at] example [dot] org",
        ),
        ("Ring the desk at (415) 555-0134 after nine.", "(415) 555-0134"),
        ("My mobile is 4155550134, thanks.", "4155550134"),
        ("Your order 4155550134 has shipped.", None),
        ("They were born on 12/03/1984 in Lyon.", "12/03/1984"),
        ("The bridge opened on 12/03/1984 in Lyon.", None),
        (
            'api_token = "9f2c4e71ab03d58e6c1f7a92b4d0e3c8"',
            "9f2c4e71ab03d58e6c1f7a92b4d0e3c8",
        ),
        ("Fixed in commit 9f2c4e71ab03d58e6c1f7a92b4d0e3c8.", None),
        (
            "Pay into DE89 3704 0044 0532 0130 00 by Friday.",
            "DE89 3704 0044 0532 0130 00",
        ),
        (
            "It came from 2001:db8:85a3::8a2e:370:7334 again.",
            "2001:db8:85a3::8a2e:370:7334",
        ),
        (
            "From 1914-1918, at 12:30:45, pi was 3.14159265358979 under CC BY-NC 4.0.",
            None,
        ),
    ],
)
def test_detector_uses_format_and_context_on_unseen_sentences(detector, text, value):
    assert [text[span.start : span.end] for span in detector.find(text)] == [
        value
    ] * bool(value)


def test_detects_adjacent_numbers_as_separate_spans(detector):
    for values in (
        ["4111111111111111", "5500005555555559"],
        ["+1 (415) 555-0134", "192.168.100.201"],
    ):
        text = f"and so {' '.join(values)} were lost"
        assert (
            sorted(text[span.start : span.end] for span in detector.find(text))
            == values
        )


def test_spans_use_code_point_offsets_and_redaction_preserves_non_pii(spark, detector):
    long_text = generate_prose(1, 80_000) + " " + "a" * 100_000 + " " + "7" * 100_000
    redactions = {
        "🙂 a@b.co\n+1 (555) 555-0100 from 10.0.0.1": "🙂 [EMAIL]\n[PHONE] from [IP]",
        "x 4111111111111111@10.0.0.1 y": "x [EMAIL] y",
        f"{long_text} me@example.org": f"{long_text} [EMAIL]",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate([*redactions, *EDGE_CASE_TEXTS]), (None, "one")]),
        "spans",
    )
    result = find_personal_data(docs_df, detector).collect()
    assert [span[:3] for span in result[0].spans] == [
        ("email", 2, 8),
        ("ip", 32, 40),
        ("phone", 9, 26),
    ]
    assert not any(row.spans for row in result[3:])
    assert [row.text for row in redact(docs_df, detector).collect()] == [
        *redactions.values(),
        *EDGE_CASE_TEXTS,
        "one",
    ]
    assert (
        redact(docs_df, detector).columns == docs_df.columns
        and redact(docs_df.limit(0), detector).collect() == []
    )


def test_boosting_learns_xor_feature_interaction():
    features = np.random.default_rng(0).integers(0, 8, (2_000, 4)).astype(np.uint8)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 3)
    model = fit_boosted_trees(features[:1_500], labels[:1_500], n_trees=20, depth=4)
    assert np.mean((model.margins(features[1_500:]) > 0) == labels[1_500:]) > 0.98


def test_fit_detector_rejects_insufficient_training_data(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_detector(generate_labelled_examples(spark, 0))
