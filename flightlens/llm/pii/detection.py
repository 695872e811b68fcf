"""Train the span classifier, and detect and redact PII in documents."""

import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, make_valid_utf8

from flightlens.functions.values import named
from flightlens.llm.calibration import fit_platt_scaling, sigmoid
from flightlens.llm.frames import text_or_empty
from flightlens.llm.pii.boosting import BoostedTrees, fit_boosted_trees
from flightlens.llm.pii.examples import generate_labelled_examples
from flightlens.llm.pii.features import extract_features
from flightlens.llm.pii.patterns import (
    PREFILTER_PATTERN,
    CANDIDATE_PATTERNS,
    KINDS,
    Span,
    find_base_spans,
    find_candidates,
)
from flightlens.llm.tasks import map_values, prepare_tasks
from flightlens.runtime import Scratch, checkpoint

MAX_TRAINING_CANDIDATES = 50_000
# Beta in the F-beta score: how much more a false negative matters than a false positive.
RECALL_WEIGHT = 2.0

_SCORING_BATCH = 4_096
_FINDINGS_TYPE = "array<struct<kind:string,start:int,end:int,probability:double>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("probability", pa.float64()),
        ]
    )
)


def _to_feature_matrix(feature_vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_vectors), np.uint8).reshape(
        len(feature_vectors), -1
    )


@dataclass(frozen=True)
class Detector:
    """PII detector with boosted ``trees``, a Platt scaling ``slope`` and ``intercept``, and per-kind ``thresholds``."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, text: str) -> dict[Span, float]:
        """Return the PII spans in ``text`` with their probabilities, ordered by kind and start offset.

        Base spans are always included, with probability 1. Accepted candidates are added longest first, skipping any
        that earlier spans already cover completely.
        """
        findings, covered, accepted = (
            dict.fromkeys(find_base_spans(text), 1.0),
            np.zeros(len(text), bool),
            {},
        )
        for span in findings:
            covered[span.start : span.end] = True
        candidates = (
            span
            for span in find_candidates(text)
            if not covered[span.start : span.end].all()
        )
        for spans in batched(candidates, _SCORING_BATCH):
            margins = self.trees.margins(
                _to_feature_matrix([extract_features(text, span) for span in spans])
            )
            probs = sigmoid(self.slope * margins + self.intercept).tolist()
            accepted |= {
                span: prob
                for span, prob in zip(spans, probs)
                if prob >= self.thresholds[span.kind]
            }
        for span in sorted(
            accepted, key=lambda span: (span.start - span.end, -accepted[span])
        ):
            if not covered[span.start : span.end].all():
                findings[span], covered[span.start : span.end] = accepted[span], True
        return {
            span: findings[span]
            for span in sorted(
                findings, key=lambda span: (KINDS.index(span.kind), span.start)
            )
        }


def _best_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score, breaking ties in favour of the one closest to 0.5."""
    thresholds = (
        np.array(sorted(range(10, 95, 5), key=lambda percent: abs(percent - 50))) / 100
    )
    predicted = probs >= thresholds[:, None]
    scores = (predicted & labels).sum(axis=1) / np.maximum(
        recall_weight**2 * labels.sum() + predicted.sum(axis=1), 1
    )
    return float(thresholds[scores.argmax()])


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in spans or []
                if span
            }
            text_hash = zlib.crc32(text.encode())
            rows += [
                {
                    "draw": text_hash,
                    "kind": span.kind,
                    "features": extract_features(text, span),
                    "label": span in true_spans,
                }
                for span in find_candidates(text)
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def fit_detector(
    labelled_df: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    recall_weight: float = RECALL_WEIGHT,
    text: str = "text",
    spans: str = "spans",
) -> Detector:
    """Fit a PII detector on texts annotated with ``spans``, each with a ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` are sampled, by a hash
    of their source text. Candidates from two thirds of the texts train the trees. The rest are held out to calibrate
    the probabilities and select each kind's threshold.
    """
    prepare_tasks(labelled_df.sparkSession)
    texts_df = labelled_df.select(
        make_valid_utf8(text_or_empty(text)).alias("text"), named(spans).alias("spans")
    )
    candidates_df = texts_df.mapInArrow(
        _label_candidates, "draw bigint, kind string, features binary, label boolean"
    )
    sample = (
        candidates_df.orderBy(*candidates_df.columns).limit(max_candidates).toArrow()
    )
    kinds, labels, is_holdout = (
        sample["kind"].to_numpy(),
        sample["label"].to_numpy(),
        sample["draw"].to_numpy() % 3 == 0,
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise ValueError(
            "The labelled texts have too few right and wrong candidates to learn from."
        )
    features = _to_feature_matrix(sample["features"].to_pylist())
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])

    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_platt_scaling(
        np.column_stack([margins, np.ones_like(margins)]), labels
    )
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _best_threshold(
            probs[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in CANDIDATE_PATTERNS
    }
    return Detector(trees, slope, intercept, thresholds)


def default_detector(spark: SparkSession) -> Detector:
    """Fit a detector on synthetic :mod:`flightlens.llm.pii.examples`. Prefer your own annotated text if available."""
    with Scratch(spark):
        # Generating examples and extracting features in one stage would permanently double each executor's Python workers.
        return fit_detector(checkpoint(generate_labelled_examples(spark)))


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Return the texts, replacing those that cannot contain a span with the empty string."""
    return pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def find_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text", output_col: str = "spans"
) -> DataFrame:
    """Add or replace ``output_col`` with the ``kind``, ``start``, ``end`` and ``probability`` of each PII span.

    Null or empty text has no spans. Each row's full text is scanned independently, without a shuffle.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        findings = (
            detector.find(doc) if doc else {} for doc in _prefilter_texts(texts)
        )
        return pa.array(
            [[(*span, prob) for span, prob in spans.items()] for spans in findings],
            _FINDINGS_ARROW_TYPE,
        )

    return docs.withColumn(
        output_col,
        map_values(
            docs.sparkSession,
            detect_spans,
            make_valid_utf8(text_or_empty(text)),
            _FINDINGS_TYPE,
        ),
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Replace each PII span in the ``text`` column with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Nulls, texts without spans and all other columns
    are left unchanged.
    """

    def mask_or_null(texts: pa.Array) -> pa.Array:
        findings = (
            (doc, doc and detector.find(doc)) for doc in _prefilter_texts(texts)
        )
        return pa.array(
            [_mask_spans(doc, spans) if spans else None for doc, spans in findings],
            pa.string(),
        )

    masked = map_values(
        docs.sparkSession, mask_or_null, make_valid_utf8(text_or_empty(text)), "string"
    )
    return docs.withColumn(text, coalesce(masked, named(text)))
