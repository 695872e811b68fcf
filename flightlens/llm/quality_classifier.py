"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary indicators of its hashed word and word-shape n-grams. Each indicator is scaled by
its log-count ratio between good and bad documents, and the vector is L2-normalised. A linear hinge-loss model is
fitted on these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from flightlens.functions.values import flag, named
from flightlens.llm.arrays import to_binary_array, iter_chunks
from flightlens.llm.calibration import fit_platt_scaling, sigmoid
from flightlens.llm.frames import text_or_empty
from flightlens.llm.tasks import CHUNK_BYTES, map_values, prepare_tasks
from flightlens.llm.words import Words, mix64, window_hashes
from flightlens.runtime import Scratch, checkpoint, coalesce_for_sketching

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)
MIN_DOCUMENTS_PER_FEATURE = 3

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_INDICATORS = 10_000_000
MAX_EPOCHS = 30
GRADIENT_TOLERANCE = 0.1

_COUNT_SLICES = 64
_EPOCHS_PER_FULL_PASS = 5

# Letters and digits map to their character class, and punctuation maps to itself.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[0x80:] = ord("a")
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _SHAPE_OF_BYTE[list(_members.encode())] = ord(_members[0])


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as parallel arrays of row indexes (ascending) and feature indexes.

    A word's shape combines the shapes of its first and last bytes with whether it repeats the previous word. Shapes
    generalise to words and languages that are missing from the training data.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    is_repeat = np.append(hashes == np.roll(hashes, 1), False)
    is_repeat[words.offsets] = False
    first = _SHAPE_OF_BYTE[words.data[words.starts]]
    last = _SHAPE_OF_BYTE[words.data[words.ends - 1]]
    shapes = mix64(first << 16 | last << 8 | is_repeat[:-1])

    row_prefixes = np.arange(len(texts), dtype=np.uint64) << FEATURE_BITS
    keys = []
    for tokens, orders in ((hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS)):
        for order in orders:
            n_windows = np.maximum(np.diff(words.offsets) - order + 1, 0)
            features = window_hashes(tokens, words.offsets, order, n_windows) >> (
                64 - FEATURE_BITS
            )
            keys.append(np.repeat(row_prefixes, n_windows) | features)
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> FEATURE_BITS, keys & (N_FEATURES - 1)


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM model with log-count ``ratios`` for feature scaling, and calibrated ``weights`` and ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good. Texts with no known n-grams are scored on the bias alone."""
        row_indexes, features = extract_ngram_features(texts)
        scaled = self.ratios[features]
        norms = np.sqrt(np.bincount(row_indexes, scaled * scaled, len(texts)))
        dot_products = np.bincount(
            row_indexes, scaled * self.weights[features], len(texts)
        )
        return sigmoid(dot_products / np.where(norms > 0, norms, 1) + self.bias)


def _iter_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's labels, followed by the row and feature indexes from :func:`extract_ngram_features`."""
    for batch in batches:
        labels = batch["is_good"].to_numpy(zero_copy_only=False)
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            yield labels[: len(texts)], *extract_ngram_features(texts)
            labels = labels[len(texts) :]


def _class_counts(labelled_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency by class (bad, good) and the class sizes, computed over all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * (N_FEATURES + 1), np.int64)
        for labels, row_indexes, features in _iter_labelled_features(batches):
            np.add.at(
                counts,
                np.append(2 * features + labels[row_indexes], 2 * N_FEATURES + labels),
                1,
            )
        if counts.any():
            slices = to_binary_array(
                counts, np.linspace(0, len(counts), _COUNT_SLICES + 1, dtype=np.int64)
            )
            yield pa.record_batch(
                {"slice": np.arange(_COUNT_SLICES), "counts": slices.cast(pa.binary())}
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(part.as_buffer(), np.int64)
            for batch in batches
            for part in batch["counts"]
        )
        yield pa.record_batch({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "slice bigint, counts binary"
    totals = (
        coalesce_for_sketching(labelled_df)
        .mapInArrow(count_partition, schema)
        .groupBy("slice")
        .applyInArrow(merge_counts, schema)
        .collect()
    )
    counts = np.frombuffer(
        b"".join(row.counts for row in sorted(totals)) or bytes(16 * (N_FEATURES + 1)),
        np.int64,
    )
    return counts.reshape(-1, 2)[:-1], counts[-2:]


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad documents, or 0 for rare features."""
    is_frequent = counts.sum(axis=1) >= MIN_DOCUMENTS_PER_FEATURE
    bad, good = (counts[is_frequent] + smoothing).T
    ratios = np.zeros(len(counts), np.float32)
    ratios[is_frequent] = np.log(good * bad.sum() / (bad * good.sum()))
    return ratios


def dual_coordinate_descent(
    documents: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit a linear SVM and return its weights, bias and training margins.

    Minimises half the squared L2 norm plus ``cost`` times the hinge loss. ``documents`` are arrays of feature
    indexes. Each step solves exactly for one document's dual variable.
    """
    signs = np.where(labels, 1.0, -1.0)
    norms = np.array(
        [np.linalg.norm(ratios[features]) for features in documents], np.float64
    )
    scales = 1 / np.where(norms > 0, norms, 1)
    hessian_diag = 1 + (norms > 0)
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(documents))
    rng = np.random.default_rng(0)
    active = np.arange(len(documents))

    def compute_margin(row: int) -> float:
        return (
            scales[row] * (ratios.take(documents[row]) @ weights.take(documents[row]))
            + bias
        )

    for epoch in range(1, MAX_EPOCHS + 1):
        max_violation = 0.0
        for row in rng.permutation(active):
            dual = min(
                max(
                    duals[row]
                    - (signs[row] * compute_margin(row) - 1) / hessian_diag[row],
                    0.0,
                ),
                cost,
            )
            if step := (dual - duals[row]) * signs[row]:
                weights[documents[row]] += (
                    step * scales[row] * ratios.take(documents[row])
                )
                duals[row], bias, max_violation = (
                    dual,
                    bias + step,
                    max(max_violation, abs(step) * hessian_diag[row]),
                )
        if max_violation < GRADIENT_TOLERANCE and len(active) == len(documents):
            break
        # Shrink the active set to the support vectors. Run a full pass periodically and when the active set converges.
        active = np.flatnonzero(
            (duals > 0)
            | (max_violation < GRADIENT_TOLERANCE or epoch % _EPOCHS_PER_FULL_PASS == 0)
        )
    return (
        weights,
        bias,
        np.array([compute_margin(row) for row in range(len(documents))]),
    )


def _count_features(texts: pa.Array) -> pa.Array:
    return pa.array(np.bincount(extract_ngram_features(texts)[0], minlength=len(texts)))


def _sample_training_rows(
    labelled_df: DataFrame, max_rows: int, max_indicators: int
) -> DataFrame:
    """Return a deduplicated sample in a single partition, sorted by row hash.

    Includes the lowest-hash row of each class, plus as many more rows as the limits allow.
    """
    hashed_df = labelled_df.withColumn("draw", xxhash64("text", "is_good"))
    row_hash = col("draw")
    keys_df = checkpoint(hashed_df.select("draw", "is_good").distinct())
    is_class_min = row_hash.isin(
        [
            min_hash
            for _, min_hash in keys_df.groupBy("is_good").agg(F.min(row_hash)).collect()
        ]
    )
    max_hash = keys_df.orderBy(row_hash).limit(max_rows).agg(F.max(row_hash)).first()[0]
    candidates_df = checkpoint(
        hashed_df.filter(is_class_min | (row_hash <= max_hash)).distinct()
    )

    feature_count = map_values(
        hashed_df.sparkSession, _count_features, col("text"), "bigint"
    )
    feature_counts = [
        row[-1]
        for row in sorted(
            candidates_df.select(~is_class_min, row_hash, feature_count).collect()
        )
    ]
    n_rows = int(np.sum(np.cumsum(feature_counts[:max_rows]) <= max_indicators))
    return (
        candidates_df.orderBy(~is_class_min, row_hash)
        .limit(max(n_rows, 2))
        .coalesce(1)
        .sortWithinPartitions(row_hash)
    )


def fit_quality_model(
    labelled_df: DataFrame,
    label: str = "quality",
    text: str = "text",
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_indicators: int = MAX_TRAINING_INDICATORS,
) -> QualityModel:
    """Fit a binary classifier on texts whose ``label`` is 1 (good) or 0 (bad). Null and other labels are ignored.

    Log-count ratios are computed over all labelled rows. The SVM is fitted in a single task on a hash-based sample of
    distinct rows, limited to ``max_rows`` rows and ``max_indicators`` n-grams in total. The sample always includes a
    row from each class. If either class is missing, no SVM is fitted and every text's score is the smoothed fraction
    of good labels, or 0.5 if there are no labelled rows.
    """
    train_df = labelled_df.filter(named(label).isin(0, 1)).select(
        text_or_empty(text).alias("text"), (named(label) == 1).alias("is_good")
    )
    prepare_tasks(train_df.sparkSession)
    counts, class_sizes = _class_counts(train_df)
    ratios = log_count_ratios(counts)
    if not class_sizes.all():
        return QualityModel(
            ratios, np.zeros_like(ratios), float(np.diff(np.log1p(class_sizes))[0])
        )

    def fit_svm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, labels = [], []
        for chunk_labels, row_indexes, features in _iter_labelled_features(batches):
            documents += np.split(
                features.astype(np.int32),
                np.searchsorted(row_indexes, range(1, len(chunk_labels))),
            )
            labels.extend(chunk_labels)
        labels = np.array(labels, bool)
        weights, bias, margins = dual_coordinate_descent(
            documents, labels, ratios, cost
        )
        slope = max(fit_platt_scaling(margins[:, None], labels)[0], 1.0)
        yield pa.record_batch(
            {
                "weights": [(slope * weights).astype(np.float32).tobytes()],
                "bias": [slope * bias],
            }
        )

    with Scratch(train_df.sparkSession):
        sample_df = _sample_training_rows(train_df, max_rows, max_indicators)
        [fitted] = sample_df.mapInArrow(
            fit_svm, "weights binary, bias double"
        ).collect()
    return QualityModel(ratios, np.frombuffer(fitted.weights, np.float32), fitted.bias)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the text is good, and ``predicted`` (1 if ``score`` >= 0.5).

    The score depends only on the full text, so identical texts get identical scores. Null is treated as the empty
    string. No shuffle is required.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score = map_values(
        spark,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        text_or_empty(text),
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", flag(col("score") >= 0.5)
    )
