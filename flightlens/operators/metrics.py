"""Classification and regression metrics, computed for any number of models at once.

``keys`` are the grouping columns that identify a model. With no keys, the whole table is one model's output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from flightlens.functions.values import clip, double_literal, ratio_or_zero
from flightlens.runtime import broadcast_if_small

# Confusion matrix cells as (actual class, predicted class).
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Scores equal to this many decimals are tied, so floating-point summation order cannot affect model selection.
TIE_DECIMALS = 11

CALIBRATION_BANDS = 10


def outcome_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` from the ``label`` and ``prediction`` columns."""
    count_exprs = [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return predictions.groupBy(*keys).agg(*count_exprs)


def confusion_cells(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot :func:`outcome_counts` into four rows of ``label``, ``prediction`` and ``n``, including zero counts."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(name).alias("n"),
        )
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return counts_df.select(*keys, inline(array(*cells)))


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return ``precision``, ``recall`` and ``f1`` expressions for one class. A zero denominator gives 0."""
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def with_binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy`` and the positive class's ``precision``, ``recall`` and ``f1``."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    n = tn + fp + fn + tp
    return counts_df.withColumns(
        {"n": n, "accuracy": ratio_or_zero(tn + tp, n), **class_metrics(tp, fp, fn)}
    )


def class_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per model: metrics for each class, accuracy, and macro and support-weighted averages."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    on_time = class_metrics(tn, fn, fp)
    delayed = class_metrics(tp, fp, fn)
    n_on_time = tn + fp
    n_delayed = fn + tp
    n = tn + fp + fn + tp
    null_scores = dict.fromkeys(delayed, double_literal(None))
    macro = {name: (on_time[name] + delayed[name]) / 2 for name in delayed}
    weighted = {
        name: ratio_or_zero(on_time[name] * n_on_time + delayed[name] * n_delayed, n)
        for name in delayed
    }

    def build_entry(
        entry_name: str, scores: dict[str, Column], support: Column
    ) -> Column:
        score_cols = [score.alias(name) for name, score in scores.items()]
        return struct(
            lit(entry_name).alias("entry"), *score_cols, support.alias("support")
        )

    entries = array(
        build_entry("0", on_time, n_on_time),
        build_entry("1", delayed, n_delayed),
        build_entry("accuracy", null_scores | {"f1": ratio_or_zero(tn + tp, n)}, n),
        build_entry("macro avg", macro, n),
        build_entry("weighted avg", weighted, n),
    )
    return counts_df.select(*keys, inline(entries))


def calibration(
    predictions: DataFrame, keys: Sequence[str], n_bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compute the mean ``probability`` and observed delay rate per non-empty, equal-width probability ``band``."""
    band = floor(clip(col("probability") * n_bands, 0, n_bands - 1)).cast("int")
    return predictions.groupBy(*keys, band.alias("band")).agg(
        count("*").alias("n"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("delay_rate"),
    )


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` from the ``target`` and ``prediction`` columns.

    ``r2`` is null for fewer than two rows. With a constant target it is 1 for perfect predictions and 0 otherwise.
    """
    error = col("prediction") - col("target")
    n = count("*")
    mse = avg(error * error)
    r2 = (
        when(n < 2, None)
        .when(F.min("target") == F.max("target"), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop("target")))
    )
    return predictions.groupBy(*keys).agg(
        n.alias("n"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    )


def observed_and_predicted(predictions: DataFrame, key: str) -> DataFrame:
    """Return observed vs. predicted scatter plot points, with each model's observed range for the identity line."""
    points = predictions.withColumnsRenamed(
        {"target": "observed", "prediction": "predicted"}
    )
    bounds = points.groupBy(key).agg(
        F.min("observed").alias("observed_min"), F.max("observed").alias("observed_max")
    )
    return points.join(broadcast_if_small(bounds), key).select(
        *points.columns, "observed_min", "observed_max"
    )


def select_best_model(
    scores: DataFrame,
    name: str,
    metric: str,
    highest_wins: bool,
    tie_break: Column | None = None,
) -> DataFrame:
    """Return the best model's ``name``, ``metric_value`` and ``n_candidates``, or no rows if no model has a score.

    Ties are broken by the lowest ``tie_break``, which defaults to the ``name`` column.
    """
    tie_break = col(name) if tie_break is None else tie_break
    loss = F.round(-col(metric) if highest_wins else col(metric), TIE_DECIMALS)
    best_model = min_by(
        struct(name, col(metric).alias("metric_value")), struct(loss, tie_break)
    )
    return (
        scores.filter(col(metric).isNotNull())
        .agg(best_model.alias("winner"), count("*").alias("n_candidates"))
        .filter(col("n_candidates") > 0)
        .select("winner.*", "n_candidates")
    )


def mark_best(
    scores: DataFrame, metric: str, highest_wins: bool, tie_break: Column | None = None
) -> DataFrame:
    """Add ``is_best`` to a materialized DataFrame with one row per ``model``."""
    best_row = select_best_model(
        scores, "model", metric, highest_wins, tie_break
    ).first()
    return scores.withColumn(
        "is_best", col("model").eqNullSafe(best_row.model if best_row else None)
    )
