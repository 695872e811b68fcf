"""Column expressions for delay labels, regression targets and predicted classes."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from flightlens.columns import DELAY_THRESHOLD
from flightlens.functions.values import clip, flag, nan_to_null

DECISION_THRESHOLD = 0.5


def delay_label(
    delay_col: str = "departure_delay", threshold: float = DELAY_THRESHOLD
) -> Column:
    """Return 1 if the delay is strictly greater than ``threshold`` minutes, else 0 (including null or NaN)."""
    return flag(nan_to_null(col(delay_col)) > threshold)


def clipped_delay(
    bounds: tuple[float, float], delay_col: str = "departure_delay"
) -> Column:
    """Clip the delay to ``bounds`` to limit the effect of outliers. Returns null for null or NaN."""
    return clip(nan_to_null(col(delay_col)), *bounds)


def predicted_class(
    probability_col: str = "probability", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the delay probability is at least ``threshold``, 0 if it is lower, and null if it is missing."""
    return (nan_to_null(col(probability_col)) >= threshold).cast("int")
