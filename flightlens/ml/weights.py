"""Sample weights that correct for class imbalance in training, where delayed flights are the minority class."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flightlens.functions.values import lookup_value


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count for each ``label`` present in ``df``."""
    return dict(df.groupBy("label").count().collect())


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a weight column that gives every class the same total weight and sums to the row count."""
    class_total = sum(class_counts.values()) / max(len(class_counts), 1)
    return lookup_value(
        col("label"),
        {label: class_total / count for label, count in class_counts.items()},
        "double",
    )


def positive_weight(class_counts: Mapping[int, int]) -> float:
    """Return the ratio of on-time to delayed flights, with a minimum of 1."""
    return max(1.0, class_counts.get(0, 0) / class_counts.get(1, 1))


def weights_by_class(class_counts: Mapping[int, int]) -> dict[str, list[float]]:
    """Return the weights of labels 0 and 1 for each column added by :func:`with_weights`."""
    class_total = sum(class_counts.values()) / max(len(class_counts), 1)
    balanced_weights = [
        class_total / class_counts[label] if label in class_counts else 0.0
        for label in (0, 1)
    ]
    return {
        "row_weight": balanced_weights,
        "boost_weight": [1.0, positive_weight(class_counts)],
    }


def with_weights(df: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
    """Add ``row_weight``, which balances the classes, and ``boost_weight``, which only upweights delayed flights."""
    boost_weight = when(col("label") == 1, positive_weight(class_counts)).otherwise(1.0)
    return df.withColumns(
        {"row_weight": balanced_weight(class_counts), "boost_weight": boost_weight}
    )
