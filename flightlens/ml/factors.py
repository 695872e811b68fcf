"""Extract the coefficients and odds ratios of a fitted logistic regression model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, inline

from flightlens.columns import NUMERIC_PREDICTORS
from flightlens.functions.values import constant

_FIELDS = {
    "predictor": "string",
    "kind": "string",
    "category": "string",
    "coefficient": "double",
}


def extract_odds_ratios(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per coefficient, with its ``odds_ratio``, for a logistic model from ``fit_models``.

    ``kind`` identifies the effect: 'number' for an increase of one standard deviation, 'category' for a single
    category (which may be null), or 'rare_categories' for the infrequent categories that share an indicator.
    """
    _, one_hot, logistic, _ = model.stages
    terms = [(name, "number", None) for name in NUMERIC_PREDICTORS]
    for name, categories in one_hot.getOrDefault(one_hot.frequent).items():
        terms += [(name, "category", category) for category in categories]
        if name in one_hot.getOrDefault(one_hot.pooled):
            terms.append((name, "rare_categories", None))
    _, *coefficients = logistic.as_array().tolist()
    records = [
        dict(zip(_FIELDS, (*term, value)))
        for term, value in zip(terms, coefficients, strict=True)
    ]
    records_col = constant(
        records, f"array<struct<{', '.join(map(' '.join, _FIELDS.items()))}>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(records_col))
        .withColumn("odds_ratio", exp("coefficient"))
    )
