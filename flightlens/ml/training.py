"""Train one or more estimators concurrently on a feature table, and cross-validate them."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lit, stddev_pop, xxhash64

from flightlens.ml.binned_boosting import fit_boosting, is_boosting
from flightlens.ml.binned_forests import fit_forest
from flightlens.ml.binned_trees import (
    SAMPLING_KEY,
    has_supported_params,
    tasks_per_level,
)
from flightlens.ml.blocks import BLOCK, pack_blocks
from flightlens.ml.features import (
    ENCODED_COLUMNS,
    build_feature_table,
    fit_encoding,
    fit_preparation,
    build_vectorizer,
)
from flightlens.ml.fit_queue import FitQueue
from flightlens.ml.forests import split_forest, is_forest, merge_subforests
from flightlens.ml.logistic import PACKED_FEATURES, RidgeLogistic, packed_features
from flightlens.ml.scoring import DelayClassificationOutput
from flightlens.ml.vectors import FEATURES
from flightlens.ml.weights import count_by_class, weights_by_class, with_weights
from flightlens.operators.enrichment import enrich
from flightlens.operators.ranking_metrics import ranking_scores
from flightlens.operators.sampling import N_FOLDS
from flightlens.runtime import (
    Scratch,
    checkpoint,
    coalesce_for_sketching,
    map_concurrently,
    run_concurrently,
    repartition_if_small,
    store,
    checkpoint_and_clean_up,
)

# Spark ML tree estimators use up to 1 KB of memory per row and launch a job for every level of every tree.
# Keep partitions small enough to fit in memory and, on small tables, large enough to amortize the job overhead.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 250_000
SMALL_TABLE_PARTITIONS = 8
# Cores are idle between tree levels, so allow this many in-flight tasks per core.
TASKS_PER_CORE = 2
# Levels of binned trees finish so quickly that their tasks run for only about this fraction of the time.
BINNED_UTILIZATION = 1 / 3
# Below this row count, train trees with Spark ML, unless boosting needs so many levels that its jobs take minutes.
MIN_BINNED_ROWS = SMALL_TABLE_PARTITIONS * MIN_ROWS_PER_TASK
LONG_BOOSTING_LEVELS = 1_000

# Sort for cache locality: adjacent rows tend to reach the same tree node and update the same histogram.
_TRAINING_ORDER = ("dep_hour", "airline", "month", "origin_airport", "flight_id")
_FIT_QUEUE = FitQueue()
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class FeatureSet:
    """A materialized feature table (``rows``) and the fitted ``preparation`` that derives it from enriched flights."""

    preparation: PipelineModel
    rows: DataFrame

    @classmethod
    def of(cls, flights: DataFrame, airports: DataFrame | None) -> "FeatureSet":
        """Build and materialize the features once for reuse in splitting, training and scoring."""
        preparation = fit_preparation(flights)
        return cls(
            preparation,
            store(
                build_feature_table(
                    enrich(repartition_if_small(flights), airports), preparation
                )
            ),
        )

    def deployable(self, model: PipelineModel) -> PipelineModel:
        """Prepend the preparation stages to ``model`` so the saved pipeline can score enriched flights directly."""
        return PipelineModel([*self.preparation.stages, *model.stages])


def _n_partitions(estimator: Estimator, n_rows: int) -> int:
    """Return the training partition count. Spark seeds sampling per partition, so it must not depend on core count."""
    min_partitions = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    return (
        min_partitions
        if is_forest(estimator)
        else max(
            min_partitions, min(SMALL_TABLE_PARTITIONS, n_rows // MIN_ROWS_PER_TASK)
        )
    )


def _share_of_cluster(spark: SparkSession, n_tasks: float) -> float:
    return n_tasks / (TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def _n_levels(estimator: Estimator) -> int:
    """Return the total number of tree levels to train, as a proxy for training time."""
    factors = (
        estimator.getOrDefault(name)
        for name in ("numTrees", "maxIter", "maxDepth")
        if estimator.hasParam(name)
    )
    return math.prod(factors)


def _vector_column(estimator: Estimator) -> str:
    return (
        estimator.getOrDefault("featuresCol")
        if estimator.hasParam("featuresCol")
        else FEATURES
    )


def _select_binned_trainer(
    estimator: Estimator, n_rows: int
) -> Callable[..., Model] | None:
    """Return the binned trainer for ``estimator``, or None if the fit is too small or its params are unsupported."""
    is_long_fit = (
        is_boosting(estimator)
        and _n_levels(estimator) > LONG_BOOSTING_LEVELS
        and _n_partitions(estimator, n_rows) > 1
    )
    if n_rows < MIN_BINNED_ROWS and not is_long_fit:
        return None
    if (
        is_forest(estimator)
        and estimator.getBootstrap()
        and estimator.getSubsamplingRate() == 1
    ):
        return fit_forest if has_supported_params(estimator) else None
    return (
        fit_boosting
        if is_boosting(estimator) and has_supported_params(estimator)
        else None
    )


def fit_models(
    df: DataFrame, estimators: Mapping[str, Estimator], output: Transformer
) -> dict[str, PipelineModel]:
    """Fit scaling, encoding and class weights on ``df`` once, then train every estimator on the encoded data.

    Given the same data and seeds, results are reproducible on any number of cores. The encoded data is removed afterwards.
    """
    spark = df.sparkSession
    class_counts, encoding = run_concurrently(
        spark, lambda: count_by_class(df), lambda: fit_encoding(df)
    )
    n_rows = sum(class_counts.values())
    if n_rows == 0:
        raise ValueError("There are no training flights to learn from.")

    def get_input_layout(estimator: Estimator) -> tuple[str, int]:
        if isinstance(estimator, RidgeLogistic) or _select_binned_trainer(
            estimator, n_rows
        ):
            return BLOCK, 0
        return _vector_column(estimator), _n_partitions(estimator, n_rows)

    def materialize_input(layout: tuple[str, int]) -> DataFrame:
        features_col, n_partitions = layout
        if features_col == BLOCK:
            passthrough_cols = [col("label").cast("tinyint")]
            if any(
                _select_binned_trainer(estimator, n_rows)
                for estimator in estimators.values()
            ):
                passthrough_cols += [
                    col("target").cast("double"),
                    xxhash64("flight_id").alias(SAMPLING_KEY),
                ]
            return checkpoint(
                pack_blocks(
                    encoding.transform(coalesce_for_sketching(df)),
                    ENCODED_COLUMNS,
                    *passthrough_cols,
                )
            )
        if features_col == PACKED_FEATURES:
            encoded_df = encoding.transform(df)
            return store(
                encoded_df.select(packed_features(encoded_df, ENCODED_COLUMNS), "label")
            )
        sorted_df = df.repartition(n_partitions, "flight_id").sortWithinPartitions(
            *_TRAINING_ORDER
        )
        encoded_df = build_vectorizer().transform(encoding.transform(sorted_df))
        return checkpoint(
            encoded_df.select(
                FEATURES,
                col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
                "target",
            )
        )

    def fit_queued(estimator: Estimator) -> Model:
        with _FIT_QUEUE.turn(
            _share_of_cluster(spark, _n_partitions(estimator, n_rows)),
            _n_levels(estimator) * n_rows,
        ):
            if isinstance(estimator, RidgeLogistic):
                return estimator.refit(
                    inputs[get_input_layout(estimator)],
                    None,
                    weights_by_class(class_counts)["row_weight"],
                )
            return estimator.fit(
                with_weights(inputs[get_input_layout(estimator)], class_counts)
            )

    def fit_pipeline(name: str) -> PipelineModel:
        estimator = estimators[name]
        if trainer := _select_binned_trainer(estimator, n_rows):
            cluster_share = _share_of_cluster(
                spark, tasks_per_level(spark, n_rows) * BINNED_UTILIZATION
            )
            # Forests train their trees in parallel and saturate the cores. Boosting is sequential, so schedule it first.
            with _FIT_QUEUE.turn(
                cluster_share,
                (
                    estimator.getMaxDepth()
                    if is_forest(estimator)
                    else _n_levels(estimator)
                )
                * n_rows,
            ):
                model = trainer(
                    estimator,
                    inputs[get_input_layout(estimator)],
                    n_rows,
                    weights_by_class(class_counts),
                )
        elif is_forest(estimator):
            model = merge_subforests(
                spark,
                estimator,
                map_concurrently(spark, fit_queued, split_forest(estimator)),
            )
        else:
            model = fit_queued(estimator)
        vectorizer_stages = (
            []
            if get_input_layout(estimator)[0] in (BLOCK, PACKED_FEATURES)
            else [build_vectorizer()]
        )
        return PipelineModel([*encoding.stages, *vectorizer_stages, model, output])

    layouts = set(map(get_input_layout, estimators.values()))
    longest_first = sorted(estimators, key=lambda name: -_n_levels(estimators[name]))
    with Scratch(spark):
        inputs = dict(zip(layouts, map_concurrently(spark, materialize_input, layouts)))
        models = dict(
            zip(longest_first, map_concurrently(spark, fit_pipeline, longest_first))
        )
    return {name: models[name] for name in estimators}


def predict_with_each(
    models: Mapping[str, PipelineModel], df: DataFrame, *columns: str
) -> DataFrame:
    """Score ``df`` with each model and union the checkpointed ``columns``, adding the model name as ``model``."""

    def predict(name: str) -> DataFrame:
        return checkpoint(
            models[name].transform(df).select(lit(name).alias("model"), *columns)
        )

    return reduce(DataFrame.union, map_concurrently(df.sparkSession, predict, models))


def cross_validate(
    df: DataFrame, estimators: Mapping[str, Estimator], n_folds: int = N_FOLDS
) -> DataFrame:
    """Return each classifier's ``roc_auc`` per ``fold``, with the mean and population standard deviation across folds.

    Scaling, encoding, class weights and the model are all refitted on the training folds of each split.
    """

    def predict_fold(folds_df: DataFrame, fold: int) -> DataFrame:
        models = fit_models(
            folds_df.filter(col("fold") != fold),
            estimators,
            DelayClassificationOutput(),
        )
        predictions = predict_with_each(
            models, folds_df.filter(col("fold") == fold), "label", "probability"
        )
        return predictions.withColumn("fold", lit(fold))

    def score_folds() -> DataFrame:
        # Materializing the fold assignments once is cheaper than recomputing them on every pass.
        folds_df = store(df)
        # Each running fold holds an encoded copy of its data, so run folds sequentially if one saturates the cluster.
        parallelism = (
            n_folds
            if _share_of_cluster(spark, folds_df.count() / MAX_ROWS_PER_TASK) < 1
            else 1
        )
        predictions = map_concurrently(
            spark, partial(predict_fold, folds_df), range(n_folds), parallelism
        )
        out_of_fold_df = reduce(DataFrame.union, predictions)
        return ranking_scores(out_of_fold_df, ["model", "fold"])

    spark = df.sparkSession
    model_window = Window.partitionBy("model")
    return checkpoint_and_clean_up(spark, score_folds).select(
        "model",
        "fold",
        (col("n_positive") + col("n_negative")).alias("n_held"),
        "roc_auc",
        avg("roc_auc").over(model_window).alias("cv_roc_auc_mean"),
        stddev_pop("roc_auc").over(model_window).alias("cv_roc_auc_std"),
    )
