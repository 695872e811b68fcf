"""Train a random forest as several subforests in parallel.

Spark ML shuffles a histogram of all features for every node from every partition. With a million nodes, this costs
more than scanning the rows, so training is far cheaper on a few large partitions. The trees are independent, so
training is parallelized across trees instead.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession

TREES_PER_SUBFOREST = 25

# Spark adds the partition index to the seed, so subforest seeds must differ by more than any partition index.
_SEED_STRIDE = 1 << 32


def is_forest(estimator: Estimator) -> bool:
    """Return whether ``estimator`` is a random forest classifier or regressor."""
    return isinstance(estimator, RandomForestClassifier | RandomForestRegressor)


def split_forest(forest: Estimator) -> list[Estimator]:
    """Split ``forest`` into subforest estimators with distinct seeds and the same total number of trees."""
    n_trees = forest.getNumTrees()
    seed = forest.getSeed()
    sizes = [
        min(TREES_PER_SUBFOREST, n_trees - start)
        for start in range(0, n_trees, TREES_PER_SUBFOREST)
    ]
    return [
        forest.copy({forest.numTrees: size, forest.seed: seed + index * _SEED_STRIDE})
        for index, size in enumerate(sizes)
    ]


def merge_subforests(
    spark: SparkSession, forest: Estimator, subforests: Sequence[Model]
) -> Model:
    """Merge the trees of the fitted ``subforests`` into a standard Spark ML model with the params of ``forest``."""
    first = subforests[0]
    trees = [tree for subforest in subforests for tree in subforest._java_obj.trees()]
    tree_class, model_class = (
        getattr(spark._jvm, obj.getClass().getName())
        for obj in (trees[0], first._java_obj)
    )
    dims = (
        [first.numFeatures, first.numClasses]
        if isinstance(forest, RandomForestClassifier)
        else [first.numFeatures]
    )
    java_model = model_class(
        forest.uid, first._new_java_array(trees, tree_class), *dims
    )
    return forest._copyValues(type(first)(java_model))
