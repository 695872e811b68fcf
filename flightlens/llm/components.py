"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from flightlens.runtime import Scratch, broadcast_if_small, store


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the ``smallest`` id among itself and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Connect each unconverged node's larger neighbours to its smallest neighbour."""
    min_neighbours = broadcast_if_small(
        unconverged_nodes.select(col("node").alias("low"), "smallest")
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = broadcast_if_small(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with its ``component``, the smallest reachable id.

    Neighbour lists are never collected: the minimum is aggregated and joined back, so nodes can have any degree. The
    edge count never grows. Each iteration is checkpointed to shared storage and replaces the previous one.
    """
    spark = edge_list.sparkSession
    pairs = edge_list.toDF("a", "b")
    pairs = pairs.filter(col("a") != col("b"))
    with Scratch(spark) as scratch:
        edges = store(
            pairs.select(
                greatest("a", "b").alias("high"), least("a", "b").alias("low")
            ).distinct()
        )
        while True:
            nodes = store(_aggregate_neighbours(edges))
            # At convergence the graph is a star forest, where any node with a smaller neighbour has degree 1.
            unconverged_nodes = nodes.filter(
                (col("smallest") < col("node")) & (col("degree") > 1)
            )
            if unconverged_nodes.isEmpty():
                return scratch.keep(nodes).select(
                    "node", col("smallest").alias("component")
                )
            with Scratch(spark) as iteration_scratch:
                next_edges = iteration_scratch.keep(
                    store(_small_star(_large_star(edges, unconverged_nodes)))
                )
            scratch.release(edges, nodes)
            edges = next_edges
