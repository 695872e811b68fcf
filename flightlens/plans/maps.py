"""Jobs that build the airport and route map layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlens.operators.enrichment import airport_positions
from flightlens.operators.map_layers import airport_layer, route_layer
from flightlens.plans.inputs import read_modeling
from flightlens.runtime import run_concurrently
from flightlens.sources.airports import read_map_positions
from flightlens.sources.reports import OutputFolder
from flightlens.sources.tables import read_master, read_table, get_table_path
from flightlens.study.maps import map_airports, map_routes


def airport_map_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    positions_path: str | None = None,
) -> DataFrame:
    """Return the position, size, colour and caption of each geocoded origin airport. Positions may come from a CSV file."""
    positions = read_map_positions(
        spark, positions_path or get_table_path(data_dir, "airports_geo")
    )
    return map_airports(
        read_table(spark, data_dir, "flights"),
        positions,
        OutputFolder.at(spark, output_dir),
    )


def route_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the endpoints, line weight, colour and caption of the busiest routes."""
    flights = read_table(spark, data_dir, "flights")
    return map_routes(
        flights, read_master(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def map_layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre, colour range and maximum flight count of each non-empty layer."""
    flights = read_modeling(spark, data_dir)
    airport_extent, route_extent = run_concurrently(
        spark,
        lambda: airport_layer(
            flights, read_table(spark, data_dir, "airports_geo")
        ).extent,
        lambda: route_layer(
            flights, airport_positions(read_master(spark, data_dir))
        ).extent,
    )
    return airport_extent.select(lit("airports").alias("layer"), "*").union(
        route_extent.select(lit("routes"), "*")
    )
