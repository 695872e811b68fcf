"""Spark tuning defaults that must be set before the session starts. They do not affect correctness."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study uses several hundred generated classes; the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session_builder() -> SparkSession.Builder:
    """Create a session builder with :data:`DEFAULT_SPARK_CONF` for the caller to configure further."""
    return SparkSession.builder.appName("flightlens").config(map=DEFAULT_SPARK_CONF)
