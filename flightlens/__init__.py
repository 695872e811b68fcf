"""Flight-delay analytics on Spark: cleaning, profiling, delay models, map layers and streaming jobs."""

__version__ = "0.1.0"
