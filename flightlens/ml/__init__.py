"""Feature preparation, delay models, clustering and anomaly detection on pyspark.ml."""
