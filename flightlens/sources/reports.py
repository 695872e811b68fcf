"""Read and write named outputs in an output directory: tables, CSV reports, JSON summaries and models.

Writing to an existing name overwrites only that output and leaves the rest of the directory unchanged.
"""

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightlens.runtime import new_shared_path
from flightlens.sources import files

# Use standard CSV quoting and preserve whitespace in values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame, using ``limit(0)`` so that the optimizer knows it is empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class OutputFolder:
    """An output directory for job results. ``folder / "name"`` returns a subdirectory."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "OutputFolder":
        """Return the output directory at ``path``, defaulting to a new path on shared storage."""
        return cls(spark, path or new_shared_path(spark, "outputs"))

    def __truediv__(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output ``name`` exists."""
        return files.exists(self.spark, self.path_of(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputing it downstream."""
        df.write.mode("overwrite").parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table. With a ``schema``, select only its columns and treat a missing table as empty."""
        if schema is None:
            return self.spark.read.parquet(self.path_of(name))
        empty_df = create_empty_df(self.spark, schema)
        if not self.has(name):
            return empty_df
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(name))
            .select(*empty_df.columns)
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a CSV report as a directory of part files with header rows, preserving any sort order of ``df``."""
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(self.path_of(name))

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read a CSV report with the given ``schema``."""
        return (
            self.spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .csv(self.path_of(name))
        )

    def write_json(self, name: str, summary: dict) -> None:
        """Write a small summary as a single JSON file."""
        files.write_text(
            self.spark,
            self.path_of(name),
            json.dumps(summary, indent=2, ensure_ascii=False),
        )

    def read_json(self, name: str, schema: str) -> DataFrame:
        """Read a JSON summary as one row, or return an empty DataFrame if it is missing. Fails on malformed JSON."""
        if not self.has(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(
            self.path_of(name), multiLine=True, mode="FAILFAST"
        )

    def write_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted pipeline in Spark ML format."""
        model.write().overwrite().save(self.path_of(name))

    def read_model(self, name: str) -> PipelineModel:
        """Load a fitted pipeline."""
        return PipelineModel.load(self.path_of(name))
