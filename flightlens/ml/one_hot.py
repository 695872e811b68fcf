"""One-hot encoding with a cap on the number of indicators per column.

A column's most frequent categories each get a slot, in ascending order with nulls last. The remaining training
categories share one extra slot, and categories unseen during training are encoded as all zeros.
"""

import zlib
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, try_element_at, when

from flightlens.functions.values import constant, named
from flightlens.ml.stages import PersistableStage, StageWriter
from flightlens.operators.frequencies import code_frequencies, top_codes
from flightlens.runtime import broadcast_if_small, checkpoint

MAX_SLOTS = 65
_LOOKUP_BUCKETS = 61


def slot_names(names: Sequence[str]) -> list[str]:
    """Return the output column names of :class:`CappedOneHotModel`."""
    return [f"{name}_slot" for name in names]


def get_slot_count(df: DataFrame, name: str) -> int | None:
    """Return the number of indicators for a slot column, or ``None`` for any other column."""
    return df.schema[name].metadata.get("n_slots")


def _lookup_slot(code: Column, categories: list[str | None]) -> Column:
    # Spark scans map literals linearly, so hash the categories into buckets of about one entry each.
    buckets = [{} for _ in range(_LOOKUP_BUCKETS)]
    for index, category in enumerate(categories):
        if category is not None:
            buckets[zlib.crc32(category.encode()) % _LOOKUP_BUCKETS][category] = index
    bucket = (crc32(code.cast("binary")) % _LOOKUP_BUCKETS).cast("int")
    slot = try_element_at(constant(buckets, "array<map<string, int>>")[bucket], code)
    return (
        when(code.isNull(), categories.index(None)).otherwise(slot)
        if None in categories
        else slot
    )


class CappedOneHotModel(PersistableStage, Model):
    """Adds ``<column>_slot`` for each fitted column: the active one-hot index, or null for an unseen category.

    Frequent categories are few enough to store in params. The number of rare categories is unbounded, so they are
    kept in the ``rare_codes`` lookup table, which is joined during encoding and saved as Parquet.
    """

    frequent = Param(
        Params._dummy(),
        "frequent",
        "the categories with a slot of their own, in slot order, by column",
    )
    pooled = Param(
        Params._dummy(),
        "pooled",
        "the columns that have a shared slot for rare categories",
    )
    rare_codes: DataFrame | None = None

    @property
    def widths(self) -> dict[str, int]:
        """The number of slots per column."""
        pooled_cols = self.getOrDefault(self.pooled)
        return {
            name: len(values) + (name in pooled_cols)
            for name, values in self.getOrDefault(self.frequent).items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df, slots = dataset, []
        for name, categories in self.getOrDefault(self.frequent).items():
            slot = _lookup_slot(col(name), categories)
            if name in self.getOrDefault(self.pooled):
                rare_df = self.rare_codes.filter(col("column_name") == name).toDF(
                    f"_rare_in_{name}", f"_rare_{name}"
                )
                joined_df = joined_df.join(
                    rare_df, col(name).eqNullSafe(col(f"_rare_{name}")), "left"
                )
                slot = when(
                    col(f"_rare_in_{name}").isNotNull(), len(categories)
                ).otherwise(slot)
            slots.append(
                slot.cast("int").alias(
                    f"{name}_slot", metadata={"n_slots": self.widths[name]}
                )
            )
        return joined_df.select(*map(named, dataset.columns), *slots)

    def write(self) -> StageWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.rare_codes is not None:
            self.instance.rare_codes.write.parquet(f"{path}/rare_codes")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> CappedOneHotModel:
        model = super().load(path)
        if model.getOrDefault(model.pooled):
            model.rare_codes = broadcast_if_small(
                self.sparkSession.read.parquet(f"{path}/rare_codes")
            )
        return model


class CappedOneHot(PersistableStage, Estimator, HasInputCols):
    """Learns the categories of the input columns in one pass, treating null as a category."""

    maxSlots = Param(
        Params._dummy(),
        "maxSlots",
        "the most indicators of one column, the shared one included",
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(maxSlots=MAX_SLOTS)

    def _fit(self, dataset: DataFrame) -> CappedOneHotModel:
        names = self.getInputCols()
        max_slots = self.getOrDefault(self.maxSlots)
        frequencies_df = checkpoint(code_frequencies(dataset, names))
        top_df = top_codes(frequencies_df, max_slots)
        sorted_rows = sorted(
            top_df.collect(), key=lambda row: (row.value is None, row.value or "")
        )
        frequent_rows = [row for row in sorted_rows if row.place < max_slots]
        pooled_cols = sorted(
            row.column_name for row in sorted_rows if row.place == max_slots
        )
        model = CappedOneHotModel(
            frequent={
                name: [row.value for row in frequent_rows if row.column_name == name]
                for name in names
            },
            pooled=pooled_cols,
        )
        if pooled_cols:
            unpooled_df = top_df.filter(col("place") < max_slots).select(
                "column_name", "value"
            )
            model.rare_codes = broadcast_if_small(
                frequencies_df.select("column_name", "value").subtract(unpooled_df)
            )
        return model
