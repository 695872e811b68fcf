"""Column expressions and joins shared by the text operators. All avoid name collisions with the caller's columns."""

import string
from collections.abc import Mapping
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, translate

from flightlens.functions.values import named
from flightlens.runtime import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in ``df`` (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields as columns, replacing any with the same name."""
    name = unused_column_name(df)
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys`` (null-safe), adding the matched row, or null, as struct ``output_col``."""
    records = broadcast_if_small(lookup_df).select(struct("*").alias(output_col))
    join_condition = reduce(
        and_, (value.eqNullSafe(col(output_col)[name]) for name, value in keys.items())
    )
    return df.join(records, join_condition, "left")
