"""Pack encoded rows into a table of binary blocks, for estimators that make many passes over the data.

Transferring data to Python has per-row and per-column overhead that would dominate every pass. A block losslessly
stores tens of thousands of rows in one binary value, at about thirty bytes per row. It is a dict of

- ``numbers``: the dictionary-encoded numeric columns, each as its distinct values and per-row indices;
- ``slots`` and ``runs``: the run-length-encoded combinations of one-hot slot indices. A missing index is stored as
  the column's slot count;
- ``carried``: the passthrough columns, such as the label, as an Arrow table.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from flightlens.ml.one_hot import get_slot_count

BLOCK = "block"
ROWS_PER_BLOCK = 60_000
_ARRAY = "_predictors"

# Pickle by value so that tasks can run this module's helpers without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_feature_layout(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, list]:
    """Split features into numeric (``numbers``) and categorical (``slots``) columns, with the latter's ``widths``."""
    widths = {
        name: width for name in feature_cols if (width := get_slot_count(df, name))
    }
    numeric_cols = [name for name in feature_cols if name not in widths]
    return {
        "numbers": numeric_cols,
        "slots": list(widths),
        "widths": list(widths.values()),
    }


def chunk_by_size(
    items: Iterable, target_size: int, size_fn: Callable = len
) -> Iterator[list]:
    """Group consecutive ``items`` into lists, ending each list as soon as it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk_size:
        yield chunk


def _block(table: pa.Table, layout: dict) -> dict:
    slots = np.empty(
        (len(layout["slots"]), len(table)),
        np.min_scalar_type(max(layout["widths"], default=0)),
    )
    for values, name, width in zip(slots, layout["slots"], layout["widths"]):
        values[:] = np.nan_to_num(table[name].to_numpy(), nan=width)
    order = np.lexsort(slots) if len(slots) else np.arange(len(table))
    slots = slots.take(order, axis=1)
    run_starts = np.flatnonzero(
        np.append(True, (slots[:, 1:] != slots[:, :-1]).any(axis=0))
    )
    numeric_cols = []
    for name in layout["numbers"]:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        values = encoded.dictionary.to_numpy(zero_copy_only=False).astype(float)
        numeric_cols.append(
            (
                values,
                encoded.indices.to_numpy()
                .astype(np.min_scalar_type(len(values)))
                .take(order),
            )
        )
    return {
        "numbers": numeric_cols,
        "slots": slots.take(run_starts, axis=1),
        "runs": np.diff(run_starts, append=len(table)).astype(np.int32),
        "carried": table.drop_columns(layout["numbers"] + layout["slots"]).take(order),
    }


def pack_batches(
    batches: Iterable[pa.RecordBatch], layout: dict
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's record batches into blocks. Columns not in ``layout`` are passed through."""
    for chunk in chunk_by_size(batches, ROWS_PER_BLOCK):
        yield serialize_block(_block(pa.Table.from_batches(chunk), layout))


def as_array(col_names: Sequence[str]) -> Column:
    """Combine columns into one array of doubles, which Spark transfers to Python far faster than separate columns."""
    return array(*[col(name).cast("double") for name in col_names]).cast(
        "array<double>"
    )


def array_columns(arrays: pa.Array, n_columns: int) -> np.ndarray:
    """Convert :func:`as_array` values to a NumPy array of shape (columns, rows), with NaN for null."""
    return np.ascontiguousarray(
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), n_columns)
        .T
    )


def pack_blocks(
    df: DataFrame, feature_cols: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Pack the feature and passthrough columns into blocks, storing the feature layout as column metadata."""
    layout = get_feature_layout(df, feature_cols)

    def expand_array(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = array_columns(batch[_ARRAY], len(feature_cols))
        passthrough = batch.drop_columns(_ARRAY)
        return pa.RecordBatch.from_arrays(
            [*features, *passthrough.columns],
            [*feature_cols, *passthrough.column_names],
        )

    narrow_df = df.select(as_array(feature_cols).alias(_ARRAY), *passthrough_cols)
    blocks_df = narrow_df.mapInArrow(
        lambda batches: pack_batches(map(expand_array, batches), layout),
        f"{BLOCK} binary",
    )
    return blocks_df.withMetadata(BLOCK, layout)


def serialize_block(block: dict, **extra_cols) -> pa.RecordBatch:
    """Pickle a block into a single-row record batch, along with any extra column values."""
    return pa.RecordBatch.from_pylist(
        [{BLOCK: pickle.dumps(block, pickle.HIGHEST_PROTOCOL), **extra_cols}]
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily deserialize the blocks in a partition's record batches."""
    return (
        pickle.loads(value.as_buffer()) for batch in batches for value in batch[BLOCK]
    )


def select_block_rows(
    block: dict, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the numeric features, slots and run lengths of the rows selected by ``mask``.

    The numeric features are indexed by column and preceded by a column of ones.
    """
    row_indices = np.flatnonzero(mask)
    dense = np.empty((1 + len(block["numbers"]), len(row_indices)))
    dense[0] = 1
    for column, (values, codes) in zip(dense[1:], block["numbers"]):
        values.take(
            codes if len(row_indices) == len(codes) else codes.take(row_indices),
            out=column,
            mode="clip",
        )
    runs = np.add.reduceat(mask, np.cumsum(block["runs"]) - block["runs"], dtype=int)
    return dense, block["slots"][:, runs > 0], runs[runs > 0]
