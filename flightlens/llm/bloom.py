"""Find candidate duplicate keys with a distributed pair of Bloom filters.

Each key sets four bits in one 64-bit word. The *once* filter holds the bits set by any row, and the *twice* filter
holds those set by at least two rows. A duplicate key therefore always matches *twice*, while a unique key rarely
does. Partial filters from different tasks merge losslessly, so the filters can be sliced to scale to any size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from flightlens.llm.arrays import to_binary_array
from flightlens.llm.frames import unused_column_name
from flightlens.llm.tasks import prepare_tasks
from flightlens.runtime import MAX_BROADCAST_BYTES, get_shuffle_partitions, store

BITS_PER_KEY = 16
MAX_WORDS_PER_SLICE = 1 << 22
MAX_BROADCAST_WORDS = MAX_BROADCAST_BYTES // 8
KEYS_PER_PARTIAL_FILTER = 500_000

# A key sets one bit in each 16-bit lane of the word. One nibble of the hash selects each bit position.
_LANES, _LANE_BITS = 4, 16
_ENTRY_DTYPE = np.dtype([("word", "<u4"), ("once", "<u8"), ("twice", "<u8")])


def _word_index(key_hash: Column, n_words: int) -> Column:
    return shiftrightunsigned(key_hash, 4 * _LANES) % n_words


def _bit_mask(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, 4 * lane).bitwiseAND(15).cast("int") + lane * _LANE_BITS
        for lane in range(_LANES)
    ]
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions),
    )


def _lane_mask(lane: int) -> np.uint64:
    return np.uint64(((1 << _LANE_BITS) - 1) << lane * _LANE_BITS)


def _build_partial_filters(keys: pa.Table, words_per_slice: int) -> pa.RecordBatch:
    """Build both filters for ``keys``, packing the populated words into one binary value per slice."""
    words, inverse = np.unique(keys["word"].to_numpy(), return_inverse=True)
    masks = keys["mask"].to_numpy().view(np.uint64)
    once, twice = np.zeros((2, len(words)), np.uint64)
    np.bitwise_or.at(once, inverse, masks)
    for lane in range(_LANES):
        bits = masks & _lane_mask(lane)
        _, first_indices, counts = np.unique(
            inverse * 64 + np.bitwise_count(bits - 1),
            return_index=True,
            return_counts=True,
        )
        np.bitwise_or.at(
            twice, inverse[first_indices[counts > 1]], bits[first_indices[counts > 1]]
        )
    entries = np.rec.fromarrays(
        [words % words_per_slice, once, twice], dtype=_ENTRY_DTYPE
    )
    slices, starts = np.unique(words // words_per_slice, return_index=True)
    packed = to_binary_array(
        entries.view(np.uint8), np.append(starts, len(words)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch({"slice": slices, "entries": packed.cast(pa.binary())})


def _build_duplicate_filter(keys: DataFrame, words_per_slice: int) -> DataFrame:
    """Return the merged *twice* filter as ``word`` and ``bits`` rows, omitting words that cannot match any key."""

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= KEYS_PER_PARTIAL_FILTER:
                yield _build_partial_filters(
                    pa.Table.from_batches(buffer), words_per_slice
                )
                buffer = []
        if buffer:
            yield _build_partial_filters(pa.Table.from_batches(buffer), words_per_slice)

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, words_per_slice), np.uint64)
        for batch in batches:
            for packed in batch["entries"]:
                entries = np.frombuffer(packed.as_buffer(), _ENTRY_DTYPE)
                twice[entries["word"]] |= entries["twice"] | (
                    once[entries["word"]] & entries["once"]
                )
                once[entries["word"]] |= entries["once"]
        matchable = np.flatnonzero(
            np.all([(twice & _lane_mask(lane)) != 0 for lane in range(_LANES)], axis=0)
        )
        yield pa.record_batch(
            {
                "word": matchable + key[0].as_py() * words_per_slice,
                "bits": twice[matchable].view(np.int64),
            }
        )

    prepare_tasks(keys.sparkSession)
    partial_filters = keys.mapInArrow(build_partials, "slice bigint, entries binary")
    return partial_filters.groupBy("slice").applyInArrow(
        merge_partials, "word bigint, bits bigint"
    )


def _lookup_folded_bits(bloom_filter: DataFrame, word: Column, n_words: int) -> Column:
    """Look up ``word`` in a broadcast copy of the filter OR-folded to ``n_words``. Folding adds no false negatives."""
    folded = (
        bloom_filter.groupBy((col("word") % n_words).alias("place"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_words, np.int64)
    bits[folded["place"].to_numpy()] = folded["bits"].to_numpy()
    broadcast_bits = bloom_filter.sparkSession.sparkContext.broadcast(bits)

    def lookup_bits(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_bits.value[indices.to_numpy()])

    return arrow_udf(lookup_bits, "bigint")(word % n_words)


def find_duplicate_candidates(
    df: DataFrame,
    key: Column,
    bits_per_key: float = BITS_PER_KEY,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus about 0.5% of the other rows as false positives.

    ``df`` is scanned three times, so it should be materialized. Lowering ``bits_per_key`` increases false positives
    but never causes false negatives. Rows are prefiltered without a shuffle, using a broadcast *twice* filter of at
    most ``max_broadcast_words``. If it had to be folded to fit, the candidates are then semi-joined to the full filter.
    """
    n_words = max(1, math.ceil(df.count() * bits_per_key / 64))
    words_per_slice = min(
        MAX_WORDS_PER_SLICE,
        math.ceil(n_words / get_shuffle_partitions(df.sparkSession)),
    )
    word = _word_index(xxhash64(key), n_words)
    mask = _bit_mask(xxhash64(key))
    bloom_filter = store(
        _build_duplicate_filter(
            df.select(word.alias("word"), mask.alias("mask")), words_per_slice
        )
    )
    candidates = df.filter(
        _lookup_folded_bits(
            bloom_filter, word, min(n_words, max_broadcast_words)
        ).bitwiseAND(mask)
        == mask
    )
    if n_words <= max_broadcast_words:
        return candidates
    filter_col = unused_column_name(df)
    has_all_bits = (col(filter_col)["word"] == word) & (
        col(filter_col)["bits"].bitwiseAND(mask) == mask
    )
    return candidates.join(
        bloom_filter.select(struct("*").alias(filter_col)), has_all_bits, "left_semi"
    )
