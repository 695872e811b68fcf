"""Pack tokenized documents into as few fixed-length training sequences as possible, splitting only oversized ones."""

import math
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from flightlens.functions.values import named
from flightlens.llm.frames import join_lookup
from flightlens.llm.merge_transducer import TOKEN_TYPE
from flightlens.llm.packing_plan import N_GROUPS, Run, plan_packing
from flightlens.runtime import store

CAPACITY = 1024
MIN_SALTS = 32
PIECES_PER_SALT = 100_000

_TOKEN_BYTES = TOKEN_TYPE.itemsize
_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "n_pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_documents(
    docs: DataFrame,
    eos_id: int,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    ids: str = "token_ids",
) -> DataFrame:
    """Append ``eos_id`` to each document and split it into ``capacity``-token pieces. Only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``. Null or empty token ids
    produce the single piece ``[eos_id]``. Duplicate rows produce duplicate pieces, and other columns are ignored.
    """
    ids_with_eos = concat(
        coalesce(named(ids), lit(b"")), lit(eos_id.to_bytes(_TOKEN_BYTES, "little"))
    )
    n_tokens = (F.length("ids") / _TOKEN_BYTES).cast("bigint")

    def slice_piece(end: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        tokens = substring(
            "ids",
            (start * _TOKEN_BYTES + 1).cast("int"),
            ((end - start) * _TOKEN_BYTES).cast("int"),
        )
        return struct(
            start.alias("start"),
            (end - start).alias("length"),
            tokens.alias("token_ids"),
        )

    pieces = transform(
        sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity)), slice_piece
    )
    input_df = docs.select(named(key).alias("doc_id"), ids_with_eos.alias("ids"))
    return input_df.select("doc_id", posexplode(pieces).alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*"
    )


def _build_slot_table(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Convert the packing plan to a lookup table from piece length and rank range to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            slot = (
                length,
                next_rank[length],
                run.count * copies,
                copies,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_FIELDS, slot)))
            next_rank[length] += run.count * copies
            offset += length * copies
        first_sequence += run.count
    return spark.createDataFrame(
        pa.Table.from_pylist(
            slots, pa.schema([(name, pa.int64()) for name in _SLOT_FIELDS])
        )
    )


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Return each piece as ``row`` with a consecutive ``rank`` within its ``length``, using salting to avoid skew."""
    salt = pmod(xxhash64("doc_id", "piece"), lit(n_salts))
    salted = pieces.select(struct("*").alias("row"), "length", salt.alias("salt"))
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", n_preceding.alias("n_earlier"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    joined = join_lookup(
        salted,
        salt_offsets,
        {"length": col("length"), "salt": col("salt")},
        "salt_start",
    )
    return joined.select(
        "row", "length", (col("salt_start.n_earlier") + rank_in_salt - 1).alias("rank")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, n_groups: int = N_GROUPS
) -> DataFrame:
    """Add or replace ``sequence_id`` (consecutive from 0) and ``offset``. Requires ``doc_id``, ``piece``, ``length``.

    A single packing plan is computed for the corpus from the length histogram, which has at most ``capacity`` rows.
    Pieces of equal length are interchangeable, so each is assigned a slot by its rank within that length. The result
    is independent of input partitioning. Duplicate rows are placed separately, and empty input produces empty output.
    """
    pieces = store(pieces)
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    slots = _build_slot_table(
        pieces.sparkSession, plan_packing(histogram, capacity, n_groups)
    )
    n_salts = max(
        MIN_SALTS, math.ceil(max(histogram.values(), default=0) / PIECES_PER_SALT)
    )

    slot_rank = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_rank >= 0)
        & (slot_rank < col("n_pieces"))
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", slot_rank, col("copies")),
        )
        .withField(
            "offset", col("first_offset") + slot_rank % col("copies") * col("length")
        )
    )
    joined = _rank_within_length(pieces, n_salts).join(broadcast(slots), join_condition)
    return joined.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
