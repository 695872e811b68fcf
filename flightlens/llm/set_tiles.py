"""Exact set similarity join that finds edges between a group's components without materialising all pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    size,
    sort_array,
    when,
    xxhash64,
)

from flightlens.llm.arrays import lengths_to_offsets
from flightlens.llm.minhash import MinHash
from flightlens.runtime import broadcast_if_small, store

BLOCK_WEIGHT = 1 << 18
# A document's weight is its shingle count plus this overhead, which limits the number of short documents per block.
_WEIGHT_PER_DOCUMENT = 128


def prune_shingle_sets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep only ``shingles`` shared with another ``component``, and drop sets that cannot reach the threshold.

    A set that shares ``k`` shingles is at least as large as the smallest set containing each of them. This bound
    prunes, in linear time, texts that share only a passage and edited copies too dissimilar from all other texts.
    """
    exploded = shingle_sets.select(
        "id",
        "component",
        xxhash64("shingles").alias("variant"),
        size("shingles").cast("bigint").alias("size"),
        "shingles",
    ).select("id", "component", "variant", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(
            F.min("size").alias("smallest_holder"),
            (F.min("component") < F.max("component")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    pruned_sets = (
        exploded.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("id", "component", "variant", "size")
        .agg(
            collect_list("shingle").alias("shingles"),
            collect_list("smallest_holder").alias("holders"),
        )
    )

    def can_meet_threshold(min_set_size: Column, index: Column) -> Column:
        n_shared = index.cast("bigint") + 1
        return minhash.alike(n_shared, col("size"), greatest(min_set_size, n_shared))

    is_candidate = size(F.filter(sort_array("holders"), can_meet_threshold)) > 0
    return pruned_sets.filter(is_candidate).select(
        "id", "component", "size", "shingles"
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member to a ``block`` and replicate it to every tile (``left``, ``right``) that includes the block.

    A group's largest component by weight gets dedicated blocks, which are not compared with each other. A large
    cluster of already connected duplicates is therefore only compared with the few members outside it.
    """
    weight = F.sum(size("shingles") + _WEIGHT_PER_DOCUMENT).alias("weight")
    n_main = floor(F.max("weight") / block_weight)
    block_layouts = (
        members.groupBy("group", "component")
        .agg(weight)
        .groupBy("group")
        .agg(
            when(n_main > 0, max_by("component", "weight")).alias("main"),
            n_main.alias("n_main"),
            ceil(
                (F.sum("weight") - sign(n_main) * F.max("weight")) / block_weight
            ).alias("n_mixed"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
    )
    is_main = col("component").eqNullSafe(col("main"))
    id_hash = xxhash64("id")
    block = when(is_main, col("n_mixed") + pmod(id_hash, "n_main")).otherwise(
        pmod(id_hash, "n_mixed")
    )
    n_partners = col("n_mixed") + when(is_main, 0).otherwise(col("n_main"))
    replicated = members.join(broadcast_if_small(block_layouts), "group").select(
        "group",
        "component",
        "size",
        "shingles",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    return replicated.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare the tile's two blocks and return one edge for each merge of two components."""
    tile = tile.sort_by("block")
    blocks, sizes, labels = (
        tile[name].to_numpy().copy() for name in ("block", "size", "component")
    )
    offsets = lengths_to_offsets(pc.list_value_length(tile["shingles"]).to_numpy())
    unique_shingles, codes = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    right = np.searchsorted(blocks, tile["right"][0].as_py())
    right_codes = codes[offsets[right] :]
    right_starts = offsets[right:-1] - offsets[right]
    shingle_mask = np.zeros(len(unique_shingles), np.int32)
    edges = []
    for row in np.flatnonzero(blocks == tile["left"][0].as_py()):
        if (labels[right:] == labels[row]).all():
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = 1
        n_shared = np.add.reduceat(
            shingle_mask[right_codes], right_starts, dtype=np.int32
        ).astype(np.int64)
        shingle_mask[row_codes] = 0
        matched_labels = np.setdiff1d(
            labels[right:][minhash.alike(n_shared, sizes[row], sizes[right:])],
            labels[row],
        )
        edges += [(labels[row], other) for other in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def find_edges_within_groups(
    members: DataFrame, minhash: MinHash, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return edges connecting all components with similar sets in the same ``group``; ``members`` are pruned sets.

    Groups of any size are split into blocks of about ``block_weight`` shingles, and a task loads two blocks at a time.
    """
    tiles = _assign_tiles(store(members), block_weight).groupBy(
        "group", "left", "right"
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, minhash), "a bigint, b bigint"
    )
