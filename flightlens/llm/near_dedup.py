"""Group near-duplicate documents with MinHash.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets and compared only
with the bucket's pivot (its smallest id), first by signature and then by full shingle set. This links nearly all
duplicates at linear cost. Buckets that still span multiple connected components are resolved exactly by
:mod:`flightlens.llm.set_tiles`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    size,
    struct,
)

from flightlens.functions.values import named
from flightlens.llm.components import connected_components
from flightlens.llm.frames import text_or_empty, unused_column_name
from flightlens.llm.minhash import MinHash
from flightlens.llm.set_tiles import (
    BLOCK_WEIGHT,
    find_edges_within_groups,
    prune_shingle_sets,
)
from flightlens.runtime import Scratch, broadcast_if_small, store


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return the ``row`` and ``id`` of each duplicate shingle set, with its first occurrence's id as ``original``."""
    originals = (
        sketches.groupBy("fingerprint")
        .agg(F.min(struct("id", "row")).alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    matched = sketches.join(broadcast_if_small(originals), "fingerprint")
    return matched.filter(col("row") != col("first.row")).select(
        "row", "id", col("first.id").alias("original")
    )


def _bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``bucket`` and non-pivot ``id``, with the bucket's smallest id as ``pivot``."""
    banded = sketches.select(
        "id", explode(minhash.buckets(col("signature"))).alias("bucket")
    )
    bounds = banded.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("largest")
    )
    shared_buckets = bounds.filter(col("pivot") < col("largest")).select(
        "bucket", "pivot"
    )
    return banded.join(broadcast_if_small(shared_buckets), "bucket").filter(
        col("id") != col("pivot")
    )


def _join_pair_values(pairs: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both ``id`` and ``pivot``. Join on the pivot last so its skew is visible in byte sizes."""
    pivot_values = df.select(
        col("id").alias("pivot"), col(column).alias(f"pivot_{column}")
    )
    return (
        pairs.select("id", "pivot")
        .join(df.select("id", column), "id")
        .join(pivot_values, "pivot")
    )


def _find_pivot_edges(
    pairs: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``pairs`` that pass both the signature filter and the exact Jaccard similarity check."""
    signatures_match = minhash.signatures_agree(
        col("signature"), col("pivot_signature")
    )
    matched = _join_pair_values(
        _join_pair_values(pairs, sketches, "signature").filter(signatures_match),
        texts,
        "text",
    )
    shingle_cols = {
        name: minhash.shingles(pairs.sparkSession, col(name))
        for name in ("text", "pivot_text")
    }
    sizes = [
        size(column).cast("bigint")
        for column in (array_intersect(*shingle_cols), *shingle_cols)
    ]
    return (
        matched.withColumns(shingle_cols)
        .filter(minhash.alike(*sizes))
        .select("id", "pivot")
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``group``, ``id`` and ``component`` of each member of a bucket that spans multiple components.

    A cluster of near-duplicates produces many buckets with mostly the same members. Buckets with the same minimum
    component are merged into one group to avoid repeated comparisons.
    """
    labels = broadcast_if_small(components.withColumnRenamed("node", "id"))
    labeled = members.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    bounds = labeled.groupBy("bucket").agg(
        F.min("component").alias("group"), F.max("component").alias("largest")
    )
    unresolved = bounds.filter(col("group") < col("largest")).select("bucket", "group")
    return (
        labeled.join(broadcast_if_small(unresolved), "bucket")
        .select("group", "id", "component")
        .distinct()
    )


def _find_remaining_edges(
    groups: DataFrame, texts: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    unresolved = texts.join(
        broadcast_if_small(groups.select("id", "component").distinct()), "id"
    )
    shingles = minhash.shingles(texts.sparkSession, col("text"))
    shingle_sets = store(
        unresolved.select("id", "component", shingles.alias("shingles"))
    )
    members = prune_shingle_sets(shingle_sets, minhash).join(
        groups.select("group", "id"), "id"
    )
    return find_edges_within_groups(members, minhash, block_weight)


def _compute_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    duplicates = store(_find_duplicate_sets(sketches))
    deduped = sketches.join(
        broadcast_if_small(duplicates.select("row")), "row", "left_anti"
    )
    members = store(_bucket_members(deduped, minhash))

    candidates = broadcast_if_small(
        members.select(explode(array("id", "pivot")).alias("id")).distinct()
    )
    texts = store(texts.join(candidates, "id", "left_semi").distinct())
    pairs = members.select("id", "pivot").distinct()
    labels = connected_components(
        _find_pivot_edges(
            pairs, deduped.join(candidates, "id", "left_semi"), texts, minhash
        )
    )

    new_edges = _find_remaining_edges(
        store(_find_unresolved_groups(members, labels)), texts, minhash, block_weight
    )
    return connected_components(
        labels.union(new_edges).union(duplicates.select("id", "original"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Every edge is verified on the full shingle sets, and bucket sizes are not capped. Text that is null or has no
    words matches nothing. Rows with the same id count as one document with the edges of all its texts. Rows with a
    null id match nothing and are kept. Ids must be integers, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        named(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    with Scratch(spark) as scratch:
        sketched = texts.select(
            "id", minhash.sketch(spark, col("text")).alias("sketch")
        )
        sketches = store(
            sketched.select(
                "id", "sketch.*", monotonically_increasing_id().alias("row")
            )
        )
        labels = _compute_components(
            texts, sketches, minhash, block_weight
        ).withColumnRenamed("node", "id")
        component = coalesce("component", "id")
        groups = sketches.join(broadcast_if_small(labels), "id", "left").select(
            col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return scratch.keep(store(groups))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` marks as ``kept``, preserving all columns."""
    id_col = unused_column_name(docs)
    dupes = (
        near_duplicate_groups(docs, minhash, key, text)
        .filter(~col("kept"))
        .select(col("doc_id").alias(id_col))
    )
    return docs.join(broadcast_if_small(dupes), named(key) == col(id_col), "left_anti")
