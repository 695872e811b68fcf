"""Tests comparing near-duplicate groups with a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flightlens.llm.components import connected_components
from flightlens.llm.minhash import MinHash
from flightlens.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from flightlens.llm.set_tiles import find_edges_within_groups, prune_shingle_sets
from tests.comparing import list_shared_table_paths
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations(shingle_sets.items(), 2)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def apply_random_edits(text, n_edits, draw):
    words = text.split()
    for _ in range(n_edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(3)}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    shared_prefix = generate_prose(1, 60)
    words = generate_prose(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "É b",
        "é b",
        *[generate_prose(3, 50)] * 40,
    ]
    texts += [
        apply_random_edits(generate_prose(4, 130), rng.randint(1, 4), rng)
        for _ in range(90)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(100 + n, rng.randint(0, 25))}"
        for n in range(60)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 6)]
    # Threshold boundary cases: one pair shares 85 of 100 shingles, the other 84.
    texts += [
        generate_prose(5, 104),
        generate_prose(5, 89),
        generate_prose(6, 104),
        generate_prose(6, 88),
    ]
    texts += [
        generate_prose(7, 30_000),
        generate_prose(7, 29_000),
        generate_prose(7, 20_000),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


def test_groups_match_pairwise_reference(spark):
    texts = corpus()
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        texts, find_similar_pairs(shingle_sets, 85)
    )
    rows = [*texts.items(), (0, texts[0]), (None, generate_prose(3, 50))]
    docs_df = with_conflicting_columns(documents(spark, rows), "component", "bucket")
    actual = near_duplicate_groups(docs_df, MinHash(85), block_weight=3_000).collect()
    expected = [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in [*texts, 0]
    ] + [(None, 46, None, True)]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("n_rows", [0, 4])
def test_drop_near_duplicates_keeps_lowest_id_and_preserves_columns(spark, n_rows):
    rows = [
        (4, generate_prose(1, 200)),
        (3, generate_prose(1, 190)),
        (2, None),
        (1, None),
    ][:n_rows]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 3][:n_rows]
    )


def test_tiled_comparison_connects_all_similar_components_in_large_group(spark):
    rng, minhash = random.Random(8), MinHash(80)
    shingle_sets = {
        n: set(rng.sample(range(20), rng.randint(10, 15))) for n in range(150)
    }
    components = {n: n if n >= 50 else 0 for n in shingle_sets}
    rows = [
        (n, components[n], sorted(shingles)) for n, shingles in shingle_sets.items()
    ]
    shingles_df = spark.createDataFrame(
        rows, "id bigint, component bigint, shingles array<bigint>"
    )
    members_df = prune_shingle_sets(shingles_df, minhash).withColumn("group", lit(0))
    edges = find_edges_within_groups(members_df, minhash, block_weight=2_500).collect()
    known_edges = list(components.items())
    expected = reference_connected_components(
        shingle_sets, known_edges + find_similar_pairs(shingle_sets, 80)
    )
    assert (
        reference_connected_components(shingle_sets, known_edges + edges) == expected
        and 1 < len(set(expected.values())) < 90
    )


def test_signature_agreement_approximates_jaccard_similarity(spark):
    minhash = MinHash(80)
    docs_df = documents(
        spark,
        [
            (2 * seed + n, generate_prose(seed, (104, 84)[n]))
            for seed in range(100)
            for n in (0, 1)
        ],
    )
    sketches = docs_df.select(
        "doc_id", minhash.sketch(spark, col("text"))["signature"]
    ).collect()
    signatures = np.array(
        [np.frombuffer(signature, "<u4") for _, signature in sorted(sketches)]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.16 / minhash.n_hashes) ** 0.5, rel=0.25)
    assert (
        agreement.min() * minhash.n_hashes
        > minhash.min_agreement
        > 0.6 * minhash.n_hashes
    )


def test_connected_components_handles_chains_stars_and_cycles_and_retains_one_table(
    spark,
):
    rng = random.Random(2)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 800)],
        (3, 2),
        (2, 3),
    ]
    edges_df = spark.createDataFrame([*edges, (7, 7), (8, None)], "a bigint, b bigint")
    paths_before = list_shared_table_paths(spark)
    nodes = {node for edge in edges for node in edge}
    assert dict(
        connected_components(edges_df).collect()
    ) == reference_connected_components(nodes, edges)
    assert len(list_shared_table_paths(spark) - paths_before) == 1
