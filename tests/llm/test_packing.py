"""Tests for sequence packing plans and the assignment of document pieces to sequences."""

import random
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlens.llm.packing import assemble_sequences, split_documents, pack_pieces
from flightlens.llm.packing_plan import best_fit, linear_groups, plan_packing
from tests.comparing import assert_no_cross_joins_or_row_udfs
from tests.llm.texts import with_conflicting_columns


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        available = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if available < capacity:
            remaining_capacities.remove(available)
        remaining_capacities.append(available - length)
    return Counter(remaining_capacities)


def count_sequences(runs, histogram, capacity):
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0 and 0 <= run.free == capacity - sum(
            length * copies for length, copies in run.contents
        )
        for length, copies in run.contents:
            packed_counts[length] += run.count * copies
    assert packed_counts == histogram
    return sum(run.count for run in runs)


@pytest.mark.parametrize("seed", range(12))
def test_plans_pack_all_pieces_within_tolerance_of_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 256])
    lengths = [
        rng.randint(1, rng.choice([capacity, capacity // 2]))
        for _ in range(rng.choice([1, 30, 900]))
    ]
    histogram = Counter(lengths)
    expected = reference_best_fit(lengths, capacity)
    assert (
        sum(
            (
                Counter({run.free: run.count})
                for run in best_fit([], histogram, capacity)
            ),
            Counter(),
        )
        == expected
    )
    assert (
        count_sequences(plan_packing(histogram, capacity), histogram, capacity)
        <= expected.total() + 1
    )
    coarse_plan = plan_packing(histogram, capacity, n_groups=10)
    assert (
        count_sequences(coarse_plan, histogram, capacity) <= 1.2 * expected.total() + 1
    )


def test_plan_is_optimal_at_scale_on_best_fit_worst_case():
    n = 10**11
    histogram = Counter({520: 6 * n, 272: 6 * n, 264: 6 * n, 240: 12 * n})
    assert count_sequences(best_fit([], histogram, 1024), histogram, 1024) == 11 * n
    assert count_sequences(
        plan_packing(histogram, 1024), histogram, 1024
    ) == pytest.approx(9 * n, rel=1e-5)


def test_planning_does_not_hang_after_simulated_session_startup_fork(pytestconfig):
    script_lines = (
        "import subprocess, sys",
        "from flightlens.llm.packing_plan import plan_packing",
        "subprocess.run([sys.executable, '-V'], preexec_fn=lambda: None)",
        "plan_packing(dict.fromkeys(range(312, 713), 1), 1024)",
    )
    subprocess.run(
        [sys.executable, "-c", "\n".join(script_lines)],
        cwd=pytestconfig.rootpath,
        timeout=60,
        check=True,
    )


def test_groups_have_equal_cardinality_and_round_up():
    assert linear_groups({9: 1, 8: 3, 7: 1, 5: 4}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 7: 1, 5: 1},
        5: {5: 3},
    }
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)


def test_sequences_are_contiguous_and_documents_round_trip(spark):
    rng, capacity = random.Random(6), 32
    sizes = [
        0,
        30,
        31,
        32,
        63,
        64,
        5_000,
        *[10] * 150,
        *[rng.randint(1, 80) for _ in range(150)],
    ]
    tokens = {
        doc_id: rng.choices(range(3, 70_000), k=size)
        for doc_id, size in enumerate(sizes)
    }
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes() or None)
        for doc_id, ids in tokens.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, token_ids binary"), "piece", "ids"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            split_documents(docs_df, 2, capacity), "rank", "salt", "offset"
        ),
        capacity,
    )
    assert_no_cross_joins_or_row_udfs(packed_df)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    pieces = sorted(packed_df.collect())
    restored = defaultdict(list)
    for row in pieces:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == capacity
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {doc_id: [*ids, 2] for doc_id, ids in tokens.items()}
    n_tokens = sum(sizes) + len(sizes)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert set(sequences) == set(range(len(sequences)))
    assert (
        len(sequences)
        <= reference_best_fit([row.length for row in pieces], capacity).total()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, 5), (1, 0, 5), (None, 0, 5), (None, 0, 5)]]
)
def test_assigns_distinct_positions_to_duplicate_rows_and_handles_empty_input(
    spark, rows
):
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint"), 10
    )
    assert (
        sorted(packed_df.select("sequence_id", "offset").collect())
        == [(0, 0), (0, 5), (1, 0), (1, 5)][: len(rows)]
    )
