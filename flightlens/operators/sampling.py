"""Seeded samples, splits, folds and label masks with exact sizes.

``sample`` and ``randomSplit`` return approximate sizes and depend on partitioning. This module orders rows by a
seeded hash of ``flight_id`` instead, so reruns select the same flights regardless of the physical layout.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from flightlens.columns import SEED, UNLABELED
from flightlens.functions.values import long_literal, lookup_value
from flightlens.operators.selection import KeyOrder

SAMPLE_SIZE = 25_000
TEST_FRACTION = 0.2
N_FOLDS = 3
UNLABELED_FRACTION = 0.55


def is_train() -> Column:
    """Return a predicate for the training rows assigned by :func:`split_rows`."""
    return col("split") == "train"


def _random_order(
    flights: DataFrame, salt: str, seed: int, stratum: Column | None = None
) -> KeyOrder:
    # xxhash64 is one-to-one on a single bigint, so unique ids never collide. Each salt gives a different ordering.
    key = xxhash64(lit(salt), lit(seed), col("flight_id").cast("bigint"))
    return KeyOrder(flights, key, stratum)


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float via its decimal string, so 0.2 becomes exactly 1/5 rather than the nearest double."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))


def allocate_proportionally(n_samples: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``n_samples`` in proportion to ``sizes`` by the largest remainder method; ties go to the lower key."""
    total = sum(sizes.values())
    quotas = {key: n_samples * size // total for key, size in sizes.items()}
    keys_by_remainder = sorted(
        sizes, key=lambda key: (-(n_samples * sizes[key] % total), key)
    )
    for key in keys_by_remainder[: n_samples - sum(quotas.values())]:
        quotas[key] += 1
    return quotas


def compute_test_sizes(
    sizes: Mapping[int, int], test_share: float = TEST_FRACTION
) -> dict[int, int]:
    """Return the test row count per class, proportional to class size and summing to ``ceil(test_share * rows)``."""
    return allocate_proportionally(
        math.ceil(_to_exact_fraction(test_share) * sum(sizes.values())), sizes
    )


def sample_at_most(
    flights: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` flights uniformly without replacement, or return all of them if there are fewer."""
    return flights.filter(_random_order(flights, "sample", seed).among_first(n))


def split_rows(
    flights: DataFrame,
    stratify_by: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, which is 'test' for exactly ``ceil(test_share * rows)`` random rows and 'train' for the rest.

    With ``stratify_by``, test rows are allocated proportionally across classes. ``n_test`` is the number of test
    rows in the row's class, or in the whole table for an unstratified split.
    """
    stratum = col(stratify_by) if stratify_by else lit(0)
    order = _random_order(flights, "split", seed, stratum)
    test_sizes = compute_test_sizes(order.sizes, test_share)
    split_index = order.deal({label: [size] for label, size in test_sizes.items()})
    n_test = lookup_value(stratum, test_sizes, "bigint")
    return flights.withColumns(
        {"split": when(split_index == 0, "test").otherwise("train"), "n_test": n_test}
    )


def assign_folds(
    flights: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a random ``fold`` to each training row from :func:`split_rows`, and add their count as ``n_train``.

    Fold sizes differ by at most one, both overall and within each ``label``. ``fold`` is null for test rows.
    """
    order = _random_order(flights, "fold", seed, when(is_train(), col("label")))
    fold_sizes, n_train = {}, 0
    for label, size in order.sizes.items():
        # Assign remainder rows to folds round-robin, continuing from where the previous class stopped.
        base, remainder = divmod(size, n_folds)
        fold_sizes[label] = [
            base + ((fold - n_train) % n_folds < remainder)
            for fold in range(n_folds - 1)
        ]
        n_train += size
    return flights.withColumns(
        {"fold": order.deal(fold_sizes), "n_train": long_literal(n_train)}
    )


def hide_labels(
    flights: DataFrame, fraction: float = UNLABELED_FRACTION, seed: int = SEED
) -> DataFrame:
    """Mask the labels of ``fraction`` of each class's training rows from :func:`split_rows`.

    ``given_label`` is -1 for masked rows, ``label`` for other training rows and null for test rows.
    ``n_train_labeled`` and ``n_train_unlabeled`` count the unmasked and masked labels.
    """
    order = _random_order(flights, "mask", seed, when(is_train(), col("label")))
    mask_sizes = {
        label: math.floor(_to_exact_fraction(fraction) * size)
        for label, size in order.sizes.items()
    }
    split_index = order.deal({label: [size] for label, size in mask_sizes.items()})
    n_masked = sum(mask_sizes.values())
    return flights.withColumns(
        {
            "given_label": when(split_index == 0, UNLABELED).when(
                split_index == 1, col("label")
            ),
            "n_train_labeled": long_literal(sum(order.sizes.values()) - n_masked),
            "n_train_unlabeled": long_literal(n_masked),
        }
    )
