"""Split a table at exact ranks of a unique integer key, without sorting or shuffling its rows.

Each pass builds a histogram over a few thousand key ranges and keeps only the bucket containing a target rank. This
narrows the search about 1000x per pass, and only the histogram is collected to the driver. The resulting boundary
key is applied as a plain filter, which is deterministic across task retries.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, count, explode, lit, when

from flightlens.functions.values import flag
from flightlens.runtime import checkpoint

KEY_BITS = 64
BITS_PER_PASS = 11

# Checkpoint the candidate rows once they fall below this fraction of the input, so later passes avoid a full scan.
MATERIALIZE_FRACTION = 0.01


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target is the ``rank``-th smallest of a stratum's ``size`` keys in ``low..high``."""

    stratum: Hashable
    low: int
    high: int
    size: int
    rank: int

    @property
    def is_done(self) -> bool:
        return self.rank == self.size or self.low == self.high

    @property
    def shift(self) -> int:
        return max(0, (self.high - self.low).bit_length() - BITS_PER_PASS)

    def covers_row(self) -> Column:
        return (col("stratum") == self.stratum) & col("key").between(
            self.low, self.high
        )


def _histograms(
    keyed_df: DataFrame, group_col: str, shift: Column
) -> dict[Hashable, list[Row]]:
    """Collect the size, min key and max key of each non-empty bucket per ``group_col`` value, in key order."""
    bucket_id = call_function("shiftright", col("key"), shift)
    agg_exprs = (
        count("*").alias("size"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    histograms = defaultdict(list)
    for bucket in sorted(
        keyed_df.groupBy(group_col, bucket_id).agg(*agg_exprs).collect(),
        key=lambda row: row.low,
    ):
        histograms[bucket[group_col]].append(bucket)
    return histograms


def _narrow_search(stratum: Hashable, rank: int, histogram: list[Row]) -> _RankSearch:
    for bucket in histogram:
        if rank <= bucket.size:
            return _RankSearch(stratum, bucket.low, bucket.high, bucket.size, rank)
        rank -= bucket.size
    raise ValueError(f"Stratum {stratum!r} has too few rows for the requested parts.")


class KeyOrder:
    """An ordering of rows by a unique integer ``key`` within each of a few strata, such as classes.

    Rows with a null stratum are excluded. ``sizes`` maps each stratum to its row count.
    """

    def __init__(self, df: DataFrame, key: Column, stratum: Column | None = None):
        self._key = key.cast("bigint")
        self._stratum = lit(0) if stratum is None else stratum
        self._keyed = df.select(
            self._stratum.alias("stratum"), self._key.alias("key")
        ).dropna()
        self._histograms = _histograms(
            self._keyed, "stratum", lit(KEY_BITS - BITS_PER_PASS)
        )
        self.sizes = {
            name: sum(row.size for row in buckets)
            for name, buckets in sorted(self._histograms.items())
        }

    def deal(self, split_sizes: Mapping[Hashable, Sequence[int]]) -> Column:
        """Return each row's split index, dividing each stratum in key order into splits of the given sizes.

        Any remaining rows form one final split.
        """
        end_ranks = {
            stratum: list(accumulate(sizes)) for stratum, sizes in split_sizes.items()
        }
        last_keys = self._keys_at(
            [
                (stratum, end)
                for stratum in end_ranks
                for end in set(end_ranks[stratum])
                if end
            ]
        )
        split_index = lit(None).cast("int")
        for stratum, stratum_ends in end_ranks.items():
            past_end_flags = [
                flag(self._key > last_keys[stratum, end]) if end else lit(1)
                for end in stratum_ends
            ]
            split_index = when(
                self._stratum == stratum, sum(past_end_flags, lit(0))
            ).otherwise(split_index)
        return split_index

    def among_first(self, n: int) -> Column:
        """Return a predicate for the first ``n`` rows of each stratum.

        Without strata this is a single comparison, which allows predicate pushdown.
        """
        if n <= 0:
            return lit(False)
        last_keys = self._keys_at(
            [(stratum, min(n, size)) for stratum, size in self.sizes.items()]
        )
        condition = lit(False)
        for (stratum, _), last_key in last_keys.items():
            condition |= (self._stratum == stratum) & (self._key <= last_key)
        return condition

    def _keys_at(
        self, ranks: list[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        searches = [
            _narrow_search(stratum, rank, self._histograms[stratum])
            for stratum, rank in ranks
        ]
        candidates = self._keyed
        checkpoint_threshold = MATERIALIZE_FRACTION * sum(self.sizes.values())
        while pending := {
            index: search for index, search in enumerate(searches) if not search.is_done
        }:
            candidates = candidates.filter(
                reduce(or_, [search.covers_row() for search in pending.values()])
            )
            if (
                2**BITS_PER_PASS
                < sum(search.size for search in pending.values())
                < checkpoint_threshold
            ):
                candidates = checkpoint(candidates.hint("rebalance"))
            search_ids = array(
                *[when(search.covers_row(), index) for index, search in pending.items()]
            )
            matched_df = candidates.select(
                explode(search_ids).alias("search"), "key"
            ).dropna()
            shift = lit([search.shift for search in searches])[col("search")]
            histograms = _histograms(matched_df, "search", shift)
            for index, search in pending.items():
                searches[index] = _narrow_search(
                    search.stratum, search.rank, histograms[index]
                )
        return {target: search.high for target, search in zip(ranks, searches)}


def first_rows(flights: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` flights with the lowest ``flight_id`` (the start of the file), for quick runs."""
    return flights.filter(KeyOrder(flights, col("flight_id")).among_first(n))
