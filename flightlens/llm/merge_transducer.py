"""Byte-pair encoding (BPE) as a transducer with bounded lookahead (based on Berglund and van der Merwe, 2023).

Unread bytes can only affect tokens within a fixed distance of the end of the input read so far, and the merge list
determines that distance. The transducer reads a window, emits the tokens that end before the lookahead region, and
resumes after the last emitted token, so it uses constant memory per piece of text. Pieces are processed in lockstep,
so each merge step takes only a few vectorized operations.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from flightlens.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)

TOKEN_TYPE = np.dtype("<u4")

# A pair's key packs its rank (high bits) and position (low bits), so a window's minimum key is its next merge.
_POSITION_BITS = 32
_NO_RANK = 1 << 30
_NO_MERGE = _NO_RANK << _POSITION_BITS
_MERGED_TOKEN_SENTINEL = -1
# Below this many windows, vectorization is not worth the overhead.
_MIN_VECTORIZED_WINDOWS = 16

Merge = tuple[int, int, int]


def token_sizes(merges: Sequence[Merge]) -> dict[int, int]:
    """Return the byte length of each token produced by a (left, right, merged) rule. Other tokens are one byte long."""
    sizes = {}
    merged_ids = {merged for *_, merged in merges}
    for left, right, merged in merges:
        if merged in sizes or any(
            token in merged_ids and token not in sizes for token in (left, right)
        ):
            raise ValueError(
                "Every token must come from a single merge that precedes those which use it."
            )
        sizes[merged] = sizes.get(left, 1) + sizes.get(right, 1)
    return sizes


def required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the maximum number of trailing bytes whose tokenization can change when more input is appended.

    A text and any extension of it tokenize identically up to a boundary, initially the end of the text. A merge moves
    the boundary left by one token if the merge's right token immediately follows it. ``max_shift`` tracks how far the
    merges so far can have moved the boundary, keyed by the token immediately after it.
    """
    sizes, max_shift = token_sizes(merges), {}
    for left, right, merged in merges:
        max_shift[left] = max_shift[merged] = max(
            max_shift.get(left, 0), max_shift.get(right, 0) + sizes.get(left, 1)
        )
    return max(max_shift.values(), default=0)


class MergeTransducer:
    """Applies ``merges`` by rank. Initial ids come from ``byte_ids``, or ``last_byte_ids`` for a piece's last byte."""

    def __init__(
        self,
        merges: Sequence[Merge],
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
    ):
        self.lookahead = required_lookahead(merges)
        self.window = 2 * self.lookahead + max(token_sizes(merges).values(), default=1)
        self._byte_ids = np.array(byte_ids)
        self._last_byte_ids = np.array(last_byte_ids)
        left_ids, right_ids, self._products = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece into token ids packed as :data:`TOKEN_TYPE`."""
        empty = np.empty(0, np.int64)
        indices, tokens = map(np.concatenate, zip((empty, empty), *self.stream(pieces)))
        sizes = np.bincount(indices, minlength=len(pieces))
        return to_binary_array(
            tokens[np.argsort(indices, kind="stable")].astype(TOKEN_TYPE),
            lengths_to_offsets(sizes),
        )

    def stream(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tokens finalized in each successive window, as arrays of piece indices and token ids."""
        data, piece_offsets = get_byte_buffers(pieces)
        active = np.flatnonzero(np.diff(piece_offsets))
        cursors = piece_offsets[active]
        while len(active):
            remaining = piece_offsets[active + 1] - cursors
            sizes = np.minimum(remaining, self.window)
            is_last = remaining <= self.window
            offsets = lengths_to_offsets(sizes)
            window_bytes = data[concat_ranges(cursors, sizes)]
            symbols = self._byte_ids[window_bytes]
            last_positions = offsets[1:][is_last] - 1
            symbols[last_positions] = self._last_byte_ids[window_bytes[last_positions]]
            self._merge_windows(symbols, offsets[:-1], offsets[1:])

            bounds = np.append(
                np.flatnonzero(symbols != _MERGED_TOKEN_SENTINEL), len(symbols)
            )
            start = np.searchsorted(bounds, offsets[:-1])
            stop = (
                np.searchsorted(
                    bounds, offsets[1:] - np.where(is_last, 0, self.lookahead), "right"
                )
                - 1
            )
            yield np.repeat(active, stop - start), symbols[
                bounds[concat_ranges(start, stop - start)]
            ]
            active = active[~is_last]
            cursors = (cursors + bounds[stop] - offsets[:-1])[~is_last]

    def _keys(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, _NO_MERGE, ranks << _POSITION_BITS | positions)

    def _merge_windows(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Merge in place, one pair per window in each step. Each token is stored at the position of its first byte."""
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols))
        keys = self._keys(symbols, np.roll(symbols, -1), next_pos - 1)
        keys[ends - 1] = _NO_MERGE
        while len(starts) >= _MIN_VECTORIZED_WINDOWS:
            min_keys = np.minimum.reduceat(keys, starts)
            can_merge = min_keys < _NO_MERGE
            starts = starts[can_merge]
            ends = ends[can_merge]
            min_keys = min_keys[can_merge]
            left = min_keys & ((1 << _POSITION_BITS) - 1)
            right = next_pos[left]
            merged = self._products[min_keys >> _POSITION_BITS]
            after = next_pos[right]
            symbols[left], symbols[right], keys[right] = (
                merged,
                _MERGED_TOKEN_SENTINEL,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[after] = after, left
            keys[left] = np.where(
                after < ends,
                self._keys(merged, symbols.take(after, mode="clip"), left),
                _NO_MERGE,
            )
            before = prev_pos[left[left > starts]]
            keys[before] = self._keys(symbols[before], merged[left > starts], before)
        for start, end in zip(starts, ends):
            self._finish_window(symbols[start:end])

    def _finish_window(self, symbols: np.ndarray) -> None:
        def get_pair_ranks(token_ids: list[int]) -> list[int]:
            return [
                self._rank_of_pair.get(left << 32 | right, _NO_RANK)
                for left, right in pairwise(token_ids)
            ]

        positions = np.flatnonzero(symbols != _MERGED_TOKEN_SENTINEL).tolist()
        tokens = symbols[positions].tolist()
        ranks = get_pair_ranks(tokens)
        while (min_rank := min(ranks, default=_NO_RANK)) < _NO_RANK:
            index = ranks.index(min_rank)
            tokens[index : index + 2] = [self._products.item(min_rank)]
            del positions[index + 1]
            neighbors = slice(max(index - 1, 0), index + 2)
            ranks[neighbors] = get_pair_ranks(tokens[neighbors])
        symbols[:] = _MERGED_TOKEN_SENTINEL
        symbols[positions] = tokens
