"""Vectorised word splitting and hashing. A word is a run of bytes other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flightlens.llm.arrays import get_byte_buffers, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split all ``texts`` into words."""
        data, text_offsets = get_byte_buffers(texts)
        in_word = np.pad(~is_space(data), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) // 8
        byte_offsets = 8 * concat_ranges(0, n_blocks)
        remaining = np.repeat(lengths, n_blocks) - byte_offsets
        u64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )
        blocks = (
            u64_view[np.repeat(self.starts, n_blocks) + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_blocks)[:-1],
        )


def window_hashes(
    tokens: np.ndarray, offsets: np.ndarray, width: int, n_windows: np.ndarray
) -> np.ndarray:
    """Hash the first ``n_windows[t]`` sliding windows of ``width`` tokens in each text, zero-padded past its end."""
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = tokens
    hashes = np.full(starts[-1], width, np.uint64)
    for step in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(hashes)]
    return mix64(hashes[concat_ranges(starts[:-1], n_windows)])
