"""Compute an anchor for each text window, so identical windows shuffle to the same partition.

A window's anchor is the minimum hash of its shorter substrings (a minimizer). It depends only on
the window's bytes, yet about 30 consecutive 100-byte windows share it and are shuffled as one run.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lapsewise.llm.arrays import sizes_to_offsets, run_bounds

WINDOWS_PER_BATCH = 1 << 15

_HASH_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each field has one entry per run."""

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    recurring: np.ndarray
    """Whether the anchor occurs more than once in the run. If not, its windows are all distinct."""

    def where(self, mask: np.ndarray) -> "Runs":
        """Return the runs selected by ``mask``."""
        return Runs(*(field[mask] for field in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def anchor_runs(texts: Sequence[bytes], window_size: int) -> Runs:
    """Group all windows of the texts, in order, into runs of at most ``WINDOWS_PER_BATCH``."""
    ngram_size = max(window_size * 2 // 5, 1)
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([len(text) for text in texts])
    positions = np.arange(WINDOWS_PER_BATCH + window_size - 1, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    powers = np.cumprod(np.full_like(positions, _HASH_BASE))
    inverses = np.cumprod(
        np.full_like(positions, pow(_HASH_BASE, -1, 1 << 64))
    ) * np.uint64(_HASH_BASE)

    block_runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for block_start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        block = data[block_start : block_start + len(positions)]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * inverses[
            : len(prefix_sums) - ngram_size
        ]
        sort_keys = (hashes & ~position_mask) | positions[: len(hashes)]
        minima = _sliding_minimum(sort_keys, window_size - ngram_size + 1)
        minima_starts = run_bounds(minima)[:-1]
        anchors = hashes[minima[minima_starts] & position_mask]
        bounds = run_bounds(anchors)
        block_runs.append(
            (
                block_start + minima_starts[bounds[:-1]],
                anchors[bounds[:-1]],
                np.diff(bounds) > 1,
            )
        )
    starts, anchors, recurring = map(np.concatenate, zip(*block_runs, strict=True))

    # Split runs at each text's start and after its last window, and drop windows that span texts.
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    splits = np.sort(np.concatenate([starts, offsets, ends]))
    splits, sizes = splits[:-1], np.diff(splits)
    splits = splits[sizes > 0]
    sizes = sizes[sizes > 0]
    text_indices = np.searchsorted(offsets, splits, side="right") - 1
    in_bounds = splits < ends[text_indices]
    splits = splits[in_bounds]
    sizes = sizes[in_bounds]
    text_indices = text_indices[in_bounds]

    # Minimum hashes are skewed towards low values, so mix their bits before using them as keys.
    anchors = ((anchors ^ (anchors >> np.uint64(32))) * np.uint64(_HASH_BASE)).view(
        np.int64
    )
    run_indices = np.searchsorted(starts, splits, side="right") - 1
    return Runs(
        anchors[run_indices],
        text_indices,
        splits - offsets[text_indices],
        sizes,
        recurring[run_indices],
    )
