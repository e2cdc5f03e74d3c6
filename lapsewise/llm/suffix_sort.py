"""Sort suffixes with a merge sort that compares polynomial hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes in logarithmic time, and the next byte determines their order. A hash
collision could corrupt the sort, so the result is verified against the raw bytes at a cost of one
comparison per suffix. If verification fails, the sort is retried with a different hash base.
"""

import random

import numpy as np

from lapsewise.llm.arrays import sizes_to_offsets, concat_ranges, run_bounds

MODULUS = (1 << 31) - 1


class SuffixSorter:
    """Sorts suffixes by their first ``depth`` bytes, caching powers of the base between calls."""

    def __init__(self, depth: int, base: int = 1_234_567_891):
        self.depth = depth
        self._use_base(base)

    def _use_base(self, base: int) -> None:
        self.base = base
        self._powers = np.ones(1, np.int64)

    def _load(self, text: bytes) -> None:
        while len(self._powers) < len(text):
            step = pow(self.base, len(self._powers), MODULUS)
            self._powers = np.concatenate([self._powers, self._powers * step % MODULUS])
        self._bytes = np.frombuffer(text, np.uint8)
        terms = self._bytes * self._powers[: len(text)]
        # Up to 2 ** 24 terms can be summed without overflow, so they need no modular reduction.
        self._prefixes = sizes_to_offsets(
            terms if len(text) <= 1 << 24 else terms % MODULUS
        )
        self._windows = np.ndarray(
            len(text) - self.depth + 1, f"S{self.depth}", text, strides=(1,)
        )

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Check whether the hashes of ``length`` bytes match after scaling to the same power."""
        left_hash = (self._prefixes[left + length] - self._prefixes[left]) % MODULUS
        right_hash = (self._prefixes[right + length] - self._prefixes[right]) % MODULUS
        return (
            left_hash * self._powers[right] - right_hash * self._powers[left]
        ) % MODULUS == 0

    def _is_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return ``left < right`` for unequal suffixes, using a binary search for their LCP."""
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((self.depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self.depth - 1)
            lcp = np.where(self._agree(left, right, candidate_lcp), candidate_lcp, lcp)
        return self._bytes[left + lcp] < self._bytes[right + lcp]

    def _merge(
        self, suffixes: np.ndarray, buckets: np.ndarray, runs: np.ndarray
    ) -> tuple:
        """Merge each odd run into the preceding even run, using one binary search per suffix.

        Returns the new order, and pairs of each dropped duplicate and its earlier occurrence.
        """
        bounds = run_bounds(buckets, runs)
        odd_runs = np.flatnonzero(runs[bounds[:-1]] & 1)
        sizes = bounds[odd_runs + 1] - bounds[odd_runs]
        pending = concat_ranges(bounds[odd_runs], sizes)
        low, high = np.repeat(bounds[odd_runs - 1], sizes), np.repeat(
            bounds[odd_runs], sizes
        )
        ranks = 2 * np.arange(len(suffixes)) + 1
        duplicate_pairs = []
        while len(pending):
            middle = (low + high) >> 1
            targets = suffixes[pending]
            pivots = suffixes[middle]
            is_equal = self._agree(targets, pivots, self.depth)
            duplicate_pairs.append([targets[is_equal], pivots[is_equal]])
            ranks[pending[is_equal]] = -1
            pending, low, middle, high = (
                arr[~is_equal] for arr in (pending, low, middle, high)
            )
            is_before = self._is_before(targets[~is_equal], pivots[~is_equal])
            low, high = np.where(is_before, low, middle + 1), np.where(
                is_before, middle, high
            )
            ranks[pending] = 2 * low
            is_active = low < high
            pending, low, high = pending[is_active], low[is_active], high[is_active]
        retained = np.flatnonzero(ranks >= 0)
        return retained[np.argsort(ranks[retained], kind="stable")], np.hstack(
            duplicate_pairs
        )

    def _try_sort(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
        """Return each bucket's sorted distinct suffixes, or None if a collision is detected."""
        buckets = np.repeat(np.arange(len(sizes)), sizes)
        runs = concat_ranges(np.zeros_like(sizes), sizes)
        run_size = 1
        results = []
        while True:
            is_done = (sizes <= run_size)[buckets]
            ordered = suffixes[is_done]
            done_buckets = buckets[is_done]
            pairs = np.flatnonzero(done_buckets[1:] == done_buckets[:-1])
            if not (
                self._windows[ordered[pairs]] < self._windows[ordered[pairs + 1]]
            ).all():
                return None
            results.append(ordered)
            if is_done.all():
                return np.concatenate(results)
            suffixes = suffixes[~is_done]
            buckets = buckets[~is_done]
            runs = runs[~is_done]
            order, (duplicates, originals) = self._merge(suffixes, buckets, runs)
            for start in range(0, len(originals), 1 << 14):
                chunk = slice(start, start + (1 << 14))
                if (
                    self._windows[duplicates[chunk]].tobytes()
                    != self._windows[originals[chunk]].tobytes()
                ):
                    return None
            suffixes = suffixes[order]
            buckets = buckets[order]
            runs = runs[order] >> 1
            run_size *= 2

    def distinct(
        self, text: bytes, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort and deduplicate the suffixes within each bucket, keeping the first in input order.

        ``suffixes`` are start offsets with at least ``depth`` bytes remaining. They are bucketed
        by the high bits of the 64-bit ``keys``, which must match for equal suffixes.
        """
        if not len(suffixes):
            return suffixes
        index_mask = (1 << len(suffixes).bit_length()) - 1
        packed_keys = np.sort((keys & ~index_mask) | np.arange(len(suffixes)))
        sizes = np.diff(run_bounds(packed_keys & ~index_mask))
        while True:
            self._load(text)
            if (
                result := self._try_sort(suffixes[packed_keys & index_mask], sizes)
            ) is not None:
                return result
            self._use_base(random.Random(self.base).randrange(256, MODULUS))
