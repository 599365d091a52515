"""Locality-sensitive hashing for edit distance, using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk over a string emits the current character and advances if the random bit for that step and
character is set. Walks that share their random bits resynchronize soon after an edit, so a small edit distance maps to
a small Hamming distance. The hash key is built from the symbols at a few sampled steps.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from fareline.llm.tasks import positions_within_runs

_RANDOM_BITS_PERIOD = 1024
_DENSE_SAMPLES = 10
_STEPS_PER_DENSE_SAMPLE = 4
_UNFILTERED_SAMPLES = 4
_FILTER_BITS_PER_KEY = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RandomWalk:
    """A seeded CGK random walk, defined by its random bits and sampled steps."""

    def __init__(self, seed: int):
        self._seed = seed
        self._coins = np.random.default_rng([seed, 0]).integers(
            2, size=(_RANDOM_BITS_PERIOD, 256), dtype=np.uint8
        )

    def stretches(self) -> Iterator[range]:
        """Yield the range of steps between consecutive sampled steps, starting at step 0.

        Sampling is stratified: one step is drawn per stratum, and strata start narrow and then double in width. One
        sequence therefore works for any window length, and each window is sampled from its start to near its end.
        """
        rng = np.random.default_rng([self._seed, 1])
        sampled_step, stratum_start = 0, 1
        yield range(0)
        for stratum in count(1):
            width = _STEPS_PER_DENSE_SAMPLE << max(stratum - _DENSE_SAMPLES, 0)
            previous_step = sampled_step
            sampled_step = stratum_start + int(rng.integers(width))
            stratum_start += width
            yield range(previous_step, sampled_step)

    def advance(
        self, symbols: np.ndarray, positions: np.ndarray, keys: np.ndarray, steps: range
    ) -> None:
        """Advance ``positions`` through ``steps`` and hash the symbols reached into ``keys``. Mutates both in place."""
        for step in steps:
            positions += self._coins[step % _RANDOM_BITS_PERIOD].take(
                symbols.take(positions, mode="clip"), mode="clip"
            )
        keys += symbols.take(positions, mode="clip")
        keys *= _HASH_MULTIPLIER


class HashTable:
    """An LSH table of the windows ``symbols[start:end]``, hashed with a single random walk."""

    def __init__(
        self,
        walk: RandomWalk,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self._walk = walk
        self._finished: list[tuple[np.ndarray, np.ndarray]] = []
        windows = np.arange(len(starts))
        positions = starts.copy()
        keys = np.ones(len(starts), np.uint64)
        prefix_keys = []
        for steps in walk.stretches():
            full_keys = keys.copy()
            walk.advance(symbols, positions, keys, steps)
            in_bounds = positions < ends[windows]
            if prefix_keys:
                order = np.argsort(full_keys[~in_bounds])
                self._finished.append(
                    (full_keys[~in_bounds][order], windows[~in_bounds][order])
                )
            windows = windows[in_bounds]
            positions = positions[in_bounds]
            keys = keys[in_bounds]
            if not len(windows):
                break
            prefix_keys.append(keys.copy())
        self._beginnings = [_KeyFilter(level_keys) for level_keys in prefix_keys]

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (start, indexed window) pairs where the same-size window at that start has the same hash key.

        A window's embedding has that of every shorter window as a prefix, so one walk per start covers all sizes.
        A walk is pruned as soon as no indexed key shares its prefix, which never drops a collision.
        """
        positions = starts.copy()
        keys = np.ones(len(starts), np.uint64)
        matched_starts = [starts[:0]]
        matched_windows = [starts[:0]]
        levels = zip(self._beginnings, self._finished, self._walk.stretches())
        for level, (prefix_filter, (full_keys, windows), steps) in enumerate(levels):
            self._walk.advance(symbols, positions, keys, steps)
            if level >= _UNFILTERED_SAMPLES or len(full_keys):
                active = np.flatnonzero(prefix_filter.may_hold(keys))
                if not len(active):
                    break
                starts = starts[active]
                positions = positions[active]
                keys = keys[active]
            if len(full_keys):
                first_match = np.searchsorted(full_keys, keys)
                n_matches = np.searchsorted(full_keys, keys, "right") - first_match
                matched_starts.append(np.repeat(starts, n_matches))
                matched_windows.append(
                    windows[
                        np.repeat(first_match, n_matches)
                        + positions_within_runs(n_matches)
                    ]
                )
        return np.concatenate(matched_starts), np.concatenate(matched_windows)


class _KeyFilter:
    """A Bloom-style bitmap over the leading bits of keys, with no false negatives and few false positives."""

    def __init__(self, keys: np.ndarray):
        n_bits = max((len(keys) * _FILTER_BITS_PER_KEY).bit_length(), 20)
        self._shift = np.uint64(64 - n_bits)
        present = np.zeros(1 << n_bits, bool)
        present[keys >> self._shift] = True
        self._bitmap = np.packbits(present, bitorder="little")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> self._shift).view(np.int64)
        return (self._bitmap.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )
