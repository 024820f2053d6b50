"""A suffix array over the words of one shard, with vectorised multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimweave.llm.arrays import concat_ranges, run_start_mask

# Sentinel that matches no symbol, including itself. Every symbol sequence must end with it.
BREAK = 0


class Matches(NamedTuple):
    """The pattern suffixes whose first ``length`` symbols match, each at suffix array ranks ``low .. high - 1``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def among(self, selection: np.ndarray) -> Matches:
        return Matches(
            self.length,
            self.suffixes[selection],
            self.low[selection],
            self.high[selection],
        )


class SuffixArray:
    """A suffix array over ``symbols``; ``order`` holds the suffix start positions in lexicographic order.

    It is built by prefix doubling, where each step sorts only the suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = np.argsort(
            symbols.astype(np.min_scalar_type(symbols.max())), kind="stable"
        )
        rank = np.empty(len(symbols), np.int64)
        tied = np.arange(len(symbols))
        is_group_start = run_start_mask(symbols[self.order]) | (
            symbols[self.order] == BREAK
        )
        prefix_length = 1
        while len(tied):
            rank[self.order[tied]] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            suffixes = self.order[tied]
            keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
            key_order = np.argsort(keys)
            self.order[tied], is_group_start = suffixes[key_order], run_start_mask(
                keys[key_order]
            )
            prefix_length *= 2

    def search(
        self, patterns: np.ndarray, suffixes: np.ndarray, thorough: int
    ) -> Iterator[Matches]:
        """Yield matches for the ascending ``suffixes`` of ``patterns``, adding a symbol per step until none remain.

        Beyond ``thorough`` symbols, a suffix is pruned if it occurs only inside the matches of the preceding
        suffix, so a long quotation is tracked only from its start.
        """
        suffixes = suffixes[patterns[suffixes] != BREAK]
        matches = Matches(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(self.order)),
        )
        while len(matches.suffixes):
            targets = patterns[matches.suffixes + matches.length]
            low = self._bisect(matches.low, matches.high, matches.length, targets)
            high = self._bisect(low, matches.high, matches.length, targets + 1)
            is_active = (low < high) & (targets != BREAK)
            if matches.length == thorough:
                is_active[1:] &= (np.diff(matches.suffixes) > 1) | (
                    (high - low)[:-1] < (matches.high - matches.low)[1:]
                )
            matches = Matches(matches.length + 1, matches.suffixes, low, high).among(
                is_active
            )
            yield matches

    def positions(self, matches: Matches) -> np.ndarray:
        """Return the positions of all occurrences, concatenated in match order."""
        return self.order[concat_ranges(matches.low, matches.high - matches.low)]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first rank whose symbol at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
