"""Online square (tandem repeat) detection using catchers over dyadic blocks (based on Kosolobov, 2015).

A *square* is a sequence of ``period`` words repeated twice in a row. Each aligned block of 1, 2, 4, ... words gets
a *catcher* once it is complete. The catcher for a block of ``size`` words compares it with the text's suffix while
they are ``2 * size - 1`` to ``4 * size - 2`` words apart. The first half of any square with such a period contains
a full block of that size, so no square is missed, and only two catchers of each size are active at a time.

Catchers are indexed by the last two words of their block, so most words trigger no comparison. A catcher expires
once four more blocks of its size are complete, which keeps the number of live catchers logarithmic.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Hashable, Iterable
from typing import NamedTuple

# Mersenne prime modulus and base of the polynomial rolling hash, which compares two spans in constant time.
_PRIME, _BASE = 2**61 - 1, 1_000_000_007

# Number of words compared directly before hashing. Most texts have no longer repeats and never need the rolling hash.
_DIRECT_WORDS = 16

_NO_WORD = object()


class Run(NamedTuple):
    """A maximal repetition: a span with minimal ``period``, at least two periods long, that cannot be extended."""

    start: int
    length: int
    period: int


class OnlineSquareDetector:
    """Detects squares in a word stream without lookahead, in at most about log(n) ** 2 steps per word."""

    def __init__(self):
        self._words: list[Hashable] = []
        self._prints = array("q", [0])
        self._powers = array("q", [1])
        # End offsets of blocks of two or more words, keyed by final bigram. Blocks with the same end share an entry.
        self._catchers: dict[tuple[Hashable, Hashable], list[int]] = {}
        # Candidate squares as (start, period), keyed by the text length at which they would be complete.
        self._begun: dict[int, list[tuple[int, int]]] = {}
        # The (start, period) of the runs that reach the last word.
        self._open: list[tuple[int, int]] = []
        self._closed: list[Run] = []

    def extend(self, new_words: Iterable[Hashable]) -> OnlineSquareDetector:
        """Append words, one at a time."""
        words = self._words
        catchers = self._catchers
        candidates = self._begun
        second_last, last = [_NO_WORD, _NO_WORD, *words[-2:]][-2:]
        for length, word in enumerate(new_words, len(words) + 1):
            words.append(word)
            if self._open:
                self._advance_runs()
            # Check the two catchers for single-word blocks.
            if word == last:
                self._compare(length - 1)
            if word == second_last:
                self._compare(length - 2)
            bigram = second_last, last = last, word
            if bigram in catchers:
                for end in catchers[bigram]:
                    if 2 < length - end < 4 * (end & -end) - 1:
                        self._compare(end)
            if not length & 1:
                catchers.setdefault(bigram, []).append(length)
                expired_end = length - 4 * (length & -length)
                if expired_end > 0:
                    bigram = words[expired_end - 2], words[expired_end - 1]
                    block_ends = catchers.pop(bigram)
                    if len(block_ends) > 1:
                        catchers[bigram] = [
                            end for end in block_ends if end != expired_end
                        ]
            if length in candidates:
                self._report_squares(candidates.pop(length))
        return self

    def runs(self) -> list[Run]:
        """Return all runs found so far, sorted by start and then by period."""
        open_runs = (
            Run(start, len(self._words) - start, period) for start, period in self._open
        )
        return sorted(
            [*self._closed, *open_runs], key=lambda run: (run.start, run.period)
        )

    def _advance_runs(self) -> None:
        """Extend each open run that the latest word continues, and close the others."""
        words, still_open = self._words, []
        for start, period in self._open:
            if words[-1] == words[-1 - period]:
                still_open.append((start, period))
            else:
                self._closed.append(Run(start, len(words) - 1 - start, period))
        self._open = still_open

    def _compare(self, end: int) -> None:
        """If the suffix matches the block ending at ``end``, record a candidate square at the start of the match."""
        period = len(self._words) - end
        size = 1 << (period + 1).bit_length() - 2
        first = end - size
        if self._words[first] != self._words[first + period]:
            return
        # Within an open run, every multiple of its period also repeats but is not a separate run.
        if any(
            start <= first and period % run_period == 0
            for start, run_period in self._open
        ):
            return
        if self._repeats(first, end, period):
            earlier_starts = range(first - 1, max(first - size, 0) - 1, -1)
            extension = bisect_left(
                earlier_starts,
                True,
                key=lambda start: not self._repeats(start, first, period),
            )
            # If the entire previous block also matches, its catcher has already found this square.
            if extension < size:
                self._begun.setdefault(first - extension + 2 * period, []).append(
                    (first - extension, period)
                )

    def _report_squares(self, candidates: list[tuple[int, int]]) -> None:
        """Open a run for each confirmed candidate, comparing the words directly to rule out hash collisions."""
        for start, period in candidates:
            middle = start + period
            if (
                self._repeats(start, middle, period)
                and self._words[start:middle] == self._words[middle:]
            ):
                self._open.append((start, period))

    def _repeats(self, start: int, stop: int, period: int) -> bool:
        """Check whether words ``start .. stop - 1`` recur ``period`` words later. Long spans are compared by hash."""
        words = self._words
        prefix_hashes = self._prints
        powers = self._powers
        tail_start = max(start, stop - _DIRECT_WORDS)
        if words[tail_start:stop] != words[tail_start + period : stop + period]:
            return False
        if tail_start == start:
            return True
        for word in words[len(prefix_hashes) - 1 : stop + period]:
            prefix_hashes.append((prefix_hashes[-1] * _BASE + hash(word)) % _PRIME)
        while len(powers) <= stop - start:
            powers.append(powers[-1] * _BASE % _PRIME)
        prefix_diff = (prefix_hashes[start] - prefix_hashes[start + period]) * powers[
            stop - start
        ]
        return (
            prefix_hashes[stop] - prefix_hashes[stop + period] - prefix_diff
        ) % _PRIME == 0
