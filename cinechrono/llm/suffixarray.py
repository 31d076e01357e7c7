"""Suffix arrays of byte strings by induced sorting, a bucket at a time.

Suffixes are classified as smaller or larger than their right neighbour.  The
leftmost-smaller ones are sorted first: their substrings by induction, then, as
far as equal substrings remain, the shorter string of their names.  The order of
all others is induced from them in two linear passes.  Each pass handles a
bucket's new entries together, so the work is done by numpy.
"""

from __future__ import annotations

import numpy as np

from cinechrono.llm.textarrays import BYTE_VALUES, RollingHash


class _Inducer:
    """The two passes that place all suffixes, given the leftmost-smaller ones."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray):
        self.text, self.smaller = text, smaller
        counts = np.bincount(text, minlength=256)
        self.end = np.cumsum(counts)
        self.begin = self.end - counts
        self.present = np.flatnonzero(counts)

    def _place(self, order: np.ndarray, suffixes: np.ndarray, heads: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets, keeping their order."""
        chars = self.text[suffixes]
        turn = np.argsort(chars, kind="stable")
        counts = np.bincount(chars, minlength=256)
        before = np.cumsum(counts) - counts
        chars = chars[turn]
        rank = np.arange(len(chars)) - before[chars]
        order[heads[chars] + step * rank - (step < 0)] = suffixes[turn]
        heads += step * counts

    def _left(self, suffixes: np.ndarray, smaller: bool) -> np.ndarray:
        left = suffixes[suffixes > 0] - 1
        return left[self.smaller[left] == smaller]

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        order = np.full(len(self.text), -1, dtype=np.int64)
        seed_chars = self.text[seeds]
        seed_counts = np.bincount(seed_chars, minlength=256)
        by_char = seeds[np.argsort(seed_chars, kind="stable")]
        seed_end = np.cumsum(seed_counts)

        heads = self.begin.copy()
        self._place(order, np.array([len(self.text) - 1]), heads, 1)
        for c in self.present:
            done = self.begin[c]
            while done < heads[c]:
                wave, done = order[done : heads[c]], heads[c]
                self._place(order, self._left(wave, False), heads, 1)
            if seed_counts[c]:
                self._place(order, self._left(by_char[seed_end[c] - seed_counts[c] : seed_end[c]], False), heads, 1)

        tails = self.end.copy()
        for c in self.present[::-1]:
            done = self.end[c]
            while tails[c] < done:
                wave, done = order[tails[c] : done][::-1], tails[c]
                self._place(order, self._left(wave, True), tails, -1)
            self._place(order, self._left(order[self.begin[c] : heads[c]][::-1], True), tails, -1)
        return order


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffix order of a string over a wide alphabet, comparing twice as many
    names each time, ``depth`` at least: numpy cannot go through many small
    buckets quickly."""
    rank, reach = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), dtype=np.int64)
        after[: len(rank) - reach] = rank[reach:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.ones(len(order), dtype=np.int64)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        fresh[0] = 0
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(fresh)
        reach *= 2
        if reach >= min(len(rank), depth) or rank[order[-1]] == len(rank) - 1:
            return order


def suffix_array(text: np.ndarray, rolling: RollingHash | None = None, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of an array of bytes in ascending order.

    With ``depth``, suffixes that agree in so many bytes may stand in any order."""
    n = len(text)
    depth = depth or n
    if n < 2:
        return np.arange(n)
    rolling = rolling or RollingHash(BYTE_VALUES[text])
    step = np.flatnonzero(text[1:] != text[:-1])
    follower = np.searchsorted(step, np.arange(n))
    smaller = np.zeros(n, dtype=bool)
    inside = follower < len(step)
    at = step[follower[inside]]
    smaller[inside] = text[at] < text[at + 1]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    induce = _Inducer(text, smaller)
    if len(leftmost) == 0:
        return induce(leftmost)

    order = induce(leftmost)
    is_leftmost = np.zeros(n, dtype=bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    place = np.zeros(n, dtype=np.int64)
    place[leftmost] = np.arange(len(leftmost))
    stop = np.minimum(np.append(leftmost[1:] + 1, n + 1), n)
    length = stop - leftmost
    length[-1] = n + 1
    content = rolling.spans(leftmost, stop)
    which = place[ranked]
    differs = np.ones(len(ranked), dtype=np.int64)
    differs[1:] = (content[which[1:]] != content[which[:-1]]) | (length[which[1:]] != length[which[:-1]])
    names = np.empty(len(ranked), dtype=np.int64)
    names[which] = np.cumsum(differs) - 1
    if names.max() + 1 < len(names):
        ranked = leftmost[_order_names(names, depth)]
    return induce(ranked)


def permuted_common_prefixes(rolling: RollingHash, order: np.ndarray, least: int) -> np.ndarray:
    """For each suffix, by its place in the text, how many bytes it shares with
    its predecessor in suffix order: ``least`` if so many or more, else a lower
    bound, as a pair is left once it cannot reach ``least`` any more."""
    n = len(order)
    shared = np.zeros(n, dtype=np.int64)
    here, before = order[1:], order[:-1]
    open_pairs = np.flatnonzero(np.maximum(here, before) + least <= n)
    length, step = 0, (least + 1) // 2
    while length < least and len(open_pairs):
        step = min(step, least - length)
        a, b = here[open_pairs] + length, before[open_pairs] + length
        open_pairs = open_pairs[rolling.spans(a, a + step) == rolling.spans(b, b + step)]
        length += step
        shared[here[open_pairs]] = length
    return shared


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start at another place."""
    rolling = RollingHash(BYTE_VALUES[text])
    order = suffix_array(text, rolling, length)
    shared = permuted_common_prefixes(rolling, order, length)
    repeated = shared >= length
    repeated[order[:-1]] |= shared[order[1:]] >= length
    return repeated
