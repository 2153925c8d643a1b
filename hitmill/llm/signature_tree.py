"""Jaccard similarity self-join over the sets in one tile, using a signature tree.

Each leaf represents one set as a bitmap of its tokens. Each internal node stores the bitwise OR of its
children's bitmaps and their size range, which bound the overlap between any two sets under a pair of nodes.
The tree is traversed against itself, pruning pairs of subtrees that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from hitmill.llm.arrays import factorize, segment_ids

FANOUT = 4
_PAIR_BATCH_SIZE = 512


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level.

    ``hidden`` is the maximum number of tokens that any set under a node loses to bit collisions.
    """

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_tokens: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.bitmap), FANOUT)
        maxima = (
            np.maximum.reduceat(values, starts)
            for values in (self.largest, self.most_tokens, self.hidden)
        )
        return _Level(
            np.bitwise_or.reduceat(self.bitmap, starts),
            np.minimum.reduceat(self.smallest, starts),
            *maxima,
        )

    def may_match(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        common_bits = np.bitwise_count(self.bitmap[a] & self.bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = common_bits + np.minimum(self.hidden[a], self.hidden[b])
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.most_tokens[a], self.most_tokens[b])
        )
        sizes_compatible = _meets_threshold(
            np.minimum(self.largest[a], self.largest[b]),
            np.maximum(self.smallest[a], self.smallest[b]),
            threshold,
        )
        return sizes_compatible & _meets_threshold(
            max_overlap, self.smallest[a] + self.smallest[b] - max_overlap, threshold
        )


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


class SignatureTree:
    """A signature tree built over sets in input order, which should place similar sets next to each other.

    ``tokens`` and ``bounds`` only need to cover tokens that may be shared; ``sizes`` are the full set sizes.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._sets = np.split(tokens, bounds[1:-1])
        self._sizes = sizes
        self._threshold = threshold
        codes, _ = factorize(tokens)
        is_shared = np.bincount(codes) > 1
        set_idx = segment_ids(bounds)[is_shared[codes]]
        token_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        n_bits = 64 * (min(is_shared.sum(), 8 * len(token_idx) // len(sizes)) // 64 + 1)
        bits = np.zeros((len(sizes), n_bits), bool)
        bits[set_idx, token_idx % n_bits] = True
        counts = np.bincount(set_idx, minlength=len(sizes))
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._levels = [
            _Level(bitmaps, sizes, sizes, counts, counts - bits.sum(axis=1))
        ]
        while len(self._levels[-1].bitmap) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield unpruned pairs of sets from different clusters. The caller may merge clusters while iterating."""
        left, right = np.divmod(np.arange(FANOUT**2), FANOUT)
        stack = [(len(self._levels) - 1, left, right)]
        while stack:
            height, a, b = stack.pop()
            level = self._levels[height]
            starts = np.arange(0, len(labels), FANOUT**height)
            a, b = a[(is_valid := (a <= b) & (b < len(starts)))], b[is_valid]
            low = np.minimum.reduceat(labels, starts)
            high = np.maximum.reduceat(labels, starts)
            a, b = (
                a[
                    (
                        labels_differ := np.minimum(low[a], low[b])
                        < np.maximum(high[a], high[b])
                    )
                ],
                b[labels_differ],
            )
            a, b = (
                a[(is_candidate := level.may_match(a, b, self._threshold))],
                b[is_candidate],
            )
            if not height:
                yield from (
                    (x, y)
                    for x, y in zip(a.tolist(), b.tolist())
                    if labels[x] != labels[y]
                )
                continue
            a, b = (FANOUT * a[:, None] + left).ravel(), (
                FANOUT * b[:, None] + right
            ).ravel()
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        height - 1,
                        a[start : start + _PAIR_BATCH_SIZE],
                        b[start : start + _PAIR_BATCH_SIZE],
                    )
                )

    def _similar(self, a: int, b: int) -> bool:
        overlap = len(np.intersect1d(self._sets[a], self._sets[b], assume_unique=True))
        return _meets_threshold(
            overlap, self._sizes[a] + self._sizes[b] - overlap, self._threshold
        )

    def pairs(self) -> list[tuple[int, int]]:
        """Return all pairs of sets that meet the similarity threshold."""
        return [
            pair
            for pair in self.candidates(np.arange(len(self._sizes)))
            if self._similar(*pair)
        ]

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Merge the clusters of similar sets and return each set's new label, the minimum in its cluster.

        Nodes already in the same cluster are not compared, so near-duplicates cost about one comparison each.
        """
        labels = labels.copy()
        for a, b in self.candidates(labels):
            if self._similar(a, b):
                labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
        return labels
