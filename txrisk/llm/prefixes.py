"""Prefix filtering for set similarity joins, with signatures from rare tokens and combinations of frequent ones.

Tokens are ordered by document frequency. A set can miss only a bounded number of a similar set's tokens, so the
two must overlap within their first few tokens: the prefix. A frequent token would generate far too many
candidate pairs, so frequent tokens are hashed into small groups and only k-combinations within a group are
indexed. The first k - 1 tokens of a group then yield no signature, and the prefix is extended to compensate.
See Wang et al., "Local Similarity Search for Unstructured Text".
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np


@dataclass(frozen=True)
class PrefixScheme:
    """A prefix filter for a Jaccard `threshold`.

    Tokens whose document frequency exceeds the k-th of `class_limits` are indexed in combinations of k + 1.
    """

    threshold: Fraction = Fraction(4, 5)
    class_limits: tuple[int, ...] = (32, 4096)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def widths(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the number of tokens per signature for each document frequency."""
        return (1 + np.searchsorted(self.class_limits, frequencies)).astype(np.int8)

    def may_miss[Size: (int, np.ndarray)](self, size: Size) -> Size:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def reach(self, size: int, num_missing: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can still be similar while missing `num_missing` tokens."""
        return (size - num_missing) * sum(
            self.threshold.as_integer_ratio()
        ) // self.threshold.numerator - size

    def signatures(
        self, size: int, shared_tokens: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures, each with its size bound (`reach`) for sets that share no earlier signature.

        `shared_tokens` holds the tokens that also occur in another set, in global order. Tokens unique to this
        set sort before them.
        """
        num_unshared = size - len(shared_tokens)
        remaining_prefix = self.may_miss(size) + 1 - num_unshared
        num_rare = min(remaining_prefix, np.count_nonzero(widths == 1))
        entries = np.column_stack(
            [shared_tokens[:num_rare], num_unshared + np.arange(num_rare)]
        )
        if num_rare < remaining_prefix:
            frequent_tokens = list(
                zip(shared_tokens[num_rare:].tolist(), widths[num_rare:].tolist())
            )
            # Both sets must group their tokens identically, so both use the power-of-two size band of the smaller.
            bands = range(
                (size - self.may_miss(size)).bit_length() - 1, size.bit_length()
            )
            combined = [
                entry
                for band in bands
                for entry in self._combine(
                    frequent_tokens, band, num_unshared + num_rare, size
                )
            ]
            entries = np.concatenate([entries, combined])
        return entries[:, 0], self.reach(size, entries[:, 1])

    def _groups(self, band: int) -> int:
        """Return the number of hash groups per frequency class.

        There must be enough groups to keep each to a few tokens, but few enough that a set does not run out of
        tokens before its prefix ends. Returns zero when both cannot hold, as for tiny sets and low thresholds.
        All tokens are then indexed individually.
        """
        overhead_tokens = sum(range(len(self.class_limits) + 1))
        target_ratio = (1 - self.threshold) / 2
        max_ratio = self.threshold / (overhead_tokens + 1)
        return (
            math.floor(2**band * min(target_ratio, max_ratio))
            if 2 * max_ratio >= target_ratio
            else 0
        )

    def _combine(
        self, tokens: list[tuple[int, int]], band: int, num_missing: int, size: int
    ) -> Iterator[tuple[int, int]]:
        num_groups = self._groups(band)
        tokens_by_group = defaultdict(list)
        max_missing = self.may_miss(size)
        for token, width in tokens:
            group, num_others = (
                (tokens_by_group[width, token % num_groups], width - 1)
                if num_groups
                else ([], 0)
            )
            if len(group) >= num_others:
                for other_tokens in combinations(group, num_others):
                    yield reduce(xor, other_tokens, token ^ band), num_missing
                num_missing += 1
                if num_missing > max_missing:
                    return
            group.append(token)
