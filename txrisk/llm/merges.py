"""Byte-pair encoding (BPE) by dynamic programming over input prefixes instead of iterative merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning it
stays unmerged when encoded on its own. Each prefix therefore has exactly one valid last token: a suffix of the
prefix that is compatible with the last token of the preceding bytes. An Aho-Corasick automaton enumerates those
suffixes, and the last tokens serve as back-pointers. Runtime is linear in the input, regardless of word length.
See van Antwerpen and Neubeck, "So many tokens, so little time".
"""

from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np

from txrisk.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_BYTE_TOKENS = 256
_ROOT = 0
_PAIR_CACHE_SIZE = 2**17


class MergeTable:
    """BPE vocabulary with token ids in creation order: the 256 bytes, then the result of each reachable merge."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.spellings = [bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)]
        self._parts: list[tuple[int, int]] = [
            (byte, byte) for byte in range(_NUM_BYTE_TOKENS)
        ]
        self._merged: dict[tuple[int, int], int] = {}
        token_ids = {
            token_bytes: token for token, token_bytes in enumerate(self.spellings)
        }
        missing = set()
        for left, right in merges:
            pair = token_ids.get(left), token_ids.get(right)
            missing.update(part for part in (left, right) if part not in token_ids)
            if None not in pair and self.stay_apart(*pair):
                if left + right in missing:
                    raise ValueError(
                        f"{left + right!r} is merged further before it is made"
                    )
                token_ids[left + right] = self._merged[pair] = len(self.spellings)
                self.spellings.append(left + right)
                self._parts.append(pair)
        self._build_automaton()

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge crosses their boundary while they are built.

        Undoes their merges in reverse order. The two tokens at the boundary would have merged if their merge
        ranks before the one just undone. Among equal merges, the leftmost is applied first.
        """
        rank_limit = len(self.spellings)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _build_automaton(self) -> None:
        """Build an Aho-Corasick automaton whose state is the longest input suffix that is a prefix of a token."""
        prefixes = {
            token_bytes[:end]
            for token_bytes in self.spellings
            for end in range(len(token_bytes) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        token_ids = {
            token_bytes: token for token, token_bytes in enumerate(self.spellings)
        }
        self._arcs = {
            states[prefix[:-1]] << 8 | prefix[-1]: state
            for prefix, state in states.items()
            if prefix
        }
        self._fallback, self._longest, self._shorter = (
            [_ROOT],
            [None],
            [None] * len(token_ids),
        )
        for prefix in list(states)[1:]:
            failure_link = next(
                states[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            self._fallback.append(failure_link)
            self._longest.append(token_ids.get(prefix, self._longest[failure_link]))
            if prefix in token_ids:
                self._shorter[token_ids[prefix]] = self._longest[failure_link]

    def encode(
        self, pieces: Sequence[bytes], common_prefix_lengths: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `pieces` and the token count of each piece.

        `common_prefix_lengths` gives the number of leading bytes each piece shares with the previous one.
        Results for those prefixes are reused.
        """
        transitions = self._arcs
        failure_links = self._fallback
        longest_match = self._longest
        shorter_match = self._shorter
        token_lengths = list(map(len, self.spellings))
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self.stay_apart)
        states, last_tokens = [_ROOT], [None]
        reversed_tokens = array("i")
        offsets = array("q", [0])
        for piece, end in zip(pieces, common_prefix_lengths):
            del states[end + 1 :], last_tokens[end + 1 :]
            state = states[end]
            for byte in piece[end:]:
                end += 1
                while not (next_state := transitions.get(state << 8 | byte)):
                    state = failure_links[state]
                state = next_state
                token = longest_match[next_state]
                while (start := end - token_lengths[token]) and not is_compatible(
                    last_tokens[start], token
                ):
                    token = shorter_match[token]
                states.append(state)
                last_tokens.append(token)
            while end:
                reversed_tokens.append(token := last_tokens[end])
                end -= token_lengths[token]
            offsets.append(len(reversed_tokens))
        counts = np.diff(offsets)
        return (
            np.asarray(reversed_tokens)[
                -concat_ranges(1 - lengths_to_offsets(counts)[1:], counts)
            ],
            counts,
        )
