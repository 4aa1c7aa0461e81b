"""Byte-level prediction by partial matching (PPM), using escape method C with exclusions and static counts.

See Cleary and Witten (1984) and Moffat (1990). Each n-gram packs a byte and its preceding context into an integer, with
the predicted byte least significant. Shifting an n-gram gives its context, and masking it gives a lower-order n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flagfall.llm.arrays import RaggedArray

MAX_ORDER = 6


def _mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def extract_ngrams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.data])
    ngrams = np.ndarray(len(texts.data) + 1, ">i8", padded, strides=(1,))[1:] & _mask(
        order + 1
    )
    for position in range(order):
        ngrams[texts.offsets[:-1][texts.lengths > position] + position] |= _mask(
            order + 1
        ) ^ _mask(position + 1)
    return ngrams


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth of a context tree, stored as sorted arrays.

    For each context, ``escapes`` is the number of distinct bytes seen after it, and ``excluded`` is the total count of
    those bytes in the next shorter context.
    """

    mask: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The PPM context tree for one language, with levels ordered from the longest context to the empty one."""

    levels: tuple[_Level, ...]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build the tree from distinct n-grams and their counts. At least one n-gram is required.

        Applies PPM update exclusion: a shorter context counts a byte once per distinct longer context it occurs in.
        """
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        levels = []
        for length in range(order, -1, -1):
            contexts, starts, escapes = np.unique(
                ngrams >> 8, return_index=True, return_counts=True
            )
            suffixes, suffix_indices, suffix_counts = np.unique(
                ngrams & _mask(length), return_inverse=True, return_counts=True
            )
            excluded = (
                np.add.reduceat(suffix_counts[suffix_indices], starts)
                if length
                else escapes
            )
            totals = np.add.reduceat(counts, starts)
            levels.append(
                _Level(
                    _mask(length + 1),
                    ngrams,
                    counts,
                    contexts,
                    totals,
                    escapes,
                    excluded,
                )
            )
            ngrams, counts = suffixes, suffix_counts
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length in bits for the last byte of each n-gram, including escapes."""
        bits = np.zeros(len(ngrams))
        pending, excluded = np.arange(len(ngrams)), 0
        for level in self.levels:
            keys = ngrams[pending] & level.mask
            context_index, has_context = _search_sorted(level.contexts, keys >> 8)
            ngram_index, has_byte = _search_sorted(level.grams, keys)
            weight = np.where(
                has_byte, level.counts[ngram_index], level.escapes[context_index]
            )
            total = (
                level.totals[context_index] + level.escapes[context_index] - excluded
            )
            bits[pending] += np.log2(total / weight) * has_context
            pending = pending[~has_byte]
            excluded = (level.excluded[context_index] * has_context)[~has_byte]
        bits[pending] += np.log2(256 - excluded)
        return bits


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
