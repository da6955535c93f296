"""Byte-level prediction by partial matching (PPM) with static counts.

A byte is encoded in the longest context in which it was observed. Each longer known context costs
an escape, whose count is the number of distinct bytes observed in that context, and excludes those
bytes from lower orders (method C with exclusion; Moffat, "Implementing the PPM data compression
scheme"). Below order 0, the remaining bytes are uniformly distributed. The probabilities for any
context therefore sum to 1, and their negative logarithms are valid code lengths.

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte in
the least significant position.
"""

from dataclasses import dataclass

import numpy as np

# Never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_SYMBOL = 0xFF

MAX_ORDER = 6


def extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram for each byte, with `order` bytes of context from the same text."""
    ngrams = data.astype(np.int64)
    shifted = data
    starts = offsets[offsets < len(data)]
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[starts] = _START_SYMBOL
        ngrams.view(np.uint8)[lag::8] = shifted
    return ngrams


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries


@dataclass(frozen=True)
class _TreeLevel:
    """Statistics for one order. `ruled_out` is the count each context excludes from its parent."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """PPM contexts up to length `order`, built from the counts of one or more full n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._depths: list[_TreeLevel] = []
        for length in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            contexts, context_starts, escapes = np.unique(
                suffixes >> 8, return_index=True, return_counts=True
            )
            totals = np.add.reduceat(suffix_counts, context_starts) + escapes
            excluded_counts = escapes
            if self._depths:
                parent = self._depths[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(suffixes, length))
                ]
                excluded_counts = np.add.reduceat(parent_counts, context_starts)
            self._depths.append(
                _TreeLevel(
                    suffixes, suffix_counts, contexts, escapes, totals, excluded_counts
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._depths))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_index, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_index, has_ngram = _search_sorted(level.grams, suffixes)
            count = np.where(
                has_ngram, level.counts[ngram_index], level.escapes[context_index]
            )
            inverse_probs = np.where(
                has_context, (level.totals[context_index] - excluded_counts) / count, 1
            )
            bits[pending] += np.log2(inverse_probs)
            pending = pending[~has_ngram]
            excluded_counts = (level.ruled_out[context_index] * has_context)[~has_ngram]
        bits[pending] += np.log2(256 - excluded_counts)
        return bits
