"""Shingling, MinHash signatures, and approximate and exact similarity filters."""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tweetloom.llm.columnar import (
    segment_unique,
    list_values,
    lengths_to_offsets,
    ranges,
    segment_sums,
    text_bytes,
)
from tweetloom.llm.words import NON_WHITESPACE, mix64, split_words

COORDINATES = 128

_MULTIPLIERS = mix64(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

# Collisions are counted slice by slice, pruning pairs that can no longer reach the threshold.
_COORDINATE_SLICES = (slice(0, 64), slice(64, 96), slice(96, COORDINATES))

CandidateFilter = Callable[[int, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct `width`-word shingles, and per-text offsets.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts, NON_WHITESPACE)
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
    padded[ranges(starts, word_counts)] = words.vocabulary_hashes()[words.ids]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * _MULTIPLIERS[0] + padded[offset : offset + len(hashes)]
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    return segment_unique(
        mix64(hashes[ranges(starts, n_shingles)]), lengths_to_offsets(n_shingles)
    )


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature, with the coordinate index in each value's low byte."""
    non_empty = np.diff(offsets) > 0
    min_hashes = np.zeros((len(non_empty), COORDINATES), np.uint64)
    hashed = np.empty_like(shingles)
    starts = offsets[:-1][non_empty]
    for coordinate, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(shingles, multiplier, out=hashed)
        min_hashes[non_empty, coordinate] = np.minimum.reduceat(hashed, starts)
    return min_hashes.view(np.int64) << 8 | np.arange(COORDINATES)


def min_collisions(similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold that stays within `miss_rate` at this similarity."""
    probabilities = (
        math.comb(COORDINATES, hits)
        * similarity**hits
        * (1 - similarity) ** (COORDINATES - hits)
        for hits in range(COORDINATES)
    )
    threshold = sum(cdf <= miss_rate for cdf in accumulate(probabilities))
    if not threshold or similarity > 1:
        raise ValueError(
            f"signatures cannot find a similarity of {similarity} that reliably"
        )
    return threshold


def colliding(digests: pa.Array, needed: int) -> CandidateFilter:
    """Build a filter that keeps candidates with at least `needed` matching coordinates.

    Only one byte per coordinate is compared, which can add false positives but not false negatives.
    """
    values = text_bytes(digests)[0].reshape(-1, COORDINATES)

    def filter_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
        misses = np.zeros(len(candidates), np.int64)
        for cols in _COORDINATE_SLICES:
            misses += (values[candidates, cols] != values[query, cols]).sum(
                axis=1, dtype=np.uint8
            )
            can_match = misses <= COORDINATES - needed
            candidates = candidates[can_match]
            misses = misses[can_match]
        return candidates

    return filter_candidates


def overlapping(sets: pa.Array, similarity: Fraction) -> CandidateFilter:
    """Build a filter for an exact Jaccard index of at least `similarity`, in integer arithmetic."""
    shingles, offsets = list_values(sets)
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    starts = lengths_to_offsets(is_shared)[offsets]
    sizes = np.diff(offsets)
    n_shared = np.diff(starts)

    def filter_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
        def is_similar(intersection: np.ndarray) -> np.ndarray:
            union = sizes[query] + sizes[candidates] - intersection
            return intersection * similarity.denominator >= union * similarity.numerator

        candidates = candidates[
            is_similar(np.minimum(n_shared[query], n_shared[candidates]))
        ]
        in_query = np.zeros(len(frequencies), bool)
        in_query[shared_ids[starts[query] : starts[query + 1]]] = True
        ids = shared_ids[ranges(starts[candidates], n_shared[candidates])]
        return candidates[
            is_similar(
                segment_sums(in_query[ids], lengths_to_offsets(n_shared[candidates]))
            )
        ]

    return filter_candidates
