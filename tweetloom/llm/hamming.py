"""Binary encoding of vectors and Hamming radius search.

Codes are the signs of a rotation learned by iterative quantisation (Gong and Lazebnik). They are
searched by multi-index hashing (Norouzi, Punjani and Fleet): if two codes differ in at most `r`
bits, then by the pigeonhole principle some substring differs in at most `r // SUBSTRINGS` bits.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np

# Each byte of a code is a substring.
SUBSTRINGS = 32
BITS = 8 * SUBSTRINGS

# Maximum spread of Hamming distances, in bits, within one batch of search results.
_BAND = 8

_TOLERANCE = 1e-3


def learn_rotation(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """Learn an orthonormal projection to `BITS` dimensions with low sign quantisation error."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    target = np.random.default_rng(seed).normal(size=(sample.shape[1], BITS))
    objective = 0.0
    while True:
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotated = unit_vectors @ (rotation := u @ vt)
        prev_objective = objective
        objective = np.abs(rotated).sum()
        if objective - prev_objective <= _TOLERANCE * objective:
            return rotation
        target = unit_vectors.T @ np.sign(rotated)


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as a row of `SUBSTRINGS` bytes."""
    return np.packbits(vectors @ rotation > 0, axis=1)


def radius_for(cosine: float, margin: float) -> int:
    """Return the expected Hamming distance at this cosine, plus `margin` standard deviations."""
    if cosine <= 0:
        return BITS
    p_flip = math.acos(min(cosine, 1)) / math.pi
    return min(
        math.ceil(BITS * p_flip + margin * math.sqrt(BITS * p_flip * (1 - p_flip))),
        BITS,
    )


class MultiIndex:
    """One lookup table per substring, mapping each value to a bitmap of the codes that have it."""

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes).view(np.uint64).T.copy()
        self._tables = np.arange(SUBSTRINGS)
        rows = np.arange(len(codes))[:, None]
        buckets = np.zeros((SUBSTRINGS, 256, len(codes) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            buckets, (self._tables, codes, rows // 8), np.uint8(128 >> rows % 8)
        )
        self._unions = [buckets]

    def within(
        self, code: np.ndarray, get_radius: Callable[[], int]
    ) -> Iterator[np.ndarray]:
        """Yield each row within the radius exactly once, in batches of increasing distance.

        `get_radius` is called before each batch, so the radius may shrink during the search.
        """
        pending = np.full(self._words.shape[1], BITS + 1, np.uint16)
        seen = np.uint8(0)
        for max_flips in range(BITS // SUBSTRINGS + 1):
            if max_flips * SUBSTRINGS > get_radius():
                return
            prev_seen = seen
            seen = self._probe(code, max_flips)
            rows = np.flatnonzero(np.unpackbits(seen ^ prev_seen).view(bool))
            diff_bits = self._words.take(rows, axis=1) ^ code.view(np.uint64)[:, None]
            pending[rows] = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint16)

            # Any unseen code differs by more than `max_flips` bits in every substring.
            bound = (max_flips + 1) * SUBSTRINGS - 1
            while (nearest := pending.min(initial=BITS + 1)) <= (
                limit := min(bound, get_radius())
            ):
                rows = np.flatnonzero(pending <= min(nearest + _BAND, limit))
                pending[rows] = BITS + 1
                yield rows

    def _probe(self, code: np.ndarray, max_flips: int) -> np.ndarray:
        """Return a bitmap of the codes within `max_flips` bits of `code` in any substring.

        The union of each value's neighbouring buckets is computed once and cached across searches.
        """
        while len(self._unions) <= max_flips:
            previous = self._unions[-1]
            neighbours = (
                previous.take(np.arange(256) ^ 1 << bit, axis=1) for bit in range(8)
            )
            self._unions.append(reduce(np.bitwise_or, neighbours, previous))
        return np.bitwise_or.reduce(self._unions[max_flips][self._tables, code])
