"""A word-level FM-index over a set of documents (Ferragina and Manzini, "Opportunistic data
structures with applications"). All operations are vectorised over phrases or rows.

Word ids start at 1, and each document is terminated by `END`. Terminators sort before all words and
among themselves by position, so comparisons and matches never cross a document boundary.
"""

import numpy as np

from tweetloom.llm.columnar import lengths_to_offsets

END = 0

# Used to left-pad phrases to a common length.
PADDING = -1


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level (the wavelet matrix layout).

    Levels split on the least significant bit first, so the leaves are in symbol order. Traversing
    the levels from a position thus gives the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each position, count all smaller symbols plus the equal symbols before it.

        `symbols` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            bit_is_set = (
                bits.at(positions) if symbols is None else (symbols & 1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(bit_is_set, bits.zeros + ones, positions - ones)
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
    is_end = text == END
    ranks = text.astype(np.int64) + is_end.sum()
    ranks[is_end] = np.arange(is_end.sum())
    order = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_len = 1
    while len(tied):
        positions = order[tied]
        keys = ranks[positions] << 32 | ranks.take(positions + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        positions = positions[sort_idx]
        keys = keys[sort_idx]
        order[tied] = positions
        boundaries = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[positions] = np.maximum.accumulate(tied * boundaries[:-1])
        tied = tied[~(boundaries[:-1] & boundaries[1:])]
        prefix_len = 2 * prefix_len
    return order


class FmIndex:
    """A phrase index over a text that ends with `END`. A row is an index into the suffix array."""

    def __init__(self, text: np.ndarray, sample_interval: int = 16):
        positions = suffix_array(text)
        bwt = text[positions - 1]
        self._length = len(text)
        self._preceding = WaveletTree(bwt)
        is_sampled = (positions % sample_interval == 0) | (bwt == END)
        self._sampled = BitVector(is_sampled)
        self._samples = positions[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching row and match count, using backward search.

        `phrases` is a 2-D array of symbols that occur in the text, left-padded with `PADDING`.
        """
        bounds = np.tile([[0], [self._length]], len(phrases))
        active = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            active = active[
                (column[active] != PADDING) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._preceding.sorted_rank(
                bounds[:, active], column[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._preceding.sorted_rank(rows[~sampled])
            steps += 1
        return positions
