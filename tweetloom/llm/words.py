"""Vectorised word tokenisation of a text column, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tweetloom.llm.columnar import lengths_to_offsets, text_bytes

_WHITESPACE = b" \t\n\v\f\r"


def _is_alphanumeric(byte: int) -> bool:
    return byte >= 0x80 or chr(byte).isalnum()


# Each table maps a byte to a character class. A word is a run of bytes of the same non-zero class.
NON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(_is_alphanumeric(byte) for byte in range(256))
ALPHANUMERIC_OR_SYMBOLS = bytes(
    NON_WHITESPACE[byte] + ALPHANUMERIC[byte] for byte in range(256)
)

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens for a batch of texts. Text `i` has tokens `bounds[i]` to `bounds[i + 1]`.

    `ids` are indices into `vocabulary`. `starts` and `ends` are byte offsets into the concatenated
    texts, where text `i` begins at `text_starts[i]`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def split_words(texts: pa.Array, class_table: bytes) -> TokenBatch:
    """Tokenise full texts using `class_table`, lowercasing A-Z. Null texts yield no tokens."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    byte_classes = np.frombuffer(raw.translate(class_table), np.uint8)
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]

    word_bytes = raw.translate(
        _LOWER_CASE, bytes(byte for byte in range(256) if not class_table[byte])
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenBatch(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends, offsets
    )
