"""Helpers for tasks that process Arrow batches with numpy.

Ragged arrays are stored as one flat array plus the row offsets ``bounds``: row i is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process each batch in slices of this many bytes to limit memory usage.
SLICE_BYTES = 2 << 20

_TEXT_START_HASH = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the vocabulary's word hashes and byte lengths."""

    vocabulary: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        vocabulary=np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        ),
        lengths=pc.binary_length(words.dictionary).to_numpy(),
        codes=words.indices.to_numpy(),
        bounds=sizes_to_bounds(is_word)[tokens.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word, using fewer words at the start of a text."""
    ngrams = word_hashes
    for _ in range(n - 1):
        ngrams = mix64(lag_within_rows(ngrams, bounds, _TEXT_START_HASH)) + word_hashes
    return ngrams


def lag_within_rows(
    values: np.ndarray, bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one within each row, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[bounds[bounds < len(values)]] = fill_value
    return shifted


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def runs(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield string or binary slices of up to ``max_bytes``. A larger value gets its own slice."""
    bounds = sizes_to_bounds(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack_arrays(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack numeric rows into binary values, which Spark transfers without per-element overhead."""
    offsets = np.array([0, len(values)] if bounds is None else bounds) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_arrays(
    rows: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary rows into a flat ``dtype`` array and its row bounds."""
    array = rows.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
