"""Represent the texts of an Arrow batch as flat NumPy arrays to avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in blocks of about this size to bound the memory used by temporary arrays.
BLOCK_BYTES = 512 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a sliding window view with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of consecutive 64-bit values. The high bits of a hash are the best mixed."""
    n_ngrams = max(len(values) - ngram_size + 1, 0)
    hashes = values[:n_ngrams] * GOLDEN_RATIO_64
    for shift in range(1, ngram_size):
        hashes += values[shift : shift + n_ngrams]
        hashes *= GOLDEN_RATIO_64
    return hashes


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices of at most ``target_size``, excluding each last item."""
    block_ids = lengths_to_offsets(sizes)[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_slices(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes`` each."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``target_bytes``."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], target_bytes)
    )


class TextBlock:
    """A contiguous UTF-8 buffer of newline-terminated texts. Null texts are treated as empty.

    A word is a maximal run of bytes other than ASCII whitespace (space, tab, LF, VT, FF and CR).
    """

    def __init__(self, texts: pa.Array):
        self.texts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.bounds = lengths_to_offsets([len(text) + 1 for text in self.texts])
        # Pad the buffer so that an 8-byte read from any position in a text stays in bounds.
        self.joined = b"\n".join([*self.texts, b" " * 8])
        self.bytes = np.frombuffer(self.joined, np.uint8)

    def __len__(self) -> int:
        return len(self.texts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and length of each word, in bytes."""
        in_word = (self.bytes != 0x20) & (self.bytes - np.uint8(0x09) > 0x0D - 0x09)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return edges[::2], edges[1::2] - edges[::2]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """The starting word offset of each text, followed by the total word count."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The 64-bit hash of each whole word, computed in 8-byte chunks."""
        starts, lengths = self.word_spans
        windows = sliding_byte_view(self.joined, "<u8")

        def hash_chunks(
            chunk_starts: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        run_ids, chunk_ids = expand_run_lengths((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[run_ids]
        offsets = 8 * (chunk_ids + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes
