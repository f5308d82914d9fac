"""Sparse hashed word and character n-gram features of whole texts, for linear models."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from personmonth.llm.text_arrays import TextBlock, ngram_hashes, lengths_to_offsets

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (4, 5)

# Each n-gram type has its own bucket range, so the many rare bigrams cannot collide with unigrams.
_BUCKET_BITS = 18
N_FEATURES = (len(WORD_NGRAMS) + len(CHARACTER_NGRAMS)) << _BUCKET_BITS

# All bigrams of two identical words map to one feature: the first word bigram bucket.
REPEATED_WORD_FEATURE = WORD_NGRAMS.index(2) << _BUCKET_BITS

# Density is a count per 100 words. This floor on the word count stops short texts inflating it.
_MIN_WORDS = 20


@dataclass(frozen=True)
class NgramCounts:
    """Sparse n-gram counts in COO format: ``row`` indexes texts and ``column`` indexes features.

    A model has two weights per column. The presence weight detects a single occurrence, such as
    one insult in a long text. The density weight distinguishes an occasional symbol from a text
    full of them.
    """

    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    n_words: np.ndarray
    n_columns: int

    @property
    def n_weights(self) -> int:
        return 2 * self.n_columns

    @cached_property
    def _density(self) -> np.ndarray:
        return np.sqrt(
            100.0 * self.count / np.maximum(self.n_words, _MIN_WORDS)[self.row]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each text's features."""
        presence_weights, density_weights = weights.reshape(2, self.n_columns)
        terms = (
            presence_weights[self.column] + density_weights[self.column] * self._density
        )
        return np.bincount(self.row, terms, len(self.n_words))

    def gradient(self, score_gradients: np.ndarray) -> np.ndarray:
        """Return the loss gradient with respect to the weights, given the per-score gradients."""
        entry_gradients = score_gradients[self.row]
        parts = (entry_gradients, entry_gradients * self._density)
        return np.concatenate(
            [np.bincount(self.column, part, self.n_columns) for part in parts]
        )


class NgramCounter:
    """Count n-grams in lowercased texts. ``features`` must be sorted and defaults to all."""

    def __init__(self, features: np.ndarray | None = None):
        self.features = np.arange(N_FEATURES) if features is None else features
        self._wanted = np.zeros(N_FEATURES, bool)
        self._wanted[self.features] = True
        self._column = np.cumsum(self._wanted, dtype=np.int32) - 1

    def __call__(self, texts: pa.Array) -> NgramCounts:
        lowercased = pc.utf8_lower(texts.fill_null(""))
        block = TextBlock(lowercased)
        flat_indices = []
        for type_index, (hashes, size, offsets) in enumerate(
            _iter_ngram_hashes(block, lowercased)
        ):
            feature_offset = type_index << _BUCKET_BITS
            bucket = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
            positions = np.flatnonzero(self._wanted[feature_offset:].take(bucket))
            row = np.repeat(
                np.arange(len(block)), np.diff(np.searchsorted(positions, offsets))
            )
            in_bounds = positions + size <= offsets[row + 1]
            flat_indices.append(
                (row * N_FEATURES + feature_offset + bucket[positions])[in_bounds]
            )
        unique_indices, count = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row, feature = np.divmod(unique_indices, N_FEATURES)
        return NgramCounts(
            row, self._column[feature], count, block.n_words, len(self.features)
        )


def _iter_ngram_hashes(
    block: TextBlock, texts: pa.Array
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield the hashes, size and text offsets (in words or characters) for each n-gram type."""
    word_hashes = block.word_hashes
    for size in WORD_NGRAMS:
        hashes = ngram_hashes(word_hashes, size)
        if size == 2:
            hashes[word_hashes[1:] == word_hashes[:-1]] = 0
        yield hashes, size, block.word_bounds
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    code_points = np.frombuffer(block.joined.decode().encode("utf-32-le"), "<u4")
    characters = code_points[: offsets[-1]].astype(np.uint64)
    for size in CHARACTER_NGRAMS:
        yield ngram_hashes(characters, size), size, offsets
