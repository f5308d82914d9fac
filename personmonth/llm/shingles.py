"""Executor-side helpers for near-deduplication: shingling, signatures and exact intersections."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from personmonth.llm.text_arrays import GOLDEN_RATIO_64, TextBlock, mix64, ngram_hashes

_EMPTY_SLOT = np.iinfo(np.uint64).max
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_MAX_MATRIX_CELLS = 4 * 1024 * 1024


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit word n-gram hashes of each text, after ASCII lowercasing.

    A text with fewer than ``n_words`` words has one shingle, and a text without words has none.
    """
    block = TextBlock(pc.ascii_lower(texts))
    word_hashes = block.word_hashes
    bounds = block.word_bounds.tolist()
    shingles = ngram_hashes(word_hashes, n_words)

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < n_words:
            return ngram_hashes(word_hashes[start:end], max(end - start, 1))
        ordered = np.sort(shingles[start : end - n_words + 1])
        return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])

    return list(map(get_shingle_set, bounds, bounds[1:]))


def super_minhash(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017) level by level, vectorized across all sets.

    Each element permutes the slots, one Fisher-Yates step per level, and generates a candidate
    value of ``level`` plus a random fraction for the slot of rank ``level``. Because no element has
    the same rank in two slots, the slots are negatively correlated, and their agreement estimates
    Jaccard similarity with lower variance than MinHash. A set exits early once all its slots are
    filled, since higher levels cannot lower a minimum; large sets exit after the first level.
    """
    signatures = np.full((len(sets), length), _EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    for level in range(length):
        elements = elements + GOLDEN_RATIO_64
        random_bits = mix64(elements)
        swap_indices = level + (
            ((random_bits & _LOW_32_BITS_MASK) * np.uint64(length - level)) >> 32
        ).view(np.int64)
        if level == 0:
            slots = swap_indices
        else:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + level]
        np.minimum.at(
            signatures.ravel(),
            set_ids * length + slots,
            random_bits >> 32 | level << 32,
        )
        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not elements.size:
            break
        if level == 0:
            # Materialize permutations lazily: only the elements of small sets need them.
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length)), len(elements)
            )
            offsets = np.arange(len(elements)) * length
            permutations[offsets + swap_indices[is_active]] = 0
        else:
            offsets = offsets[is_active]
    return signatures


def choose_lsh_bands(
    threshold: float, max_length: int, max_miss_rate: float
) -> tuple[int, int]:
    """Return ``(n_bands, n_rows)`` with a false negative rate of at most ``max_miss_rate``.

    The rate applies to pairs at the similarity threshold. Among the configurations that fit in
    ``max_length`` slots, the one with the most rows per band is chosen to minimize false positives.
    """
    for n_rows in range(max_length, 0, -1):
        for n_bands in range(1, max_length // n_rows + 1):
            if math.pow(1 - threshold**n_rows, n_bands) <= max_miss_rate:
                return n_bands, n_rows
    raise ValueError("the signature is too short for this threshold and miss rate")


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket. Per-band seeds keep the bands separate."""
    buckets = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        buckets = mix64(buckets + row)
    return buckets.view(np.int64)


def build_inverted_index(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct elements, their posting list offsets, and the postings (set ids)."""
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    order = np.argsort(elements := np.concatenate(sets))
    offsets = np.flatnonzero(np.append(True, np.diff(elements[order]) != 0))
    return elements[order[offsets]], offsets, set_ids[order]


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their incidence matrix."""
    _, offsets, set_ids = build_inverted_index(sets)
    frequencies = np.diff(offsets, append=len(set_ids))
    is_shared = frequencies > 1
    n_columns = np.count_nonzero(is_shared)
    chunk_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    set_ids = set_ids[is_shared.repeat(frequencies)]
    columns = np.arange(n_columns).repeat(frequencies[is_shared])
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((len(sets), min(chunk_width, n_columns - start)), np.float32)
        matrix[set_ids[cells], columns[cells] - start] = 1
        sizes += (matrix @ matrix.T).astype(np.int64)
    return sizes
