"""Word shingle sets: hashed for candidate filtering and exact for verification."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from payatlas.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_sums,
    sorted_distinct,
)
from payatlas.llm.words import WHITESPACE_NORMALISER, rolling_hashes, split_words

_MAX_MATRIX_CELLS = 2**22


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return run_sums(self.hashes, self.sizes).view(np.int64)

    def checks(self) -> np.ndarray:
        """Return a second hash of each set, independent of ``keys``."""
        return run_sums(mix64(self.hashes), self.sizes).view(np.int64)


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> ShingleSets:
    """Hash each window of ``shingle_words`` words. Shorter texts with any words give one shingle."""
    words = split_words(texts, WHITESPACE_NORMALISER)
    padded, starts, counts = _pad_texts(words.hashes(), words.counts, shingle_words)
    hashes = rolling_hashes(padded, shingle_words)[starts]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence],
        run_sums(is_first_occurrence.astype(np.int64), counts),
    )


def compute_exact_overlaps(
    texts: Sequence[bytes], shingle_words: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection and union sizes for the texts indexed by ``left`` and ``right``.

    Shingles are compared by their words, not by hashes. Shingles unique to one text are excluded
    from the incidence matrix, so a thousand near-duplicates cost little more than one matrix product.
    """
    shingle_ids, text_ids = _assign_shingle_ids(texts, shingle_words)
    sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    column_ids = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
    text_ids = text_ids[is_shared[shingle_ids]]

    intersection = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_width = _MAX_MATRIX_CELLS // len(texts) + 1
    for chunk_start in range(0, n_columns, chunk_width):
        cells = slice(
            *column_ids.searchsorted([chunk_start, chunk_start + chunk_width])
        )
        incidence = np.zeros(
            (len(texts), min(chunk_width, n_columns - chunk_start)), np.float32
        )
        incidence[text_ids[cells], column_ids[cells] - chunk_start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection, sizes[left, None] + sizes[right] - intersection


def _assign_shingle_ids(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs as two parallel arrays."""
    words = split_words(texts, WHITESPACE_NORMALISER)
    encoded = words.strings().dictionary_encode()
    base = len(encoded.dictionary) + 1
    word_ids = encoded.indices.to_numpy().astype(np.int64) + 1
    padded, starts, counts = _pad_texts(word_ids, words.counts, shingle_words)
    shingle_ids = np.zeros(len(starts), np.int64)
    for shift in range(shingle_words):
        shingle_ids = shingle_ids * base + padded[starts + shift]
        if shift == shingle_words - 1 or int(shingle_ids.max()) * base >= 2**62:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
    return np.divmod(
        sorted_distinct(shingle_ids * len(texts) + counts_to_run_ids(counts)),
        len(texts),
    )


def _pad_texts(
    values: np.ndarray, n_words: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return word values zero-padded after each text, shingle start offsets and counts per text."""
    offsets = counts_to_offsets(n_words + shingle_words - 1)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], n_words)] = values
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    return padded, concat_ranges(offsets[:-1], counts), counts
