"""Vectorised tokenisation of UTF-8 text batches that avoids creating a Python object per word."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from payatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_sums,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _make_normaliser(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Both tables lower-case A-Z. Non-ASCII characters are left unchanged and are never separators.
WHITESPACE_NORMALISER = _make_normaliser(string.whitespace)
PUNCTUATION_NORMALISER = _make_normaliser(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class TokenisedTexts:
    """A tokenised batch of texts. Normalised word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``bounds[t]`` and spans word indices ``firsts[t]:firsts[t + 1]``.
    """

    original: bytes
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def strings(self) -> pa.Array:
        """Return the normalised words as an Arrow binary array."""
        offsets = counts_to_offsets(self.ends - self.starts)
        word_bytes = self.data[self.data != SPACE]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``, which must not be empty."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()

    def heads(self, n_bytes: int = 8) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads()) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        block_idx = concat_ranges(1, n_extra_blocks)
        positions = np.repeat(self.starts[long_words], n_extra_blocks) + 8 * block_idx
        sizes = np.minimum(
            np.repeat(self.ends[long_words], n_extra_blocks) - positions, 8
        )
        hashes[long_words] += run_sums(
            mix64(self._read(positions, sizes) ^ mix64(block_idx)), n_extra_blocks
        )
        return hashes

    def characters_before(
        self, positions: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code-point offsets within the texts at ``text_idx``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds[text_idx]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - n_continuations

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_windows[positions] & _LOW_BYTE_MASKS[sizes]


def split_words(
    texts: Sequence[bytes], normaliser: bytes = PUNCTUATION_NORMALISER
) -> TokenisedTexts:
    """Tokenise ``texts`` into words. Normalisation is byte-for-byte, so offsets stay valid."""
    # Pad with trailing spaces so that an eight-byte read from any word's start stays in bounds.
    original = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(original.translate(normaliser), np.uint8)
    bounds = (
        counts_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    )
    is_word_byte = data != SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return TokenisedTexts(
        original, data, bounds, starts, ends, starts.searchsorted(bounds)
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each window of ``window_size`` consecutive word hashes, indexed by its first word."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
