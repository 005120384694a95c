"""Vectorized tokenization of texts into 64-bit hashes of words and word shingles.

Words are delimited by ASCII whitespace, and A-Z is lowercased. The hash collision probability for
two distinct words or shingles is about 2**-64.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from traitmill.llm.ragged import (
    flatten,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Tokenized texts: a lowercased byte buffer, word offsets and sizes, and words per text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, drop_punctuation: bool = False) -> "Words":
        """Tokenize on whitespace, or on all non-alphanumeric ASCII if `drop_punctuation` is set."""
        raw, lengths = flatten(texts)
        padded = np.zeros(len(raw) + 8, np.uint8)
        data = np.add(raw, (raw - ord("A") < 26) * np.uint8(32), out=padded[: len(raw)])
        if drop_punctuation:
            is_word_byte = (
                (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
            )
        else:
            is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
        offsets = lengths_to_offsets(lengths)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        sizes = np.flatnonzero(is_word_byte & is_boundary[1:]) - starts + 1
        return cls(padded, starts, sizes, np.diff(np.searchsorted(starts, offsets)))

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word, without splitting or lowercasing."""
        data, lengths = flatten(texts)
        return cls(
            np.pad(data, (0, 8)),
            lengths_to_offsets(lengths)[:-1],
            lengths,
            np.ones_like(lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        hashes = mix64(self.heads(8)) + self.sizes.view(np.uint64) * _GOLDEN_GAMMA
        long_word_indices = np.flatnonzero(self.sizes > 8)
        if len(long_word_indices):
            n_chunks = (self.sizes[long_word_indices] - 1) >> 3
            word_indices = np.repeat(long_word_indices, n_chunks)
            chunk_offsets = ranges(1, n_chunks) << 3
            chunks = self._read(
                self.starts[word_indices] + chunk_offsets,
                np.minimum(self.sizes[word_indices] - chunk_offsets, 8),
            )
            chunks = mix64(
                mix64(chunks) + chunk_offsets.view(np.uint64) * _GOLDEN_GAMMA
            )
            hashes[long_word_indices] += np.add.reduceat(
                chunks, lengths_to_offsets(n_chunks)[:-1]
            )
        return mix64(hashes)

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.sizes, n_bytes))

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[n_bytes]


def shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `n`-word shingles in ascending order, and its shingle count.

    A text with fewer than `n` words yields one shingle of all its words, or none if it has no words.
    """
    # Pad each text with zeros so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(counts + n - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], counts)] = hashes
    windows = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(n):
        windows ^= windows >> 29
        windows += padded_hashes[shift : shift + len(windows)]
        windows *= _GOLDEN_GAMMA
    n_windows = np.maximum(counts - n + 1, counts > 0)
    shingles = windows[ranges(padded_offsets[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    n_duplicates = np.diff(np.searchsorted(np.flatnonzero(~is_first), offsets))
    return shingles[is_first[:-1]], n_windows - n_duplicates


def term_counts(
    hashes: np.ndarray, row_indices: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Bucket hashes into `2**bits` terms and return sorted `(row_index, term, count)` arrays."""
    keys = (hashes >> (64 - bits)).view(np.int64) | (row_indices << bits)
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts]
    return keys >> bits, keys & (2**bits - 1), counts


def count_word_terms(texts: pa.Array, bits: int) -> tuple[np.ndarray, ...]:
    """Return each text's distinct terms, their counts and its number of terms, ignoring punctuation."""
    words = Words.of(texts, drop_punctuation=True)
    row_indices, terms, counts = term_counts(
        words.hashes(), parent_indices(words.counts), bits
    )
    return terms, counts, np.bincount(row_indices, minlength=len(texts))
