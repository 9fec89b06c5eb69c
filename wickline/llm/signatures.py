"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

# Words up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed singly.
SHORT_WORD_BYTES = 32

# Odd multipliers with well-mixed bits, taken from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words. A pair with similarity s shares no band with
    probability (1 - s ** band_rows) ** bands: with the defaults, 6e-5 at 0.8 and 3e-7 at 0.85. A
    signature stores the lowest ``bits`` bits of each minimum hash. Pairs estimated at more than
    ``margin`` standard errors below the threshold are dropped without exact verification.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    bits: int = 2
    margin: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % 64:
            raise ValueError("bands times band_rows must be a multiple of 64")

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        width = self.shingle_words
        hashes, word_offsets = _hash_words(texts)
        # Pad each text with zeros so that its shingles do not cross into the next text.
        padded = np.insert(hashes, np.repeat(word_offsets[1:], width), 0)
        combined = _combine_hashes(
            [padded[i : len(padded) - width + i] for i in range(width)]
        )
        word_counts = np.diff(word_offsets)
        starts = word_offsets[:-1] + width * np.arange(len(texts))
        ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        return [
            _deduplicate(combined[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def sketch(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> list[tuple[np.ndarray, bytes]]:
        """Return each set's LSH band keys and bit-plane-packed signature. No set may be empty."""
        if not shingle_sets:
            return []
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
        permuted = np.empty_like(values)
        minima = np.empty((self.permutations, len(shingle_sets)), np.uint32)
        for min_hashes, factor, offset in zip(minima, *self._coefficients, strict=True):
            np.multiply(values, factor, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=min_hashes)
        rows = minima.reshape(self.band_rows, self.bands, -1)
        band_keys = _combine_hashes(
            [*rows, np.arange(self.bands, dtype=np.uint64)[:, None]]
        ).view(np.int64)
        bit_planes = (
            minima.T[:, None] >> np.arange(self.bits, dtype=np.uint32)[:, None]
        ) & 1
        packed = np.packbits(bit_planes.astype(bool), axis=-1)
        return [
            (keys, bits.tobytes())
            for keys, bits in zip(band_keys.T.copy(), packed, strict=True)
        ]

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        values = np.frombuffer(b"".join(signatures), np.uint64)
        return values.reshape(len(signatures), self.bits, -1)

    def estimate(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, corrected for chance collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(query ^ candidates, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def plausible(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher that tests estimated similarity against the threshold minus a margin."""
        unpacked = self.unpack(signatures)
        cutoff = self._least_estimate
        return (
            lambda index, candidates: self.estimate(
                unpacked[index], unpacked[candidates]
            )
            >= cutoff
        )

    def confirmed(
        self, shingle_sets: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher that tests exact Jaccard similarity against the threshold."""
        sizes = np.array([len(shingle_set) // 8 for shingle_set in shingle_sets])
        starts = np.cumsum(sizes) - sizes
        vocab, codes = np.unique(
            np.frombuffer(b"".join(shingle_sets), np.uint64), return_inverse=True
        )

        def meets_threshold(index: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(vocab), np.int32)
            in_query[codes[starts[index] : starts[index] + sizes[index]]] = 1
            overlap = np.add.reduceat(in_query[codes], starts)[candidates]
            return 100 * overlap >= self.percent * (
                sizes[index] + sizes[candidates] - overlap
            )

        return meets_threshold

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        factors, offsets = rng.integers(
            1 << 32, size=(2, self.permutations), dtype=np.uint32
        )
        return factors | 1, offsets

    @cached_property
    def _least_estimate(self) -> float:
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return threshold - self.margin * std_error


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word and the word offset of each text."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    chars = np.frombuffer(joined, np.uint8)
    is_space = (chars == ord(" ")) | (chars - ord("\t") <= ord("\r") - ord("\t"))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        word_bytes = uint64_windows[offsets] << excess_bits >> excess_bits
        return _combine_hashes([hashes ^ (hashes >> 32), word_bytes])

    lengths = ends - starts
    hashes = update_hashes(lengths.astype(np.uint64), starts, lengths)
    pending = np.arange(len(starts))
    for offset in range(8, SHORT_WORD_BYTES, 8):
        pending = pending[lengths[pending] > offset]
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
    for i in pending[lengths[pending] > SHORT_WORD_BYTES]:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : ends[i]])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes ^ (hashes >> 32), np.searchsorted(starts, text_starts)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine arrays element-wise into order-dependent hashes with the shape of the first array."""
    combined = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        combined += column
        combined *= _HASH_MULTIPLIERS[0]
    combined ^= combined >> 32
    combined *= _HASH_MULTIPLIERS[1]
    return combined


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values.sort()
    duplicate_indices = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_indices) if len(duplicate_indices) else values
