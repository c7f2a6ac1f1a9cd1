"""Shingling, MinHash sampling and odd sketches for Jaccard similarity (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel in the XOR of their sketches, so the
result encodes only the few samples that differ, which makes the estimate precise for similar sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chartmill.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_words,
    mix64,
    ranges,
)

SAMPLES = 384
SKETCH_BITS = 1024
MISS_PROBABILITY = 1e-5
_DEVIATIONS = 4.5
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if the Jaccard similarity of their sets of ``words``-word shingles is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be 5 to 100 percent."
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH ``(bands, rows)`` with the most rows whose miss rate at the threshold is within ``MISS_PROBABILITY``."""
        candidates = (
            (bands, rows)
            for rows in range(16, 0, -1)
            for bands in range(1, SAMPLES // rows + 1)
        )
        threshold = self.percent / 100
        return next(
            (bands, rows)
            for bands, rows in candidates
            if (1 - threshold**rows) ** bands <= MISS_PROBABILITY
        )

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimate worth an exact check, ``_DEVIATIONS`` standard deviations below the threshold."""
        threshold = self.percent / 100
        expected_flips = 2 * SAMPLES * (1 - threshold)
        sampling_variance = threshold * (1 - threshold) / SAMPLES
        sketch_variance = (
            SKETCH_BITS * math.expm1(4 * expected_flips / SKETCH_BITS) / 4
            - expected_flips
        ) / (2 * SAMPLES) ** 2
        return threshold - _DEVIATIONS * math.sqrt(sampling_variance + sketch_variance)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with at least one word but fewer than the shingle size yields a single shingle.
        """
        word_hashes, offsets = hash_words(texts)
        word_counts = np.diff(offsets)
        padded_offsets = sizes_to_offsets(word_counts + self.words)
        stream = np.zeros(padded_offsets[-1], np.uint64)
        stream[ranges(padded_offsets[:-1], word_counts)] = word_hashes
        shingle_counts = np.minimum(
            word_counts, np.maximum(word_counts - self.words + 1, 1)
        )
        starts = ranges(padded_offsets[:-1], shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.words):
            shingles = shingles * GOLDEN_RATIO_64 + stream[step:][starts]
        shingles = mix64(shingles)
        return [
            _sorted_unique(shingles[start:stop])
            for start, stop in pairwise(sizes_to_offsets(shingle_counts).tolist())
        ]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        bands, rows = self.banding
        return (
            samples[:, : bands * rows]
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )


def compute_minhash_samples(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row per set: its minimum under each permutation, hashed together with that permutation's seed."""
    seeds = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    multipliers = seeds.astype(np.uint32) | 1
    minima = np.full((len(shingle_sets), SAMPLES), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(minima, shingle_sets, strict=True):
        hashes32 = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
            np.minimum(
                row,
                (hashes32[start : start + _SHINGLES_PER_STEP] * multipliers).min(
                    axis=0
                ),
                out=row,
            )
    return mix64(minima + seeds)


def compute_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return one row of bytes per set, where each bit is the parity of the number of samples that hash to it."""
    bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    )
    return np.packbits(parities.reshape(-1, SKETCH_BITS), axis=1)


def estimate_similarity(
    left_sketches: np.ndarray, right_sketches: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sets from the Hamming distance between their sketches."""
    hamming_distance = np.bitwise_count(
        left_sketches.view(np.uint64) ^ right_sketches.view(np.uint64)
    ).sum(axis=1)
    estimated_flips = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9))
    )
    return np.maximum(1 - estimated_flips / (2 * SAMPLES), 0.0)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
