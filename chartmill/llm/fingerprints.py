"""Compact document fingerprints for estimating the similarity of two texts without reading the texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once. The high bits of the hash select a bin,
and each bin keeps its minimum. Empty bins are filled by optimal densification (Shrivastava, 2017): each copies from
the first non-empty bin in its own random probe sequence, which is the same for all texts. Only the lowest bits of each
bin are stored (b-bit MinHash), and the estimator corrects for the resulting chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.batches import (
    GOLDEN_RATIO_64,
    hash_to_partition,
    hash_words,
    mix64,
    map_text_batches,
    ranges,
)
from chartmill.llm.corpus import sanitize_text

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class FingerprintScheme:
    """MinHash parameters: ``words`` per shingle, the number of ``bins``, and the ``bits`` stored per bin.

    ASCII letters are lowercased before shingling. The default uses 128 bytes per text and has a standard error of at
    most 0.034. Fingerprints are only comparable if they use the same scheme.
    """

    words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.words < 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "A scheme needs a word, a power of two up to 32 as its bits, and whole 64-bit numbers."
            )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets, or null if either fingerprint is null.

        Texts without words have similarity 1 to each other and 0 to any other text. No Python worker is needed.
        """
        low_bit_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(packed: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (F.shiftrightunsigned(packed, shift) for shift in range(self.bits)),
            )
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        differences = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatches = F.aggregate(
            differences,
            F.lit(0),
            lambda acc, packed: acc + count_mismatched_bins(packed),
        )
        collision_prob = 2.0**-self.bits
        estimate = (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob)
        left_blank, right_blank = (
            F.forall(side, lambda packed: packed == 0) for side in (left, right)
        )
        return F.when(left_blank == right_blank, F.greatest(estimate, F.lit(0.0))).when(
            left_blank != right_blank, 0.0
        )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of bit-packed 64-bit integers per text. Texts must be non-null."""
        low_bits = densify(self.bin_minima(texts)) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(texts), -1, len(shifts)) << shifts, axis=2
        ).view(np.int64)

    def bin_minima(self, texts: pa.Array) -> np.ndarray:
        """Return each text's minimum shingle hash per bin. A non-blank text shorter than a shingle counts as one."""
        word_hashes, offsets = hash_words(texts)
        word_counts = np.diff(offsets)
        shingle_counts = np.minimum(
            word_counts, np.maximum(word_counts - self.words + 1, 1)
        )
        starts = ranges(offsets[:-1], shingle_counts)
        ends = np.repeat(offsets[1:], shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.words):
            shingles = shingles * GOLDEN_RATIO_64 + word_hashes.take(
                starts + step, mode="clip"
            ) * (starts + step < ends)
        shingles = mix64(shingles)
        minima = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        flat_indices = np.repeat(
            self.bins * np.arange(len(texts)), shingle_counts
        ) + hash_to_partition(shingles, self.bins)
        np.minimum.at(minima, flat_indices, shingles)
        return minima.reshape(len(texts), self.bins)


def fingerprint_texts(
    docs: DataFrame,
    scheme: FingerprintScheme = FingerprintScheme(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add ``output_col``, the fingerprint of the full text in ``text_col``, as an array of 64-bit integers.

    The fingerprint depends only on the words, so identical texts and duplicate rows get the same value in every run.
    It is all zeros for a text that is null, empty or has no words. An existing ``output_col`` is replaced and all other
    columns are preserved. Rows are processed independently, so there is no shuffle and empty input gives empty output.
    """

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        rows = scheme.fingerprints(texts)
        return [
            pa.ListArray.from_arrays(
                rows.shape[1] * np.arange(len(rows) + 1), rows.ravel()
            )
        ]

    return docs.withColumn(
        output_col,
        map_text_batches(
            fingerprint_batch, sanitize_text(text_col), "packed array<long>"
        )["packed"],
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )


def build_probe_sequences(num_bins: int) -> np.ndarray:
    """Return a matrix whose row ``n`` holds each bin's ``n``-th probe target. No bin probes the same target twice."""
    sort_keys = mix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return np.argsort(sort_keys.reshape(num_bins, num_bins), axis=0)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row. Rows in which every bin is empty become all zeros.

    A copied minimum is rehashed with the index of the bin it fills. Otherwise a short text would repeat the same low
    bits in every bin, and two single-shingle texts would match in either all bins or none.
    """
    num_bins = minima.shape[1]
    is_filled = minima != _EMPTY_BIN
    dense = np.where(is_filled, minima, np.uint64(0))
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in build_probe_sequences(num_bins):
        if not len(empty_bins):
            break
        probed_minima = minima[rows, probes[empty_bins]]
        is_hit = probed_minima != _EMPTY_BIN
        bins_to_fill = empty_bins[is_hit]
        dense[rows[is_hit], bins_to_fill] = mix64(
            probed_minima[is_hit] + bins_to_fill.astype(np.uint64) * GOLDEN_RATIO_64
        )
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return dense
