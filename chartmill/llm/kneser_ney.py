"""N-gram extraction and discounts for interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

Each text is tokenised into lowercase words, left-padded with enough start tokens to give the first word a full
context, and terminated with one end token. For an n-gram with adjusted count ``a`` and discount ``D``,

    p(word | context) = (a - D(a) + context discount mass * p(word | shorter context)) / context total

The adjusted count is the raw count for the highest order and for n-grams that begin with a start token. Otherwise it
is the continuation count: the number of distinct words that precede the n-gram. The recursion ends in a uniform
distribution over the vocabulary plus one unknown word. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartmill.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_words,
    mix64,
    ranges,
)

START, END = np.uint64(1), np.uint64(2)
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Tokens:
    """The padded tokens of a batch of texts, concatenated into one ``stream``.

    ``places`` holds the stream positions of the predicted tokens, and ``bounds`` each text's offsets into ``places``.
    """

    order: int
    stream: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Tokens:
        words, word_offsets = hash_words(texts)
        word_counts = np.diff(word_offsets)
        padded_offsets = sizes_to_offsets(word_counts + order)
        first_word_idx = padded_offsets[:-1] + order - 1
        stream = np.full(padded_offsets[-1], START)
        stream[ranges(first_word_idx, word_counts)] = words
        stream[first_word_idx + word_counts] = END
        return cls(
            order,
            stream,
            ranges(first_word_idx, word_counts + 1),
            sizes_to_offsets(word_counts + 1),
        )

    def ngrams(self) -> np.ndarray:
        """Return a matrix with one column per predicted token, holding the ``order`` words that end at that token."""
        return np.stack(
            [self.stream[self.places - lag] for lag in reversed(range(self.order))]
        )

    def keys(self, length: int) -> np.ndarray:
        """Return the hash key of the n-gram of the given length ending at each stream position."""
        return hash_ngrams(
            np.stack([np.roll(self.stream, lag) for lag in reversed(range(length))])
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash each column of words to one key. The empty context (a column with no words) hashes to 0."""
    keys = np.zeros(words.shape[1], np.uint64)
    for row in words:
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for adjusted counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to fixed discounts if the estimates are undefined or not positive, which happens on small corpora.
    """
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
