"""Fuzzy matching of misread names against a short list of known names, using token set similarity.

Two names are compared by their token sets. With ``I`` the intersection and ``A`` and ``B`` each side's remaining
tokens, all sorted, the score is the highest similarity among (I A, I B), (I, I A) and (I, I B). Similarity is twice
the longest common subsequence (LCS) length divided by the total length. Spark has no equivalent: ``levenshtein``
also allows substitutions, which would move some names across the match threshold.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CACHED_KEYS = 200_000
_BITS_PER_CHUNK = 2**24


def find_best_match(key: Column, candidates: Sequence[str]) -> Column:
    """Find the highest-scoring candidate for each key. Ties go to the first candidate; a null key returns null.

    Returns a struct of the candidate's ``index``, its ``score`` from 0 to 1, and ``confidence``, the score rounded
    half-even to four places. Keys and candidates must be normalized match keys, and ``candidates`` must not be empty.
    Each task caches scores by key, so no shuffle is needed and a hot key costs no more than a rare one.
    """
    token_sets = [frozenset(candidate.split()) for candidate in candidates]
    candidate_texts = [" ".join(sorted(tokens)) for tokens in token_sets]
    candidate_lengths = np.array([len(text) for text in candidate_texts])
    packed_candidates = "\0".join(candidate_texts) + "\0"
    candidate_offsets = np.cumsum(candidate_lengths + 1) - (candidate_lengths + 1)
    inverted_index: dict[str, set[int]] = {}
    for index, tokens in enumerate(token_sets):
        for token in tokens:
            inverted_index.setdefault(token, set()).add(index)

    # Define the UDF and its helpers locally, so they are serialized with the plan and executors don't need the package.
    @F.arrow_udf("index int, score double, confidence double")
    def score_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=4096)
        def build_bit_masks(text: str) -> tuple[dict[str, int], int]:
            char_masks = dict.fromkeys(text, 0)
            for position, char in enumerate(text):
                char_masks[char] |= 1 << position
            return char_masks, (1 << len(text)) - 1 - char_masks.get("\0", 0)

        def compute_lcs_bits(text: str, other: str) -> int:
            """Return a bit vector with one set bit per LCS character, using bit-parallel LCS (Hyyrö 2004).

            NULs split ``text`` into segments that are matched independently in a single pass.
            """
            char_masks, text_mask = build_bit_masks(text)
            unmatched = text_mask
            for char in other:
                matches = unmatched & char_masks.get(char, 0)
                unmatched = ((unmatched + matches) | (unmatched - matches)) & text_mask
            return text_mask - unmatched

        def score_token_sets(
            left_tokens: frozenset[str], right_tokens: frozenset[str]
        ) -> tuple[int, int]:
            """Return the LCS length and total length of the most similar pair, for names that share a token."""
            shared_length = len(" ".join(left_tokens & right_tokens))
            left = " ".join(sorted(left_tokens - right_tokens))
            right = " ".join(sorted(right_tokens - left_tokens))
            if not left or not right:
                return 1, 2
            full_ratio = (
                shared_length + 1 + compute_lcs_bits(right, left).bit_count(),
                2 * shared_length + 2 + len(left) + len(right),
            )
            intersection_ratio = (
                shared_length,
                2 * shared_length + 1 + min(len(left), len(right)),
            )
            return (
                full_ratio
                if full_ratio[0] * intersection_ratio[1]
                > intersection_ratio[0] * full_ratio[1]
                else intersection_ratio
            )

        def match_names(names: list[str]) -> Iterator[tuple[int, float, float]]:
            name_token_sets = [frozenset(name.split()) for name in names]
            name_texts = [" ".join(sorted(tokens)) for tokens in name_token_sets]
            packed_bits = b"".join(
                compute_lcs_bits(packed_candidates, text).to_bytes(
                    len(packed_candidates) // 8 + 1, "little"
                )
                for text in name_texts
            )
            match_bits = np.unpackbits(
                np.frombuffer(packed_bits, np.uint8), bitorder="little"
            ).reshape(len(names), -1)
            lcs_lengths = np.add.reduceat(
                match_bits, candidate_offsets, axis=1, dtype=np.int32
            )
            total_lengths = np.maximum(
                np.add.outer([len(text) for text in name_texts], candidate_lengths), 1
            )
            for row, tokens in enumerate(name_token_sets):
                for column in set().union(
                    *(inverted_index.get(token, ()) for token in tokens)
                ):
                    lcs_lengths[row, column], total_lengths[row, column] = (
                        score_token_sets(tokens, token_sets[column])
                    )
            best_idx = np.arange(len(names)), np.argmax(
                lcs_lengths / total_lengths, axis=1
            )
            scores = 2.0 * lcs_lengths[best_idx] / total_lengths[best_idx]
            confidences = (
                np.rint(2e4 * lcs_lengths[best_idx] / total_lengths[best_idx]) / 1e4
            )
            return zip(
                best_idx[1].tolist(), scores.tolist(), confidences.tolist(), strict=True
            )

        result_type = pa.struct(
            [
                ("index", pa.int32()),
                ("score", pa.float64()),
                ("confidence", pa.float64()),
            ]
        )
        chunk_size = _BITS_PER_CHUNK // len(packed_candidates) + 1
        score_cache = {}
        for batch in batches:
            encoded = batch.dictionary_encode()
            distinct_names = encoded.dictionary.to_pylist()
            if len(score_cache) > _MAX_CACHED_KEYS:
                score_cache.clear()
            uncached_names = [
                name for name in distinct_names if name not in score_cache
            ]
            for names in (
                uncached_names[start : start + chunk_size]
                for start in range(0, len(uncached_names), chunk_size)
            ):
                score_cache.update(zip(names, match_names(names), strict=True))
            yield pa.array(
                [score_cache[name] for name in distinct_names], result_type
            ).take(encoded.indices)

    return score_keys(key)
