"""Find text windows within a small edit distance of known items (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk that emits the current symbol and advances based on a random bit for that symbol and
step. Two walks misaligned by an edit soon realign, so a small edit distance between two strings becomes a small
Hamming distance between their embeddings. Sampled positions of the embedding form locality-sensitive hash (LSH) keys.
Mismatches occur in bursts, so each key samples one contiguous range of steps and is unaffected by bursts elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from chartmill.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sliding_uint64_view,
    lookup_sorted,
    mix64,
    ranges,
    find_run_offsets,
    slices,
)

STEPS_PER_KEY = 40
SAMPLES_PER_KEY = 20
TRIALS = 400
MAX_WALKS = 64
# Longer items are covered by several windows, and a match on any one of them is enough.
MAX_WINDOW = 1024
PIECE_BYTES = 6
_PIECES_PER_STEP = 1_000_000


@dataclass(frozen=True)
class CgkWalk:
    """A CGK embedding for windows of ``size`` bytes: its random coin parameters and each key's sampled steps and seed."""

    size: int
    coins: np.ndarray
    sampled: np.ndarray
    seeds: np.ndarray

    @classmethod
    def random(cls, size: int, rng: np.random.Generator) -> CgkWalk:
        num_steps = min(STEPS_PER_KEY, 2 * size)
        num_keys = 2 * size // num_steps
        sampled = rng.permuted(
            np.tile(np.arange(num_steps) < SAMPLES_PER_KEY, (num_keys, 1)), axis=1
        )
        coins = rng.integers(256, size=(num_keys, num_steps, 2), dtype=np.uint8)
        return cls(
            size, coins, sampled, rng.integers(2**64, size=num_keys, dtype=np.uint64)
        )

    def keys(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Embed all windows at once and yield one array of hashes per key. Walks are clamped to their window's end."""
        positions = starts.copy()
        last_positions = starts + self.size - 1
        for coins, sampled, seed in zip(
            self.coins, self.sampled, self.seeds, strict=True
        ):
            key = np.full(len(starts), seed)
            needs_clamp = (last_positions - positions).min(initial=self.size) < len(
                coins
            )
            for (factor, offset), is_sampled in zip(coins, sampled, strict=True):
                symbols = data.take(positions)
                if is_sampled:
                    key += symbols
                    key *= GOLDEN_RATIO_64
                positions += (symbols * factor + offset) >= 128
                if needs_clamp:
                    np.minimum(positions, last_positions, out=positions)
            yield key

    def text_windows(self, offsets: np.ndarray) -> np.ndarray:
        """Return the start positions of each text's sliding windows, one per stride."""
        stride = window_stride(self.size)
        counts = np.maximum((np.diff(offsets) - self.size) // stride + 1, 0)
        return np.repeat(offsets[:-1], counts) + stride * ranges(
            np.zeros_like(counts), counts
        )

    def item_keys(
        self, data: np.ndarray, offsets: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the distinct (hash, row) pairs for each key. Uses a stride of 1, so one window aligns with a text's."""
        counts = np.diff(offsets)[rows] - self.size + 1
        window_rows = np.repeat(rows, counts)
        for keys in self.keys(data, ranges(offsets[rows], counts)):
            order = np.argsort(keys, kind="stable")
            distinct = order[find_run_offsets(keys[order], window_rows[order])[:-1]]
            yield keys[distinct], window_rows[distinct]


def calibrate_walks(
    items: Sequence[bytes], max_edit_rate: float, target_recall: float, seed: int = 0
) -> list[CgkWalk]:
    """Generate enough walks for each window size among the items to reach ``target_recall`` at ``max_edit_rate``.

    The number of walks is calibrated on randomly edited items, as the embedding's worst-case bound would require far
    more. Recall is higher for copies with fewer edits, and exact copies are always found.
    """
    rng, walks = np.random.default_rng(seed), []
    expected_misses = TRIALS * (1 - target_recall)
    allowed_misses = max(
        expected_misses - 2 * math.sqrt(expected_misses * target_recall), 0
    )
    sizes = np.array([window_size(len(item)) for item in items])
    concatenated_items = _concat_with_offsets(items)
    for size in np.unique(sizes).tolist():
        item_ids = np.flatnonzero(sizes == size)
        sampled_ids, missed = rng.choice(item_ids, TRIALS), np.ones(TRIALS, bool)
        data, offsets = _concat_with_offsets(
            [
                _apply_random_edits(items[item_id], max_edit_rate, rng)
                for item_id in sampled_ids
            ]
        )
        for _ in range(MAX_WALKS):
            walks.append(walk := CgkWalk.random(size, rng))
            starts = walk.text_windows(offsets)
            trial_ids = np.searchsorted(offsets, starts, "right") - 1
            tables = walk.item_keys(*concatenated_items, item_ids)
            for keys, (table_keys, table_ids) in zip(
                walk.keys(data, starts), tables, strict=True
            ):
                found, _ = lookup_sorted(
                    np.sort(table_keys + table_ids.view(np.uint64)),
                    keys + sampled_ids[trial_ids].view(np.uint64),
                )
                missed[trial_ids[found]] = False
            if missed.sum() <= allowed_misses:
                break
        else:
            raise ValueError(
                f"A recall of {target_recall} can't be reached at an edit rate of {max_edit_rate}."
            )
    return walks


def window_stride(size: int) -> int:
    return max(size // 4, 1)


def window_size(length: int) -> int:
    """Return the largest power-of-two window size such that an item of this length spans a full window at any offset."""
    size = 1
    while size < MAX_WINDOW and 2 * size + window_stride(2 * size) - 1 <= length:
        size *= 2
    return size


def count_missing_pieces(
    items: tuple[np.ndarray, np.ndarray],
    item_ids: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on :func:`substring_edit_distance` for each (item, span of ``data``) pair, vectorized.

    Each item is split into non-overlapping pieces (q-grams). An edit affects at most one piece, so each piece missing
    from the span requires an edit. Pieces are compared by hash, and collisions can only lower the bound.
    """

    def hash_pieces(source: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            mix64(sliding_uint64_view(source)[positions] << 64 - 8 * PIECE_BYTES)
            >> 32
            << 32
        )

    coverage = np.cumsum(
        np.bincount(starts, minlength=len(data) + 1)
        - np.bincount(ends, minlength=len(data) + 1)
    )
    covered, (item_data, item_offsets) = np.flatnonzero(coverage), items
    occurrences = np.sort(hash_pieces(data, covered) | covered.view(np.uint64))
    counts = np.diff(item_offsets) // PIECE_BYTES
    piece_hashes = hash_pieces(
        item_data,
        np.repeat(item_offsets[:-1], counts)
        + PIECE_BYTES * ranges(np.zeros_like(counts), counts),
    )
    piece_offsets = sizes_to_offsets(counts)[item_ids]
    counts = counts[item_ids]
    missing = np.zeros(len(item_ids), np.int64)
    for batch in slices(counts, _PIECES_PER_STEP):
        pair_ids = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        search_keys = piece_hashes[
            ranges(piece_offsets[batch], counts[batch])
        ] | starts[pair_ids].view(np.uint64)
        distances = (
            occurrences.take(np.searchsorted(occurrences, search_keys), mode="clip")
            - search_keys
        )
        missing += np.bincount(
            pair_ids[distances >= (ends - starts)[pair_ids].view(np.uint64)],
            minlength=len(item_ids),
        )
    return missing


def substring_edit_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance between the item and any substring of the text (Myers's bit-parallel algorithm)."""
    if item in text:
        return 0
    masks = [0] * 256
    for position, byte in enumerate(item):
        masks[byte] |= 1 << position
    all_ones = (1 << len(item)) - 1
    top_bit = len(item) - 1
    vert_pos = all_ones
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for byte in text:
        matches = masks[byte] | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & all_ones
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> top_bit) - (horiz_neg >> top_bit)
        min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
    return min_distance


def _concat_with_offsets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        np.array([len(text) for text in texts])
    )


def _apply_random_edits(item: bytes, rate: float, rng: np.random.Generator) -> bytes:
    """Apply random substitutions, insertions and deletions to the item, and pad both ends with random bytes."""
    edited = bytearray(item)
    for edit_type in rng.integers(3, size=int(rate * len(item))):
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        position = rng.integers(len(edited))
        edited[position : position + num_removed] = rng.bytes(num_added)
    margin = window_stride(window_size(len(item)))
    return (
        rng.bytes(margin + rng.integers(margin)) + bytes(edited) + rng.bytes(2 * margin)
    )
