"""N-gram counting with stripes (Lin and Dyer, 2010): each prefix is the key of a map from next word to count.

This module holds the executor-side code. A map task turns a few megabytes of text into stripes, and a reduce task sums
the stripes of its prefixes element-wise. Words and prefixes are shuffled as text, so counts are exact. Hashes only
determine which prefixes get a stripe, which shard it is assigned to, and how a long stripe is split into segments.

Most stripes are short, so one row per stripe would be mostly overhead. Instead, all stripes bound for the same shard
are packed into one row (a packet), with prefixes delimited by newlines and words by spaces.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartmill.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    lookup_sorted,
    flatten_to_bytes,
    hash_to_partition,
    hash_words,
    mix64,
    find_run_offsets,
    slices,
    rebatch_by_bytes,
)

PACKET_SCHEMA = "shard int, lang string, prefixes string, is_cut array<boolean>, sizes array<int>, words string, counts array<int>"
SUMMARY_SCHEMA = "lang string, prefix string, total long, strongest long, extensions map<string, long>"
# Catch-all stripe key that counts clause endings and words that can't form a frequent phrase.
OTHER_WORD = ""
BLOOM_NUM_HASHES = 4
CHUNK_BYTES = 6 << 20
ENTRIES_PER_MERGE = 500_000

# Characters that end a clause. Phrases never span one of these.
_SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)
_LOW_32_BITS_MASK = 0xFFFFFFFF
_KEY_COLUMNS = ["shard", "lang", "prefix"]


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, flattened into one sequence.

    For each word, ``numbers`` holds its index in ``vocabulary`` (whose last entry is ``OTHER_WORD``),
    ``language_numbers`` the index of its text's language, and ``room`` the number of words left in its clause,
    including itself.
    """

    vocabulary: pa.Array
    vocabulary_hashes: np.ndarray
    numbers: np.ndarray
    languages: pa.Array
    language_numbers: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TokenizedBatch:
        data, offsets = flatten_to_bytes(batch["text"])
        normalised = np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        is_word_byte = (normalised != ord(" ")) & (normalised != ord("\n"))
        continues_word = np.zeros(len(normalised) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        buffers = (
            pa.py_buffer(array)
            for array in (
                sizes_to_offsets(ends - starts).astype(np.int32),
                normalised[is_word_byte],
            )
        )
        words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()

        is_clause_start = np.zeros(len(starts) + 1, bool)
        is_clause_start[
            np.searchsorted(
                starts,
                np.concatenate([offsets, np.flatnonzero(normalised == ord("\n"))]),
            )
        ] = True
        clause_offsets = np.flatnonzero(is_clause_start)
        languages = batch["lang"].dictionary_encode()
        return cls(
            pa.concat_arrays([words.dictionary, pa.array([OTHER_WORD])]),
            np.append(hash_words(words.dictionary)[0], GOLDEN_RATIO_64),
            words.indices.to_numpy(),
            languages.dictionary,
            np.repeat(
                languages.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
            ),
            np.repeat(clause_offsets[1:], np.diff(clause_offsets))
            - np.arange(len(starts)),
        )

    def hashes(self, length: int) -> np.ndarray:
        """Hash the language and the ``length`` words starting at each position. Valid only where ``room >= length``."""
        seeds = np.array(
            [
                xxhash.xxh3_64_intdigest(language)
                for language in self.languages.to_pylist()
            ],
            np.uint64,
        )
        hashes = seeds.take(self.language_numbers)
        word_hashes = self.vocabulary_hashes.take(self.numbers)
        for step in range(min(length, len(word_hashes))):
            hashes *= GOLDEN_RATIO_64
            hashes[: len(word_hashes) - step] += word_hashes[step:]
        return mix64(hashes)

    def phrases(self, positions: np.ndarray, length: int) -> pa.Array:
        """Return the ``length`` words starting at each position, joined by spaces."""
        words = self.vocabulary.take(
            self.numbers[positions[:, None] + np.arange(length)].ravel()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(length * np.arange(len(positions) + 1), words), " "
        )


@dataclass(frozen=True)
class FrequentPrefixIndex:
    """A bounded-size index of the frequent prefixes of one ``length``, shared with every task.

    ``cells`` is a Bloom filter containing all of them. Hot prefixes, sorted by hash, each have their own segment
    count, and all others use ``usual_segments``. Each segment is assigned to one of the ``shards``.
    """

    length: int
    shards: int
    cells: np.ndarray
    hot_hashes: np.ndarray
    hot_segments: np.ndarray
    usual_segments: int = 1

    @classmethod
    def for_empty_prefix(cls, shards: int) -> FrequentPrefixIndex:
        return cls(
            0,
            shards,
            ~np.zeros(1, np.uint64),
            np.zeros(0, np.uint64),
            np.zeros(0, np.uint64),
            shards,
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, masks = bloom_filter_bits(hashes, len(self.cells))
        return (self.cells.take(cell_indices) & masks) == masks

    def deal(
        self, prefix_hashes: np.ndarray, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard for each (prefix, word) pair, and whether the prefix's stripe is split across shards."""
        segment_counts = np.full(len(prefix_hashes), self.usual_segments, np.uint64)
        hot_matches, hot_indices = lookup_sorted(self.hot_hashes, prefix_hashes)
        segment_counts[hot_matches] = self.hot_segments[hot_indices]
        return (
            hash_to_partition(prefix_hashes, self.shards)
            + hash_to_partition(word_hashes, segment_counts)
        ) % self.shards, segment_counts > 1


def bloom_filter_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask of each hash in a Bloom filter of ``size`` 64-bit cells."""
    masks = np.zeros(len(hashes), np.uint64)
    for probe in range(BLOOM_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * probe & 63)
    return hash_to_partition(hashes, size), masks


def count_stripes(
    guide: FrequentPrefixIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``PACKET_SCHEMA`` rows for each chunk of ``lang`` and ``text`` rows, for prefixes that match ``guide``.

    A phrase cannot be more frequent than its suffix without the first word, so the next word is counted individually
    only if that suffix also passes the Bloom filter. Otherwise it is counted under ``OTHER_WORD``.
    """
    for batch in rebatch_by_bytes(batches, CHUNK_BYTES):
        tokens = TokenizedBatch.of(batch)
        hashes = tokens.hashes(guide.length)
        is_candidate = (tokens.room >= guide.length) & guide.passes(hashes)
        positions = np.flatnonzero(is_candidate)
        if not len(positions):
            continue
        is_extendable = (tokens.room[positions] > guide.length) & is_candidate.take(
            positions + 1, mode="clip"
        )
        next_word_ids = np.where(
            is_extendable,
            tokens.numbers.take(positions + guide.length, mode="clip"),
            len(tokens.vocabulary) - 1,
        )
        shard_ids, is_split = guide.deal(
            hashes[positions], tokens.vocabulary_hashes.take(next_word_ids)
        )
        packet_keys = _pack_int32_pair(shard_ids, tokens.language_numbers[positions])

        stripe_ids, stripe_rows = _factorize_rows(
            packet_keys,
            *(tokens.numbers[positions + step] for step in range(guide.length)),
        )
        packet_order = np.argsort(packet_keys[stripe_rows])
        stripe_ids = np.argsort(packet_order)[stripe_ids]
        stripe_rows = stripe_rows[packet_order]
        entry_keys, counts = np.unique(
            _pack_int32_pair(stripe_ids, next_word_ids), return_counts=True
        )
        stripe_offsets = find_run_offsets(entry_keys >> 32)
        packet_offsets = find_run_offsets(packet_keys[stripe_rows])
        packet_rows = stripe_rows[packet_offsets[:-1]]
        entry_offsets = stripe_offsets[packet_offsets]
        to_list_array = pa.ListArray.from_arrays
        yield pa.record_batch(
            {
                "shard": shard_ids[packet_rows].astype(np.int32),
                "lang": tokens.languages.take(
                    tokens.language_numbers[positions[packet_rows]]
                ),
                "prefixes": pc.binary_join(
                    to_list_array(
                        packet_offsets,
                        tokens.phrases(positions[stripe_rows], guide.length),
                    ),
                    "\n",
                ),
                "is_cut": to_list_array(packet_offsets, is_split[stripe_rows]),
                "sizes": to_list_array(
                    packet_offsets, np.diff(stripe_offsets).astype(np.int32)
                ),
                "words": pc.binary_join(
                    to_list_array(
                        entry_offsets,
                        tokens.vocabulary.take(entry_keys & _LOW_32_BITS_MASK),
                    ),
                    " ",
                ),
                "counts": to_list_array(entry_offsets, counts.astype(np.int32)),
            }
        )


def merge_stripes(
    min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``SUMMARY_SCHEMA`` row per prefix and shard from ``PACKET_SCHEMA`` rows that arrive grouped by shard.

    ``total`` is the sum of the merged counts, ``strongest`` is the highest count of any word, and ``extensions`` holds
    the words counted at least ``min_count`` times. An unsplit stripe whose total is below ``min_count`` is dropped.
    """
    buffered, unmerged_count = [], 0
    for batch in batches:
        sizes = pc.list_value_length(batch["counts"]).to_numpy()
        for row_slice in slices(sizes, ENTRIES_PER_MERGE):
            buffered.append(_unpack_packets(batch[row_slice]))
            unmerged_count += sizes[row_slice].sum()
            if unmerged_count >= ENTRIES_PER_MERGE:
                merged = _merge_stripes(pa.concat_batches(buffered))
                last_shard_start = find_run_offsets(merged["shard"].to_numpy())[-2]
                yield _summarise_stripes(merged[:last_shard_start], min_count)
                buffered = [merged[last_shard_start:]]
                unmerged_count = 0
    if buffered:
        yield _summarise_stripes(_merge_stripes(pa.concat_batches(buffered)), min_count)


def _unpack_packets(packets: pa.RecordBatch) -> pa.RecordBatch:
    """Explode packets into one row per stripe, with its key columns, ``is_cut`` and the word-to-count map."""
    words = pc.split_pattern(packets["words"], " ").flatten()
    counts = packets["counts"].flatten().cast(pa.int64())
    offsets = sizes_to_offsets(packets["sizes"].flatten().to_numpy())
    return (
        packets.select(["shard", "lang"])
        .take(pc.list_parent_indices(packets["sizes"]))
        .append_column("prefix", pc.split_pattern(packets["prefixes"], "\n").flatten())
        .append_column("is_cut", packets["is_cut"].flatten())
        .append_column("stripe", pa.MapArray.from_arrays(offsets, words, counts))
    )


def _merge_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    stripe_ids, stripe_rows = _factorize_rows(
        *(stripes[name].dictionary_encode().indices.to_numpy() for name in _KEY_COLUMNS)
    )
    offsets, words, counts = _flatten_stripes(stripes["stripe"])
    words = words.dictionary_encode()
    entry_keys = _pack_int32_pair(
        np.repeat(stripe_ids, np.diff(offsets)), words.indices.to_numpy()
    )
    order = np.argsort(entry_keys)
    run_starts = find_run_offsets(entry_keys[order])[:-1]
    distinct_keys = entry_keys[order[run_starts]]
    sums = np.add.reduceat(counts[order], run_starts)
    merged = pa.MapArray.from_arrays(
        find_run_offsets(distinct_keys >> 32),
        words.dictionary.take(distinct_keys & _LOW_32_BITS_MASK),
        sums,
    )
    return (
        stripes.drop_columns("stripe").take(stripe_rows).append_column("stripe", merged)
    )


def _summarise_stripes(merged: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    offsets, words, counts = _flatten_stripes(merged["stripe"])
    word_counts = np.where(
        pc.equal(words, OTHER_WORD).to_numpy(zero_copy_only=False), 0, counts
    )
    frequent_indices = np.flatnonzero(word_counts >= min_count)
    totals = np.add.reduceat(counts, offsets[:-1])
    frequent_offsets = np.searchsorted(frequent_indices, offsets)
    summaries = {
        "lang": merged["lang"],
        "prefix": merged["prefix"],
        "total": totals,
        "strongest": np.maximum.reduceat(word_counts, offsets[:-1]),
        "extensions": pa.MapArray.from_arrays(
            frequent_offsets, words.take(frequent_indices), counts[frequent_indices]
        ),
    }
    return pa.record_batch(summaries).filter(
        pc.or_(totals >= min_count, merged["is_cut"])
    )


def _pack_int32_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _factorize_rows(
    first: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id per row, numbering distinct rows by first appearance, and a representative row per group."""
    group_ids = pa.array(first).dictionary_encode().indices.to_numpy()
    for column in other_columns:
        group_ids = (
            pa.array(_pack_int32_pair(group_ids, column))
            .dictionary_encode()
            .indices.to_numpy()
        )
    representative_rows = np.empty(group_ids.max() + 1, np.int64)
    representative_rows[group_ids] = np.arange(len(group_ids))
    return group_ids, representative_rows


def _flatten_stripes(stripes: pa.MapArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the stripes' zero-based offsets and their flattened words and counts."""
    offsets = stripes.offsets.to_numpy()
    start, stop = offsets[0], offsets[-1]
    return (
        offsets - start,
        stripes.keys[start:stop],
        stripes.items[start:stop].to_numpy(),
    )
