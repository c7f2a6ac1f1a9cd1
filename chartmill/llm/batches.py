"""Executor-side helpers for the corpus operators: size-bounded Arrow batch slicing and vectorized hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Range-partition unsigned hashes into equal-width partitions, so that sorted hashes stay contiguous."""
    return (((hashes >> 32) * np.uint64(num_partitions)) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table, returning the indices of the keys found and their positions in the table."""
    positions = np.searchsorted(table, keys)
    found = (
        np.flatnonzero(table.take(positions, mode="clip") == keys)
        if len(table)
        else positions[:0]
    )
    return found, positions[found]


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slices(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones with about ``limit`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], limit)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``target_rows`` rows, without splitting a group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if buffer.num_rows >= target_rows and (
            last_group_start := int(find_run_offsets(buffer[key].to_numpy())[-2])
        ):
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None and buffer.num_rows:
        yield buffer


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an array of non-null strings, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the offsets of each text's words."""
    data, offsets = flatten_to_bytes(texts)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    lowercased = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    positions = np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining = (np.repeat(ends, chunk_counts) - positions).view(np.uint64)
    chunks = sliding_uint64_view(lowercased)[positions] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        mix64(chunks + remaining * GOLDEN_RATIO_64), chunk_offsets[:-1]
    ), np.searchsorted(starts, offsets)


def map_text_batches(
    func: Callable[[pa.Array], Sequence],
    text: Column,
    schema: str,
    limit: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Run ``func`` in an Arrow UDF on about ``limit`` bytes of text at a time. It returns one array per schema field."""
    result_type = DataType.fromDDL(schema)
    names = result_type.names

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slice_results = (
            func(texts[row_slice]) for row_slice in slice_texts_by_bytes(texts, limit)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(columns), names)
                for columns in slice_results
            ]
        )

    result = F.arrow_udf(apply_in_slices, result_type)(text)
    return {name: result[name] for name in names}
