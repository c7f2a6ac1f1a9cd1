"""Serialize integer columns into a single compressed binary value (a packet) for high-volume shuffles and storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chartmill.llm.batches import sizes_to_offsets, find_run_offsets
from chartmill.llm.mapped_files import load_batch, write_batch


def pack(*columns: np.ndarray) -> bytes:
    """Serialize non-negative integer columns of any lengths, splitting them into byte planes for better compression."""
    downcast_columns = [
        column.astype(np.min_scalar_type(column.max(initial=0))) for column in columns
    ]
    shapes = np.array(
        [(column.itemsize, len(column)) for column in downcast_columns], np.uint32
    )
    byte_planes = b"".join(
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in downcast_columns
    )
    return (
        bytes([len(columns)])
        + shapes.tobytes()
        + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def unpack(packet: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into ``uint64`` columns."""
    shapes = np.frombuffer(packet, np.uint32, 2 * packet[0], 1).reshape(-1, 2)
    offsets = sizes_to_offsets(shapes.prod(axis=1)).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(packet[1 + shapes.nbytes :], offsets[-1], "zstd", asbytes=True),
        np.uint8,
    )
    return [
        np.column_stack(byte_planes[start:stop].reshape(width, size))
        .view(f"<u{width}")
        .ravel()
        .astype(np.uint64)
        for (width, size), (start, stop) in zip(
            shapes.tolist(), pairwise(offsets), strict=True
        )
    ]


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Return the deltas of an ascending column. Their cumulative sum restores it."""
    return np.diff(sorted_values, prepend=sorted_values.dtype.type(0))


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to unsigned ones so that values near zero stay small."""
    return ((values << 1) ^ (values >> 63)).view(np.uint64)


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1).view(np.int64) ^ -(values & 1).view(np.int64)


def write_packet(folder: str, stem: str, packet: bytes) -> str:
    return write_batch(folder, stem, pa.record_batch({"packet": [packet]}))


def load_packet(folder: str, name: str) -> bytes:
    return load_batch(folder, name)["packet"][0].as_py()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows lazily, so that only one packet at a time is copied out of its batch."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices at which it occurs, in ascending order."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    sort_order = np.argsort(shard_ids, kind="stable")
    runs = pairwise(find_run_offsets(shard_ids[sort_order]).tolist())
    return (
        (int(shard_ids[sort_order[start]]), sort_order[start:stop])
        for start, stop in runs
    )
