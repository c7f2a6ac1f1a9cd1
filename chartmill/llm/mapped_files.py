"""Write arrays to shared storage as Arrow IPC files, and memory-map them from other tasks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from chartmill.cluster.storage import to_arrow_uri
from chartmill.llm.batches import hash_to_partition, find_run_offsets

# Well below Linux's default limit of 65,530 memory maps per process (vm.max_map_count).
MAX_OPEN_MAPS = 8_192


def write_batch(folder: str, stem: str, batch: pa.RecordBatch) -> str:
    """Write a batch to an Arrow file and return the file name.

    The name is unique per attempt, so task retries and speculative execution can't corrupt the file.
    """
    name, (filesystem, path) = (
        f"{stem}-{uuid.uuid4().hex}.arrow",
        fs.FileSystem.from_uri(to_arrow_uri(folder)),
    )
    with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return name


def load_batch(folder: str, name: str) -> pa.RecordBatch:
    """Load a batch from ``folder`` (a URI or local path). Locally mounted files are memory-mapped; others are read."""
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(folder))
    with (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )(f"{path}/{name}") as file:
        return pa.ipc.open_file(file).get_batch(0)


class MemoryMappedFolder:
    """A folder whose files are all needed by every task. Files are memory-mapped lazily and evicted in FIFO order.

    Workers map a locally mounted folder in place. Spark first copies any other folder to each executor, including
    executors that join later, so the folder must exist until the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str):
        parsed_uri = urlparse(folder)
        self._path = unquote(parsed_uri.path)
        self._is_copied = parsed_uri.scheme != "file"
        self._mapped: dict[str, pa.RecordBatch] = {}
        if self._is_copied:
            spark.sparkContext.addFile(folder, recursive=True)

    def batch(self, name: str) -> pa.RecordBatch:
        if name not in self._mapped:
            if len(self._mapped) >= MAX_OPEN_MAPS:
                del self._mapped[next(iter(self._mapped))]
            folder = (
                SparkFiles.get(self._path.rpartition("/")[2])
                if self._is_copied
                else self._path
            )
            self._mapped[name] = load_batch(os.path.abspath(folder), name)
        return self._mapped[name]


def split_keys_by_shard(
    sorted_keys: np.ndarray, shards: int
) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted keys into ``shards`` equal key ranges, yielding (shard, slice) for each non-empty one."""
    shard_ids = hash_to_partition(sorted_keys, shards)
    return (
        (int(shard_ids[start]), slice(start, stop))
        for start, stop in pairwise(find_run_offsets(shard_ids).tolist())
    )
