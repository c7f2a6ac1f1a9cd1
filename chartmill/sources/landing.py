"""List, read and write landing folders that contain one JSON document per file.

Spark's built-in file sources keep the whole listing in one process, return no row for an empty file, and skip names
that start with ``_`` or ``.``. A landing folder can hold billions of files and every one must be accounted for, so
tasks list and read it directly through a :class:`FileStore`, which retries transient errors.

Listing a single folder can't be parallelized across tasks. When a manifest or storage inventory provides the file
paths, that table is scanned in parallel instead and listing is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill.cluster.scratch import MaterializedResult, stage
from chartmill.cluster.storage import HadoopPath
from chartmill.sources.file_store import FileEntry, FileStore

# Folders are distributed across tasks down to this depth (source/year/month/day); each task recurses from there.
FAN_OUT_DEPTH = 4
BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 5_000
BYTES_PER_BATCH = 16 * 2**20
ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)

RecordBatchIterator = Iterator[pa.RecordBatch]


def open_store(spark: SparkSession, folder: str | FileStore) -> FileStore:
    """Return the store for a landing folder, given as either a path or a preconfigured :class:`FileStore`."""
    return folder if isinstance(folder, FileStore) else FileStore.at(spark, folder)


def read_landing_folder(
    spark: SparkSession, folder: str | FileStore, manifest: DataFrame | None = None
) -> DataFrame:
    """Read every ``.json`` file under a folder into ``file_path`` (relative), ``source_folder``, ``landed_at``
    (modification time), ``size_bytes`` and ``raw_text``. ``raw_text`` preserves the bytes even if they are not valid
    UTF-8, and is null if the file is unreadable. For ``manifest``, see :func:`list_landing_folder`.
    """
    return read_listed_files(
        list_landing_folder(spark, folder, manifest=manifest), folder
    )


def list_landing_folder(
    spark: SparkSession,
    folder: str | FileStore,
    refine: Callable[[DataFrame], DataFrame] = lambda files: files,
    manifest: DataFrame | None = None,
) -> MaterializedResult:
    """List the files and materialize the listing, so a retried task sees the same files even as new ones arrive.

    ``refine`` can filter or annotate the listing, which is much cheaper than doing so after reading the contents.

    With a ``manifest``, the listing is the distinct ``.json`` paths in its ``file_path`` column, relative to the
    folder. Missing files are kept, with a null size and modification time, so that a load reports them as unreadable.
    If the manifest provides both ``landed_at`` and ``size_bytes``, as a storage inventory does, the latest values are
    trusted and the metadata lookup is skipped, which halves the number of requests per load.
    """
    store = open_store(spark, folder)
    entries = (
        _list_json_files(spark, store)
        if manifest is None
        else _get_manifest_json_files(manifest)
    )
    files = _flat_map_entries(
        entries, partial(_list_files_recursively, store)
    ).selectExpr(
        "file_path",
        "substring_index(file_path, '/', 1) AS source_folder",
        "timestamp_micros(modified_ns div 1000) AS landed_at",
        "size_bytes",
    )
    return stage(refine(files), "listing", size_bytes=F.sum("size_bytes"))


def read_listed_files(
    listing: MaterializedResult, folder: str | FileStore
) -> DataFrame:
    """Read each file in a listing and add its contents as ``raw_text``."""
    files = repartition_for_reading(listing).withColumns(
        {"attempts": F.lit(0), "attempts_due": F.lit(1)}
    )
    return read_files_with_retries(files, folder).drop(
        "attempts", "attempts_due", "attempts_made"
    )


def repartition_for_reading(files: MaterializedResult) -> DataFrame:
    """Repartition a listing based on its file count and, if it was recorded, its total ``size_bytes``."""
    num_partitions = max(
        files.frame.sparkSession.sparkContext.defaultParallelism,
        ceil(files.count / FILES_PER_TASK),
        ceil((files.totals.get("size_bytes") or 0) / BYTES_PER_TASK),
    )
    return files.frame.repartition(num_partitions, "file_path")


def read_files_with_retries(files: DataFrame, folder: str | FileStore) -> DataFrame:
    """Try to read each ``file_path`` up to ``attempts_due`` more times; ``attempts`` counts its previous attempts.

    Adds ``attempts_made`` and ``raw_text``, which is null if every attempt failed.
    """
    read_batches = partial(_read_file_contents, open_store(files.sparkSession, folder))
    schema = (
        StructType([*files.schema])
        .add("attempts_made", "integer")
        .add("raw_text", "binary")
    )
    return files.mapInArrow(read_batches, schema).withColumn(
        "raw_text", F.col("raw_text").cast("string")
    )


def write_landing_folder(files: DataFrame, folder: str) -> None:
    """Write each row's ``raw_text`` to its ``file_path`` in a new folder, e.g. to repair quarantined files."""
    location = HadoopPath(files.sparkSession, folder)
    if location.exists():
        raise FileExistsError(folder)
    location.make_folder()
    store = FileStore.at(files.sparkSession, folder)

    def write_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["raw_text"], strict=True
            ):
                store.write(path, content.as_py())
            yield batch.select(["file_path"])

    contents = files.select("file_path", F.col("raw_text").cast("binary"))
    contents.mapInArrow(write_batches, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _list_json_files(spark: SparkSession, store: FileStore) -> DataFrame:
    """List the JSON files down to ``FAN_OUT_DEPTH``, plus the folders at that depth."""
    root_entry = {
        "file_path": [""],
        "is_folder": [True],
        "size_bytes": [0],
        "modified_ns": [0],
    }
    entries = spark.createDataFrame(pa.table(root_entry))
    for _ in range(FAN_OUT_DEPTH):
        expanded = _flat_map_entries(entries, partial(_expand_one_level, store))
        entries = expanded.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries


def _get_manifest_json_files(manifest: DataFrame) -> DataFrame:
    """Return a manifest's JSON files, deduplicated by path, with the latest size and time if it provides both."""
    modified_ns = size = F.lit(None).cast("long")
    if {"landed_at", "size_bytes"}.issubset(manifest.columns):
        modified_ns = F.try_multiply(
            F.unix_micros(F.col("landed_at").try_cast("timestamp")), F.lit(1000)
        )
        size = F.col("size_bytes").try_cast("long")
    metadata = F.struct(modified_ns.alias("modified_ns"), size.alias("size_bytes"))
    latest = F.max(F.when(modified_ns.isNotNull() & size.isNotNull(), metadata)).alias(
        "latest"
    )
    files = (
        manifest.filter(F.col("file_path").endswith(".json"))
        .groupBy("file_path")
        .agg(latest)
    )
    entries = files.selectExpr(
        "file_path", "false AS is_folder", "latest.size_bytes", "latest.modified_ns"
    )
    # Spark would coalesce these small rows into a few partitions, but each row may require a storage request.
    return entries.repartition(
        manifest.sparkSession.sparkContext.defaultParallelism, F.xxhash64("file_path")
    )


def _expand_one_level(
    store: FileStore, entries: Iterable[FileEntry]
) -> Iterator[FileEntry]:
    for entry in entries:
        candidates = store.entries(entry.file_path) if entry.is_folder else [entry]
        yield from (
            item
            for item in candidates
            if item.is_folder or item.file_path.endswith(".json")
        )


def _list_files_recursively(
    store: FileStore, entries: Iterable[FileEntry]
) -> Iterator[FileEntry]:
    """Yield the JSON files in ``entries``, recursing into folders, each with its size and modification time."""

    def walk_files() -> Iterator[FileEntry]:
        stack = [entries]
        while stack:
            for entry in _expand_one_level(store, stack.pop()):
                if entry.is_folder:
                    stack.append([entry])
                else:
                    yield entry

    def with_metadata(file: FileEntry) -> FileEntry:
        return store.look_up(file.file_path) if file.modified_ns is None else file

    return (
        entry
        for entry in store.overlapped(with_metadata, walk_files())
        if not entry.is_folder
    )


def _flat_map_entries(
    entries: DataFrame, func: Callable[[Iterable[FileEntry]], Iterable[FileEntry]]
) -> DataFrame:
    def map_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in batches:
            results = map(tuple, func(map(FileEntry, *batch.to_pydict().values())))
            while rows := list(islice(results, ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(batch.schema))
                )

    return entries.mapInArrow(map_batches, _ENTRY_SCHEMA)


def _read_file_contents(
    store: FileStore, batches: RecordBatchIterator
) -> RecordBatchIterator:
    def read_with_retries(request: tuple[str, int, int]) -> tuple[int, bytes | None]:
        (path, previous_attempts, attempts_due), attempts_made, content = (
            request,
            0,
            None,
        )
        while content is None and attempts_made < attempts_due:
            attempts_made += 1
            content = store.content(path, previous_attempts + attempts_made)
        return attempts_made, content

    for batch in batches:
        attempt_counts = []
        contents = []
        buffered_bytes = 0
        requests = zip(
            *batch.select(["file_path", "attempts", "attempts_due"])
            .to_pydict()
            .values(),
            strict=True,
        )
        for end, (attempts_made, content) in enumerate(
            store.overlapped(read_with_retries, requests), start=1
        ):
            attempt_counts.append(attempts_made)
            contents.append(content)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                chunk = batch[end - len(contents) : end].append_column(
                    "attempts_made", pa.array(attempt_counts, pa.int32())
                )
                yield chunk.append_column("raw_text", pa.array(contents, pa.binary()))
                attempt_counts = []
                contents = []
                buffered_bytes = 0
