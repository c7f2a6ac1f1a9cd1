"""Executor-side access to a folder through PyArrow file systems (local, HDFS, S3, GCS and Azure)."""

from __future__ import annotations

import os
import random
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple, TypeVar

from pyarrow import fs
from pyspark.sql import SparkSession

from chartmill.cluster.storage import HadoopPath, to_arrow_uri

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_REMOTE_REQUESTS = 16
# An immediate retry won't fix these errors. Any other, such as a timeout or throttling, may be transient.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)


class FileEntry(NamedTuple):
    """The relative path of a file or folder, with its size and modification time if known."""

    file_path: str
    is_folder: bool = False
    size_bytes: int | None = None
    modified_ns: int | None = None


@dataclass(frozen=True)
class FileStore:
    """Access to the files under ``uri``. Each request is attempted up to ``tries`` times, with exponential backoff.

    Reading small files from a remote store is latency-bound, so each task runs up to ``requests_at_once`` requests
    concurrently: 16 by default, or 1 for a locally mounted folder. Increase it for network mounts.
    """

    uri: str
    tries: int = 4
    first_pause_seconds: float = 0.2
    requests_at_once: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str, **options: Any) -> FileStore:
        """Create a store for an existing folder, resolving its path the way Spark would."""
        location = HadoopPath(spark, folder)
        if not location.exists():
            raise FileNotFoundError(folder)
        return cls(to_arrow_uri(location.uri), **options)

    def overlapped(
        self, func: Callable[[Item], Result], items: Iterable[Item]
    ) -> Iterator[Result]:
        """Map ``func`` over items concurrently, in order. At most ``requests_at_once`` are in flight or buffered."""
        max_workers = self.requests_at_once or (
            1 if self._is_mounted else MAX_CONCURRENT_REMOTE_REQUESTS
        )
        if max_workers == 1:
            yield from map(func, items)
            return
        with ThreadPoolExecutor(max_workers) as executor:
            futures = deque()
            for item in items:
                if len(futures) == max_workers:
                    yield futures.popleft().result()
                futures.append(executor.submit(func, item))
            while futures:
                yield futures.popleft().result()

    def content(self, path: str, attempt: int = 1) -> bytes | None:
        """Return a file's bytes, or ``None`` if it is unreadable or its path escapes the root folder."""
        try:
            return self._patiently(self.fetch, path, attempt)
        except (OSError, ValueError):
            return None

    def fetch(self, path: str, attempt: int) -> bytes:
        """Read a file once. Subclasses may use the load's ``attempt`` number, e.g. to fail over to a replica."""
        with self._files.open_input_stream(
            self._full_path(path), compression=None
        ) as stream:
            return stream.read()

    def look_up(self, path: str) -> FileEntry:
        """Return the metadata for a path. Size and modification time are ``None`` if it can't be found."""
        try:
            return self._entry(
                self._patiently(self._files.get_file_info, self._full_path(path))
            )
        except OSError:
            return FileEntry(path)

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """List a folder. A missing folder yields nothing; other errors raise, so no listing is silently truncated.

        Mounted folders are listed lazily by name, deferring the much slower metadata lookups to other tasks. Arrow
        can't paginate other listings, so they are held in memory in full, but include sizes and modification times.
        """
        if not self._is_mounted:
            selector = fs.FileSelector(self._root + folder, allow_not_found=True)
            yield from map(
                self._entry, self._patiently(self._files.get_file_info, selector)
            )
            return
        with suppress(FileNotFoundError), self._patiently(
            os.scandir, self._root + folder
        ) as dir_entries:
            yield from (
                FileEntry(entry.path.removeprefix(self._root), entry.is_dir())
                for entry in dir_entries
            )

    def write(self, path: str, content: bytes) -> None:
        full_path = self._full_path(path)

        def write_file() -> None:
            with self._files.open_output_stream(full_path, compression=None) as stream:
                stream.write(content)

        try:
            self._patiently(write_file)
        except FileNotFoundError:
            self._patiently(self._files.create_dir, full_path.rpartition("/")[0])
            self._patiently(write_file)

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    @property
    def _files(self) -> fs.FileSystem:
        return self._opened[0]

    @property
    def _is_mounted(self) -> bool:
        return isinstance(self._files, fs.LocalFileSystem)

    @property
    def _root(self) -> str:
        return self._opened[1].rstrip("/") + "/"

    def _full_path(self, path: str) -> str:
        if {"", ".", ".."}.intersection(path.split("/")):
            raise ValueError(f"Not a plain relative path: {path!r}")
        return self._root + path

    def _entry(self, file_info: fs.FileInfo) -> FileEntry:
        is_folder = file_info.type == fs.FileType.Directory
        return FileEntry(
            file_info.path.removeprefix(self._root),
            is_folder,
            file_info.size,
            file_info.mtime_ns,
        )

    def _patiently(self, func: Callable[..., Result], *args: Any) -> Result:
        for attempt in range(self.tries - 1):
            try:
                return func(*args)
            except _NON_RETRYABLE_ERRORS:
                raise
            except OSError:
                # Add jitter so that tasks throttled at the same time don't all retry at the same time.
                time.sleep(
                    self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5)
                )
        return func(*args)
