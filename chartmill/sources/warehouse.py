"""A folder of Parquet tables with atomic multi-table commits.

A load writes both facts and the hash ledgers that mark their files as loaded. If one were visible without the other,
a retry would skip or duplicate files. Plain Parquet has no transactions, so every write goes to a new subfolder and a
small versioned JSON commit file lists the folders that make up each table. Publishing that file is the commit.

Each write is partitioned as ``<table>/parts/<write>/row_zone=<zone>/row_part=<number>``. A zone is a writer-assigned
label for rows that later writers can scan separately, and a part is the output of a few tasks. Updates are
copy-on-write: the affected parts are rewritten and replaced in full, so reading a table is always a plain scan.

Files are never modified or deleted. Orphan files from an aborted job are not referenced by any commit, so are not read.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartmill.cluster.scratch import MaterializedResult, observe_metrics
from chartmill.cluster.skew import split_by_keys
from chartmill.cluster.storage import HadoopPath
from chartmill.sources.layout import build_key_filter, get_table_layout
from chartmill.sources.schemas import WAREHOUSE_SCHEMAS

# The optional column that assigns rows to a zone, and the zone used when that column is absent.
ZONE_COLUMN = "row_zone"
DEFAULT_ZONE = "loose"
TASKS_PER_PART = 8

_PART_COLUMN = "row_part"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of the failed transaction's changes are visible, so it can be retried."""


class Snapshot:
    """A view of the tables as of one commit. Its DataFrames remain valid after later commits.

    Lookup methods take a ``batch`` of at most ``batch_row_count`` rows, which they evaluate several times, and match
    it on ``keys`` with null-safe equality. They scan the whole table, or only ``scan_folders`` if given.
    """

    def __init__(self, spark: SparkSession, root: str, version: int):
        self.spark = spark
        self.root = root
        self.version = version
        state = (
            json.loads(_get_commit_location(spark, root, version).read_text())
            if version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = state.get("tables", {})
        self.properties: dict[str, Any] = state.get("properties", {})

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def is_empty(self, table: str) -> bool:
        return not self.folders(table)

    def schema(self, table: str) -> StructType | None:
        """Return the schema the table was created with, falling back to its standard schema, then to ``None``."""
        if table in self._tables:
            return StructType.fromJson(self._tables[table]["schema"])
        return WAREHOUSE_SCHEMAS.get(table)

    def folders(self, table: str, zone: str | None = None) -> list[str]:
        """Return the data folders of a table or zone: one per write, or one per part once any part is replaced."""
        return [
            path
            for path in self._tables.get(table, {}).get("paths", [])
            if zone in (None, _parse_zone(path))
        ]

    def writes(self, table: str) -> dict[tuple[str, str], list[str]]:
        """Group the table's :meth:`folders` by zone and by the zone folder of the write that created them."""
        folders_by_write = {}
        for path in self.folders(table):
            folders_by_write.setdefault(
                (_parse_zone(path), path.partition(f"/{_PART_COLUMN}=")[0]), []
            ).append(path)
        return folders_by_write

    def read(self, table: str, scan_folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of a table. A standard table that has never been written is empty."""
        schema = self.schema(table)
        folders = self.folders(table) if scan_folders is None else scan_folders
        if schema is None:
            raise KeyError(f"The warehouse has no table {table}.")
        if not folders:
            return conform_to_schema(self.spark.range(1).limit(0).drop("id"), schema)
        paths = (f"{self.root}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_with_zones(
        self, table: str, scan_folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table with ``ZONE_COLUMN`` added, so that rows keep their zone when they are rewritten."""
        folders = self.folders(table) if scan_folders is None else scan_folders
        if len({_parse_zone(folder) for folder in folders}) <= 1:
            return self.read(table, folders).withColumn(
                ZONE_COLUMN, F.lit(_parse_zone(folders[0]) if folders else DEFAULT_ZONE)
            )
        path_zone = F.regexp_extract(
            "_metadata.file_path", f".*/{ZONE_COLUMN}=([^/]+)/", 1
        )
        return self.read(table, folders).withColumn(
            ZONE_COLUMN, F.coalesce(F.nullif(path_zone, F.lit("")), F.lit(DEFAULT_ZONE))
        )

    def read_near(
        self,
        table: str,
        batch: DataFrame,
        keys: Sequence[str],
        batch_row_count: int,
        scan_folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a superset of the rows that match the batch. For a small batch, pushdown skips most other data."""
        folders = self.folders(table) if scan_folders is None else scan_folders
        if not folders or not batch_row_count:
            return self.read(table, [])
        return self.read(table, folders).filter(
            build_key_filter(table, batch, keys, batch_row_count)
        )

    def read_matching(
        self,
        table: str,
        batch: DataFrame,
        keys: Sequence[str],
        batch_row_count: int,
        scan_folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read exactly the rows that match the batch. In parts with no match, at most the key columns are read."""
        parts = self._parts_holding(table, batch, keys, batch_row_count, scan_folders)
        return split_by_keys(
            self.read_near(table, batch, keys, batch_row_count, parts),
            batch,
            keys,
            batch_row_count,
        )[0]

    def summary(
        self, table: str, name: str, compute: Callable[[DataFrame], int]
    ) -> int:
        """Return a statistic recorded by the table's last writer, or ``compute`` it if absent; 0 for an empty table."""
        if self.is_empty(table):
            return 0
        summaries = self._tables[table]["summaries"]
        return summaries[name] if name in summaries else compute(self.read(table))

    def _parts_holding(
        self,
        table: str,
        batch: DataFrame,
        keys: Sequence[str],
        batch_row_count: int,
        scan_folders: Sequence[str] | None,
    ) -> list[str]:
        folders = self.folders(table) if scan_folders is None else scan_folders
        if not folders or not batch_row_count:
            return []
        part_path = F.regexp_extract("_metadata.file_path", ".*/(parts/.*)/", 1).alias(
            _PART_COLUMN
        )
        candidates = self.read_near(
            table, batch, keys, batch_row_count, folders
        ).select(*keys, part_path)
        matched_parts = (
            split_by_keys(candidates, batch, keys, batch_row_count)[0]
            .select(_PART_COLUMN)
            .distinct()
        )
        return sorted(f"{table}/{name}" for (name,) in matched_parts.collect())


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Different tables may be written concurrently."""

    def append(
        self, table: str, rows: DataFrame, in_ranges: bool = False, **metrics: Column
    ) -> MaterializedResult:
        """Append rows. Columns not in the table's schema are dropped, and missing columns are filled with nulls.

        Range partitioning makes Spark compute the last stage of ``rows`` twice. If that stage is expensive, partition
        before it with :meth:`TableLayout.in_ranges` and pass ``in_ranges=True``.
        """
        schema = self.schema(table) or rows.drop(ZONE_COLUMN).schema
        zone_fields = (
            [StructField(ZONE_COLUMN, StringType())]
            if ZONE_COLUMN in rows.columns
            else []
        )
        return self._add(
            table,
            conform_to_schema(rows, StructType([*schema, *zone_fields])),
            metrics,
            in_ranges,
        )

    def delete(
        self,
        table: str,
        batch: DataFrame,
        keys: Sequence[str],
        batch_row_count: int,
        scan_folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Delete the rows that match the batch and return them."""
        parts = self._parts_holding(table, batch, keys, batch_row_count, scan_folders)
        if not parts:
            return self.read(table, [])
        parent_folders = set(map(dirname, parts)).intersection(self.folders(table))
        child_parts = {
            f"{folder}/{name}"
            for folder in parent_folders
            for name in HadoopPath(self.spark, f"{self.root}/{folder}").partitions()
        }
        self._tables[table].update(
            paths=sorted(
                {*self.folders(table), *child_parts} - {*parent_folders, *parts}
            ),
            summaries={},
        )
        deleted, remaining = split_by_keys(
            self.read_with_zones(table, parts), batch, keys, batch_row_count
        )
        self._add(table, remaining, {})
        return deleted.drop(ZONE_COLUMN)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = ("id",),
        in_ranges: bool = False,
        **metrics: Column,
    ) -> tuple[MaterializedResult, DataFrame]:
        """Upsert ``rows``, which must be unique on ``keys``. Return the written rows and the rows they replaced."""
        existing_folders = self.folders(table)
        appended = self.append(table, rows, in_ranges, **metrics)
        return appended, self.delete(
            table, appended.frame, keys, appended.count, existing_folders
        )

    def replace(self, table: str, rows: DataFrame) -> MaterializedResult:
        """Overwrite the table's data and schema with those of ``rows``."""
        self._tables.pop(table, None)
        return self._add(table, rows, {})

    def rewrite(self, table: str, folders: Sequence[str], rows: DataFrame) -> None:
        """Replace ``folders`` with a new write. ``rows`` must equal their contents, as table summaries are kept."""
        entry = self._tables[table]
        summaries = self._tables[table]["summaries"]
        entry["paths"] = sorted(set(self.folders(table)).difference(folders))
        self.append(table, rows)
        entry["summaries"] = summaries

    def record(self, table: str, **summaries: int) -> None:
        """Store table statistics for :meth:`summary`. Any later write to the table invalidates them."""
        if table in self._tables:
            self._tables[table]["summaries"].update(summaries)

    def commit(self) -> None:
        state = json.dumps({"tables": self._tables, "properties": self.properties})
        try:
            _get_commit_location(self.spark, self.root, self.version + 1).publish_text(
                state
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed since version {self.version}."
            ) from error
        self.version += 1

    def _add(
        self,
        table: str,
        rows: DataFrame,
        metrics: dict[str, Column],
        in_ranges: bool = False,
    ) -> MaterializedResult:
        folder = f"{table}/parts/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        layout = get_table_layout(table)
        zoned = (
            rows
            if ZONE_COLUMN in rows.columns
            else rows.withColumn(ZONE_COLUMN, F.lit(DEFAULT_ZONE))
        )
        if layout.ranged and not in_ranges:
            zoned = layout.in_ranges(zoned, ZONE_COLUMN)
        observed, observation = observe_metrics(zoned, **metrics)
        output = observed.withColumn(
            _PART_COLUMN, F.floor(F.spark_partition_id() / TASKS_PER_PART)
        )
        writer = output.sortWithinPartitions(
            ZONE_COLUMN, _PART_COLUMN, *layout.keys
        ).write.options(**layout.write_options)
        writer.parquet(
            f"{self.root}/{folder}",
            mode="errorifexists",
            partitionBy=[ZONE_COLUMN, _PART_COLUMN],
            compression="zstd",
        )

        zone_folders = [
            f"{folder}/{name}"
            for name in HadoopPath(self.spark, f"{self.root}/{folder}").partitions()
        ]
        entry = self._tables.setdefault(
            table,
            {"schema": rows.drop(ZONE_COLUMN).schema.jsonValue(), "summaries": {}},
        )
        if zone_folders:
            entry.update(paths=[*self.folders(table), *zone_folders], summaries={})
        return MaterializedResult(self.read(table, zone_folders), observation.get)


class Warehouse:
    """The tables under ``root``, a folder on any file system shared by all executors. It need not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transaction_type: type[Transaction] = Transaction,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._transaction_type = transaction_type

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables at the given commit version, by default the latest."""
        return Snapshot(
            self.spark, self.root, self.latest_version() if version is None else version
        )

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or is discarded if the block raises."""
        transaction = self._transaction_type(
            self.spark, self.root, self.latest_version()
        )
        yield transaction
        transaction.commit()

    def latest_version(self) -> int:
        """Find the latest commit version by binary search. Versions are consecutive from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not _get_commit_location(self.spark, self.root, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(rows.columns)

    def build_cast_expr(field: StructField) -> str:
        source = f"`{field.name}`" if field.name in existing_columns else "NULL"
        return f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return (
        rows
        if rows.schema.simpleString() == schema.simpleString()
        else rows.selectExpr(*map(build_cast_expr, schema))
    )


def _parse_zone(folder: str) -> str:
    return folder.partition(f"/{ZONE_COLUMN}=")[2].partition("/")[0] or DEFAULT_ZONE


def _get_commit_location(spark: SparkSession, root: str, version: int) -> HadoopPath:
    return HadoopPath(spark, f"{root}/commits/{version:010d}.json")
