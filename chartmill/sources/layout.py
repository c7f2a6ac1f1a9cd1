"""Parquet file layouts that support point lookups without a full table scan.

Rows are sorted by key and written in small row groups with Bloom filters. A lookup pushes its keys down to the
Parquet reader, which skips row groups by min/max statistics, then by Bloom filter, and finally skips non-matching
pages. All of this metadata is stored in the Parquet files; there is no external index.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.sources import schemas

MAX_PUSHDOWN_KEYS = 2_500
MAX_PUSHDOWN_KEY_BYTES = 1_024
# Parquet checks each value of an IN list against min/max statistics only if the list is no longer than this setting.
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
MAX_IN_LISTS = 32
ROWS_PER_PAGE = 2_048
# Each row group's Bloom filter is probed once per lookup key, so the false positive rate must be far below 1 / keys.
_BLOOM_FILTER_FPP = 1e-5
_BLOOM_FILTER_BYTES_PER_ROW = 4


@dataclass(frozen=True)
class TableLayout:
    """The file layout of a table. ``keys`` are the string columns used for sorting and lookups.

    If ``ranged`` is set, writes are range-partitioned so that each file has its own key range. Otherwise rows are only
    sorted within each file, which avoids a shuffle for tables that arrive nearly sorted or are rarely searched.
    """

    keys: tuple[str, ...] = ()
    ranged: bool = False
    rows_per_group: int = 16_384

    def in_ranges(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        """Range-partition ``df`` by ``leading_columns`` followed by the keys."""
        return df.repartitionByRange(*leading_columns, *self.keys)

    @property
    def write_options(self) -> dict[str, str]:
        options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": self.rows_per_group
            * _BLOOM_FILTER_BYTES_PER_ROW,
        }
        for key in self.keys:
            options[f"parquet.bloom.filter.enabled#{key}"] = "true"
            options[f"parquet.bloom.filter.fpp#{key}"] = _BLOOM_FILTER_FPP
            options[f"parquet.bloom.filter.candidates.number#{key}"] = 8
        return {name: str(value) for name, value in options.items() if self.keys}


TABLE_LAYOUTS = {
    schemas.CLAIMS: TableLayout(
        ("document_id", "id"), ranged=True, rows_per_group=8_192
    ),
    schemas.LAB_RESULTS: TableLayout(
        ("document_id", "id"), ranged=True, rows_per_group=65_536
    ),
    schemas.MEDICATIONS: TableLayout(
        ("document_id", "id"), ranged=True, rows_per_group=65_536
    ),
    schemas.WIDE_TABLE: TableLayout(("document_id", "claim_id"), rows_per_group=65_536),
    schemas.FILE_HASHES: TableLayout(("content_hash",), ranged=True),
    schemas.SECTION_HASHES: TableLayout(("section_hash",), ranged=True),
    schemas.FILE_OUTCOMES: TableLayout(("file_path",)),
    schemas.DEAD_LETTERS: TableLayout(("file_path",)),
    schemas.QUARANTINE: TableLayout(("file_path",)),
    schemas.CURRENT_RESULTS: TableLayout(("id",), rows_per_group=65_536),
}


def get_table_layout(table: str) -> TableLayout:
    return TABLE_LAYOUTS.get(table, TableLayout())


def build_key_filter(
    table: str, batch: DataFrame, keys: Sequence[str], batch_row_count: int
) -> Column:
    """Build a pushdown predicate that keeps every table row matching the batch on ``keys``, with few false positives.

    It filters on the first of ``keys`` that is in the table's layout. The batch's values are collected to the driver,
    so the predicate is always true if the batch exceeds ``MAX_PUSHDOWN_KEYS`` rows or a key is too long or not UTF-8.
    """
    column = next((key for key in keys if key in get_table_layout(table).keys), None)
    if column is None or batch_row_count > MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    is_pushable = (F.octet_length(column) <= MAX_PUSHDOWN_KEY_BYTES) & F.is_valid_utf8(
        column
    )
    rows = batch.select(F.when(is_pushable, F.col(column)), ~is_pushable).collect()
    if any(is_unsupported for _, is_unsupported in rows):
        return F.lit(True)
    values = {value for value, _ in rows}
    in_threshold = int(batch.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING))
    in_filter = _build_chunked_in_filter(column, sorted(values - {None}), in_threshold)
    return in_filter | F.isnull(column) if None in values else in_filter


def _build_chunked_in_filter(
    column: str, sorted_values: Sequence[str], min_chunk_size: int
) -> Column:
    """Build an OR of short IN lists, each guarded by a range check that also keeps per-row evaluation cheap."""
    chunk_size = max(min_chunk_size, ceil(len(sorted_values) / MAX_IN_LISTS), 1)
    chunks = (
        list(map(_to_sql_literal, sorted_values[start : start + chunk_size]))
        for start in range(0, len(sorted_values), chunk_size)
    )
    predicates = (
        f"{column} >= {chunk[0]} AND {column} <= {chunk[-1]} AND {column} IN ({','.join(chunk)})"
        for chunk in chunks
    )
    return F.expr(" OR ".join(predicates) or "false")


def _to_sql_literal(text: str) -> str:
    """Format a string as a SQL literal, hex-encoding it if it contains special characters.

    A SQL expression takes one JVM call in total, whereas building Columns takes several per value.
    """
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ./-]*", text, re.ASCII)
        else f"string(X'{text.encode().hex()}')"
    )
