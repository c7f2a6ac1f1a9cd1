"""Size-tiered compaction between micro-batches, which keeps the cost per batch roughly constant over time.

Every batch adds a folder to each table, and every key lookup opens the files in all of them. A warehouse allows only
one writer at a time, so no other job can compact while the stream runs. The stream therefore compacts its own writes,
merging only those of similar size: a row is rewritten once per eightfold growth of the write that holds it, and the
number of folders grows logarithmically with the number of batches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.concurrency import run_concurrently
from chartmill.cluster.storage import HadoopPath
from chartmill.sources.layout import get_table_layout
from chartmill.sources.warehouse import ZONE_COLUMN, Snapshot, Transaction, Warehouse

# Below this size, job overhead dominates the cost of compaction, so all such writes share the lowest size tier.
TINY_BYTES = 2**20


def merge_small_writes(
    warehouse: Warehouse, at_least: int = 8, below_bytes: int = 8 * 2**30
) -> list[str]:
    """Compact each size tier of a table's zone that has ``at_least`` writes or more, and return the affected tables.

    Rows, zones and summaries are unchanged. Writes of ``below_bytes`` or more are skipped, which bounds the delay to
    the next batch. If there is nothing to compact, no job runs and nothing is committed.
    """
    if at_least < 2:
        raise ValueError("A merge needs at least two writes.")

    def plan_compaction(stored: Snapshot) -> dict[str, list[str]]:
        return {
            table: folders
            for table in stored.tables
            if (
                folders := _find_folders_to_compact(
                    stored, table, at_least, below_bytes
                )
            )
        }

    if not plan_compaction(warehouse.snapshot()):
        return []
    with warehouse.transaction() as tx:
        folders_by_table = plan_compaction(tx)

        def compact_table(table: str) -> None:
            compact_folders(
                tx,
                table,
                folders_by_table[table],
                tx.read_with_zones(table, folders_by_table[table]),
            )

        run_concurrently(
            tx.spark, *(partial(compact_table, table) for table in folders_by_table)
        )
    return list(folders_by_table)


def compact_folders(
    tx: Transaction, table: str, folders: Sequence[str], rows: DataFrame
) -> None:
    """Replace folders with one write of their ``rows``, zones included, in evenly sized files with disjoint keys."""
    layout = get_table_layout(table)
    if not layout.ranged:
        rows = (
            layout.in_ranges(rows, ZONE_COLUMN)
            if layout.keys
            else rows.hint("rebalance")
        )
    tx.rewrite(table, folders, rows)


def _find_folders_to_compact(
    stored: Snapshot, table: str, at_least: int, below_bytes: int
) -> list[str]:
    writes = stored.writes(table)
    size_tiers = defaultdict(list)
    if len(writes) < at_least:
        return []
    for (zone, write), folders in writes.items():
        size = _get_write_size(stored.spark, f"{stored.root}/{write}")
        if size < below_bytes:
            size_tiers[
                zone, math.ceil(math.log(max(size / TINY_BYTES, 1), at_least))
            ].append(folders)
    return [
        folder
        for tier in size_tiers.values()
        if len(tier) >= at_least
        for folders in tier
        for folder in folders
    ]


@lru_cache(maxsize=65_536)
def _get_write_size(spark: SparkSession, write: str) -> int:
    """Return a write's size in bytes. Writes are immutable, so caching avoids listing them after every batch."""
    return HadoopPath(spark, write).size()
