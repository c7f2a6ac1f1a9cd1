"""Read the deduplication keys of data already loaded into a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.concurrency import run_concurrently
from chartmill.cluster.skew import semi_join_on_keys
from chartmill.operators.fingerprints import BY_CONTENT, BY_DOCUMENT_ID, BY_SECTION
from chartmill.sources.schemas import CLAIMS, FILE_HASHES, SECTION_HASHES
from chartmill.sources.warehouse import Snapshot

# Maps each deduplication rule to the table and column that store its previously loaded keys.
HISTORY_SOURCES = {
    BY_CONTENT: (FILE_HASHES, "content_hash"),
    BY_DOCUMENT_ID: (CLAIMS, "document_id"),
    BY_SECTION: (SECTION_HASHES, "section_hash"),
}


def has_history(snapshot: Snapshot) -> bool:
    return not all(snapshot.is_empty(table) for table, _ in HISTORY_SOURCES.values())


def read_known_keys(snapshot: Snapshot) -> DataFrame:
    """Return ``key`` and ``rule`` for every loaded content hash, document id and section hash. Keys never expire."""
    return _union_history_keys(
        [snapshot.read(table) for table, _ in HISTORY_SOURCES.values()]
    )


def lookup_known_keys(
    snapshot: Snapshot, keys: DataFrame, max_keys_by_rule: Mapping[int, int]
) -> DataFrame:
    """Return the rows of :func:`read_known_keys` that match ``keys``, given an upper bound on each rule's key count.

    Each table is sorted by its key, so a small batch reads one Bloom filter per key and one page per match,
    regardless of the size of the history. A large batch scans the three key columns.
    """

    def read_candidates(rule: int) -> DataFrame:
        table, column = HISTORY_SOURCES[rule]
        lookup_keys = keys.filter(F.col("rule") == rule).select(
            F.col("key").alias(column)
        )
        return snapshot.read_near(
            table, lookup_keys, [column], max_keys_by_rule.get(rule, 0)
        )

    scans = run_concurrently(
        snapshot.spark, *(partial(read_candidates, rule) for rule in HISTORY_SOURCES)
    )
    return semi_join_on_keys(
        _union_history_keys(scans), keys, ["key"], sum(max_keys_by_rule.values())
    )


def _union_history_keys(tables: list[DataFrame]) -> DataFrame:
    keys = [
        df.select(F.col(column).alias("key"), F.lit(rule).alias("rule"))
        for df, (rule, (_, column)) in zip(tables, HISTORY_SOURCES.items(), strict=True)
    ]
    return reduce(DataFrame.union, keys).filter(F.length("key") > 0)
