"""Idempotent writers for each type of warehouse table.

``max_rows`` is an upper bound on the input row count, used to decide whether the input keys can be broadcast when
joining to the target table. Functions that take it evaluate their input more than once, so the input should be
materialized or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import MaterializedResult, scratch_scope, stage
from chartmill.cluster.skew import (
    MIN_PREFILTER_ROWS,
    first_per_key,
    prefilter_by_keys,
    semi_join_on_keys,
    anti_join_on_keys,
)
from chartmill.operators.merge import merge_rows
from chartmill.operators.ranking import with_rank
from chartmill.operators.wide import build_wide_table
from chartmill.plans.routing import ZoneRouting, with_validated_zones, with_load_zones
from chartmill.sources.schemas import (
    CLAIMS,
    DEAD_LETTERS,
    FILE_HASHES,
    LAB_RESULTS,
    QUARANTINE,
    SECTION_HASHES,
    WIDE_TABLE,
)
from chartmill.sources.warehouse import Snapshot, Transaction

_WIDE_TABLE_TESTS_KEY = "wide_table_tests"
# Maps each ledger to its hash column and the sort columns that determine the first writer.
_LEDGER_KEYS = {
    FILE_HASHES: ("content_hash", ["file_order"]),
    SECTION_HASHES: ("section_hash", ["file_order", "section_idx"]),
}


def merge_into(
    tx: Transaction,
    table: str,
    updates_df: DataFrame,
    max_rows: int,
    keep_when_null: Sequence[str] = (),
) -> MaterializedResult:
    """Upsert one row per ``id`` into a table using :func:`merge_rows` and return the rows written.

    If the table has an ``outcome`` column, it records whether each row was inserted or updated. If the warehouse has
    a wide table, call :func:`rebuild_wide_table` after changing claims or lab results.
    """
    existing_df = tx.delete(table, updates_df, ["id"], max_rows)
    if max_rows < MIN_PREFILTER_ROWS:
        return tx.append(table, merge_rows(existing_df, updates_df, keep_when_null))
    with scratch_scope(tx.spark):
        existing_df = stage(existing_df, "earlier").frame
        candidates_df, new_df = prefilter_by_keys(updates_df, existing_df, ["id"])
        return tx.append(
            table,
            merge_rows(existing_df, candidates_df, keep_when_null).union(
                merge_rows(existing_df.limit(0), new_df)
            ),
        )


def append_dead_letters(
    tx: Transaction, rejected_df: DataFrame, max_rows: int, created_at: datetime
) -> None:
    """Append rejected records, deduplicated by path and reason, with sequential ids ordered by ``file_order``."""
    new_df = _filter_new_rows(
        tx, DEAD_LETTERS, rejected_df, max_rows, ["file_path", "reason"], ["file_order"]
    )
    id_offset = last_id(tx, DEAD_LETTERS)
    audit_columns = {"id": F.col("id") + id_offset, "created_at": F.lit(created_at)}
    appended = tx.append(
        DEAD_LETTERS,
        with_rank(new_df, "id", "file_order", "reason").withColumns(audit_columns),
    )
    tx.record(DEAD_LETTERS, last_id=id_offset + appended.count)


def append_to_ledger(
    tx: Transaction,
    ledger: str,
    entries_df: DataFrame,
    max_rows: int,
    created_at: datetime,
    skip_dedup: bool = False,
) -> None:
    """Append hashes that are not yet in the file or section ledger, keeping the first occurrence of each.

    Set ``skip_dedup`` to bypass this check for entries that have just been deduplicated on the same hash.
    """
    hash_column, order_by = _LEDGER_KEYS[ledger]
    new_df = (
        entries_df
        if skip_dedup
        else _filter_new_rows(tx, ledger, entries_df, max_rows, [hash_column], order_by)
    )
    tx.append(ledger, new_df.withColumn("created_at", F.lit(created_at)))


def quarantine(tx: Transaction, failed_df: DataFrame, created_at: datetime) -> None:
    """Upsert the raw ``content`` of each unparseable file by ``file_path`` so it can be fixed and resubmitted."""
    quarantine_df = failed_df.select(
        "file_path", "reason", "content", F.lit(created_at).alias("created_at")
    )
    tx.upsert(QUARANTINE, quarantine_df, ["file_path"])


def rebuild_wide_table(tx: Transaction, tests: Sequence[str]) -> None:
    """Fully rebuild the wide table from all claims, with columns for the given tests."""
    tx.replace(
        WIDE_TABLE,
        with_validated_zones(
            build_wide_table(tx.read(CLAIMS), tx.read(LAB_RESULTS), tests), WIDE_TABLE
        ),
    )
    tx.properties[_WIDE_TABLE_TESTS_KEY] = list(tests)


def refresh_wide_table(
    tx: Transaction,
    tests: Sequence[str],
    routing: ZoneRouting,
    claims: MaterializedResult | None,
    results: MaterializedResult | None,
) -> None:
    """Incrementally refresh the wide table for the claims and lab results written by a load, if any.

    Produces the same table as :func:`rebuild_wide_table` but rebuilds only the affected rows, unless a catalogue
    change has altered the schema. Lookups of existing results and wide rows are pruned to the zones in ``routing``.
    """
    if tx.is_empty(WIDE_TABLE) or tx.properties.get(_WIDE_TABLE_TESTS_KEY) != list(
        tests
    ):
        rebuild_wide_table(tx, tests)
    elif claims:
        labs_df = results.frame
        existing_df = routing.earlier_rows(tx, LAB_RESULTS, claims.frame, claims.count)
        if existing_df is not None:
            labs_df = labs_df.union(
                anti_join_on_keys(existing_df, results.frame, ["id"])
            )
        routing.take_out(
            tx,
            WIDE_TABLE,
            claims.frame.withColumnRenamed("id", "claim_id"),
            claims.count,
        )
        tx.append(
            WIDE_TABLE, with_load_zones(build_wide_table(claims.frame, labs_df, tests))
        )


def read_wide_table(snapshot: Snapshot) -> DataFrame:
    """Read the analyst-facing wide table, dropping the internal ``claim_id`` key."""
    return snapshot.read(WIDE_TABLE).drop("claim_id")


def last_id(snapshot: Snapshot, table: str) -> int:
    """Return the highest sequential id in a log table, or 0 if it is empty."""
    return snapshot.summary(table, "last_id", lambda df: df.agg(F.max("id")).first()[0])


def _filter_new_rows(
    tx: Transaction,
    table: str,
    df: DataFrame,
    max_rows: int,
    keys: list[str],
    order_by: list[str],
) -> DataFrame:
    deduplicated_df = first_per_key(df, keys, order_by)
    if tx.is_empty(table):
        return deduplicated_df
    existing_keys_df = semi_join_on_keys(
        tx.read_near(table, df, keys, max_rows).select(*keys), df, keys, max_rows
    )
    return deduplicated_df.join(existing_keys_df.distinct(), keys, "left_anti")
