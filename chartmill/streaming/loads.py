"""Streaming ingestion into a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.cluster.scratch import scratch_scope, stage
from chartmill.cluster.skew import (
    MIN_PREFILTER_ROWS,
    prefilter_by_keys,
    ensure_min_parallelism,
)
from chartmill.functions.ordering import arrival_sort_key
from chartmill.operators.fingerprints import DedupPolicy
from chartmill.operators.labs import SOURCE_COLUMNS, standardise_lab_lines
from chartmill.plans.compaction import merge_small_writes
from chartmill.plans.ingest import ingest_files
from chartmill.plans.run_log import Run
from chartmill.rules import RuleSet
from chartmill.sources.file_store import FileStore
from chartmill.sources.landing import list_landing_folder
from chartmill.sources.schemas import CURRENT_RESULTS
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.feeds import read_parquet_stream
from chartmill.streaming.notices import NOTIFICATION_SCHEMA, NoticeLoader, RetryPolicy
from chartmill.streaming.writers import start_stream, create_tick_stream


def watch_manifest(
    manifest: str,
    folder: str | FileStore,
    rules: RuleSet,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    policy: DedupPolicy | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Ingest the files listed in an append-only Parquet manifest with ``file_path`` and optional ``landed_at``.

    Each trigger reads only the new manifest files and the paths they contain. The landing folder is never listed.
    """
    notifications = read_parquet_stream(warehouse.spark, manifest, NOTIFICATION_SCHEMA)
    return NoticeLoader(folder, rules, warehouse, retry, policy).start(
        notifications, checkpoint, every
    )


def watch_folder(
    folder: str | FileStore,
    rules: RuleSet,
    warehouse: Warehouse,
    checkpoint: str,
    every: str,
    policy: DedupPolicy | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Run :func:`ingest_new_files` at an interval such as ``"1 minute"``, until the query is stopped.

    Spark's file source is unsuitable here: it skips empty files, old files and names that start with ``_`` or
    ``.``, and lists the whole tree in one process. The stream therefore only acts as a timer. Every trigger lists
    the folder, so prefer :func:`watch_manifest` when file notifications are available.
    """
    ingest = partial(ingest_new_files, folder, rules, warehouse, policy, retry)
    return start_stream(
        create_tick_stream(warehouse.spark), lambda *_: ingest(), checkpoint, every
    )


def ingest_new_files(
    folder: str | FileStore,
    rules: RuleSet,
    warehouse: Warehouse,
    policy: DedupPolicy | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> Run | None:
    """Ingest files with no recorded outcome, in arrival order. No run is logged if there are none.

    Outcomes are committed atomically with the rows, so each file is processed exactly once even if a load is
    interrupted, and there is no maximum file age. A file modified after processing, e.g. one read while partially
    written, is treated as new. An unreadable file is retried by later calls and has no outcome until its last attempt.
    """
    with scratch_scope(warehouse.spark):
        listing = list_landing_folder(warehouse.spark, folder)
        return NoticeLoader(folder, rules, warehouse, retry, policy).load(listing.frame)


def start_ingest(
    files: DataFrame,
    rules: RuleSet,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    policy: DedupPolicy | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``file_path``, ``landed_at`` and ``raw_text``, with one run per micro-batch.

    Deduplication keeps the earliest arrival. Its history is stored in the warehouse's ledgers rather than in
    streaming state, so it never expires and is shared with batch loads.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint: it survives restarts, and changes when batch ids are reset.
        stream_id = (
            batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            or checkpoint
        )
        ingest_micro_batch(
            ensure_min_parallelism(batch_df),
            rules,
            warehouse,
            stream_id,
            batch_id,
            policy,
        )

    return start_stream(files, process_batch, checkpoint, every)


def ingest_micro_batch(
    files: DataFrame,
    rules: RuleSet,
    warehouse: Warehouse,
    stream_id: str,
    batch_id: int,
    policy: DedupPolicy | None = None,
) -> None:
    """Ingest one micro-batch idempotently, skipping it if it has already been committed.

    The batch id is committed atomically with the rows. Without it, a batch replayed after a crash would add no
    fact rows, but would log each of its files as a duplicate of itself.
    """
    last_batch_key = f"last_batch:{stream_id}"
    if batch_id > warehouse.snapshot().properties.get(last_batch_key, -1):
        options = {
            "policy": policy,
            "order": arrival_sort_key(),
            "notes": f"stream batch {batch_id}",
        }
        options["also_commit"] = lambda tx: tx.properties.update(
            {last_batch_key: batch_id}
        )
        ingest_files(files, rules, warehouse, **options)
    merge_small_writes(warehouse)


def start_lab_upsert(
    lines: DataFrame,
    rules: RuleSet,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Standardise a stream of lab lines and upsert them into ``CURRENT_RESULTS``, keeping the latest row per result."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_latest_results(ensure_min_parallelism(batch_df), rules, warehouse)

    return start_stream(lines, process_batch, checkpoint, every)


def upsert_latest_results(
    lines: DataFrame, rules: RuleSet, warehouse: Warehouse
) -> None:
    """Upsert the results of these lab lines, skipping ids already stored with the same or a newer version.

    Versions are ordered by ``item_id``, not arrival, so late, duplicate and out-of-order deliveries give the same table.
    """
    results_df = standardise_lab_lines(
        lines, rules, carry=SOURCE_COLUMNS, in_ranges=True
    )
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        if not tx.is_empty(CURRENT_RESULTS):
            staged = stage(results_df, "results")
            version = F.struct("item_id", "pair_idx")
            existing_df = tx.read_matching(
                CURRENT_RESULTS, staged.frame, ["id"], staged.count
            )
            existing_df = existing_df.select("id", version.alias("stored"))
            candidates_df, new_df = staged.frame, staged.frame.limit(0)
            if staged.count >= MIN_PREFILTER_ROWS:
                existing_df = stage(existing_df, "stored").frame
                candidates_df, new_df = prefilter_by_keys(
                    staged.frame, existing_df, ["id"]
                )
            changed_df = candidates_df.join(existing_df, "id", "left").filter(
                F.isnull("stored") | (version > F.col("stored"))
            )
            results_df = new_df.unionByName(changed_df.drop("stored"))
        tx.upsert(CURRENT_RESULTS, results_df)
    merge_small_writes(warehouse)
