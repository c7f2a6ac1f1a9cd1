"""Notification-driven file ingestion, with retries for failed reads.

A notification has a relative ``file_path`` and a ``landed_at`` timestamp, and may be delivered more than once.
Only the referenced files are opened; the landing folder is never listed. A file that couldn't be read is queued in
``pending_reads`` with its attempt count. That table is committed atomically with the outcomes of the other files,
so every notification is either pending or done, and a batch replayed after a crash ingests nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.cluster.scratch import MaterializedResult, scratch_scope, stage
from chartmill.cluster.skew import semi_join_on_keys, anti_join_on_keys
from chartmill.functions.ordering import arrival_sort_key
from chartmill.operators.documents import filter_json_files
from chartmill.operators.fingerprints import DedupPolicy
from chartmill.plans.compaction import merge_small_writes
from chartmill.plans.ingest import ingest_files
from chartmill.plans.run_log import Run
from chartmill.rules import RuleSet
from chartmill.sources.file_store import FileStore
from chartmill.sources.landing import read_files_with_retries, repartition_for_reading
from chartmill.sources.schemas import (
    FILE_OUTCOMES,
    PENDING_READS,
    WAREHOUSE_SCHEMAS,
    build_schema,
)
from chartmill.sources.warehouse import Snapshot, Transaction, Warehouse
from chartmill.streaming.writers import start_stream, create_tick_stream

NOTIFICATION_SCHEMA = build_schema("file_path", "landed_at")


@dataclass(frozen=True)
class RetryPolicy:
    """Try to read a file up to ``attempts`` times, at least ``delay`` apart, before marking it unreadable."""

    attempts: int = 5
    delay: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.delay < timedelta(0):
            raise ValueError(
                "A file needs at least one attempt, and the delay can't be negative."
            )


@dataclass(frozen=True)
class NoticeLoader:
    """Ingests a folder's ``.json`` files from notifications. Load methods return their run, or ``None`` if no outcome
    was recorded. The same path with a different timestamp is a new file; a path without a timestamp counts once.
    """

    folder: str | FileStore
    rules: RuleSet
    warehouse: Warehouse
    retry: RetryPolicy = RetryPolicy()
    policy: DedupPolicy | None = None

    def start(
        self, notifications: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Run :meth:`load` on a notification stream. Every trigger runs a batch, so retries continue while idle."""
        tick_df = create_tick_stream(notifications.sparkSession).select()
        stream_df = notifications.select(*NOTIFICATION_SCHEMA.names).unionByName(
            tick_df, allowMissingColumns=True
        )
        return start_stream(
            stream_df, lambda batch_df, _: self.load(batch_df), checkpoint, every
        )

    def start_catching_up(
        self, notifications: DataFrame, checkpoint: str
    ) -> StreamingQuery:
        """Run :meth:`catch_up` on the notifications currently available in the stream, then stop."""
        return start_stream(
            notifications, lambda batch_df, _: self.catch_up(batch_df), checkpoint
        )

    def load(self, notifications: DataFrame, now: datetime | None = None) -> Run | None:
        """Attempt each new file, and each pending file due by ``now``, once. Files are processed in due-time order."""
        with scratch_scope(self.warehouse.spark):
            current_time = F.lit(now or datetime.now(timezone.utc))
            is_due = (F.col("attempts") == 0) | (F.col("due_at") <= current_time)
            return self._attempt(
                _stage_notifications(notifications), is_due.cast("int"), current_time
            )

    def catch_up(self, notifications: DataFrame) -> Run | None:
        """Backfill one batch of a backlog in event time, without waiting for retry delays.

        A file is first attempted at its ``landed_at``, all attempts due by the batch's last notification are made,
        and files are processed in the order of their successful attempts. The resulting tables are thus independent
        of batch boundaries, provided the batches arrive in order. Call :meth:`settle` after the last batch.
        """
        with scratch_scope(self.warehouse.spark):
            staged = _stage_notifications(notifications)
            attempt_offsets = F.sequence(F.lit(0), self._attempts_left() - 1)
            max_sort_key = staged.totals["last"] or ""
            due_offsets = F.filter(
                attempt_offsets,
                lambda n: arrival_sort_key(self._later("due_at", n)) <= max_sort_key,
            )
            return self._attempt(staged, F.size(due_offsets), F.col("due_at"))

    def settle(self) -> Run | None:
        """Drain the pending files by making all remaining attempts immediately, as of their scheduled times."""
        with scratch_scope(self.warehouse.spark):
            return self._attempt(None, self._attempts_left(), F.col("due_at"))

    def _attempts_left(self) -> Column:
        return F.greatest(self.retry.attempts - F.col("attempts"), F.lit(1))

    def _later(self, timestamp_col: str, num_delays: Column) -> Column:
        delay_micros = self.retry.delay // timedelta(microseconds=1)
        return F.timestamp_micros(
            F.unix_micros(timestamp_col) + num_delays.cast("long") * delay_micros
        )

    def _attempt(
        self,
        notifications: MaterializedResult | None,
        attempts_due: Column,
        first_at: Column,
    ) -> Run | None:
        """Try each new or pending file up to ``attempts_due`` times, timestamped one delay apart from ``first_at``."""
        schedule_columns = {"attempts_due": attempts_due, "first_at": first_at}
        files_df = _get_pending_files(
            self.warehouse.snapshot(), notifications
        ).withColumns(schedule_columns)
        scheduled = stage(files_df, "open-files", due=F.sum("attempts_due"))
        if not scheduled.totals["due"]:
            return None

        attempts_made = F.col("attempts_made")
        is_exhausted = (attempts_made > 0) & (
            F.col("attempts") + attempts_made >= self.retry.attempts
        )
        status_columns = {
            "is_done": F.isnotnull("raw_text") | is_exhausted,
            "attempts": F.col("attempts") + attempts_made,
            "arrived_at": self._later("due_at", attempts_made - 1),
            "last_attempt_at": self._later("first_at", attempts_made - 1),
            "due_at": F.when(
                attempts_made > 0, self._later("first_at", attempts_made)
            ).otherwise(F.col("due_at")),
        }
        # Reads are non-deterministic, so materialise them to keep the ingest and the pending table consistent.
        reads_df = read_files_with_retries(
            repartition_for_reading(scheduled), self.folder
        ).withColumns(status_columns)
        attempted = stage(reads_df, "reads", done=F.count_if("is_done"))

        def update_pending_reads(tx: Transaction) -> None:
            pending_df = attempted.frame.filter("NOT is_done").select(
                *WAREHOUSE_SCHEMAS[PENDING_READS].names
            )
            if attempted.totals["done"] < attempted.count or not tx.is_empty(
                PENDING_READS
            ):
                tx.replace(PENDING_READS, pending_df.hint("rebalance"))

        if not attempted.totals["done"]:
            with self.warehouse.transaction() as tx:
                update_pending_reads(tx)
            return None
        options = {
            "policy": self.policy,
            "order": arrival_sort_key("arrived_at"),
            "also_commit": update_pending_reads,
        }
        run = ingest_files(
            attempted.frame.filter("is_done"),
            self.rules,
            self.warehouse,
            stage_files=False,
            **options,
        )
        merge_small_writes(self.warehouse)
        return run


def _stage_notifications(notifications: DataFrame) -> MaterializedResult:
    """Deduplicate and stage notifications as files with zero attempts. Those without a timestamp are due first."""
    first_due_at = F.coalesce("landed_at", F.timestamp_micros(F.lit(0)))
    files_df = filter_json_files(notifications).select(
        *NOTIFICATION_SCHEMA.names,
        F.lit(0).alias("attempts"),
        first_due_at.alias("due_at"),
    )
    aggregates = {
        "earliest": F.min(F.unix_micros("landed_at")),
        "last": F.max(arrival_sort_key("due_at")),
    }
    return stage(files_df.distinct(), "notices", **aggregates)


def _get_pending_files(
    stored: Snapshot, notifications: MaterializedResult | None
) -> DataFrame:
    """Return the pending files, plus notified files that are not already pending and have no outcome.

    The earliest timestamp and, for a small batch, the paths are pushed down to the outcomes scan to skip old loads.
    """
    pending_df = stored.read(PENDING_READS)
    join_keys = NOTIFICATION_SCHEMA.names
    if not notifications or not notifications.count:
        return pending_df
    is_recent = F.col("landed_at") >= F.timestamp_micros(
        F.lit(notifications.totals["earliest"]).cast("long")
    )
    outcomes_df = stored.read_near(
        FILE_OUTCOMES, notifications.frame, join_keys, notifications.count
    )
    seen_df = (
        outcomes_df.filter(is_recent | F.isnull("landed_at"))
        .select(*join_keys)
        .union(pending_df.select(*join_keys))
    )
    duplicates_df = semi_join_on_keys(
        seen_df, notifications.frame, join_keys, notifications.count
    )
    return pending_df.unionByName(
        anti_join_on_keys(notifications.frame, duplicates_df, join_keys)
    )
