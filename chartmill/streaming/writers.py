"""Helpers for starting streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartmill.plans.compaction import merge_small_writes
from chartmill.sources.warehouse import Warehouse


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for work that must run even when no new data arrives."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass new or updated rows to ``write_batch``, which must be idempotent because the last batch may be replayed.

    With ``every`` (such as ``"1 minute"``) the query keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def maintain_table(
    totals: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting only the groups that each batch changed.

    Rows hold cumulative totals rather than increments, so batch writes are idempotent. A warehouse supports only
    one writer at a time, so use a separate one for each running monitor.

    The state store is configured by the stream's session. Read the stream with a session from
    :func:`chartmill.session.create_stateful_session` to store state on disk, with its own partition count.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with warehouse.transaction() as tx:
            tx.upsert(table, batch_df, keys)
        merge_small_writes(warehouse)

    return start_stream(totals, upsert_batch, checkpoint, every)
