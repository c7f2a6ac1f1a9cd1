"""Streaming sources: a growing Parquet table, or a replay of a static table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from chartmill.cluster.scratch import new_scratch_path


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files as they are added to a folder, regardless of their modification times.

    By default Spark silently skips files more than a week older than the newest, such as those restored from a backup.
    The trade-off of raising ``maxFileAge`` is that the stream tracks the name of every file in the table.
    """
    return (
        spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(folder)
    )


def replay_table(
    table: DataFrame,
    time_column: str,
    num_batches: int,
    start_query: Callable[[DataFrame], StreamingQuery],
    session: SparkSession | None = None,
) -> None:
    """Backfill a streaming job with a whole table, split by time into batches of roughly equal size.

    After each batch is written, the query starts, processes the available data and stops, so every later batch
    resumes from the checkpoint. Rows with equal timestamps share a batch, and null timestamps go in the last one.
    The stream is created in ``session``, which defaults to the table's session.
    """
    spark = table.sparkSession
    time_micros = F.unix_micros(time_column)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        table.agg(F.percentile_approx(time_micros, quantiles)).first()[0]
        if quantiles
        else None
    ) or []
    source_path = new_scratch_path(spark, "inbox")
    remaining = table
    batches = []
    for cutoff in cutoffs:
        is_within_cutoff = F.col(time_column) <= F.timestamp_micros(F.lit(cutoff))
        batches.append(remaining.filter(is_within_cutoff))
        remaining = table.filter(~is_within_cutoff | F.isnull(time_column))
    for batch in (*batches, remaining):
        batch.write.mode("append").parquet(source_path)
        start_query(
            read_parquet_stream(session or spark, source_path, table.schema)
        ).awaitTermination()
