"""Streaming jobs backfilled from static tables. Each is stopped and resumed between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import new_scratch_path
from chartmill.queries.inputs import create_temp_warehouse
from chartmill.queries.loads import OUTCOME_COLUMNS, get_outcomes_with_fact_counts
from chartmill.rules import RuleSet
from chartmill.session import create_stateful_session
from chartmill.sources.schemas import CLAIMS, LAB_RESULTS, MEDICATIONS
from chartmill.sources.tables import read_table
from chartmill.streaming import loads, monitors
from chartmill.streaming.feeds import replay_table
from chartmill.streaming.writers import maintain_table

LOAD_MICRO_BATCHES = 3
MONITOR_MICRO_BATCHES = 2
ROWS_PER_STATE_PARTITION = 5_000_000


def ingest_stream(
    spark: SparkSession, data_dir: str, num_batches: int = LOAD_MICRO_BATCHES
) -> DataFrame:
    """Ingest the files in arrival order; return each file's outcome and current fact row counts."""
    rules = RuleSet.from_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    start_query = partial(
        loads.start_ingest,
        rules=rules,
        warehouse=warehouse,
        checkpoint=new_scratch_path(spark, "progress"),
    )
    replay_table(
        read_table(spark, data_dir, "landing_files"),
        "landed_at",
        num_batches,
        start_query,
    )
    outcomes = get_outcomes_with_fact_counts(
        warehouse.snapshot(), CLAIMS, LAB_RESULTS, MEDICATIONS
    )
    return outcomes.select(
        "file_path", *OUTCOME_COLUMNS, "claims", "lab_rows", "medications"
    )


def stream_lab_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = LOAD_MICRO_BATCHES
) -> DataFrame:
    """Standardise and upsert the lab lines in extraction order; return the current row for each result."""
    rules = RuleSet.from_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    checkpoint = new_scratch_path(spark, "progress")
    start_query = partial(
        loads.start_lab_upsert, rules=rules, warehouse=warehouse, checkpoint=checkpoint
    )
    replay_table(
        read_table(spark, data_dir, "lab_items"),
        "extracted_at",
        num_batches,
        start_query,
    )
    return warehouse.read(loads.CURRENT_RESULTS).select(
        *(
            "id",
            "item_id",
            "document_id",
            "test_name_canonical",
            "test_name_original",
            "result_value",
            "result_text",
        ),
        *(
            "unit_canonical",
            "range_text",
            "test_analytics",
            "normalization_method",
            "page_no",
        ),
    )


def stream_dedup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landing files by content hash and count the occurrences of each hash."""
    files = read_table(spark, data_dir, "landing_files")
    return _run_monitor_stream(
        files, "landed_at", monitors.content_register, ["content_hash"]
    )


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of unparseable files and the alert status per ten-minute window."""
    files = read_table(spark, data_dir, "landing_files")
    return _run_monitor_stream(
        files, "landed_at", monitors.error_rate_alerts, ["window_start"]
    )


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of claims with high ingestion lag and the alert status per hour."""
    claims = read_table(spark, data_dir, "stored_claims").select(
        "landed_at", "processed_at"
    )
    return _run_monitor_stream(
        claims, "processed_at", monitors.lag_alerts, ["hour_start"]
    )


STREAM_LAG_ALERTS_SQL = """
WITH lags AS (
    SELECT to_timestamp(floor(epoch_us(processed_at) / 3.6e9) * 3600) AS hour_start,
           (epoch_us(processed_at) - epoch_us(landed_at)) / 1e6 AS seconds
    FROM stored_claims
    WHERE landed_at IS NOT NULL
)
SELECT hour_start, count(*) AS claims, count(*) FILTER (seconds > 900) AS slow_claims,
       max(seconds) AS max_lag_seconds, slow_claims * 20 > claims AS alert
FROM lags
GROUP BY hour_start
"""


def stream_unmapped_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of unmapped lab lines per source and day."""
    lab_lines = read_table(spark, data_dir, "lab_items").select(
        "item_id", "source_system", "test_name", "extracted_at"
    )
    compute_ratio = partial(
        monitors.unmapped_ratio, rules=RuleSet.from_folder(spark, data_dir)
    )
    return _run_monitor_stream(
        lab_lines, "extracted_at", compute_ratio, ["source_system", "extracted_date"]
    )


def _run_monitor_stream(
    table: DataFrame,
    time_column: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    spark = table.sparkSession
    warehouse = create_temp_warehouse(spark)
    checkpoint = new_scratch_path(spark, "progress")
    # Derive the partition count from the input row count, which bounds the state size in a backfill.
    # Spark commits every state partition in every micro-batch, so extra partitions add overhead.
    num_partitions = max(
        table.count() // ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    session = create_stateful_session(spark, num_partitions)
    start_query = partial(
        maintain_table,
        warehouse=warehouse,
        table="monitor",
        keys=keys,
        checkpoint=checkpoint,
    )
    replay_table(
        table,
        time_column,
        MONITOR_MICRO_BATCHES,
        lambda stream: start_query(aggregate(stream)),
        session,
    )
    return warehouse.read("monitor")
