"""Operational reports for daily load monitoring: totals, recent runs, queues and backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.dates import seconds_between
from chartmill.operators.classification import FLAGGED_CLASSES, is_flagged
from chartmill.operators.documents import filter_json_files
from chartmill.operators.summaries import combine_counts

RECENT_RUN_LIMIT = 10


def count_rows(table: DataFrame, column_name: str) -> DataFrame:
    return table.agg(F.count("*").alias(column_name))


def count_flagged_results(labs: DataFrame) -> DataFrame:
    """Return the number of flagged lab rows as ``records_flagged``."""
    return count_rows(labs.filter(is_flagged()), "records_flagged")


def warehouse_totals(
    claims: DataFrame, labs: DataFrame, medications: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return a single row with each table's row count and the number of flagged lab rows."""
    return combine_counts(
        count_rows(claims, "claims"),
        labs.agg(
            F.count("*").alias("lab_rows"), F.count_if(is_flagged()).alias("flagged")
        ),
        count_rows(medications, "medications"),
        count_rows(dead_letters, "dead_letter_rows"),
    ).select("claims", "lab_rows", "medications", "flagged", "dead_letter_rows")


def recent_runs(runs: DataFrame, count: int = RECENT_RUN_LIMIT) -> DataFrame:
    """Return the latest runs by id, including unfinished ones."""
    return runs.orderBy(F.desc("id")).limit(count)


def last_productive_run(runs: DataFrame) -> DataFrame:
    """Return the latest of the recent runs that processed at least one file, or no row if none did."""
    productive_runs = recent_runs(runs).filter(F.col("files_processed") > 0)
    return recent_runs(productive_runs, 1).select(
        "id", "files_processed", "files_received"
    )


def claims_by_source(claims: DataFrame) -> DataFrame:
    return claims.groupBy("source_system").agg(F.count("*").alias("claims"))


def classification_mix(labs: DataFrame) -> DataFrame:
    """Count lab rows per result class, most frequent first."""
    return (
        labs.groupBy("test_analytics").agg(F.count("*").alias("n")).orderBy(F.desc("n"))
    )


def flagged_queue(
    labs: DataFrame, classes: Sequence[str] = FLAGGED_CLASSES
) -> DataFrame:
    """Return the lab rows in the given classes, sorted by class and test, with their source document references."""
    return (
        labs.filter(F.col("test_analytics").isin(*classes))
        .select(
            *(
                "id",
                "claim_no",
                "document_id",
                "source_system",
                "test_name_original",
                "test_name_canonical",
            ),
            *(
                "result_value",
                "result_text",
                "unit_canonical",
                "test_analytics",
                "file_gcs_path",
            ),
        )
        .orderBy(
            "test_analytics", "test_name_canonical", "id"
        )  # The id spreads a skewed test across sort partitions.
    )


def dead_letter_log(dead_letters: DataFrame) -> DataFrame:
    """Return all dead-letter records, newest first."""
    return dead_letters.select(
        "id", "created_at", "reason", "file_path", "snippet"
    ).orderBy(F.desc("id"))


def find_unprocessed_files(
    files: DataFrame, claims: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return the folders with pending JSON files and the oldest pending file's landing time.

    A file is pending if it was neither loaded nor rejected. File contents are not read.
    """
    processed_paths = (
        claims.select(F.col("file_gcs_path").alias("file_path"))
        .union(dead_letters.select("file_path"))
        .distinct()
    )
    is_pending = F.isnull("seen")
    return (
        filter_json_files(files)
        .join(processed_paths.withColumn("seen", F.lit(True)), "file_path", "left")
        .groupBy(F.regexp_extract("file_path", "(?s)^(.*)/", 1).alias("prefix"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_pending).alias("pending_files"),
            F.min(F.when(is_pending, F.col("landed_at"))).alias("oldest_landed_at"),
        )
        .filter(F.col("pending_files") > 0)
    )


def with_load_lag(claims: DataFrame) -> DataFrame:
    """Filter to claims with a known landing time and add ``lag_seconds``, the time from landing to load."""
    lag = seconds_between("landed_at", "processed_at")
    return claims.filter(F.isnotnull("landed_at")).withColumn("lag_seconds", lag)


def ingest_lag_percentiles(claims: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 load lag per source, using a mergeable sketch with 0.1% rank error."""
    percentiles = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], 1_000)
    estimates = (
        percentiles[i].alias(f"p{percent}_seconds")
        for i, percent in enumerate((50, 95, 99))
    )
    return (
        with_load_lag(claims)
        .groupBy("source_system")
        .agg(F.count("*").alias("n"), *estimates)
    )
