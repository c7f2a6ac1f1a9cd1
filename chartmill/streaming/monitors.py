"""Aggregations for monitoring ingestion. Each gives the same result on streaming and batch DataFrames.

None uses a watermark: late rows must still count in their own window, and duplicates must be detected however late
they arrive. The windowed monitors keep one small state row per window. The content register and the unmapped ratio
keep one per distinct file or line; :func:`chartmill.session.create_stateful_session` stores that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.dates import utc_date
from chartmill.functions.ordering import arrival_sort_key
from chartmill.operators.documents import usable, validate_documents
from chartmill.operators.name_matching import resolve_names
from chartmill.reports.operations import with_load_lag
from chartmill.rules import RuleSet

MAX_FAILED_PERCENT = 1
MAX_LAG_SECONDS = 900
MAX_SLOW_PERCENT = 5


def content_register(files: DataFrame) -> DataFrame:
    """Return the first path, first and last arrival times, and copy count per ``content_hash`` of the valid files."""
    return (
        usable(validate_documents(files))
        .groupBy("content_hash")
        .agg(
            F.min_by("file_path", arrival_sort_key()).alias("first_path"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count("*").alias("copies"),
        )
    )


def error_rate_alerts(files: DataFrame) -> DataFrame:
    """Compute the rate of unparseable files per 10-minute ``landed_at`` window, alerting above 1%."""
    files_received = F.col("files_received")
    files_failed = F.col("files_failed")
    return (
        validate_documents(files)
        .groupBy(F.window("landed_at", "10 minutes"))
        .agg(
            F.count("*").alias("files_received"),
            F.count("reason").alias("files_failed"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            files_received,
            files_failed,
            (files_failed / files_received).alias("error_rate"),
            (files_failed * 100 > files_received * MAX_FAILED_PERCENT).alias("alert"),
        )
    )


def lag_alerts(claims: DataFrame) -> DataFrame:
    """Compute load lag per hourly ``processed_at`` window, alerting if the 95th percentile exceeds 15 minutes.

    This is equivalent to more than 5% of the claims being slow, so two counters suffice without a quantile sketch.
    """
    return (
        with_load_lag(claims)
        .groupBy(F.window("processed_at", "1 hour"))
        .agg(
            F.count("*").alias("claims"),
            F.count_if(F.col("lag_seconds") > MAX_LAG_SECONDS).alias("slow_claims"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "claims",
            "slow_claims",
            "max_lag_seconds",
        )
        .withColumn(
            "alert", F.col("slow_claims") * 100 > F.col("claims") * MAX_SLOW_PERCENT
        )
    )


def unmapped_ratio(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Count fuzzy-matched, unmapped and unnamed lab lines per ``source_system`` and ``extracted_date``.

    Lines are deduplicated by ``item_id``, so a redelivered line counts once.
    """
    method_by_column = {
        "fuzzy_lines": "fuzzy",
        "unmapped_lines": "unmapped",
        "nameless_lines": "empty",
    }
    return (
        resolve_names(lines, rules)
        .select(
            "item_id",
            "source_system",
            utc_date("extracted_at").alias("extracted_date"),
            "normalization_method",
        )
        .dropDuplicates(["item_id"])
        .groupBy("source_system", "extracted_date")
        .agg(
            F.count("*").alias("lab_lines"),
            *(
                F.count_if(F.col("normalization_method") == method).alias(name)
                for name, method in method_by_column.items()
            ),
        )
        .withColumn("unmapped_ratio", F.col("unmapped_lines") / F.col("lab_lines"))
    )
