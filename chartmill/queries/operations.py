"""Operations dashboard queries over the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartmill.operators.classification import FLAGGED_CLASSES
from chartmill.queries.inputs import read_tables
from chartmill.reports import operations
from chartmill.sources.tables import read_table


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of loaded, flagged and rejected rows."""
    table_names = (
        "stored_claims",
        "stored_labs",
        "stored_medications",
        "stored_dead_letters",
    )
    return operations.warehouse_totals(*read_tables(spark, data_dir, *table_names))


WAREHOUSE_TOTALS_SQL = """
WITH stored AS (
    SELECT 'claim' AS kind FROM stored_claims
    UNION ALL BY NAME SELECT 'lab' AS kind, test_analytics FROM stored_labs
    UNION ALL BY NAME SELECT 'medication' AS kind FROM stored_medications
    UNION ALL BY NAME SELECT 'reject' AS kind FROM stored_dead_letters
)
SELECT count(*) FILTER (kind = 'claim') AS claims,
       count(*) FILTER (kind = 'lab') AS lab_rows,
       count(*) FILTER (kind = 'medication') AS medications,
       count(*) FILTER (test_analytics IN ('Outlier', 'Above Range', 'Below Range', 'Invalid')) AS flagged,
       count(*) FILTER (kind = 'reject') AS dead_letter_rows
FROM stored
"""


def flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lab results that are flagged for manual review."""
    return operations.count_flagged_results(read_table(spark, data_dir, "stored_labs"))


FLAGGED_COUNT_SQL = """
SELECT count(*) FILTER (test_analytics IN ('Outlier', 'Above Range', 'Below Range', 'Invalid')) AS records_flagged
FROM stored_labs
"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent ingestion runs."""
    return operations.recent_runs(read_table(spark, data_dir, "stored_runs"))


RECENT_RUNS_SQL = """
SELECT * FROM stored_runs ORDER BY id DESC LIMIT 10
"""


def last_productive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run that processed at least one file, among the ten most recent runs."""
    return operations.last_productive_run(read_table(spark, data_dir, "stored_runs"))


LAST_PRODUCTIVE_RUN_SQL = """
SELECT id, files_processed, files_received
FROM (SELECT * FROM stored_runs ORDER BY id DESC LIMIT 10)
WHERE files_processed > 0
ORDER BY id DESC LIMIT 1
"""


def claims_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored claims per source system."""
    return operations.claims_by_source(read_table(spark, data_dir, "stored_claims"))


CLAIMS_BY_SOURCE_SQL = """
SELECT source_system, count(*) AS claims FROM stored_claims GROUP BY ALL
"""


def classification_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lab results per classification."""
    return operations.classification_mix(read_table(spark, data_dir, "stored_labs"))


CLASSIFICATION_MIX_SQL = """
SELECT test_analytics, count(*) AS n FROM stored_labs GROUP BY ALL ORDER BY n DESC
"""


def flagged_queue(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = FLAGGED_CLASSES
) -> DataFrame:
    """Return the stored lab results with the given classifications, in review order."""
    return operations.flagged_queue(read_table(spark, data_dir, "stored_labs"), classes)


FLAGGED_QUEUE_SQL = """
SELECT id, claim_no, document_id, source_system, test_name_original, test_name_canonical,
       result_value, result_text, unit_canonical, test_analytics, file_gcs_path
FROM stored_labs
WHERE test_analytics IN ('Outlier', 'Above Range', 'Below Range', 'Invalid')
ORDER BY test_analytics, test_name_canonical NULLS FIRST, id
"""


def dead_letter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored dead letters, newest first."""
    return operations.dead_letter_log(
        read_table(spark, data_dir, "stored_dead_letters")
    )


DEAD_LETTER_LOG_SQL = """
SELECT id, created_at, reason, file_path, snippet FROM stored_dead_letters ORDER BY id DESC
"""


def sweep_unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing folders that contain unprocessed files."""
    table_names = ("landing_files", "stored_claims", "stored_dead_letters")
    return operations.find_unprocessed_files(
        *read_tables(spark, data_dir, *table_names)
    )


SWEEP_UNPROCESSED_FILES_SQL = """
WITH files AS (
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS prefix, landed_at,
           file_path NOT IN (SELECT file_gcs_path FROM stored_claims)
               AND file_path NOT IN (SELECT file_path FROM stored_dead_letters) AS pending
    FROM landing_files
    WHERE ends_with(file_path, '.json')
)
SELECT prefix, count(*) AS files, count(*) FILTER (pending) AS pending_files,
       min(landed_at) FILTER (pending) AS oldest_landed_at
FROM files
GROUP BY prefix
HAVING bool_or(pending)
"""


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical and worst-case ingestion lag for each source."""
    return operations.ingest_lag_percentiles(
        read_table(spark, data_dir, "stored_claims")
    )
