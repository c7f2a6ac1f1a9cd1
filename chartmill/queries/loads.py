"""End-to-end loads of the landing files: initial, replayed, incremental, restarted, and into existing tables."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_scratch_path
from chartmill.operators.classification import is_flagged
from chartmill.operators.disposition import run_counters
from chartmill.operators.fingerprints import BY_SECTION, DUPLICATE_REASONS
from chartmill.operators.summaries import combine_counts
from chartmill.operators.wide import unpivot_wide_table
from chartmill.plans import maintenance
from chartmill.plans.drills import ingest_and_abort
from chartmill.plans.history import read_known_keys
from chartmill.plans.ingest import build_tables, ingest_files, ingest_folder
from chartmill.plans.run_log import Run
from chartmill.plans.sinks import read_wide_table
from chartmill.queries.inputs import read_repartitioned, create_temp_warehouse
from chartmill.reports.operations import count_rows
from chartmill.rules import RuleSet
from chartmill.sources import schemas
from chartmill.sources.landing import write_landing_folder
from chartmill.sources.tables import read_table
from chartmill.sources.warehouse import Snapshot, Warehouse

LOAD_TIME = datetime(2026, 5, 4, tzinfo=timezone.utc)
DAILY_CUTOFFS = (
    datetime(2026, 5, 2, tzinfo=timezone.utc),
    datetime(2026, 5, 3, tzinfo=timezone.utc),
)

# Map each warehouse table to the input table that holds its history, and to its row count column name.
STORED_TABLES = {
    schemas.CLAIMS: "stored_claims",
    schemas.LAB_RESULTS: "stored_labs",
    schemas.MEDICATIONS: "stored_medications",
    schemas.DEAD_LETTERS: "stored_dead_letters",
    schemas.RUNS: "stored_runs",
}
COUNT_COLUMN_NAMES = {
    schemas.CLAIMS: "claims",
    schemas.LAB_RESULTS: "lab_rows",
    schemas.MEDICATIONS: "medications",
    schemas.WIDE_TABLE: "wide_rows",
    schemas.DEAD_LETTERS: "dead_letter_rows",
    schemas.FILE_HASHES: "file_hashes",
    schemas.SECTION_HASHES: "section_hashes",
}
OUTCOME_COLUMNS = ("disposition", "reason", "sections_kept")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing files to a folder, ingest it into an empty warehouse, and count the rows written."""
    landing_dir = new_scratch_path(spark, "landing")
    warehouse = create_temp_warehouse(spark)
    write_landing_folder(
        read_repartitioned(spark, data_dir, "landing_files"), landing_dir
    )
    run = ingest_folder(
        spark, landing_dir, RuleSet.from_folder(spark, data_dir), warehouse.root
    )
    return _build_run_report(warehouse.snapshot(), run).drop("run_id")


def ingest_claims(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return the claims table after an initial load."""
    return (
        _run_initial_load(spark, data_dir, loaded_at, schemas.CLAIMS)
        .read(schemas.CLAIMS)
        .drop("landed_at")
    )


def ingest_lab_results(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return the lab results table after an initial load."""
    return (
        _run_initial_load(spark, data_dir, loaded_at, schemas.LAB_RESULTS)
        .read(schemas.LAB_RESULTS)
        .drop("source_order")
    )


def ingest_medications(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return the medications table after an initial load."""
    return _run_initial_load(spark, data_dir, loaded_at, schemas.MEDICATIONS).read(
        schemas.MEDICATIONS
    )


def ingest_dead_letters(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return the dead letters of an initial load, with file and duplicate-section snippets in separate columns."""
    is_duplicate_section = F.col("reason") == DUPLICATE_REASONS[BY_SECTION]
    dead_letters = _run_initial_load(
        spark, data_dir, loaded_at, schemas.DEAD_LETTERS
    ).read(schemas.DEAD_LETTERS)
    return dead_letters.select(
        *("file_path", "reason", "document_id", "correlation_id"),
        F.when(~is_duplicate_section, F.col("snippet")).alias("snippet"),
        F.when(is_duplicate_section, F.col("snippet")).alias("section_snippet"),
        "created_at",
    )


def ingest_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after an initial load, unpivoted to one row per claim and reported test."""
    snapshot = _run_initial_load(
        spark,
        data_dir,
        LOAD_TIME,
        schemas.CLAIMS,
        schemas.LAB_RESULTS,
        schemas.WIDE_TABLE,
    )
    return unpivot_wide_table(
        read_wide_table(snapshot), RuleSet.from_folder(spark, data_dir).test_names
    )


def hash_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the file and section hash tables after an initial load."""
    snapshot = _run_initial_load(
        spark, data_dir, LOAD_TIME, schemas.FILE_HASHES, schemas.SECTION_HASHES
    )
    file_hashes = snapshot.read(schemas.FILE_HASHES).withColumns(
        {"ledger": F.lit("file"), "section_idx": F.lit(-1)}
    )
    section_hashes = snapshot.read(schemas.SECTION_HASHES).withColumn(
        "ledger", F.lit("section")
    )
    return file_hashes.unionByName(section_hashes, allowMissingColumns=True).select(
        "ledger",
        "file_path",
        "section_idx",
        "document_id",
        "classifier",
        "content_hash",
        "section_hash",
    )


def ingest_replay(spark: SparkSession, data_dir: str, num_runs: int = 3) -> DataFrame:
    """Ingest the same files repeatedly and count rows after each run, to show that fact loading is idempotent."""
    files, rules, warehouse = _start(spark, data_dir)
    reports = []
    for _ in range(num_runs):
        run = ingest_files(files, rules, warehouse)
        reports.append(_build_run_report(warehouse.snapshot(), run, schemas.WIDE_TABLE))
    return (
        reduce(DataFrame.union, reports)
        .selectExpr("int(run_id) AS run_no", "*")
        .drop("run_id")
    )


def ingest_incremental(
    spark: SparkSession, data_dir: str, cutoffs: tuple[datetime, ...] = DAILY_CUTOFFS
) -> DataFrame:
    """Ingest the files in one run per landing day; return each file's run, outcome and current fact row counts."""
    pending_files, rules, warehouse = _start(spark, data_dir)
    for cutoff in cutoffs:
        ingest_files(
            pending_files.filter(F.col("landed_at") < cutoff), rules, warehouse
        )
        pending_files = pending_files.filter(F.col("landed_at") >= cutoff)
    ingest_files(pending_files, rules, warehouse)
    outcomes = get_outcomes_with_fact_counts(
        warehouse.snapshot(), schemas.LAB_RESULTS, schemas.MEDICATIONS
    )
    run_no = F.col("run_id").cast("int").alias("run_no")
    return outcomes.select(
        "file_path", run_no, *OUTCOME_COLUMNS, "lab_rows", "medications"
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = DAILY_CUTOFFS[0]
) -> DataFrame:
    """Ingest one day, abort the load of the remaining files between writes, then retry; return row counts per claim."""
    files, rules, warehouse = _start(spark, data_dir)
    later_files = files.filter(F.col("landed_at") >= cutoff)
    ingest_files(files.filter(F.col("landed_at") < cutoff), rules, warehouse)
    ingest_and_abort(later_files, rules, warehouse)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    ingest_files(later_files, rules, reopened_warehouse)

    snapshot = reopened_warehouse.snapshot()
    flagged = _rows_per_file(
        snapshot.read(schemas.LAB_RESULTS).filter(is_flagged()), "flagged"
    )
    counts = [
        _rows_per_file(snapshot.read(table), COUNT_COLUMN_NAMES[table])
        for table in (schemas.LAB_RESULTS, schemas.MEDICATIONS, schemas.DEAD_LETTERS)
    ]
    file_counts = combine_counts(flagged, *counts, keys=["file_path"])
    claims = snapshot.read(schemas.CLAIMS).join(
        file_counts, F.col("file_gcs_path") == F.col("file_path"), "left"
    )
    return claims.select(
        "id",
        "document_id",
        "claim_no",
        "file_gcs_path",
        "lab_rows",
        "flagged",
        "medications",
        "dead_letter_rows",
    ).fillna(0)


def ingest_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files into a copy of the stored tables; return the run's counters and the new totals."""
    files, rules, warehouse = _start(spark, data_dir, *STORED_TABLES)
    run = ingest_files(files, rules, warehouse)
    return _build_run_report(
        warehouse.snapshot(), run, schemas.FILE_HASHES, schemas.SECTION_HASHES
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files into empty tables and return the stored run log with the new run appended."""
    files, rules, warehouse = _start(spark, data_dir, schemas.RUNS)
    ingest_files(files, rules, warehouse)
    return warehouse.read(schemas.RUNS)


def reprocess_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest redelivered dead-letter files into a copy of the stored tables; return their outcomes."""
    files, rules, warehouse = _start(
        spark, data_dir, *(table for table in STORED_TABLES if table != schemas.RUNS)
    )
    old_reasons = maintenance.get_latest_reject_reasons(
        warehouse.read(schemas.DEAD_LETTERS)
    )
    maintenance.reprocess_dead_letters(files, rules, warehouse)
    outcomes = warehouse.read(schemas.FILE_OUTCOMES).join(old_reasons, "file_path")
    return outcomes.select("file_path", "old_reason", *OUTCOME_COLUMNS, "document_id")


def scan_dedup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication keys of the stored claims, each with the reject reason a matching file would get."""
    _, _, warehouse = _start(spark, data_dir, schemas.CLAIMS)
    reason = F.get(F.lit(list(DUPLICATE_REASONS)), "rule").alias("reason")
    return (
        read_known_keys(warehouse.snapshot())
        .select(reason, F.col("key").alias("known_key"))
        .distinct()
    )


def get_outcomes_with_fact_counts(snapshot: Snapshot, *fact_tables: str) -> DataFrame:
    """Return each file's logged outcome with its current row count in each fact table."""
    counts = (
        _rows_per_file(snapshot.read(table), COUNT_COLUMN_NAMES[table])
        for table in fact_tables
    )
    fact_counts = combine_counts(*counts, keys=["file_path"])
    return (
        snapshot.read(schemas.FILE_OUTCOMES)
        .join(fact_counts, "file_path", "left")
        .fillna(0)
    )


def _start(
    spark: SparkSession, data_dir: str, *history: str
) -> tuple[DataFrame, RuleSet, Warehouse]:
    """Return the landing files, the rules, and a new warehouse seeded with the stored tables named in ``history``."""
    rules = RuleSet.from_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    if history:
        stored_dfs = {
            table: read_table(spark, data_dir, STORED_TABLES[table])
            for table in history
        }
        maintenance.import_history(warehouse, stored_dfs, rules)
    return read_repartitioned(spark, data_dir, "landing_files"), rules, warehouse


def _run_initial_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime, *tables: str
) -> Snapshot:
    files, rules, warehouse = _start(spark, data_dir)
    build_tables(files, rules, warehouse, tables, loaded_at)
    return warehouse.snapshot()


def _build_run_report(snapshot: Snapshot, run: Run, *excluded_tables: str) -> DataFrame:
    """Combine a run's logged counters with the table row counts, all read back from storage."""
    run_df = snapshot.read(schemas.RUNS).filter(F.col("id") == run.id)
    counts = (
        count_rows(snapshot.read(table), name)
        for table, name in COUNT_COLUMN_NAMES.items()
        if table not in excluded_tables
    )
    return combine_counts(
        run_df.select(F.col("id").alias("run_id"), *run_counters(), "records_flagged"),
        *counts,
    )


def _rows_per_file(df: DataFrame, count_column: str) -> DataFrame:
    return df.withColumnRenamed("file_gcs_path", "file_path").select(
        "file_path", F.lit(1).alias(count_column)
    )
