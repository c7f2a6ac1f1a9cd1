"""Updates to individual warehouse tables, each applied to a copy of the stored table and read back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.concurrency import run_concurrently
from chartmill.cluster.scratch import stage
from chartmill.functions.ordering import path_sort_key
from chartmill.operators import wide
from chartmill.operators.discharge import STAY_DETAILS, build_claim_updates
from chartmill.operators.documents import validate_documents
from chartmill.operators.facts import snippet
from chartmill.operators.labs import SOURCE_COLUMNS, standardise_lab_lines
from chartmill.operators.medicines import explode_medications, standardise_medications
from chartmill.plans import sinks
from chartmill.plans.maintenance import reclassify_lab_results
from chartmill.queries.discharge import MAPPED_MEDICINES_CTE
from chartmill.queries.inputs import (
    read_repartitioned,
    read_tables,
    create_temp_warehouse,
)
from chartmill.rules import RuleSet
from chartmill.sources.schemas import (
    CLAIMS,
    DEAD_LETTERS,
    LAB_RESULTS,
    MEDICATIONS,
    QUARANTINE,
    WIDE_TABLE,
)
from chartmill.sources.tables import read_table


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the discharge summaries into the stored claims. Null stay details never overwrite existing values."""
    profiles = RuleSet.from_folder(spark, data_dir).profiles
    updates = build_claim_updates(
        read_repartitioned(spark, data_dir, "discharge_sections"), profiles
    )
    return _merge_with_outcomes(
        CLAIMS, read_table(spark, data_dir, "stored_claims"), updates, STAY_DETAILS
    ).select(
        *(
            "id",
            "document_id",
            "file_gcs_path",
            *SOURCE_COLUMNS,
            "patient_name",
            "uhid",
            "hospital_name",
        ),
        *(
            "doctor_name",
            "ward",
            "diagnosis",
            "age_years",
            "gender",
            "admission_date",
            "discharge_date",
            "outcome",
        ),
    )


def upsert_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the standardised lab lines into the stored lab results."""
    lab_lines = read_repartitioned(spark, data_dir, "lab_items")
    rules = RuleSet.from_folder(spark, data_dir)
    updates = standardise_lab_lines(
        lab_lines, rules, carry=SOURCE_COLUMNS, in_ranges=True
    )
    return _merge_with_outcomes(
        LAB_RESULTS, read_table(spark, data_dir, "stored_labs"), updates
    ).select(
        *(
            "id",
            "document_id",
            "file_gcs_path",
            "source_system",
            "claim_no",
            "test_name_canonical",
        ),
        *(
            "test_name_original",
            "result_value",
            "result_text",
            "unit_canonical",
            "unit_original",
        ),
        *(
            "range_low",
            "range_high",
            "range_text",
            "test_analytics",
            "normalization_method",
            "page_no",
            "outcome",
        ),
    )


def upsert_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the medications from the discharge summaries into the stored medications."""
    summaries = read_repartitioned(spark, data_dir, "discharge_sections")
    medication_lines = explode_medications(
        summaries.select(
            "section_id", "document_id", "source_system", "claim_no", "medications"
        )
    )
    updates = standardise_medications(
        medication_lines, RuleSet.from_folder(spark, data_dir), order=["section_id"]
    )
    return _merge_with_outcomes(
        MEDICATIONS, read_table(spark, data_dir, "stored_medications"), updates
    ).select(
        *("id", "document_id", "file_gcs_path", "source_system", "claim_no"),
        *(
            "medicine",
            "medication_medicine",
            "dose",
            "frequency",
            "medicine_type",
            "outcome",
        ),
    )


UPSERT_MEDICATIONS_SQL = f"""
WITH {MAPPED_MEDICINES_CTE}, incoming AS (
    SELECT sha256(concat(document_id, '|med|', med_idx, '|', medication_medicine)) AS id, *
    FROM mapped
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY section_id DESC) = 1
)
SELECT id, document_id, file_gcs_path, source_system, claim_no, medicine, medication_medicine, dose, frequency,
       medicine_type, coalesce(outcome, 'inserted') AS outcome
FROM incoming LEFT JOIN (SELECT id, file_gcs_path, 'updated' AS outcome FROM stored_medications) USING (id)
UNION ALL
SELECT id, document_id, file_gcs_path, source_system, claim_no, medicine, medication_medicine, dose, frequency,
       medicine_type, 'kept'
FROM stored_medications ANTI JOIN incoming USING (id)
"""


def dead_letter_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unparseable landing files to the stored dead letters; ``is_new`` marks the appended rows."""
    rejects = _read_unparseable_files(spark, data_dir).select(
        "file_path",
        "reason",
        path_sort_key().alias("file_order"),
        snippet("file_text").alias("snippet"),
    )
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as tx:
        stored_df = read_table(spark, data_dir, "stored_dead_letters")
        staged, append_result = run_concurrently(
            spark,
            lambda: stage(rejects, "rejects"),
            lambda: tx.append(DEAD_LETTERS, stored_df, last_id=F.max("id")),
        )
        sinks.append_dead_letters(
            tx, staged.frame, staged.count, datetime.now(timezone.utc)
        )
    is_new = (F.col("id") > (append_result.totals["last_id"] or 0)).alias("is_new")
    return warehouse.read(DEAD_LETTERS).select(
        "file_path", "reason", "document_id", "correlation_id", "snippet", is_new
    )


def quarantine_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a complete, unmodified copy of every unparseable landing file."""
    failed_files = _read_unparseable_files(spark, data_dir).withColumn(
        "content", F.col("raw_text").cast("binary")
    )
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as tx:
        sinks.quarantine(tx, failed_files, datetime.now(timezone.utc))
    return warehouse.read(QUARANTINE).select(
        "file_path",
        "reason",
        F.col("content").cast("string").alias("raw_text"),
        F.length("content").cast("bigint").alias("size_bytes"),
    )


def reclassify_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the stored lab results using the current reference ranges; return the rows that changed."""
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as tx:
        tx.replace(LAB_RESULTS, read_table(spark, data_dir, "stored_labs"))
    changed_df = reclassify_lab_results(warehouse, RuleSet.from_folder(spark, data_dir))
    new_class = F.col("test_analytics").alias("new_class")
    return changed_df.select(
        "id",
        "document_id",
        "test_name_canonical",
        "result_value",
        "old_class",
        new_class,
    )


RECLASSIFY_STORED_RESULTS_SQL = """
SELECT id, document_id, test_name_canonical, result_value, test_analytics AS old_class,
       CASE WHEN result_value < outlier_low OR result_value > outlier_high THEN 'Outlier'
            WHEN result_value < coalesce(low, range_low) THEN 'Below Range'
            WHEN result_value > coalesce(high, range_high) THEN 'Above Range'
            ELSE 'Within Range' END AS new_class
FROM stored_labs JOIN test_catalogue ON test_name = test_name_canonical
WHERE result_value IS NOT NULL AND value_type IS DISTINCT FROM 'qualitative'
  AND test_analytics NOT IN ('Invalid', new_class)
"""


def first_result_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first stored result for each document and catalogue test, as used in the wide table."""
    test_names = RuleSet.from_folder(spark, data_dir).test_names
    return wide.first_result_per_test(
        read_table(spark, data_dir, "stored_labs"), test_names
    )


FIRST_RESULT_PER_TEST_SQL = """
SELECT document_id, test_name_canonical, id, page_no, result_value, result_text, range_text, unit_canonical,
       test_analytics, count(*) OVER (PARTITION BY document_id, test_name_canonical) AS candidates
FROM stored_labs
WHERE document_id IS NOT NULL AND test_name_canonical IN (SELECT test_name FROM test_catalogue)
QUALIFY row_number() OVER (
    PARTITION BY document_id, test_name_canonical ORDER BY page_no NULLS FIRST, source_order, id
) = 1
"""


def claim_tests_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per stored claim, with name, result, range, unit and class columns for each catalogue test."""
    claims, labs = read_tables(spark, data_dir, "stored_claims", "stored_labs")
    return wide.build_wide_table(
        claims, labs, RuleSet.from_folder(spark, data_dir).test_names
    ).drop("claim_id")


def wide_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table for numeric tests, evolve its schema to cover all tests, and count non-nulls per column."""
    claims, labs = read_tables(spark, data_dir, "stored_claims", "stored_labs")
    rules = RuleSet.from_folder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    numeric_tests = [
        test["test_name"] for test in rules.tests if test["value_type"] == "numeric"
    ]
    versions = []
    for test_names in (numeric_tests, rules.test_names):
        with warehouse.transaction() as tx:
            tx.replace(WIDE_TABLE, wide.build_wide_table(claims, labs, test_names))
        versions.append(sinks.read_wide_table(warehouse.snapshot()))
    before_df, after_df = versions
    is_new = (~F.col("column_name").isin(before_df.columns)).alias("is_new")
    return wide.count_filled_rows(after_df).select(
        "column_name", is_new, "filled_rows", "table_rows"
    )


def _merge_with_outcomes(
    table: str,
    stored_df: DataFrame,
    updates: DataFrame,
    keep_when_null: Sequence[str] = (),
) -> DataFrame:
    """Merge the updates and return the full table with each row's ``outcome``: inserted, updated or kept."""
    warehouse = create_temp_warehouse(stored_df.sparkSession)
    source_df = updates.select(
        *(name for name in updates.columns if name in stored_df.columns)
    )
    target_df = stored_df.withColumn("outcome", F.lit("kept"))
    with warehouse.transaction() as tx:
        staged, _ = run_concurrently(
            tx.spark,
            lambda: stage(source_df, "updates"),
            lambda: tx.replace(table, target_df),
        )
        sinks.merge_into(tx, table, staged.frame, staged.count, keep_when_null)
    return warehouse.read(table)


def _read_unparseable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_documents(
        read_repartitioned(spark, data_dir, "landing_files")
    ).filter(F.isnotnull("reason"))
