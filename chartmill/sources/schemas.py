"""Schemas of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLAIMS = "claims"
LAB_RESULTS = "lab_results"
MEDICATIONS = "medications"
WIDE_TABLE = "claim_tests_wide"
DEAD_LETTERS = "dead_letters"
QUARANTINE = "quarantine"
FILE_HASHES = "file_hashes"
SECTION_HASHES = "section_hashes"
FILE_OUTCOMES = "file_outcomes"
PENDING_READS = "pending_reads"
RUNS = "runs"
CURRENT_RESULTS = "current_lab_results"

# Maps each fact table to its record type.
RECORD_TYPES = {CLAIMS: "claim", LAB_RESULTS: "lab_result", MEDICATIONS: "medication"}

# Lineage of a fact row, in addition to its document id and source file.
LINEAGE_COLUMNS = (
    "trace_id",
    "correlation_id",
    "source_system",
    "claim_no",
    "nt_code",
    "consumer_client_id",
    "destination_identifier",
)
# Claim attributes extracted from its sections. A later null never overwrites an existing value.
CLAIM_DETAIL_COLUMNS = (
    "patient_name",
    "age",
    "age_text",
    "age_years",
    "gender",
    "uhid",
    "hospital_name",
    "hospital_address",
    "doctor_name",
    "lab_or_hospital_name",
    "bill_date",
    "reports_date",
    "report_date",
    "admission_date",
    "discharge_date",
    "diagnosis",
    "brief_history",
    "general_examinations",
    "recommendations",
    "ward",
    "post_discharge_advice",
    "medicine_injections_investigation",
    "course_during_hospitalisation",
    "basic_info_age",
    "basic_info_bill_date",
)
LAB_RESULT_COLUMNS = (
    "test_name_canonical",
    "test_name_original",
    "result_value",
    "result_text",
    "result_text_original",
    "unit_canonical",
    "unit_original",
    "range_low",
    "range_high",
    "range_text",
    "range_text_original",
    "test_analytics",
    "normalization_method",
    "normalization_confidence",
    "page_no",
)
MEDICATION_COLUMNS = (
    "medicine",
    "medication_name",
    "medication_medicine",
    "dose",
    "frequency",
    "medicine_type",
    "medication_dose",
    "medication_frequency",
)
# Optional file arrival metadata that a load accepts and logs with the file's outcome.
ARRIVAL_COLUMNS = ("landed_at", "attempts", "last_attempt_at")
RUN_COUNTERS = (
    "files_received",
    "files_processed",
    "files_failed",
    "files_duplicate",
    "records_flagged",
)

_FACT_LEADING_COLUMNS = ("id", "document_id", "record_type", "file_gcs_path")
_FACT_TRAILING_COLUMNS = ("processed_at", "ingested_at")

# A column has the same type in every table. Unlisted columns default to string.
_COLUMNS_BY_TYPE = (
    (
        DoubleType(),
        (
            "age_years",
            "result_value",
            "range_low",
            "range_high",
            "normalization_confidence",
        ),
    ),
    (IntegerType(), ("page_no", "section_idx", "item_idx", "pair_idx")),
    (IntegerType(), ("sections_kept", "sections_dropped", "attempts")),
    (LongType(), ("run_id", "item_id", "section_id", *RUN_COUNTERS)),
    (
        DateType(),
        (
            "bill_date",
            "reports_date",
            "report_date",
            "admission_date",
            "discharge_date",
        ),
    ),
    (
        TimestampType(),
        (
            *_FACT_TRAILING_COLUMNS,
            "landed_at",
            "extracted_at",
            "created_at",
            "started_at",
            "finished_at",
        ),
    ),
    (TimestampType(), ("last_attempt_at", "due_at")),
    (BinaryType(), ("content",)),
)
_TYPE_BY_NAME = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE for name in names
}

SERIAL_ID_FIELD = StructField("id", LongType())


def build_schema(*columns: str | StructField) -> StructType:
    """Build a schema from column names, which get their standard types, and explicitly typed fields."""
    return StructType(
        [
            (
                StructField(column, _TYPE_BY_NAME.get(column, StringType()))
                if isinstance(column, str)
                else column
            )
            for column in columns
        ]
    )


SOURCE_ORDER_FIELD = StructField(
    "source_order", build_schema("file_order", "section_idx", "item_idx", "pair_idx")
)

WAREHOUSE_SCHEMAS = {
    CLAIMS: build_schema(
        *_FACT_LEADING_COLUMNS,
        *LINEAGE_COLUMNS,
        *CLAIM_DETAIL_COLUMNS,
        "metadetails",
        "raw_json",
        *_FACT_TRAILING_COLUMNS,
        "landed_at",
    ),
    LAB_RESULTS: build_schema(
        *_FACT_LEADING_COLUMNS,
        *LINEAGE_COLUMNS,
        *LAB_RESULT_COLUMNS,
        *_FACT_TRAILING_COLUMNS,
        SOURCE_ORDER_FIELD,
    ),
    MEDICATIONS: build_schema(
        *_FACT_LEADING_COLUMNS,
        "trace_id",
        "correlation_id",
        "source_system",
        "claim_no",
        *MEDICATION_COLUMNS,
        *_FACT_TRAILING_COLUMNS,
    ),
    DEAD_LETTERS: build_schema(
        SERIAL_ID_FIELD,
        "file_path",
        "document_id",
        "correlation_id",
        "reason",
        "snippet",
        "created_at",
    ),
    QUARANTINE: build_schema("file_path", "reason", "content", "created_at"),
    FILE_HASHES: build_schema("content_hash", "file_path", "document_id", "created_at"),
    SECTION_HASHES: build_schema(
        "section_hash",
        "file_path",
        "section_idx",
        "document_id",
        "classifier",
        "created_at",
    ),
    FILE_OUTCOMES: build_schema(
        *(
            "run_id",
            "file_path",
            "landed_at",
            "document_id",
            "trace_id",
            "correlation_id",
        ),
        *(
            "disposition",
            "reason",
            "sections_kept",
            "sections_dropped",
            "attempts",
            "last_attempt_at",
        ),
    ),
    PENDING_READS: build_schema("file_path", "landed_at", "attempts", "due_at"),
    RUNS: build_schema(
        SERIAL_ID_FIELD, "started_at", "finished_at", *RUN_COUNTERS, "notes"
    ),
}
