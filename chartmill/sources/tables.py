"""Read input tables from a data folder with explicit schemas, avoiding schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from chartmill.sources.schemas import (
    DEAD_LETTERS,
    RUNS,
    WAREHOUSE_SCHEMAS,
    build_schema,
)

_SENDER_COLUMNS = ("source_system", "consumer_client_id", "claim_no")
_NOTES_TYPE = ArrayType(StringType())

INPUT_SCHEMAS = {
    "landing_files": build_schema(
        "file_path", "source_folder", "landed_at", "raw_text"
    ),
    "lab_items": build_schema(
        *("item_id", "document_id", *_SENDER_COLUMNS, "page_no"),
        *(
            "test_name",
            "raw_result",
            "raw_unit",
            "raw_range",
            "lab_flag",
            "extracted_at",
            "reviewed_test",
        ),
    ),
    "discharge_sections": build_schema(
        *(
            "section_id",
            "document_id",
            *_SENDER_COLUMNS,
            "patient_name",
            "age",
            "gender",
            "admission_text",
            "discharge_text",
        ),
        *("hospital_name", "doctor_name", "ward", "diagnosis"),
        StructField(
            "medications",
            ArrayType(build_schema("medicine", "dose", "frequency", "medicine_type")),
        ),
        StructField("treatments", _NOTES_TYPE),
        StructField("course", _NOTES_TYPE),
        "extracted_at",
    ),
    "stored_claims": build_schema(
        *(
            "id",
            "document_id",
            "file_gcs_path",
            "trace_id",
            "correlation_id",
            *_SENDER_COLUMNS,
        ),
        *(
            "patient_name",
            "uhid",
            "gender",
            "hospital_name",
            "doctor_name",
            "ward",
            "diagnosis",
        ),
        *(
            "age_years",
            "admission_date",
            "discharge_date",
            "raw_json",
            "landed_at",
            "processed_at",
        ),
    ),
    "stored_labs": build_schema(
        *(
            "id",
            "document_id",
            "file_gcs_path",
            *_SENDER_COLUMNS,
            "test_name_canonical",
            "test_name_original",
        ),
        *(
            "result_value",
            "result_text",
            "unit_canonical",
            "unit_original",
            "range_low",
            "range_high",
            "range_text",
        ),
        *(
            "test_analytics",
            "normalization_method",
            "normalization_confidence",
            "page_no",
        ),
        StructField("source_order", IntegerType()),
        "processed_at",
    ),
    "stored_medications": build_schema(
        *("id", "document_id", "file_gcs_path", "source_system", "claim_no"),
        *(
            "medicine",
            "medication_medicine",
            "dose",
            "frequency",
            "medicine_type",
            "processed_at",
        ),
    ),
    "stored_dead_letters": WAREHOUSE_SCHEMAS[DEAD_LETTERS],
    "stored_runs": WAREHOUSE_SCHEMAS[RUNS],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
