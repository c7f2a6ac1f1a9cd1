"""Standalone jobs for each step of ingesting and parsing landing files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_scratch_path
from chartmill.functions.ordering import path_sort_key
from chartmill.functions.text import normalize_newlines
from chartmill.operators import documents, sections
from chartmill.operators.ranking import with_rank
from chartmill.queries.inputs import read_repartitioned
from chartmill.reports.layouts import profile_json_fields
from chartmill.rules import RuleSet, SourceProfiles
from chartmill.sources.landing import (
    list_landing_folder,
    read_listed_files,
    write_landing_folder,
)


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing files to a new directory, then list its JSON files, rank them by path and read them."""
    landing_dir = new_scratch_path(spark, "landing")
    write_landing_folder(
        read_repartitioned(spark, data_dir, "landing_files"), landing_dir
    )
    listing = list_landing_folder(
        spark, landing_dir, lambda df: with_rank(df, "path_rank", path_sort_key())
    )
    files_df = read_listed_files(listing, landing_dir)
    return files_df.select(
        "file_path",
        "path_rank",
        "size_bytes",
        normalize_newlines(F.col("raw_text")).alias("file_text"),
    )


SCAN_JSON_FILES_SQL = r"""
SELECT file_path, row_number() OVER (ORDER BY string_split(file_path, '/')) AS path_rank,
       strlen(raw_text) AS size_bytes, regexp_replace(raw_text, '\r\n?', chr(10), 'g') AS file_text
FROM landing_files
WHERE ends_with(file_path, '.json')
"""


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON file's content hash and, for invalid files, the rejection reason."""
    validated_df = documents.validate_documents(
        read_repartitioned(spark, data_dir, "landing_files")
    )
    return validated_df.select("file_path", "reason", "content_hash")


def source_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths sent by each source: data types, frequency, and when each was first and last seen."""
    return profile_json_fields(read_repartitioned(spark, data_dir, "landing_files"))


def metadata_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last value of each metadata key in each valid file."""
    parsed_df, _ = _read_parsed_documents(spark, data_dir)
    metadata_df = parsed_df.select(
        "file_path", F.explode_outer("default_metadata").alias("meta_key", "meta_value")
    )
    return metadata_df.filter(F.isnotnull("meta_key"))


def assign_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's declared source, its assigned profile and that profile's main settings."""
    parsed_df, profiles = _read_parsed_documents(spark, data_dir)
    settings = {
        "trace_path": "envelope.trace_id",
        "sections_path": "envelope.response_details",
        "claim_key": "meta_keys.claim_no",
        "name_field": "test_fields.test_name",
        "unit_field": "test_fields.raw_unit",
    }
    return parsed_df.select(
        *("file_path", "declared_source", "profile_name"),
        *(profiles.switch(setting).alias(name) for name, setting in settings.items()),
        profiles.switch("date_formats", lambda formats: F.lit("|".join(formats))).alias(
            "date_formats"
        ),
    )


def extract_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trace, document, source and claim identifiers from each valid file."""
    parsed_df, _ = _read_parsed_documents(spark, data_dir)
    return parsed_df.select(
        "file_path",
        *documents.ENVELOPE_COLUMNS,
        "source_system",
        *documents.METADATA_COLUMNS,
    )


def explode_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid files into one row per section, with the section's target fact table."""
    parsed_df, profiles = _read_parsed_documents(spark, data_dir)
    exploded_sections = F.inline(
        sections.section_list(profiles, "map<string, struct<>>")
    )
    routed_df = sections.route_sections(
        parsed_df.select("file_path", "profile_name", exploded_sections), profiles
    )
    field_count = F.coalesce(F.array_size(F.map_keys("body")), F.lit(0)).alias(
        "body_members"
    )
    return routed_df.select(
        "file_path",
        "section_idx",
        "classifier",
        "feeds",
        "section_status",
        "error_message",
        field_count,
    )


def route_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sections by source, classifier and target table, which exposes section types that are not routed."""
    parsed_df, profiles = _read_parsed_documents(spark, data_dir)
    sections_df = parsed_df.select(
        "source_system", "profile_name", F.inline(sections.section_list(profiles))
    )
    routed_df = sections.route_sections(sections_df, profiles)
    return routed_df.groupBy("source_system", "classifier", "feeds").agg(
        F.count("*").alias("sections")
    )


def explode_lab_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode lab reports into one row per raw lab line."""
    parsed_df, profiles = _read_parsed_documents(spark, data_dir)
    return _explode_elements(parsed_df, sections.lab_lines(profiles))


def lab_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised patient and report details for each lab report."""
    parsed_df, profiles = _read_parsed_documents(spark, data_dir)
    details_df = _explode_elements(
        parsed_df, sections.section_details(profiles, (sections.LAB_REPORT,))
    )
    return details_df.select("file_path", "section_idx", *sections.LAB_REPORT_DETAILS)


def discharge_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised patient, hospital stay and narrative details for each discharge summary."""
    parsed_df, profiles = _read_parsed_documents(spark, data_dir)
    details_df = _explode_elements(
        parsed_df, sections.section_details(profiles, (sections.DISCHARGE_SUMMARY,))
    )
    return details_df.select("file_path", "section_idx", *sections.DISCHARGE_DETAILS)


def _read_parsed_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SourceProfiles]:
    files_df = read_repartitioned(spark, data_dir, "landing_files")
    profiles = RuleSet.from_folder(spark, data_dir).profiles
    return documents.usable(documents.parse_documents(files_df, profiles)), profiles


def _explode_elements(parsed_df: DataFrame, array_column: Column) -> DataFrame:
    return parsed_df.select("file_path", F.inline(array_column))
