"""Jobs that apply deduplication rules to landing files, individually or combined, and compare policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import stage
from chartmill.operators import duplicates
from chartmill.operators.disposition import (
    compare_policies,
    assign_dispositions,
    run_counters,
)
from chartmill.operators.documents import parse_documents, usable, validate_documents
from chartmill.operators.fingerprints import STANDARD_POLICY, DedupPolicy
from chartmill.plans.batch import stage_documents
from chartmill.queries.inputs import read_repartitioned
from chartmill.rules import RuleSet
from chartmill.sources.tables import read_table

COMPARED_POLICIES = {
    "standard": STANDARD_POLICY,
    "no_file_content": DedupPolicy(file_content=False),
    "no_document_id": DedupPolicy(document_id=False),
    "no_section": DedupPolicy(sections=False),
    "section_per_document": DedupPolicy(
        section_fields=(*STANDARD_POLICY.section_fields, "document_id")
    ),
}


def dedup_file_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid files whose content duplicates a file earlier in path order."""
    valid_df = usable(
        validate_documents(read_repartitioned(spark, data_dir, "landing_files"))
    )
    return duplicates.find_duplicate_contents(
        stage(valid_df.select("file_path", "content_hash"), "hashes").frame
    )


def dedup_document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid files whose document id is already stored or appears in a file earlier in path order."""
    profiles = RuleSet.from_folder(spark, data_dir).profiles
    valid_df = usable(
        parse_documents(read_repartitioned(spark, data_dir, "landing_files"), profiles)
    )
    document_ids_df = stage(valid_df.select("file_path", "document_id"), "ids").frame
    return duplicates.find_duplicate_document_ids(
        document_ids_df, read_table(spark, data_dir, "stored_claims")
    )


def dedup_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each section and flag duplicates of an earlier section with the same claim number."""
    return duplicates.find_duplicate_sections(
        _read_fingerprinted_documents(spark, data_dir)
    )


def file_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's disposition in an initial load: processed, failed or duplicate."""
    dispositions_df = assign_dispositions(
        _read_fingerprinted_documents(spark, data_dir)
    )
    return dispositions_df.select(
        "file_path", "disposition", "reason", "sections_kept", "sections_dropped"
    )


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file counters that an initial load would log, without loading any data."""
    counters = (count.alias(name) for name, count in run_counters().items())
    return assign_dispositions(_read_fingerprinted_documents(spark, data_dir)).agg(
        *counters
    )


def dedup_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what an initial load retains with each dedup rule disabled in turn, or with a per-document section key."""
    return compare_policies(
        _read_fingerprinted_documents(spark, data_dir), COMPARED_POLICIES
    )


def resend_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid file to a group of related documents: exact duplicates, resubmissions and overlapping files."""
    return duplicates.group_related_documents(
        _read_fingerprinted_documents(spark, data_dir)
    )


def _read_fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = RuleSet.from_folder(spark, data_dir).profiles
    return stage_documents(
        read_repartitioned(spark, data_dir, "landing_files"), profiles
    ).frame
