"""Row builders for each warehouse table, taking documents that have been assigned a disposition.

These read the columns that :func:`chartmill.plans.batch.prepare_batch` stages, so no JSON is parsed again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.arrays import let
from chartmill.functions.ordering import path_sort_key
from chartmill.functions.text import is_null_or_empty, null_to_empty, stable_id
from chartmill.operators.disposition import PROCESSED
from chartmill.operators.fingerprints import (
    BY_SECTION,
    DUPLICATE_REASONS,
    DedupPolicy,
    hash_sections,
)
from chartmill.operators.labs import standardise_lab_lines
from chartmill.operators.medicines import standardise_medications
from chartmill.operators.merge import collapse_updates
from chartmill.rules import RuleSet
from chartmill.sources.schemas import CLAIM_DETAIL_COLUMNS, LINEAGE_COLUMNS

SNIPPET_LENGTH = 500


def claim_id() -> Column:
    """Return a deterministic claim id. Documents without a ``document_id`` all share the same one."""
    return stable_id(F.lit("claim"), F.col("document_id"))


def snippet(text: Column | str) -> Column:
    """Truncate ``text`` to a preview for the reject log."""
    return F.make_valid_utf8(F.substring(null_to_empty(text), 1, SNIPPET_LENGTH))


def add_audit_columns(
    df: DataFrame, record_type: str, loaded_at: datetime
) -> DataFrame:
    """Add ``record_type``, and the load time as both ``processed_at`` and ``ingested_at``."""
    load_time = F.lit(loaded_at)
    return df.withColumns(
        {
            "record_type": F.lit(record_type),
            "processed_at": load_time,
            "ingested_at": load_time,
        }
    )


def processed(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("disposition") == PROCESSED)


def claim_rows(documents: DataFrame, policy: DedupPolicy) -> DataFrame:
    """Return one row per claim id, with the last non-null value of each detail column across its files' kept sections.

    A file's sections are merged within its row. Only files that can share an id are grouped; under the document-id
    rule, those are the files without a ``document_id``.
    """
    last_non_null = (
        f"try_element_at(array_compact(kept.{name}), -1) AS {name}"
        for name in CLAIM_DETAIL_COLUMNS
    )
    claims = (
        processed(documents)
        .withColumns({"id": claim_id(), "kept": _kept("section_details")})
        .selectExpr(
            *(
                "id",
                "file_path AS file_gcs_path",
                "file_order",
                "document_id",
                *LINEAGE_COLUMNS,
            ),
            *("metadetails", "raw_json", "landed_at", *last_non_null),
        )
    )
    may_share_id = (
        is_null_or_empty("document_id") if policy.document_id else F.lit(True)
    )
    merged = collapse_updates(
        claims.filter(may_share_id), "file_order", CLAIM_DETAIL_COLUMNS
    )
    return claims.filter(~may_share_id).unionByName(merged).drop("file_order")


def lab_rows(documents: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the results of all kept lab reports, range-partitioned by document.

    ``source_order`` records each result's position in the source files.
    """
    lines = _explode_kept_lines(documents, "lab_lines")
    order_columns = ("file_order", "section_idx", "item_idx")
    results = standardise_lab_lines(
        lines, rules, order_columns, ("file_gcs_path", *LINEAGE_COLUMNS), in_ranges=True
    )
    source_order = F.struct(
        path_sort_key("file_gcs_path").alias("file_order"),
        "section_idx",
        "item_idx",
        "pair_idx",
    )
    return results.withColumn("source_order", source_order)


def build_medication_rows(documents: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the medications of all kept discharge summaries, range-partitioned by document."""
    lines = _explode_kept_lines(documents, "medication_lines")
    column_aliases = {
        "medication_name": "medicine",
        "medication_dose": "dose",
        "medication_frequency": "frequency",
    }
    medications = standardise_medications(
        lines, rules, order=("file_order", "section_idx"), in_ranges=True
    )
    return medications.withColumns(
        {alias: F.col(source) for alias, source in column_aliases.items()}
    )


def dead_letter_rows(documents: DataFrame) -> DataFrame:
    """Return one row for each file that was rejected entirely or had any sections dropped."""
    first_dropped = F.array_position(
        "fingerprints.section_idx", F.array_min("dropped_sections")
    ).cast("int")
    section_snippet = F.try_element_at("section_snippets", first_dropped)
    return documents.filter(
        F.isnotnull("reason") | (F.col("sections_dropped") > 0)
    ).select(
        *("file_path", "file_order", "document_id", "correlation_id"),
        F.coalesce("reason", F.lit(DUPLICATE_REASONS[BY_SECTION])).alias("reason"),
        F.coalesce(section_snippet, "snippet").alias("snippet"),
    )


def build_file_ledger_rows(documents: DataFrame) -> DataFrame:
    """Return the content hashes that later loads deduplicate against."""
    return processed(documents).select(
        "content_hash", "file_path", "file_order", "document_id"
    )


def build_section_ledger_rows(documents: DataFrame, policy: DedupPolicy) -> DataFrame:
    """Return the section hashes that later loads deduplicate against."""
    sections = hash_sections(
        processed(documents).withColumn("fingerprints", _kept("fingerprints")), policy
    )
    return sections.select(
        "section_hash",
        "file_path",
        "file_order",
        "section_idx",
        "document_id",
        "classifier",
    )


def _kept(array_column: str) -> Column:
    """Filter out entries from dropped sections. A boolean mask avoids searching ``dropped_sections`` for each entry."""

    def build_drop_mask(dropped: Column) -> Column:
        gaps = F.transform(
            dropped,
            lambda position, i: position
            - F.coalesce(F.get(dropped, i - 1) + 1, F.lit(0)),
        )
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True),
            )
        )

    def apply_drop_mask(drop_mask: Column) -> Column:
        return F.filter(
            array_column,
            lambda entry: ~F.get(drop_mask, entry["section_idx"]).eqNullSafe(True),
        )

    return let(let(F.sort_array("dropped_sections"), build_drop_mask), apply_drop_mask)


def _explode_kept_lines(documents: DataFrame, lines_column: str) -> DataFrame:
    file_columns = (
        F.col("file_path").alias("file_gcs_path"),
        "file_order",
        "document_id",
        *LINEAGE_COLUMNS,
    )
    return processed(documents).select(*file_columns, F.inline(_kept(lines_column)))
