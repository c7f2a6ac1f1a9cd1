"""Jobs for searching, auditing and exporting stored claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import new_scratch_path, write_rows
from chartmill.queries.inputs import read_tables
from chartmill.reports import audit, exports
from chartmill.rules import RuleSet
from chartmill.sources.tables import read_table

_FACT_TABLES = ("stored_claims", "stored_labs", "stored_medications")


def search_claims(spark: SparkSession, data_dir: str, text: str = "c_3") -> DataFrame:
    """Return stored claims whose claim number or document id contains ``text``; ``_`` and ``%`` are wildcards."""
    return audit.search_claims(read_table(spark, data_dir, "stored_claims"), text)


SEARCH_CLAIMS_SQL = """
SELECT id, document_id, claim_no, source_system, hospital_name, diagnosis, file_gcs_path
FROM stored_claims
WHERE regexp_matches(claim_no, '(?s)[cC].3') OR regexp_matches(document_id, '(?s)[cC].3')
ORDER BY claim_no NULLS FIRST, id
"""


def inspect_document(
    spark: SparkSession, data_dir: str, document_id: str | None = None
) -> DataFrame:
    """Return all stored records for a document, defaulting to the first with both lab results and medications."""
    tables = read_tables(spark, data_dir, *_FACT_TABLES)
    selected_id = (
        audit.find_first_complete_document(*tables)
        if document_id is None
        else document_id
    )
    return audit.inspect_document(
        *tables, RuleSet.from_folder(spark, data_dir), selected_id
    )


INSPECT_DOCUMENT_SQL = """
WITH chosen AS (
    SELECT min(document_id) AS document_id
    FROM stored_claims
    WHERE document_id IN (SELECT document_id FROM stored_labs)
      AND document_id IN (SELECT document_id FROM stored_medications)
), records AS (
    SELECT 'claim' AS record_type, id, document_id, raw_json FROM stored_claims
    UNION ALL BY NAME
    SELECT 'lab_result' AS record_type, id, document_id, test_name_original, test_name_canonical, result_value,
           result_text, unit_original, unit_canonical, range_text, test_analytics, normalization_method,
           test_name_canonical IN (SELECT test_name FROM test_catalogue) AND row_number() OVER (
               PARTITION BY document_id, test_name_canonical ORDER BY page_no NULLS FIRST, source_order, id
           ) = 1 AS shown
    FROM stored_labs
    UNION ALL BY NAME
    SELECT 'medication' AS record_type, id, document_id, medication_medicine, medicine, dose, frequency
    FROM stored_medications
)
SELECT records.* EXCLUDE (shown), coalesce(shown, false) AS in_wide_row
FROM records JOIN chosen USING (document_id)
"""


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows that cannot be traced to their document or claim, with the reason."""
    return audit.lineage_audit(*read_tables(spark, data_dir, *_FACT_TABLES))


LINEAGE_AUDIT_SQL = """
WITH records AS (
    SELECT 'claim' AS record_type, id, file_gcs_path, document_id FROM stored_claims
    UNION ALL SELECT 'lab_result', id, file_gcs_path, document_id FROM stored_labs
    UNION ALL SELECT 'medication', id, file_gcs_path, document_id FROM stored_medications
)
SELECT record_type, id, 'no_document_id' AS problem, file_gcs_path FROM records WHERE coalesce(document_id, '') = ''
UNION ALL
SELECT record_type, id, 'no_claim', file_gcs_path
FROM records r
WHERE document_id <> '' AND NOT EXISTS (SELECT 1 FROM stored_claims c WHERE c.document_id = r.document_id)
UNION ALL
SELECT 'claim', id, 'no_trace_id', file_gcs_path FROM stored_claims WHERE coalesce(trace_id, '') = ''
UNION ALL
SELECT 'claim', id, 'no_correlation_id', file_gcs_path FROM stored_claims WHERE coalesce(correlation_id, '') = ''
"""


def claim_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise documents, lab results and medications per claim number for claim reviewers."""
    return audit.claim_review_summary(*read_tables(spark, data_dir, *_FACT_TABLES))


CLAIM_REVIEW_SUMMARY_SQL = """
WITH owned AS (
    SELECT DISTINCT claim_no, document_id FROM stored_claims WHERE claim_no <> ''
), results AS (
    SELECT o.claim_no, count(DISTINCT o.document_id) AS documents, count(l.id) AS lab_rows,
           count(*) FILTER (test_analytics <> 'Within Range') AS flagged,
           count(*) FILTER (test_analytics = 'Outlier') AS outliers,
           coalesce(string_agg(DISTINCT test_name_canonical, '; ' ORDER BY test_name_canonical)
                    FILTER (test_analytics = 'Outlier'), '') AS outlier_tests
    FROM owned o LEFT JOIN stored_labs l USING (document_id)
    GROUP BY o.claim_no
), medicines AS (
    SELECT o.claim_no, count(m.id) AS medications, count(DISTINCT medicine) AS distinct_medicines
    FROM owned o LEFT JOIN stored_medications m USING (document_id)
    GROUP BY o.claim_no
)
SELECT * FROM results JOIN medicines USING (claim_no)
"""


def export_tokenised_records(
    spark: SparkSession,
    data_dir: str,
    secret: str = "trial-secret",
    output: str | None = None,
) -> DataFrame:
    """Export all fact records, with names removed and identifiers tokenised, to the new directory ``output``.

    ``output`` defaults to a scratch path. The default ``secret`` is public and is only for trying out the job.
    """
    tokenised_df = exports.build_tokenised_records(
        *read_tables(spark, data_dir, *_FACT_TABLES), secret
    )
    return write_rows(tokenised_df, output or new_scratch_path(spark, "export")).frame
