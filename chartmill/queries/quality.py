"""Data quality queries by source, clinic and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import stage
from chartmill.operators.labs import standardise_lab_lines
from chartmill.operators.slips import find_misaligned_results
from chartmill.queries.inputs import read_repartitioned, read_tables
from chartmill.reports import quality, results
from chartmill.rules import RuleSet
from chartmill.sources.tables import read_table


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's document count, duplicate count, and rates of invalid and unmapped results."""
    return quality.source_quality(
        *read_tables(
            spark, data_dir, "stored_claims", "stored_labs", "stored_dead_letters"
        )
    )


SOURCE_QUALITY_SQL = """
WITH events AS (
    SELECT c.source_system, count(DISTINCT d.id) AS duplicate_events
    FROM stored_claims c
    LEFT JOIN stored_dead_letters d ON d.document_id = c.document_id AND d.reason ILIKE 'duplicate%'
    GROUP BY ALL
), results AS (
    SELECT c.source_system, count(DISTINCT c.document_id) AS claims, count(l.id) AS lab_rows,
           count(*) FILTER (l.test_analytics = 'Invalid') AS invalid_results,
           count(*) FILTER (l.test_name_canonical = 'UNMAPPED') AS unmapped_tests
    FROM stored_claims c LEFT JOIN stored_labs l USING (document_id)
    GROUP BY ALL
)
SELECT source_system, claims, duplicate_events, invalid_results, unmapped_tests, lab_rows,
       unmapped_tests / greatest(lab_rows, 1) AS unmapped_rate,
       invalid_results / greatest(lab_rows, 1) AS invalid_rate
FROM results JOIN events USING (source_system)
"""


def duplicate_events_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate deliveries of stored documents per source, by duplicate type."""
    return quality.duplicate_events_by_source(
        *read_tables(spark, data_dir, "stored_claims", "stored_dead_letters")
    )


DUPLICATE_EVENTS_BY_SOURCE_SQL = """
SELECT c.source_system, count(DISTINCT d.id) AS duplicate_events,
       count(DISTINCT d.id) FILTER (d.reason = 'duplicate_file_content') AS file_events,
       count(DISTINCT d.id) FILTER (d.reason = 'duplicate_document_id') AS document_events,
       count(DISTINCT d.id) FILTER (d.reason = 'duplicate_section') AS section_events
FROM stored_claims c
LEFT JOIN stored_dead_letters d ON d.document_id = c.document_id AND d.reason ILIKE 'duplicate%'
GROUP BY ALL
"""


def alias_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source against the 98% mapping coverage target, per 30-day period since its first stored result."""
    return quality.alias_coverage(read_table(spark, data_dir, "stored_labs"))


ALIAS_COVERAGE_SQL = """
WITH days AS (
    SELECT source_system, test_name_canonical, make_timestamp(epoch_us(processed_at))::DATE AS day FROM stored_labs
), dated AS (
    SELECT *, min(day) OVER (PARTITION BY source_system) AS first_day FROM days
), periods AS (
    SELECT source_system, first_day, ((day - first_day) // 30)::INTEGER AS earlier, count(*) AS lab_rows,
           count(*) FILTER (test_name_canonical = 'UNMAPPED') AS unmapped_rows
    FROM dated
    GROUP BY ALL
)
SELECT source_system, earlier + 1 AS period_no, first_day + earlier * 30 AS period_start, lab_rows, unmapped_rows,
       (lab_rows - unmapped_rows) / lab_rows AS coverage, unmapped_rows * 50 <= lab_rows AS meets_target
FROM periods
"""


def clinic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the lab lines and compute data quality metrics per clinic."""
    lab_lines = read_repartitioned(spark, data_dir, "lab_items")
    rules = RuleSet.from_folder(spark, data_dir)
    return quality.clinic_quality(
        standardise_lab_lines(lab_lines, rules, carry=quality.CLINIC_KEYS)
    )


def clinic_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of documents, claim numbers and raw test names per clinic."""
    return quality.clinic_distinct_counts(read_table(spark, data_dir, "lab_items"))


def source_onboarding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the current rules on each landing folder and report how well they parse its files."""
    files = read_repartitioned(spark, data_dir, "landing_files")
    rules = RuleSet.from_folder(spark, data_dir)
    return quality.source_onboarding_check(files, rules)


def compare_tests_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's stored values for a test with the mean across all sources."""
    labs = read_table(spark, data_dir, "stored_labs")
    rules = RuleSet.from_folder(spark, data_dir)
    return results.compare_tests_across_sources(labs, rules)


COMPARE_TESTS_ACROSS_SOURCES_SQL = """
WITH comparable AS (
    SELECT l.*, avg(result_value) OVER (PARTITION BY test_name_canonical) AS overall
    FROM stored_labs l
    JOIN test_catalogue t ON t.test_name = l.test_name_canonical AND t.canonical_unit = l.unit_canonical
    WHERE result_value IS NOT NULL AND test_analytics IN ('Within Range', 'Below Range', 'Above Range')
)
SELECT test_name_canonical, source_system, count(*) AS n, avg(result_value) AS mean_value,
       stddev_samp(result_value) AS sd_value,
       count(*) FILTER (test_analytics <> 'Within Range') / count(*) AS out_of_range_rate,
       min(overall) AS overall_mean
FROM comparable
GROUP BY ALL
"""


def result_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's observed value percentiles alongside its configured reference range."""
    labs = read_table(spark, data_dir, "stored_labs")
    rules = RuleSet.from_folder(spark, data_dir)
    return results.result_value_percentiles(labs, rules)


def detect_slipped_results(
    spark: SparkSession, data_dir: str, min_mismatches: int = 2
) -> DataFrame:
    """Stage misaligned results for review: consecutive stored rows whose units match the test on the next line."""
    labs = read_table(spark, data_dir, "stored_labs")
    rules = RuleSet.from_folder(spark, data_dir)
    return stage(
        find_misaligned_results(labs, rules, min_mismatches), "slipped-results"
    ).frame


DETECT_SLIPPED_RESULTS_SQL = r"""
WITH known AS (
    SELECT spelling, arg_max(target_name, ordinal) AS alias FROM term_aliases WHERE kind = 'unit' GROUP BY spelling
), convertible AS (
    SELECT DISTINCT trim(regexp_replace(lower(from_unit), '[^a-z0-9]+', ' ', 'g')) AS from_key, to_unit
    FROM unit_conversions
), lines AS (
    SELECT labs.*, nullif(coalesce(alias, stripped), '') AS unit, nullif(canonical_unit, '') AS target,
           trim(regexp_replace(lower(unit), '[^a-z0-9]+', ' ', 'g')) AS unit_key, row_number() OVER file AS line,
           lead(target) OVER file AS next_target, lead(test_name_canonical) OVER file AS likely_test
    FROM (
        SELECT *, nullif(regexp_replace(unit_original, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS stripped
        FROM stored_labs
    ) AS labs
    LEFT JOIN known ON spelling = lower(stripped)
    LEFT JOIN test_catalogue ON test_name = test_name_canonical
    WINDOW file AS (PARTITION BY file_gcs_path ORDER BY source_order, id)
), fitting AS (
    SELECT lines.*, coalesce(unit != target AND own.to_unit IS NULL, false) AS misfit,
           line - row_number() OVER (PARTITION BY file_gcs_path ORDER BY line) AS island
    FROM lines
    LEFT JOIN convertible AS own ON own.from_key = unit_key AND own.to_unit = target
    LEFT JOIN convertible AS onward ON onward.from_key = unit_key AND onward.to_unit = next_target
    WHERE unit = next_target OR onward.to_unit IS NOT NULL
)
SELECT id, document_id, file_gcs_path, test_name_canonical, result_text, unit_original, test_analytics, misfit,
       likely_test, arg_min(id, line) OVER stretch AS first_id, count(*) OVER stretch AS stretch_rows
FROM fitting
WINDOW stretch AS (PARTITION BY file_gcs_path, island)
QUALIFY count_if(misfit) OVER stretch >= 2
"""
