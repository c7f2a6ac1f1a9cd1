"""Jobs that suggest additions to the rule tables, using aggregate statistics and trained models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import new_scratch_path, write_rows
from chartmill.learning import aliases, measurements, new_tests
from chartmill.operators.medicines import explode_medications
from chartmill.queries.inputs import read_repartitioned
from chartmill.reports import curation
from chartmill.rules import RuleSet
from chartmill.sources.tables import read_table

# Labels at or after this timestamp are held out for model evaluation.
LABEL_CUTOFF = datetime(2026, 5, 22, tzinfo=timezone.utc)


def unmapped_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test names of stored unmapped results, most frequent first."""
    return curation.unmapped_tests(read_table(spark, data_dir, "stored_labs"))


UNMAPPED_TESTS_SQL = """
SELECT test_name_original, count(*) AS n, avg(normalization_confidence) AS avg_confidence
FROM stored_labs
WHERE test_name_canonical = 'UNMAPPED'
GROUP BY ALL
ORDER BY n DESC, test_name_original NULLS FIRST
"""


def remap_unmapped_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored unmapped results that the current aliases can map."""
    labs_df = read_table(spark, data_dir, "stored_labs")
    rules = RuleSet.from_folder(spark, data_dir)
    return curation.remap_unmapped_results(labs_df, rules)


def fuzzy_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test names mapped only by fuzzy matching, listing those that conflict with labels first."""
    return curation.audit_fuzzy_matches(*_read_lines_and_rules(spark, data_dir))


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the evidence for each source's day/month order and how many dates its profile parses in reverse order."""
    summaries_df = read_repartitioned(spark, data_dir, "discharge_sections")
    rules = RuleSet.from_folder(spark, data_dir)
    return curation.audit_date_order(summaries_df, rules)


def unmapped_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand names in discharge summaries that have no alias, most frequent first."""
    medications_df = explode_medications(
        read_repartitioned(spark, data_dir, "discharge_sections")
    )
    return curation.unmapped_medicines(
        medications_df, RuleSet.from_folder(spark, data_dir)
    )


def unit_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit conversions required by lab lines but missing from the rules, each with a suggested factor."""
    return curation.find_missing_unit_conversions(
        read_repartitioned(spark, data_dir, "lab_items"),
        RuleSet.from_folder(spark, data_dir),
    )


def frequent_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top unmatched test names by the number of lines an alias would map."""
    return curation.find_frequent_unmatched_names(
        *_read_lines_and_rules(spark, data_dir)
    )


def group_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all unmatched test names with their OCR variants."""
    return curation.group_unmatched_names(*_read_lines_and_rules(spark, data_dir))


def suggest_test_aliases(
    spark: SparkSession,
    data_dir: str,
    labels_before: datetime = LABEL_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Write a predicted alias for each unmatched name to the new directory ``output`` (a scratch path by default)."""
    suggestions_df = aliases.suggest_test_aliases(
        *_read_lines_and_rules(spark, data_dir), labels_before
    )
    return write_rows(
        suggestions_df, output or new_scratch_path(spark, "alias-suggestions")
    ).frame


def infer_test_from_measurement(
    spark: SparkSession, data_dir: str, labels_before: datetime = LABEL_CUTOFF
) -> DataFrame:
    """Predict the test for each line with a missing or corrupted name from its result, unit and reference range."""
    return measurements.infer_test_from_measurement(
        *_read_lines_and_rules(spark, data_dir), labels_before
    )


def propose_new_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose catalogue entries and aliases for reported tests that are not in the catalogue."""
    return new_tests.propose_new_tests(*_read_lines_and_rules(spark, data_dir))


def _read_lines_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleSet]:
    return read_repartitioned(spark, data_dir, "lab_items"), RuleSet.from_folder(
        spark, data_dir
    )
