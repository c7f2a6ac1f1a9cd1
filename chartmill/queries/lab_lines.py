"""Standalone jobs for each step of transforming raw lab lines into the lab fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators import measurements, units
from chartmill.operators.labs import (
    SOURCE_COLUMNS,
    interpret_lines,
    standardise_lab_lines,
)
from chartmill.operators.name_matching import match_names_exactly, resolve_names
from chartmill.queries.inputs import read_repartitioned
from chartmill.rules import RuleSet
from chartmill.sources.tables import read_table


def match_test_names_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's name key and the canonical test found by exact match on an alias or catalogue name."""
    matched_df = match_names_exactly(
        read_repartitioned(spark, data_dir, "lab_items"),
        RuleSet.from_folder(spark, data_dir),
    )
    return matched_df.select(
        "item_id", "name_key", "test_name_canonical", "normalization_method"
    )


MATCH_TEST_NAMES_EXACT_SQL = """
WITH names AS (
    SELECT spelling, target_name AS test, 'alias' AS method, -ordinal AS place FROM term_aliases WHERE kind = 'test'
    UNION ALL SELECT test_name, test_name, 'canonical', ordinal FROM test_catalogue
), known AS (
    SELECT trim(regexp_replace(lower(spelling), '[^a-z0-9]+', ' ', 'g')) AS name_key, test, method
    FROM names
    WHERE name_key <> ''
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY method, place) = 1
), keyed AS (
    SELECT item_id, trim(regexp_replace(lower(coalesce(test_name, '')), '[^a-z0-9]+', ' ', 'g')) AS name_key
    FROM lab_items
)
SELECT item_id, name_key, test AS test_name_canonical, if(name_key = '', 'empty', method) AS normalization_method
FROM keyed LEFT JOIN known USING (name_key)
"""


def match_test_names_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's test by exact match with a fuzzy fallback, and report the match method and confidence."""
    resolved_df = resolve_names(
        read_repartitioned(spark, data_dir, "lab_items"),
        RuleSet.from_folder(spark, data_dir),
    )
    return resolved_df.select(
        "item_id",
        "test_name_canonical",
        "normalization_method",
        "normalization_confidence",
    )


def detect_composite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that contain multiple results, for checking the scanner's line segmentation."""
    composite_df = measurements.detect_composites(
        read_table(spark, data_dir, "lab_items")
    ).filter("is_packed")
    return composite_df.select("item_id", "source_system", "test_name", "raw_result")


def split_composite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines, with composite lines exploded into one row per result."""
    return measurements.split_composites(
        read_repartitioned(spark, data_dir, "lab_items")
    ).select(
        *("item_id", "pair_idx", "is_split", "test_name", "raw_result"),
        *("parent_result", "raw_unit", "raw_range", "page_no"),
    )


def standardise_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric value from each line's result and report the parse status."""
    return measurements.standardise_results(
        read_repartitioned(spark, data_dir, "lab_items")
    ).select(
        "item_id",
        "result_text",
        "parse_status",
        "result_value",
        "number_count",
        "contradictory",
    )


def standardise_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lower and upper bounds from each line's raw reference range."""
    ranges_df = measurements.standardise_ranges(
        read_repartitioned(spark, data_dir, "lab_items")
    )
    return ranges_df.select("item_id", "range_text", "range_low", "range_high")


def canonicalise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line's unit to its canonical spelling."""
    lines_df = units.canonicalise_units(
        read_table(spark, data_dir, "lab_items"), RuleSet.from_folder(spark, data_dir)
    )
    return lines_df.select(
        "item_id", F.col("raw_unit").alias("unit_original"), "source_unit", "by_alias"
    )


CANONICALISE_UNITS_SQL = r"""
WITH known AS (
    SELECT spelling, arg_max(target_name, ordinal) AS unit FROM term_aliases WHERE kind = 'unit' GROUP BY spelling
), printed AS (
    SELECT item_id, raw_unit,
           nullif(regexp_replace(raw_unit, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS stripped
    FROM lab_items
)
SELECT item_id, raw_unit AS unit_original, nullif(coalesce(unit, stripped), '') AS source_unit,
       unit IS NOT NULL AS by_alias
FROM printed LEFT JOIN known ON spelling = lower(stripped)
"""


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's value to its test's target unit and report whether a conversion rule was needed and found."""
    return _read_interpreted_lines(spark, data_dir).select(
        *("item_id", "test_name_canonical", "value_type", "source_unit", "target_unit"),
        *("conversion", "result_value", "unit_canonical"),
    )


def classify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as Invalid, Outlier, or below, above or within its reference range."""
    return _read_interpreted_lines(spark, data_dir).select(
        "item_id", "test_name_canonical", "result_value", "test_analytics"
    )


def standardise_lab_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format lab fact table: split, match, convert and classify results, with one row per stable id."""
    lines_df = read_repartitioned(spark, data_dir, "lab_items")
    rules = RuleSet.from_folder(spark, data_dir)
    return standardise_lab_lines(lines_df, rules, carry=SOURCE_COLUMNS).drop(
        "item_id", "pair_idx"
    )


def _read_interpreted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = RuleSet.from_folder(spark, data_dir)
    return interpret_lines(
        resolve_names(read_repartitioned(spark, data_dir, "lab_items"), rules), rules
    )
