"""Data quality and rule coverage metrics per source and clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.functions.dates import utc_date
from chartmill.functions.text import ascii_lower, is_null_or_empty, empty_to_null
from chartmill.operators.classification import INVALID, OUTLIER
from chartmill.operators.documents import parse_documents
from chartmill.operators.fingerprints import DUPLICATE_REASONS
from chartmill.operators.name_matching import UNMAPPED, match_names_exactly
from chartmill.operators.sections import lab_lines, section_list
from chartmill.rules import RuleSet
from chartmill.rules.profiles import DEFAULT_PROFILE

CLINIC_KEYS = ("source_system", "consumer_client_id")
COVERAGE_PERIOD_DAYS = 30
COVERAGE_TARGET_PERCENT = 98

_DUPLICATE_REASON_BY_COLUMN = dict(
    zip(
        ("file_events", "document_events", "section_events"),
        DUPLICATE_REASONS,
        strict=True,
    )
)


def duplicate_events_by_source(claims: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Count duplicate deliveries of each source's loaded documents, in total and by duplicate type."""
    events = _count_claims_per_document(claims).join(
        _count_duplicate_events(dead_letters), "document_id", "left"
    )
    return events.groupBy("source_system").agg(
        *(
            _sum_or_zero(name).alias(name)
            for name in ("duplicate_events", *_DUPLICATE_REASON_BY_COLUMN)
        )
    )


def source_quality(
    claims: DataFrame, labs: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count documents, duplicate events and lab rows (total, invalid and unmapped) per source.

    Lab rows are attributed to a source through its claims. All three tables are aggregated per document before the
    join, so a hot key, such as a placeholder id shared by a third of the rows, causes no join skew.
    """
    lab_counts = {
        "invalid_results": _count_invalid_results(),
        "unmapped_tests": _count_unmapped_tests(),
        "lab_rows": F.count("*"),
    }
    labs_per_document = labs.groupBy("document_id").agg(
        *(count.alias(name) for name, count in lab_counts.items())
    )
    return (
        _count_claims_per_document(claims)
        .join(labs_per_document, "document_id", "left")
        .join(_count_duplicate_events(dead_letters), "document_id", "left")
        .groupBy("source_system")
        .agg(
            F.count("document_id").alias("claims"),
            _sum_or_zero("duplicate_events").alias("duplicate_events"),
            *(
                _sum_or_zero(F.col(name) * F.col("claim_rows")).alias(name)
                for name in lab_counts
            ),
        )
        .transform(_with_rates)
    )


def clinic_quality(labs: DataFrame) -> DataFrame:
    """Compute data quality metrics for each clinic's standardised lab rows."""
    return (
        labs.groupBy(*CLINIC_KEYS)
        .agg(
            F.countDistinct(empty_to_null("document_id")).alias("documents"),
            F.count("*").alias("lab_rows"),
            _count_invalid_results().alias("invalid_results"),
            F.count_if(F.col("test_analytics") == OUTLIER).alias("outliers"),
            _count_unmapped_tests().alias("unmapped_tests"),
            F.count_if(F.col("normalization_method").startswith("fuzzy")).alias(
                "fuzzy_matches"
            ),
        )
        .transform(_with_rates)
    )


def clinic_distinct_counts(lines: DataFrame) -> DataFrame:
    """Count each clinic's delivered lab lines and estimate its distinct documents, claim numbers and spellings.

    HyperLogLog sketches (about 1% error, at most 16 KB each) take one pass where exact counts would shuffle every line.
    """
    column_by_metric = {
        "documents": "document_id",
        "claim_numbers": "claim_no",
        "name_spellings": "test_name",
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(empty_to_null(column), 14)).alias(name)
        for name, column in column_by_metric.items()
    )
    return lines.groupBy(*CLINIC_KEYS).agg(
        F.count("*").alias("delivered_rows"), *estimates
    )


def alias_coverage(labs: DataFrame) -> DataFrame:
    """Compare each source's share of mapped lab rows with the target, per 30-day period since its first load."""
    daily_counts = labs.groupBy(
        "source_system", utc_date("processed_at").alias("day")
    ).agg(
        F.count("*").alias("lab_rows"), _count_unmapped_tests().alias("unmapped_rows")
    )
    first_day = F.min("day").over(Window.partitionBy("source_system"))
    period_index = F.floor(F.datediff("day", first_day) / COVERAGE_PERIOD_DAYS).cast(
        "int"
    )
    period_start = F.date_add(first_day, period_index * COVERAGE_PERIOD_DAYS)
    periods = daily_counts.withColumns(
        {"period_no": period_index + 1, "period_start": period_start}
    )
    mapped_count = F.col("lab_rows") - F.col("unmapped_rows")
    return (
        periods.groupBy("source_system", "period_no", "period_start")
        .agg(
            F.sum("lab_rows").alias("lab_rows"),
            F.sum("unmapped_rows").alias("unmapped_rows"),
        )
        .withColumn("coverage", mapped_count / F.col("lab_rows"))
        .withColumn(
            "meets_target",
            mapped_count * 100 >= F.col("lab_rows") * COVERAGE_TARGET_PERCENT,
        )
    )


def source_onboarding_check(files: DataFrame, rules: RuleSet) -> DataFrame:
    """Dry-run the current rules, counting extraction failures and unmatched test names per ``source_folder``.

    Files are parsed once and exploded into lab lines. File-level metrics count only the first line of each file.
    """
    documents = parse_documents(files, rules.profiles)
    is_usable = F.isnull("reason")
    file_flags = {
        "files": F.lit(True),
        "unusable_files": ~is_usable,
        "default_profile_files": is_usable & (F.col("profile_name") == DEFAULT_PROFILE),
        "no_id_files": is_usable & is_null_or_empty("document_id"),
        "no_section_files": is_usable & (F.size(section_list(rules.profiles)) == 0),
    }
    lines = documents.withColumns(file_flags).select(
        "source_folder",
        *file_flags,
        F.posexplode_outer(lab_lines(rules.profiles, ("test_name",))).alias(
            "at", "line"
        ),
    )
    is_first_line = F.coalesce("at", F.lit(0)) == 0
    unmatched_key = F.when(F.isnull("normalization_method"), F.col("name_key"))
    return (
        match_names_exactly(lines, rules, "line.test_name")
        .groupBy("source_folder")
        .agg(
            *(
                F.count_if(is_first_line & F.col(name)).alias(name)
                for name in file_flags
            ),
            F.count("at").alias("lab_lines"),
            F.count(unmatched_key).alias("unmatched_lines"),
            F.countDistinct(unmatched_key).alias("unmatched_names"),
        )
    )


def _count_claims_per_document(claims: DataFrame) -> DataFrame:
    return claims.groupBy("source_system", "document_id").agg(
        F.count("*").alias("claim_rows")
    )


def _count_duplicate_events(dead_letters: DataFrame) -> DataFrame:
    reason_counts = (
        F.count_if(F.col("reason") == reason).alias(name)
        for name, reason in _DUPLICATE_REASON_BY_COLUMN.items()
    )
    duplicates = dead_letters.filter(ascii_lower("reason").startswith("duplicate"))
    return duplicates.groupBy("document_id").agg(
        F.count("*").alias("duplicate_events"), *reason_counts
    )


def _count_invalid_results() -> Column:
    return F.count_if(F.col("test_analytics") == INVALID)


def _count_unmapped_tests() -> Column:
    return F.count_if(F.col("test_name_canonical") == UNMAPPED)


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _with_rates(counts: DataFrame) -> DataFrame:
    numerators = {"unmapped_rate": "unmapped_tests", "invalid_rate": "invalid_results"}
    return counts.withColumns(
        {
            name: F.coalesce(F.try_divide(numerator, "lab_rows"), F.lit(0.0))
            for name, numerator in numerators.items()
        }
    )
