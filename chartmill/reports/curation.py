"""Curation reports for maintainers of the aliases, unit conversions and source profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.functions.text import empty_to_null, strip
from chartmill.operators.labs import interpret_lines
from chartmill.operators.medicines import map_medicines
from chartmill.operators.name_groups import group_similar_names
from chartmill.operators.name_matching import (
    UNMAPPED,
    count_unmatched_names,
    resolve_names,
    unmatched_lines,
)
from chartmill.operators.summaries import exact_medians
from chartmill.rules import RuleSet

MIN_FREQUENT_SHARE = 0.005
SKETCH_MERGE_PARTITIONS = 256
_NUMERIC_DATE_PATTERN = r"^(\d{1,2})[-/. ](\d{1,2})[-/. ]\d{4}"


def unmapped_tests(labs: DataFrame) -> DataFrame:
    """Count unmapped results by original test name, most frequent first, with their average match confidence."""
    return (
        labs.filter(F.col("test_name_canonical") == UNMAPPED)
        .groupBy("test_name_original")
        .agg(
            F.count("*").alias("n"),
            F.avg("normalization_confidence").alias("avg_confidence"),
        )
        .orderBy(F.desc("n"), "test_name_original")
    )


def remap_unmapped_results(labs: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the stored unmapped results that the current rules would map, with their new mappings."""
    base_columns = ("id", "document_id", "test_name_original")
    unmapped = labs.filter(F.col("test_name_canonical") == UNMAPPED).select(
        *base_columns
    )
    return _mapped(resolve_names(unmapped, rules, "test_name_original")).select(
        *base_columns,
        F.col("test_name_canonical").alias("new_test"),
        F.col("normalization_method").alias("new_method"),
        F.col("normalization_confidence").alias("new_confidence"),
    )


def audit_fuzzy_matches(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Count how often reviewer labels confirm or dispute each fuzzy-matched name.

    Frequent, confirmed names are good candidates for an alias. A disputed name, such as a ratio that contains the
    name of one of its components, needs an alias to the correct test, because aliases take precedence.
    """
    match_columns = ("name_key", "test_name_canonical", "normalization_confidence")
    unmatched = unmatched_lines(lines, rules)
    label_counts = unmatched.groupBy("name_key", "reviewed_test").agg(
        F.countDistinct("item_id").alias("n")
    )
    is_confirmed = F.col("reviewed_test") == F.col("test_name_canonical")
    conditions = {
        "lab_lines": F.lit(True),
        "confirmed": is_confirmed,
        "disputed": ~is_confirmed,
    }
    return (
        _mapped(resolve_names(label_counts, rules, "name_key"))
        .groupBy(*match_columns)
        .agg(
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .orderBy(F.desc("disputed"), F.desc("lab_lines"), "name_key")
    )


def audit_date_order(summaries: DataFrame, rules: RuleSet) -> DataFrame:
    """Check that each source's profile parses dates such as ``02/03/2026`` in the source's day/month order.

    A first component above 12 implies day-first order, and a second component above 12 implies month-first order.
    ``misread_dates`` counts the ``ambiguous_dates`` that the profile parses in the opposite order to the majority of
    the unambiguous dates. These dates are silently wrong, since they still parse successfully.
    """
    first, second = (
        F.regexp_extract("text", _NUMERIC_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    is_ambiguous = (first <= 12) & (second <= 12) & (first != second)
    dates = (
        summaries.withColumn("profile_name", rules.profiles.choose("source_system"))
        .withColumn(
            "text", F.explode(F.array(strip("admission_text"), strip("discharge_text")))
        )
        .withColumn("day", F.dayofmonth(rules.profiles.parse_date("text")))
    )
    conditions = {
        "day_first_dates": first > 12,
        "month_first_dates": second > 12,
        "ambiguous_dates": is_ambiguous,
        "read_day_first": is_ambiguous & (F.col("day") == first),
    }
    counts = dates.groupBy("source_system", "profile_name").agg(
        *(
            F.count_if(F.isnotnull("day") & condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    day_first_margin = F.col("day_first_dates") - F.col("month_first_dates")
    read_day_first = F.col("read_day_first")
    misread_count = F.when(
        day_first_margin > 0, F.col("ambiguous_dates") - read_day_first
    ).when(day_first_margin < 0, read_day_first)
    return counts.withColumn("misread_dates", misread_count.otherwise(0)).drop(
        "read_day_first"
    )


def unmapped_medicines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return brands without an alias, most frequent first, with their document count and most common spelling."""
    unmapped = (
        map_medicines(lines, rules)
        .filter(F.col("match_method") == "passthrough")
        .select(
            "medicine_key",
            F.col("medication_medicine").alias("spelling"),
            empty_to_null("document_id").alias("document"),
        )
    )
    # Use grouping sets to count each brand by spelling and by document in a single pass.
    grouping_sets = [["medicine_key", "spelling"], ["medicine_key", "document"]]
    counts = unmapped.groupingSets(grouping_sets, *unmapped.columns).agg(
        F.count("*").alias("uses")
    )
    is_spelling_row = F.isnotnull("spelling")
    return (
        counts.groupBy("medicine_key")
        .agg(
            F.sum(F.when(is_spelling_row, F.col("uses"))).alias("n"),
            F.count("document").alias("documents"),
            F.min_by(
                "spelling",
                F.when(is_spelling_row, F.struct(-F.col("uses"), "spelling")),
            ).alias("common_spelling"),
        )
        .orderBy(F.desc("n"), "medicine_key")
    )


def find_frequent_unmatched_names(
    lines: DataFrame, rules: RuleSet, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return every unmatched name that accounts for at least ``min_share`` of the unmatched lines.

    The result is approximate, but never includes names below half of ``min_share``. A frequent-items sketch avoids
    shuffling the long tail of rare names, with a count error of at most a tenth of that share. Each task builds its
    own sketch and the sketches are merged in two levels, so the scan stays parallel and the cost of the final merge
    doesn't grow with the table.
    """
    max_items_tracked = round(40 / min_share)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {round(2 / min_share)})"
    )
    return (
        unmatched_lines(lines, rules)
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(name_key, {max_items_tracked}) AS sketch"),
            F.count("*").alias("lines"),
        )
        .groupBy(
            F.col("merger") >= 0
        )  # Unlike a global aggregate, this yields no row to estimate on empty input.
        .agg(top_k.alias("top"), F.sum("lines").alias("unmatched_rows"))
        .select(F.inline("top").alias("name_key", "n"), "unmatched_rows")
        .filter(F.col("n") >= 0.75 * min_share * F.col("unmatched_rows"))
    )


def group_unmatched_names(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Count lines per unmatched name and group similar names, so that misspellings can be reviewed together."""
    return group_similar_names(
        stage(count_unmatched_names(lines, rules), "names").frame
    )


def find_missing_unit_conversions(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the (test, unit) pairs that have no conversion rule.

    ``implied_factor`` estimates the missing factor: the test's baseline median divided by its median in the
    unconverted unit.
    """
    test_column = "test_name_canonical"
    # A source unit is never empty, so the empty string is a safe sentinel for "already in the test's unit".
    unconverted_unit = (
        F.when(F.col("conversion") == "no_rule", F.col("source_unit"))
        .otherwise("")
        .alias("source_unit")
    )
    values = (
        interpret_lines(resolve_names(lines, rules), rules)
        .filter(F.isnotnull("result_value"))
        .select("item_id", test_column, unconverted_unit, "result_value")
        .distinct()
    )
    medians = exact_medians(
        stage(values.drop("item_id"), "values").frame,
        [test_column, "source_unit"],
        "result_value",
    )
    baseline_medians = medians.filter(F.col("source_unit") == "").select(
        test_column, F.col("median").alias("usual_value")
    )
    return (
        medians.filter(F.col("source_unit") != "")
        .join(baseline_medians, test_column, "left")
        .join(rules.catalogue_lookup, test_column)
        .select(
            test_column,
            "source_unit",
            F.col("canonical_unit").alias("target_unit"),
            "n",
            F.col("median").alias("median_value"),
            "usual_value",
            F.try_divide("usual_value", "median").alias("implied_factor"),
        )
    )


def _mapped(resolved: DataFrame) -> DataFrame:
    """Return the rows whose name resolved to a test."""
    # Filtering on the method would make Spark score every name twice; exploding to zero or one row avoids that.
    singleton_if_mapped = F.when(
        F.col("normalization_method").isin("alias", "canonical", "fuzzy"), F.lit([True])
    )
    return resolved.withColumn("_mapped", F.explode(singleton_if_mapped)).drop(
        "_mapped"
    )
