"""Draft catalogue entries for tests that clinics report but that are missing from the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.cluster.skew import skew_join
from chartmill.functions.text import normalize_match_key, empty_to_null, strip
from chartmill.learning.aliases import (
    NO_TEST_LABEL,
    tokenize_name,
    train_name_classifier,
)
from chartmill.operators.measurements import (
    detect_composites,
    has_name_value_pair,
    standardise_ranges,
    standardise_results,
)
from chartmill.operators.name_groups import group_similar_names
from chartmill.operators.name_matching import resolve_names, unmatched_lines
from chartmill.operators.summaries import mode_by_group
from chartmill.operators.units import canonicalise_units
from chartmill.rules import RuleSet

MIN_DOCUMENTS = 3
# A name classified as a known test with at least this confidence needs an alias rather than a new entry.
HIGH_CONFIDENCE_THRESHOLD = 0.9
# IQR multiplier for the proposed outlier bounds (Tukey's fences).
OUTLIER_FENCE = 3.0
# A suffix is typical of test names if it is shared by names with at least NAMES_PER_SUFFIX distinct first characters.
SUFFIX_LENGTH = 3
NAMES_PER_SUFFIX = 4

NEW_TEST = "new_test"
KNOWN_TEST = "known_test"
PAGE_FURNITURE = "page_furniture"


def propose_new_tests(
    lines: DataFrame, rules: RuleSet, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return one row per proposed test and ``spelling``, ready to be added as a catalogue row and its aliases.

    Keeps only the groups that :func:`judge_unknown_names` classifies as new tests.
    """
    return (
        judge_unknown_names(lines, rules, min_documents)
        .filter(F.col("verdict") == NEW_TEST)
        .drop("verdict")
    )


def judge_unknown_names(
    lines: DataFrame, rules: RuleSet, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return one row per group of unknown names and ``spelling``, with a draft catalogue entry and a ``verdict``.

    Unmatched names, excluding panel headings, are grouped with their OCR variants. A group is dropped if most of its
    lines match a known test by fuzzy matching or the trained classifier, or if it appears in fewer than
    ``min_documents`` documents. Each remaining group gets its most frequent name, unit and printed range, plus outlier
    bounds computed from its values. ``unit_share`` and ``range_share`` measure agreement between lines,
    ``is_consistent`` is true if a majority share the unit, and ``possible_synonym_of`` names a known test with the
    same unit and range.

    The verdict is ``known_test`` if most of the group's labels are known tests, or if its name is a truncated or
    misspelled form of that synonym. It is ``page_furniture`` (boilerplate, such as a caption extracted into the name
    column) if the group has neither a consistent unit nor a suffix typical of test names. Otherwise it is ``new_test``.
    """
    passthrough_cols = ("name_key", "item_id", "document_id", "reviewed_test")
    report_cols = (
        _normalize_name_case().alias("test_name"),
        "raw_result",
        "raw_unit",
        "raw_range",
    )
    is_heading = F.col("is_packed") | has_name_value_pair("raw_result")
    unmatched = (
        detect_composites(unmatched_lines(lines, rules))
        .filter(~is_heading)
        .select(*passthrough_cols, *report_cols)
    )
    range_cols = ("range_low", "range_high")
    parsed_lines = (
        unmatched.distinct()
        .transform(standardise_results)
        .transform(standardise_ranges)
        .transform(canonicalise_units, rules)
        .select(
            *(*passthrough_cols, "test_name", "parse_status", "result_value"),
            F.coalesce("source_unit", F.lit("")).alias("unit"),
            F.when(F.isnotnull(F.coalesce(*range_cols)), F.struct(*range_cols)).alias(
                "range"
            ),
        )
    )
    parsed_lines = stage(parsed_lines, "evidence").frame
    spellings = stage(
        _find_novel_spellings(parsed_lines, lines, rules), "spellings"
    ).frame
    proposals = _describe(
        skew_join(parsed_lines, spellings.drop("n"), ["name_key"], ["item_id"])
    )
    supported = stage(
        proposals.filter(F.col("documents") >= min_documents), "drafts"
    ).frame
    supported = stage(_with_verdicts(supported, rules), "proposals").frame
    return skew_join(spellings, supported, ["group_key"], ["name_key"]).select(
        *(name for name in supported.columns if name != "group_key"),
        F.col("name_key").alias("spelling"),
        F.col("n").alias("spelling_lines"),
    )


def _with_verdicts(drafts: DataFrame, rules: RuleSet) -> DataFrame:
    key = normalize_match_key("test_name")
    synonym_join_keys = ["canonical_unit", "low", "high"]
    catalogue = rules.catalogue_lookup.withColumnRenamed(
        "test_name_canonical", "test_name"
    )
    synonyms = catalogue.groupBy(*synonym_join_keys).agg(
        F.min("test_name").alias("possible_synonym_of"),
        F.collect_list(key).alias("synonym_keys"),
    )
    suffix = F.right(key, F.lit(SUFFIX_LENGTH)).alias("ending")
    names = drafts.select("test_name").union(catalogue.select("test_name"))
    suffix_counts = names.groupBy(suffix).agg(
        F.countDistinct(F.left(key, F.lit(1))).alias("names")
    )

    def is_fuzzy_match(known_key: Column) -> Column:
        return known_key.contains(key) | (
            2 * F.levenshtein(key, known_key)
            <= F.greatest(F.length(key), F.length(known_key))
        )

    verdict = (
        F.when(
            (F.col("label_lead") > 0) | F.exists("synonym_keys", is_fuzzy_match),
            KNOWN_TEST,
        )
        .when(F.col("is_consistent") | (F.col("names") >= NAMES_PER_SUFFIX), NEW_TEST)
        .otherwise(PAGE_FURNITURE)
    )
    joined = (
        drafts.select("*", suffix)
        .join(suffix_counts, "ending")
        .join(synonyms, synonym_join_keys, "left")
    )
    return joined.select(
        *drafts.drop("label_lead").columns,
        "possible_synonym_of",
        verdict.alias("verdict"),
    )


def _normalize_name_case() -> Column:
    """Title-case names that a lab printed in all uppercase or lowercase. Short names are kept as abbreviations."""
    name = strip("test_name")
    return F.when(
        (F.length(name) > 5) & name.isin(F.upper(name), F.lower(name)), F.initcap(name)
    ).otherwise(name)


def _find_novel_spellings(
    parsed_lines: DataFrame, lines: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return ``name_key``, ``n`` and ``group_key`` for the groups in which most lines match no known test."""
    counts = parsed_lines.groupBy("name_key").agg(F.count("*").alias("n"))
    predictions = train_name_classifier(lines, rules).predict(
        counts.withColumn("tokens", tokenize_name(F.col("name_key")))
    )
    is_known_test = (F.col("answer") != NO_TEST_LABEL) & (
        F.col("confidence") >= HIGH_CONFIDENCE_THRESHOLD
    )
    is_novel = ~is_known_test & (F.col("normalization_method") == "unmapped")
    names = resolve_names(predictions, rules, "name_key").select(
        "name_key", "n", is_novel.alias("novel")
    )
    grouped = stage(group_similar_names(stage(names, "names").frame), "groups").frame
    votes = grouped.groupBy("group_key").agg(
        F.sum(F.when(F.col("novel"), 1).otherwise(-1) * F.col("n")).alias("lead")
    )
    novel_spellings = skew_join(
        grouped,
        votes.filter(F.col("lead") > 0),
        ["group_key"],
        ["name_key"],
        "left_semi",
    )
    return novel_spellings.select("name_key", "n", "group_key")


def _describe(lines: DataFrame) -> DataFrame:
    """Aggregate each ``group_key`` into a catalogue row with statistics. Ranges use only the most frequent unit."""
    group_keys = ["group_key"]
    unit_keys = ["group_key", "unit"]
    group_stats = lines.groupBy(*group_keys).agg(
        F.count("*").alias("lab_lines"),
        F.countDistinct(empty_to_null("document_id")).alias("documents"),
        F.count_if(F.col("parse_status") == "qualitative").alias("worded_lines"),
        (
            F.count("reviewed_test")
            - 2 * F.count_if(F.col("reviewed_test") == NO_TEST_LABEL)
        ).alias("label_lead"),
    )
    quartiles = lines.groupBy(*unit_keys).agg(
        F.percentile_approx("result_value", [0.25, 0.75]).alias("quartiles")
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = OUTLIER_FENCE * (q3 - q1)
    is_numeric = F.col("worded_lines") * 2 <= F.col("lab_lines")
    low = F.col("range.range_low")
    high = F.col("range.range_high")
    bounds = {
        "low": F.when(low.isNotNull(), F.least(low, high)),
        "high": F.when(high.isNotNull(), F.greatest(low, high)),
        "outlier_low": F.when(
            margin > 0,
            F.least(F.greatest(q1 - margin, F.when(q1 >= 0, 0.0)), low, high),
        ),
        "outlier_high": F.when(margin > 0, F.greatest(q3 + margin, low, high)),
    }
    return (
        group_stats.join(mode_by_group(lines, group_keys, "test_name"), group_keys)
        .join(mode_by_group(lines, group_keys, "unit"), group_keys)
        .join(quartiles, unit_keys)
        .join(mode_by_group(lines, unit_keys, "range"), unit_keys, "left")
        .select(
            "group_key",
            "test_name",
            F.when(is_numeric, "numeric").otherwise("qualitative").alias("value_type"),
            F.col("unit").alias("canonical_unit"),
            *(F.when(is_numeric, bound).alias(name) for name, bound in bounds.items()),
            "lab_lines",
            "documents",
            (F.col("unit_rows") / F.col("lab_lines")).alias("unit_share"),
            (F.coalesce("range_rows", F.lit(0)) / F.col("unit_rows")).alias(
                "range_share"
            ),
            (F.col("unit_rows") * 2 > F.col("lab_lines")).alias("is_consistent"),
            "label_lead",
        )
    )
