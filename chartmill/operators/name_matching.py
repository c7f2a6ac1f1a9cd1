"""Resolve raw test names to canonical catalogue names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.arrays import constant_array
from chartmill.functions.similarity import find_best_match
from chartmill.functions.text import normalize_match_key
from chartmill.rules import RuleSet
from chartmill.rules.ruleset import rule_key

UNMAPPED = "UNMAPPED"


def match_names_exactly(
    lines: DataFrame, rules: RuleSet, name: str = "test_name"
) -> DataFrame:
    """Add ``name_key``, ``test_name_canonical`` and ``normalization_method`` by looking the name's key up.

    The method is ``alias``, ``canonical`` or ``empty``, and null for a name that the rules don't know.
    """
    return lines.withColumn("name_key", normalize_match_key(name)).join(
        rules.name_lookup, "name_key", "left"
    )


def unmatched_lines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the lines whose name is non-empty and missing from the lookup table, with ``name_key`` added."""
    return lines.withColumn("name_key", normalize_match_key("test_name")).join(
        rules.name_lookup, "name_key", "left_anti"
    )


def count_unmatched_names(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the lines per unmatched ``name_key`` as ``n``. Duplicate deliveries of a line are counted once."""
    return (
        unmatched_lines(lines, rules)
        .groupBy("name_key")
        .agg(F.countDistinct("item_id").alias("n"))
    )


def resolve_names(
    lines: DataFrame,
    rules: RuleSet,
    name: str = "test_name",
    threshold: float | None = None,
) -> DataFrame:
    """Apply :func:`match_names_exactly`, then fuzzy-match the remaining names. Adds ``normalization_confidence``.

    Scores at or above ``threshold`` (by default the rule set's) get the method ``fuzzy``; lower scores get the test
    ``UNMAPPED`` and the method ``unmapped``. Only unmatched keys are sent to Python. No shuffle is needed, so this
    supports streaming.
    """
    matched = match_names_exactly(lines, rules, name)
    canonical_name = F.col("test_name_canonical")
    method = F.col("normalization_method")
    is_matched = method.isNotNull()
    exact_confidence = F.when(method != "empty", 1.0).otherwise(0.0)
    candidates = rules.fuzzy_candidates
    if not candidates:
        return matched.withColumns(
            {
                "normalization_method": F.coalesce(method, F.lit("unmapped")),
                "normalization_confidence": exact_confidence,
            }
        )

    best_match = find_best_match(
        F.when(~is_matched, F.col("name_key")),
        [rule_key(candidate) for candidate in candidates],
    )
    meets_threshold = F.col("_closest.score") >= (
        rules.fuzzy_threshold if threshold is None else threshold
    )
    best_match_name = F.get(constant_array(candidates), "_closest.index")
    resolved_columns = {
        "test_name_canonical": F.when(is_matched, canonical_name)
        .when(meets_threshold, best_match_name)
        .otherwise(UNMAPPED),
        "normalization_method": F.when(is_matched, method)
        .when(meets_threshold, "fuzzy")
        .otherwise("unmapped"),
        "normalization_confidence": F.when(is_matched, exact_confidence).otherwise(
            F.col("_closest.confidence")
        ),
    }
    return (
        matched.withColumn("_closest", best_match)
        .withColumns(resolved_columns)
        .drop("_closest")
    )
