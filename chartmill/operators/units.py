"""Unit normalization and conversion of lab results to each test's canonical unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import normalize_match_key, empty_to_null, strip
from chartmill.rules import RuleSet


def canonicalise_units(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Derive ``source_unit`` and ``by_alias`` from ``raw_unit``. Unrecognized units are only stripped."""
    return (
        lines.withColumn("source_unit", empty_to_null(strip("raw_unit")))
        .join(
            rules.unit_lookup, F.lower("source_unit") == F.col("unit_spelling"), "left"
        )
        .withColumns(
            {
                "source_unit": empty_to_null(F.coalesce("aliased_unit", "source_unit")),
                "by_alias": F.isnotnull("unit_spelling"),
            }
        )
        .drop(*rules.unit_lookup.columns)
    )


def attach_catalogue(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """For ``test_name_canonical``, add ``value_type`` (numeric by default), ``canonical_unit`` and the four bounds."""
    return lines.join(
        rules.catalogue_lookup, "test_name_canonical", "left"
    ).withColumns(
        {
            "value_type": F.coalesce(empty_to_null("value_type"), F.lit("numeric")),
            "canonical_unit": empty_to_null("canonical_unit"),
        }
    )


def convert_units(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Convert ``result_value`` from ``source_unit`` to ``canonical_unit`` using a single conversion rule.

    Adds ``target_unit``, ``unit_canonical`` (the unit of the output value) and the ``conversion`` status: ``no_value``,
    ``not_needed``, ``converted`` or ``no_rule``. An exact match takes precedence over a match on the normalized
    key, which distinguishes ``mU/L`` from ``MU/L``. Rules are never inverted or chained.
    """
    value = F.col("result_value")
    source = F.col("source_unit")
    target = F.col("target_unit")
    units_differ = source != target
    factor = F.col("_factor")
    conversion_status = (
        F.when(value.isNull(), "no_value")
        .when(factor.isNotNull(), "converted")
        .when(units_differ, "no_rule")
        .otherwise("not_needed")
    )
    return (
        lines.withColumn("target_unit", F.coalesce("canonical_unit", source))
        .transform(_with_conversion_factor, rules, target)
        .withColumns(
            {
                "conversion": conversion_status,
                "result_value": F.coalesce(value * factor, value),
                "unit_canonical": F.when(F.isnotnull(value * factor), target).otherwise(
                    F.coalesce(source, target)
                ),
            }
        )
        .drop("_factor")
    )


def with_unit_compatibility(lines: DataFrame, rules: RuleSet, target: str) -> DataFrame:
    """Add ``fits``: whether ``source_unit`` equals or converts to the unit in ``target``. Null if either is null."""
    is_compatible = (F.col("source_unit") == F.col(target)) | F.isnotnull("_factor")
    return (
        _with_conversion_factor(lines, rules, F.col(target))
        .withColumn("fits", is_compatible)
        .drop("_factor")
    )


def _with_conversion_factor(
    lines: DataFrame, rules: RuleSet, target: Column
) -> DataFrame:
    """Add ``_factor`` where ``source_unit`` differs from the target unit and a conversion rule exists."""
    source = F.col("source_unit")
    exact_lookup = rules.exact_factor_lookup
    normalized_lookup = rules.loose_factor_lookup
    units_differ = source != target
    return (
        lines.join(
            exact_lookup,
            [source == F.col("exact_from"), target == F.col("exact_to")],
            "left",
        )
        .join(
            normalized_lookup,
            [
                F.when(units_differ, normalize_match_key(source))
                == F.col("loose_from"),
                target == F.col("loose_to"),
            ],
            "left",
        )
        .withColumn(
            "_factor", F.when(units_differ, F.coalesce("exact_factor", "loose_factor"))
        )
        .drop(*exact_lookup.columns, *normalized_lookup.columns)
    )
