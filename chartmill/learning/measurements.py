"""Infer the test from the measurement for lines whose test name is missing or garbled."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import normalize_match_key, null_to_empty
from chartmill.learning.classifier import TokenClassifier
from chartmill.operators.measurements import standardise_results
from chartmill.operators.name_matching import match_names_exactly
from chartmill.operators.units import canonicalise_units
from chartmill.rules import RuleSet

MEASUREMENT_COLUMNS = ("raw_result", "raw_unit", "raw_range")
_DRAW_RANGE = 2**40


def infer_test_from_measurement(
    lines: DataFrame,
    rules: RuleSet,
    labels_before: datetime,
    max_training_lines: int = 2_000_000,
) -> DataFrame:
    """Return a ``predicted_test`` for each line with an empty or unmatched name, using only its result, unit and range.

    Trains on the catalogue's units and ranges, and on lines extracted before ``labels_before``, labelled with their
    ``reviewed_test`` or, failing that, their matched name. Later lines are flagged ``held_out`` and their labels are
    never used. Above ``max_training_lines``, the training lines are downsampled to about that many by hashing their ID.
    """
    fraction = max_training_lines / max(
        lines.filter(F.col("extracted_at") < labels_before).count(), 1
    )
    is_sampled = (
        F.pmod(F.xxhash64("item_id"), F.lit(_DRAW_RANGE)) < fraction * _DRAW_RANGE
    )
    matched = match_names_exactly(lines, rules).withColumn(
        "held_out", F.col("extracted_at") >= labels_before
    )
    label = F.coalesce("reviewed_test", "test_name_canonical").alias("answer")
    sampled = matched.filter(~F.col("held_out") & is_sampled)
    labelled = sampled.select("item_id", *MEASUREMENT_COLUMNS, label).filter(
        F.isnotnull("answer")
    )
    catalogue_examples = rules.catalogue_lookup.select(
        ((F.col("low") + F.col("high")) / 2).cast("string").alias("raw_result"),
        F.col("canonical_unit").alias("raw_unit"),
        F.concat_ws(" to ", "low", "high").alias("raw_range"),
        F.col("test_name_canonical").alias("answer"),
    )
    examples = (
        labelled.distinct()
        .drop("item_id")
        .unionByName(catalogue_examples)
        .withColumn("weight", F.lit(1))
    )
    classifier = TokenClassifier.train(
        _with_measurement_tokens(examples, rules), rules.test_names
    )

    unmatched = (
        matched.filter(F.isnull("test_name_canonical"))
        .select("item_id", "held_out", *MEASUREMENT_COLUMNS)
        .distinct()
    )
    predictions = classifier.predict(_with_measurement_tokens(unmatched, rules))
    return predictions.select(
        "item_id", "held_out", F.col("answer").alias("predicted_test"), "confidence"
    )


def _with_measurement_tokens(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``tokens``: the unit, coarse and fine log-scale buckets of the value, and the numbers in the range."""
    value = F.col("result_value")

    def make_token(prefix: str, *parts: Column | str) -> Column:
        return F.concat_ws(":", F.lit(prefix), *parts)

    def log_bucket(resolution: int) -> Column:
        return F.floor(F.least(F.log(F.abs(value) + 1e-3), F.lit(50.0)) * resolution)

    buckets = [
        make_token("coarse", log_bucket(1)),
        make_token("fine", log_bucket(3)),
        make_token("amount", "source_unit", log_bucket(2)),
    ]
    result_tokens = F.when(
        value.isNull(), F.array(make_token("words", normalize_match_key("raw_result")))
    ).otherwise(F.array(*buckets))
    bounds = F.regexp_extract_all(
        null_to_empty("raw_range"), F.lit(r"\d+(?:\.\d+)?"), 0
    ).cast("array<double>")
    tokens = F.concat(
        F.array(make_token("unit", "source_unit")),
        result_tokens,
        bounds.cast("array<string>"),
    )
    return canonicalise_units(standardise_results(lines), rules).select(
        *lines.columns, tokens.alias("tokens")
    )
