"""Classification of lab results against normal and plausible ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.name_matching import UNMAPPED
from chartmill.rules import RuleSet

WITHIN_RANGE = "Within Range"
BELOW_RANGE = "Below Range"
ABOVE_RANGE = "Above Range"
OUTLIER = "Outlier"
INVALID = "Invalid"
FLAGGED_CLASSES = (OUTLIER, ABOVE_RANGE, BELOW_RANGE, INVALID)


def is_flagged() -> Column:
    """Return whether a lab row needs manual review."""
    return F.col("test_analytics").isin(*FLAGGED_CLASSES)


def classify_results(lines: DataFrame) -> DataFrame:
    """Add ``test_analytics`` to lines that have been matched, parsed and converted.

    A qualitative test is Within Range whenever it can be parsed, even as "positive": the class indicates whether a
    result is usable and within bounds, and is not a diagnosis. The lab's own flag and the unit are ignored.
    """
    value_type = F.col("value_type")
    test_name = F.col("test_name_canonical")
    is_parsed = F.col("parse_status").isin("qualitative", "numeric")
    return lines.withColumn(
        "test_analytics",
        F.when(
            (value_type == "numeric")
            & F.col("contradictory")
            & (F.col("number_count") > 2),
            INVALID,
        )
        .when(
            value_type == "qualitative",
            F.when(is_parsed, WITHIN_RANGE).otherwise(INVALID),
        )
        .when(
            F.isnull("result_value") | test_name.isNull() | (test_name == UNMAPPED),
            INVALID,
        )
        .otherwise(_class_by_bounds()),
    )


def reclassify(labs: DataFrame, rules: RuleSet) -> DataFrame:
    """Reclassify stored values against the current bounds, keeping the previous ``test_analytics`` as ``old_class``.

    Invalid rows, rows without a value, and qualitative or unknown tests are left unchanged.
    """
    catalogue = rules.catalogue_lookup.withColumn(
        "_measured", ~F.col("value_type").eqNullSafe("qualitative")
    )
    old_class = F.col("test_analytics")
    should_reclassify = (
        F.col("_measured") & F.isnotnull("result_value") & (old_class != INVALID)
    )
    new_class = F.when(should_reclassify, _class_by_bounds()).otherwise(old_class)
    return (
        labs.join(catalogue, "test_name_canonical", "left")
        .withColumns({"old_class": old_class, "test_analytics": new_class})
        .select(*labs.columns, "old_class")
    )


def _class_by_bounds() -> Column:
    """Classify by inclusive bounds. A normal bound missing from the catalogue falls back to the one on the report."""
    value = F.col("result_value")
    return (
        F.when(
            (value < F.col("outlier_low")) | (value > F.col("outlier_high")), OUTLIER
        )
        .when(value < F.coalesce("low", "range_low"), BELOW_RANGE)
        .when(value > F.coalesce("high", "range_high"), ABOVE_RANGE)
        .otherwise(WITHIN_RANGE)
    )
