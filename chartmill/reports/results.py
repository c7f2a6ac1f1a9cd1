"""Summary statistics for lab result values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.operators.classification import (
    ABOVE_RANGE,
    BELOW_RANGE,
    INVALID,
    WITHIN_RANGE,
)
from chartmill.rules import RuleSet

_TEST_NAME_COLUMN = "test_name_canonical"


def compare_tests_across_sources(labs: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute the mean, standard deviation and out-of-range rate of plausible values per test and source.

    Each row also includes the test's overall mean across sources.
    """
    plausible = _filter_comparable_results(labs, rules).filter(
        F.col("test_analytics").isin(WITHIN_RANGE, BELOW_RANGE, ABOVE_RANGE)
    )
    source_stats = plausible.groupBy(_TEST_NAME_COLUMN, "source_system").agg(
        F.count("*").alias("n"),
        F.avg("result_value").alias("mean_value"),
        F.stddev_samp("result_value").alias("sd_value"),
        F.avg((F.col("test_analytics") != WITHIN_RANGE).cast("int")).alias(
            "out_of_range_rate"
        ),
        F.sum("result_value").alias("total"),
    )
    test_window = Window.partitionBy(_TEST_NAME_COLUMN)
    return source_stats.withColumn(
        "overall_mean", F.sum("total").over(test_window) / F.sum("n").over(test_window)
    ).drop("total")


def result_value_percentiles(labs: DataFrame, rules: RuleSet) -> DataFrame:
    """Estimate p2.5, p50 and p97.5 of each test's valid values (0.05% rank error), alongside its configured bounds."""
    percentiles = F.percentile_approx("result_value", [0.025, 0.5, 0.975], 2_000)
    return (
        _filter_comparable_results(labs, rules)
        .filter(F.col("test_analytics") != INVALID)
        .groupBy(_TEST_NAME_COLUMN, "low", "high")
        .agg(
            F.count("*").alias("n"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p025", "p500", "p975"))
            ),
        )
        .select(_TEST_NAME_COLUMN, "n", "low", "high", "p025", "p500", "p975")
    )


def _filter_comparable_results(labs: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the results of catalogue tests that have a non-null value in the test's canonical unit."""
    return labs.join(rules.catalogue_lookup, _TEST_NAME_COLUMN).filter(
        F.isnotnull("result_value")
        & (F.col("unit_canonical") == F.col("canonical_unit"))
    )
