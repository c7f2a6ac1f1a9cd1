"""Skew-resistant grouped aggregations that avoid collecting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the row count ``n`` and exact ``median`` of each group. Keys and values must be non-null.

    Spark's ``median`` holds all distinct values of a group in memory. Instead, value counts are range-partitioned
    evenly regardless of group size. Per-partition totals locate each group's median, and only the partition containing
    it is sorted. The partitioned data is staged because range boundaries are sampled.
    """
    partitioned = rows.groupBy(*keys, value).count().repartitionByRange(*keys, value)
    value_counts = stage(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    ).frame

    def filter_median_rows(
        df: DataFrame, partition_by: Sequence[str], order: str
    ) -> DataFrame:
        preceding_count = (
            F.col("_below")
            + F.sum("count").over(Window.partitionBy(*partition_by).orderBy(order))
            - F.col("count")
        )
        return df.withColumn("_below", preceding_count).filter(
            "2 * _below <= n AND n <= 2 * (_below + count)"
        )

    totals = value_counts.groupBy(*keys, "_range").agg(F.sum("count").alias("count"))
    totals = totals.withColumns(
        {"n": F.sum("count").over(Window.partitionBy(*keys)), "_below": F.lit(0)}
    )
    median_partitions = value_counts.join(
        filter_median_rows(totals, keys, "_range").drop("count"), [*keys, "_range"]
    )
    median_values = filter_median_rows(median_partitions, [*keys, "_range"], value)
    return median_values.groupBy(*keys, "n").agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def mode_by_group(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's most frequent non-null ``value``, the smallest on ties, and its count as ``<value>_rows``."""
    counts = rows.filter(F.isnotnull(value)).groupBy(*keys, value).count()
    mode = F.min_by(value, F.struct(-F.col("count"), value))
    return counts.groupBy(*keys).agg(
        mode.alias(value), F.max("count").alias(f"{value}_rows")
    )


def combine_counts(*counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine count DataFrames with different columns into one row per key, filling missing counts with 0."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*totals)
