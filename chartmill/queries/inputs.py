"""Shared input helpers for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import new_scratch_path
from chartmill.cluster.skew import ensure_min_parallelism
from chartmill.sources.tables import read_table
from chartmill.sources.warehouse import Warehouse


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it has too few partitions to use all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, table_name))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
