"""Assign global row numbers without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.functions.arrays import constant_array

# monotonically_increasing_id stores the per-partition row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def with_rank(df: DataFrame, rank_column: str, *order: Column | str) -> DataFrame:
    """Add ``rank_column`` with consecutive row numbers, starting at 1, in the given order.

    After a distributed sort, rows are numbered within each partition and offset by the sizes of the preceding
    partitions; only one count per partition is collected to the driver. The sorted data is staged because range
    boundaries are sampled and could change on recomputation.
    """
    numbered = stage(
        df.orderBy(*order).withColumn("_serial", F.monotonically_increasing_id()),
        "sorted",
    ).frame
    partition_id = F.shiftright("_serial", _ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    rank = F.get(constant_array(offsets, "bigint"), partition_id) + F.col(
        "_serial"
    ).bitwiseAND(2**_ROW_BITS - 1)
    return numbered.withColumn(rank_column, rank).drop("_serial")
