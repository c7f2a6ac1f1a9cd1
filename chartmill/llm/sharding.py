"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.skew import unique_column_name

SLICES_PER_SHARD = 1024
# Multiplier of the linear congruential generator used in the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, which depends only on the key and shard count, and ``slot``, a contiguous 0-based index per shard.

    Adding a shard moves one in ``shards + 1`` rows, and only into the new shard. Rows with equal keys share a shard,
    as do rows with a null key. Slots are ordered by a hash of the key and the ``tie_breakers``, so each shard is
    shuffled deterministically; rows that tie on those columns get adjacent slots. Each slice of a shard is numbered
    independently and offset by the row count of the preceding slices, so no task sorts a whole shard.
    """
    slice_col = unique_column_name("slice", rows)
    offset_col = unique_column_name("offset", rows)
    slot_hash = F.xxhash64(F.lit("slot"), key, *tie_breakers)
    first_slice = shard_for_key(F.col(key), shards).cast("long") * SLICES_PER_SHARD
    # Make the join key non-nullable, or Spark adds a null filter that reruns the UDF in a second Python worker per task.
    sliced_df = rows.withColumn(
        slice_col,
        F.coalesce(first_slice + F.pmod(slot_hash, F.lit(SLICES_PER_SHARD)), F.lit(0)),
    )
    shard = F.floor(F.col(slice_col) / SLICES_PER_SHARD).cast("int")
    preceding_rows = F.sum("count").over(
        Window.partitionBy(shard).orderBy(slice_col)
    ) - F.col("count")
    offsets_df = (
        sliced_df.groupBy(slice_col)
        .count()
        .select(slice_col, preceding_rows.alias(offset_col))
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy(slice_col).orderBy(slot_hash, key))
        - 1
    )
    return (
        sliced_df.join(offsets_df, slice_col)
        .withColumns({"shard": shard, "slot": slot})
        .drop(slice_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_for_key(key: Column, shards: int) -> Column:
    """Return the shard id, from 0 to ``shards - 1``, for a key of any type."""
    if shards < 1:
        raise ValueError("There must be at least one shard.")

    def hash_to_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return F.arrow_udf(hash_to_shard, "int")(F.xxhash64(key))


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard: the last one in range after about ``ln(shards)`` jumps to increasing shard ids."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + 1
        next_shards = (
            (shard_ids[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shards < shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids
