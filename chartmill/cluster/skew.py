"""Skew-tolerant joins and aggregations.

Placeholder ids, heavily duplicated files and a dominant sender all produce hot keys. A window partitioned by
such a key, or a plain shuffle join on it, would send all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 4096
ROWS_PER_SLICE = 1_000
MAX_HOT_KEYS = 2_000
MAX_BROADCAST_HASHES = 4_000_000
# Below this batch size, joining directly is faster than building a bitmap.
MIN_PREFILTER_ROWS = 100_000
BIT_MAP_WORDS = 2**21


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    largest_group: int | None = None,
    **aggregates: tuple[Callable[[Column | str], Column], Column],
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Each aggregate is ``name=(agg_func, value)``, where ``agg_func`` must be able to merge its own partial results,
    like ``F.min``, ``F.max`` and ``F.sum``. Groups are salted by a hash of ``spread_by``, and only one partial
    result per salt is merged. Keys must not be null. ``rows`` is read twice, unless the caller passes a
    ``largest_group`` row count of at most ``ROWS_PER_SLICE``.
    """
    window = Window.partitionBy(*keys)
    if largest_group is not None and largest_group <= ROWS_PER_SLICE:
        return rows.withColumns(
            {
                name: agg_func(value).over(window)
                for name, (agg_func, value) in aggregates.items()
            }
        )
    salted_keys = [*keys, "_salt"]
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS))
    )
    partial_aggs_df = salted_df.groupBy(*salted_keys).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    final_aggs_df = partial_aggs_df.select(
        *salted_keys,
        *(
            agg_func(name).over(window).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ),
    )
    return salted_df.join(final_aggs_df, salted_keys).drop("_salt")


def skew_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a table of any size that has no hot keys. Supports inner, left, semi and anti joins.

    Hot keys are salted in proportion to their row counts, and the matching ``per_key`` rows are replicated once
    per salt. Only the hashes of at most ``MAX_HOT_KEYS`` keys are broadcast; all other keys are too rare to cause
    skew and are joined unsalted. ``rows`` is read twice.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, rows, per_key)
        for name in ("key_hash", "slices", "salt")
    )
    key_hash = F.xxhash64(*keys).alias(hash_col)
    hot_keys_df = F.broadcast(
        rows.groupBy(key_hash)
        .count()
        .filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"), hash_col)
        .limit(MAX_HOT_KEYS)
        .select(
            hash_col,
            F.least(F.ceil(F.col("count") / ROWS_PER_SLICE), F.lit(NUM_SALTS)).alias(
                num_salts_col
            ),
        )
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, hash_col, "left")
            .withColumn(salt_col, salt)
            .drop(hash_col, num_salts_col)
        )

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(per_key, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key, with any additional ``aggregates`` over its group.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    return _select_one_per_key(rows, keys, order, F.max_by, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like :func:`last_per_key`, but return the first row. Nulls sort first."""
    return _select_one_per_key(rows, keys, order, F.min_by, aggregates)


def semi_join_on_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Return exactly the stored rows whose key occurs in a batch of at most ``batch_size`` rows (null-safe).

    For a small batch, the key hashes are broadcast first, so that most rows of a large table are filtered out
    during the scan instead of being shuffled.
    """
    if batch_size <= MAX_BROADCAST_HASHES:
        key_hashes_df = batch_df.select(F.xxhash64(*keys).alias("_wanted"))
        stored = stored.join(
            F.broadcast(key_hashes_df),
            F.xxhash64(*keys) == F.col("_wanted"),
            "left_semi",
        )
    return _join_on_keys(stored, batch_df, keys, "left_semi")


def anti_join_on_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key doesn't occur in the batch (null-safe)."""
    return _join_on_keys(stored, batch_df, keys, "left_anti")


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may occur in ``other_df`` and those whose key definitely doesn't.

    Works like a null-safe Bloom filter: a bitmap of at most ``BIT_MAP_WORDS`` words is broadcast, so ``rows`` isn't
    shuffled. Each million keys in ``other_df`` adds under 1% to the false positive rate, so the candidate rows
    still need an exact check.
    """
    word_col, bits_col = (unique_column_name(name, rows) for name in ("word", "bits"))
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BIT_MAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = other_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    joined_df = rows.join(F.broadcast(bitmap_df), word_index == F.col(word_col), "left")
    is_candidate = F.getbit(bits_col, bit_index).eqNullSafe(1)
    return joined_df.filter(is_candidate).drop(word_col, bits_col), joined_df.filter(
        ~is_candidate
    ).drop(word_col, bits_col)


def split_by_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`semi_join_on_keys` and :func:`anti_join_on_keys`.

    For a large batch, both sides are prefiltered so that only candidate matches are shuffled.
    """
    if batch_size < MIN_PREFILTER_ROWS:
        return semi_join_on_keys(stored, batch_df, keys, batch_size), anti_join_on_keys(
            stored, batch_df, keys
        )
    candidates_df, unmatched_df = prefilter_by_keys(stored, batch_df, keys)
    filtered_batch_df, _ = prefilter_by_keys(batch_df, candidates_df, keys)
    return _join_on_keys(
        candidates_df, filtered_batch_df, keys, "left_semi"
    ), unmatched_df.union(anti_join_on_keys(candidates_df, filtered_batch_df, keys))


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Use before expensive per-row work.

    Don't use on the result of a join or aggregation, where counting partitions triggers execution.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def _join_on_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    batch_keys_df = batch_df.select(
        *(F.col(key).alias(f"_wanted_{key}") for key in keys)
    )
    return stored.join(
        batch_keys_df,
        reduce(and_, (F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys)),
        how,
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    non_key_struct = F.expr(
        f"struct({', '.join(f'`{name}`' for name in rows.columns if name not in keys)})"
    )
    grouped_df = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_picked"), *aggregates
    )
    return grouped_df.select(*keys, "_picked.*", *grouped_df.columns[len(keys) + 1 :])
