"""Shared Spark helpers for the corpus operators: document keys, result joins, materialisation and sampling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.scratch import MaterializedResult, new_scratch_path, write_rows
from chartmill.cluster.skew import unique_column_name

DOC_KEY_COLUMNS = ["id", "variant"]

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def words_of(text: Column) -> Column:
    """Tokenize a text on whitespace. Splitting on a single character avoids the regex engine."""
    for whitespace_char in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_hash(*extra_key_cols: str) -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), *extra_key_cols)


def key_columns(*extra_key_cols: str) -> list[Column]:
    """Return the two non-null long columns that identify and order documents.

    ``extra_key_cols`` are included in the hash to distinguish documents with the same ID and text.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        text_hash(*extra_key_cols).alias("variant"),
    ]


def join_results(
    docs: DataFrame, results: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Left-join ``results``, which must have at most one row per document key. Unmatched documents get nulls."""
    result_cols = [name for name in results.columns if name not in DOC_KEY_COLUMNS]
    join_key = unique_column_name("document_key", docs)
    keyed_docs = docs.withColumn(
        join_key, F.struct(*key_columns(*extra_key_cols))
    ).drop(*result_cols)
    return keyed_docs.join(
        results.select(F.struct(*DOC_KEY_COLUMNS).alias(join_key), *result_cols),
        join_key,
        "left",
    ).drop(join_key)


def with_passthrough_columns(
    docs: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a function that filters or repeats rows, and return the result with exactly the input columns.

    Columns that operators don't read are temporarily renamed so that result columns cannot overwrite them.
    """
    temp_names = [
        name if name.lower() in _OPERATOR_INPUT_COLUMNS else f"aside_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return select_rows(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def materialise(
    rows: DataFrame, name: str, path: str | None = None, **metrics: Column
) -> MaterializedResult:
    """Write ``rows`` to shared scratch space, or to ``path``, and clean up the upstream shuffle files.

    Spark would otherwise keep those files until the next garbage collection, so a multi-step job would need disk
    space for all of its shuffles at once.
    """
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        return write_rows(rows, path or new_scratch_path(spark, name), **metrics)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is writing, then disable it again if it was originally off.

    Spark only exposes this as a session-level setting, so the override is reference-counted. A dedicated session would
    isolate other jobs from the change, but would start a second set of Python workers.
    """
    with _cleanup_lock:
        is_overridden = (
            _cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() != "true"
        )
        if is_overridden:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if is_overridden and (remaining_refs := _cleanup_ref_counts.pop(spark) - 1):
                _cleanup_ref_counts[spark] = remaining_refs
            elif is_overridden:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def sample_training_rows(rows: DataFrame, sample_hash: Column, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the lowest ``sample_hash``. Only hashes are ranked across the table."""
    cutoff = (
        rows.select(sample_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    candidates = rows.filter(sample_hash <= F.lit(cutoff).cast("long")).distinct()
    return candidates.orderBy(sample_hash, F.xxhash64(*rows.columns)).limit(size)
