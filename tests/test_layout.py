"""Tests for point lookups and data skipping in sorted tables. All keys and rows are synthetic."""

import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartmill import Warehouse
from chartmill.operators.fingerprints import BY_CONTENT
from chartmill.plans import maintenance
from chartmill.plans.history import lookup_known_keys
from chartmill.reports.audit import inspect_document
from chartmill.sources import layout
from chartmill.sources.schemas import CLAIMS, FILE_HASHES, LAB_RESULTS, MEDICATIONS
from tests.compare import get_input_files, make_df, collect_tuples

LEDGER_ROWS = 400_000


def hashes(numbers):
    return [hashlib.sha256(str(number).encode()).hexdigest() for number in numbers]


def count_scanned_rows(df):
    """Return the number of rows the Parquet reader outputs for a simple filtered scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def get_row_group_ranges(df, column):
    """Return the sorted (min, max) statistics of ``column``, one pair per row group."""
    footers = [pq.read_metadata(file) for file in get_input_files(df)]
    row_groups = (
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    )
    column_stats = (
        row_group.column(df.columns.index(column)).statistics
        for row_group in row_groups
    )
    return sorted((stats.min, stats.max) for stats in column_stats)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("ledger")))
    with warehouse.transaction() as tx:
        tx.append(
            FILE_HASHES,
            spark.range(LEDGER_ROWS).selectExpr(
                "sha2(string(id), 256) AS content_hash"
            ),
        )
    return warehouse


def test_ledger_row_groups_are_globally_sorted_and_have_bloom_filters(ledger):
    ledger_df = ledger.read(FILE_HASHES)
    bounds = [
        bound
        for pair in get_row_group_ranges(ledger_df, "content_hash")
        for bound in pair
    ]
    assert (
        bounds == sorted(bounds)
        and len(bounds)
        >= 2 * LEDGER_ROWS / layout.TABLE_LAYOUTS[FILE_HASHES].rows_per_group
    )
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata({list(map(str, get_input_files(ledger_df)))})"
    )
    assert all(
        size
        for (size,) in column_chunks.filter("column_id = 0")
        .select("bloom_filter_length")
        .fetchall()
    )


@pytest.mark.parametrize(
    "list_length", [None, "10"], ids=["recommended settings", "default settings"]
)
def test_small_batch_scans_one_page_per_known_key_and_none_for_new_keys(
    spark, ledger, list_length
):
    session = spark.newSession()
    if list_length:
        session.conf.set(layout.IN_FILTER_THRESHOLD_SETTING, list_length)
    snapshot = Warehouse(session, ledger.root).snapshot()

    def read_candidates(keys):
        batch_df = make_df(session, "content_hash string", zip(keys))
        return snapshot.read_near(FILE_HASHES, batch_df, batch_df.columns, len(keys))

    known_keys = hashes([1, 2, 3])
    new_keys = hashes(range(-200, 0))
    assert count_scanned_rows(read_candidates(new_keys)) == 0
    assert (
        len(known_keys)
        <= count_scanned_rows(read_candidates(known_keys))
        <= len(known_keys) * layout.ROWS_PER_PAGE
    )
    for keys in (known_keys + new_keys, known_keys + hashes(range(-2_000, 0))):
        batch_df = make_df(
            session, "key string, rule int", [(key, BY_CONTENT) for key in keys]
        )
        assert sorted(
            collect_tuples(
                lookup_known_keys(snapshot, batch_df, {BY_CONTENT: len(keys)}), "key"
            )
        ) == sorted(zip(known_keys))


@pytest.mark.parametrize(
    ("extra", "bound"),
    [
        ("plain", 100),
        ("x" * 5_000, 100),
        (b"\xff\xfe", 100),
        ("plain", layout.MAX_PUSHDOWN_KEYS + 1),
    ],
    ids=["listed", "a long key", "a key that is no text", "a large batch"],
)
def test_lookup_finds_all_keys_with_or_without_predicate_pushdown(
    spark, warehouse, extra, bound
):
    def make_keys_df(keys):
        rows = [
            (key.encode() if isinstance(key, str) else key, str(i))
            for i, key in enumerate(keys)
        ]
        df = make_df(spark, "document_id binary, id string", rows)
        return df.withColumn("document_id", F.col("document_id").cast("string"))

    lookup_keys = [
        None,
        "",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "é",
        "￮",
        "\U0001f600",
        "a\x00b",
        "') OR ('",
        extra,
    ]
    with warehouse.transaction() as tx:
        tx.append(CLAIMS, make_keys_df([*lookup_keys, "other", "its", "a"]))
    matched_df = warehouse.snapshot().read_matching(
        CLAIMS, make_keys_df(lookup_keys), ["document_id"], bound
    )
    assert sorted(
        int(row_id) for (row_id,) in collect_tuples(matched_df, "id")
    ) == list(range(len(lookup_keys)))


def test_document_lookup_reads_one_row_group_per_load_and_one_after_compaction(
    spark, rules, warehouse
):
    def count_candidate_row_groups():
        return sum(
            low <= "D-4321" <= high
            for low, high in get_row_group_ranges(
                warehouse.read(LAB_RESULTS), "document_id"
            )
        )

    results_df = spark.range(300_000).selectExpr(
        "sha2(string(id), 256) AS id", "concat('D-', id % 20000) AS document_id"
    )
    with warehouse.transaction() as tx:
        for load_index in range(2):
            tx.append(
                LAB_RESULTS,
                results_df.filter(
                    F.pmod(F.xxhash64("document_id"), F.lit(2)) == load_index
                ),
            )
    assert (
        count_candidate_row_groups() <= 2
        and len(get_row_group_ranges(warehouse.read(LAB_RESULTS), "document_id")) >= 6
    )
    assert (
        count_scanned_rows(warehouse.read(LAB_RESULTS).filter("document_id = 'D-4321'"))
        <= 2 * layout.ROWS_PER_PAGE
    )
    maintenance.compact(warehouse)
    assert count_candidate_row_groups() == 1
    assert (
        inspect_document(
            *map(warehouse.read, (CLAIMS, LAB_RESULTS, MEDICATIONS)), rules, "D-4321"
        ).count()
        == 15
    )
