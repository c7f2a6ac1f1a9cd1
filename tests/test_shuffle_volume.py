"""Tests that large loads and updates minimise shuffle volume. All documents, keys and rows are synthetic."""

import re

from pyspark.sql import functions as F

from chartmill import RuleSet, Warehouse
from chartmill.cluster import skew
from chartmill.functions.text import stable_id
from chartmill.operators import facts
from chartmill.operators.disposition import assign_dispositions
from chartmill.operators.fingerprints import BY_DOCUMENT_ID
from chartmill.operators.merge import deduplicate_lines
from chartmill.plans import sinks
from chartmill.plans.batch import prepare_batch
from chartmill.sources.schemas import CURRENT_RESULTS, LAB_RESULTS, RECORD_TYPES
from chartmill.sources.tables import INPUT_SCHEMAS
from chartmill.sources.warehouse import conform_to_schema
from chartmill.streaming.loads import upsert_latest_results
from tests.compare import make_df, collect_tuples
from tests.samples import discharge, document, lab_report


def make_file_disposition_df(spark, rules):
    text = document("D", lab_report(("Hb", "12")), discharge("Zol"))
    files_df = make_df(spark, "file_path string, raw_text string", [("1.json", text)])
    return prepare_batch(files_df, rules.profiles, for_tables=RECORD_TYPES).judged


def get_shuffle_types(df):
    return re.findall(
        r"Exchange (hash|range)partitioning",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(False)
    return sum(
        executors.apply(idx).totalShuffleWrite() for idx in range(executors.size())
    )


def wide_rows(spark, start, stop):
    """Return a DataFrame whose rows exceed 500 bytes and resist shuffle compression."""
    hash_exprs = ", ".join(f"sha2(concat(id, '{salt}'), 512)" for salt in "abcd")
    return spark.range(start, stop).selectExpr(
        "string(id) AS id", f"concat({hash_exprs}) AS noise", f"{start} AS sent"
    )


def test_lab_rows_use_single_range_shuffle(spark, rules):
    assert get_shuffle_types(
        facts.lab_rows(make_file_disposition_df(spark, rules), rules)
    ) == ["range"]


def test_range_partitioned_dedup_colocates_equal_ids_and_distributes_large_document(
    cluster,
):
    colliding_lines = [
        (None, "x", None),
        ("", "x", ""),
        ("a|b", "c", "d"),
        ("a", "b", "c|d"),
    ]
    rows = [
        (*line, idx)
        for idx, line in enumerate(
            colliding_lines + [("large", "x", str(n % 400)) for n in range(800)]
        )
    ]
    lines_df = make_df(
        cluster, "document_id string, name string, result string, at int", rows
    )
    line_id = stable_id(*map(F.col, lines_df.columns[:3]))
    deduplicated_df = deduplicate_lines(
        lines_df, line_id, "result", ["at"], in_ranges=True
    )
    actual = collect_tuples(
        deduplicated_df.withColumn("task", F.spark_partition_id()), "at", "task"
    )
    assert sorted(idx for idx, _ in actual) == [1, 3, *range(404, 804)]
    assert len({partition_id for _, partition_id in actual}) >= 8


def test_medication_rows_use_single_range_shuffle(spark, rules):
    assert get_shuffle_types(
        facts.build_medication_rows(make_file_disposition_df(spark, rules), rules)
    ) == ["range"]


def test_large_delete_shuffles_only_candidate_rows(cluster, tmp_path):
    warehouse = Warehouse(cluster, str(tmp_path))
    with warehouse.transaction() as tx:
        tx.append("rows", wide_rows(cluster, 0, 20_000))
        bytes_before = get_shuffle_write_bytes(cluster)
        deleted_df = tx.delete(
            "rows", wide_rows(cluster, 19_990, 119_990), ["id"], 100_000
        )
    assert get_shuffle_write_bytes(cluster) - bytes_before < 20_000 * 250
    assert (deleted_df.count(), warehouse.read("rows").count()) == (10, 19_990)


def test_split_by_keys_is_exact_despite_bitmap_collisions(cluster, monkeypatch):
    monkeypatch.setattr(skew, "BIT_MAP_WORDS", 1)
    stored_keys = [None, None, "", *map(str, range(100)), "7", "70"]
    batch_keys = [None, *map(str, range(50, 120))]
    input_dfs = (
        make_df(cluster, "id string", zip(keys)) for keys in (stored_keys, batch_keys)
    )
    for df, is_matched in zip(
        skew.split_by_keys(*input_dfs, ["id"], skew.MIN_PREFILTER_ROWS), (True, False)
    ):
        expected = [(key,) for key in stored_keys if (key in batch_keys) == is_matched]
        assert sorted(collect_tuples(df), key=repr) == sorted(expected, key=repr)


def test_large_merge_excludes_new_rows_from_join(cluster, tmp_path):
    warehouse = Warehouse(cluster, str(tmp_path))
    with warehouse.transaction() as tx:
        tx.append(
            "rows", wide_rows(cluster, 0, 100).withColumn("outcome", F.lit("kept"))
        )
        bytes_before = get_shuffle_write_bytes(cluster)
        sinks.merge_into(tx, "rows", wide_rows(cluster, 90, 100_090), 100_000)
    assert get_shuffle_write_bytes(cluster) - bytes_before < 100_000 * 100
    outcomes = collect_tuples(
        warehouse.read("rows").groupBy("outcome", "sent").count(),
        "outcome",
        "sent",
        "count",
    )
    assert sorted(outcomes) == [
        ("inserted", 90, 99_990),
        ("kept", 0, 90),
        ("updated", 90, 10),
    ]


def test_large_lab_line_upsert_does_not_shuffle_new_result_ids(
    cluster, awkward_dir, tmp_path
):
    def make_lines_df(start, stop, item_id_expr):
        column_exprs = (
            "string(id div 20) AS document_id",
            "'Hb' AS test_name",
            "string(id % 20) AS raw_result",
        )
        df = cluster.range(start, stop).selectExpr(
            f"{item_id_expr} AS item_id", *column_exprs
        )
        return conform_to_schema(df, INPUT_SCHEMAS["lab_items"])

    rules = RuleSet.from_folder(cluster, awkward_dir)
    warehouse = Warehouse(cluster, str(tmp_path))
    upsert_latest_results(make_lines_df(0, 100, "95"), rules, warehouse)
    bytes_before = get_shuffle_write_bytes(cluster)
    upsert_latest_results(make_lines_df(90, 100_090, "id"), rules, warehouse)
    assert get_shuffle_write_bytes(cluster) - bytes_before < 100_000 * 256
    latest_item_ids = sorted(
        item_id
        for (item_id,) in collect_tuples(
            warehouse.read(CURRENT_RESULTS).select("item_id")
        )
    )
    assert latest_item_ids == [*[95] * 96, *range(96, 100_090)]


def test_upsert_of_range_partitioned_rows_does_not_shuffle(spark, warehouse):
    bytes_before = get_shuffle_write_bytes(spark)
    with warehouse.transaction() as tx:
        added, _ = tx.upsert(LAB_RESULTS, wide_rows(spark, 100, 200), in_ranges=True)
    assert (added.count, get_shuffle_write_bytes(spark)) == (100, bytes_before)


def test_prefilter_yields_same_dispositions_without_shuffling_unique_keys(spark):
    section_expr = "struct(0 AS section_idx, 'lab_report' AS classifier, sha2(string(id % 19900), 256) AS body_hash)"
    documents_df = spark.range(20_000).selectExpr(
        *(
            "lpad(id, 5, '0') AS file_order",
            "string(NULL) AS reason",
            "sha2(string(id), 256) AS content_hash",
        ),
        *(
            "string(id % 19950) AS document_id",
            "'C' AS claim_no",
            f"array({section_expr}) AS fingerprints",
        ),
    )
    known_keys_df = make_df(spark, "key string, rule int", [("500", BY_DOCUMENT_ID)])

    def measure_dispositions(prefilter):
        bytes_before = get_shuffle_write_bytes(spark)
        dispositions_df = assign_dispositions(
            documents_df, known=known_keys_df, screen=prefilter
        )
        shuffled_bytes = get_shuffle_write_bytes(spark) - bytes_before
        return shuffled_bytes, sorted(
            collect_tuples(
                dispositions_df.filter("disposition != 'processed'"),
                "file_order",
                "reason",
            )
        )

    (baseline_bytes, baseline_rows), (prefiltered_bytes, prefiltered_rows) = (
        measure_dispositions(False),
        measure_dispositions(True),
    )
    assert (
        prefiltered_rows == baseline_rows
        and len(baseline_rows) == 101
        and prefiltered_bytes < baseline_bytes / 4
    )
