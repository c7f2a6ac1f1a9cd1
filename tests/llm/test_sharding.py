import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartmill.llm import queries, sharding
from tests.compare import LazyTables, collect_dicts, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    make_document_rows,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, n) for shard in sizes for n in range(sizes[shard])
    }


@pytest.mark.parametrize("shards", [1, 2, 40, 1000])
def test_jump_hash_is_uniform_and_remaps_keys_only_to_new_shard(shards):
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    before = sharding.jump_hash(keys, shards)
    after = sharding.jump_hash(keys, shards + 1)
    assert list(before[:200]) == [
        reference_jump_hash(int(key), shards) for key in keys[:200]
    ]
    assert set(after[before != after]) == {shards}
    expected_per_shard = len(keys) / (shards + 1)
    assert (
        np.abs(np.bincount(after) - expected_per_shard).max()
        < 5 * expected_per_shard**0.5
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "SLICES_PER_SHARD", 4)
    rows = (
        EDGE_CASE_ROWS
        + make_document_rows(map(str, range(100)))
        + [(None, str(number), None, None) for number in range(50)]
    )
    docs = documents(spark, rows).selectExpr("*", "'old' AS shard", "'old' AS SLOT")
    sharded_df, repartitioned_df = (
        sharding.assign_shards(df, 3, tie_breakers=["text"])
        for df in (docs, docs.repartition(5))
    )
    actual = collect_and_check_rows(sharded_df, rows)
    assert_contiguous_slots(actual)
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(
        {row[0] for row in rows}
    )
    assert sorted(map(repr, actual)) == sorted(
        map(repr, collect_dicts(repartitioned_df))
    )


def test_each_scan_needs_only_one_python_worker(cluster):
    sharded_df = sharding.assign_shards(cluster.range(500).toDF("doc_id"), 3)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("Range (") == 2


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharded_df = sharding.assign_shards(spark.range(500).toDF("doc_id"), 3)
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert [(doc_id,) for doc_id in written_ids] == collect_tuples(
        sharded_df.orderBy("shard", "slot"), "doc_id"
    )


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert (
        collect_and_check_rows(sharding.assign_shards(documents(spark, []), 4), [])
        == []
    )
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)


def test_document_shards_job_on_generated_documents(spark, generated_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in LazyTables(generated_dir)["documents"]
    }
    rows = collect_dicts(queries.document_shards(spark, generated_dir))
    assert_contiguous_slots(rows)
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["shard"] for row in rows} == set(range(40))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {40}
