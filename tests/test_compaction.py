"""Tests for compacting small writes between streaming batches. All keys and documents are synthetic."""

from functools import partial

import pytest

from chartmill.plans import compaction
from chartmill.plans.compaction import merge_small_writes
from chartmill.plans.routing import OWNED, SHARED
from chartmill.sources import schemas
from chartmill.sources.warehouse import ZONE_COLUMN, Transaction
from chartmill.streaming import loads, notices
from tests.compare import get_input_files, collect_tuples
from tests.samples import document, note


def hashed(spark, start, stop, tasks=1):
    return spark.range(start, stop, 1, tasks).selectExpr(
        "id", "sha2(string(id), 256) AS content_hash"
    )


def append(warehouse, table, *dfs):
    with warehouse.transaction() as tx:
        for df in dfs:
            tx.append(table, df)


def test_folder_count_and_write_amplification_grow_logarithmically(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "TINY_BYTES", 1)
    folder_counts, written_files = [], set()
    for batch in range(12):
        append(warehouse, "keys", hashed(spark, 5_000 * batch, 5_000 * (batch + 1)))
        written_files |= get_input_files(warehouse.read("keys"))
        merge_small_writes(warehouse, at_least=3)
        written_files |= get_input_files(warehouse.read("keys"))
        folder_counts.append(len(warehouse.snapshot().folders("keys")))

    assert max(folder_counts) <= 5
    written_bytes, live_bytes = (
        sum(file.stat().st_size for file in files)
        for files in (written_files, get_input_files(warehouse.read("keys")))
    )
    assert written_bytes < 3.1 * live_bytes
    assert sorted(collect_tuples(warehouse.read("keys"), "id")) == list(
        zip(range(60_000))
    )


def test_compaction_skips_large_writes_and_preserves_summaries(spark, warehouse):
    append(warehouse, schemas.FILE_HASHES, hashed(spark, 100, 50_000))
    large_write_folders = warehouse.snapshot().folders(schemas.FILE_HASHES)
    append(warehouse, schemas.FILE_HASHES, hashed(spark, 0, 50), hashed(spark, 50, 100))
    with warehouse.transaction() as tx:
        tx.record(schemas.FILE_HASHES, rows=50_000)

    assert merge_small_writes(warehouse, at_least=2, below_bytes=1) == []
    assert merge_small_writes(warehouse, at_least=2) == [schemas.FILE_HASHES]

    snapshot = warehouse.snapshot()
    (compacted_folder,) = set(
        snapshot.folders(schemas.FILE_HASHES)
    ).symmetric_difference(large_write_folders)
    assert snapshot.read(schemas.FILE_HASHES, [compacted_folder]).count() == 100
    assert (
        snapshot.summary(schemas.FILE_HASHES, "rows", lambda df: df.count()) == 50_000
    )


def test_multipart_write_counts_once_and_noop_compaction_does_not_commit(
    spark, warehouse
):
    append(warehouse, "keys", hashed(spark, 0, 32, tasks=32))
    with warehouse.transaction() as tx:
        tx.delete("keys", hashed(spark, 0, 1), ["id"], 1)
    assert len(warehouse.snapshot().folders("keys")) == 4
    assert (
        merge_small_writes(warehouse, at_least=3) == []
        and warehouse.latest_version() == 2
    )


def test_compaction_failure_before_commit_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    def raise_connection_error(_tx):
        raise ConnectionError

    append(warehouse, "keys", hashed(spark, 0, 2), hashed(spark, 0, 2))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "commit", raise_connection_error)
        merge_small_writes(warehouse, at_least=2)
    assert merge_small_writes(warehouse, at_least=2) == ["keys"]
    assert sorted(collect_tuples(warehouse.read("keys"), "id")) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_incremental_ingestion_detects_duplicates_after_compaction(
    rules, warehouse, tmp_path, monkeypatch
):
    def write_and_ingest(**contents_by_name):
        for name, content in contents_by_name.items():
            (landing_dir / f"{name}.json").write_text(content)
        run = loads.ingest_new_files(str(landing_dir), rules, warehouse)
        return run.id, run.files_processed, run.files_duplicate

    monkeypatch.setattr(
        notices, "merge_small_writes", partial(merge_small_writes, at_least=2)
    )
    landing_dir = tmp_path / "landing"
    first_document = document("D-1", note("a"))
    landing_dir.mkdir()

    assert write_and_ingest(a=first_document, b=document(None, note("b"))) == (1, 2, 0)
    assert write_and_ingest(c=document("D-2", note("c"))) == (2, 1, 0)
    assert write_and_ingest(
        copy=first_document,
        resent=document("D-2", note("d")),
        e=document(None, note("e")),
    ) == (3, 1, 2)

    snapshot = warehouse.snapshot()
    claims = sorted(
        collect_tuples(
            snapshot.read_with_zones(schemas.CLAIMS), "file_gcs_path", ZONE_COLUMN
        )
    )
    assert claims == [("a.json", OWNED), ("c.json", OWNED), ("e.json", SHARED)]
    assert (
        snapshot.read(schemas.WIDE_TABLE).count() == 3
        and len(snapshot.folders(schemas.CLAIMS, OWNED)) == 1
    )
    assert all(
        len(snapshot.folders(table)) == 1
        for table in (schemas.FILE_HASHES, schemas.FILE_OUTCOMES, schemas.RUNS)
    )
