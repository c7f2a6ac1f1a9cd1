"""Tests for loading from file notifications and manifests, with read retries. All files and failures are synthetic."""

import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartmill import cli
from chartmill.sources import landing, schemas
from chartmill.sources.file_store import FileStore
from chartmill.streaming import loads, notices
from chartmill.streaming.notices import NoticeLoader, RetryPolicy
from tests.compare import make_df, collect_tuples
from tests.samples import START_TIME, document, note

TEN_MINUTE_RETRY_POLICY = RetryPolicy(attempts=3, delay=timedelta(minutes=10))


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_notifications_df(spark, *rows):
    return make_df(spark, "file_path string, landed_at timestamp", rows)


def stored(warehouse, table, *columns):
    return sorted(collect_tuples(warehouse.read(table), *columns))


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return path


@pytest.fixture
def store(spark, folder, tmp_path):
    """Return a file store that logs every read and fails one attempt per exclamation mark in the file name."""
    log_path = tmp_path / "reads.txt"
    log_path.touch()

    class FlakyFileStore(FileStore):
        def fetch(self, path, attempt):
            with open(log_path, "a") as log_file:
                log_file.write(f"{path}\n")
            if attempt <= path.count("!"):
                raise TimeoutError(path)
            return super().fetch(path, attempt)

        def take_reads(self):
            reads = sorted(log_path.read_text().splitlines())
            log_path.write_text("")
            return reads

    return FlakyFileStore.at(spark, str(folder), tries=1)


def write_landing_files(folder, ids_by_name):
    for name, document_id in ids_by_name.items():
        Path(folder, name).write_text(document(document_id, note(name)))


def test_failed_read_is_retried_after_delay_and_dead_lettered_only_after_last_attempt(
    spark, rules, warehouse, folder, store
):
    write_landing_files(folder, {"late!.json": "D-1", "never!!!.json": "D-2"})
    (folder / "broken.json").write_text("{")
    names = (
        "late!.json",
        "never!!!.json",
        "broken.json",
        "broken.json",
        "notes.txt",
        None,
    )
    notifications_df = make_notifications_df(
        spark, *((name, START_TIME) for name in names)
    )
    loader = NoticeLoader(store, rules, warehouse, TEN_MINUTE_RETRY_POLICY)

    assert loader.load(notifications_df, now=at(60)).files_received == 1
    assert store.take_reads() == ["broken.json", "late!.json", "never!!!.json"]
    assert (
        stored(warehouse, schemas.PENDING_READS, "attempts", "due_at")
        == [(1, at(70))] * 2
    )
    assert (
        loader.load(notifications_df, now=at(69)) is None and store.take_reads() == []
    )
    assert loader.load(notifications_df, now=at(75)).files_processed == 1
    assert stored(warehouse, schemas.DEAD_LETTERS, "reason") == [("malformed_json",)]
    assert (
        loader.load(
            make_notifications_df(spark, ("../outside.json", None)), now=at(85)
        ).files_failed
        == 1
    )

    assert stored(
        warehouse,
        schemas.FILE_OUTCOMES,
        "file_path",
        "attempts",
        "last_attempt_at",
        "reason",
    ) == [
        ("broken.json", 1, at(60), "malformed_json"),
        ("late!.json", 2, at(75), None),
        ("never!!!.json", 3, at(85), "unreadable_file"),
    ]
    assert stored(warehouse, schemas.DEAD_LETTERS, "reason") == [
        ("malformed_json",),
        ("unreadable_file",),
    ]
    assert stored(warehouse, schemas.PENDING_READS, "file_path", "attempts") == [
        ("../outside.json", 1)
    ]


@pytest.mark.parametrize(
    "cuts", [[4], [1, 2, 4]], ids=["one stretch", "three stretches"]
)
def test_backlog_is_deduplicated_in_order_of_successful_reads(
    spark, rules, warehouse, folder, store, cuts
):
    write_landing_files(
        folder, {"m!.json": "D-1", "a.json": "D-2", "b.json": "D-1", "z!!.json": "D-3"}
    )
    backlog = [
        ("m!.json", at(0)),
        ("a.json", at(10)),
        ("b.json", at(10)),
        ("z!!.json", at(11)),
    ]
    for end_offset in cuts:
        NoticeLoader(store, rules, warehouse, TEN_MINUTE_RETRY_POLICY).catch_up(
            make_notifications_df(spark, *backlog[:end_offset])
        )
    NoticeLoader(store, rules, warehouse, TEN_MINUTE_RETRY_POLICY).settle()
    assert stored(
        warehouse,
        schemas.FILE_OUTCOMES,
        "file_path",
        "attempts",
        "last_attempt_at",
        "reason",
    ) == [
        ("a.json", 1, at(10), None),
        ("b.json", 1, at(10), None),
        ("m!.json", 2, at(10), "duplicate_document_id"),
        ("z!!.json", 3, at(31), None),
    ]
    assert len(store.take_reads()) == 7 and warehouse.snapshot().is_empty(
        schemas.PENDING_READS
    )


def test_manifest_trigger_skips_listing_and_reads_only_unprocessed_paths(
    spark, rules, warehouse, folder, store, tmp_path, monkeypatch
):
    def run_trigger(*names):
        make_notifications_df(
            spark, *((name, START_TIME) for name in names)
        ).write.mode("append").parquet(manifest_path)
        loads.watch_manifest(
            manifest_path, store, rules, warehouse, str(tmp_path / "progress")
        ).awaitTermination()
        return store.take_reads()

    def ingest_then_crash(*args, ingest_fn=notices.ingest_files, **kwargs):
        ingest_fn(*args, **kwargs)
        raise OSError("lost before the stream could record its progress")

    manifest_path = str(tmp_path / "manifest")
    monkeypatch.delattr(landing, "_list_json_files")
    write_landing_files(
        folder,
        {"1.json": "D-1", "2!.json": "D-2", "3.json": "D-3", "unannounced.json": "D-4"},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(notices, "ingest_files", ingest_then_crash)
        run_trigger("1.json", "2!.json")
    assert store.take_reads() == ["1.json", "2!.json"]
    assert run_trigger("1.json", "3.json") == ["2!.json", "3.json"]
    assert run_trigger("2!.json") == []
    outcomes = stored(
        warehouse, schemas.FILE_OUTCOMES, "file_path", "attempts", "disposition"
    )
    assert outcomes == [
        ("1.json", 1, "processed"),
        ("2!.json", 2, "processed"),
        ("3.json", 1, "processed"),
    ]


def test_retries_continue_without_new_notifications(
    spark, rules, warehouse, folder, store, tmp_path
):
    write_landing_files(folder, {"slow!!.json": "D-1"})
    make_notifications_df(spark, ("slow!!.json", START_TIME)).write.parquet(
        str(tmp_path / "manifest")
    )
    query = loads.watch_manifest(
        str(tmp_path / "manifest"),
        store,
        rules,
        warehouse,
        str(tmp_path / "at"),
        "1 second",
    )
    deadline = time.monotonic() + 300
    try:
        while (
            warehouse.snapshot().is_empty(schemas.RUNS) and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert stored(warehouse, schemas.FILE_OUTCOMES, "attempts", "disposition") == [
        (3, "processed")
    ]


def test_listed_file_loads_on_next_trigger_after_failed_read(
    rules, warehouse, folder, store
):
    write_landing_files(folder, {"1!.json": "D-1"})
    assert loads.ingest_new_files(store, rules, warehouse) is None
    assert loads.ingest_new_files(store, rules, warehouse).files_processed == 1
    assert warehouse.snapshot().is_empty(schemas.DEAD_LETTERS)


def test_cli_watches_manifest_without_timestamps(
    spark, awkward_dir, warehouse, folder, tmp_path
):
    make_notifications_df(spark, ("missing.json", None)).drop(
        "landed_at"
    ).write.parquet(str(tmp_path / "manifest"))
    command = [
        "watch",
        "--input",
        str(folder),
        "--rules",
        awkward_dir,
        "--warehouse",
        warehouse.root,
    ]
    command += [
        "--manifest",
        str(tmp_path / "manifest"),
        "--progress",
        str(tmp_path / "progress"),
        "--attempts",
        "2",
    ]
    for expected_outcomes in ([], [(2, "unreadable_file")], [(2, "unreadable_file")]):
        cli.main(command, spark)
        assert (
            stored(warehouse, schemas.FILE_OUTCOMES, "attempts", "reason")
            == expected_outcomes
        )
