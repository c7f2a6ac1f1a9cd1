"""Tests for loads that read paths from a manifest instead of listing the landing folder. All files are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from chartmill import cli
from chartmill.sources import landing
from chartmill.sources.file_store import FileStore
from tests.compare import assert_same_rows, make_df, collect_dicts, collect_tuples
from tests.samples import START_TIME


def make_manifest_df(spark, paths):
    return make_df(spark, "file_path string", [(path,) for path in paths]).coalesce(1)


def test_manifest_matches_listing_and_distributes_flat_folder_across_tasks(
    spark, tmp_path, monkeypatch
):
    names = [
        *(f"{i}.json" for i in range(200)),
        "_hidden [1].json",
        "folder.json/inner.json",
        "notes.txt",
    ]
    (tmp_path / "folder.json").mkdir()
    for size, name in enumerate(names):
        (tmp_path / name).write_text(" " * size)
    expected_rows = collect_dicts(landing.read_landing_folder(spark, str(tmp_path)))
    manifest_df = make_manifest_df(spark, [*names, *names, "folder.json", None])
    monkeypatch.delattr(landing, "_list_json_files")

    files_df = landing.read_landing_folder(spark, str(tmp_path), manifest_df)
    listing = landing.list_landing_folder(
        spark,
        str(tmp_path),
        lambda df: df.withColumn("task", F.spark_partition_id()),
        manifest_df,
    )

    assert_same_rows(collect_dicts(files_df), expected_rows, files_df.columns)
    assert listing.frame.select("task").distinct().count() >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_looks_up_only_files_with_incomplete_inventory_metadata(spark, tmp_path):
    class RestrictedLookupFileStore(FileStore):
        def look_up(self, path):
            if path != "bare.json":
                raise RuntimeError(f"{path} was looked up.")
            return super().look_up(path)

    (tmp_path / "landing").mkdir()
    for name in ("landing/twice.json", "landing/bare.json", "outside.json"):
        (tmp_path / name).write_text("{}")
    next_day = START_TIME + timedelta(days=1)
    rows = [
        ("twice.json", START_TIME, 7),
        ("twice.json", next_day, 2),
        ("twice.json", None, None),
        ("bare.json", next_day, None),
    ]
    rows += [("gone.json", START_TIME, 5), ("../outside.json", START_TIME, 2)]
    inventory_df = make_df(
        spark, "file_path string, landed_at timestamp, size_bytes int", rows
    )

    files_df = landing.read_landing_folder(
        spark,
        RestrictedLookupFileStore.at(spark, str(tmp_path / "landing")),
        inventory_df,
    )

    assert sorted(
        collect_tuples(
            files_df,
            "file_path",
            F.col("landed_at") == next_day,
            "size_bytes",
            "raw_text",
        )
    ) == [
        ("../outside.json", False, 2, None),
        ("bare.json", False, 2, "{}"),
        ("gone.json", False, 5, None),
        ("twice.json", True, 2, "{}"),
    ]


def test_ingests_only_manifest_files_and_counts_missing_file_as_failed(
    spark, awkward_dir, tmp_path, capsys
):
    folder = tmp_path / "landing"
    manifest_path = str(tmp_path / "manifest")
    folder.mkdir()
    for name in ("named.json", "not named.json", "nor this.json"):
        (folder / name).write_text("{")
    make_manifest_df(spark, ["named.json", "missing.json"]).write.parquet(manifest_path)
    options = [
        "--input",
        str(folder),
        "--rules",
        str(awkward_dir),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]

    cli.main(["ingest", *options, "--manifest", manifest_path], spark)

    run = json.loads(capsys.readouterr().out)
    assert (run["files_received"], run["files_failed"]) == (2, 2)


def test_rejects_path_traversal_in_manifest(spark, tmp_path):
    with pytest.raises(PythonException, match="Not a plain relative path"):
        landing.read_landing_folder(
            spark, str(tmp_path), make_manifest_df(spark, ["../outside.json"])
        )
