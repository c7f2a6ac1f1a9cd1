"""Tests for how a load distributes parsing across tasks. All documents and rows are synthetic."""

import pytest

from chartmill import ingest_files
from chartmill.cluster import scratch
from chartmill.plans import batch
from tests.compare import largest_share
from tests.samples import document, note
from tests.test_ingest import make_landing_df
from tests.test_shuffle_volume import wide_rows

FILES = {f"{i}.json": document(f"D-{i}", note(str(i))) for i in range(3_000)}


def spy_on_parsing(monkeypatch, metric_fn):
    """Patch ``stage_documents`` and return a list that collects ``metric_fn(files_df)`` for each subsequent call."""
    metrics = []
    stage_documents = batch.stage_documents

    def spy(files_df, *args):
        metrics.append(metric_fn(files_df))
        return stage_documents(files_df, *args)

    monkeypatch.setattr(batch, "stage_documents", spy)
    return metrics


def test_skewed_input_is_parsed_evenly_across_cores(
    spark, rules, warehouse, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    largest_shares = spy_on_parsing(monkeypatch, largest_share)
    skewed_df = (
        make_landing_df(spark, FILES)
        .selectExpr("*", "right(file_path, 5) AS suffix")
        .repartition(num_cores, "suffix")
    )
    assert ingest_files(skewed_df, rules, warehouse).files_processed == len(FILES)
    assert largest_shares == [pytest.approx(1 / num_cores, abs=0.01)]


def test_large_file_staged_by_one_task_is_read_in_multiple_partitions(cluster):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "3m")
    with scratch.scratch_scope(cluster):
        staged = scratch.stage_balanced(
            wide_rows(cluster, 0, 60_000).coalesce(1), "rows"
        )
        assert staged.count == 60_000 and largest_share(staged.frame) < 0.35
