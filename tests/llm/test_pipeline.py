from collections import Counter
from posixpath import dirname

import pytest

import corpus_pipeline
from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.cluster.storage import HadoopPath
from tests.compare import make_df, collect_dicts
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    words,
)

BENCHMARK_ITEM = prose("benchmark item", 40)
CLEAN_ROWS = [
    (100 + seed, prose(seed, 200), "en", ("web", "news")[seed % 2])
    for seed in range(60)
]
JUNK, COPY, NEAR_COPY, LEAK = PLANTED = make_document_rows(
    [
        prose(0, 200).replace("w", "$"),
        CLEAN_ROWS[40][1],
        CLEAN_ROWS[41][1] + " w1 w2",
        f"{prose(99, 100)}\n{BENCHMARK_ITEM}",
    ],
    first_id=500,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    docs = documents(spark, rows).selectExpr(
        "*", "'kept' AS kept", "'copies' AS copies", "'matches' AS matches"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs.dtypes


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input DataFrame by stage name. Populated when the pipeline runs."""
    inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, data_dir: stage(
            spark, inputs.setdefault(name, docs), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs


def test_each_stage_removes_targeted_rows_and_keeps_clean_documents(
    spark, tmp_path, stage_inputs
):
    labels = [
        *((row[0], 1, 0) for row in CLEAN_ROWS[:30]),
        (JUNK[0], 1, 0),
        (JUNK[0], 0, 0),
        (None, 1, 0),
        (9, None, None),
    ]
    input_dtypes = write_tables(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + CLEAN_ROWS + PLANTED,
        labels,
        [(1, BENCHMARK_ITEM), (None, None)],
    )

    output_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))

    assert all(docs.dtypes == input_dtypes for docs in stage_inputs.values())
    id_counts = (
        Counter(row["doc_id"] for row in collect_dicts(docs))
        for docs in stage_inputs.values()
    )
    _, filtered, deduplicated, decontaminated, mixed = id_counts
    assert not {JUNK[0], 1, 2, 3} & filtered.keys()
    assert filtered - deduplicated == Counter([6, COPY[0], NEAR_COPY[0]])
    assert deduplicated - decontaminated == Counter(
        [LEAK[0]]
    ) and decontaminated.keys() >= {row[0] for row in CLEAN_ROWS}
    assert (
        mixed <= decontaminated + decontaminated
        and max(mixed[row[0]] for row in CLEAN_ROWS) == 2
    )
    assert Counter(row["doc_id"] for row in output_rows) == mixed
    assert len({(row["shard"], row["slot"]) for row in output_rows}) == len(output_rows)
    assert all(
        row[name] == name
        for row in output_rows
        for name in (*CONFLICTING_COLUMN_NAMES, "kept", "copies", "matches")
    )


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "mixing", "sharding"]
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, name):
    blank_rows = [row for row in EDGE_CASE_ROWS if not words(row[1])]
    write_tables(spark, tmp_path, [], [], [(1, BENCHMARK_ITEM)])
    rows = collect_dicts(
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, blank_rows + CLEAN_ROWS[:8]), str(tmp_path)
        )
    )
    output_counts = Counter(row["doc_id"] for row in rows)
    input_counts = Counter(row[0] for row in blank_rows + CLEAN_ROWS[:8])
    assert (
        output_counts <= input_counts + input_counts
        if name == "mixing"
        else output_counts == input_counts
    )


def test_empty_tables(spark, tmp_path):
    input_dtypes = write_tables(spark, tmp_path, [], [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.dtypes == [
        *input_dtypes,
        ("shard", "int"),
        ("slot", "bigint"),
    ]


def test_quality_filter_leaves_no_model_in_scratch_storage(spark, tmp_path):
    rows = make_document_rows(
        prose(seed, 5_000, vocabulary=5_000) for seed in range(10)
    )
    write_tables(spark, tmp_path, rows, [(row[0], 1, 0) for row in rows], [])
    with scratch_scope(spark):
        filtered_df = corpus_pipeline.filter_by_quality(
            spark, documents(spark, rows), str(tmp_path)
        )
        assert (
            HadoopPath(spark, dirname(new_scratch_path(spark, "unused"))).size()
            < 100_000
        )
        assert len(collect_dicts(filtered_df)) == len(rows)
