"""Tests for the disk usage and shuffle volume of the quality filter's model. All texts are synthetic."""

from posixpath import dirname

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.cluster.storage import HadoopPath
from chartmill.llm import corpus, packets, quality_classifier, recipe
from tests.compare import make_df
from tests.llm.brute_force import END, START, KneserNey
from tests.llm.corpora import (
    collect_and_check_rows,
    documents,
    lowercase_words,
    make_document_rows,
    prose,
)

ROWS = make_document_rows(prose(seed, 60) for seed in range(200))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_packed_columns_round_trip(keys, weights):
    columns = packets.delta_encode(
        np.array(sorted(keys), np.uint64)
    ), packets.zigzag_encode(np.array(weights, np.int64))
    key_deltas, zigzag_weights = packets.unpack(packets.pack(*columns))
    assert (
        key_deltas.cumsum().tolist(),
        packets.zigzag_decode(zigzag_weights).tolist(),
    ) == (sorted(keys), weights)


def test_model_size_is_under_14_bytes_per_ngram_with_int_label_ids(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "HOT_NGRAMS", 20)
    rows = make_document_rows(
        prose(seed, 5_000, vocabulary=5_000) for seed in range(10)
    )
    padded_docs = [(START, START, *lowercase_words(row[1]), END) for row in rows[:8]]
    ngrams = {
        tokens[i : i + length]
        for tokens in padded_docs
        for length in (1, 2, 3)
        for i in range(len(tokens))
    }
    labels_df = make_df(
        spark,
        "doc_id int, quality int, toxic int",
        [(row[0], 1, 0) for row in rows[:8]],
    )
    with scratch_scope(spark):
        assert (
            recipe.train_model_from_labels(
                documents(spark, rows), labels_df
            ).seen_texts.count()
            == 8
        )
        assert HadoopPath(
            spark, dirname(new_scratch_path(spark, "unused"))
        ).size() < 14 * len(ngrams)


def test_peak_training_disk_usage_is_under_15_bytes_per_ngram(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "HOT_NGRAMS", 20)
    rows = make_document_rows(
        prose(seed, 5_000, vocabulary=5_000) for seed in range(20)
    )
    padded_docs = [(START, START, *lowercase_words(row[1]), END) for row in rows]
    ngrams = {
        tokens[i : i + length]
        for tokens in padded_docs
        for length in (1, 2, 3)
        for i in range(len(tokens))
    }
    scratch_root = HadoopPath(
        spark, dirname(dirname(new_scratch_path(spark, "unused")))
    )
    write_rows = corpus.write_rows
    sizes = [scratch_root.size()]

    def write_rows_spy(*args, **kwargs):
        result = write_rows(*args, **kwargs)
        sizes.append(scratch_root.size())
        return result

    monkeypatch.setattr(corpus, "write_rows", write_rows_spy)
    quality_classifier.train_trusted_model(documents(spark, rows))
    assert 0 < max(sizes) - sizes[0] < 15 * len(ngrams)


@pytest.mark.parametrize("order", [2, 3])
def test_sharded_multi_pass_model_matches_reference_on_short_texts(
    spark, monkeypatch, order
):
    monkeypatch.setattr(quality_classifier, "HOT_NGRAMS", 1)
    monkeypatch.setattr(quality_classifier, "NGRAMS_PER_SHARD", 30)
    monkeypatch.setattr(quality_classifier, "TEXT_BYTES_PER_PASS", 20)
    rows = make_document_rows(
        ["", "a", "b", "a b", "a a a a", "b a b c", "c b a b", "a b d", "d"]
    )
    model = quality_classifier.train_trusted_model(documents(spark, rows[:-2]), order)
    reference = KneserNey([row[1] for row in rows[:-2]], order)
    for row in collect_and_check_rows(
        quality_classifier.classify_by_perplexity(documents(spark, rows), model), rows
    ):
        assert row["perplexity"] == pytest.approx(
            10 ** (-reference.score(row["text"]) / row["n_tokens"]), rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 4])
def test_scoring_avoids_per_shard_row_explosion_and_matches_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(quality_classifier, "HOT_NGRAMS", 20)
    monkeypatch.setattr(quality_classifier, "NGRAMS_PER_SHARD", 60 * order**3)
    model = quality_classifier.train_trusted_model(documents(spark, ROWS[:150]), order)
    dataframe_cls = type(spark.range(0))
    row_counts = []
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        result_df = map_in_arrow(df, func, schema)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    actual = collect_and_check_rows(
        quality_classifier.classify_by_perplexity(documents(spark, ROWS), model), ROWS
    )

    assert max(row_counts) <= len(ROWS)
    reference = KneserNey([row[1] for row in ROWS[:150]], order)
    for row in actual:
        assert row["perplexity"] == pytest.approx(
            10 ** (-reference.score(row["text"]) / row["n_tokens"]), rel=1e-9
        )
