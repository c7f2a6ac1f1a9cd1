import shutil
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartmill.llm import manifest
from chartmill.llm.manifest import (
    build_manifest,
    load_manifest,
    proof_digest,
    with_inclusion_proofs,
    verify_rows,
)
from chartmill.llm.multiproof import Multiproof, NodePosition
from tests.compare import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_document_rows

COLUMNS = ("doc_id", "source", "lang", "text")
SOURCE_SIZES = {"": 1, "Z": 3, "hot": 82, "￮": 4, "\U0001f600": 9, "é": 10}
ROWS = EDGE_CASE_ROWS + [
    row
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items(), 1)
    for row in make_document_rows(
        (f"Text {i}" for i in range(size)), source=source, first_id=1_000 * source_index
    )
]


def to_leaf_column_order(rows):
    return [(doc_id, source, lang, text) for doc_id, text, lang, source in rows]


def proven(row):
    return (
        row["doc_id"],
        row["leaf"],
        row["subroot"],
        [tuple(step.values()) for step in row["proof"]],
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "1 AS leaf", "2 AS rank", "3 AS `group`"
    )
    return build_manifest(
        docs_df, str(tmp_path_factory.mktemp("manifests") / "one"), COLUMNS, fan_out=3
    )


@given(st.integers(2, 4), st.integers(2, 40), st.data())
def test_multiproof_missing_nodes_are_minimal_cover_of_unselected_leaves(
    fan_out, width, data
):
    selected = data.draw(st.sets(st.integers(0, width - 1), min_size=1))
    missing = Multiproof(
        [NodePosition(0, 0, position, width) for position in selected], 1, fan_out
    ).missing()

    def get_subtree_leaves(level, position):
        return {leaf for leaf in range(width) if leaf // fan_out**level == position}

    covered = [get_subtree_leaves(node.level, node.position) for node in missing]
    assert selected.union(*covered) == set(range(width))
    assert all(
        left.isdisjoint(right) for left, right in combinations([selected, *covered], 2)
    )
    assert all(
        get_subtree_leaves(node.level + 1, node.position // fan_out) & selected
        for node in missing
    )


@pytest.mark.parametrize(
    ("wanted", "per_partition"), [(1, 7), (5, 1024)], ids=["all leaves", "every fifth"]
)
def test_roots_and_proofs_match_reference_merkle_tree(
    spark, stored, monkeypatch, wanted, per_partition
):
    monkeypatch.setattr(manifest, "LEAVES_PER_PARTITION", per_partition)
    root, expected = brute_force.manifest(to_leaf_column_order(ROWS), 3)
    leaves_df = (
        stored.leaves(spark)
        .filter(f"(rank - 1) % {wanted} = 0")
        .withColumn("partition", F.lit("mine"))
    )
    rows = collect_dicts(
        with_inclusion_proofs(leaves_df, stored)
        .withColumn("digest", proof_digest(F.col("proof")))
        .orderBy("rank")
    )
    assert (stored.root, stored.rows, list(map(proven, rows))) == (
        root,
        len(ROWS),
        expected[::wanted],
    )
    assert all(
        row["digest"] == brute_force.sha256(*map("".join, proven(row)[3]))
        for row in rows
    )
    assert {row["partition"] for row in rows} == {"mine"}


def test_verification_fails_only_for_tampered_or_unknown_rows(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "LEAVES_PER_PARTITION", 8)
    # The tampered rows are synthetic test data.
    tampered_rows = [
        (1, "", "en", "web"),
        (4, "one", "en", ""),
        *((1_000, f"forgery {n}", "en", "") for n in range(40)),
    ]
    received_rows = [
        *ROWS,
        *[ROWS[-1]] * 10,
        *tampered_rows,
        (77, "unknown id", "en", "web"),
    ]
    copied_manifest = load_manifest(
        spark, shutil.copytree(stored.folder, str(tmp_path / "moved"))
    )
    rows = collect_dicts(verify_rows(documents(spark, received_rows), copied_manifest))

    root, expected = brute_force.manifest(to_leaf_column_order(ROWS), 3)
    valid_leaves = {leaf for _, leaf, _, _ in expected}
    assert sorted(row["received_leaf"] for row in rows) == sorted(
        map(brute_force.leaf_of, to_leaf_column_order(received_rows))
    )
    for row in rows:
        assert (row["root"], row["verified"]) == (
            root,
            row["received_leaf"] in valid_leaves,
        )
        if row["doc_id"] == 77:
            assert (row["leaf"], row["proof"], row["folded_root"]) == (None, None, None)
        else:
            assert proven(row) in expected
            assert row["folded_root"] == brute_force.compute_root_from_proof(
                row["received_leaf"], proven(row)[3]
            )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:1]], ids=["no rows", "one row"])
def test_empty_and_single_row_tables(spark, rows):
    built_manifest = build_manifest(documents(spark, rows), columns=COLUMNS)
    root, expected = brute_force.manifest(to_leaf_column_order(rows))
    actual = collect_dicts(verify_rows(documents(spark, rows), built_manifest))
    assert (built_manifest.root, list(map(proven, actual))) == (root, expected)
    assert all(row["verified"] and row["leaf"] == root for row in actual)


def test_reports_missing_duplicated_and_modified_rows_and_rejects_untrusted_root(spark):
    unchanged, missing, duplicated, listed_twice, modified = make_document_rows(
        ["kept", None, "", "twice", "changed"]
    )
    rows = [
        unchanged,
        missing,
        duplicated,
        listed_twice,
        listed_twice,
        modified,
        (None, None, None, None),
    ]
    built_manifest = build_manifest(documents(spark, rows), columns=COLUMNS)

    def collect_mismatches(received_rows):
        mismatches_df = manifest.find_count_mismatches(
            documents(spark, received_rows),
            load_manifest(spark, built_manifest.folder, built_manifest.root),
        )
        return collect_tuples(
            mismatches_df.orderBy("doc_id", "listed"), "doc_id", "listed", "received"
        )

    assert collect_mismatches(rows[::-1]) == []
    assert sum(
        listed - received for _, listed, received in collect_mismatches([])
    ) == len(rows)
    # This copy is deliberately corrupted for the test.
    corrupted_rows = [
        unchanged,
        duplicated,
        duplicated,
        listed_twice,
        (modified[0], "Changed", *modified[2:]),
    ]
    assert collect_mismatches(corrupted_rows) == [
        (None, 1, 0),
        (101, 1, 0),
        (102, 1, 2),
        (103, 2, 1),
        (104, 0, 1),
        (104, 1, 0),
    ]
    for wrong_root in ("0" * 64, ""):
        with pytest.raises(ValueError, match=built_manifest.root):
            load_manifest(spark, built_manifest.folder, wrong_root)
