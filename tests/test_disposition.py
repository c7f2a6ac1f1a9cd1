"""Test distributed file deduplication against the sequential reference implementation."""

import random

import pytest

from chartmill import DedupPolicy
from chartmill.operators import disposition
from chartmill.operators.fingerprints import DUPLICATE_REASONS, dedup_keys
from tests.compare import assert_same_rows, make_df, collect_dicts
from tests.model.store import judge

OUTCOME_COLUMNS = (
    "file_path",
    "disposition",
    "reason",
    "sections_kept",
    "sections_dropped",
)
DOCUMENT_SCHEMA = (
    "file_path string, file_order string, reason string, content_hash string, document_id string, claim_no string, "
    "fingerprints array<struct<section_idx: int, classifier: string, body_hash: string>>"
)


def make_ordered_files(contents):
    """Build ordered file records from ``(document_id, section_bodies, ...)``. Extra items vary the content hash."""
    return [
        {
            "file_path": f"{i:06d}",
            "reason": None,
            "content_hash": repr(content),
            "document_id": content[0],
        }
        | {"sections": [{"identity": (body,)} for body in content[1]]}
        for i, content in enumerate(contents)
    ]


def make_documents_df(spark, files):
    def to_row(file):
        fingerprints = [
            (i, "note", section["identity"][0])
            for i, section in enumerate(file["sections"])
        ]
        return (
            file["file_path"],
            file["file_path"],
            None,
            file["content_hash"],
            file["document_id"],
            None,
            fingerprints,
        )

    return make_df(spark, DOCUMENT_SCHEMA, map(to_row, files))


def make_conflicting_file_groups(seed, num_groups=120):
    """Build many independent groups of files, each colliding on a small set of document ids and sections."""
    rng = random.Random(seed)

    def make_content(group_id):
        document_id = rng.choice([None, "", *(f"id-{group_id}-{n}" for n in range(6))])
        bodies = [
            f"body-{group_id}-{rng.randrange(9)}"
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]
        return document_id, bodies, rng.randrange(2)

    return make_ordered_files(
        make_content(rng.randrange(num_groups)) for _ in range(16 * num_groups)
    )


def chain(length):
    """Build a chain in which each file shares its section with one neighbour and its document id with the other."""
    return make_ordered_files(
        (f"id-{(i + 1) // 2}", [f"body-{i // 2}"]) for i in range(length)
    )


def make_large_component(seed, size):
    """Build one large connected component with edges between files that are far apart in file order.

    The whole component depends on whether one early file is accepted.
    """
    rng = random.Random(seed)
    bodies = [f"body-{i}" for i in range(size // 2)]
    leading_files = [("first", ["lead"]), ("first", bodies)]
    return make_ordered_files(
        [
            *leading_files,
            *(
                (f"id-{rng.randrange(size // 2)}", rng.sample(bodies, 2))
                for _ in range(size)
            ),
        ]
    )


@pytest.mark.parametrize(
    "switches",
    [
        (True, True, True),
        (False, True, True),
        (True, False, True),
        (True, True, False),
        (False, False, False),
    ],
)
def test_conflicting_files_match_reference_under_each_policy(spark, switches):
    files = make_conflicting_file_groups(seed=1)
    disabled_rules = [
        reason for reason, enabled in zip(DUPLICATE_REASONS, switches) if not enabled
    ]
    result_df = disposition.assign_dispositions(
        make_documents_df(spark, files), DedupPolicy(*switches)
    )
    assert_same_rows(
        collect_dicts(result_df), judge(files, set(), disabled_rules), OUTCOME_COLUMNS
    )


def test_previously_loaded_keys_take_precedence_over_new_files(spark):
    files = make_conflicting_file_groups(seed=2)
    known_keys = set()
    old_files, new_files = files[-300:], files[:-300]
    loaded_files = [file for file in judge(old_files, known_keys) if file["kept"]]
    history_df = dedup_keys(make_documents_df(spark, loaded_files)).select(
        "key", "rule"
    )
    result_df = disposition.assign_dispositions(
        make_documents_df(spark, new_files), known=history_df
    )
    assert_same_rows(
        collect_dicts(result_df), judge(new_files, known_keys), OUTCOME_COLUMNS
    )


def test_long_dependency_chain_is_fully_resolved(spark):
    rows = collect_dicts(
        disposition.assign_dispositions(make_documents_df(spark, chain(4001))).orderBy(
            "file_order"
        )
    )
    assert [file["disposition"] for file in rows] == [
        "processed",
        "duplicate",
    ] * 2000 + ["processed"]


@pytest.mark.parametrize(
    ("files", "passes"),
    [
        (make_conflicting_file_groups(seed=3), [0]),
        (chain(150), [1]),
        (chain(3_000), [1]),
        (make_large_component(seed=4, size=4_000), range(1, 6)),
    ],
    ids=[
        "many crowds",
        "a chain of 3 slices",
        "a chain of 50 slices",
        "a tangle of over 30 slices",
    ],
)
def test_pass_count_for_large_component_does_not_grow_with_slice_count(
    spark, monkeypatch, files, passes
):
    calls, original_walk = [], disposition.walk_slices
    monkeypatch.setattr(disposition, "MAX_SWEPT_KEYS", 120)
    monkeypatch.setattr(
        disposition,
        "walk_slices",
        lambda df, slices: calls.append(slices) or original_walk(df, slices),
    )
    assert_same_rows(
        collect_dicts(disposition.assign_dispositions(make_documents_df(spark, files))),
        judge(files, set()),
        OUTCOME_COLUMNS,
    )
    assert len(calls) in passes, calls


def test_small_components_are_spread_across_partitions(spark, monkeypatch):
    captured_dfs = []
    original_walk = disposition.walk_partitions
    monkeypatch.setattr(disposition, "MAX_SWEPT_KEYS", 120)
    monkeypatch.setattr(
        disposition,
        "walk_partitions",
        lambda df: captured_dfs.append(df) or original_walk(df),
    )
    disposition.assign_dispositions(
        make_documents_df(spark, make_conflicting_file_groups(seed=3))
    )
    assert [df.rdd.getNumPartitions() > 1 for df in captured_dfs] == [True]


def test_many_exact_duplicates_need_no_sequential_pass(spark, monkeypatch):
    monkeypatch.delattr(disposition, "_settle_chains")
    files = make_ordered_files(
        ("flood", ["same"]) if i % 3 else (f"id-{i}", [f"body-{i}"])
        for i in range(6000)
    )
    assert_same_rows(
        collect_dicts(disposition.assign_dispositions(make_documents_df(spark, files))),
        judge(files, set()),
        OUTCOME_COLUMNS,
    )
