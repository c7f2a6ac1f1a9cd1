"""Tests for the operators that distribute large or skewed inputs across tasks."""

import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from chartmill import DedupPolicy
from chartmill.cluster import skew
from chartmill.cluster.storage import to_arrow_uri
from chartmill.functions.ordering import path_sort_key
from chartmill.operators import components, facts, summaries
from chartmill.operators.name_groups import group_similar_names
from chartmill.operators.ranking import with_rank
from chartmill.operators.summaries import exact_medians, mode_by_group
from chartmill.reports import audit
from chartmill.sources import landing
from tests.compare import make_df, largest_share, collect_tuples
from tests.model import jobs as model

NUM_ROWS = 90_000


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share the hot key -1."""
    return spark.range(NUM_ROWS).withColumn(
        "key", F.when(F.col("id") < NUM_ROWS / 3, -1).otherwise(F.col("id"))
    )


def capture_return_values(monkeypatch, module, name):
    """Patch a function in the module and return a list that records the return value of each call."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def test_group_aggregates_distribute_hot_key(cluster):
    aggregates = {"first": (F.min, F.col("id")), "size": (F.sum, F.lit(1))}
    result_df = skew.with_group_aggregates(
        make_skewed_df(cluster), ["key"], ["id"], **aggregates
    )
    hot_key_count = NUM_ROWS // 3
    assert sorted(collect_tuples(result_df, "id", "first", "size")) == [
        (n, 0, hot_key_count) if n < hot_key_count else (n, n, 1)
        for n in range(NUM_ROWS)
    ]
    assert largest_share(result_df.filter("first >= 0")) < 0.1


def test_skew_join_distributes_hot_key_unlike_plain_join(cluster):
    left_df = make_skewed_df(cluster)
    right_df = cluster.range(-1, NUM_ROWS).selectExpr("id AS key", "-id AS partner")
    assert largest_share(left_df.join(right_df, "key")) > 1 / 3
    assert largest_share(skew.skew_join(left_df, right_df, ["key"], ["id"])) < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(cluster, how):
    key_expr = "CASE WHEN id < 3000 THEN NULL WHEN id < 6000 THEN 0 WHEN id < 9000 THEN 1 ELSE id END AS key"
    left_df = cluster.range(9100).selectExpr("id", key_expr)
    right_df = cluster.range(0, 9200, 2).selectExpr("id AS key", "-id AS p")
    assert sorted(
        collect_tuples(skew.skew_join(left_df, right_df, ["key"], ["id"], how)),
        key=repr,
    ) == sorted(collect_tuples(left_df.join(right_df, "key", how)), key=repr)


@pytest.mark.parametrize("batch_rows", [2, skew.MAX_BROADCAST_HASHES + 1])
def test_semi_join_broadcasts_only_small_batches_and_returns_same_rows(
    cluster, capsys, batch_rows
):
    stored_df = make_df(
        cluster,
        "a string, b string",
        [("x", None), (None, "x"), ("x", "y"), ("y", "x")],
    )
    batch_df = make_df(cluster, "a string, b string", [("x", None), ("y", "x")])
    matched_df = skew.semi_join_on_keys(stored_df, batch_df, ["a", "b"], batch_rows)
    matched_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == (batch_rows == 2)
    assert sorted(collect_tuples(matched_df)) == [("x", None), ("y", "x")]


def test_ranks_are_consecutive_across_partitions_in_path_order(cluster):
    paths = [
        f"{folder}/{n}"
        for n in range(200)
        for folder in ("a-b", "a", "a/é", "a b", "A", "\U0001f600", "\uffee")
    ]
    ranked_df = with_rank(
        make_df(cluster, "file_path string", [(path,) for path in paths]),
        "rank",
        path_sort_key(),
    )
    sorted_paths = sorted(paths, key=lambda path: path.split("/"))
    assert sorted(collect_tuples(ranked_df, "rank", "file_path")) == list(
        enumerate(sorted_paths, start=1)
    )


@pytest.mark.parametrize("sorted_by_value", [False, True])
def test_medians_are_exact_for_groups_far_larger_than_the_sketch(
    cluster, sorted_by_value
):
    rng = random.Random(5)
    groups = {
        f"spread {size}": [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 4, 5001, 120_000)
    }
    groups |= {
        "two heaps": [1.0, 9.0] * 15_000,
        "ties": [float(rng.randrange(-3, 4)) for _ in range(1000)],
    }
    df = make_df(
        cluster,
        "name string, value double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    partitioned_df = (
        df.repartitionByRange(3, "value") if sorted_by_value else df.repartition(8)
    )
    actual = {
        name: (n, median_value)
        for name, n, median_value in collect_tuples(
            exact_medians(partitioned_df, ["name"], "value")
        )
    }
    assert actual == {
        name: (len(values), pytest.approx(median(values), rel=1e-14))
        for name, values in groups.items()
    }


def test_exact_medians_split_hot_key_into_balanced_ranges(cluster, monkeypatch):
    staged = capture_return_values(monkeypatch, summaries, "stage")
    hot_key_count = NUM_ROWS // 3
    medians_df = exact_medians(make_skewed_df(cluster), ["key"], "id")
    assert collect_tuples(medians_df.filter("key = -1"), "n", "median") == [
        (hot_key_count, (hot_key_count - 1) / 2)
    ]
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(
                staged[0].frame.groupBy("_range").count()
            )
        )
        < 0.12 * NUM_ROWS
    )


def test_claim_summary_avoids_skew_from_placeholder_document_shared_by_all_claims(
    cluster, monkeypatch
):
    ids_df = cluster.range(NUM_ROWS)
    claims_df = ids_df.selectExpr(
        "string(id) AS claim_no", "explode(array(string(id), 'none')) AS document_id"
    )
    medications_df = ids_df.selectExpr(
        "string(id) AS document_id", "explode(array('a', 'b', 'c')) AS medicine"
    ).union(
        make_df(
            cluster,
            "document_id string, medicine string",
            [("none", "a"), ("none", "z")],
        )
    )
    labs_df = make_df(
        cluster,
        "document_id string, test_name_canonical string, test_analytics string",
        [],
    )
    joined_dfs = capture_return_values(monkeypatch, audit, "skew_join")
    summary_df = audit.claim_review_summary(claims_df, labs_df, medications_df)
    assert collect_tuples(
        summary_df.groupBy("documents", "medications", "distinct_medicines").count()
    ) == [(2, 5, 4, NUM_ROWS)]
    assert len(joined_dfs) == 3 and max(map(largest_share, joined_dfs)) < 0.2


def test_flat_folder_is_listed_in_batches_and_read_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "ENTRIES_PER_BATCH", 7)
    monkeypatch.setattr(landing, "FILES_PER_TASK", 25)
    contents = {f"{number}.json": str(number) for number in range(400)}
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    files_df = landing.read_landing_folder(spark, str(tmp_path))
    assert sorted(collect_tuples(files_df, "file_path", "raw_text")) == sorted(
        contents.items()
    )
    assert largest_share(files_df) < 0.15


@pytest.mark.parametrize(
    ("scheme", "in_arrow"),
    [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs"), ("gs", "gs")],
)
def test_to_arrow_uri_maps_hadoop_schemes_to_arrow_schemes(scheme, in_arrow):
    assert to_arrow_uri(f"{scheme}://store/s3a:part") == f"{in_arrow}://store/s3a:part"


def test_section_ledger_handles_a_million_mostly_duplicate_sections_in_linear_time(
    spark,
):
    dispositions_df = spark.range(1).selectExpr(
        *(
            "'processed' AS disposition",
            "'' AS file_path",
            "'' AS file_order",
            "'' AS document_id",
            "'' AS claim_no",
        ),
        "transform(sequence(0, 999999), n -> struct(n AS section_idx, '' AS classifier, '' AS body_hash)) fingerprints",
        "filter(sequence(999999, 0), n -> n % 400000 != 7) AS dropped_sections",
    )
    assert collect_tuples(
        facts.build_section_ledger_rows(dispositions_df, DedupPolicy()), "section_idx"
    ) == [(7,), (400007,), (800007,)]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark,
        "key int, word string",
        [(1, word) for word in ("b", "b", "a", "a", "c", None, None, None)],
    )
    assert collect_tuples(mode_by_group(df, ["key"], "word")) == [(1, "a", 2)]


@pytest.mark.parametrize("links_per_task", [10_000, 250])
def test_connected_components_whether_or_not_cross_partition_edges_fit_one_task(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(11)
    edges = [(f"chain {n:04d}", f"chain {n + 1:04d}") for n in range(600)]
    edges += [("hub", f"spoke {n}") for n in range(2500)]
    edges += [
        tuple(f"random {n}" for n in rng.sample(range(500), 2)) for _ in range(300)
    ]
    labels = collect_tuples(
        components.connected_components(
            make_df(spark, "node string, neighbour string", edges)
        )
    )
    actual = {
        frozenset(node for node, _ in members)
        for members in model.groups(labels, lambda row: row[1]).values()
    }
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert actual == {
        frozenset(members) for members in model.components(nodes, edges).values()
    }


def test_name_grouping_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(3)
    keys = {"".join(rng.choices("ab c", k=rng.randint(5, 8))) for _ in range(700)}
    for length in (58, 59, 60, 61, 119, 120, 121):
        for pos in {0, 1, *range(57, 63), length - 1, length}:
            for replacement, num_replaced in (("x", 0), ("x", 1), ("xy", 1), ("xy", 2)):
                original = "".join(rng.choices("ab c", k=length))
                keys |= {
                    original,
                    original[:pos] + replacement + original[pos + num_replaced :],
                }
    grouped_df = group_similar_names(
        make_df(spark, "name_key string, n bigint", [(key, 1) for key in keys])
    )
    pairs = [
        pair
        for pair in combinations(keys, 2)
        if min(map(len, pair)) >= 6 and model.is_one_edit_apart(*pair)
    ]
    groups = model.components(keys, pairs)
    assert dict(collect_tuples(grouped_df, "name_key", "group_key")) == {
        key: min(group) for key, group in groups.items()
    }


def test_very_long_names_are_grouped_by_full_text(spark):
    long_name = "".join(random.Random(4).choices("abcdefg ", k=100_000))
    keys = [
        long_name,
        long_name[:70_000] + long_name[70_001:],
        long_name + "x",
        long_name[:-2] + "xy",
    ]
    grouped_df = group_similar_names(
        make_df(spark, "name_key string, n bigint", zip(keys, range(4)))
    )
    assert collect_tuples(grouped_df.orderBy("n"), "group_names") == [
        (3,),
        (3,),
        (3,),
        (1,),
    ]
