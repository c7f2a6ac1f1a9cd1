import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartmill.llm import mixing, queries
from chartmill.llm.mixing import mix_sources, explode_copies
from chartmill.llm.recipe import mix_by_recipe
from tests.compare import make_df, collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, collect_and_check_rows, documents, words


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | allocations
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_recipe(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(0 <= row["copies"] <= 2 for row in source_rows)
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_mix_meets_targets_on_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["web", "Z", "é", "￮", "\U0001f600", None]
    regular_rows = [
        (n, "word " * rng.randrange(200), ("en", "de")[n % 2], rng.choice(sources))
        for n in range(10, 300)
    ]
    rows = [*EDGE_CASE_ROWS, *regular_rows, (400, None, "en", "silent")]
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS size", "'old' AS target")
    actual = collect_and_check_rows(mix_by_recipe(docs_df), rows)
    assert all(row["size"] == len(words(row["text"])) for row in actual)
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        for row in actual
    )
    assert_matches_recipe(actual)
    assert sorted(
        map(repr, collect_dicts(mix_by_recipe(docs_df.repartition(5))))
    ) == sorted(map(repr, actual))


def test_sampling_rates_preserve_language_proportions(spark):
    cell_counts = {
        ("a", "en"): 80,
        ("a", "de"): 20,
        ("b", "en"): 20,
        ("b", "de"): 80,
        ("unweighted", "en"): 50,
    }
    rows = [
        (n, "five words in each text", lang, source)
        for n, (source, lang) in enumerate(Counter(cell_counts).elements())
    ]
    weights_df = make_df(
        spark, "source string, weight double", [("a", 3.0), ("b", 1.0), ("absent", 9.0)]
    )
    mixed_df = mix_sources(
        documents(spark, rows), weights_df, max_rate=9, softness=1e-6
    )

    rates = {
        (source, lang): rate
        for source, lang, rate in collect_tuples(mixed_df, "source", "lang", "rate")
    }
    proportions = {
        cell: rates[cell] * count / len(rows) for cell, count in cell_counts.items()
    }
    assert (
        proportions["a", "en"] + proportions["a", "de"] == pytest.approx(0.75)
        and proportions["unweighted", "en"] == 0
    )
    assert proportions["a", "de"] + proportions["b", "de"] == pytest.approx(
        0.4, abs=1e-3
    )
    assert rates["a", "de"] / rates["a", "en"] == pytest.approx(
        rates["b", "de"] / rates["b", "en"]
    )
    copies = dict(collect_tuples(mixed_df, "doc_id", "copies"))
    exploded_rows = collect_tuples(explode_copies(mixed_df), "doc_id", "copy")
    assert sorted(exploded_rows) == [
        (doc_id, copy) for doc_id in sorted(copies) for copy in range(copies[doc_id])
    ]


def reference_sampling_rates(cell_sizes, targets, softness, max_rate=2):
    """Fit sampling rates by alternately solving the source and stratum constraints with bisection."""

    def find_root(residual, size):
        low = np.full(size, -60.0)
        high = np.full(size, 60.0)
        for _ in range(50):
            is_above = residual((low + high) / 2) > 0
            low, high = np.where(is_above, low, (low + high) / 2), np.where(
                is_above, (low + high) / 2, high
            )
        return low

    def compute_rates(source_terms, stratum_terms):
        return np.minimum(np.exp(source_terms[:, None] + stratum_terms), max_rate)

    stratum_targets, stratum_multipliers = cell_sizes.sum(
        axis=0
    ) * targets.sum() / cell_sizes.sum(), np.zeros(cell_sizes.shape[1])
    for _ in range(400):
        source_multipliers = find_root(
            lambda x: (cell_sizes * compute_rates(x, stratum_multipliers)).sum(axis=1)
            - targets,
            len(targets),
        )
        stratum_multipliers = find_root(
            lambda x: (cell_sizes * compute_rates(source_multipliers, x)).sum(axis=0)
            + stratum_targets * (softness * x - 1),
            len(stratum_multipliers),
        )
    return compute_rates(source_multipliers, stratum_multipliers)


def compute_cell_rates(spark, cell_sizes, weights, **options):
    rows = [
        (n, "word " * size, str(cell[1]), str(cell[0]))
        for n, (cell, size) in enumerate(np.ndenumerate(cell_sizes))
        if size
    ]
    weights_df = make_df(
        spark,
        "source string, weight double",
        [(str(i), weight) for i, weight in enumerate(weights)],
    )
    rates = np.zeros(cell_sizes.shape)
    targets = np.zeros(len(cell_sizes))
    for row in collect_dicts(
        mix_sources(documents(spark, rows), weights_df, **options).drop("text")
    ):
        rates[int(row["source"]), int(row["lang"])], targets[int(row["source"])] = (
            row["rate"],
            row["target"],
        )
    return rates, targets


def test_preserves_proportions_of_100_languages(spark):
    cell_sizes = np.random.default_rng(0).integers(1, 60, (3, 100))
    rates, _ = compute_cell_rates(
        spark, cell_sizes, [3.0, 1.0, 2.0], max_rate=9, softness=1e-6
    )
    assert (rates * cell_sizes).sum(axis=0) == pytest.approx(
        cell_sizes.sum(axis=0), rel=1e-3
    )


def test_rates_match_reference_when_caps_conflict_with_proportions(spark):
    rng = np.random.default_rng(1)
    cell_sizes = (
        rng.integers(1, 300, (6, 40)) * (rng.random((6, 40)) < 0.3)
        + np.eye(6, dtype=int)[np.arange(40) % 6].T
    )
    rates, targets = compute_cell_rates(
        spark, cell_sizes, [9.0, 1.0, 2.0, 0.0, 5.0, 0.01], total_rate=1.1
    )
    assert (rates == 2).any() and rates == pytest.approx(
        reference_sampling_rates(cell_sizes, targets, 0.05) * (cell_sizes > 0), abs=2e-3
    )


def test_raises_when_multipliers_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        compute_cell_rates(spark, np.array([[80, 20], [20, 80]]), [3.0, 1.0])


def test_empty_input(spark):
    assert collect_and_check_rows(mix_by_recipe(documents(spark, [])), []) == []


def test_source_mix_query_on_generated_documents(spark, generated_dir):
    rows = collect_dicts(queries.source_mix(spark, generated_dir))
    assert rows and all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_matches_recipe(rows)
