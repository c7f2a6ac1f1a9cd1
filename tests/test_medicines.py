"""Compare automaton and join-based brand matching with a brute-force reference. All brands are synthetic."""

import random

import pytest

from chartmill import RuleSet
from chartmill.operators.medicines import map_medicines
from chartmill.rules import ruleset
from tests.compare import make_df, largest_share, collect_tuples

pytestmark = pytest.mark.parametrize(
    "room", [ruleset.MAX_BRAND_CHARACTERS, 0], ids=["automaton", "join"]
)


@pytest.fixture
def with_brands(cluster, monkeypatch, room):
    monkeypatch.setattr(ruleset, "MAX_BRAND_CHARACTERS", room)

    def make_rules(brands):
        rows = [
            (i, "medicine", brand, f"generic {i}") for i, brand in enumerate(brands)
        ][::-1]
        return RuleSet.from_tables(
            term_aliases=make_df(cluster, ruleset.RULE_SCHEMAS["term_aliases"], rows)
        )

    return make_rules


def test_matches_overlapping_duplicate_and_nested_brands(cluster, with_brands):
    rng = random.Random(1)
    brands = ["".join(rng.choices("abc", k=rng.randint(3, 6))) for _ in range(60)]
    names = ["".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(600)]
    names += [*brands, "d" * 5_000 + brands[0]]
    generics_by_brand = {brand: f"generic {i}" for i, brand in enumerate(brands)}

    def get_expected_match(name):
        matches = (
            [(generics_by_brand[name], "alias")] if name in generics_by_brand else []
        )
        matches += [
            (generic, "contains")
            for brand, generic in generics_by_brand.items()
            if brand in name
        ]
        return (name.upper(), *(matches or [(name.upper(), "passthrough")])[0])

    lines_df = make_df(
        cluster,
        "medicine string",
        [*((name.upper(),) for name in names), (None,), ("--",)],
    )
    mapped_df = map_medicines(lines_df, with_brands([*brands, "?"]))
    assert sorted(
        collect_tuples(mapped_df, "medication_medicine", "medicine", "match_method")
    ) == sorted(map(get_expected_match, names))


def test_frequent_medicine_does_not_cause_partition_skew(cluster, with_brands):
    medicine_expr = "if(id % 3 = 0, 'Tab. Zol', concat('brand ', id)) AS medicine"
    mapped_df = map_medicines(
        cluster.range(90_000, numPartitions=16).selectExpr("id", medicine_expr),
        with_brands(["zol"]),
    )
    hot_key_df = mapped_df.filter("match_method = 'alias'")
    assert hot_key_df.count() == 30_000 and largest_share(hot_key_df) < 0.25
