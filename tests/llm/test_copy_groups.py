import random

from chartmill.llm.copy_groups import group_copies
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import prose, words


def edited(text, seed):
    """Return a synthetic near-duplicate of the text, with three words deliberately corrupted for the test."""
    tokens = words(text)
    for index in random.Random(seed).sample(range(len(tokens)), 3):
        tokens[index] = f"x{seed}"
    return " ".join(tokens)


def test_groups_near_duplicates_without_original_but_not_docs_sharing_boilerplate(
    spark,
):
    near_duplicates = [edited(prose("original", 150), seed) for seed in range(500)]
    boilerplate_texts = [
        f"{prose('footer', 60)}\n{prose(seed, 90)}" for seed in range(100)
    ]
    rows = list(enumerate([*near_duplicates, *boilerplate_texts, "", " \n"]))

    result = collect_tuples(
        group_copies(make_df(spark, "variant long, text string", rows * 2)),
        "variant",
        "copy_group",
    )

    variants, groups = zip(*sorted(result))
    assert variants == tuple(range(600))
    assert (len(set(groups[:500])), len(set(groups))) == (1, 101)
