"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.compare import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id variant document_key count slice offset cell plan node number salt a.b".split()
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words((text or "").encode().lower().decode())


def prose(seed, num_words, vocabulary=400):
    """Generate text with Zipf-distributed word frequencies, twelve words per line."""
    ranks = range(1, vocabulary + 1)
    tokens = [
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [1 / rank for rank in ranks], k=num_words
        )
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, num_words, 12)
    )


def make_document_rows(texts, lang="en", source="web", first_id=100):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c ", None, "web"),
    (4, "one", "en", None),
    (5, "Ünï cödé 😀 \x00 ΣΑΣ " * 9, None, None),
    (6, prose("repeated row", 60), "en", "web"),
    (6, prose("repeated row", 60), "en", "web"),
    (7, prose("one id", 40), "en", "web"),
    (7, prose("two texts", 40), "de", "books"),
    (None, prose("no id", 50), "en", "web"),
    (None, None, None, None),
    (-8, prose("very long", 25_000, vocabulary=5_000), "en", "books"),
    (9, "x" * 20_000, "en", "web"),
]


def documents(spark, rows):
    """Create a multi-partition DataFrame of the rows, with passthrough columns that operators must preserve."""
    passthrough_exprs = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .coalesce(3)
        .selectExpr("*", *passthrough_exprs)
    )


def collect_and_check_rows(result_df, input_rows):
    """Collect a result, asserting that it contains each input row exactly once with all columns preserved."""
    result_rows = result_df.toArrow().to_pylist()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == name for row in result_rows for name in CONFLICTING_COLUMN_NAMES
    )
    projected_rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in result_rows
    ]
    assert sorted(projected_rows, key=repr) == sorted(input_rows, key=repr)
    return result_rows
