"""Suggest a catalogue test for each name that the rules don't match."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import normalize_match_key
from chartmill.learning.classifier import TokenClassifier
from chartmill.operators.name_matching import count_unmatched_names
from chartmill.rules import RuleSet

# Label for lines that don't correspond to any catalogue test.
NO_TEST_LABEL = "NONE"
# Training weight of each name taken from the rule tables.
RULE_EXAMPLE_WEIGHT = 3


def tokenize_name(key: Column) -> Column:
    """Split a name into character bigrams and trigrams, most of which are unaffected by a single OCR error.

    The first word is repeated in uppercase: it usually names the test, while later words give the specimen or method.
    """
    text = F.concat(
        F.lit(" "),
        key,
        F.lit(" |"),
        F.upper(F.substring_index(key, " ", 1)),
        F.lit("|"),
    )
    return F.concat(
        *(
            F.regexp_extract_all(text, F.lit(f"(?=(.{{{length}}}))"), 1)
            for length in (2, 3)
        )
    )


def train_name_classifier(lines: DataFrame, rules: RuleSet) -> TokenClassifier:
    """Train a classifier to predict ``reviewed_test`` from ``test_name``.

    The catalogue and its aliases provide additional examples. Labelled names are weighted by the square root of their
    count, so that frequent clean spellings don't dominate rare ones.
    """
    labelled_examples = (
        lines.filter(F.isnotnull("reviewed_test"))
        .groupBy(
            normalize_match_key("test_name").alias("name_key"),
            F.col("reviewed_test").alias("answer"),
        )
        .agg(F.ceil(F.sqrt(F.countDistinct("item_id"))).alias("weight"))
    )
    rule_examples = rules.name_lookup.select(
        "name_key", "test_name_canonical", F.lit(RULE_EXAMPLE_WEIGHT)
    )
    key = F.col("name_key")
    examples = (
        labelled_examples.union(rule_examples)
        .filter(key != "")
        .withColumn("tokens", tokenize_name(key))
    )
    return TokenClassifier.train(examples, [NO_TEST_LABEL, *rules.test_names])


def suggest_test_aliases(
    lines: DataFrame, rules: RuleSet, labels_before: datetime
) -> DataFrame:
    """Return each unmatched ``name_key`` with its line count ``n``, ``suggested_test`` (or ``NONE``) and ``confidence``.

    Labels of lines extracted at or after ``labels_before`` are held out for evaluation.
    """
    classifier = train_name_classifier(
        lines.filter(F.col("extracted_at") < labels_before), rules
    )
    names = count_unmatched_names(lines, rules).withColumn(
        "tokens", tokenize_name(F.col("name_key"))
    )
    return classifier.predict(names).withColumnRenamed("answer", "suggested_test")
