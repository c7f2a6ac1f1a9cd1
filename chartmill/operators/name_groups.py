"""Cluster names by edit distance to group OCR variants of the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.skew import skew_join, ensure_min_parallelism
from chartmill.operators.components import connected_components

# In shorter names a single edit can change the meaning: "MCV" and "MCH" are different tests.
MIN_LINKED_LENGTH = 6
_MAX_UNHASHED_LENGTH = 60


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build graph edges that connect distinct ``name_key`` values one insertion, deletion or substitution apart.

    Each key is expanded into patterns with a wildcard substituted or inserted at each position. Two keys have edit
    distance 1 if and only if they share a pattern, which avoids pairwise comparison. Keys use a 37-character
    alphabet, so at most 38 keys share a pattern, and each is linked to the smallest of them. Node ids come from
    :func:`to_node_id`.
    """
    return (
        _wildcard_patterns(
            ensure_min_parallelism(
                names.select("name_key").filter(
                    F.length("name_key") >= MIN_LINKED_LENGTH
                )
            )
        )
        .withColumn("neighbour", F.min("node").over(Window.partitionBy("pattern")))
        .filter(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
    )


def to_node_id(text: Column) -> Column:
    """Return short text unchanged and long text as its SHA-256, to avoid shuffling a whole page misread as a name."""
    return F.when(F.length(text) <= _MAX_UNHASHED_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def group_similar_names(names: DataFrame) -> DataFrame:
    """Assign each name to its connected component in the single-edit graph.

    Expects staged rows of ``name_key`` and its count ``n``. Adds ``group_key`` (the group's most frequent key, the
    smallest on ties), ``group_names`` (its number of keys) and ``group_items`` (the sum of their counts).
    """
    labelled = (
        names.withColumn("node", to_node_id(F.col("name_key")))
        .join(connected_components(build_single_edit_edges(names)), "node", "left")
        .select(*names.columns, F.coalesce("component", "node").alias("component"))
    )
    groups = labelled.groupBy("component").agg(
        F.min_by("name_key", F.struct(-F.col("n"), "name_key")).alias("group_key"),
        F.count("*").alias("group_names"),
        F.sum("n").alias("group_items"),
    )
    return skew_join(labelled, groups, ["component"], ["name_key"]).drop("component")


def _wildcard_patterns(names: DataFrame) -> DataFrame:
    """Return one ``(node, pattern)`` row for each wildcard pattern of each key.

    Copying a long key once per character would take quadratic time, so keys are split into blocks. A pattern is the
    block containing the wildcard plus a hash of the surrounding text, which is shared by all patterns of that block.
    """
    key, inserted, length, block_width, block_start, block, wildcard_pos = map(
        F.col, ("name_key", "inserted", "length", "width", "start", "block", "at")
    )
    surrounding_text = F.concat_ws(
        "?",
        F.left(key, block_start),
        F.substr(key, block_start + block_width - inserted + 1),
    )
    pattern = F.concat(
        "context",
        F.left(block, wildcard_pos),
        F.lit("?"),
        F.substr(block, wildcard_pos + 2 - inserted),
    )
    return (
        names.select(
            key,
            to_node_id(key).alias("node"),
            F.explode(F.lit([0, 1])).alias("inserted"),
        )
        .withColumn("length", F.length(key) + inserted)
        .withColumn(
            "width", F.greatest(F.sqrt(length).cast("int"), F.lit(_MAX_UNHASHED_LENGTH))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, block_width)))
        .select(
            "node",
            inserted,
            F.when(length > block_width, F.sha2(surrounding_text, 256))
            .otherwise("")
            .alias("context"),
            F.substr(key, block_start + 1, block_width - inserted).alias("block"),
        )
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(block) + inserted - 1))
        )
        .select("node", to_node_id(pattern).alias("pattern"))
    )
