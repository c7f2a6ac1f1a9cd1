"""Duplicate audits: one per deduplication rule, plus the families of documents that the rules link together.

Unlike a load, these ignore whether the earlier file was accepted. Inputs are read more than once, so stage them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.skew import skew_join, with_group_aggregates
from chartmill.functions.ordering import path_from_sort_key, path_sort_key
from chartmill.functions.text import is_null_or_empty
from chartmill.operators.components import connected_components
from chartmill.operators.documents import usable
from chartmill.operators.fingerprints import (
    BY_CONTENT,
    BY_DOCUMENT_ID,
    BY_SECTION,
    DUPLICATE_REASONS,
    STANDARD_POLICY,
    DedupPolicy,
    dedup_keys,
    hash_sections,
)


def find_duplicate_contents(files: DataFrame) -> DataFrame:
    """For each ``file_path``, return the first path with the same ``content_hash``, and a reason for duplicates."""
    with_first = with_group_aggregates(
        files, ["content_hash"], ["file_path"], first=(F.min, path_sort_key())
    )
    reason = F.when(F.col("first") != path_sort_key(), DUPLICATE_REASONS[BY_CONTENT])
    return with_first.select(
        "file_path",
        "content_hash",
        path_from_sort_key("first").alias("first_path"),
        reason.alias("reason"),
    )


def find_duplicate_document_ids(files: DataFrame, claims: DataFrame) -> DataFrame:
    """Flag each ``file_path`` whose ``document_id`` is used by a claim or an earlier path. Blank ids are exempt."""
    id_rows = files.unionByName(
        claims.select("document_id"), allowMissingColumns=True
    ).filter(F.col("document_id") != "")
    files_with_id = with_group_aggregates(
        id_rows,
        ["document_id"],
        ["file_path"],
        first=(F.min, path_sort_key()),
        stored=(F.max, F.isnull("file_path")),
    ).filter(F.isnotnull("file_path"))
    is_duplicate = F.col("stored") | (F.col("first") != path_sort_key())
    return files_with_id.unionByName(
        files.filter(is_null_or_empty("document_id")), allowMissingColumns=True
    ).select(
        "file_path",
        "document_id",
        F.coalesce("stored", F.lit(False)).alias("in_warehouse"),
        path_from_sort_key("first").alias("first_path"),
        F.when(is_duplicate, DUPLICATE_REASONS[BY_DOCUMENT_ID]).alias("reason"),
    )


def find_duplicate_sections(
    documents: DataFrame, policy: DedupPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each section of fingerprinted documents, return its first occurrence, and a reason for duplicates."""
    position = F.struct(path_sort_key().alias("path"), "section_idx")
    sections = hash_sections(documents, policy)
    return with_group_aggregates(
        sections, ["section_hash"], ["file_path"], first=(F.min, position)
    ).select(
        "file_path",
        "section_idx",
        "classifier",
        "section_hash",
        path_from_sort_key("first.path").alias("first_path"),
        F.col("first.section_idx").alias("first_idx"),
        F.when(F.col("first") != position, DUPLICATE_REASONS[BY_SECTION]).alias(
            "reason"
        ),
    )


def group_related_documents(
    documents: DataFrame, policy: DedupPolicy = STANDARD_POLICY
) -> DataFrame:
    """Group valid fingerprinted documents that share content, an id or a section, directly or transitively.

    Each file is linked only to the first file of each of its keys, which gives the same components as linking all pairs.
    """
    node_keys = dedup_keys(documents, policy).withColumnRenamed("file_order", "node")
    edges = (
        with_group_aggregates(
            node_keys, ["key", "rule"], ["node"], neighbour=(F.min, F.col("node"))
        )
        .filter(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
    )
    labels = connected_components(edges)
    files = usable(documents).selectExpr(
        "file_path", "file_order AS node", "nullif(document_id, '') AS id"
    )
    component_stats = (
        files.join(labels, "node")
        .groupBy("component")
        .agg(
            F.min(path_sort_key()).alias("first"),
            F.count("*").alias("files"),
            F.countDistinct("id").alias("ids"),
        )
    )
    return files.join(
        skew_join(labels, component_stats, ["component"], ["node"]), "node", "left"
    ).select(
        "file_path",
        F.coalesce(path_from_sort_key("first"), "file_path").alias("family_path"),
        F.coalesce("files", F.lit(1)).alias("family_files"),
        F.coalesce("ids", F.isnotnull("id").cast("bigint")).alias("family_documents"),
    )
