"""Merkle manifest for a dataset: a root digest that commits to every row, plus compact per-row inclusion proofs.

Each source has a tree over its rows, ordered by id. The roots of those trees (subroots) are the leaves of a top-level
tree, ordered by source. A node is the SHA-256 of the concatenated hex digests of up to ``fan_out`` children, and a
level with a single node is the root of its tree. Each level is built by one aggregation across all trees, in groups of
``fan_out`` nodes, so even a very large source is distributed across the cluster.

Proofs are generated per partition of adjacent leaves. Each partition determines which nodes it is missing, fetches
them in one join, computes the nodes shared by its leaves, and emits a proof per leaf (:mod:`chartmill.llm.multiproof`).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.cluster.skew import skew_join, unique_column_name
from chartmill.cluster.storage import HadoopPath
from chartmill.llm.batches import sizes_to_offsets
from chartmill.llm.corpus import materialise
from chartmill.llm.multiproof import TOP_TREE_ID, Multiproof, NodePosition
from chartmill.operators.ranking import with_rank

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_PARTITION = 1024

_HEADER_FILE = "manifest.json"
_POSITION_COLUMNS = list(NodePosition._fields)
_POSITION_SCHEMA = "tree long, level long, position long, width long"
_LEAF_SCHEMA = f"doc_id long, source string, leaf string, rank long, {_POSITION_SCHEMA}"
_PROOF_SCHEMA = "subroot string, proof array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """Metadata of a stored manifest: its folder, hashing parameters and ``root`` (``None`` for an empty dataset)."""

    folder: str
    columns: list[str]
    fan_out: int
    rows: int
    sources: int
    levels: list[str]
    root: str | None

    def leaves(self, spark: SparkSession) -> DataFrame:
        """Read each row's ``doc_id``, ``source``, ``leaf`` hash, global ``rank`` and tree position."""
        return spark.read.schema(_LEAF_SCHEMA).parquet(f"{self.folder}/leaves")

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Read the position and ``digest`` of every node, including leaves."""
        internal_df = spark.read.schema(f"{_POSITION_SCHEMA}, digest string").parquet(
            *(f"{self.folder}/{level}" for level in self.levels)
        )
        return internal_df.union(self.leaves(spark).select(*_POSITION_COLUMNS, "leaf"))


def leaf_hash(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of a row, encoding each value as ``<byte length>:<text>``, or ``-`` if it is null."""
    values = (F.col(name).cast("string") for name in columns)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    columns: Sequence[str] = LEAF_COLUMNS,
    fan_out: int = 16,
) -> Manifest:
    """Hash the ``columns`` of every row and write the trees to a new shared ``folder`` (scratch space by default).

    Texts are read once and never shuffled. Null and empty values hash differently in every column, and null sources
    and ids sort first. Duplicate rows each get their own leaf, and ties on source and id are broken by leaf hash.
    Other columns are ignored, regardless of their names. An empty table has no root.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children.")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")
    with scratch_scope(spark):
        positioned_df = _assign_leaf_positions(
            docs.select(
                F.col("doc_id").cast("long"), "source", leaf_hash(columns).alias("leaf")
            )
        )
        leaves = materialise(
            positioned_df,
            "leaves",
            f"{folder}/leaves",
            trees=F.max("tree") + 1,
            widest=F.max("width"),
        )
    num_trees = leaves.totals["trees"] or 0
    level_names = []

    def write_level(nodes_df: DataFrame) -> DataFrame:
        level_names.append(f"nodes-{len(level_names):02d}")
        return materialise(nodes_df, "nodes", f"{folder}/{level_names[-1]}").frame

    def build_roots(base_level_df: DataFrame, max_width: int) -> DataFrame:
        levels = [base_level_df]
        while fan_out ** (len(levels) - 1) < max_width:
            levels.append(write_level(_parents(levels[-1], fan_out)))
        return reduce(DataFrame.union, levels).filter("width = 1")

    subroots_df = build_roots(
        leaves.frame.selectExpr(*_POSITION_COLUMNS, "leaf AS digest"),
        leaves.totals["widest"] or 0,
    )
    top_leaves_df = subroots_df.selectExpr(
        f"{TOP_TREE_ID}L", "0L", "tree", f"{num_trees}L", "digest"
    ).toDF(*_POSITION_COLUMNS, "digest")
    root_row = build_roots(
        write_level(top_leaves_df.hint("rebalance")), num_trees
    ).first()
    manifest = Manifest(
        folder,
        list(columns),
        fan_out,
        leaves.count,
        num_trees,
        level_names,
        root_row and root_row["digest"],
    )
    HadoopPath(spark, f"{folder}/{_HEADER_FILE}").publish_text(
        json.dumps(asdict(manifest))
    )
    return manifest


def load_manifest(
    spark: SparkSession, folder: str, trusted_root: str | None = None
) -> Manifest:
    """Load a manifest written by :func:`build_manifest`. The folder may have been moved since it was written.

    Anyone who can tamper with a dataset can also build a matching manifest. If both arrived over the same channel,
    pass a ``trusted_root`` that was published out of band; a manifest with a different root raises ``ValueError``.
    """
    manifest = Manifest(
        **json.loads(HadoopPath(spark, f"{folder}/{_HEADER_FILE}").read_text())
        | {"folder": folder}
    )
    if trusted_root is not None and manifest.root != trusted_root.lower():
        raise ValueError(
            f"The manifest in {folder} has the root {manifest.root}, not {trusted_root}."
        )
    return manifest


def with_inclusion_proofs(leaves_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to any subset of :meth:`Manifest.leaves`. The input is read twice.

    A proof has one step per level from leaf to root, holding the concatenated siblings ``before`` and ``after`` the
    node. Both are empty for a node without siblings, and the proof for a single-row dataset has no steps.
    """
    return _with_proofs(leaves_df, manifest, F.lit(0))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. This is sufficient to verify a row against a trusted root."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, concatenated bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def verify_rows(received_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a full or partial copy of the dataset. Return one row per input row, dropping its other columns.

    Each row is matched to the leaf equal to its ``received_leaf``, falling back to the first leaf with its ``doc_id``.
    The output has that ``leaf`` with its ``subroot`` and ``proof``, the manifest's ``root``, the ``folded_root``
    recomputed from the row's content, and ``verified``, which is true if the two roots match. Duplicate rows all get
    the proof of the first occurrence. A row whose id is not in the manifest has a null leaf, proof and folded root,
    and fails verification. Ids are matched null-safely.
    """
    spark = received_df.sparkSession
    hashed_df = received_df.select(
        F.col("doc_id").cast("long"), leaf_hash(manifest.columns).alias("received_leaf")
    )
    matched_path = new_scratch_path(spark, "located")
    with scratch_scope(spark):
        deduped_df = materialise(
            hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("copies")),
            "received",
        ).frame
        matched_df = materialise(
            _match_rows_to_leaves(deduped_df, manifest.leaves(spark)),
            "located",
            matched_path,
        ).frame
    proofs_df = _with_proofs(
        matched_df.filter("leaf IS NOT NULL"), manifest, F.col("slice")
    )
    roots_df = proofs_df.unionByName(
        matched_df.filter("leaf IS NULL"), allowMissingColumns=True
    ).withColumns(
        {
            "root": F.lit(manifest.root).cast("string"),
            "folded_root": compute_root_from_proof(
                F.col("received_leaf"), F.col("proof")
            ),
        }
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias(
        "verified"
    )
    columns = (
        "doc_id",
        "received_leaf",
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        verified,
    )
    return _repeated(roots_df, F.col("copies")).select(*columns)


def find_count_mismatches(received_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` and ``leaf`` whose ``received`` count differs from the manifest's ``listed`` count.

    Inclusion proofs can't detect truncation or a duplicated file, since every row still has a valid proof. This checks
    completeness: the result is empty if and only if the copy has exactly the manifest's stored leaves, including
    duplicates. A modified row appears twice, once as a missing leaf and once as an unexpected one. Ids are matched
    null-safely, and other columns are ignored. Only digests are shuffled, after map-side partial aggregation.
    """
    actual_df = received_df.select(
        F.col("doc_id").cast("long"), leaf_hash(manifest.columns), F.lit(0), F.lit(1)
    )
    expected_df = manifest.leaves(received_df.sparkSession).selectExpr(
        "doc_id", "leaf", "1 AS listed", "0 AS received"
    )
    counts = (F.sum(name).alias(name) for name in ("listed", "received"))
    return (
        expected_df.union(actual_df)
        .groupBy("doc_id", "leaf")
        .agg(*counts)
        .filter("listed != received")
    )


def _assign_leaf_positions(hashed_df: DataFrame) -> DataFrame:
    """Rank all leaves in one distributed sort, and position each by its offset from the first leaf of its source."""
    ranked_df = with_rank(
        materialise(hashed_df, "hashed").frame, "rank", "source", "doc_id", "leaf"
    )
    ranked_df = ranked_df.withColumn("group", F.struct("source"))
    source_ranges_df = ranked_df.groupBy("group").agg(
        F.min("rank").alias("first"), F.count("*").alias("width")
    )
    joined_df = skew_join(
        ranked_df, with_rank(source_ranges_df, "number", "first"), ["group"], ["rank"]
    )
    position_exprs = (
        "number - 1 AS tree",
        "0L AS level",
        "rank - first AS position",
        "width",
    )
    return joined_df.selectExpr(
        "doc_id", "string(source) AS source", "leaf", "rank", *position_exprs
    )


def _parents(nodes_df: DataFrame, fan_out: int) -> DataFrame:
    parent_exprs = (
        "tree",
        "level + 1",
        f"position div {fan_out}",
        f"(width + {fan_out - 1}) div {fan_out}",
    )
    children = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
    by_parent = nodes_df.filter("width > 1").groupBy(*map(F.expr, parent_exprs))
    return by_parent.agg(F.sha2(F.array_join(children, ""), 256)).toDF(
        *_POSITION_COLUMNS, "digest"
    )


def _match_rows_to_leaves(rows: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Add each row's leaf and position. ``slice`` is a salt that splits ids with too many rows for one partition."""
    entry = F.struct("rank", "leaf", *_POSITION_COLUMNS)
    id_key = F.struct("doc_id").alias("identity")
    by_hash_df = leaves_df.groupBy(F.col("leaf").alias("received_leaf")).agg(
        F.min(entry).alias("equal")
    )
    ids_df = leaves_df.select(id_key, entry.alias("entry")).unionByName(
        rows.select(id_key), allowMissingColumns=True
    )
    by_id_df = ids_df.groupBy("identity").agg(
        F.min("entry").alias("first"), F.count_if(F.isnull("entry")).alias("claims")
    )
    joined_df = skew_join(
        rows.select("*", id_key), by_id_df, ["identity"], ["received_leaf"]
    )
    salt = F.pmod(
        F.xxhash64("received_leaf"), F.ceil(F.col("claims") / LEAVES_PER_PARTITION)
    )
    match_cols = {
        "entry": F.coalesce("equal", "first"),
        "slice": F.when(F.isnull("equal"), salt).otherwise(0),
    }
    return (
        joined_df.join(by_hash_df, "received_leaf", "left")
        .withColumns(match_cols)
        .select(*rows.columns, "slice", "entry.*")
    )


def _with_proofs(leaves_df: DataFrame, manifest: Manifest, salt: Column) -> DataFrame:
    num_trees = manifest.sources
    fan_out = manifest.fan_out
    key_col = unique_column_name("partition", leaves_df)
    partition_key = F.concat_ws(
        ":", F.expr(f"(rank - 1) div {LEAVES_PER_PARTITION}"), salt
    )
    leaves_df = leaves_df.drop("subroot", "proof").withColumn(key_col, partition_key)

    def build_multiproof(leaves: pa.Table) -> Multiproof:
        return Multiproof(_read_node_positions(leaves), num_trees, fan_out)

    def find_missing_nodes(leaves: pa.Table) -> pa.Table:
        positions = np.array(build_multiproof(leaves).missing(), np.int64).reshape(
            -1, len(_POSITION_COLUMNS)
        )
        return pa.table(
            [pa.repeat(leaves[key_col][0], len(positions)), *positions.T],
            [key_col, *_POSITION_COLUMNS],
        )

    def expand_proofs(leaves: pa.Table, fetched_nodes: pa.Table) -> pa.Table:
        multiproof = build_multiproof(leaves)
        fetched_digests = dict(
            zip(
                _read_node_positions(fetched_nodes),
                fetched_nodes["digest"].to_pylist(),
                strict=True,
            )
        )
        digests = multiproof.derive(
            fetched_digests
            | dict(zip(multiproof.leaves, leaves["leaf"].to_pylist(), strict=True))
        )
        steps, paths = multiproof.expand(digests)
        distinct_steps = pa.array(
            steps, pa.struct({"before": pa.string(), "after": pa.string()})
        )
        path_steps = distinct_steps.take(
            np.array([step for path in paths for step in path], np.int64)
        )
        subroots = pa.array(
            [digests[multiproof.subroot(tree)] for tree in leaves["tree"].to_pylist()]
        )
        proofs = pa.ListArray.from_arrays(
            sizes_to_offsets([len(path) for path in paths]), path_steps
        )
        return leaves.append_column("subroot", subroots).append_column("proof", proofs)

    missing_df = (
        leaves_df.select(key_col, *_POSITION_COLUMNS)
        .groupBy(key_col)
        .applyInArrow(find_missing_nodes, f"`{key_col}` string, {_POSITION_SCHEMA}")
    )
    # The join is skewed because every partition needs the nodes near the root.
    fetched_df = skew_join(
        materialise(missing_df, "wanted").frame,
        manifest.nodes(leaves_df.sparkSession),
        _POSITION_COLUMNS,
        [key_col],
    )
    schema = StructType(
        [*leaves_df.schema, *StructType.fromDDL(_PROOF_SCHEMA)]
    ).toNullable()
    return (
        leaves_df.groupBy(key_col)
        .cogroup(fetched_df.groupBy(key_col))
        .applyInArrow(expand_proofs, schema)
        .drop(key_col)
    )


def _read_node_positions(rows: pa.Table) -> list[NodePosition]:
    return [
        NodePosition(*values)
        for values in zip(
            *rows.select(_POSITION_COLUMNS).to_pydict().values(), strict=True
        )
    ]


def _repeated(rows: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to limit arrays to about ``sqrt(copies)`` elements."""
    block_size = F.ceil(F.sqrt(copies))
    blocks_df = rows.withColumn(
        "done", F.explode(F.sequence(F.lit(0), copies - 1, block_size))
    )
    return blocks_df.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.least(block_size, copies - F.col("done")))),
    )
