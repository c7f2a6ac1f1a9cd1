"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns exactly, whatever their names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.corpus import (
    materialise,
    read_corpus_table,
    with_passthrough_columns,
)
from chartmill.llm.decontamination import find_benchmark_items
from chartmill.llm.mixing import explode_copies
from chartmill.llm.near_duplicates import drop_near_duplicates
from chartmill.llm.odd_sketch import JaccardSimilarity
from chartmill.llm.quality_classifier import classify_by_perplexity
from chartmill.llm.recipe import SHARDS, mix_by_recipe, train_model_from_labels
from chartmill.llm.sharding import assign_shards


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, or with high perplexity under a model trained on those labelled good."""
    model = train_model_from_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    try:
        return with_passthrough_columns(
            docs, lambda df: classify_by_perplexity(df, model).filter("kept")
        )
    finally:
        model.discard()


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of duplicate texts, near-duplicates and repeated rows."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return with_passthrough_columns(
        docs,
        lambda df: find_benchmark_items(df, benchmark_df).filter(
            ~F.col("contaminated")
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row to zero, one or two copies so that every source, including null, approaches its target."""
    return with_passthrough_columns(docs, lambda df: explode_copies(mix_by_recipe(df)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Copies of a row get distinct slots in the same shard."""
    return assign_shards(docs, SHARDS, tie_breakers=["text"])


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result to shared scratch storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name).frame
    return docs
