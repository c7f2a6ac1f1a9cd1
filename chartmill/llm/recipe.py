"""Configuration and helpers shared by the predefined jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.skew import prefilter_by_keys
from chartmill.llm.mixing import mix_sources
from chartmill.llm.quality_classifier import TrustedModel, train_trusted_model
from chartmill.operators.ranking import with_rank

SHARDS = 40
SOURCE_WEIGHTS = [3, 1, 2]
VOCABULARY_FILE = "piece_bpe_32k.model"


def train_model_from_labels(docs: DataFrame, labels: DataFrame) -> TrustedModel:
    """Train a model on the documents that are labelled good and have no low-quality or toxic label."""
    is_good = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(is_good.alias("is_good"))
        .filter("is_good")
        .select("doc_id")
    )
    texts = docs.select("doc_id", "text")
    # Cast the join key: equal IDs only hash to the same value if they have the same type.
    cast_ids = trusted_ids.withColumn(
        "doc_id", F.col("doc_id").try_cast(texts.schema[0].dataType)
    )
    candidate_texts, _ = prefilter_by_keys(texts, cast_ids, ["doc_id"])
    return train_trusted_model(candidate_texts.join(trusted_ids, "doc_id"))


def mix_by_recipe(docs: DataFrame) -> DataFrame:
    """Resample the corpus to 1.5 times its size, with at most two copies of any document.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources in ascending order, nulls last.
    """
    ranked_sources = with_rank(
        docs.select("source").distinct(), "rank", F.asc_nulls_last("source")
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("rank") - 1) % len(SOURCE_WEIGHTS)]
    return mix_sources(
        docs,
        ranked_sources.select("source", weight.alias("weight")),
        total_rate=1.5,
        max_rate=2,
    )
