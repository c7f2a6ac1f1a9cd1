"""A naive Bayes classifier over arrays of tokens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import scratch_scope, stage
from chartmill.functions.arrays import constant_array

HASH_BUCKETS = 8192
SMOOTHING = 0.05


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes classifier over hashed tokens. Training is a single aggregation and prediction needs no shuffle.
    Feature hashing fixes the model size at the number of classes times ``HASH_BUCKETS``, regardless of data volume.
    """

    classes: Sequence[str]
    model: NaiveBayesModel

    @classmethod
    def train(cls, examples: DataFrame, classes: Sequence[str]) -> TokenClassifier:
        """Fit on rows of ``tokens``, ``answer`` (the label) and ``weight``. Labels not in ``classes`` are ignored.

        Integer weights sum exactly in any order, which makes the model independent of partitioning.
        """
        label = (F.array_position(constant_array(classes), F.col("answer")) - 1).alias(
            "label"
        )
        labelled = examples.filter(F.col("answer").isin(*classes)).select(
            "tokens", label, "weight"
        )
        # The model only indexes classes seen in training, so add one empty example per class to keep indices aligned.
        padding = examples.sparkSession.range(len(classes), numPartitions=1).select(
            constant_array([]), "id", F.lit(1)
        )
        estimator = NaiveBayes(
            smoothing=SMOOTHING, weightCol="weight", probabilityCol="", predictionCol=""
        )
        # Fitting evaluates its input twice, so merge duplicate examples and stage the result first.
        merged = (
            labelled.union(padding)
            .groupBy("tokens", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        with scratch_scope(examples.sparkSession):
            return cls(
                classes, estimator.fit(_hash_tokens(stage(merged, "examples").frame))
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the predicted class, ``answer``, and a ``confidence`` between 0 and 1.

        Tokens from the same text are highly correlated, which makes naive Bayes overconfident. Dividing the log
        odds by the square root of the token count calibrates the confidence to roughly the observed accuracy.
        """
        scores = F.col("_scores")
        max_score = F.col("_best")
        sum_exp = F.aggregate(
            scores,
            F.lit(0.0),
            lambda acc, score: acc + F.exp((score - max_score) / F.col("_damping")),
        )
        best_index = F.array_position(scores, max_score).cast("int")
        return (
            self.model.transform(_hash_tokens(df))
            .withColumn("_scores", vector_to_array(F.col("rawPrediction")))
            .withColumns(
                {
                    "_best": F.array_max(scores),
                    "_damping": F.sqrt(F.greatest(F.size("tokens"), F.lit(1))),
                }
            )
            .select(
                *(name for name in df.columns if name != "tokens"),
                F.element_at(constant_array(self.classes), best_index).alias("answer"),
                F.round(1 / sum_exp, 6).alias("confidence"),
            )
        )


def _hash_tokens(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    ).transform(df)
