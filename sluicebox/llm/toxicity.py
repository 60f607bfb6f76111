"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_index, random_sort_key
from sluicebox.llm.columns import sanitize_text
from sluicebox.llm.corpus import prepare_lookup
from sluicebox.llm.toxic_features import N_FOLDS, Lexicon, fit_lexicon, with_features
from sluicebox.runtime import (
    DEFAULT_SEED,
    drop_materialized,
    materialize,
    get_task_slots,
)

CALIBRATION_FOLD = 0
MIN_LEAF_ROWS = 10
ROWS_PER_TASK = 10_000

# Weight of the uncalibrated score, blended in to preserve the ranking where the isotonic fit is flat.
TIE_BREAK = 1e-3


@dataclass
class ToxicityModel:
    """A fitted toxicity scorer. A stage is None if its training labels do not contain both classes."""

    base_rate: float
    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, predicted)``: the probability that a text is toxic, and 1 if it is at least 0.5.

        Scores depend only on the text, so duplicates score the same. Null or empty texts are scored with all-zero
        features. Without trees, every text gets the base rate. Extra columns are ignored, and empty input gives
        empty output.
        """
        if self.trees is None:
            scored = docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        else:
            scored = self.calibrated(with_features(docs, self.lexicon, ["doc_id"]))
        return scored.select(
            "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
        )

    def calibrated(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from ``features``, applying the calibration if one was fitted."""
        predictions = self.trees.transform(
            _with_feature_vectors(features_df)
        ).withColumn("score", vector_to_array("probability")[1])
        if self.calibration is None:
            return predictions
        blended_score = (1 - TIE_BREAK) * F.col("calibrated") + TIE_BREAK * F.col(
            "score"
        )
        return self.calibration.transform(predictions).withColumn(
            "score", blended_score
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_words: Sequence[str] = (),
    max_labels: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 3,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit the lexicon, trees and calibration to a hashed sample of at most ``max_labels`` ``(doc_id, toxic)`` labels.

    Texts are split into five folds, and each fold is featurized with the lexicon of the other four. One fold is held
    out from tree training for calibration. Null labels and ids are skipped. Texts are deduplicated and count as toxic
    if any duplicate is.
    """
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") != 0).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(random_sort_key(seed, "doc_id")).limit(
        max_labels
    )
    labeled_docs = (
        docs.select("doc_id", "text")
        .join(prepare_lookup(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )
    deduplicated = labeled_docs.groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    examples = materialize(
        deduplicated.withColumn("fold", random_index(seed, N_FOLDS, "text"))
    )
    lexicon = fit_lexicon(examples, known_words)
    features_df = materialize(with_features(examples, lexicon, ["toxic", "fold"]))
    drop_materialized(examples)

    is_train = F.col("fold") != CALIBRATION_FOLD
    n_classes_exprs = [
        F.count_distinct(F.when(in_split, F.col("toxic")))
        for in_split in (is_train, ~is_train)
    ]
    base_rate, n_rows, *n_classes = features_df.agg(
        F.avg("toxic"), F.count("*"), *n_classes_exprs
    ).first()
    model = ToxicityModel(base_rate or 0.0, lexicon)
    coalesced = features_df.coalesce(
        min(1 + n_rows // ROWS_PER_TASK, get_task_slots(docs.sparkSession))
    )
    if n_classes[0] == 2:
        gbt = GBTClassifier(
            labelCol="toxic",
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.2,
            maxBins=128,
        )
        gbt.setParams(minInstancesPerNode=MIN_LEAF_ROWS, seed=seed)
        model.trees = gbt.fit(_with_feature_vectors(coalesced.filter(is_train)))
    if n_classes == [2, 2]:
        isotonic = IsotonicRegression(
            featuresCol="score", labelCol="toxic", predictionCol="calibrated"
        )
        model.calibration = isotonic.fit(model.calibrated(coalesced.filter(~is_train)))
    drop_materialized(features_df)
    return model


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
