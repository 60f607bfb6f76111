"""Jobs that persist fitted models and load them for batch scoring in any later session."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.blocks import NoTrainingRows, numpy_column
from sluicebox.operators.joins import union_all
from sluicebox.operators.learning.ensembles import Request, fit_ensembles
from sluicebox.operators.learning.linear import fit_nearest_centroid
from sluicebox.operators.learning.servable import PixelModel, ScaledTrees
from sluicebox.operators.learning.tuning import probabilities
from sluicebox.operators.media.images import pixel_vector
from sluicebox.operators.recommend.plays import PlayModel, fit_play_model
from sluicebox.plans import check_data, model_job
from sluicebox.plans.biopsy import complete_cases, split_with_scaler
from sluicebox.plans.biopsy_ensembles import MODELS
from sluicebox.plans.image_models import read_valid_digits
from sluicebox.plans.music import build_prediction_pairs
from sluicebox.runtime import (
    DEFAULT_SEED,
    frees_scratch,
    map_concurrently,
    materialize,
    repartition_if_small,
)
from sluicebox.sources.models import load_model, save_model, stored_scorer
from sluicebox.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

MODEL_NAMES = ("trees", "plays", "digits")
PREDICTION_TOLERANCE = 1e-9


@model_job("model string, subject string, is_test boolean, fitted_score double")
@frees_scratch
def store_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    names: Sequence[str] = MODEL_NAMES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save the biopsy boosted trees, the play-count model and the digit classifier, and return their scores.

    Models with no training rows are skipped with a warning.
    """
    store = OutputFolder(spark, store_dir)
    trainers = {"trees": _fit_trees, "plays": _fit_plays, "digits": _fit_digits}

    def fit_and_save(name: str) -> DataFrame | None:
        try:
            model, scores = trainers[name](spark, data_dir, seed)
        except NoTrainingRows:
            log.warning("%s has no rows to learn from", name)
            return None
        save_model(store, name, model)
        return scores.toDF("subject", "is_test", "fitted_score").select(
            F.lit(name).alias("model"), "*"
        )

    if not (
        score_dfs := [
            scores
            for scores in map_concurrently(spark, fit_and_save, names)
            if scores is not None
        ]
    ):
        raise NoTrainingRows
    return union_all(score_dfs)


def score_with_stored(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Score the tables in ``data_dir`` with the models saved by :func:`store_models`, without refitting.

    Raises before any row is scored if a model is missing or incomplete.
    """
    store = OutputFolder(spark, store_dir)

    def score_trees() -> DataFrame:
        scorer = stored_scorer(
            store, "trees", width=len(load_model(store, "trees").scaler.offsets)
        )
        return repartition_if_small(complete_cases(spark, data_dir)).select(
            F.col("id").cast("string"), scorer("vector")[1]
        )

    def score_plays() -> DataFrame:
        return _predict_plays(
            load_model(store, "plays"), build_prediction_pairs(spark, data_dir)
        )

    def score_digits() -> DataFrame:
        scorer = stored_scorer(store, "digits")
        return repartition_if_small(read_valid_digits(spark, data_dir)).select(
            "file_path", F.array_max(scorer("raster"))
        )

    scorers: dict[str, Callable[[], DataFrame]] = {
        "trees": score_trees,
        "plays": score_plays,
        "digits": score_digits,
    }
    scores_by_model = {
        name: scorers[name]().toDF("subject", "stored_score") for name in names
    }
    return union_all(
        [
            scores.select(F.lit(name).alias("model"), "*")
            for name, scores in scores_by_model.items()
        ]
    )


@model_job(
    "model string, subject string, is_test boolean, fitted_score double, stored_score double"
)
@frees_scratch
def verified_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save the three models, rescore all rows with the reloaded models, and fail if any score differs."""
    store_dir = OutputFolder(spark, output_dir).root
    fitted_scores = store_models(spark, data_dir, store_dir, seed=seed)
    if not (
        names := [
            row.model for row in fitted_scores.select("model").distinct().collect()
        ]
    ):
        raise NoTrainingRows
    joined = materialize(
        fitted_scores.join(
            score_with_stored(spark, data_dir, store_dir, names),
            ["model", "subject"],
            "full",
        )
    )
    is_close = F.abs(
        F.col("fitted_score") - F.col("stored_score")
    ) <= PREDICTION_TOLERANCE * (1 + F.abs("fitted_score"))
    check_data(
        joined.filter(~is_close.eqNullSafe(True)).isEmpty(),
        "a stored model scores differently from the fitted one",
    )
    return joined


def _fit_trees(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[ScaledTrees, DataFrame]:
    cases, scaler = split_with_scaler(complete_cases(spark, data_dir), seed)
    (trees,) = fit_ensembles(
        cases.filter("NOT is_test"), [Request(MODELS["boosting"])], seed=seed
    )
    scores = repartition_if_small(cases).select(
        F.col("id").cast("string"), "is_test", probabilities([trees])[0]
    )
    return ScaledTrees(scaler, trees), scores


def _fit_plays(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[PlayModel, DataFrame]:
    pairs = build_prediction_pairs(spark, data_dir, seed=seed)
    model = fit_play_model(pairs.filter("split = 'train'"))
    return model, _predict_plays(model, pairs, F.col("split") == "test")


def _fit_digits(
    spark: SparkSession, data_dir: str, _seed: int
) -> tuple[PixelModel, DataFrame]:
    digits = repartition_if_small(read_valid_digits(spark, data_dir))
    model = PixelModel(
        fit_nearest_centroid(digits.withColumn("vector", pixel_vector()))
    )
    return model, digits.select(
        "file_path",
        F.lit(False),
        F.array_max(numpy_column(model, "array<double>", "raster")),
    )


def _predict_plays(
    model: PlayModel, pairs: DataFrame, *extra_columns: Column
) -> DataFrame:
    return model.predict(pairs).select(
        F.concat_ws(":", "user_id", "artist_id"), *extra_columns, "predicted_plays"
    )
