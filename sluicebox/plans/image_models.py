"""Jobs that train and apply image classifiers."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import valid_vector_or_null
from sluicebox.functions.media import file_name
from sluicebox.operators.dense import softmax
from sluicebox.operators.features import one_hot
from sluicebox.operators.joins import union_all
from sluicebox.operators.learning import metrics
from sluicebox.operators.learning.classifier_networks import (
    HISTORY_SCHEMA,
    NetworkConfig,
    train_classifiers,
)
from sluicebox.operators.learning.evolution import evolve_pipeline
from sluicebox.operators.learning.linear import (
    fit_nearest_centroid,
    fit_softmax_layer,
    score_batches,
)
from sluicebox.operators.learning.networks import Adam, GradientDescent, Network
from sluicebox.operators.media.images import (
    ImageSpec,
    block_means,
    pixel_vector,
    pooled_features,
    unit_pixels,
)
from sluicebox.operators.ordering import row_numbers
from sluicebox.operators.sampling import flag_top_fraction, random_split
from sluicebox.plans import check_data, model_job
from sluicebox.runtime import (
    DEFAULT_SEED,
    frees_scratch,
    materialize,
    repartition_if_small,
)
from sluicebox.sources.files import read_delimited, scan_files
from sluicebox.sources.models import load_model, save_model
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table

Model = Callable[[np.ndarray], np.ndarray]

DIGITS = ImageSpec("digits", channels=1, side=28)
LABELLED_TILES = ImageSpec("aerial/train", channels=3, side=32)
TEST_TILES = ImageSpec("aerial/test", channels=3, side=32)

DIGIT_MODEL_CONFIGS = (
    NetworkConfig((784,), GradientDescent, 0.01, relu=False),
    NetworkConfig((784,), GradientDescent, 0.01),
    NetworkConfig((784,), GradientDescent, 0.001),
    NetworkConfig((784,), GradientDescent, 0.01, batch_norm=True),
    NetworkConfig((784,), Adam, 0.0001),
    NetworkConfig((784, 50), Adam, 0.001),
    NetworkConfig((784, 150), Adam, 0.001),
    NetworkConfig((784, 150, 50, 15, 100), Adam, 0.001),
)


@model_job(
    "file_path string, file_name string, split string, label int, probability double, predicted int"
)
@frees_scratch
def aerial_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    image_dir: str | None = None,
) -> DataFrame:
    """Train and validate a plant classifier on aerial tiles, and write test set probabilities to ``submission``.

    If ``image_dir`` is set, tiles are read from its ``train`` and ``test`` subdirectories and labels from its
    ``train.csv``, which has a header row and two columns: file name and label.
    """
    files_df = (
        _read_tile_files(spark, image_dir)
        if image_dir
        else read_table(spark, data_dir, "media_files")
    )
    inspected_df = union_all(
        [
            spec.inspect(files_df).withColumn("is_test", F.lit(spec is TEST_TILES))
            for spec in (LABELLED_TILES, TEST_TILES)
        ]
    )
    usable_df = inspected_df.filter("is_sound AND (is_test OR class_label IS NOT NULL)")
    tiles_df = repartition_if_small(
        usable_df.selectExpr(
            "file_path", "raster", "if(is_test, NULL, class_label) AS label"
        )
    )
    features_df = materialize(
        tiles_df.withColumn("vector", pooled_features(TEST_TILES.side)).drop("raster")
    )
    check_data(
        features_df.filter("vector[0] < 0 OR vector[1] > 1").isEmpty(),
        "scaled pixels lie outside 0..1",
    )

    labelled_df = materialize(
        flag_top_fraction(features_df.dropna(), ["file_path"], 0.2, "is_valid")
    )
    classifier = fit_softmax_layer(labelled_df.filter(~F.col("is_valid")))
    split_name = (
        F.when(F.isnull("label"), "test")
        .when(F.col("is_valid"), "validation")
        .otherwise("train")
    )
    probability = (
        F.col("probabilities")[classifier.classes.index(1)]
        if 1 in classifier.classes
        else F.lit(0.0)
    )
    scored_df = materialize(
        score_batches(
            union_all([labelled_df, features_df.filter("label IS NULL")]),
            classifier,
            classifier.classes,
        ).select(
            "file_path",
            file_name(F.col("file_path")).alias("file_name"),
            split_name.alias("split"),
            "label",
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("predicted"),
        )
    )

    output = OutputFolder(spark, output_dir)
    output.report(
        files=inspected_df.groupBy("is_test", "is_sound").count(),
        class_counts=scored_df.groupBy("split", "label").count(),
        validation=metrics.binary_summary(
            scored_df.filter("split = 'validation'")
        ).withColumn("error", 1 - F.col("accuracy")),
    )
    output.write_csv(
        "submission",
        scored_df.filter("split = 'test'").select("file_name", "probability"),
    )
    return scored_df


@model_job(HISTORY_SCHEMA)
@frees_scratch
def digit_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train eight dense networks on the digits, report final validation metrics and return the training history."""
    digits_df = (
        read_valid_digits(spark, data_dir).dropna().withColumnRenamed("raster", "data")
    )
    split_df = materialize(flag_top_fraction(digits_df, ["file_path"], 0.2, "is_valid"))
    trained = train_classifiers(
        split_df, unit_pixels, DIGIT_MODEL_CONFIGS, epochs, seed
    )

    def score_validation_set(network_id: int, network: Network) -> DataFrame:
        validation_df = split_df.filter("is_valid").select(
            F.lit(network_id).alias("network"), "label", F.col("data").alias("vector")
        )
        return score_batches(
            validation_df,
            lambda rasters: softmax(network.forward(unit_pixels(rasters))[-1]),
            trained.classes,
        )

    scored_df = materialize(
        union_all(
            [
                score_validation_set(*entry)
                for entry in enumerate(trained.networks, start=1)
            ]
        ).drop("vector")
    )
    _report_classification_metrics(
        OutputFolder(spark, output_dir), scored_df, trained.classes, ["network"]
    )
    return trained.history


@model_job("file_path string, label int, probabilities array<double>, predicted int")
def digit_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    classes: Sequence[int] = tuple(range(10)),
) -> DataFrame:
    """Run batch inference on the digit images.

    ``model`` is any callable that maps a batch of pixel vectors to probabilities over ``classes``.
    It defaults to a nearest-centroid baseline fitted on the labelled digits.
    """
    scored_df, classes = _score_digits(
        read_valid_digits(spark, data_dir), model, classes
    )
    _report_classification_metrics(
        OutputFolder(spark, output_dir), scored_df.dropna(subset=["label"]), classes
    )
    return scored_df


@model_job(
    "label int, predicted int, n long, share_of_label double, share_of_predicted double, share_of_all double"
)
def digit_confusion(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    classes: Sequence[int] = tuple(range(10)),
) -> DataFrame:
    """Return the full confusion matrix on the labelled digits. See :func:`digit_scoring` for ``model``."""
    scored_df, _ = _score_digits(
        read_valid_digits(spark, data_dir).dropna(), model, classes
    )
    return metrics.confusion_matrix(scored_df)


def digit_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_classes: int = 10,
) -> DataFrame:
    """Return each digit's flattened pixels scaled to [0, 1] and its one-hot label, and report the pixel range."""
    digits_df = repartition_if_small(read_valid_digits(spark, data_dir))
    pixels = pixel_vector().cast("array<float>")
    one_hot_label = one_hot(F.col("label"), n_classes)
    inputs_df = digits_df.select(
        "file_path", "label", pixels.alias("pixels"), one_hot_label.alias("one_hot")
    )
    OutputFolder(spark, output_dir).report(
        pixel_range=inputs_df.selectExpr(
            "min(array_min(pixels)) AS smallest", "max(array_max(pixels)) AS largest"
        )
    )
    return inputs_df


@model_job(
    "file_path string, label int, is_test boolean, predicted int, winner string, cv_accuracy double"
)
def digit_classifier_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generations: int = 5,
    population: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run an evolutionary pipeline search on 4x4 block means, then save, reload and apply the best pipeline."""
    labelled_df = repartition_if_small(read_valid_digits(spark, data_dir).dropna())
    features_df = labelled_df.withColumn("vector", block_means(DIGITS.side, 4)).drop(
        "raster"
    )
    split_df = materialize(
        random_split(materialize(features_df), "file_path", seed=seed)
    )
    train_df = row_numbers(split_df.filter(~F.col("is_test")), ["file_path"], "id")
    output = OutputFolder(spark, output_dir)
    save_model(
        output,
        "winner",
        evolve_pipeline(train_df, True, generations, population, seed=seed),
    )
    best_pipeline = load_model(output, "winner")

    scored_df = split_df.select(
        "file_path",
        "label",
        "is_test",
        best_pipeline.prediction().alias("predicted"),
        F.lit(str(best_pipeline.recipe)).alias("winner"),
        F.lit(1 - best_pipeline.errors[-1]).alias("cv_accuracy"),
    )
    accuracy_history = [
        (generation, 1 - error) for generation, error in enumerate(best_pipeline.errors)
    ]
    output.report(
        generations=spark.createDataFrame(
            accuracy_history, "generation int, cv_accuracy double"
        ),
        test_accuracy=scored_df.filter("is_test").selectExpr(
            "avg(int(predicted = label)) AS accuracy"
        ),
    )
    return scored_df


@model_job(
    "vec_id long, label int, is_valid boolean, probabilities array<double>, predicted int"
)
def softmax_head(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, width: int = 64
) -> DataFrame:
    """Train a softmax head on frozen embeddings, holding out the last 10% by ``vec_id`` for validation."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    features_df = embeddings_df.select(
        "vec_id",
        "label",
        valid_vector_or_null(F.col("embedding"), width).alias("vector"),
    ).dropna()
    split_df = materialize(
        flag_top_fraction(features_df, [F.desc("vec_id")], 0.1, "is_valid")
    )
    classifier = fit_softmax_layer(split_df.filter(~F.col("is_valid")))
    scored_df = score_batches(split_df, classifier, classifier.classes).drop("vector")
    _report_classification_metrics(
        OutputFolder(spark, output_dir),
        scored_df.filter("is_valid"),
        classifier.classes,
    )
    return scored_df


def read_valid_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, label and raster of each valid digit image."""
    return DIGITS.sound(read_table(spark, data_dir, "media_files")).selectExpr(
        "file_path", "class_label AS label", "raster"
    )


def _score_digits(
    digits_df: DataFrame, model: Model | None, classes: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    digits_df = repartition_if_small(digits_df)
    if model is None:
        model = fit_nearest_centroid(digits_df.withColumn("vector", pixel_vector()))
        classes = model.classes
    rasters_df = digits_df.withColumnRenamed("raster", "vector")
    scored_df = score_batches(
        rasters_df, lambda batch: model(unit_pixels(batch)), list(classes)
    )
    return materialize(scored_df.drop("vector")), list(classes)


def _read_tile_files(spark: SparkSession, image_dir: str) -> DataFrame:
    files_df = scan_files(spark, image_dir, TEST_TILES.extension).withColumn(
        "file_path", F.concat(F.lit("aerial/"), "file_path")
    )
    labels_df = read_delimited(
        spark, f"{image_dir}/train.csv", "file_name string, class_label int"
    ).distinct()
    check_data(
        labels_df.groupBy("file_name").count().filter("count > 1").isEmpty(),
        "a file is listed with two labels",
    )
    return files_df.join(
        labels_df, file_name(F.col("file_path")) == F.col("file_name"), "left"
    )


def _report_classification_metrics(
    output: OutputFolder,
    scored_df: DataFrame,
    classes: Sequence[int],
    group_cols: Sequence[str] = (),
) -> None:
    output.report(
        quality=metrics.multiclass_summary(scored_df, classes, group_cols),
        confusion=metrics.confusion_matrix(scored_df, group_cols),
    )
