"""OCR preprocessing and postprocessing for photos, and face identification in video."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.text import clean_ocr_text
from sluicebox.operators.media import faces
from sluicebox.operators.media.images import (
    SIDE_MULTIPLE,
    ImageSpec,
    crop_images,
    otsu_masks,
    prepare_for_network,
    resize_images,
    restore_from_network,
)
from sluicebox.operators.media.text_boxes import detect_text_boxes
from sluicebox.runtime import materialize, repartition_if_small
from sluicebox.session import session_settings
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table

SCENES = ImageSpec("scenes", channels=3)
TENSOR_BATCH_BYTES = 2**22


def preprocess_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert photos to pretrained detector input: dimensions in multiples of 32, mean-centred, planar BGR."""
    return prepare_for_network(_read_valid_photos(spark, data_dir, "raster"))


def convert_tensors_to_images(
    tensors: DataFrame, channels_first: bool = True
) -> DataFrame:
    """Convert a network's output tensors to a materialized DataFrame of RGB images.

    A Python worker buffers several Arrow batches at a time, so the result is computed eagerly with a small batch size.
    """
    arrow_batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(TENSOR_BATCH_BYTES)
    }
    with session_settings(tensors.sparkSession, arrow_batch_conf):
        return materialize(restore_from_network(tensors, channels_first))


def photo_text_boxes(
    spark: SparkSession, data_dir: str, min_score: float = 0.7, max_overlap: float = 0.3
) -> DataFrame:
    """Decode raw detector cells into bounding boxes in photo coordinates, with non-maximum suppression."""
    return detect_text_boxes(
        _read_valid_photos(spark, data_dir, "text_cells"), min_score, max_overlap
    )


def binarized_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each photo to a binary mask using Otsu thresholding."""
    masks = otsu_masks(_read_valid_photos(spark, data_dir, "raster"))
    return masks.selectExpr(
        "file_path", "threshold", "width * height AS n_pixels", "n_light", "mask"
    )


def text_crops(
    spark: SparkSession,
    data_dir: str,
    size: Sequence[int] | None = None,
    factor: float | None = None,
    min_score: float = 0.7,
    max_overlap: float = 0.3,
) -> DataFrame:
    """Prepare OCR input: crop each text box from its photo, resize it, convert it to greyscale and binarize it.

    Crops are resized to ``size`` (width, height) or scaled by ``factor``. The default size is the detector's input
    width for the photo and a third of its input height.
    """
    if size is not None and factor is not None:
        raise ValueError("resize either to a size or by a factor")
    photos = _read_valid_photos(spark, data_dir, "text_cells", "raster")
    boxes = detect_text_boxes(
        photos, min_score, max_overlap, carry=["width", "height", "raster"]
    )
    detector_dims = {
        f"seen_{dim}": F.col(dim) - F.col(dim) % SIDE_MULTIPLE
        for dim in ("width", "height")
    }
    crops = crop_images(boxes.withColumns(detector_dims)).withColumns(
        {"crop_width": F.col("width"), "crop_height": F.col("height")}
    )
    if size is not None:
        target_dims = map(F.lit, size)
    elif factor is not None:
        target_dims = F.round(F.col("width") * factor), F.round(
            F.col("height") * factor
        )
    else:
        target_dims = F.col("seen_width"), F.floor(F.col("seen_height") / 3)
    resized = resize_images(crops, *target_dims)
    return otsu_masks(
        resized.select(
            "file_path",
            "box_no",
            "crop_width",
            "crop_height",
            "width",
            "height",
            "raster",
        )
    )


def recognized_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each document's OCR text and write it as one labelled line to ``recognized_text``."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    cleaned = materialize(
        documents.select("doc_id", clean_ocr_text(F.col("text")).alias("clean_text"))
    )
    labelled = cleaned.withColumn(
        "line", F.concat(F.lit("Text Recognized: "), "clean_text")
    )
    OutputFolder(spark, output_dir).write_text(
        "recognized_text", labelled.select("line")
    )
    return labelled


def video_faces(
    spark: SparkSession,
    data_dir: str,
    sampling_interval: int = faces.FRAME_SAMPLING_INTERVAL,
    tolerance: float = faces.MATCH_TOLERANCE,
) -> DataFrame:
    """Identify faces in sampled video frames and forward-fill their names and bounding boxes to the other frames."""
    files = read_table(spark, data_dir, "media_files")
    frames = faces.video_frames(files)
    identified = faces.identify_faces(
        frames.filter(faces.is_examined(sampling_interval)),
        faces.index_gallery(files),
        tolerance,
    )
    return faces.forward_fill_labels(
        faces.with_source_frames(frames, sampling_interval), identified
    )


def _read_valid_photos(
    spark: SparkSession, data_dir: str, *content_cols: str
) -> DataFrame:
    return repartition_if_small(
        SCENES.sound(read_table(spark, data_dir, "media_files")).select(
            "file_path", "width", "height", *content_cols
        )
    )
