"""Match detected faces against a gallery and forward-fill the results to frames that are not sampled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import coalesce_to_empty, valid_vector_or_null
from sluicebox.functions.media import file_name
from sluicebox.operators.neighbours.search import closest_within
from sluicebox.operators.neighbours.tiling import Tiling, distinct_points
from sluicebox.operators.ordering import with_latest_marked_position
from sluicebox.runtime import materialize, repartition_if_small

EMBEDDING_LENGTH = 128
FRAME_SAMPLING_INTERVAL = 5
MATCH_TOLERANCE = 0.6
UNKNOWN = "Unknown"

# The detector runs on images downscaled by this factor.
DETECTOR_DOWNSCALE_FACTOR = 5

FRAME_KEY = ["clip", "frame_no"]

_FRAME_PATH_PATTERN = r"\Avideo/([^/]+)/(\d{6})\z"


def video_frames(files_df: DataFrame) -> DataFrame:
    """Select the video frames from media files as ``(clip, frame_no, faces)``. Supports streaming DataFrames."""
    frames_df = files_df.filter(
        F.col("file_path").startswith("video/")
        & F.col("file_path").rlike(_FRAME_PATH_PATTERN)
    )
    clip, frame_no = (
        F.regexp_extract("file_path", _FRAME_PATH_PATTERN, group) for group in (1, 2)
    )
    return frames_df.select(
        clip.alias("clip"), frame_no.try_cast("int").alias("frame_no"), "faces"
    )


def is_examined(interval: int = FRAME_SAMPLING_INTERVAL) -> Column:
    """Return whether a frame is sampled for face recognition."""
    return (F.col("frame_no") == 1) | (F.col("frame_no") % interval == 0)


def index_gallery(files_df: DataFrame) -> Tiling:
    """Build a search index from the first face embedding of each known person. The gallery can be any size."""
    gallery_df = files_df.filter(
        F.col("file_path").startswith("gallery/")
        & F.col("file_path").rlike(r"\A[^/]+/[^/]+\z")
    )
    embedding = valid_vector_or_null(
        F.get("faces", 0)["embedding"], EMBEDDING_LENGTH
    ).cast("array<double>")
    embeddings_df = gallery_df.select(
        file_name(F.col("file_path")).alias("id"), embedding.alias("vector")
    ).dropna()
    return Tiling(materialize(distinct_points(embeddings_df)))


def identify_faces(
    frames_df: DataFrame, gallery: Tiling, tolerance: float = MATCH_TOLERANCE
) -> DataFrame:
    """Return ``names`` and full-resolution ``boxes``, in detection order, for each frame with at least one face."""
    box = F.array(
        *(
            F.col("face")[coord] * DETECTOR_DOWNSCALE_FACTOR
            for coord in ("x1", "y1", "x2", "y2")
        )
    )
    embedding = valid_vector_or_null(F.col("face.embedding"), EMBEDDING_LENGTH).cast(
        "array<double>"
    )
    faces_df = frames_df.select(
        *FRAME_KEY, F.posexplode("faces").alias("face_no", "face")
    )
    queries_df = faces_df.select(
        *FRAME_KEY, "face_no", embedding.alias("vector")
    ).dropna()
    matched_df = faces_df.join(
        closest_within(gallery, repartition_if_small(queries_df), tolerance, "string"),
        [*FRAME_KEY, "face_no"],
        "left",
    )
    face_struct = F.struct(
        "face_no",
        F.coalesce("neighbour_id", F.lit(UNKNOWN)).alias("name"),
        box.alias("box"),
    )
    grouped_df = matched_df.groupBy(FRAME_KEY).agg(
        F.sort_array(F.collect_list(face_struct)).alias("found")
    )
    return grouped_df.selectExpr(
        *FRAME_KEY, "found.name AS names", "found.box AS boxes"
    )


def with_source_frames(
    frames_df: DataFrame, interval: int = FRAME_SAMPLING_INTERVAL
) -> DataFrame:
    """Return ``(clip, frame_no, source_frame)``, mapping each frame to the latest sampled frame at or before it."""
    return with_latest_marked_position(
        frames_df.select(FRAME_KEY),
        "clip",
        "frame_no",
        is_examined(interval),
        "source_frame",
    )


def forward_fill_labels(frame_mapping_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join each frame to the names and boxes of its source frame."""
    joined_df = frame_mapping_df.join(
        labels_df.withColumnRenamed("frame_no", "source_frame"),
        ["clip", "source_frame"],
        "left",
    )
    return joined_df.select(
        *FRAME_KEY,
        "source_frame",
        *(coalesce_to_empty(F.col(name)).alias(name) for name in ("names", "boxes"))
    )
