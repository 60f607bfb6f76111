"""Label the faces in a stream of video frames that may arrive out of order."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.media import faces
from sluicebox.runtime import frees_scratch, materialize
from sluicebox.sources.stored import MergeOnReadTable
from sluicebox.streaming.feed import StreamSource

_LABEL_SCHEMA = "clip string, frame_no int, source_frame int, names array<string>, boxes array<array<int>>"
_STATE_SCHEMA = "newest_frame int, held_frame int, held_faces string"
_STATE_OUTPUT_SCHEMA = "clip string, frame_no int, faces string, is_late boolean"
_NO_FRAME = -1


def label_faces(
    feed: StreamSource,
    gallery_files: DataFrame,
    sampling_interval: int = faces.FRAME_SAMPLING_INTERVAL,
) -> DataFrame:
    """Upsert the face names and bounding boxes of each frame, and return the stored labels.

    Each clip's state holds its highest frame number and its latest keyframe (sampled frame) with that frame's faces.
    In-order frames are labelled from this state alone. Stored labels are read only for clips with a late frame, and
    are rewritten where a late keyframe becomes their source frame.
    """
    gallery = faces.index_gallery(gallery_files)
    is_keyframe = faces.is_examined(sampling_interval)
    table = feed.table("face_labels", _LABEL_SCHEMA, faces.FRAME_KEY, is_looked_up=True)

    @frees_scratch
    def label_batch(batch_df: DataFrame, batch_id: int) -> None:
        cached_df = materialize(batch_df)
        new_frames = cached_df.where("is_late IS NULL")
        state_keyframes = cached_df.where(f"NOT is_late AND frame_no != {_NO_FRAME}")
        stored_labels = table.nothing()
        if not (late_clips := cached_df.where("is_late").select("clip")).isEmpty():
            stored_labels = materialize(
                _get_affected_frames(
                    table,
                    new_frames.join(late_clips, "clip"),
                    batch_id,
                    sampling_interval,
                )
            )

        available_frames = new_frames.union(state_keyframes)
        frame_keys = (
            available_frames.select(faces.FRAME_KEY)
            .union(stored_labels.select(faces.FRAME_KEY))
            .distinct()
        )
        frame_sources = faces.with_source_frames(frame_keys, sampling_interval).join(
            state_keyframes, faces.FRAME_KEY, "left_anti"
        )
        unlabelled_keyframes = (
            available_frames.where(is_keyframe)
            .join(stored_labels, faces.FRAME_KEY, "left_anti")
            .dropDuplicates(faces.FRAME_KEY)
        )
        keyframe_labels = faces.identify_faces(
            unlabelled_keyframes, gallery
        ).unionByName(stored_labels.where(is_keyframe).drop("source_frame"))
        table.upsert(
            faces.forward_fill_labels(
                frame_sources.subtract(stored_labels.select(frame_sources.columns)),
                keyframe_labels,
            ),
            batch_id,
        )

    frames = faces.video_frames(feed.rows("media_files"))
    feed.start(
        "face_labels",
        track_keyframes(frames, sampling_interval).unionByName(frames, True),
        label_batch,
    ).awaitTermination()
    return table.read()


def track_keyframes(
    frames: DataFrame, sampling_interval: int = faces.FRAME_SAMPLING_INTERVAL
) -> DataFrame:
    """Emit, for each clip in a micro-batch, its previous keyframe and an ``is_late`` flag set if any frame is late."""
    flagged_frames = frames.select(
        *faces.FRAME_KEY,
        faces.is_examined(sampling_interval).alias("is_examined"),
        "faces",
    )
    frames_by_clip = flagged_frames.withColumn(
        "faces", F.when(F.col("is_examined"), F.to_json("faces"))
    ).groupBy("clip")
    state_keyframes = frames_by_clip.applyInPandasWithState(
        _update_clip_state,
        _STATE_OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return state_keyframes.withColumn(
        "faces", F.from_json("faces", frames.schema["faces"].dataType)
    )


def _update_clip_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one clip's state. Frames are processed in chunks in any order, so memory does not grow with the clip."""
    max_frame_no, keyframe_no, keyframe_faces = state.getOption or (
        _NO_FRAME,
        _NO_FRAME,
        None,
    )
    prev_max_frame_no = max_frame_no
    prev_keyframe = (keyframe_no, keyframe_faces)
    is_late = False
    for pdf in arrivals:
        is_late |= bool(pdf.frame_no.min() <= prev_max_frame_no)
        max_frame_no = max(max_frame_no, int(pdf.frame_no.max()))
        for row in (
            pdf[pdf.is_examined & (pdf.frame_no > keyframe_no)]
            .nlargest(1, "frame_no")
            .itertuples()
        ):
            keyframe_no = row.frame_no
            keyframe_faces = None if pd.isna(row.faces) else row.faces
    state.update((max_frame_no, keyframe_no, keyframe_faces))
    yield pd.DataFrame(
        [(*key, *prev_keyframe, is_late)],
        columns=["clip", "frame_no", "faces", "is_late"],
    )


def _get_affected_frames(
    table: MergeOnReadTable,
    new_frames: DataFrame,
    batch_id: int,
    sampling_interval: int,
) -> DataFrame:
    """Return each clip's stored frames, starting from the last keyframe at or before its earliest new frame."""
    first_new_frames = new_frames.groupBy("clip").agg(F.min("frame_no").alias("first"))
    history = join_aggregate(
        table.history(first_new_frames.select("clip")).where(
            F.col("version") < batch_id
        ),
        first_new_frames,
        "clip",
    )
    preceding_keyframes = history.where(
        faces.is_examined(sampling_interval) & (F.col("frame_no") <= F.col("first"))
    )
    start_frames = preceding_keyframes.groupBy("clip").agg(
        F.max("frame_no").alias("start")
    )
    affected_frames = join_aggregate(history, start_frames, "clip", "left").where(
        "frame_no >= coalesce(start, first)"
    )
    return table.latest(affected_frames.drop("first", "start"))
