"""Audio jobs that build clips, spectrograms, latent vectors and a hierarchical clustering of similar tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.media import file_name, encode_wav
from sluicebox.operators.clustering.dendrogram import children, merged_size
from sluicebox.operators.clustering.ward import ward_linkage
from sluicebox.operators.joins import union_all
from sluicebox.operators.learning.autoencoder import fit_autoencoder
from sluicebox.operators.media import audio
from sluicebox.operators.media.tags import TAG_FRAMES, read_tracks
from sluicebox.operators.ordering import row_numbers
from sluicebox.operators.sampling import flag_top_fraction
from sluicebox.plans import model_job
from sluicebox.runtime import (
    DEFAULT_SEED,
    frees_scratch,
    materialize,
    repartition_if_small,
)
from sluicebox.sources.files import scan_files
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table

TAGS = tuple(TAG_FRAMES)


def catalog_and_clips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    audio_dir: str | None = None,
) -> DataFrame:
    """Write valid tracks to the CSV dataset ``catalog``, and seconds 30 to 50 of each as a WAV file in ``clips``.

    If ``audio_dir`` is set, tracks and their embedded tags are read from the WAV files in that directory.
    """
    files = (
        _read_audio_folder(spark, audio_dir)
        if audio_dir
        else read_table(spark, data_dir, "media_files")
    )
    clips = materialize(_extract_clips(files))
    output = OutputFolder(spark, output_dir)
    output.report(files=audio.validate_tracks(files).groupBy("is_sound").count())
    wav_bytes = encode_wav(F.col("samples"), F.col("sample_rate"), F.col("n_channels"))
    output.write_files(
        "clips",
        clips.select(
            file_name(F.col("file_path")).alias("file_name"),
            wav_bytes.alias("file_bytes"),
        ),
    )
    return _publish_catalog(clips, output)


def embedded_tags(
    spark: SparkSession, data_dir: str, extension: str = "wav"
) -> DataFrame:
    """Read the embedded artist, song, album, year and format of every audio file in the data directory."""
    return read_tracks(scan_files(spark, data_dir, extension))


def spectrograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's log-power spectrogram by frame and frequency, scaled to [0, 1]."""
    return audio.spectrogram_frames(
        _extract_clips(read_table(spark, data_dir, "media_files"))
    )


@model_job("file_path string, is_valid boolean, latent array<double>, loss double")
@frees_scratch
def latent_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Encode tracks as latent vectors with an autoencoder trained on the spectrograms of the most common size."""
    return _encode_clips(
        materialize(_extract_clips(read_table(spark, data_dir, "media_files"))),
        OutputFolder(spark, output_dir),
        seed,
    )


@model_job(
    "node_no long, file_path string, latent array<double>, left_node long, right_node long, height double, "
    "n_tracks long"
)
@frees_scratch
def similarity_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the Ward dendrogram of the training tracks' latent vectors.

    Leaves are numbered from 0 in file path order, followed by one internal node per merge.
    """
    clips = materialize(_extract_clips(read_table(spark, data_dir, "media_files")))
    output = OutputFolder(spark, output_dir)
    _publish_catalog(clips, output)
    train_tracks = (
        _encode_clips(clips, output, seed)
        .filter(~F.col("is_valid"))
        .select("file_path", "latent")
    )
    leaves = materialize(row_numbers(train_tracks, ["file_path"], "node_no", start=0))
    merges = ward_linkage(leaves.selectExpr("node_no AS id", "latent AS vector"))

    node_no = (F.col("step") + (leaves.count() - 1)).alias("node_no")
    node_lookup = leaves.selectExpr(
        "node_no AS name", "1L AS size", "node_no AS child"
    ).union(merges.select("left_id", merged_size(), node_no))
    internal_nodes = (
        children(merges)
        .join(node_lookup, ["name", "size"])
        .groupBy(node_no, "height")
        .agg(
            F.min("child").alias("left_node"),
            F.max("child").alias("right_node"),
            F.sum("size").alias("n_tracks"),
        )
    )
    nodes = union_all(
        [leaves.selectExpr("*", "0D AS height", "1L AS n_tracks"), internal_nodes]
    )
    return nodes.select(
        "node_no",
        "file_path",
        "latent",
        "left_node",
        "right_node",
        "height",
        "n_tracks",
    )


def _read_audio_folder(spark: SparkSession, audio_dir: str) -> DataFrame:
    """Read WAV files into the media table schema, with tags in a struct and samples re-encoded as untagged WAV."""
    return read_tracks(scan_files(spark, audio_dir, "wav"), with_samples=True).select(
        F.concat(F.lit(f"{audio.AUDIO_FOLDER}/"), "file_path").alias("file_path"),
        encode_wav(F.col("samples"), F.col("sample_rate"), F.col("n_channels")).alias(
            "file_bytes"
        ),
        F.struct(*TAGS).alias("audio_tags"),
    )


def _extract_clips(files: DataFrame) -> DataFrame:
    return repartition_if_small(
        audio.extract_clips(files.select("file_path", "file_bytes", "audio_tags.*"))
    )


def _publish_catalog(clips: DataFrame, output: OutputFolder) -> DataFrame:
    metadata_cols = [*TAGS, "sample_rate", "n_channels", "clip_samples", "left_energy"]
    metadata = materialize(
        clips.withColumn("left_energy", audio.left_energy()).select(
            "file_path", *metadata_cols
        )
    )
    catalog = row_numbers(metadata, ["file_path"], "audio_file_id").select(
        "file_path", "audio_file_id", *metadata_cols
    )
    output.write_csv("catalog", catalog)
    return catalog


def _encode_clips(clips: DataFrame, output: OutputFolder, seed: int) -> DataFrame:
    sized = clips.withColumn("n_frames", audio.frame_count())
    mode = (
        sized.filter("n_frames > 0")
        .groupBy("n_frames")
        .count()
        .orderBy(F.desc("count"), F.desc("n_frames"))
        .first()
    )
    has_modal_size = F.col("n_frames") == (mode.n_frames if mode else -1)
    vectors = materialize(
        sized.filter(has_modal_size).select(
            "file_path", audio.spectrogram_vector().alias("vector")
        )
    )
    split_flags = flag_top_fraction(
        vectors.select("file_path"),
        [F.desc("file_path")],
        0.1,
        "is_valid",
        half_up=True,
    )
    tracks = vectors.join(materialize(split_flags), "file_path")

    model = fit_autoencoder(tracks, "file_path", seed=seed)
    history = output.spark.createDataFrame(
        model.history, "epoch int, train_loss double, valid_loss double"
    )
    output.report(
        other_sizes=sized.filter(~has_modal_size).select("file_path", "n_frames"),
        losses=history.withColumn("stopping_epoch", F.lit(len(model.history))),
    )
    output.write_parquet(
        "reconstructions", model.reconstruct(tracks.filter("is_valid").drop("is_valid"))
    )
    return materialize(model.encode(tracks))
