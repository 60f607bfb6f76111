"""Validate audio tracks, extract clips and compute spectrograms."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.media import is_in_folder, is_valid_wav, wav_fields
from sluicebox.operators.blocks import Block, flat_map_blocks, numpy_column

AUDIO_FOLDER = "audio"
FRAME_SAMPLES = 256
FRAME_STEP = 224
TAPER_SAMPLES = 32
SILENT_POWER = 1e-12


def validate_tracks(files_df: DataFrame) -> DataFrame:
    """Select the audio files and flag valid WAV files in ``is_sound``."""
    path = F.col("file_path")
    audio_df = files_df.filter(
        path.startswith(AUDIO_FOLDER) & is_in_folder(path, AUDIO_FOLDER, "wav")
    )
    return audio_df.withColumn(
        "is_sound", F.coalesce(is_valid_wav(F.col("file_bytes")), F.lit(False))
    )


def extract_clips(
    files_df: DataFrame, start_sec: int = 30, end_sec: int = 50
) -> DataFrame:
    """Return each valid track's ``samples`` in a time range (clamped to the track), with format and clip length."""
    tracks_df = (
        validate_tracks(files_df)
        .filter("is_sound")
        .withColumns(wav_fields(F.col("file_bytes")))
    )
    bytes_per_second = F.col("sample_rate").cast("long") * F.col("n_channels") * 2
    start_byte, end_byte = (
        F.least(bytes_per_second * sec, F.length("samples")).cast("int")
        for sec in (start_sec, end_sec)
    )
    clips_df = tracks_df.withColumn(
        "samples", F.substr("samples", start_byte + 1, end_byte - start_byte)
    ).drop("file_bytes", "is_sound")
    return clips_df.withColumn(
        "clip_samples", F.expr("int(length(samples) div (2 * n_channels))")
    )


def left_energy() -> Column:
    """Return the sum of squared samples in a clip's first channel."""

    def compute_energies(clips: np.ndarray, channel_counts: np.ndarray) -> list[int]:
        return [
            np.square(left, dtype=np.int64).sum()
            for left in map(_left_channel, clips, channel_counts)
        ]

    return numpy_column(compute_energies, "long", "samples", "n_channels")


def frame_count() -> Column:
    """Return the number of complete frames in a clip."""
    return F.greatest(
        F.floor((F.col("clip_samples") - FRAME_SAMPLES) / FRAME_STEP) + 1, F.lit(0)
    )


def spectrogram_frames(clips_df: DataFrame) -> DataFrame:
    """Return ``(file_path, frame_no, levels)`` rows of log power per frequency bin, min-max scaled within each clip."""

    def generate_frames(block: Block) -> Iterator[Block]:
        spectrograms = map(
            _spectrogram, block["samples"], block["n_channels"], block["sample_rate"]
        )
        for path, levels in zip(block["file_path"], spectrograms):
            yield {
                "file_path": [path] * len(levels),
                "frame_no": np.arange(len(levels)),
                "levels": levels,
            }

    eligible_df = clips_df.filter(frame_count() > 0).select(
        "file_path", "samples", "n_channels", "sample_rate"
    )
    return flat_map_blocks(
        eligible_df,
        generate_frames,
        "file_path string, frame_no int, levels array<double>",
    )


def spectrogram_vector() -> Column:
    """Return a clip's spectrogram flattened in frame order. The clip must have at least one complete frame."""
    return numpy_column(
        lambda *columns: [levels.ravel() for levels in map(_spectrogram, *columns)],
        "array<double>",
        "samples",
        "n_channels",
        "sample_rate",
    )


def _left_channel(samples: bytes, n_channels: int) -> np.ndarray:
    return np.frombuffer(samples, "<i2")[::n_channels]


def _spectrogram(samples: bytes, n_channels: int, sample_rate: int) -> np.ndarray:
    """Compute the one-sided log power spectral density of mean-centred, Tukey-windowed frames, scaled to 0..1."""
    frames = np.lib.stride_tricks.sliding_window_view(
        _left_channel(samples, n_channels), FRAME_SAMPLES
    )[::FRAME_STEP]
    edge_distance = np.minimum(
        np.arange(FRAME_SAMPLES), FRAME_SAMPLES - np.arange(FRAME_SAMPLES)
    )
    window = (1 - np.cos(np.pi * np.minimum(edge_distance / TAPER_SAMPLES, 1))) / 2
    spectrum = np.fft.rfft((frames - frames.mean(axis=1, keepdims=True)) * window)
    power = np.abs(spectrum) ** 2 / (sample_rate * (window @ window))
    power[:, 1:-1] *= 2

    is_audible = power >= SILENT_POWER
    levels = np.zeros_like(power)
    log_power = np.log10(power[is_audible])
    if len(log_power) and np.ptp(log_power):
        levels[is_audible] = (log_power - log_power.min()) / np.ptp(log_power)
    return levels
