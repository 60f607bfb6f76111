import io
import wave

import numpy as np
import pytest

from sluicebox.plans import audio
from sluicebox.sources.outputs import OutputFolder

SAMPLE_RATE = 256


def wav(samples):
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((samples.shape[1], 2, SAMPLE_RATE, 0, "NONE", ""))
        writer.writeframes(samples.astype("<i2").tobytes())
    return buffer.getvalue()


def noise(seconds, n_channels=1, seed=0):
    return np.random.default_rng(seed).integers(
        -32768, 32768, (seconds * SAMPLE_RATE, n_channels)
    )


def test_clips_from_directory_are_valid_wav_files(spark, tmp_path):
    tracks = {"long é": noise(55, 2), "medium": noise(34), "short": noise(30)}
    (tmp_path / "in").mkdir()
    for name, samples in tracks.items():
        (tmp_path / "in" / f"{name}.wav").write_bytes(wav(samples))
    # These two files are deliberately corrupted for the test.
    (tmp_path / "in" / "cut.wav").write_bytes(wav(noise(40))[:-2])
    (tmp_path / "in" / "stub.wav").write_bytes(b"RIFF")

    catalog = audio.catalog_and_clips(
        spark, "", str(tmp_path / "out put"), audio_dir=str(tmp_path / "in")
    )
    for track_no, (row, name) in enumerate(
        zip(catalog.orderBy("file_path").collect(), tracks, strict=True), start=1
    ):
        clip = tracks[name][30 * SAMPLE_RATE : 50 * SAMPLE_RATE]
        assert row == (
            f"audio/{name}.wav",
            track_no,
            *[None] * 4,
            SAMPLE_RATE,
            clip.shape[1],
            len(clip),
            (clip[:, 0] ** 2).sum(),
        )
        assert next(tmp_path.glob(f"out put/clips/*/{name}.wav")).read_bytes() == wav(
            clip
        )
    counts = (
        OutputFolder(spark, str(tmp_path / "out put"))
        .read_report("files")
        .select("is_sound", "count")
    )
    assert dict(counts.collect()) == {True: 3, False: 2}


def test_id3_tags_are_parsed_and_included_in_catalog(spark, tmp_path):
    def make_id3_frame(frame_id, body, flags=0):
        return frame_id + bytes([0, 0, *divmod(len(body), 128), 0, flags]) + body

    def make_id3_chunk(*frames):
        tag = (
            b"ID3\4\0\0\0\0"
            + bytes(divmod(sum(map(len, frames)), 128))
            + b"".join(frames)
        )
        return b"id3 " + len(tag).to_bytes(4, "little") + tag + bytes(len(tag) % 2)

    # All names are synthetic. The second file's title and album frames are deliberately unreadable.
    untagged = wav(noise(31, 2))
    long_artist = " Ünïcode 🎵" * 20
    leading_chunk = make_id3_chunk(
        make_id3_frame(b"TCON", b"\3Other"),
        make_id3_frame(b"TPE1", b"\1" + f"{long_artist}\0second".encode("utf-16")),
        make_id3_frame(b"TIT2", b"\3"),
        make_id3_frame(b"TDRC", b"\0" + b"2002\0"),
        bytes(16),
    )
    trailing_chunk = make_id3_chunk(
        make_id3_frame(b"TPE1", b"\0\xff\0e", 2),
        make_id3_frame(b"TIT2", b"\3\xff"),
        make_id3_frame(b"TALB", b"\3zipped", 8),
    )
    files = {
        "a": untagged[:36] + b"junk\1\0\0\0x\0" + leading_chunk + untagged[36:],
        "b": untagged + trailing_chunk,
        "c": untagged,
        "d": b"ID3",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.wav").write_bytes(content)

    tags = [(long_artist, "", None, "2002"), ("ÿe", None, None, None), (None,) * 4]
    expected = [
        (f"{name}.wav", *file_tags, SAMPLE_RATE, 2, 31 * SAMPLE_RATE)
        for name, file_tags in zip(files, tags)
    ]
    assert sorted(audio.embedded_tags(spark, str(tmp_path)).collect()) == [
        *expected,
        ("d.wav", *[None] * 7),
    ]
    catalog = audio.catalog_and_clips(spark, "", audio_dir=str(tmp_path)).orderBy(
        "file_path"
    )
    assert catalog.select(*audio.TAGS, "clip_samples").collect() == [
        (*file_tags, SAMPLE_RATE) for file_tags in tags
    ]


def test_spectrograms_match_direct_dft(spark, make_tables):
    tracks = {
        "noise": noise(34, 2),
        "silence": np.full((32 * SAMPLE_RATE, 1), 7),
        "brief": noise(31)[:-1],
    }
    data_dir = make_tables(
        media_files=[
            (f"audio/{name}.wav", wav(samples)) for name, samples in tracks.items()
        ]
    )
    frames = audio.spectrograms(spark, data_dir).orderBy("frame_no").toPandas()
    levels = {
        path: np.stack(group.levels) for path, group in frames.groupby("file_path")
    }

    window = np.array(
        [
            (1 - np.cos(np.pi * m / 32)) / 2 if m < 32 else 1
            for m in (min(n, 256 - n) for n in range(256))
        ]
    )
    dft_matrix = np.exp(-2j * np.pi * np.outer(range(256), range(129)) / 256)
    segments = [
        tracks["noise"][30 * SAMPLE_RATE + start :, 0][:256]
        for start in range(0, 4 * SAMPLE_RATE - 255, 224)
    ]
    log_power = np.log10(
        [
            abs((segment - segment.mean()) * window @ dft_matrix) ** 2
            * [1, *[2] * 127, 1]
            for segment in segments
        ]
    )
    assert (
        levels.keys() == {"audio/noise.wav", "audio/silence.wav"}
        and not levels["audio/silence.wav"].any()
    )
    assert np.allclose(
        levels["audio/noise.wav"], (log_power - log_power.min()) / np.ptp(log_power)
    )


def test_autoencoder_beats_mean_baseline_and_encodes_duplicates_identically(
    spark, small_dir, tmp_path
):
    tracks = (
        audio.latent_vectors(spark, small_dir, str(tmp_path))
        .orderBy("file_path")
        .toPandas()
    )
    frames = (
        audio.spectrograms(spark, small_dir)
        .orderBy("frame_no")
        .toPandas()
        .groupby("file_path")
        .levels
    )
    levels = np.array(
        [np.concatenate(frames.get_group(path).tolist()) for path in tracks.file_path]
    )
    mean = levels[~tracks.is_valid].mean()
    assert (
        tracks.is_valid.sum() == (len(tracks) + 5) // 10
        and tracks.is_valid.is_monotonic_increasing
    )
    assert tracks.loss[~tracks.is_valid].mean() < -mean * np.log(mean) - (
        1 - mean
    ) * np.log(1 - mean)
    assert len(np.unique(np.stack(tracks.latent), axis=0)) == len(
        np.unique(levels, axis=0)
    )

    output = OutputFolder(spark, str(tmp_path))
    losses = output.read_report("losses").orderBy("epoch").toPandas()
    assert (
        losses.train_loss[0]
        > losses.train_loss.iloc[-1]
        == pytest.approx(tracks.loss[~tracks.is_valid].mean(), rel=1e-4)
    )
    reconstructed = np.stack(
        spark.read.parquet(output.latest("reconstructions"))
        .orderBy("file_path")
        .toPandas()
        .reconstruction
    )
    targets = levels[tracks.is_valid]
    assert np.allclose(
        tracks.loss[tracks.is_valid],
        -(
            targets * np.log(reconstructed) + (1 - targets) * np.log(1 - reconstructed)
        ).mean(axis=1),
    )


def test_merge_heights_match_ward_linkage_of_latent_vectors(spark, make_tables):
    files = [
        (f"audio/{i:02}.wav", wav(noise(32 if i < 12 else 40, seed=i % 9)))
        for i in range(13)
    ]
    nodes = (
        audio.similarity_tree(spark, make_tables(media_files=files))
        .orderBy("node_no")
        .collect()
    )
    assert [row.file_path for row in nodes] == [path for path, _ in files[:11]] + [
        None
    ] * 10
    clusters = {row.node_no: [row.latent] for row in nodes[:11]}
    for row in nodes[11:]:
        left = clusters.pop(row.left_node)
        right = clusters.pop(row.right_node)
        clusters[row.node_no] = left + right
        centroid_distance = np.linalg.norm(
            np.mean(left, axis=0) - np.mean(right, axis=0)
        )
        assert row.height == pytest.approx(
            np.sqrt(2 * len(left) * len(right) / row.n_tracks) * centroid_distance
        )
    assert [
        (row.left_node, row.right_node) for row in nodes[11:] if row.height == 0
    ] == [(0, 9), (1, 10)]
