import math
from fractions import Fraction

import numpy as np
import pytest

from sluicebox.operators.media.images import restore_from_network
from sluicebox.plans import scenes, scenes_sql
from sluicebox.sources.outputs import OutputFolder
from tests.support import assert_matches_sql, assert_same_rows

HALF = Fraction(1, 2)


def ppm(image):
    return (
        f"P6\n{image.shape[1]} {image.shape[0]}\n255\n".encode()
        + image.astype(np.uint8).tobytes()
    )


def make_image_row(name, image, **columns):
    return {"file_path": f"scenes/{name}.ppm", "file_bytes": ppm(image), **columns}


def face(first_component, x1=1):
    return {
        "x1": x1,
        "y1": 2,
        "x2": 3,
        "y2": 4,
        "embedding": (
            None if first_component is None else [first_component] + [0.0] * 127
        ),
    }


def test_reads_only_valid_photos(spark, make_tables):
    valid = ppm(np.zeros((32, 40, 3)))
    # These files are deliberately corrupted for the test.
    invalid = [
        None,
        b"",
        valid[:-1],
        valid + b"\0",
        valid.replace(b"P6", b"P5"),
        ppm(np.zeros((31, 40, 3))),
    ]
    files = [(f"scenes/{i}.ppm", content) for i, content in enumerate(invalid)]
    files += [
        (path, valid) for path in ("scenes/fine.ppm", "scenes/notes.txt", "other/1.ppm")
    ]
    rows = scenes.binarized_photos(spark, make_tables(media_files=files)).collect()
    assert rows == [("scenes/fine.ppm", 0, 1280, 0, bytes(1280))]


def test_preprocessing_resamples_at_pixel_centres(spark, make_tables):
    exact = np.random.default_rng(0).integers(0, 256, (32, 64, 3))
    rows, columns = np.mgrid[:40, :70]
    ramp = np.dstack([columns, 2 * rows, rows + columns])
    data_dir = make_tables(
        media_files=[make_image_row("exact", exact), make_image_row("ramp", ramp)]
    )
    restored = [
        np.dstack(np.reshape(row.pixels, (3, row.height, row.width))[::-1])
        + (123.68, 116.779, 103.939)
        for row in scenes.preprocess_photos(spark, data_dir)
        .orderBy("file_path")
        .collect()
    ]
    y, x = (np.mgrid[:32, :64] + 0.5) * np.reshape([40 / 32, 70 / 64], (2, 1, 1)) - 0.5
    assert np.allclose(restored, [exact, np.dstack([x, 2 * y, x + y])], atol=1e-4)


def test_otsu_threshold_maximises_between_class_variance(spark, make_tables):
    rng = np.random.default_rng(1)
    images = [
        rng.integers(0, 256, (33, 35, 3)),
        np.repeat(rng.choice([20, 200], (32, 32, 1)), 3, axis=2),
    ]
    images.append(np.full((32, 32, 3), 9))
    data_dir = make_tables(
        media_files=[make_image_row(i, image) for i, image in enumerate(images)]
    )
    for row, image in zip(
        scenes.binarized_photos(spark, data_dir).orderBy("file_path").collect(),
        images,
        strict=True,
    ):
        grey = ((image * [299, 587, 114]).sum(axis=2).ravel() + 500) // 1000
        classes = [
            (grey[grey <= threshold], grey[grey > threshold])
            for threshold in range(256)
        ]
        variances = [
            len(a) * len(b) and len(a) * len(b) * (a.mean() - b.mean()) ** 2
            for a, b in classes
        ]
        assert row.threshold == np.argmax(variances)
        assert list(row.mask) == list(
            255 * (grey > row.threshold)
        ) and row.n_light == row.mask.count(255)


def test_text_boxes_match_greedy_non_max_suppression(spark, make_tables):
    rng = np.random.default_rng(2)
    cells = [
        (
            *rng.integers(0, 60, 2).tolist(),
            rng.choice([0.69, 0.7, 0.9]),
            *rng.uniform(0, 9, 4),
            rng.normal(),
        )
        for _ in range(150)
    ]
    selected = []
    for y, x, score, d0, d1, d2, d3, angle in sorted(
        cells, key=lambda cell: (-cell[2], cell[0], cell[1])
    ):
        cos, sin = math.cos(angle), math.sin(angle)
        x2, y2 = (
            int(4 * x + cos * d1 + sin * d2) + 10,
            int(4 * y - sin * d1 + cos * d2) + 15,
        )
        x1, y1 = int(x2 - (d1 + d3)) - 20, int(y2 - (d0 + d2)) - 20
        pixels = {(i, j) for i in range(x1, x2 + 1) for j in range(y1, y2 + 1)}
        if score >= 0.7 and all(
            10 * len(pixels & other) <= 3 * len(pixels) for other, _ in selected
        ):
            selected.append(
                (
                    pixels,
                    (
                        score,
                        int(x1 * 70 / 64),
                        int(y1 * 50 / 32),
                        int(x2 * 70 / 64),
                        int(y2 * 50 / 32),
                    ),
                )
            )

    blank = np.zeros((50, 70, 3))
    files = [
        make_image_row(
            "a", blank, text_cells=[*cells, None, (1, 1, 1.0, None, 1.0, 1.0, 1.0, 0.0)]
        ),
        make_image_row("b", blank),
    ]
    expected = [
        ("scenes/a.ppm", box_no, *box)
        for box_no, (_, box) in enumerate(selected, start=1)
    ]
    assert_same_rows(
        scenes.photo_text_boxes(spark, make_tables(media_files=files)).collect(),
        expected,
    )


def test_crop_resize_matches_exact_bilinear_interpolation(spark, make_tables):
    def interpolate_grey(crop, y, x, height, width):
        taps = []
        for index, src_size, dst_size in (
            (y, len(crop), height),
            (x, len(crop[0]), width),
        ):
            lower, frac = divmod(
                min(
                    max(Fraction(2 * index + 1, 2) * src_size / dst_size - HALF, 0),
                    src_size - 1,
                ),
                1,
            )
            taps.append([(lower, 1 - frac), (min(lower + 1, src_size - 1), frac)])
        rgb = [
            sum(wy * wx * crop[i][j][c] for i, wy in taps[0] for j, wx in taps[1])
            for c in range(3)
        ]
        return (
            sum(
                weight * math.floor(value + HALF)
                for weight, value in zip((299, 587, 114), rgb)
            )
            + 500
        ) // 1000

    image = np.random.default_rng(3).integers(0, 256, (32, 32, 3))
    # The first box spans (-10, -5) to (10, 15), and the second lies outside the photo.
    cells = [
        (0, 0, 0.9, 0.0, 0.0, 0.0, 0.0, 0.0),
        (0, 20, 0.8, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    data_dir = make_tables(media_files=[make_image_row("a", image, text_cells=cells)])
    crop = image[:15, :10].tolist()
    for options, width, height in (
        ({}, 32, 10),
        ({"size": (5, 3)}, 5, 3),
        ({"factor": 2}, 20, 30),
    ):
        (row,) = scenes.text_crops(spark, data_dir, **options).collect()
        grey = [
            interpolate_grey(crop, y, x, height, width)
            for y in range(height)
            for x in range(width)
        ]
        assert row[:7] == ("scenes/a.ppm", 1, 10, 15, width, height, bytes(grey))
        assert list(row.mask) == [
            255 * (intensity > row.threshold) for intensity in grey
        ]
        assert 0 < row.n_light == row.mask.count(255) < len(grey)


def test_restore_inverts_preprocessing(spark, make_tables):
    image = np.random.default_rng(4).integers(0, 256, (32, 64, 3))
    preprocessed_df = scenes.preprocess_photos(
        spark, make_tables(media_files=[make_image_row("a", image)])
    )
    assert restore_from_network(preprocessed_df).collect() == [
        ("scenes/a.ppm", 32, 64, 0, ppm(image))
    ]


def test_restored_values_are_clipped_and_truncated(spark):
    bgr_pixels = [0.0, 0.0, 0.0, -200.0, math.nan, 131.5]
    schema = "file_path string, height int, width int, pixels array<float>"
    restored_df = restore_from_network(
        spark.createDataFrame([("a", 1, 2, bgr_pixels)], schema), channels_first=False
    )
    assert restored_df.collect() == [
        ("a", 1, 2, 3, ppm(np.array([[[123, 116, 103], [255, 0, 0]]])))
    ]


def test_tensor_conversion_limits_arrow_batch_size(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 8_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    columns = [
        "string(id) AS file_path",
        "64 AS height",
        "64 AS width",
        "array_repeat(float(id % 2), 12288) AS pixels",
    ]
    tensors_df = spark.range(0, 500, 1, 1).selectExpr(*columns)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    restored_df = scenes.convert_tensors_to_images(
        tensors_df.mapInArrow(check_batch_sizes, tensors_df.schema)
    )
    images = [ppm(np.full((64, 64, 3), [123, 116, 103]) + value) for value in (0, 1)]
    assert sorted(restored_df.collect()) == sorted(
        (str(n), 64, 64, 0, images[n % 2]) for n in range(500)
    )
    assert spark.conf.get(conf_key) == original_value


def test_recognized_text_is_published_line_by_line(spark, dirty_dir, tmp_path):
    text_df = scenes.recognized_text(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(text_df, scenes_sql.RECOGNIZED_TEXT, dirty_dir)
    written_df = spark.read.text(
        OutputFolder(spark, str(tmp_path)).latest("recognized_text")
    )
    assert_same_rows(written_df.collect(), text_df.select("line").collect())


def test_video_faces_match_sql(spark, dirty_dir):
    assert_matches_sql(
        scenes.video_faces(spark, dirty_dir), scenes_sql.VIDEO_FACES, dirty_dir
    )


@pytest.mark.parametrize("has_gallery", [True, False])
def test_video_faces_handle_ties_gaps_and_empty_frames(spark, make_tables, has_gallery):
    gallery = {
        "gallery/bo": [face(0.5)],
        "gallery/ada": [face(-0.5)],
        "gallery/cy": [face(None), face(9.0)],
    }
    video = {
        "video/a/000003": [face(0.5)],
        "video/a/000005": [face(9.0, x1=None), face(0.0), face(None), face(0.4)],
        "video/a/900001": None,
        "video/a/900005": [],
        "video/b/000007": [face(0.5)],
    }
    files = [
        {"file_path": path, "faces": faces}
        for path, faces in ({**gallery, **video} if has_gallery else video).items()
    ]
    rows = (
        scenes.video_faces(spark, make_tables(media_files=files))
        .orderBy("clip", "frame_no")
        .collect()
    )
    names = ["Unknown", "ada", "Unknown", "bo"] if has_gallery else ["Unknown"] * 4
    assert [(row.source_frame, row.names) for row in rows] == [
        (None, []),
        (5, names),
        (5, names),
        (900005, []),
        (None, []),
    ]
    assert rows[2].boxes[:2] == [[None, 10, 15, 20], [5, 10, 15, 20]]
