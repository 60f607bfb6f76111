"""Validate, crop, resize, threshold and featurise images. Rasters are binary columns, and no operation shuffles."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.media import image_fields, is_in_folder
from sluicebox.operators.blocks import Block, flat_map_blocks, map_blocks, numpy_column

# Detection networks require image dimensions to be multiples of this value.
SIDE_MULTIPLE = 32

# RGB channel means of ImageNet, on which common pretrained networks were trained.
CHANNEL_MEANS = (123.68, 116.779, 103.939)

# RGB-to-greyscale weights in thousandths (ITU-R BT.601).
GREY_WEIGHTS = (299, 587, 114)

PIXELS_PER_CHUNK = 2**17


@dataclass(frozen=True)
class ImageSpec:
    """Expected image format for a folder: greyscale or RGB, and square if ``side`` is set, otherwise at least 32x32."""

    folder: str
    channels: int
    side: int | None = None

    @property
    def extension(self) -> str:
        """The file extension for this image format."""
        return "pgm" if self.channels == 1 else "ppm"

    def inspect(self, files: DataFrame) -> DataFrame:
        """Parse the matching files into ``width``, ``height`` and ``raster``, and flag valid ones in ``is_sound``."""
        width, height = F.col("width"), F.col("height")
        has_valid_size = (
            (width == self.side) & (height == self.side)
            if self.side
            else F.least(width, height) >= SIDE_MULTIPLE
        )
        has_valid_raster = (F.col("channels") == self.channels) & (
            F.length("raster") == width.cast("long") * height * self.channels
        )
        matching_df = files.filter(
            is_in_folder(F.col("file_path"), self.folder, self.extension)
        )
        parsed_df = matching_df.filter(
            F.col("file_path").startswith(self.folder)
        ).withColumns(image_fields(F.col("file_bytes")))
        return parsed_df.withColumn(
            "is_sound", F.coalesce(has_valid_size & has_valid_raster, F.lit(False))
        ).drop("file_bytes", "channels")

    def sound(self, files: DataFrame) -> DataFrame:
        """Return only the valid images that match this spec."""
        return self.inspect(files).filter("is_sound").drop("is_sound")


def unit_pixels(rasters: np.ndarray) -> np.ndarray:
    """Stack equally sized rasters into a matrix of values scaled to 0..1."""
    return np.frombuffer(b"".join(rasters), np.uint8).reshape(len(rasters), -1) / 255


def pixel_vector(raster: str = "raster") -> Column:
    """Return an image's pixels as a flat vector scaled to 0..1."""
    return numpy_column(unit_pixels, "array<double>", raster)


def block_means(side: int, block_size: int, raster: str = "raster") -> Column:
    """Return the mean intensity of each square block of a greyscale image, in row-major order."""
    shape = (-1, side // block_size, block_size, side // block_size, block_size)
    return numpy_column(
        lambda rasters: 255
        * unit_pixels(rasters)
        .reshape(shape)
        .mean(axis=(2, 4))
        .reshape(len(rasters), -1),
        "array<double>",
        raster,
    )


def pooled_features(side: int, raster: str = "raster") -> Column:
    """Extract translation-invariant features from an RGB tile.

    Colour channels, channel differences and local edges are each pooled by minimum, maximum, mean and standard
    deviation. The first two features are the minimum and maximum scaled pixel values.
    """

    def extract_features(rasters: np.ndarray) -> np.ndarray:
        pixels = unit_pixels(rasters).reshape(-1, side, side, 3)
        red, green, blue = np.moveaxis(pixels, 3, 0)
        edges = [
            np.abs(np.diff(plane, axis=axis))
            for plane in (red + green + blue, green - red)
            for axis in (1, 2)
        ]
        feature_maps = [
            np.reshape(m, (len(rasters), -1))
            for m in (
                pixels,
                red,
                green,
                blue,
                green - red,
                green - blue,
                red - blue,
                *edges,
            )
        ]
        return np.column_stack(
            [
                pool(m, axis=1)
                for m in feature_maps
                for pool in (np.min, np.max, np.mean, np.std)
            ]
        )

    def extract_in_chunks(rasters: np.ndarray) -> np.ndarray:
        chunk_size = max(PIXELS_PER_CHUNK // side**2, 1)
        return np.vstack(
            [
                extract_features(rasters[i : i + chunk_size])
                for i in range(0, len(rasters), chunk_size)
            ]
        )

    return numpy_column(extract_in_chunks, "array<double>", raster)


def crop_images(images_df: DataFrame) -> DataFrame:
    """Crop each RGB image to the pixel columns ``[x1, x2)`` and rows ``[y1, y2)``.

    Boxes are clamped to the image bounds, and rows with an empty box are dropped.
    """

    def crop_batch(
        rasters: np.ndarray, heights: np.ndarray, widths: np.ndarray, boxes: np.ndarray
    ) -> list[bytes]:
        pairs = zip(map(_decode_rgb, rasters, heights, widths), boxes.tolist())
        return [
            image[top:bottom, left:right].tobytes()
            for image, (left, right, top, bottom) in pairs
        ]

    coord_bounds = {"x1": "width", "x2": "width", "y1": "height", "y2": "height"}
    left, right, top, bottom = (
        F.least(F.greatest(coord, F.lit(0)), bound)
        for coord, bound in coord_bounds.items()
    )
    raster = numpy_column(
        crop_batch,
        "binary",
        "raster",
        "height",
        "width",
        F.array(left, right, top, bottom),
    )
    non_empty_df = images_df.filter((left < right) & (top < bottom))
    return non_empty_df.withColumns(
        {"raster": raster, "height": bottom - top, "width": right - left}
    )


def resize_images(images_df: DataFrame, width: Column, height: Column) -> DataFrame:
    """Resize each RGB image with bilinear interpolation, to a minimum of 1x1. Values are rounded half up."""

    def resize(
        raster: bytes, old_height: int, old_width: int, new_height: int, new_width: int
    ) -> bytes:
        sums, divisor = _resample_bilinear(
            _decode_rgb(raster, old_height, old_width), int(new_height), int(new_width)
        )
        return ((2 * sums + divisor) // (2 * divisor)).astype(np.uint8).tobytes()

    height, width = (F.greatest(side, F.lit(1)).cast("int") for side in (height, width))
    raster = numpy_column(
        lambda *cols: list(map(resize, *cols)),
        "binary",
        "raster",
        "height",
        "width",
        height,
        width,
    )
    return images_df.withColumns({"raster": raster, "height": height, "width": width})


def prepare_for_network(images_df: DataFrame) -> DataFrame:
    """Downscale RGB images bilinearly to multiples of 32 and return mean-centred, channels-first BGR tensors."""

    def preprocess(block: Block) -> Iterator[Block]:
        for path, image in zip(
            block["file_path"],
            map(_decode_rgb, block["raster"], block["height"], block["width"]),
        ):
            height, width = (side - side % SIDE_MULTIPLE for side in image.shape[:2])
            centred = (
                np.divide(*_resample_bilinear(image, height, width)) - CHANNEL_MEANS
            )
            planes = np.moveaxis(centred, 2, 0)[::-1].astype(np.float32)
            yield {
                "file_path": [path],
                "height": [height],
                "width": [width],
                "pixels": planes.reshape(1, -1),
            }

    rasters_df = images_df.select("file_path", "height", "width", "raster")
    return flat_map_blocks(
        rasters_df,
        preprocess,
        "file_path string, height int, width int, pixels array<float>",
    )


def restore_from_network(
    tensors_df: DataFrame, channels_first: bool = True
) -> DataFrame:
    """Undo the centring and channel order of :func:`prepare_for_network`, encoding each ``image`` as a PPM file.

    ``pixels`` is planar BGR if ``channels_first`` is set, and interleaved BGR otherwise. Values are clipped to
    0..255 and truncated to integers; ``n_clipped`` counts the clipped values. Null and NaN values are clipped to 0.
    """

    def restore_image(pixels: np.ndarray, height: int, width: int) -> dict:
        bgr = (
            pixels.reshape(3, height * width).T
            if channels_first
            else pixels.reshape(height * width, 3)
        )
        # Round first: float32 error can leave a value just below an integer, which would truncate one level too low.
        rgb = (bgr[:, ::-1] + CHANNEL_MEANS).round(4)
        clipped = np.nan_to_num(rgb).clip(0, 255)
        image = (
            b"P6\n%d %d\n255\n" % (width, height) + clipped.astype(np.uint8).tobytes()
        )
        return {"n_clipped": np.count_nonzero(rgb != clipped), "image": image}

    def restore_batch(
        pixels: pa.Array, heights: pa.Array, widths: pa.Array
    ) -> pa.Array:
        pixel_arrays = (
            tensor.values.to_numpy(zero_copy_only=False) for tensor in pixels
        )
        arrow_type = pa.struct({"n_clipped": pa.int32(), "image": pa.binary()})
        return pa.array(
            map(restore_image, pixel_arrays, heights.to_pylist(), widths.to_pylist()),
            arrow_type,
        )

    restored = F.arrow_udf(restore_batch, "n_clipped int, image binary")(
        "pixels", "height", "width"
    )
    return tensors_df.withColumn("restored", restored).select(
        "file_path", "height", "width", "restored.*"
    )


def otsu_masks(images_df: DataFrame) -> DataFrame:
    """Binarise RGB images at the grey level that maximises between-class variance (Otsu 1979).

    Replaces ``raster`` with ``grey``, ``threshold``, ``n_light`` and ``mask``. Input columns must not contain nulls.
    """

    def binarize(block: Block) -> Block:
        rows = []
        for image in map(_decode_rgb, block["raster"], block["height"], block["width"]):
            grey = ((image @ GREY_WEIGHTS + 500) // 1000).astype(np.uint8)
            threshold = _otsu_threshold(np.bincount(grey.ravel()))
            mask = grey > threshold
            rows.append(
                (
                    grey.tobytes(),
                    threshold,
                    mask.sum(),
                    (mask * np.uint8(255)).tobytes(),
                )
            )
        return {
            **block,
            **dict(
                zip(("grey", "threshold", "n_light", "mask"), map(list, zip(*rows)))
            ),
        }

    passthrough_ddl = images_df.drop("raster").schema.toDDL()
    return map_blocks(
        images_df,
        binarize,
        f"{passthrough_ddl}, grey binary, threshold int, n_light int, mask binary",
    )


def _decode_rgb(raster: bytes, height: int, width: int) -> np.ndarray:
    return np.frombuffer(raster, np.uint8).reshape(height, width, 3)


def _resample_bilinear(
    image: np.ndarray, height: int, width: int
) -> tuple[np.ndarray, int]:
    """Resample bilinearly with aligned pixel centres. Return exact integer numerators and their common denominator."""
    for new_size in (height, width):
        old_size, scale = len(image), 2 * new_size
        lower, weight = np.divmod(
            ((2 * np.arange(new_size) + 1) * old_size - new_size).clip(
                0, (old_size - 1) * scale
            ),
            scale,
        )
        upper = np.minimum(lower + 1, old_size - 1)
        weight = weight[:, None, None]
        image = (image[lower] * (scale - weight) + image[upper] * weight).swapaxes(0, 1)
    return image, 4 * height * width


def _otsu_threshold(histogram: np.ndarray) -> int:
    """Return the Otsu threshold. Variances are compared as exact fractions, so ties go to the lowest level."""
    counts = histogram.cumsum().tolist()
    sums = (histogram * np.arange(len(histogram))).cumsum().tolist()

    def between_class_variance(level: int) -> Fraction:
        return Fraction(
            (counts[-1] * sums[level] - counts[level] * sums[-1]) ** 2,
            counts[level] * (counts[-1] - counts[level]),
        )

    return max(
        np.flatnonzero(histogram)[:-1].tolist(), key=between_class_variance, default=0
    )
