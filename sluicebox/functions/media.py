"""JVM expressions for parsing binary PGM, PPM and WAV headers and encoding WAV files."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WAV_HEADER_BYTES = 44

_IMAGE_HEADER = r"\AP([56])\n(\d{1,6}) (\d{1,6})\n255\n"
_PCM_16_HEADER = r"(?s)\ARIFF.{4}WAVEfmt \x10\x00{3}\x01\x00.{12}\x10\x00data.{4}"


def is_in_folder(path: Column, folder: str, extension: str) -> Column:
    """Check whether the path is a direct child of ``folder`` with the given file extension."""
    return path.rlike(rf"\A{re.escape(folder)}/[^/]*\.{extension}\z")


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def image_fields(content: Column) -> dict[str, Column]:
    """Parse a PGM or PPM file into ``channels``, ``width``, ``height`` (null without a valid header) and ``raster``."""
    magic, width, height = (
        F.regexp_extract(_decode_header(content, 32), _IMAGE_HEADER, i).try_cast("int")
        for i in (1, 2, 3)
    )
    raster = F.substr(
        content,
        F.length(F.regexp_extract(_decode_header(content, 32), _IMAGE_HEADER, 0)) + 1,
    )
    return {
        "channels": F.when(magic == 5, 1).when(magic == 6, 3),
        "width": width,
        "height": height,
        "raster": raster,
    }


def wav_fields(content: Column) -> dict[str, Column]:
    """Parse a WAV file into ``n_channels``, ``sample_rate`` and ``samples``."""
    return {
        "n_channels": _read_uint_le(content, 22, 2).cast("int"),
        "sample_rate": _read_uint_le(content, 24, 4).try_cast("int"),
        "samples": F.substr(content, F.lit(WAV_HEADER_BYTES + 1)),
    }


def is_valid_wav(content: Column) -> Column:
    """Check whether a file is 16-bit PCM with a canonical WAV header and exactly the declared data size."""
    fields = wav_fields(content)
    declared_size = _read_uint_le(content, 40, 4)
    return (
        _decode_header(content, WAV_HEADER_BYTES).rlike(_PCM_16_HEADER)
        & (F.length(content) == declared_size + WAV_HEADER_BYTES)
        & (fields["sample_rate"] > 0)
        & (F.try_mod(declared_size, 2 * fields["n_channels"]) == 0)
    )


def encode_wav(samples: Column, sample_rate: Column, n_channels: Column) -> Column:
    """Encode interleaved 16-bit samples as a WAV file."""
    return F.concat(
        F.lit(b"RIFF"),
        _to_little_endian(F.length(samples) + WAV_HEADER_BYTES - 8, 4),
        F.lit(b"WAVEfmt \x10\x00\x00\x00\x01\x00"),
        _to_little_endian(n_channels, 2),
        _to_little_endian(sample_rate, 4),
        _to_little_endian(sample_rate.cast("long") * n_channels * 2, 4),
        _to_little_endian(n_channels * 2, 2),
        F.lit(b"\x10\x00data"),
        _to_little_endian(F.length(samples), 4),
        samples,
    )


def _decode_header(content: Column, n_bytes: int) -> Column:
    return F.decode(F.substring(content, 1, n_bytes), "ISO-8859-1")


def _read_uint_le(content: Column, offset: int, n_bytes: int) -> Column:
    big_endian = F.concat(
        *(F.substring(content, offset + i, 1) for i in range(n_bytes, 0, -1))
    )
    return F.conv(F.hex(big_endian), 16, 10).cast("long")


def _to_little_endian(value: Column, n_bytes: int) -> Column:
    big_endian = F.unhex(F.lpad(F.hex(value), 2 * n_bytes, "0"))
    return F.concat(*(F.substring(big_endian, i, 1) for i in range(n_bytes, 0, -1)))
