"""Parse WAV files that contain additional RIFF chunks, and read their embedded ID3v2 tags."""

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# ID3v2.4 text frame ID for each tag.
TAG_FRAMES = {
    "artist": b"TPE1",
    "song": b"TIT2",
    "album": b"TALB",
    "release_year": b"TDRC",
}

# ID3v2.4 text encodings, indexed by the encoding byte.
TEXT_ENCODINGS = ("latin-1", "utf-16", "utf-16-be", "utf-8")

# ID3v2.4 tag header flags, followed by frame format flags.
_TAG_UNSYNCHRONISED, _EXTENDED_HEADER = 0x80, 0x40
_GROUPED = 0x40
_COMPRESSED_OR_ENCRYPTED = 0x0C
_UNSYNCHRONISED = 0x02
_HAS_DATA_LENGTH = 0x01


def read_tracks(files_df: DataFrame, with_samples: bool = False) -> DataFrame:
    """Parse the tags, ``sample_rate``, ``n_channels`` and ``n_samples`` from each ``(file_path, file_bytes)`` row.

    Each tag is the first string in its frame, or null if missing or unreadable. The audio columns, including
    ``samples`` if ``with_samples`` is set, are null unless the file contains complete 16-bit PCM audio.
    """
    columns = [
        *(f"{tag} string" for tag in TAG_FRAMES),
        "sample_rate int",
        "n_channels int",
        "n_samples long",
    ]
    schema = StructType.fromDDL(", ".join(columns + ["samples binary"] * with_samples))
    arrow_type = to_arrow_type(schema)

    def parse_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_track(content.as_py() or b"") for content in contents], arrow_type
        )

    return files_df.withColumn(
        "track", F.arrow_udf(parse_batch, schema)("file_bytes")
    ).select("file_path", "track.*")


def _parse_track(content: bytes) -> dict:
    chunks = dict(reversed(list(_iter_riff_chunks(content))))
    frames = dict(reversed(list(_iter_id3_frames(chunks.get(b"id3 ", b"")))))
    tags = {
        tag: _decode_first_text(frames.get(frame_id, b""))
        for tag, frame_id in TAG_FRAMES.items()
    }
    audio_format, n_channels, sample_rate, _, _, bit_depth = struct.unpack_from(
        "<HHiIHH", chunks.get(b"fmt ", b"").ljust(16, b"\0")
    )
    samples = chunks.get(b"data")
    if (
        (audio_format, bit_depth) != (1, 16)
        or min(n_channels, sample_rate) < 1
        or samples is None
        or len(samples) % (2 * n_channels)
    ):
        return tags
    n_samples = len(samples) // (2 * n_channels)
    return {
        **tags,
        "sample_rate": sample_rate,
        "n_channels": n_channels,
        "n_samples": n_samples,
        "samples": samples,
    }


def _iter_riff_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the ID and data of each complete chunk in a RIFF WAVE file. Odd-sized chunks have a padding byte."""
    offset = 12 if (content[:4], content[8:12]) == (b"RIFF", b"WAVE") else len(content)
    while (
        end := offset + 8 + int.from_bytes(content[offset + 4 : offset + 8], "little")
    ) <= len(content):
        yield content[offset : offset + 4].lower(), content[offset + 8 : end]
        offset = end + end % 2


def _iter_id3_frames(tag: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the ID and body of each frame in an ID3v2.4 tag, skipping compressed and encrypted frames."""
    if len(tag) < 10 or not tag.startswith(b"ID3\x04"):
        return
    tag = tag[: 10 + _decode_synchsafe_int(tag[6:10])]
    offset = 10
    if tag[5] & _EXTENDED_HEADER:
        offset += _decode_synchsafe_int(tag[10:14])
    while (
        end := offset + 10 + _decode_synchsafe_int(tag[offset + 4 : offset + 8])
    ) <= len(tag) and tag[offset]:
        flags = tag[offset + 9]
        body = tag[offset + 10 : end]
        if flags & _UNSYNCHRONISED or tag[5] & _TAG_UNSYNCHRONISED:
            body = body.replace(b"\xff\0", b"\xff")
        if not flags & _COMPRESSED_OR_ENCRYPTED:
            yield tag[offset : offset + 4], body[
                bool(flags & _GROUPED) + 4 * bool(flags & _HAS_DATA_LENGTH) :
            ]
        offset = end


def _decode_synchsafe_int(data: bytes) -> int:
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(reversed(data)))


def _decode_first_text(frame: bytes) -> str | None:
    try:
        return frame[1:].decode(TEXT_ENCODINGS[frame[0]]).partition("\0")[0]
    except (IndexError, UnicodeDecodeError):
        return None
