"""Vectorized text operations on flat byte and word arrays. ``offsets`` always has ``len(texts) + 1`` entries."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 2**25
STRETCH_BYTES = 2**19
SPACE = ord(" ")

_WORD = re.compile(rb"\S+")
_GAP = re.compile(rb"\s")


class Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.index], self.offsets)


class TextChunk(NamedTuple):
    """Whole texts or part of a long one, with their row range and the suffix that overlaps the next chunk."""

    rows: slice
    texts: pa.Array
    shared: str = ""


def chunk_texts(
    texts: pa.Array, overlap_words: int = 0, chunk_bytes: int = STRETCH_BYTES
) -> Iterator[TextChunk]:
    """Yield all texts in order, splitting those longer than ``chunk_bytes`` at whitespace to bound memory use.

    Adjacent parts overlap by ``overlap_words`` words, and each part has more words than that, so every n-gram of
    ``overlap_words + 1`` words falls in exactly one part. Individual words are never split.
    """
    overlap_pattern = re.compile(rb"(?:\s++\S++){%d}(?=\s++\S)" % overlap_words)
    next_row = 0
    for row in np.flatnonzero(pc.binary_length(texts).to_numpy() > chunk_bytes):
        if next_row < row:
            yield TextChunk(slice(next_row, row), texts[next_row:row])
        data = memoryview(texts[row].as_buffer())
        start = 0
        next_row = row + 1
        while (
            (word := _WORD.search(data, start))
            and (gap := _GAP.search(data, max(word.end(), start + chunk_bytes)))
            and (overlap := overlap_pattern.match(data, gap.start()))
        ):
            part = pa.array([bytes(data[start : overlap.end()])], texts.type)
            yield TextChunk(slice(row, next_row), part, overlap[0].decode())
            start = gap.start()
        yield TextChunk(
            slice(row, next_row), pa.array([bytes(data[start:])], texts.type)
        )
    if next_row < len(texts):
        yield TextChunk(slice(next_row, None), texts[next_row:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within that segment, given consecutive segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, reduce_op: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each consecutive segment of an array with ``reduce_op`` (sum by default). Empty segments give 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = reduce_op.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a fixed prefix and suffix to each text."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, separator)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(lengths.to_numpy()),
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim each text and collapse whitespace to single spaces."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    return pc.binary_join(word_lists, pa.scalar(" ", texts.type))


def casefolded_bytes(
    texts: pa.Array, keep_digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of case-folded, space-padded texts, with punctuation replaced by spaces."""
    # Pure ASCII texts only need the translation table below.
    is_non_ascii = pc.invert(pc.string_is_ascii(texts))
    lowered = pc.replace_substring(
        pc.utf8_lower(pc.if_else(is_non_ascii, texts, pa.scalar("", texts.type))),
        "ß",
        "ss",
    )
    cleaned = pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, offsets = utf8_bytes(
        wrap_texts(pc.if_else(is_non_ascii, cleaned, texts), " ", " ")
    )
    is_word_char = str.isalnum if keep_digits else str.isalpha
    table = bytes(
        byte if byte > 127 or is_word_char(chr(byte)) else SPACE for byte in range(256)
    ).lower()
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys. Callers should use the high bits, which are the best mixed."""
    # Multipliers from the SplitMix64 finalizer.
    mixed = keys * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time. Spans must not be empty."""
    windows = sliding_uint64(data)

    def read_blocks(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return windows[start] << (64 - 8 * np.minimum(stop - start, 8)).view(np.uint64)

    hashes = mix_hash(read_blocks(starts, ends))
    long_spans = np.flatnonzero(ends - starts > 8)
    span_ids, block_ids = segment_ids_and_positions(
        (ends[long_spans] - starts[long_spans] - 1) // 8
    )
    tail_blocks = read_blocks(
        starts[long_spans[span_ids]] + 8 * (block_ids + 1), ends[long_spans[span_ids]]
    )
    np.add.at(
        hashes,
        long_spans[span_ids],
        mix_hash(mix_hash(tail_blocks) + block_ids.view(np.uint64)),
    )
    return hashes


def hash_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a slot in a hash table of ``2 ** bits`` entries."""
    return (mix_hash(keys) >> np.uint64(64 - bits)).view(np.int64)


class WordCache:
    """Memoizes an expensive per-word function in a cache bounded by ``capacity`` bytes.

    When full, it evicts the newer half of its entries, because frequent words tend to be seen first.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._values = compute_fn(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the function's value for each word, computing only the cache misses."""
        distinct_words = distinct_words.cast(pa.large_string())
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        values = pa.concat_arrays(
            [self._values, self._compute(words[len(self._words) :])]
        )
        n_retained = (
            len(words)
            if words.nbytes + values.nbytes <= self._capacity
            else len(words) // 2
        )
        self._words, self._values = words[:n_retained], values[:n_retained]
        return values.take(cache_indices)
