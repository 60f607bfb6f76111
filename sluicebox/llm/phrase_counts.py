"""Exact single-pass phrase counting over a corpus, and the filters that select which phrases to count.

Texts are split into segments at sentence punctuation and line breaks, and segments into words at spaces and tabs.
Hashes are only used to select and partition phrases. Counts are keyed by phrase text, so hash collisions never merge
them.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.tasks import Arrays, map_texts, iter_text_chunks
from sluicebox.llm.words import (
    SPACE,
    wrap_texts,
    lengths_to_offsets,
    segment_ids_and_positions,
    mix_hash,
    span_hashes,
    chunk_texts,
    utf8_bytes,
)

PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
LINE_FEED = ord("\n")
TOTAL_WORDS_KEY = ""

CHUNK_BYTES = 2**22
WORDS_PER_BATCH = 2**20
FAN_OUT = 128
PHRASES_PER_CELL = 3
MAX_FILTER_BITS = 21

_BUNDLE_SCHEMA = "lang string, stripe long, phrases string, counts array<long>"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + PHRASE_DELIMITERS, b" " + b"\n" * len(PHRASE_DELIMITERS)
).lower()

# Maps phrase hashes (one array per phrase length, indexed by starting word) to boolean masks of the same shapes.
Selector = Callable[[list[np.ndarray]], list[np.ndarray]]


class Tokens(NamedTuple):
    """The words of a batch of texts in order, each with a language-specific hash and a segment id (``pieces``)."""

    words: pa.Array
    hashes: np.ndarray
    pieces: np.ndarray

    def phrase_hashes(self, max_words: int) -> list[np.ndarray]:
        """Return one array of n-gram hashes for each length from 1 to ``max_words``, indexed by starting word."""
        hashes_by_length = [self.hashes]
        for prefix_length in range(1, max_words):
            hashes_by_length.append(
                mix_hash(hashes_by_length[-1][:-1]) + self.hashes[prefix_length:]
            )
        return hashes_by_length

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the text of the ``length``-word phrases that start at the given word indices."""
        parts = [self.words.take(starts + offset) for offset in range(length)]
        return (
            parts[0]
            if length == 1
            else pc.binary_join_element_wise(*parts, pa.scalar(" ", self.words.type))
        )


def tokenize(texts: pa.Array, lang: str) -> Tokens:
    """Split texts of a single language into words, lowercasing ASCII letters only."""
    data = np.frombuffer(
        utf8_bytes(wrap_texts(texts, "\n", "\n"))[0]
        .tobytes()
        .translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    is_break = data == LINE_FEED
    in_word = ~is_break & (data != SPACE)
    boundaries = np.flatnonzero(np.diff(in_word)) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[in_word]
    )
    hashes = span_hashes(data, starts, ends) ^ np.uint64(
        xxhash.xxh64_intdigest(lang.encode())
    )
    breaks_before = np.bincount(
        starts.searchsorted(np.flatnonzero(is_break)), minlength=len(starts) + 1
    )
    return Tokens(
        pa.LargeStringArray.from_buffers(len(starts), *word_buffers),
        hashes,
        np.cumsum(breaks_before[:-1]),
    )


class PhraseBloomFilter(NamedTuple):
    """A blocked Bloom filter of phrases, at most 16 MB in size. It can give false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, max_words: int) -> Self:
        """Build the filter from a materialized ``(lang, phrase)`` table.

        The bits are set on the executors, and only the aggregated cells are collected to the driver.
        """
        n_cells = 2 ** min(
            (phrases.count() // PHRASES_PER_CELL + 1023).bit_length(), MAX_FILTER_BITS
        )

        def compute_masks(chunk: pa.RecordBatch) -> Arrays:
            cell, mask = _bloom_positions(
                _apply_to_phrase_hashes(
                    chunk, lambda hashes: hashes, max_words, np.uint64
                ),
                n_cells,
            )
            return {"cell": cell, "mask": mask.view(np.int64)}

        phrase_masks = map_texts(
            phrases.withColumnRenamed("phrase", "text"),
            compute_masks,
            "cell int, mask long",
            ["lang"],
        )
        cell_masks = (
            phrase_masks.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        return cls(cells.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each phrase hash may be in the filter."""
        cell, mask = _bloom_positions(hashes, len(self.cells))
        return self.cells.take(cell) & mask == mask


def count_phrases(
    texts: DataFrame, selector: Selector, max_words: int, min_count: int, n_groups: int
) -> DataFrame:
    """Return ``(lang, phrase, n)`` for each phrase with at least ``min_count`` selected occurrences.

    The special phrase ``TOTAL_WORDS_KEY`` holds the total word count of a language. Counts are pre-aggregated per
    chunk of texts, so a hot phrase is shuffled once per chunk. Most phrases are rare, so they are shuffled in bundles,
    one row for each of ``FAN_OUT`` hash buckets (``stripe``). If the work must be split into more than ``FAN_OUT``
    groups (``n_groups``), each bucket is salted with a ``lane``. Each salted group merges its partial counts and
    splits them into finer buckets, so bundles stay large at any corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            for lang, rows in _group_by_language(chunk):
                for subchunk in chunk_texts(
                    chunk["text"].take(rows), max_words - 1, CHUNK_BYTES
                ):
                    tokens = tokenize(subchunk.texts, lang)
                    if n_owned_words := len(tokens.words) - len(
                        tokenize(pa.array([subchunk.shared]), lang).words
                    ):
                        yield _bundle_counts(
                            lang,
                            pa.array([TOTAL_WORDS_KEY]),
                            np.array([n_owned_words]),
                            np.zeros(1, np.uint64),
                        )
                    yield from (
                        _bundle_counts(lang, *counted)
                        for counted in _count_selected_phrases(
                            tokens, n_owned_words, selector, max_words
                        )
                    )

    def merge_and_rebucket(group: pa.Table) -> pa.Table:
        (phrases, totals), stripe = _merge_bundles(group), group["stripe"][0].as_py()
        data, offsets = utf8_bytes(wrap_texts(phrases, after="\n"))
        hashes = span_hashes(data, offsets[:-1], offsets[1:]) + np.uint64(stripe)
        rebucketed = _bundle_counts(
            group["lang"][0].as_py(),
            phrases,
            totals,
            hashes,
            first_stripe=(stripe + 1) * FAN_OUT,
        )
        return pa.table(rebucketed).append_column(
            "lane", pa.repeat(group["lane"][0], len(rebucketed))
        )

    def finalize_counts(group: pa.Table) -> pa.Table:
        phrases, totals = _merge_bundles(group)
        frequent_indices = np.flatnonzero(totals >= min_count)
        lang = pa.repeat(group["lang"][0], len(frequent_indices))
        return pa.table(
            {
                "lang": lang,
                "phrase": phrases.take(frequent_indices),
                "n": totals[frequent_indices],
            }
        )

    bundles = texts.mapInArrow(count_partition, _BUNDLE_SCHEMA).withColumn(
        "lane", F.spark_partition_id()
    )
    while (n_groups := math.ceil(n_groups / FAN_OUT)) > 1:
        salted_groups = bundles.withColumn("lane", F.col("lane") % n_groups).groupBy(
            "lang", "stripe", "lane"
        )
        bundles = salted_groups.applyInArrow(
            merge_and_rebucket, f"{_BUNDLE_SCHEMA}, lane int"
        )
    return bundles.groupBy("lang", "stripe").applyInArrow(
        finalize_counts, "lang string, phrase string, n long"
    )


def filter_phrases(phrases: DataFrame, selector: Selector, max_words: int) -> DataFrame:
    """Return the ``(lang, phrase)`` rows that the selector would accept wherever they occur."""

    def apply_selector(chunk: pa.RecordBatch) -> Arrays:
        return {
            "phrase": pa.chunked_array([chunk["text"]]),
            "chosen": _apply_to_phrase_hashes(chunk, selector, max_words, bool),
        }

    flagged = map_texts(
        phrases.withColumnRenamed("phrase", "text"),
        apply_selector,
        "phrase string, chosen boolean",
        ["lang"],
    )
    return flagged.filter("chosen").drop("chosen")


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index of each hash, and the mask of its two bits in that cell."""
    one = np.uint64(1)
    high_bits = hashes >> np.uint64(52)
    cell = (hashes >> np.uint64(52 - MAX_FILTER_BITS)).view(np.int64) & (n_cells - 1)
    return cell, one << (high_bits >> np.uint64(6)) | one << (high_bits & np.uint64(63))


def _group_by_language(chunk: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    langs = chunk["lang"].dictionary_encode()
    codes = langs.indices.to_numpy()
    return zip(
        langs.dictionary.to_pylist(),
        np.split(np.argsort(codes, stable=True), np.cumsum(np.bincount(codes))),
    )


def _apply_to_phrase_hashes(
    chunk: pa.RecordBatch, func: Selector, max_words: int, dtype: type
) -> np.ndarray:
    """Apply ``func`` to the phrase hashes of a chunk where each text is a single phrase; return one value per text."""
    values = np.zeros(len(chunk), dtype)
    for lang, rows in _group_by_language(chunk):
        tokens = tokenize(chunk["text"].take(rows), lang)
        _, starts, lengths = np.unique(
            tokens.pieces, return_index=True, return_counts=True
        )
        for length, results in enumerate(func(tokens.phrase_hashes(max_words)), 1):
            values[rows[lengths == length]] = results[starts[lengths == length]]
    return values


def _count_selected_phrases(
    tokens: Tokens, n_owned_words: int, selector: Selector, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct selected phrases starting in the first ``n_owned_words`` words, with counts and hashes."""
    for offset in range(0, n_owned_words, WORDS_PER_BATCH):
        batch = Tokens(
            *(
                column[offset : offset + WORDS_PER_BATCH + max_words - 1]
                for column in tokens
            )
        )
        hashes_by_length = batch.phrase_hashes(max_words)
        for length, (hashes, is_selected) in enumerate(
            zip(hashes_by_length, selector(hashes_by_length)), 1
        ):
            in_same_segment = batch.pieces[: len(hashes)] == batch.pieces[length - 1 :]
            if len(
                starts := np.flatnonzero(
                    (is_selected & in_same_segment)[
                        : min(WORDS_PER_BATCH, n_owned_words - offset)
                    ]
                )
            ):
                phrases = batch.phrases(starts, length).dictionary_encode()
                codes = phrases.indices.to_numpy()
                distinct_hashes = np.empty(len(phrases.dictionary), np.uint64)
                distinct_hashes[codes] = hashes[starts]
                yield phrases.dictionary, np.bincount(codes), distinct_hashes


def _bundle_counts(
    lang: str,
    phrases: pa.Array,
    counts: np.ndarray,
    hashes: np.ndarray,
    first_stripe: int = 0,
) -> pa.RecordBatch:
    """Pack phrase counts into one row per hash bucket (``stripe``).

    Phrases that occur more than once come first, and only they have an entry in the ``counts`` column.
    """
    stripes = ((mix_hash(hashes) >> np.uint64(48)) % FAN_OUT).astype(np.uint16)
    is_singleton = counts == 1
    order = np.argsort(2 * stripes + is_singleton, stable=True)
    sizes, n_repeated = (
        np.bincount(stripe_ids, minlength=FAN_OUT)
        for stripe_ids in (stripes, stripes[~is_singleton])
    )
    used_stripes = np.flatnonzero(sizes)
    phrase_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes[used_stripes]), phrases.cast(pa.string()).take(order)
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(used_stripes)),
            "stripe": first_stripe + used_stripes,
            "phrases": pc.binary_join(phrase_lists, "\n"),
            "counts": pa.ListArray.from_arrays(
                lengths_to_offsets(n_repeated[used_stripes]),
                counts[order[~is_singleton[order]]],
            ),
        }
    )


def _merge_bundles(bundles: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct phrases in the bundles and their total counts."""
    phrase_lists = pc.split_pattern(bundles["phrases"], "\n").combine_chunks()
    counts = bundles["counts"].combine_chunks()
    phrases = phrase_lists.flatten().dictionary_encode()
    codes, (rows, positions) = phrases.indices.to_numpy(), segment_ids_and_positions(
        counts.value_lengths().to_numpy()
    )
    totals = np.bincount(codes)
    np.add.at(
        totals,
        codes[phrase_lists.offsets.to_numpy()[rows] + positions],
        counts.flatten().to_numpy() - 1,
    )
    return phrases.dictionary, totals
