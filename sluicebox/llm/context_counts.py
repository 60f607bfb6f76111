"""Exact, distributed counts of which nibble (half-byte) follows each context of 1 to 5 bytes.

A *window* is a byte and the five bytes before it, packed into one integer. A single scan counts the windows in the
corpus, and all other statistics are derived from that much smaller table. Texts are hashed by content into 64 folds,
and each count records the folds it came from. This allows held-out prediction of a window, as if its own text and all
duplicates of that text had not been counted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_index
from sluicebox.llm.tasks import iter_text_chunks, select_sanitized_text
from sluicebox.llm.words import (
    sliding_uint64,
    wrap_texts,
    mix_hash,
    normalize_texts,
    utf8_bytes,
)
from sluicebox.runtime import materialize, get_task_slots

ORDERS = (1, 2, 3, 4, 5)
SHORT_ORDERS, LONG_ORDERS = ORDERS[:2], ORDERS[2:]
MAX_ORDER = max(ORDERS)
END_MARKER = "\n"
PSEUDO_COUNT = 0.4
FOLD_BITS = 6

# Log odds are clipped to this range and quantized in steps of 1/8.
MAX_LOG_ODDS = 12
LOG_ODDS_SCALE = 8

CHUNK_BYTES = 2**21
WINDOWS_PER_TASK = 2**20
WINDOWS_PER_GROUP = 2**17

# For each nibble and bit position, the bit prefix up to and including that position, with a leading 1 as a sentinel.
_PREFIXES = (np.arange(16, 32)[:, None] >> np.arange(3, -1, -1)).astype(np.int8)
NODES = _PREFIXES >> 1
SIGNS = 2 * (_PREFIXES & 1) - 1


class ContextCounts(NamedTuple):
    """Context statistics and training examples for the mixer.

    ``contexts`` holds each context's ``key``, its count and its 16-byte ``slot``: the frequency class, followed by the
    log odds of a 1 at each node of the nibble's binary tree.

    ``examples`` holds each distinct ``window``, its count ``n`` and its ``evidence``. The evidence is five bytes per
    order and nibble: the frequency class and the log odds along the nibble's path, with one fold's share of the count
    held out.
    """

    contexts: DataFrame
    examples: DataFrame


def count_contexts(docs: DataFrame, seed: int) -> ContextCounts:
    """Count the contexts in all texts. Windows that share a context (at most 256**3) are shuffled to the same task."""
    texts = select_sanitized_text(docs).withColumn(
        "fold", random_index(seed, 2**FOLD_BITS, "text")
    )
    aggs = F.sum("n").alias("n"), F.bit_or("folds").alias("folds")
    windows = materialize(
        texts.mapInArrow(_count_windows, "window long, n long, folds long")
        .groupBy("window")
        .agg(*aggs)
    )
    n_groups = max(
        windows.count() // WINDOWS_PER_GROUP, get_task_slots(docs.sparkSession)
    )

    suffix = F.col("window").bitwiseAND(-(256 ** (MAX_ORDER - max(SHORT_ORDERS))))
    long_stats = _compute_context_stats(windows, LONG_ORDERS, n_groups)
    short_stats = _compute_context_stats(
        windows.groupBy(suffix.alias("window")).agg(*aggs), SHORT_ORDERS, n_groups
    )
    suffix_evidence = short_stats.selectExpr(
        "window AS ending", "evidence AS first"
    ).dropna()
    joined = (
        long_stats.filter("window IS NOT NULL")
        .withColumn("ending", suffix)
        .join(suffix_evidence, "ending")
    )
    examples = joined.selectExpr("window", "n", "concat(first, evidence) AS evidence")
    return ContextCounts(
        long_stats.union(short_stats).select("key", "n", "slot").dropna(), examples
    )


def encode_padded_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the normalized texts, padded with end markers as their initial context."""
    return utf8_bytes(
        wrap_texts(normalize_texts(texts), END_MARKER * MAX_ORDER, END_MARKER)
    )


def extract_windows(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows that start in a byte range of :func:`encode_padded_texts` output, and their count per text."""
    stop = min(stop, len(data))
    is_window = np.ones(stop - start, bool)
    padding = (offsets[1:, None] - np.arange(1, MAX_ORDER + 1)).ravel()
    is_window[padding[(start <= padding) & (padding < stop)] - start] = False
    windows = sliding_uint64(data[start : stop + MAX_ORDER])[: stop - start][is_window]
    windows &= np.uint64(256 ** (MAX_ORDER + 1) - 1)
    return windows, (offsets[1:] - MAX_ORDER).clip(start, stop) - offsets[:-1].clip(
        start, stop
    )


def target_bytes(windows: np.ndarray) -> np.ndarray:
    """Return the byte to be predicted in each window."""
    return (windows >> np.uint64(8 * MAX_ORDER)).view(np.int64)


def target_nibbles(windows: np.ndarray) -> np.ndarray:
    """Return the high and low nibble of each window's target byte."""
    return np.stack([target_bytes(windows) >> 4, target_bytes(windows) & 15], axis=1)


def context_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Return collision-free context hashes for both nibbles. The low nibble's context includes the high nibble."""
    context = (windows >> np.uint64(8 * (MAX_ORDER - order))) & np.uint64(
        256**order - 1
    )
    keys = context << np.uint64(8) | np.uint64(order << 5)
    return mix_hash(
        np.stack([keys, keys | 16 | windows >> np.uint64(8 * MAX_ORDER + 4)], axis=1)
    )


def binary_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a binary column of fixed-width values to an int8 matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return utf8_bytes(array)[0].view(np.int8).reshape(-1, width)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix[0].size), len(matrix), [None, buffer]
    ).cast(pa.binary())


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate window counts within a task, flushing when there are too many distinct windows to buffer."""

    def flush() -> pa.RecordBatch:
        columns = [column.view(np.int64) for column in buffer.pop()]
        return pa.record_batch(columns, names=["window", "n", "folds"])

    buffer = []
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        data, offsets = encode_padded_texts(chunk["text"])
        for start in range(0, len(data) - MAX_ORDER, 2 * CHUNK_BYTES):
            keys, n_windows = extract_windows(
                data, offsets, start, start + 2 * CHUNK_BYTES
            )
            keys <<= np.uint64(FOLD_BITS)
            keys |= chunk["fold"].to_numpy().astype(np.uint8).repeat(n_windows)
            keys, counts = np.unique(keys, return_counts=True)
            buffer.append(
                (
                    keys >> np.uint64(FOLD_BITS),
                    counts,
                    np.uint64(1) << (keys & np.uint64(2**FOLD_BITS - 1)),
                )
            )
            buffer[:] = [_merge_window_counts(*map(np.concatenate, zip(*buffer)))]
            if len(buffer[0][0]) > WINDOWS_PER_TASK:
                yield flush()
    if buffer:
        yield flush()


def _merge_window_counts(
    windows: np.ndarray, counts: np.ndarray, folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sort_idx = windows.argsort(stable=True)
    windows = windows[sort_idx]
    starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    return (
        windows[starts],
        np.add.reduceat(counts[sort_idx], starts),
        np.bitwise_or.reduceat(folds[sort_idx], starts),
    )


def _compute_context_stats(
    windows: DataFrame, orders: tuple[int, ...], n_groups: int
) -> DataFrame:
    """Return a ``(key, n, slot)`` row per context and a ``(window, n, evidence)`` row per window for ``orders``."""

    def compute_group_stats(group: pa.Table) -> pa.Table:
        group_windows, n, folds = (
            group[name].to_numpy() for name in ("window", "n", "folds")
        )
        symbols = target_nibbles(group_windows.view(np.uint64)).ravel()
        tables = []
        evidence = []
        for order in orders:
            keys, context_idx = np.unique(
                context_keys(group_windows.view(np.uint64), order).ravel(),
                return_inverse=True,
            )
            counts, fold_masks = np.zeros((2, len(keys), 16), np.int64)
            np.add.at(counts.ravel(), 16 * context_idx + symbols, n.repeat(2))
            np.bitwise_or.at(
                fold_masks.ravel(), 16 * context_idx + symbols, folds.repeat(2)
            )
            columns = (
                keys.view(np.int64),
                counts.sum(axis=1),
                _matrix_to_binary(_encode_slots(counts)),
            )
            tables.append(pa.table(list(columns), names=["key", "n", "slot"]))
            evidence.append(
                _held_out_evidence(counts, fold_masks)[context_idx, symbols].reshape(
                    len(group_windows), -1
                )
            )
        tables.append(
            pa.table(
                {
                    "window": group_windows,
                    "n": n,
                    "evidence": _matrix_to_binary(np.hstack(evidence)),
                }
            )
        )
        return pa.concat_tables(tables, promote_options="default")

    shared_context = F.shiftright("window", 8 * (MAX_ORDER - min(orders))).bitwiseAND(
        256 ** min(orders) - 1
    )
    groups = windows.withColumn(
        "group", F.pmod(F.xxhash64(shared_context), F.lit(n_groups))
    ).groupBy("group")
    return materialize(
        groups.applyInArrow(
            compute_group_stats,
            "key long, n long, slot binary, window long, evidence binary",
        )
    )


def _held_out_evidence(counts: np.ndarray, fold_masks: np.ndarray) -> np.ndarray:
    """Return the evidence for each observed (context, nibble) pair, with one fold's share of its count held out."""
    context_idx, symbols = observed = np.nonzero(counts)
    remaining = counts[context_idx].astype(float)
    evidence = np.zeros((*counts.shape, 5), np.int8)
    remaining[np.arange(len(remaining)), symbols] *= 1 - 1 / np.bitwise_count(
        fold_masks[observed].view(np.uint64)
    )
    evidence[observed] = np.take_along_axis(
        _encode_slots(remaining), np.insert(NODES, 0, 0, axis=1)[symbols], axis=1
    )
    return evidence


def _encode_slots(counts: np.ndarray) -> np.ndarray:
    slots = np.zeros(counts.shape, np.int8)
    for level_start in (8, 4, 2, 1):
        zeros, ones = counts[:, 0::2], counts[:, 1::2]
        log_odds = np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
        slots[:, level_start : 2 * level_start] = np.rint(
            np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS) * LOG_ODDS_SCALE
        )
        counts = zeros + ones
    slots[:, :1] = np.minimum(4 * np.log2(1 + counts), 127)
    return slots
