"""A language model that predicts text bit by bit using logistic context mixing (Mahoney 2005).

1. Each context (the last 1 to 5 bytes) is hashed to its own slot, which counts the nibbles that followed it. These
   counts give one prediction per context for each bit.
2. A mixer computes a weighted sum of the predictions' log odds. A gate selects the weights by bit position and by the
   length and frequency of the longest known context. The weights are trained online in mini-batches.
3. An adaptive probability map refines the mixed prediction, conditioned on the preceding bits of the byte.
4. During scoring, the mixer keeps adapting its context weights to the current text. This state is reset for every
   text, so each score is a true probability and is independent of the other texts being scored.

Texts are normalized to their words, with A to Z lowercased, joined by spaces and terminated by an end marker. The slots
are stored in a DataFrame. The most frequent ones are broadcast, up to a fixed limit, and the rest are joined to the texts.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_index, random_sort_key
from sluicebox.llm.context_counts import (
    CHUNK_BYTES,
    MAX_LOG_ODDS,
    NODES,
    ORDERS,
    MAX_ORDER,
    SIGNS,
    LOG_ODDS_SCALE,
    binary_to_matrix,
    context_keys,
    count_contexts,
    target_nibbles,
    target_bytes,
    encode_padded_texts,
    extract_windows,
)
from sluicebox.llm.tasks import (
    Arrays,
    WorkerCachedBroadcast,
    flat_map_texts,
    map_texts,
    sum_arrays,
    select_sanitized_text,
)
from sluicebox.llm.words import lengths_to_offsets
from sluicebox.operators.joins import join_aggregate
from sluicebox.runtime import (
    DEFAULT_SEED,
    drop_materialized,
    frees_scratch,
    materialize,
)

N_FREQUENCY_CLASSES = 8

# Weighted log odds (logits) are quantized in steps of 1/1024, and their sum in steps of 1/16.
LOGIT_SCALE = 1024
MIXED_LOGIT_SCALE = 16

MIXER_SHAPE = (2 * (len(ORDERS) + 1) * N_FREQUENCY_CLASSES, 4, len(ORDERS))
MAP_SHAPE = (256, 2 * MAX_LOG_ODDS + 2)

MIXER_LEARNING_RATE = 0.03
MAP_LEARNING_RATE = 0.03
TEXT_LEARNING_RATE = 0.002
LEARNING_BYTES = 512
BLOCK_BYTES = 256
TEXTS_PER_BATCH = 24
SHARD_ROWS = 2**20
MIN_TRAINING_ROWS = 2**21
ROUND_GROWTH_FACTOR = 16
STRETCH_BYTES = 2**20
MAX_BROADCAST_CONTEXTS = 2**22
TILE_SIZE = 2048
POSITION_BITS = 64 - 7 * (MAX_ORDER + 1)


class SlotTable:
    """A hash table of ``(key, slot)`` rows. Unknown contexts map to the last slot, which gives a neutral prediction."""

    def __init__(self, keys: pa.Array, slots: pa.Array):
        keys, first_idx = np.unique(keys.to_numpy().view(np.uint64), return_index=True)
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        self._table = np.vstack(
            [binary_to_matrix(slots, 16)[first_idx], np.zeros((1, 16), np.int8)]
        )
        self._shift = np.uint64(63 - len(keys).bit_length())
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=2 ** (64 - int(self._shift))
        )
        self._firsts = (bucket_sizes.cumsum() - bucket_sizes).astype(
            np.min_scalar_type(len(keys))
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        positions = self._firsts.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < keys[pending]]
        return self._table.take(
            np.where(self._keys.take(positions) == keys, positions, -1), axis=0
        )


@dataclass
class Mixer:
    """Mixer weights indexed by gate, bit and context, and probability map corrections indexed by partial byte."""

    weights: np.ndarray
    corrections: np.ndarray

    def code_lengths(
        self,
        texts: pa.Array,
        tables: Sequence[SlotTable],
        text_rate: float = TEXT_LEARNING_RATE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length in bits and the size in bytes of each text.

        Long texts are processed in segments, and their adapted weights carry over from one segment to the next.
        """
        data, offsets = encode_padded_texts(texts)
        bits = np.zeros(len(texts))
        text_weights = np.ones((len(texts), len(ORDERS)), np.float32)
        split_points = (
            range(start, stop - MAX_ORDER, STRETCH_BYTES)[1:]
            for start, stop in itertools.pairwise(offsets)
        )
        for start, stop in itertools.pairwise(
            [0, *itertools.chain(*split_points), len(data)]
        ):
            self._code(
                *extract_windows(data, offsets, start, stop),
                tables,
                text_rate,
                bits,
                text_weights,
            )
        return bits, np.diff(offsets) - MAX_ORDER

    def _code(
        self,
        all_windows: np.ndarray,
        n_bytes: np.ndarray,
        tables: Sequence[SlotTable],
        text_rate: float,
        bits: np.ndarray,
        text_weights: np.ndarray,
    ) -> None:
        """Add each text's code length to ``bits``. Texts run in batches, updating ``text_weights`` after each block."""
        windows, inverse = _approx_deduplicate_windows(all_windows)
        (gates, log_odds), logits = predict(windows, tables), np.zeros(
            (len(windows) + 1, 8 * len(ORDERS)), np.int16
        )
        gate_pairs = gates[:, 0].astype(np.intp) * len(self.weights) + gates[:, 1]
        for rows in (
            slice(start, start + TILE_SIZE)
            for start in range(0, len(windows), TILE_SIZE)
        ):
            weighted = self._byte_weights.take(gate_pairs[rows], axis=0)
            weighted *= log_odds[rows].reshape(weighted.shape)
            logits[:-1][rows] = np.rint(weighted, out=weighted)

        # Pad the blocks with a dummy window that has zero logits and zero cost.
        targets = np.append(target_bytes(windows), 256).astype(np.int16)
        n_blocks = -(-n_bytes // BLOCK_BYTES)
        padded = np.insert(
            inverse,
            np.repeat(n_bytes.cumsum(), n_blocks * BLOCK_BYTES - n_bytes),
            len(windows),
        )
        blocks = padded.reshape(-1, BLOCK_BYTES)
        block_offsets = lengths_to_offsets(n_blocks)

        outcomes = self._outcomes
        max_logit = MAX_LOG_ODDS * MIXED_LOGIT_SCALE
        partial_bytes = np.vstack(
            [np.arange(256, 512)[:, None] >> np.arange(7, -1, -1), np.zeros(8, int)]
        )
        row_centers = (partial_bytes * outcomes.shape[1] + max_logit).astype(np.float32)
        scaled_identity = np.eye(8, dtype=np.float32) * (
            MIXED_LOGIT_SCALE / LOGIT_SCALE
        )
        for batch in np.split(
            np.argsort(-n_blocks), range(TEXTS_PER_BATCH, len(n_bytes), TEXTS_PER_BATCH)
        ):
            for step in range(n_blocks[batch[0]]):
                batch = batch[n_blocks[batch] > step]
                block = blocks[block_offsets[batch] + step]
                inputs = logits.take(block, axis=0).astype(np.float32)
                table_idx = inputs @ (
                    scaled_identity * text_weights[batch][:, :, None, None]
                ).reshape(len(batch), -1, 8)
                np.rint(table_idx, out=table_idx).clip(
                    -max_logit, max_logit, out=table_idx
                )
                table_idx += row_centers.take(targets.take(block), axis=0)
                outcome = outcomes.take(table_idx.astype(np.intp))
                bits[batch] += outcome.sum(axis=(1, 2)).real
                gradients = (outcome.imag.copy().mT @ inputs).reshape(
                    len(batch), 8, len(ORDERS), 8
                )
                text_weights[batch] += (
                    text_rate / LOGIT_SCALE * np.einsum("tbkb->tk", gradients)
                )

    @functools.cached_property
    def _byte_weights(self) -> np.ndarray:
        """Weights per gate pair that convert a byte's stored log odds, by context and bit, to weighted logits."""
        pairs = np.stack(
            np.broadcast_arrays(self.weights.mT[:, None], self.weights.mT[None]), axis=3
        )
        max_weight = np.iinfo(np.int16).max // (MAX_LOG_ODDS * LOG_ODDS_SCALE)
        return (
            (pairs * (LOGIT_SCALE / LOG_ODDS_SCALE))
            .clip(-max_weight, max_weight)
            .reshape(-1, 8 * len(ORDERS))
        )

    @functools.cached_property
    def _outcomes(self) -> np.ndarray:
        """Cost and error packed as the real and imaginary parts of a complex number, so one lookup returns both."""
        costs, errors = self._cost_table
        return costs + 1j * errors

    @property
    def _cost_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables of refined cost and prediction error, indexed by the quantized log odds of a bit's true value.

        The cost table has one row per partial byte ending in that bit.
        """
        mixed = (
            np.arange(
                -MAX_LOG_ODDS * MIXED_LOGIT_SCALE, MAX_LOG_ODDS * MIXED_LOGIT_SCALE + 1
            )
            / MIXED_LOGIT_SCALE
        )
        knots = np.arange(MAP_SHAPE[1]) - MAX_LOG_ODDS
        refined = mixed + np.stack(
            [np.interp(mixed, knots, row) for row in self.corrections]
        )
        costs = np.logaddexp(0, np.stack([refined[:, ::-1], -refined], axis=1)).reshape(
            512, -1
        ) / math.log(2)
        costs[0] = 0
        return costs.astype(np.float32), _error(mixed).astype(np.float32)


@dataclass
class ContextMixingModel:
    """A fitted model: the ``contexts`` of :class:`~sluicebox.llm.context_counts.ContextCounts` and their mixer."""

    contexts: DataFrame
    mixer: Mixer

    @frees_scratch
    def score(
        self,
        docs: DataFrame,
        text_rate: float = TEXT_LEARNING_RATE,
        max_shared: int = MAX_BROADCAST_CONTEXTS,
    ) -> DataFrame:
        """Return ``(doc_id, score, total_bits, bits_per_byte)``, where ``score`` is the text's log10 probability.

        At most ``max_shared`` slots of 24 bytes each are broadcast. Any remaining slots are joined to the texts, which
        shuffles the texts once and does not change the scores. A null or empty text is scored as just the end marker.
        A very long text needs a few times its size in memory. Identical texts get identical scores, extra columns are
        ignored, and empty input gives empty output.
        """
        freq_bucket = F.floor(4 * F.log2("n"))
        mixer = self.mixer
        texts = select_sanitized_text(docs, "doc_id")
        histogram = sorted(
            self.contexts.groupBy(freq_bucket).count().collect(), reverse=True
        )
        cumulative_counts = itertools.accumulate(n for _, n in histogram)
        cutoff = max(
            [
                -1,
                *(
                    bucket
                    for (bucket, _), total in zip(histogram, cumulative_counts)
                    if total > max_shared
                ),
            ]
        )
        frequent = (
            self.contexts.filter(freq_bucket > cutoff).select("key", "slot").toArrow()
        )

        def score_chunk(chunk: pa.RecordBatch) -> Arrays:
            rare_tables = (
                [SlotTable(*chunk["rare"].flatten().flatten())] if cutoff >= 0 else []
            )
            bits, n_bytes = mixer.code_lengths(
                chunk["text"], [broadcast_table(), *rare_tables], text_rate
            )
            return {
                "score": -bits * math.log10(2),
                "total_bits": bits,
                "bits_per_byte": bits / n_bytes,
            }

        with WorkerCachedBroadcast(
            docs.sparkSession, lambda: SlotTable(*frequent.columns)
        ) as broadcast_table:
            if cutoff >= 0:
                texts = _with_rare_slots(
                    texts, broadcast_table, self.contexts.filter(freq_bucket <= cutoff)
                )
            schema = "score double, total_bits double, bits_per_byte double"
            return materialize(
                map_texts(
                    texts,
                    score_chunk,
                    schema,
                    chunk_bytes=CHUNK_BYTES,
                    reads=texts.columns[2:],
                )
            )


def fit_context_mixing(docs: DataFrame, seed: int = DEFAULT_SEED) -> ContextMixingModel:
    """Count the contexts in all texts, then train the mixer and the probability map on every byte.

    The mixer must be trained on held-out text, or it would overfit to long contexts. Each byte is therefore predicted
    without its own fold's share of the count. Empty input gives a model that costs 8 bits per byte.
    """
    contexts, examples = count_contexts(docs, seed)
    return ContextMixingModel(contexts, _train_sharded(examples, seed))


def predict(
    windows: np.ndarray, tables: Sequence[SlotTable]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two gates for each window's target byte, and the stored log odds of each true bit per context.

    Consecutive windows with the same suffix share their lookups, so sorted input is fastest.
    """
    log_odds = np.empty((len(windows), len(ORDERS)), np.int64)
    freq_classes = []
    for k, order in enumerate(ORDERS):
        suffixes = windows >> np.uint64(8 * (MAX_ORDER - order))
        run_starts = np.flatnonzero(np.append(True, suffixes[1:] != suffixes[:-1]))
        keys, symbols = (
            context_keys(windows[run_starts], order).ravel(),
            target_nibbles(windows[run_starts]).ravel(),
        )
        slots = functools.reduce(np.add, (table.look_up(keys) for table in tables))
        node_idx = (
            np.arange(0, slots.size, 16).repeat(4) + NODES.take(symbols, axis=0).ravel()
        )
        signed = slots.take(node_idx) * SIGNS.take(symbols, axis=0).ravel()
        run_lengths = np.diff(run_starts, append=len(windows))
        log_odds[:, k] = signed.view(np.int64).repeat(run_lengths)
        freq_classes.append(
            slots[:, 0]
            .copy()
            .view(np.int16)
            .repeat(run_lengths)
            .view(np.int8)
            .reshape(-1, 2)
        )
    return _gate_indices(freq_classes), log_odds.view(np.int8).reshape(
        len(windows), len(ORDERS), 8
    )


def _gate_indices(freq_classes: Sequence[np.ndarray]) -> np.ndarray:
    """Compute gate indices from each context's frequency class per nibble, which is 0 for an unknown context.

    A longer context is never more frequent than a shorter one, so the longest known context has the lowest class.
    """
    depth = sum((classes > 0).view(np.uint8) for classes in freq_classes)
    min_class = functools.reduce(
        np.minimum,
        (np.where(classes > 0, classes, np.int8(127)) for classes in freq_classes),
    )
    gates = depth * np.uint8(2 * N_FREQUENCY_CLASSES) + np.minimum(
        min_class >> 3, N_FREQUENCY_CLASSES - 1
    )
    gates[:, 1] += N_FREQUENCY_CLASSES
    return gates


def _with_rare_slots(
    texts: DataFrame,
    broadcast_table: WorkerCachedBroadcast[SlotTable],
    rare_contexts: DataFrame,
) -> DataFrame:
    """Add a ``rare`` column with the non-broadcast slots that each text needs. Duplicate texts share one lookup."""

    def find_missing_keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, Arrays]:
        (data, offsets), row_indices, missing_keys = (
            encode_padded_texts(chunk["text"]),
            [],
            [],
        )
        for start in range(0, len(data) - MAX_ORDER, STRETCH_BYTES):
            all_windows, n_bytes = extract_windows(
                data, offsets, start, start + STRETCH_BYTES
            )
            (windows, inverse), text_idx = _approx_deduplicate_windows(
                all_windows
            ), np.arange(len(chunk)).repeat(n_bytes)
            for keys in np.hstack([context_keys(windows, order) for order in ORDERS]).T:
                positions = np.flatnonzero(
                    (broadcast_table().look_up(keys)[:, 0] == 0)[inverse]
                )
                row_indices.append(text_idx[positions])
                missing_keys.append(keys[inverse[positions]].view(np.int64))
        return np.concatenate(row_indices), {"key": np.concatenate(missing_keys)}

    keyed = texts.withColumn("digest", F.xxhash64("text"))
    matched = (
        flat_map_texts(keyed, find_missing_keys, "key long", ["digest"], CHUNK_BYTES)
        .distinct()
        .join(rare_contexts, "key")
    )
    slots = matched.groupBy("digest").agg(
        F.collect_list(F.struct("key", "slot")).alias("rare")
    )
    return join_aggregate(keyed, slots, "digest", "left").select(*texts.columns, "rare")


@frees_scratch
def _train_sharded(examples: DataFrame, seed: int) -> Mixer:
    """Train online on each shard within a task, then average the parameters, weighted by summed squared gradient.

    Identical windows have identical gradients, so one weighted row represents many occurrences. Frequent windows are
    split into several rows to keep each update small. Shards run in rounds of increasing size, and each round is
    warm-started from the previous round's parameters.
    """
    examples = materialize(examples)
    n_weights = math.prod(MIXER_SHAPE)
    n_windows, n_bytes = examples.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    count_per_row = max(n_bytes // max(n_windows, MIN_TRAINING_ROWS), 1)
    n_shards = math.ceil((n_bytes // count_per_row + 1) / SHARD_ROWS)
    exploded = examples.selectExpr(
        "*", f"explode(sequence(0, n - 1, {count_per_row})) AS first"
    )
    training_rows = exploded.select(
        "window",
        "evidence",
        F.least((F.col("n") - F.col("first")) / count_per_row, F.lit(1.0)).alias(
            "weight"
        ),
        random_index(seed + 1, n_shards, "window", "first").alias("shard"),
        random_sort_key(seed + 2, "window", "first").alias("order"),
    )

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(row.values.to_numpy() for batch in batches for row in batch["sums"])

    def train_round(start: int, stop: int, initial: np.ndarray) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            trained, grad_sq_sum = _train_online(shard, initial)
            return pa.table(
                {
                    "sums": [
                        np.concatenate([(trained - initial) * grad_sq_sum, grad_sq_sum])
                    ]
                }
            )

        partitioned = training_rows.filter(
            F.col("shard").between(start, stop - 1)
        ).repartition(4 * (stop - start), "shard")
        # Materialize first: two Python operators in one task would double the Python workers on every executor.
        results = materialize(
            partitioned.groupBy("shard").applyInArrow(train_shard, "sums array<double>")
        )
        weighted_deltas, grad_sq_sum = sum_arrays(
            results, sum_updates, (2, len(initial))
        )
        drop_materialized(results)
        return initial + weighted_deltas / np.maximum(grad_sq_sum, 1e-9)

    params = np.append(
        np.full(n_weights, 1.5 / len(ORDERS)), np.zeros(math.prod(MAP_SHAPE))
    )
    round_ends = [n_shards]
    while round_ends[-1] > 1:
        round_ends.append(math.ceil(round_ends[-1] / ROUND_GROWTH_FACTOR))
    for start, stop in itertools.pairwise([0, *reversed(round_ends)]):
        params = train_round(start, stop, params)
    weights, corrections = np.split(params.astype(np.float32), [n_weights])
    return Mixer(weights.reshape(MIXER_SHAPE), corrections.reshape(MAP_SHAPE))


def _train_online(
    shard: pa.Table, initial: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one AdaGrad epoch on the log loss. Return the weights and corrections, and their summed squared gradients."""
    params = initial.copy()
    grad_sq_sum = np.zeros(len(initial))
    n_weights = math.prod(MIXER_SHAPE)
    weights = params[:n_weights].reshape(MIXER_SHAPE)
    corrections = params[n_weights:]
    learning_rates = np.where(
        np.arange(len(initial)) < n_weights, MIXER_LEARNING_RATE, MAP_LEARNING_RATE
    )
    weight_idx = np.arange(n_weights).reshape(MIXER_SHAPE)
    windows = shard["window"].to_numpy().view(np.uint64)
    sample_weights = shard["weight"].to_numpy()[:, None, None]
    evidence = binary_to_matrix(shard["evidence"], 10 * len(ORDERS)).reshape(
        -1, len(ORDERS), 2, 5
    )
    all_gates = _gate_indices(list(np.moveaxis(evidence[..., 0], 1, 0)))
    evidence = np.moveaxis(evidence[..., 1:], 1, 3)
    for rows in np.split(
        shard["order"].to_numpy().argsort(),
        range(LEARNING_BYTES, len(shard), LEARNING_BYTES),
    ):
        gates = all_gates[rows]
        signs = SIGNS[target_nibbles(windows[rows])]
        inputs = evidence[rows] * (signs[..., None] / np.float32(LOG_ODDS_SCALE))
        mixed = np.clip(
            np.einsum("nhbk,nhbk->nhb", inputs, weights[gates]),
            -MAX_LOG_ODDS,
            MAX_LOG_ODDS,
        )

        frac, knots = np.modf(mixed * signs + MAX_LOG_ODDS)
        partial_bytes = (256 + target_bytes(windows[rows])[:, None]) >> np.arange(
            8, 0, -1
        )
        map_idx = partial_bytes.reshape(mixed.shape) * MAP_SHAPE[1] + knots.astype(int)
        refined = mixed + signs * (
            corrections[map_idx] * (1 - frac) + corrections[map_idx + 1] * frac
        )
        map_grad = signs * _error(refined) * sample_weights[rows]

        param_idx = [weight_idx[gates], n_weights + map_idx, n_weights + map_idx + 1]
        grad_terms = [
            (_error(mixed) * sample_weights[rows])[..., None] * inputs,
            map_grad * (1 - frac),
            map_grad * frac,
        ]
        gradient = np.bincount(
            np.concatenate(param_idx, axis=None),
            np.concatenate(grad_terms, axis=None),
            len(params),
        )
        grad_sq_sum += gradient**2
        params += learning_rates * gradient / np.sqrt(grad_sq_sum + 1)
    return params, grad_sq_sum


def _error(log_odds: np.ndarray) -> np.ndarray:
    """Return the prediction error ``1 - p``, given the log odds of the true value."""
    return 1 / (1 + np.exp(log_odds))


def _approx_deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximately sort and deduplicate the windows, and return them with the inverse index.

    The sort key uses only seven bits of each byte, which leaves room to pack the original position into the key.
    """
    if len(windows) > 2**POSITION_BITS:
        return np.unique(windows, return_inverse=True)
    keys = np.arange(len(windows), dtype=np.uint64)
    for rows in (
        slice(start, start + 8 * TILE_SIZE)
        for start in range(0, len(windows), 8 * TILE_SIZE)
    ):
        for byte in range(MAX_ORDER + 1):
            keys[rows] |= (windows[rows] & np.uint64(127 << 8 * byte)) << np.uint64(
                POSITION_BITS - byte
            )
    keys.sort()
    keys &= np.uint64(2**POSITION_BITS - 1)
    sort_idx = keys.view(np.int64)
    sorted_windows = windows.take(sort_idx)
    inverse = np.empty(len(windows), np.int32)
    is_first = np.append(True, sorted_windows[1:] != sorted_windows[:-1])
    inverse[sort_idx] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_windows[is_first], inverse
