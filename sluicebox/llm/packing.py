"""Best-fit packing of documents into training sequences of several allowed lengths.

Implements best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei 2011). Pieces are
placed longest first, each into the open sequence with the least remaining space that fits it. If none fits, a new
sequence is opened at the length with the lowest cost per token. Finally, each sequence is downsized to the cheapest
length that holds its contents.
"""

import bisect
import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.words import segment_ids_and_positions
from sluicebox.runtime import materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 25_000
COPIES_PER_ROW = 256

PLACEMENT_SCHEMA = (
    "sequence_id long, capacity long, sequence_tokens long, position long, "
    "doc_id long, copy long, doc_start long, n_tokens long"
)


def training_costs(
    capacities: Iterable[int] = CAPACITIES,
    overhead: float = 64,
    attention_length: float = 65_536,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: a fixed overhead, a linear term and quadratic attention.

    ``attention_length`` is the length at which attention costs as much as all other layers.
    """
    return {
        capacity: overhead + capacity * (1 + capacity / attention_length)
        for capacity in capacities
    }


def pack(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of the ``(doc_id long, n_tokens)`` rows to exactly one sequence, returning one row per piece.

    ``costs`` maps each allowed length to its cost. A piece is ``n_tokens`` tokens of a document starting at
    ``doc_start``, placed at ``position`` in a sequence with ``capacity`` slots, of which ``sequence_tokens`` are
    filled. Only documents longer than the maximum length are split. Documents are hash-partitioned into shards of
    about ``shard_pieces`` pieces, so each shard sees the full length distribution, and sequence ids are unique but
    not consecutive.

    Rows with a null, zero or negative length are skipped. Null ids are packed like any other. Duplicate rows are all
    packed and numbered in ``copy``. Ties are broken by the smaller id and the earlier sequence. Extra columns are
    ignored, and empty input produces empty output.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("give at least one length, and only positive ones")
    valid_docs = lengths.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")
    ).filter("n_tokens > 0")
    doc_counts = materialize(valid_docs.groupBy("doc_id", "n_tokens").count())
    (n_pieces,) = doc_counts.agg(
        F.sum(F.col("count") * F.ceil(F.col("n_tokens") / max(costs)))
    ).first()
    n_shards = math.ceil((n_pieces or 1) / shard_pieces)

    first_copy = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(COPIES_PER_ROW))
    )
    sharded = doc_counts.withColumn("first_copy", first_copy).withColumns(
        {
            "count": F.least(
                F.col("count") - F.col("first_copy"), F.lit(COPIES_PER_ROW)
            ),
            "shard": F.pmod(
                F.xxhash64("doc_id", "n_tokens", "first_copy"), F.lit(n_shards)
            ),
        }
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs)

    return (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order; return each piece's sequence and position, and each sequence's final capacity."""
    capacities, remaining_tokens = sorted(costs), sum(sizes)
    sequences = []
    positions = []
    loads = []
    open_sequences = []
    for size in sizes:
        best_fit_index = bisect.bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_fit_index)
        else:
            # Break ties in favour of the larger capacity, since it can be downsized later.
            candidates = reversed(capacities[bisect.bisect_left(capacities, size) :])
            free_space = min(
                candidates,
                key=lambda capacity: costs[capacity] / min(capacity, remaining_tokens),
            )
            sequence = len(loads)
            loads.append(0)
        sequences.append(sequence)
        positions.append(loads[sequence])
        loads[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            bisect.insort(open_sequences, (free_space - size, sequence))
    final_capacities = [
        min(capacities[bisect.bisect_left(capacities, load) :], key=costs.get)
        for load in loads
    ]
    return sequences, positions, final_capacities


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "n_tokens", "first_copy")]
    )
    rows, copy_indices = segment_ids_and_positions(shard["count"].to_numpy())
    lengths = shard["n_tokens"].to_numpy()[rows]
    max_capacity = max(costs)
    doc_indices, piece_indices = segment_ids_and_positions(-(-lengths // max_capacity))
    sizes = np.minimum(
        lengths[doc_indices] - piece_indices * max_capacity, max_capacity
    )

    order = np.argsort(-sizes, kind="stable")
    doc_indices = doc_indices[order]
    piece_indices = piece_indices[order]
    sizes = sizes[order]
    sequences, positions, capacities = map(
        np.array, pack_best_fit(sizes.tolist(), costs)
    )
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequences,
            "capacity": capacities[sequences],
            "sequence_tokens": np.bincount(sequences, sizes).astype(np.int64)[
                sequences
            ],
            "position": positions,
            "doc_id": shard["doc_id"].take(rows[doc_indices]),
            "copy": (shard["first_copy"].to_numpy()[rows] + copy_indices)[doc_indices],
            "doc_start": piece_indices * max_capacity,
            "n_tokens": sizes,
        }
    )
