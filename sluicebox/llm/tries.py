"""Assign node ids in a distributed trie, using space linear in the total length of its words.

In sorted order, a word shares its leading nodes with the previous word, and its remaining nodes are new. Words are
range-partitioned at a few sampled *splitters*. A prefix that occurs in two ranges is also a prefix of the splitter
between them, so once the small trie of splitters has its ids, each range can be processed independently.
"""

import bisect
import itertools
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.blocks import numpy_column
from sluicebox.runtime import DEFAULT_SEED, shuffle_width

ROOT_NODE = -1
SPLITTER_LENGTH = 64
RANGES_PER_TASK = 8


def trie_paths(words: DataFrame, key_col: Column, output_col: str) -> DataFrame:
    """Return ``(id, <output_col>)``: the node ids of every prefix of each word's key, from empty to the full key.

    Two prefixes share a node if and only if they are equal. A word's new nodes take ids from its ``id`` to its ``id``
    plus its key length, so these intervals must be non-negative and must not overlap.
    """
    keys = words.select("id", key_col.alias("key"))
    n_tasks = shuffle_width(words)
    sample = keys.orderBy(random_sort_key(DEFAULT_SEED, "id")).limit(
        n_tasks * RANGES_PER_TASK
    )
    splitters = sorted(
        {
            "",
            *(
                row[0]
                for row in sample.select(
                    F.left("key", F.lit(SPLITTER_LENGTH))
                ).collect()
            ),
        }
    )
    bounds = list(zip(splitters, _splitter_paths(splitters)))

    def get_range_ids(batch_keys: np.ndarray) -> list[int]:
        return [bisect.bisect_right(splitters, key) - 1 for key in batch_keys]

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_range = None
        for batch in batches:
            paths = []
            for word_id, key, range_id in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if range_id != current_range:
                    current_range = range_id
                    previous = bounds[range_id]
                    upper = bounds[min(range_id + 1, len(bounds) - 1)]
                prefix_nodes = max(
                    _common_prefix_nodes(key, *previous),
                    _common_prefix_nodes(key, *upper),
                    key=len,
                )
                previous = key, [
                    *prefix_nodes,
                    *range(word_id + len(prefix_nodes), word_id + len(key) + 1),
                ]
                paths.append(previous[1])
            yield pa.record_batch(
                {"id": batch["id"], output_col: pa.array(paths, pa.list_(pa.int64()))}
            )

    partitioned = keys.withColumn(
        "range", numpy_column(get_range_ids, "int", "key")
    ).repartition(n_tasks, "range")
    return partitioned.sortWithinPartitions("range", "key").mapInArrow(
        assign_node_ids, f"id long, {output_col} array<long>"
    )


def _common_prefix_nodes(key: str, other_key: str, other_path: list[int]) -> list[int]:
    return other_path[: len(commonprefix([key, other_key])) + 1]


def _splitter_paths(splitters: list[str]) -> Iterator[list[int]]:
    """Yield the trie path of each sorted splitter, using negative node ids."""
    free_ids = itertools.count(ROOT_NODE - 1, -1)
    previous = ""
    path = [ROOT_NODE]
    for splitter in splitters:
        prefix_nodes = _common_prefix_nodes(splitter, previous, path)
        previous = splitter
        path = [
            *prefix_nodes,
            *itertools.islice(free_ids, len(splitter) + 1 - len(prefix_nodes)),
        ]
        yield path
