"""Near-duplicate detection by SimHash (Charikar 2002) and covering locality-sensitive hashing (Pagh 2016).

Each distinct fingerprint is added to one hash table per bit mask. For any ``radius`` bits, at least one mask ignores
them all, so every pair within that Hamming distance shares a bucket and there are no false negatives.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.corpus import prepare_lookup, row_key, exclude_keys
from sluicebox.llm.tasks import map_texts
from sluicebox.llm.words import (
    SPACE,
    wrap_texts,
    lengths_to_offsets,
    segment_ids_and_positions,
    segment_sums,
    normalize_texts,
    chunk_texts,
    utf8_bytes,
)
from sluicebox.operators.blocks import Block, map_blocks
from sluicebox.operators.graph.components import block_components, connected_components
from sluicebox.operators.joins import join_aggregate, union_all
from sluicebox.runtime import drop_materialized, materialize

HASH_SEED = 42
MAX_RADIUS = 8
ENTRIES_PER_TASK = 1_000_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint long)``: a bit is set if it is set in over half of the XXH64 hashes of the shingles.

    Shingles are runs of words with A to Z in lower case, joined by spaces, repeats included. A text with too few
    words is one shingle, and one without words has the fingerprint 0. A very long text votes stretch by stretch,
    in memory that does not grow with its number of words.
    """
    return map_texts(
        docs,
        lambda chunk: {"fingerprint": _simhash(chunk["text"], shingle_words)},
        "fingerprint long",
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> np.ndarray:
    """Return ``2 ** (radius + 1) - 1`` masks that include ``fixed_bits``; any ``radius`` other bits are unset in one.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and mask v contains the bits whose
    vector has an odd dot product with v. ``radius`` vectors cannot span that space, so some v is orthogonal to all.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = list(
        zip(
            (bit for bit in range(64) if not fixed_bits >> bit & 1),
            itertools.cycle(vectors),
        )
    )
    masks = [
        sum(((vector & bit_vec).bit_count() & 1) << bit for bit, bit_vec in free_bits)
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64) | fixed_bits


def spanning_edges(
    fingerprints: DataFrame, radius: int = 4, bucket_size: int = 512
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connected components as all fingerprint pairs within ``radius`` bits.

    A bucket yields at most one edge per member. Buckets larger than ``bucket_size`` are not collected. They are split
    using a covering family over the bits that their mask leaves free, which also preserves every matching pair.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS}, and bucket_size at least 2 ** radius"
        )

    def split_buckets(block: Block) -> Block:
        parent_masks, inverse = np.unique(block["mask"], return_inverse=True)
        masks = np.stack([covering_masks(radius, int(mask)) for mask in parent_masks])[
            inverse
        ]
        members = np.repeat(block["fingerprint"], masks.shape[1])
        return {
            "mask": masks.ravel(),
            "bits": masks.ravel() & members,
            "fingerprint": members,
        }

    def build_edges(batches):
        return (
            _connect_buckets(batch["members"], radius)
            for batch in batches
            if batch.num_rows
        )

    bucket_cols, edge_dfs = ["mask", "bits"], []
    pending = materialize(
        fingerprints.select(
            F.lit(0).cast("long").alias("mask"), "fingerprint"
        ).distinct()
    )
    intermediates = [pending]
    while True:
        n_tasks = max(
            math.ceil(pending.count() * 2 ** (radius + 1) / ENTRIES_PER_TASK), 1
        )
        partitioned = pending.repartition(n_tasks, "fingerprint")
        entries = map_blocks(
            partitioned, split_buckets, "mask long, bits long, fingerprint long"
        )
        entries = entries.distinct() if edge_dfs else entries
        oversized = materialize(
            entries.groupBy(*bucket_cols).count().filter(F.col("count") > bucket_size)
        )
        within_limit = entries.join(oversized, bucket_cols, "left_anti").repartition(
            *bucket_cols
        )
        buckets = within_limit.groupBy(*bucket_cols).agg(
            F.sort_array(F.collect_set("fingerprint")).alias("members")
        )
        edge_dfs.append(
            buckets.select("members")
            .filter(F.size("members") > 1)
            .mapInArrow(build_edges, "src long, dst long")
        )
        intermediates.append(oversized)
        if oversized.isEmpty():
            break
        pending = materialize(
            entries.join(oversized, bucket_cols, "left_semi").drop("bits")
        )
        intermediates.append(pending)
    edges = materialize(union_all(edge_dfs).distinct())
    drop_materialized(*intermediates)
    return edges


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, connecting fingerprints that differ by at most ``radius`` bits.

    ``component_id`` is the smallest ``doc_id`` in the component, and is null only if all of its ids are null. Null and
    empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, extra columns are
    ignored, and empty input returns an empty result.
    """
    grouped = _fingerprints_with_components(docs, shingle_words, radius)
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_aggregate(grouped, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text. If that also ties, one of the tied rows is kept arbitrarily.
    """
    key = row_key(docs)
    grouped = _fingerprints_with_components(
        docs.withColumn("doc_id", key), shingle_words, radius
    ).withColumnRenamed("doc_id", "key")
    key_counts = grouped.groupBy("component", "key").count()
    first_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias("first")
    ranked = materialize(
        join_aggregate(
            key_counts, grouped.groupBy("component").agg(first_key), "component"
        )
    )
    drop_materialized(grouped)

    is_first = F.col("key") == F.col("first")
    is_duplicate = F.col("count") > 1
    unique_docs = exclude_keys(
        docs, key, ranked.filter(~is_first | is_duplicate).select("key")
    )
    if ranked.filter(is_first & is_duplicate).isEmpty():
        return unique_docs
    dup_keys = prepare_lookup(ranked.filter(is_first & is_duplicate).select("key"))
    dup_rows = docs.join(dup_keys, key == dup_keys["key"], "left_semi").select(
        key.alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(dup_rows.dropDuplicates(["key"]).select("row.*"))


def _fingerprints_with_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Compute fingerprints and label each with its ``component``, the smallest fingerprint in its group."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    edges = spanning_edges(fingerprints, radius)
    components = connected_components(edges)
    joined = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    drop_materialized(fingerprints, edges, components)
    return grouped


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    votes = np.zeros((64, len(texts)), np.int64)
    for chunk in chunk_texts(texts, shingle_words - 1):
        hashes, n_shingles = _shingle_hashes(chunk.texts, shingle_words)
        offsets = lengths_to_offsets(n_shingles)
        for bit, bit_votes in enumerate(votes):
            bit_votes[chunk.rows] += (
                2 * segment_sums(hashes >> bit & 1, offsets) - n_shingles
            )
    return np.bitwise_or.reduce((votes > 0) << np.arange(64)[:, None])


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    data, offsets = utf8_bytes(wrap_texts(normalize_texts(texts), after=" "))
    ends = np.flatnonzero(data == SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    word_offsets = np.searchsorted(ends, offsets)
    n_shingles = np.where(
        np.diff(offsets) > 1,
        np.maximum(np.diff(word_offsets) - shingle_words + 1, 1),
        0,
    )
    text_ids, positions = segment_ids_and_positions(n_shingles)
    first_words = word_offsets[text_ids] + positions
    last_words = np.minimum(first_words + shingle_words, word_offsets[text_ids + 1]) - 1

    shingles = map(
        data.tobytes().__getitem__,
        map(slice, starts[first_words].tolist(), ends[last_words].tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
        np.uint64,
        len(first_words),
    )
    return hashes.view(np.int64), n_shingles


def _connect_buckets(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Link each member to the first member of its bucket that is reachable through pairs within ``radius`` bits."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ids, positions = segment_ids_and_positions(sizes)
    n_after = sizes[bucket_ids] - positions - 1
    unsigned = members.view(np.uint64)
    roots = active = np.arange(len(members))
    for gap in range(1, sizes.max()):
        active = active[n_after[active] >= gap]
        matches = active[
            np.bitwise_count(unsigned[active] ^ unsigned[active + gap]) <= radius
        ]
        if len(unmerged := matches[roots[matches] != roots[matches + gap]]):
            old_roots, new_roots = block_components(
                roots[unmerged], roots[unmerged + gap]
            )
            root_map = np.arange(len(members))
            root_map[old_roots] = new_roots
            roots = root_map[roots]
    is_linked = roots != np.arange(len(members))
    return pa.record_batch(
        {"src": members[roots[is_linked]], "dst": members[is_linked]}
    )
