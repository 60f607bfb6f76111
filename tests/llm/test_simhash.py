import itertools
from collections import Counter

import numpy as np
import pytest
import xxhash

from sluicebox.llm import jobs, simhash
from sluicebox.operators.graph.components import DisjointSets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    make_test_df,
    tokenize_lowercase,
    generate_text,
    table,
)


def fingerprint_by_hand(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: list[int], radius: int = 4
) -> DisjointSets:
    groups = DisjointSets()
    for left, right in itertools.combinations(set(fingerprints), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius:
            groups.union(left, right)
    return groups


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint_by_hand(text)) for doc_id, text, *_ in rows]
    groups = cluster_by_hamming_distance([fp for _, fp in fingerprints])
    group_ids = {}
    for doc_id, fp in sorted(pair for pair in fingerprints if pair[0] is not None):
        group_ids.setdefault(groups.find(fp), doc_id)
    return [(doc_id, fp, group_ids.get(groups.find(fp))) for doc_id, fp in fingerprints]


def test_groups_match_brute_force(spark, dirty_dir):
    expected = reference_duplicate_groups(
        list(table(dirty_dir, "documents").itertuples(index=False))
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert count_rows(jobs.near_duplicates(spark, dirty_dir)) == Counter(
        (i, f"{fp:016x}", group_id) for i, fp, group_id in expected
    )


def test_edge_case_groups_match_reference(spark):
    actual = simhash.near_duplicate_groups(
        documents(spark, EDGE_CASE_DOCUMENTS)
    ).collect()
    assert Counter(
        (i, fp % 2**64, group_id) for i, fp, group_id in actual
    ) == Counter(reference_duplicate_groups(EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize("fixed", [0, int(simhash.covering_masks(4)[7])])
def test_masks_cover_every_four_bit_difference(fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.fromiter(
        map(sum, itertools.combinations(free_bits, 4)), np.uint64
    ).view(np.int64)
    masks = simhash.covering_masks(4, fixed)
    assert (
        np.any([differences & mask == 0 for mask in masks], axis=0).all()
        and (masks != fixed).all()
    )


def test_oversized_buckets_preserve_connectivity(spark):
    rng = np.random.default_rng(3)
    fingerprints = [
        -(2**62) ^ sum(1 << int(bit) for bit in rng.choice(22, 5, replace=False))
        for _ in range(300)
    ]
    edges = simhash.spanning_edges(
        make_test_df(spark, list(zip(fingerprints)), "fingerprint long"),
        radius=2,
        bucket_size=4,
    )
    actual = DisjointSets()
    expected = cluster_by_hamming_distance(fingerprints, radius=2)
    for src, dst in edges.collect():
        actual.union(src, dst)
    assert list(map(actual.find, fingerprints)) == list(
        map(expected.find, fingerprints)
    )
    assert 20 < len(set(map(actual.find, fingerprints))) < 250


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (2000, generate_text(6, 60_000) + " more", "aa", "web")],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    expected = [
        (1001, None),
        *(row[:2] for row in EDGE_CASE_DOCUMENTS[3:8]),
        (1008, generate_text(9)),
        (None, generate_text(10)),
    ]
    assert deduplicated.columns == docs.columns and count_rows(
        deduplicated, "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
