"""NumPy implementation of :mod:`communities` for graphs known to fit in a single task.

Tie-breaking and move sampling match the join-based implementation, so both produce the same communities.
"""

import itertools
from typing import NamedTuple

import numpy as np

from sluicebox.operators.blocks import Block
from sluicebox.operators.graph.components import block_components

# Code length savings below this fraction of the graph's volume are treated as floating-point error.
SAVING_TOLERANCE = 1e-11

# A code length must fall below this multiple of the old one to count as an improvement. Any saving above
# SAVING_TOLERANCE qualifies.
IMPROVEMENT_FACTOR = 1 - 1e-13


class _Arcs(NamedTuple):
    src: np.ndarray
    dst: np.ndarray
    weight: np.ndarray


def hash_bit_offset(sweep: int) -> int:
    """Return the number of leading node hash bits to skip, so that each sweep samples different nodes."""
    return 5 * sweep % 32


def block_communities(graph: Block) -> Block:
    """Return ``(graph, node, community)`` from one graph's weighted arcs, where ``order`` is the hash of ``src``."""
    nodes, first_indices, src = np.unique(
        graph["src"], return_index=True, return_inverse=True
    )
    arcs = _Arcs(src, np.searchsorted(nodes, graph["dst"]), graph["weight"])
    node_hashes = graph["order"][first_indices]
    labels = _refine_labels(arcs, _merge_communities(arcs, node_hashes), node_hashes)
    component_labels = block_components(arcs.src, arcs.dst)[1]
    if _length(arcs, labels) >= IMPROVEMENT_FACTOR * _length(arcs, component_labels):
        labels = component_labels
    _, min_node_indices, community_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return {
        "graph": graph["graph"][first_indices],
        "node": nodes,
        "community": nodes[min_node_indices][community_indices],
    }


def _merge_communities(arcs: _Arcs, node_hashes: np.ndarray) -> np.ndarray:
    """Merge communities until none has a larger one as its best merge target, and return each node's label."""
    singleton_labels = labels = np.arange(len(node_hashes))
    while True:
        (src, dst, weight), (exits, volume) = arcs, _community_exits_and_volumes(
            arcs, singleton_labels
        )
        code_lengths = _community_code_length(exits, volume)
        total_exit = exits.sum()
        merged_lengths = _community_code_length(
            exits[src] + exits[dst] - 2 * weight, volume[src] + volume[dst]
        )
        saving = (
            _xlogx(total_exit)
            - _xlogx(total_exit - 2 * weight)
            + code_lengths[src]
            + code_lengths[dst]
            - merged_lengths
        )
        best = _best_row_per_group(
            src,
            (src != dst) & (saving > SAVING_TOLERANCE * volume.sum()),
            saving,
            node_hashes[src] ^ node_hashes[dst],
            dst,
        )
        node, target = src[best], dst[best]
        is_target_larger = np.where(
            volume[node] == volume[target],
            node_hashes[node] < node_hashes[target],
            volume[node] < volume[target],
        )
        if not is_target_larger.any():
            return labels
        label_map = _apply_moves(
            singleton_labels, node[is_target_larger], target[is_target_larger]
        )
        arcs = _aggregate_arcs(label_map[src], label_map[dst], weight)
        labels = label_map[labels]


def _refine_labels(
    arcs: _Arcs, labels: np.ndarray, node_hashes: np.ndarray
) -> np.ndarray:
    """Move nodes between communities until no single move reduces the code length, and return the labels."""
    (node, target, saving), code_length, sample_fraction = (
        _compute_best_moves(arcs, labels),
        _length(arcs, labels),
        1.0,
    )
    for sweep in itertools.count():
        if not len(node):
            return labels
        best = np.lexsort((node, saving))[-1]
        increases_label = labels[node] < target
        is_sampled = (
            node_hashes[node].astype(np.uint64) << hash_bit_offset(sweep) >> 11
        ) / 2**53 < sample_fraction
        should_move = (node == node[best]) | (
            is_sampled & (increases_label == increases_label[best])
        )
        candidate_labels = _apply_moves(labels, node[should_move], target[should_move])
        if (
            candidate_length := _length(arcs, candidate_labels)
        ) < IMPROVEMENT_FACTOR * code_length:
            labels, (node, target, saving), code_length, sample_fraction = (
                candidate_labels,
                _compute_best_moves(arcs, candidate_labels),
                candidate_length,
                1.0,
            )
        else:
            sample_fraction /= 2


def _compute_best_moves(
    arcs: _Arcs, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes that can reduce the code length by moving, with their best target communities and savings."""
    node, target, weight = _aggregate_arcs(arcs.src, labels[arcs.dst], arcs.weight)
    current, (exits, volume) = labels[node], _community_exits_and_volumes(arcs, labels)
    node_volume, node_exit = (
        np.bincount(node, weights)[node]
        for weights in (weight, weight * (current != target))
    )
    current_exit_delta = node_volume - 2 * node_exit
    target_exit_delta = node_volume - 2 * weight
    code_lengths = _community_code_length(exits, volume)
    total_exit = exits.sum()
    saving = (
        _xlogx(total_exit)
        - _xlogx(total_exit + current_exit_delta + target_exit_delta)
        + code_lengths[current]
        + code_lengths[target]
    )
    saving -= _community_code_length(
        exits[current] + current_exit_delta, volume[current] - node_volume
    )
    saving -= _community_code_length(
        exits[target] + target_exit_delta, volume[target] + node_volume
    )
    best = _best_row_per_group(
        node,
        (current != target) & (saving > SAVING_TOLERANCE * volume.sum()),
        saving,
        target,
    )
    return node[best], target[best], saving[best].astype(np.float32)


def _best_row_per_group(
    group_ids: np.ndarray,
    is_eligible: np.ndarray,
    saving: np.ndarray,
    *tie_breakers: np.ndarray,
) -> np.ndarray:
    """Return the index of each group's eligible row with the highest saving, compared at float32 precision."""
    indices = np.flatnonzero(is_eligible)
    indices = indices[
        np.lexsort(
            [
                key[indices]
                for key in (
                    *reversed(tie_breakers),
                    saving.astype(np.float32),
                    group_ids,
                )
            ]
        )
    ]
    return indices[np.diff(group_ids[indices], append=-1) != 0]


def _apply_moves(
    labels: np.ndarray, nodes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    labels = labels.copy()
    labels[nodes] = targets
    return labels


def _aggregate_arcs(src: np.ndarray, dst: np.ndarray, weight: np.ndarray) -> _Arcs:
    stride = dst.max() + 1
    pair_keys, pair_indices = np.unique(src * stride + dst, return_inverse=True)
    return _Arcs(*np.divmod(pair_keys, stride), np.bincount(pair_indices, weight))


def _community_exits_and_volumes(
    arcs: _Arcs, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each community's exit weight (arcs to other communities) and volume (total arc weight)."""
    src_labels = labels[arcs.src]
    exit_weights = arcs.weight * (src_labels != labels[arcs.dst])
    return np.bincount(src_labels, exit_weights, len(labels)), np.bincount(
        src_labels, arcs.weight, len(labels)
    )


def _length(arcs: _Arcs, labels: np.ndarray) -> float:
    exits, volume = _community_exits_and_volumes(arcs, labels)
    return _xlogx(exits.sum()) + _community_code_length(exits, volume).sum()


def _community_code_length(exits: np.ndarray, volume: np.ndarray) -> np.ndarray:
    return _xlogx(exits + volume) - 2 * _xlogx(exits)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))
