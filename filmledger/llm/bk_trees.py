"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each edge is labelled with the Hamming distance from the parent to every node in the child's
subtree. A tree is stored as two arrays: its nodes, root first, and each node's *slot*, encoded as
``parent * 65 + edge``. A batch of trees is passed as concatenated arrays plus per-tree offsets.
"""

import numpy as np

from filmledger.llm.arrays import concat_ranges

_EDGES_PER_NODE = 65
_ROOT = -1


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the trees level by level and return the same slots as sequential insertion would."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    slots = np.full(len(nodes), _ROOT)
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    parents = roots[pending]
    while pending.size:
        target_slots = parents * _EDGES_PER_NODE + np.bitwise_count(
            nodes[pending] ^ nodes[parents]
        )
        unique_slots, first_idx, inverse = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        slots[children] = unique_slots - roots[children] * _EDGES_PER_NODE
        is_unplaced = pending != children[inverse]
        pending = pending[is_unplaced]
        parents = children[inverse][is_unplaced]
    return slots


def search_trees(
    nodes: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    probe_tree_ids: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search each probe's tree and return the pairs within ``radius`` as two fingerprint arrays.

    At a node with distance d, only edges d - radius through d + radius can lead to a match.
    """
    children = np.flatnonzero(slots != _ROOT)
    batch_slots = (slots + np.repeat(offsets[:-1], np.diff(offsets)) * _EDGES_PER_NODE)[
        children
    ]
    order = np.argsort(batch_slots)
    children = children[order]
    batch_slots = batch_slots[order]

    node_idx = offsets[probe_tree_ids]
    matches = [(probes[:0], nodes[:0])]
    while probes.size:
        distances = np.bitwise_count(probes ^ nodes[node_idx]).astype(np.int64)
        is_match = distances <= radius
        matches.append((probes[is_match], nodes[node_idx[is_match]]))
        min_slots = node_idx * _EDGES_PER_NODE + np.maximum(distances - radius, 0)
        max_slots = node_idx * _EDGES_PER_NODE + np.minimum(
            distances + radius, _EDGES_PER_NODE - 1
        )
        starts = np.searchsorted(batch_slots, min_slots)
        child_counts = np.searchsorted(batch_slots, max_slots, "right") - starts
        probes = np.repeat(probes, child_counts)
        node_idx = children[concat_ranges(starts, child_counts)]
    matched_probes, matched_nodes = zip(*matches)
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)


def label_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of an edge list and the minimum vertex of each one's connected component."""
    vertices, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    labels = np.arange(len(vertices))
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != (next_labels := labels[labels])).any():
            labels = next_labels
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return vertices, vertices[labels]
