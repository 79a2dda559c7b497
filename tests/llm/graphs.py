"""Brute-force reference implementation of connected components."""

from collections.abc import Callable, Sequence
from itertools import combinations


def label_connected_components(nodes: Sequence, has_edge: Callable) -> list[int]:
    """Label each node with the lowest index in its connected component."""
    labels = list(range(len(nodes)))
    for left, right in combinations(range(len(nodes)), 2):
        if labels[left] != labels[right] and has_edge(nodes[left], nodes[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def min_component_ids(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's component, or ``None`` if there is none."""
    min_id_by_label = {}
    for node_id, label in sorted(
        pair for pair in zip(ids, labels) if pair[0] is not None
    ):
        min_id_by_label.setdefault(label, node_id)
    return [min_id_by_label.get(label) for label in labels]
