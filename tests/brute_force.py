"""Brute-force reference implementations in plain Python, for lists of (src, dst) edges."""

from collections import Counter
from itertools import count


def degrees(edges):
    return Counter(vertex for edge in edges for vertex in edge)


def induced_edges(edges, ids):
    return [(src, dst) for src, dst in edges if src in ids and dst in ids]


def removal_order(edges, k, pinned=()):
    """Map each endpoint to (the peeling step that removes it or None, its degree at that step)."""
    remaining, order = set(degrees(edges)), {}
    for step in count(1):
        degree = degrees(induced_edges(edges, remaining))
        to_remove = {
            vertex
            for vertex in remaining
            if degree[vertex] < k and vertex not in pinned
        }
        if not to_remove:
            return order | {vertex: (None, degree[vertex]) for vertex in remaining}
        order |= {vertex: (step, degree[vertex]) for vertex in to_remove}
        remaining -= to_remove


def core(edges, k, pinned=()):
    """Map each k-core vertex to its degree within the core."""
    order = removal_order(edges, k, pinned)
    return {vertex: degree for vertex, (step, degree) in order.items() if step is None}


def core_numbers(edges):
    coreness = {}
    for k in count(1):
        if not (members := core(edges, k)):
            return coreness
        coreness |= dict.fromkeys(members, k)
        edges = induced_edges(edges, members)


def distances(edges, sources):
    """Map each reachable vertex to its shortest-path distance from the nearest source."""
    visited = dict.fromkeys(sources, 0)
    for hops in count(1):
        neighbourhood = {
            vertex for edge in edges if visited.keys() & edge for vertex in edge
        }
        if neighbourhood <= visited.keys():
            return visited
        visited = dict.fromkeys(neighbourhood, hops) | visited


def components(edges, vertices=()):
    labels = {}
    for vertex in sorted({*degrees(edges), *vertices}):
        if vertex not in labels:
            labels |= dict.fromkeys(distances(edges, [vertex]), vertex)
    return labels


def largest_core(edges, k):
    """Map each vertex in the k-core's largest component to its degree within the core."""
    members = core(edges, k)
    labels = components(induced_edges(edges, members))
    sizes = Counter(labels.values())
    largest = min(sizes, key=lambda label: (-sizes[label], label), default=None)
    return {
        vertex: degree
        for vertex, degree in members.items()
        if labels[vertex] == largest
    }


def roc_area(scores, labels):
    """Return ROC AUC: the share of (positive, negative) pairs ranked correctly. Ties count half."""
    positives = Counter(score for score, label in zip(scores, labels) if label)
    negatives = Counter(score for score, label in zip(scores, labels) if not label)
    concordant_pairs = sum(
        n_pos * n_neg * ((pos_score > neg_score) + (pos_score == neg_score) / 2)
        for pos_score, n_pos in positives.items()
        for neg_score, n_neg in negatives.items()
    )
    return concordant_pairs / (positives.total() * negatives.total())
