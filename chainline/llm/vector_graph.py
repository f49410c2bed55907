"""A hierarchical navigable small-world graph over the vectors of one shard.

Vectors enter in random order, and each links to near ones that came before it and
lie in different directions.  The first sixteenth of them also forms a graph of its
own, as does the first sixteenth of those, and a search descends through these
layers.  Searches run for many queries in step, with one beam each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LAYER_SHARE = 16
LINKS, CHOICES, CANDIDATES = 32, 8, 32
#: Queries that search in step, and beam entries that each follows at once.
QUERIES_IN_STEP, FOLLOWED = 256, 4


@dataclass
class Graph:
    """Unit vectors and, for each layer from the widest, every node's links (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _choose(vectors: np.ndarray, candidates: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first, up to ``CHOICES`` that are nearer to it than to those chosen."""
    between = np.einsum("ikd,ijd->ikj", vectors[candidates], vectors[candidates])
    chosen = np.zeros(candidates.shape, dtype=bool)
    for k in range(candidates.shape[1]):
        blocked = (chosen & (between[:, k] > similar[:, k, None])).any(axis=1)
        chosen[:, k] = ~blocked & (similar[:, k] > -2) & (chosen.sum(axis=1) < CHOICES)
    return chosen


def build_layer(vectors: np.ndarray) -> np.ndarray:
    """Links among all given vectors, in the order in which they enter."""
    count = len(vectors)
    links = np.full((count, LINKS), -1, dtype=np.int32)
    degree = np.zeros(count, dtype=np.int64)
    for at in range(1, count, 512):
        block = np.arange(at, min(at + 512, count))
        similar = vectors[block] @ vectors[:block[-1]].T
        similar[np.arange(block[-1])[None, :] >= block[:, None]] = -3  # not there yet
        width = min(CANDIDATES, similar.shape[1])
        nearest = np.argpartition(-similar, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(similar, nearest, axis=1)
        order = np.argsort(-near, axis=1, kind="stable")
        nearest, near = np.take_along_axis(nearest, order, axis=1), np.take_along_axis(near, order, axis=1)
        chosen = _choose(vectors, nearest, near)
        for row, node in enumerate(block):
            known = False
            for other in nearest[row, chosen[row]]:
                if degree[node] < LINKS:
                    links[node, degree[node]] = other
                    degree[node] += 1
                if degree[other] < LINKS:
                    links[other, degree[other]] = node
                    degree[other] += 1
                    known = True
            if not known:  # all are full: the nearest node with room leads here
                room = np.flatnonzero(degree[:node] < LINKS)
                other = room[np.argmax(similar[row, room])]
                links[other, degree[other]] = node
                degree[other] += 1
    return links


def build_graph(vectors: np.ndarray) -> Graph:
    """The graph of unit vectors that come in random order."""
    layers, size = [], len(vectors)
    while True:
        layers.append(build_layer(vectors[:size]))
        if size <= LAYER_SHARE * 4:
            return Graph(vectors, layers)
        size //= LAYER_SHARE


def _search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                  beam: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), dtype=bool)  # the last column stands for no link
    seen[:, -1] = True
    nodes = np.full((len(queries), beam), -1, dtype=np.int32)
    similar = np.full((len(queries), beam), -2, dtype=np.float32)
    width = min(beam, entries.shape[1])
    nodes[:, :width] = entries[:, :width]
    similar[:, :width] = np.where(nodes[:, :width] >= 0, np.einsum("ijd,id->ij", vectors[nodes[:, :width]], queries), -2)
    seen[rows, nodes] = True
    followed = similar <= -2
    while not followed.all():
        waiting = np.where(followed, -3, similar)
        step = min(FOLLOWED, beam)
        picked = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        ready = np.take_along_axis(waiting, picked, axis=1) > -2
        np.put_along_axis(followed, picked, True, axis=1)
        reached = np.where(ready[:, :, None], links[np.take_along_axis(nodes, picked, axis=1)], -1).reshape(len(queries), -1)
        fresh = ~seen[rows, reached]
        seen[rows, reached] = True
        query, place = np.nonzero(fresh)
        found = np.full(reached.shape, -2, dtype=np.float32)
        found[query, place] = np.einsum("id,id->i", vectors[reached[query, place]], queries[query])
        nodes = np.concatenate([nodes, reached], axis=1)
        similar = np.concatenate([similar, found], axis=1)
        followed = np.concatenate([followed, found <= -2], axis=1)
        best = np.argpartition(-similar, beam - 1, axis=1)[:, :beam]
        nodes, similar, followed = (np.take_along_axis(x, best, axis=1) for x in (nodes, similar, followed))
    return nodes, similar


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query up to ``beam`` near nodes and their cosines, in no order; -1 and -2 fill the rest.

    A node may come twice if the descent and the links both lead to it.
    """
    all_nodes, all_similar = [], []
    for at in range(0, len(queries), QUERIES_IN_STEP):
        block = queries[at:at + QUERIES_IN_STEP]
        nodes = np.zeros((len(block), 1), dtype=np.int32)
        for links in reversed(graph.layers[1:]):
            nodes, similar = _search_layer(graph.vectors, links, block, nodes, 8)
            nodes = np.take_along_axis(nodes, np.argsort(-similar, axis=1), axis=1)
        nodes, similar = _search_layer(graph.vectors, graph.layers[0], block, nodes, beam)
        all_nodes.append(nodes)
        all_similar.append(similar)
    return np.concatenate(all_nodes), np.concatenate(all_similar)


def audited_beam(graph: Graph, least: float, recall: float = 0.98, beam: int = 32, probes: int = 256) -> int:
    """The beam width that finds vectors from queries as far away as a link may be.

    Every probe is a stored vector turned away until its cosine is ``least``.  The beam
    doubles until the share of probes that lead back to their vector is ``recall``, or it
    covers all vectors.
    """
    rng = np.random.default_rng(len(graph.vectors))
    chosen = rng.integers(0, len(graph.vectors), probes)
    origin = graph.vectors[chosen]
    away = rng.standard_normal(origin.shape)
    away -= (away * origin).sum(axis=1, keepdims=True) * origin
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    queries = (least * origin + np.sqrt(1 - least**2) * away).astype(np.float32)
    while beam < len(graph.vectors):
        nodes, similar = search(graph, queries, beam)
        full = similar.min(axis=1) >= least  # so many links that one may be missing; the search widens for those
        if ((nodes == chosen[:, None]).any(axis=1) | full).mean() >= recall:
            return beam
        beam *= 2
    return max(beam, 1)
