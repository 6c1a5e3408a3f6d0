"""A robust-pruned neighbour graph over one task's vectors, and range search in it.

The vectors are dealt to overlapping clusters.  Inside a cluster every vector
keeps the near neighbours that no kept neighbour shields; the clusters' lists
are united, with each edge in both directions.  A search starts at the
clusters' medoids, always expands the best vectors seen so far, and once it
reaches the wanted range goes on through everything in and shortly below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loopsense.llm.words import ragged

CLUSTER = 256
OVERLAP = 2
CANDIDATES = 32
# Members drawn at random, beside the nearest, for edges that lead out of a tight group.
DRAWN = 16
# A kept neighbour shields what is this many times nearer to it than to the vector itself.
SHIELD = 1.2
BEAM = 12
# How far below the range a search still goes on, in cosine.
SLACK = 0.06
_QUERIES = 256


@dataclass(frozen=True)
class Graph:
    vectors: np.ndarray
    first: np.ndarray
    count: np.ndarray
    neighbour: np.ndarray
    medoids: np.ndarray


def _pruned_edges(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Edges (from, to) inside one cluster after robust pruning."""
    own = vectors[members]
    cosine = own @ own.T
    np.fill_diagonal(cosine, -2)
    width = min(CANDIDATES, len(members) - 1)
    if width <= 0:
        return np.zeros((0, 2), np.int64)
    near = np.argpartition(-cosine, width - 1, axis=1)[:, :width]
    drawn = np.random.default_rng(len(members)).integers(len(members), size=(len(members), DRAWN))
    near = np.concatenate([near, drawn], axis=1)  # a member drawn twice shields itself
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, axis=1), axis=1), axis=1)
    far = 1 - np.take_along_axis(cosine, near, axis=1)
    between = 1 - cosine[near[:, :, None], near[:, None, :]]
    kept = np.zeros_like(near, dtype=bool)
    for k in range(near.shape[1]):
        kept[:, k] = ~(kept[:, :k] & (SHIELD * between[:, :k, k] <= far[:, k : k + 1])).any(axis=1)
    at, k = np.nonzero(kept)
    return np.stack([members[at], members[near[at, k]]], axis=1)


def build(vectors: np.ndarray) -> Graph:
    """The graph of unit vectors; the clusters are the same for the same vectors in the same order."""
    n = len(vectors)
    centres = vectors[np.random.default_rng(n).choice(n, -(-n // CLUSTER), replace=False)]
    to_centre = vectors @ centres.T
    nearest = np.argsort(-to_centre, axis=1)[:, :OVERLAP]
    edges, medoids = [], []
    for c in range(len(centres)):
        members = np.flatnonzero((nearest == c).any(axis=1))
        if not len(members):
            continue
        medoids.append(members[np.argmax(vectors[members] @ vectors[members].mean(axis=0))])
        # A cluster of near copies may be far larger than planned: it is linked in blocks that share their first member.
        for k in range(0, len(members), 4 * CLUSTER):
            edges.append(_pruned_edges(vectors, np.union1d(members[:1], members[k : k + 4 * CLUSTER])))
    both = np.concatenate(edges)
    both = np.unique(np.concatenate([both, both[:, ::-1]]), axis=0)
    first = np.searchsorted(both[:, 0], np.arange(n))
    return Graph(vectors, first, np.searchsorted(both[:, 0], np.arange(n), side="right") - first, both[:, 1], np.unique(medoids))


def within_range(graph: Graph, queries: np.ndarray, least: float):
    """For blocks of query positions: pairs (query, found) whose cosine is ``least`` or more, the query itself left out."""
    vectors = graph.vectors
    n = len(vectors)
    for at in range(0, len(queries), _QUERIES):
        block = queries[at : at + _QUERIES]
        cosine = np.full((len(block), n), -2.0, dtype=np.float32)
        done = np.zeros((len(block), n), dtype=bool)
        cosine[:, graph.medoids] = vectors[block] @ vectors[graph.medoids].T
        while True:
            bound = np.partition(cosine, -min(BEAM, n), axis=1)[:, -min(BEAM, n)]
            bound = np.minimum(np.maximum(bound, -1.5), least - SLACK)
            query, node = np.nonzero((cosine >= bound[:, None]) & ~done)
            if not len(query):
                break
            done[query, node] = True
            count = graph.count[node]
            pairs = np.unique(np.repeat(query, count) * n + graph.neighbour[ragged(graph.first[node], count)])
            query, node = np.divmod(pairs, n)
            new = cosine[query, node] == -2
            query, node = query[new], node[new]
            for k in range(0, len(query), 1 << 17):
                q, m = query[k : k + (1 << 17)], node[k : k + (1 << 17)]
                cosine[q, m] = np.einsum("ij,ij->i", vectors[block[q]], vectors[m])
        query, node = np.nonzero(cosine >= least - 1e-4)
        query = block[query]
        yield query[query != node], node[query != node]
