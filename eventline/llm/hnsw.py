"""A hierarchical navigable small-world graph in flat arrays.

All layers share one numbering of the vectors: layer ``l`` links the first
``n / width**l`` of them (in random order), so it is a plain matrix of neighbour
numbers, -1 where a node has fewer. Vectors are inserted and searched many at a
time, with the same array operations for all of them.

Nearness is the largest inner product. One more coordinate brings all stored
vectors to the same length; then the largest inner product also means the
smallest distance, and links between neighbours lead towards a query.
"""

from __future__ import annotations

import numpy as np

_BATCH = 512


class Hnsw:
    """``layers[0]`` holds all vectors; later ones are ever smaller."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        self.points = np.column_stack([vectors, rest]).astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, beam: int = 64) -> Hnsw:
        """``vectors`` in random order; ``links``: neighbours of a node (twice as
        many in the lowest layer); ``beam``: candidates kept while linking."""
        index = cls(vectors, [])
        sizes = [len(vectors)]
        while sizes[-1] > 2 * links:
            sizes.append(sizes[-1] // links)
        for size in reversed(sizes):
            width = 2 * links if size == sizes[0] else links
            index.layers.insert(0, np.full((size, width), -1, dtype=np.int32))
            for start in range(0, size, _BATCH):
                index._insert(np.arange(start, min(start + _BATCH, size)), beam)
        return index

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` near nodes of each query, nearest first, and their inner
        products; -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        found = [
            self._descend(queries[i : i + _BATCH], beam, 0) for i in range(0, len(queries), _BATCH)
        ]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _descend(self, queries: np.ndarray, beam: int, to: int) -> tuple[np.ndarray, np.ndarray]:
        """Search from the top layer down to layer ``to``."""
        nodes = np.zeros((len(queries), 1), dtype=np.int32)
        for layer in range(len(self.layers) - 1, to - 1, -1):
            nodes, near = self._walk(queries, nodes, beam if layer == to else 4, layer)
        return nodes, near

    def _walk(self, queries, entries, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search within a layer: look at the neighbours of the nearest
        nodes found so far until those of all kept nodes have been looked at."""
        graph = self.layers[layer]
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(graph) + 1), dtype=bool)
        seen[:, -1] = True  # stands for "no neighbour"
        nodes = np.full((len(queries), beam), -1, dtype=np.int32)
        near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
        entries = entries[:, :beam]
        nodes[:, : entries.shape[1]] = entries
        near[:, : entries.shape[1]] = np.where(entries < 0, -np.inf, self._near(queries, entries))
        seen[rows, entries] = True
        opened = nodes < 0
        active = np.arange(len(queries))
        while len(active):
            best = np.argsort(np.where(opened[active], np.inf, -near[active]), axis=1)[:, :4]
            at = active[:, None]
            look = np.where(opened[at, best], -1, nodes[at, best])
            opened[at, best] = True
            around = np.where(look[:, :, None] < 0, -1, graph[look]).reshape(len(active), -1)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around[seen[at, around]] = -1
            seen[at, around] = True
            new = np.where(around < 0, -np.inf, self._near(queries[active], around))
            all_near = np.concatenate([near[active], new], axis=1)
            all_nodes = np.concatenate([nodes[active], around], axis=1)
            all_open = np.concatenate([opened[active], around < 0], axis=1)
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, keep, 1)
            nodes[active] = np.take_along_axis(all_nodes, keep, 1)
            opened[active] = np.take_along_axis(all_open, keep, 1)
            active = active[~opened[active].all(axis=1)]
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)

    def _near(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.points[nodes] @ queries[:, :, None])[:, :, 0]

    def _insert(self, new: np.ndarray, beam: int) -> None:
        """Link nodes ``new`` with near ones, in the lowest layer so far, among the
        earlier nodes and each other."""
        points, graph = self.points[new], self.layers[0]
        among = points @ points.T
        np.fill_diagonal(among, -np.inf)
        own = np.argsort(-among, axis=1)[:, :beam]
        nodes, near = new[own], np.take_along_axis(among, own, 1)
        nodes[np.isinf(near)] = -1
        if new[0]:
            found, found_near = self._descend(points, beam, 0)
            nodes = np.concatenate([nodes, found], axis=1)
            near = np.concatenate([near, found_near], axis=1)
            order = np.argsort(-near, axis=1)[:, : 2 * beam]
            nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        graph[new] = self._spread(new, nodes, near, graph.shape[1] // 2)
        self._link_back(new, graph)

    def _link_back(self, new: np.ndarray, graph: np.ndarray) -> None:
        """Add the links of ``new`` in the other direction; a full node keeps its
        best ones."""
        width = graph.shape[1]
        to = graph[new].ravel()
        source = np.repeat(new, width)[to >= 0]
        to = to[to >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.points[source], self.points[to]), to))
        to, source = to[order], source[order]
        targets, first = np.unique(to, return_index=True)
        rank = np.arange(len(to)) - np.repeat(first, np.diff([*first, len(to)]))
        to, source, rank = (x[rank < 2 * width] for x in (to, source, rank))
        lists = np.full((len(targets), 3 * width), -1, dtype=np.int32)
        lists[:, :width] = graph[targets]
        lists[np.searchsorted(targets, to), width + rank] = source
        lists = np.sort(lists, axis=1)
        lists[:, 1:][lists[:, 1:] == lists[:, :-1]] = -1
        lists = -np.sort(-lists, axis=1)
        full = lists[:, width] >= 0
        graph[targets[~full]] = lists[~full, :width]
        lists, targets = lists[full], targets[full]
        for i in range(0, len(targets), _BATCH):
            nodes, some = lists[i : i + _BATCH], targets[i : i + _BATCH]
            near = np.where(nodes < 0, -np.inf, self._near(self.points[some], nodes))
            order = np.argsort(-near, axis=1)
            nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
            graph[some] = self._spread(some, nodes, near, width)

    def _spread(self, owners, nodes: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """``count`` of the candidates (nearest first) in different directions: one
        is passed over at first if it is nearer to a chosen one than to the owner."""
        points = self.points[nodes]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(nodes.shape, dtype=bool)
        for i in range(nodes.shape[1]):
            blocked = (chosen & (between[:, i] > near[:, i, None])).any(axis=1)
            chosen[:, i] = ~blocked & (nodes[:, i] >= 0) & (chosen.sum(axis=1) < count)
        order = np.argsort(~chosen * 2 + (nodes < 0), axis=1, kind="stable")[:, :count]
        out = np.full((len(owners), self.layers[0].shape[1]), -1, dtype=np.int32)
        out[:, : order.shape[1]] = np.take_along_axis(nodes, order, 1)
        return out
