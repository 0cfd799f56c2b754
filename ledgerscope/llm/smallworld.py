"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Many searches walk the graph at once, one step of all of them at a time, so
every step is a few array operations.
"""

from __future__ import annotations

import io

import numpy as np

#: Links that a new node makes, and most links of a node.
LINKS, MOST_LINKS = 10, 20
#: Nodes of a level for each node of the next one.
FANOUT = 24
#: Width of the beam when a graph is built, and at first when it is searched.
BUILD_BEAM, FIRST_BEAM = 32, 24
#: Searches that walk together.
TOGETHER = 512


class Graph:
    """levels[0] holds all nodes; levels[k] is (nodes, links), links being -1 where a node has fewer."""

    def __init__(self, vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], beam: int = FIRST_BEAM):
        self.vectors, self.levels, self.beam = vectors, levels, beam

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, beam=self.beam, **{f"{kind}{k}": x for k, level in enumerate(self.levels) for kind, x in zip("nl", level, strict=True)})
        return out.getvalue()

    @staticmethod
    def load(data: bytes, vectors: np.ndarray) -> Graph:
        parts = np.load(io.BytesIO(data))
        return Graph(vectors, [(parts[f"n{k}"], parts[f"l{k}"]) for k in range(len(parts) // 2)], int(parts["beam"]))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes nearest to each query and their cosines, best first; -1 where fewer were found."""
        found = [self._search(queries[i : i + TOGETHER], beam) for i in range(0, len(queries), TOGETHER)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.zeros((len(queries), 1), np.int64)  # places in the top level
        for k in range(len(self.levels) - 1, -1, -1):
            nodes, links = self.levels[k]
            places, cosines = _walk(self.vectors[nodes], links, queries, start, beam if k == 0 else 4)
            if k:
                start = np.searchsorted(self.levels[k - 1][0], nodes[np.maximum(places[:, :4], 0)])
        return np.where(places >= 0, nodes[np.maximum(places, 0)], -1), cosines


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search on one level; the `beam` best places of each query."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for no node
    seen[:, -1] = True
    best = np.full((n, beam), -1)
    cosine, open_ = np.full((n, beam), -2.0, np.float32), np.zeros((n, beam), bool)
    new = start
    active = np.arange(n)
    while len(active):
        own = rows[: len(active)]
        first = np.sort(new, 1)
        first[:, 1:][first[:, 1:] == first[:, :-1]] = -1
        fresh = ~seen[active[:, None], first]
        seen[active[:, None], first] = True
        closeness = np.einsum("qd,qkd->qk", queries[active], vectors[first])
        closeness[~fresh] = -2.0
        all_places = np.concatenate([best[active], np.where(fresh, first, -1)], 1)
        all_cosines = np.concatenate([cosine[active], closeness], 1)
        all_open = np.concatenate([open_[active], fresh], 1)
        order = np.argsort(-all_cosines, 1, kind="stable")[:, :beam]
        best[active], cosine[active], now_open = all_places[own, order], all_cosines[own, order], all_open[own, order]
        # Open the links of the two best places not opened yet.
        turn = np.argsort(~now_open, 1, kind="stable")[:, :2]
        chosen = now_open[own, turn]
        places = np.where(chosen, best[active][own, turn], 0)
        now_open[own, turn] = False
        open_[active] = now_open
        new = np.where(chosen[:, :, None], links[places], -1).reshape(len(active), -1)
        going = chosen.any(1)
        active, new = active[going], new[going]
    return best, cosine


def _spread(vectors: np.ndarray, own: np.ndarray, places: np.ndarray, cosines: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates (best first), those nearer to it than to any chosen before; then the best of the rest."""
    n = len(own)
    chosen, count = np.full((n, most), -1), np.zeros(n, np.int64)
    taken = np.zeros(places.shape, bool)
    for k in range(places.shape[1]):
        valid = (places[:, k] >= 0) & (places[:, k] != own) & (count < most)
        to_chosen = np.einsum("qd,qkd->qk", vectors[places[:, k]], vectors[chosen])
        to_chosen[chosen < 0] = -2.0
        good = valid & (to_chosen.max(1) < cosines[:, k])
        chosen[good, count[good]] = places[good, k]
        taken[good, k] = True
        count += good
    for k in range(places.shape[1]):
        more = (places[:, k] >= 0) & (places[:, k] != own) & ~taken[:, k] & (count < most)
        chosen[more, count[more]] = places[more, k]
        count += more
    return chosen


def _level(vectors: np.ndarray) -> np.ndarray:
    """The links of one level, nodes being added in growing batches."""
    n = len(vectors)
    links = np.full((n, MOST_LINKS), -1)
    done = 0
    while done < n:
        batch = np.arange(done, min(n, done + min(TOGETHER, max(64, done))))
        inside = vectors[batch] @ vectors[batch].T
        np.fill_diagonal(inside, -2.0)
        near = np.argsort(-inside, 1, kind="stable")[:, :BUILD_BEAM]
        places, cosines = batch[near], np.take_along_axis(inside, near, 1)
        if done:
            start = np.tile(np.linspace(0, done - 1, 4).astype(np.int64), (len(batch), 1))
            old, old_cosines = _walk(vectors[:done], links[:done], vectors[batch], start, BUILD_BEAM)
            places, cosines = np.concatenate([places, old], 1), np.concatenate([cosines, old_cosines], 1)
            order = np.argsort(-cosines, 1, kind="stable")
            places, cosines = np.take_along_axis(places, order, 1), np.take_along_axis(cosines, order, 1)
        made = _spread(vectors, batch, places, cosines, LINKS)
        links[batch, :LINKS] = made
        # Link back; a node with too many links keeps a spread of them.
        a, b = np.repeat(batch, LINKS), made.ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.argsort(b, kind="stable")
        a, b = a[order], b[order]
        targets, first = np.unique(b, return_index=True)
        width = np.diff(np.append(first, len(b)))
        back = np.full((len(targets), int(width.max(initial=0))), -1)
        back[np.repeat(np.arange(len(targets)), width), np.arange(len(b)) - np.repeat(first, width)] = a
        for i in range(0, len(targets), TOGETHER):
            own = targets[i : i + TOGETHER]
            both = np.sort(np.concatenate([links[own], back[i : i + TOGETHER]], 1), 1)[:, ::-1].copy()
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            closeness = np.einsum("qd,qkd->qk", vectors[own], vectors[both])
            closeness[both < 0] = -2.0
            order = np.argsort(-closeness, 1, kind="stable")
            both, closeness = np.take_along_axis(both, order, 1), np.take_along_axis(closeness, order, 1)
            # Of a popular node's many candidates, the nearest ones are enough to choose from.
            links[own] = _spread(vectors, own, both[:, : 3 * MOST_LINKS], closeness[:, : 3 * MOST_LINKS], MOST_LINKS)
        done = int(batch[-1]) + 1
    return links


def build(vectors: np.ndarray, threshold: float, seed: int = 1) -> Graph:
    """A graph over unit vectors whose beam is wide enough to find neighbours at the threshold.

    The audit turns some of the vectors until their cosine with the original
    is the threshold, and searches for the originals. The beam is doubled
    until all of them are found or it is as wide as the graph.
    """
    vectors = vectors.astype(np.float32)
    random = np.random.default_rng(seed)
    nodes, levels = np.arange(len(vectors)), []
    while True:
        levels.append((nodes, _level(vectors[nodes])))
        if len(nodes) <= 2 * FANOUT:
            break
        nodes = np.sort(random.choice(nodes, len(nodes) // FANOUT, replace=False))
    graph = Graph(vectors, levels)
    audited = random.choice(len(vectors), min(len(vectors), 2 * TOGETHER), replace=False)
    side = random.normal(size=(len(audited), vectors.shape[1]))
    side -= (side * vectors[audited]).sum(1, keepdims=True) * vectors[audited]
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    turned = (threshold * vectors[audited] + np.sqrt(1 - threshold**2) * side).astype(np.float32)
    reach = (turned * vectors[audited]).sum(1) - 1e-5
    while graph.beam < len(vectors):
        # A nearer neighbour may crowd out the original only if the whole beam is as near.
        found, cosines = graph.search(turned, graph.beam)
        if ((found == audited[:, None]).any(1) | (cosines[:, -1] >= reach)).all():
            break
        graph.beam *= 2
    return graph


def neighbours(graph: Graph, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) whose cosine is about the threshold or more.

    While a query's whole beam is that near, there may be more, and its beam
    is doubled. A beam as wide as a quarter of the graph becomes a comparison
    with every node.
    """
    left, beam, found = np.arange(len(queries)), graph.beam, []
    queries = queries.astype(np.float32)
    while len(left) and 4 * beam < len(graph.vectors):
        nodes, cosines = graph.search(queries[left], beam)
        full = cosines[:, -1] >= threshold
        near = (cosines >= threshold) & ~full[:, None]
        found.append((np.repeat(left, near.sum(1)), nodes[near]))
        left, beam = left[full], beam * 2
    for i in range(0, len(left), TOGETHER):
        q, node = np.nonzero(queries[left[i : i + TOGETHER]] @ graph.vectors.T >= threshold)
        found.append((left[i : i + TOGETHER][q], node))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
