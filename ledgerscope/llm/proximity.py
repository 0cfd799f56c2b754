"""A directed graph over unit vectors whose links are pruned by relaxed distance, in numpy.

Each new node searches the graph greedily. Of the nodes found it links to the
nearest, leaves out those that lie much nearer to that one than to itself, and
so on. This keeps long links beside short ones, and one flat graph is enough
to get anywhere in few steps. Many searches walk together, one step of all at
a time.

A crowd of near copies would fill a search's beam before it gets any further.
So the first of a crowd leads it: only leaders are nodes of the graph, and a
search compares its query with all followers of the leaders that it finds.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

#: Links of a node, and width of the beam while building.
LINKS, BUILD_BEAM = 24, 40
#: A node is pruned if it is this many times nearer to a chosen one. Above 1, more long links stay.
RELAXED = 1.2
#: Cosine from which a vector follows one that is in the graph.
FOLLOW = 0.95
#: Searches that walk together, nodes where each starts, and pairs of vectors compared at once.
TOGETHER, ENTRIES, PAIRS = 512, 16, 100_000


def beam_search(vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest nodes that each query finds, nearest first, and their cosines; -1 and -2 where there are fewer."""
    n = len(queries)
    nodes, cosines = np.full((n, beam), -1), np.full((n, beam), -2.0, np.float32)
    unopened = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(vectors)), bool)
    going, new = np.arange(n), np.tile(entries, (n, 1))
    while len(going):
        new = np.sort(new, 1)
        fresh = new >= 0
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        fresh &= ~seen[going[:, None], new]
        row, column = np.nonzero(fresh)
        seen[going[row], new[row, column]] = True
        near = np.full(new.shape, -2.0, np.float32)
        near[row, column] = np.einsum("ij,ij->i", queries[going[row]], vectors[new[row, column]])
        merged = np.concatenate([cosines[going], near], 1)
        best = np.argsort(-merged, 1, kind="stable")[:, :beam]
        cosines[going] = np.take_along_axis(merged, best, 1)
        nodes[going] = np.take_along_axis(np.concatenate([nodes[going], np.where(fresh, new, -1)], 1), best, 1)
        still = np.take_along_axis(np.concatenate([unopened[going], fresh], 1), best, 1)
        turn = np.argsort(~still, 1, kind="stable")[:, :2]  # the two nearest that were not opened yet
        open_now = np.take_along_axis(still, turn, 1)
        np.put_along_axis(still, turn, False, 1)
        unopened[going] = still
        opened = np.take_along_axis(nodes[going], turn, 1)
        new = np.where(open_now[:, :, None], links[opened], -1).reshape(len(going), -1)
        on = open_now.any(1)
        going, new = going[on], new[on]
    return nodes, cosines


def _pruned(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to LINKS diverse links for each own node from its row of candidates (-1: none)."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    near = np.einsum("id,ikd->ik", vectors[own], vectors[candidates])
    near[(candidates < 0) | (candidates == own[:, None])] = -2.0
    order = np.argsort(-near, 1, kind="stable")[:, : 4 * LINKS]
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    alive = near > -2.0
    distance = np.sqrt(np.maximum(2 - 2 * near, 0))
    among = vectors[candidates]
    between = np.sqrt(np.maximum(2 - 2 * among @ among.transpose(0, 2, 1), 0))
    rows = np.arange(len(own))
    chosen = np.full((len(own), LINKS), -1)
    for k in range(LINKS):
        first = alive.argmax(1)
        some = alive[rows, first]
        if not some.any():
            break
        chosen[some, k] = candidates[some, first[some]]
        alive &= RELAXED * between[rows, first] > distance
        alive[rows, first] = False
    return chosen


def _link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Let the nodes that `nodes` link to link back, pruned where they get too many links."""
    source, target = np.repeat(nodes, LINKS), links[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    targets, first, width = np.unique(target, return_index=True, return_counts=True)
    # A popular node gets its new links in turns, so that no row of candidates grows long.
    for at in range(0, int(width.max(initial=0)), 4 * LINKS):
        open_ = np.flatnonzero(width > at)
        for i in range(0, len(open_), TOGETHER):
            part = open_[i : i + TOGETHER]
            place = at + np.arange(min(4 * LINKS, int(width[part].max()) - at))
            more = np.where(place < width[part, None], source[np.minimum(first[part, None] + place, len(source) - 1)], -1)
            links[targets[part]] = _pruned(vectors, targets[part], np.concatenate([links[targets[part]], more], 1))


@dataclass
class Index:
    """A searchable shard. Leader i is followed by vectors crowd[first[i]:first[i + 1]], itself included."""

    links: np.ndarray
    leaders: np.ndarray
    crowd: np.ndarray
    first: np.ndarray
    beam: int = BUILD_BEAM

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: value.astype(np.int32) if isinstance(value, np.ndarray) else value for name, value in vars(self).items()})
        return out.getvalue()

    @staticmethod
    def load(data: bytes) -> Index:
        parts = np.load(io.BytesIO(data))
        return Index(*(parts[name] for name in ("links", "leaders", "crowd", "first")), int(parts["beam"]))

    def search(self, vectors: np.ndarray, queries: np.ndarray, k: int, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest vectors found for each query, as (query, vector, cosine), nearest first and then by name.

        vectors: the unit vectors of the shard in double precision.
        """
        graph = vectors[self.leaders].astype(np.float32)
        found = []
        for at in range(0, len(queries), TOGETHER):
            own = queries[at : at + TOGETHER]
            nodes, _ = beam_search(graph, self.links, np.arange(min(ENTRIES, len(graph))), own.astype(np.float32), min(self.beam, len(graph)))
            query, place = np.nonzero(nodes >= 0)
            leader = nodes[query, place]
            width = self.first[leader + 1] - self.first[leader]
            cuts = np.searchsorted(np.cumsum(width), np.arange(PAIRS, width.sum(), PAIRS))
            best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            for part in np.split(np.arange(len(leader)), cuts):
                many = width[part]
                q = np.repeat(query[part], many)
                within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                near = self.crowd[np.repeat(self.first[leader[part]], many) + within]
                best = _nearest(*(np.concatenate(x) for x in zip(best, (q, near, np.einsum("ij,ij->i", own[q], vectors[near])), strict=True)), k, names)
            found.append((best[0] + at, *best[1:]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _nearest(query: np.ndarray, near: np.ndarray, cosine: np.ndarray, k: int, names: np.ndarray) -> list[np.ndarray]:
    """The first k pairs of each query by cosine and name."""
    order = np.lexsort((names[near], -cosine, query))
    query = query[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[keep], near[order][keep], cosine[order][keep]]


def _attach(vectors: np.ndarray, batch: np.ndarray, leaders: np.ndarray, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Whom each vector of a batch follows: a leader found for it, an earlier one of the batch, or itself."""
    follows = np.where(cosines[:, 0] >= FOLLOW, leaders[found[:, 0]], -1) if len(leaders) else np.full(len(batch), -1)
    inside = vectors[batch] @ vectors[batch].T >= FOLLOW
    for i in range(len(batch)):
        if follows[i] < 0:
            follows[inside[i] & (follows < 0)] = batch[i]
            follows[i] = batch[i]
    return follows


def build(vectors: np.ndarray, k: int, recall: float = 0.97, audited: int = TOGETHER) -> Index:
    """An index over unit vectors in double precision.

    Vectors come in random batches that at most double the graph; those of a
    batch also meet each other. An audit then searches for some of them, and
    widens the beam until the share `recall` of the k nearest is found or the
    beam is as wide as the graph.
    """
    exact, vectors = vectors, vectors.astype(np.float32)
    n = len(vectors)
    order = np.random.default_rng(1).permutation(n)
    follows = np.full(n, -1)
    leaders, graph, links, done = np.zeros(n, np.int64), np.zeros_like(vectors), np.full((n, LINKS), -1), 0
    at = 0
    while at < n:
        batch = order[at : at + min(TOGETHER, max(32, at))]
        at += len(batch)
        found, cosines = beam_search(graph[:done], links[:done], np.arange(min(ENTRIES, done)), vectors[batch], BUILD_BEAM) if done else (np.full((len(batch), 1), -1), np.full((len(batch), 1), -2.0))
        follows[batch] = _attach(vectors, batch, leaders[:done], found, cosines)
        new = follows[batch] == batch
        leaders[done : done + new.sum()], graph[done : done + new.sum()] = batch[new], vectors[batch[new]]
        nodes, done = np.arange(done, done + new.sum()), done + int(new.sum())
        if len(nodes):
            near = nodes[np.argsort(-(graph[nodes] @ graph[nodes].T), 1, kind="stable")[:, : LINKS + 1]]
            links[nodes] = _pruned(graph, nodes, np.concatenate([found[new], near], 1))
            _link_back(graph, links, nodes)
    place = np.full(n, -1)
    place[leaders[:done]] = np.arange(done)
    crowd = np.argsort(place[follows], kind="stable")
    index = Index(links[:done], leaders[:done], crowd, np.searchsorted(place[follows][crowd], np.arange(done + 1)))

    queries = exact[order[-audited:]]
    reach = np.partition(queries @ exact.T, -min(k, n), 1)[:, -min(k, n)]
    while index.beam < done:
        query, _, cosine = index.search(exact, queries, k, np.arange(n))
        if (cosine >= reach[query] - 1e-12).sum() >= recall * len(queries) * min(k, n):
            break
        index.beam *= 2
    return index
