"""Nearest neighbours against a full comparison."""

import numpy as np

from ledgerscope.llm import proximity
from ledgerscope.llm.nearest import nearest_vectors


def _unit(data):
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def test_graph_finds_neighbours_beside_a_crowd():
    random = np.random.default_rng(5)
    crowd = random.normal(size=32) + random.normal(scale=0.05, size=(900, 32))
    data = _unit(np.concatenate([random.normal(size=(3000, 32)), crowd]))
    index = proximity.build(data, 6)
    assert len(index.leaders) < 3100 and sorted(index.crowd) == list(range(3900))
    queries = data[::10]
    query, _, cosine = proximity.Index.load(index.dump()).search(data, queries, 6, np.arange(3900))
    reach = np.sort(queries @ data.T, 1)[:, -6]
    found = np.bincount(query[cosine >= reach[query] - 1e-12], minlength=len(queries))
    assert found[:300].mean() > 5.5 and found[300:].mean() > 5.9
    # Without links a search sees only its entries, so the graph is what finds the rest.
    index.links[:] = -1
    query, _, cosine = index.search(data, queries[:300], 6, np.arange(3900))
    assert (cosine >= reach[query] - 1e-12).sum() < 300


def test_nearest_vectors_equal_a_full_comparison(spark):
    random = np.random.default_rng(6)
    data = np.concatenate([random.normal(size=(400, 8)), np.tile(random.normal(size=(1, 8)), (60, 1))])
    # Odd ones: no vector, zero, not finite, another length, and a repeated row.
    odd = [None, [], [0.0] * 8, [float("inf")] * 8, [None, *[1.0] * 7], [1.0, 2.0], data[0].tolist()]
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(1000 + k, v) for k, v in enumerate(odd)] + [(0, data[0].tolist()), (None, data[1].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.filter("vec_id % 5 = 0"), k=4, shard_rows=100, part_rows=30).orderBy("query_id", "rank").collect()
    ids, vectors = np.append(np.arange(len(data)), 1006), _unit(np.concatenate([data, data[:1]]))
    want = []
    for query in [*range(0, len(data), 5)]:
        cosine = vectors @ vectors[query]
        order = np.lexsort((ids, -np.round(cosine, 12)))
        want += [(query, rank + 1, int(ids[k])) for rank, k in enumerate([k for k in order if ids[k] != query][:4])]
    assert [tuple(r)[:3] for r in got] == want
    assert nearest_vectors(table.filter("false"), table.filter("false")).collect() == []
