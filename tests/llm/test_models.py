"""Learnt scores on held-out rows, vectors against brute force, and page languages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import language, quality, toxicity, vectors
from ledgerscope.llm.labelled import labelled_sample


@pytest.mark.parametrize("module, fit, score, word", [
    (toxicity, toxicity.fit_toxicity, toxicity.score_toxicity, "vile"), (quality, quality.fit_quality, quality.score_quality, "###"),
])
def test_scores_separate_held_out_rows(spark, documents, odd_rows, module, fit, score, word):
    random = np.random.default_rng(2)
    vocabulary = [f"word{k}" for k in range(300)]
    texts = [" ".join([*random.choice(vocabulary, 30), *([word] * 4 if k % 3 == 0 else [])]) for k in range(900)]
    docs = documents([(k, t, "a") for k, t in enumerate(texts)])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)] + [(601, None)], "doc_id long, label int")
    model = fit(labelled_sample(docs, labels, 500))
    scored = score(docs, model, into="size").filter("doc_id >= 600").select("doc_id", "size").collect()
    assert np.mean([(r["size"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored]) > 0.97
    odd = score(documents(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r[-1] <= 1 for r in odd)
    assert score(documents([]), fit(labelled_sample(documents([]), labels, 5))).collect() == []


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(150, 16))
    data = np.concatenate([centres + random.normal(scale=s, size=centres.shape) for s in (0, 0.1, 0.2, 0.3)] + [centres[:1]] * 20)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(10_000 + k, v) for k, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(data))
    for _ in range(50):
        label = np.where(near, label[None, :], len(data)).min(1)
    assert [(got[k]["n_links"], got[k]["component_id"]) for k in range(len(data))] == list(zip((near.sum(1) - 1).tolist(), label.tolist(), strict=True))
    assert all(got[10_000 + k]["n_links"] == 0 and got[10_000 + k]["kept"] for k in range(len(odd)))


def test_page_languages_weigh_evidence(spark):
    texts = [(k, w, lang) for k in range(50) for w, lang in (("the cat and the dog", "en"), ("der hund und die katze", "de"))]
    model = language.fit_languages(spark.createDataFrame([(2 * k + (g == "de"), t, g) for k, t, g in texts], "doc_id long, text string, lang string"))
    page = "<html lang='{}'><script>the the</script><p>{}</p></html>"
    rows = [(k, "http://a.example.org/x", page.format("de", "der hund und die katze")) for k in range(20)]
    rows += [(30, "http://a.example.org/y", page.format("en", "der hund und die katze")), (31, "http://a.example.org/z", "<p></p>"), (32, None, None), (33, "no address", page.format("en", "the dog and the cat"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in language.identify(pages, model).collect()}
    assert len(got) == len(rows) and [got[k]["language"] for k in (0, 30, 31, 33)] == ["de", "de", "de", "en"]
    assert language.identify(pages.filter(F.lit(False)), model).collect() == []


def test_markup_and_host_decide_pages_without_text(spark):
    """By their texts alone, all three pages would be German, the first language in the alphabet."""
    texts = [(2 * k + (g == "de"), w, g) for k in range(50) for w, g in (("the cat and the dog", "en"), ("der hund und die katze", "de"))]
    model = language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    page = "<html lang='{}'><p>{}</p></html>"
    rows = [(k, "http://english.example.org/x", page.format("en", "the dog and the cat")) for k in range(20)]
    rows += [(100 + k, "http://german.example.com/x", page.format("de", "der hund und die katze")) for k in range(20)]
    rows += [(200, "http://english.example.org/y", "<p></p>"), (201, "http://new.example.net/", page.format("en", "")), (202, "http://german.example.com/y", "<p></p>")]
    got = {r["page_id"]: r["language"] for r in language.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert [got[k] for k in (200, 201, 202)] == ["en", "en", "de"]


def test_quality_equals_a_double_loop_over_features(documents):
    random = np.random.default_rng(8)
    texts = ["one two two three", "", "Two\n\nlines, one two!", "w " * 50]
    metadata = np.array([[3.0, np.nan], [0.0, 1.0], [np.nan, 2.0], [1e9, -5.0]])
    n = (1 << quality.WORD_BITS) + (quality.N_STATISTICS + 2) * quality.STEPS
    model = {"weights": random.normal(size=n), "vectors": random.normal(size=(n, quality.RANK)) / 4, "bias": np.array([0.3])}
    got = quality.scores(pa.array(texts), metadata, model)
    for i, j, words, values, first, steps in quality._described(pa.array(texts), metadata):
        for k in range(i, j):
            x = dict(zip(words[first[k] : first[k + 1]].tolist(), values[first[k] : first[k + 1]], strict=True)) | dict.fromkeys(steps[k].tolist(), 1.0)
            assert len(x) == len(set(texts[k].lower().split())) + quality.N_STATISTICS + 2
            pairs = sum(x[a] * x[b] * (model["vectors"][a] @ model["vectors"][b]) for a in x for b in x if a < b)
            score = 0.3 + sum(v * model["weights"][f] for f, v in x.items()) + pairs
            assert got[k] == pytest.approx(1 / (1 + np.exp(-score)))


def test_metadata_alone_can_tell_quality(spark):
    docs = spark.createDataFrame([(k, "same text", 10 if k % 2 else 100_000) for k in range(400)], "doc_id long, text string, views long")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, label int")
    model = quality.fit_quality(labelled_sample(docs, labels, 300, metadata=["views"]))
    scored = quality.score_quality(docs, model, metadata=["views"]).filter("doc_id >= 300").collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored)


def test_shards_find_links_that_only_their_graphs_can_find(spark):
    random = np.random.default_rng(9)
    base = random.normal(size=(6000, 24))
    near = base[:1500] + random.normal(scale=0.15, size=(1500, 24))  # planted neighbours, most of them in another shard
    data = np.concatenate([base, near])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    monkey = vectors.LEAST_SHARDS
    vectors.LEAST_SHARDS = 2
    try:
        got = {r["vec_id"]: r["n_links"] for r in vectors.similar_vectors(table).collect()}
    finally:
        vectors.LEAST_SHARDS = monkey
    assert want.sum() > 2000 and sum(abs(got[k] - want[k]) for k in range(len(data))) <= 0.001 * want.sum()


def test_each_pair_of_shards_is_a_task_of_its_own(spark, monkeypatch):
    search, most = vectors._search, []

    def watched(cells, threshold):
        most.append(cells.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return search(cells, threshold)

    monkeypatch.setattr(vectors, "_search", watched)
    rows = [(k, np.random.default_rng(k).normal(size=8).tolist()) for k in range(300)]
    assert vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 300
    assert most == [1]
