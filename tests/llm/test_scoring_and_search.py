"""N-gram scores, whitening and lexical search on small rows made up for the
tests, against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlens.llm import lexical_search, ngram_model, whitening

TEXTS = [None, "", "  \n\t ", "One two", "one TWO one\x0btwo", "one two three " * 700, "ein nur hier", "Ü ü x", "x" * 50_000, "One two"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", -1.0) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "kept", -1.0), (None, "one", "kept", -1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double").repartition(3)


def test_base_scores_are_those_of_exact_counts(docs, monkeypatch):
    learned = Counter(w for t in TEXTS[:6] for w in words(t))
    for share in (ngram_model.FREQUENT_SHARE, 0.01):  # all words broadcast, and only a few
        monkeypatch.setattr(ngram_model, "FREQUENT_SHARE", share)
        model = ngram_model.fit_ngrams(docs.where("doc_id < 6"), order=3)
        assert (model.tokens, model.distinct, model.texts) == (sum(learned.values()), len(learned), 6)
        got = ngram_model.with_log_probability(docs, model).collect()
        assert len(got) == 12 and all(r["id"] == "kept" for r in got)
        for r in got:
            own = words("one" if r["doc_id"] is None else TEXTS[r["doc_id"]])
            base = sum(math.log10((learned[w] + 1) / (model.tokens + model.distinct + 1)) for w in own)
            assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in learned for w in own))
            assert r["base_score"] == pytest.approx(base, rel=1e-12)
            assert math.isfinite(r["score"]) and r["score"] <= 0


def test_known_sequences_score_higher(docs):
    model = ngram_model.fit_ngrams(docs.where("doc_id = 5"))
    rows = docs.sparkSession.createDataFrame([(0, "one two three one two three"), (1, "three two one three two one")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in ngram_model.with_log_probability(rows, model).collect()}
    assert score[0] > score[1] + 1


def test_scores_are_the_same_by_a_filter_too_large_to_broadcast(docs, monkeypatch):
    def scores():
        model = ngram_model.fit_ngrams(docs.where("doc_id < 7"), order=3)
        found = ngram_model.with_log_probability(docs, model).collect()
        return model, sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in found)

    monkeypatch.setattr(ngram_model, "TOKENS_PER_SEGMENT", 500)
    small, want = scores()
    monkeypatch.setattr(ngram_model, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_PART", 5000)
    large, got = scores()
    assert small.filter and not large.filter and large.n_segments > 8
    assert len(got) == 12 and [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in want], rtol=1e-12)


def test_sequences_that_occur_once_count_in_a_corpus_of_any_size(docs, monkeypatch):
    counts = ngram_model.word_counts
    monkeypatch.setattr(ngram_model, "word_counts", lambda *a: counts(*a).withColumn("n", F.col("n") * 2**27))  # as if of a large corpus
    held = ngram_model.fit_ngrams(docs.where("doc_id = 6")).filter
    hashes, codes, bounds = ngram_model._hashed(pa.array([TEXTS[6]]))
    for keys in ngram_model._grams(hashes[codes], ngram_model._begins(bounds), 2):
        assert (held.levels(keys) >= 1).all()


def test_scores_without_texts(docs):
    nothing = ngram_model.fit_ngrams(docs.where("false"))
    assert {(r["base_score"], r["score"], r["n_known"]) for r in ngram_model.with_log_probability(docs, nothing).collect()} == {(0.0, 0.0, 0)}
    assert ngram_model.with_log_probability(docs.where("false"), nothing).count() == 0


def test_filter_levels_are_never_too_low():
    r = np.random.default_rng(1)
    keys, counts = r.integers(0, 2**63, 20_000).astype(np.uint64), r.integers(1, 3000, 20_000)
    levels = ngram_model._levels(counts)
    held = ngram_model.CountFilter.built(keys, levels)
    found = ngram_model.CountFilter(held, np.zeros(1, np.uint64), np.array([len(held)], np.uint64), 1)
    assert (levels == [int(c).bit_length() for c in counts]).all()
    assert (found.levels(keys) >= levels).all() and (found.levels(keys) > levels).mean() < 0.08
    assert (found.levels(r.integers(0, 2**63, 20_000).astype(np.uint64)) > 0).mean() < 0.08


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    r = np.random.default_rng(2)
    x = np.round(r.normal(size=(400, 6)) * [900, 300, 100, 30, 10, 3]).astype(np.int64)
    x[:, 3] += x[:, 0]
    x += 10**9
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(x)] + [(400, x[0].tolist(), "kept"), (401, None, "kept")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, deviation string").repartition(3)
    model = whitening.fit_whitening(vectors, components=4)
    base = np.unique(x, axis=0)
    n = len(base)
    values, directions = np.linalg.eigh(np.cov((base - 10**9).T, bias=True))
    want = (x - base.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = sorted(whitening.with_whitened(vectors, model).collect())
    assert model.n == n and len(got) == 401 and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs([g["whitened"] for g in got[:400]]), np.abs(want), atol=1e-5)
    assert [g["deviation"] for g in got[:400]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, base.sum(0))) for v in x]


def test_small_eigenvalues_keep_their_digits():
    scale = np.diag(10.0 ** -np.arange(0, 24, 4))
    inner = np.eye(6) + 0.3
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(scale @ inner @ scale))
    found = np.sort((columns**2).sum(0))
    assert math.prod(found) == pytest.approx(np.linalg.det(inner) * math.prod(np.diag(scale) ** 2), rel=1e-9)
    assert found[0] == pytest.approx(1e-40 / np.linalg.inv(inner)[5, 5], rel=1e-6)


def test_whitening_of_few_directions(spark):
    def fitted(*vectors):
        return whitening.fit_whitening(spark.createDataFrame([(list(v),) for v in vectors], "embedding array<long>"))

    assert len(fitted((1, 2, 3), (3, 6, 9), (5, 10, 15)).components) == 1
    assert len(fitted((1, 2, 3), (1, 2, 3)).components) == 0
    rows = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert whitening.with_whitened(rows, whitening.fit_whitening(rows)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, queries, k):
    """The ranking by its formula, one query and document at a time."""
    terms = lambda t: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    bags = [(i, b) for i, t in docs if (b := terms(t))]
    n, total, df = len(bags), sum(sum(b.values()) for _, b in bags), Counter(w for _, b in bags for w in b)
    found = []
    for q, text in queries:
        scores = []
        for i, b in bags:
            m = 50 + 50 * sum(b.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * b[w] // (1000 * b[w] + 20 * m)) for w in terms(text) if w in b)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_search_equals_its_formula(spark, monkeypatch):
    r = np.random.default_rng(3)
    vocabulary = ["the", "Of", "käse", "x1", "漢字", "two-part", "a_b", "end."]
    texts = [" ".join(r.choice(vocabulary, r.integers(1, 40))) for _ in range(60)] + [None, "", "?!", "other words only", "the " * 30_000] + ["of käse"] * 40
    docs = [*enumerate(texts), (None, "käse"), (3, texts[3])]
    queries = [(1, "KäSE of, of"), (2, "part a x1"), (3, None), (4, "nowhere"), (5, "the 漢字")]
    frames = [spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(queries, "item_id long, text string")]
    want = ranked(docs, queries, 12)
    for at_once in (2000, 2):  # one block of queries, and several
        monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
        monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
        got = lexical_search.rank_documents(*frames, k=12)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want
    assert lexical_search.rank_documents(frames[0].where("false"), frames[1]).count() == 0
    assert lexical_search.rank_documents(frames[0], frames[1].where("false")).count() == 0


def test_documents_alike_are_scored_once(spark):
    docs = spark.createDataFrame([(i, "one two" if i % 2 else "two one") for i in range(100)] + [(100, "one")], "doc_id long, text string")
    terms, _ = lexical_search.query_terms(["one two"])
    classes = lexical_search.bag_classes(lexical_search.with_bags(docs, terms).withColumn("m", F.lit(7).cast("bigint")), k=5).collect()
    assert sorted(r["members"] for r in classes) == [[0, 1, 2, 3, 4], [100]]
