"""Periodic runs, whitening and largest products against plain versions over small made-up rows."""

import collections
import hashlib
import random

import numpy as np
import pytest

from eventlag.llm.inner_products import largest_products
from eventlag.llm.periodic_runs import periodic_runs, run_digests
from eventlag.llm.queries import whole_vectors
from eventlag.llm.whitening import Spectrum, whitened_vectors

# Columns beyond the ones that are read have names that results use too.
TEXTS = "doc_id long, text string, runs long, n_words string"
VECTORS = "vec_id long, embedding array<float>, component string, score double"


def _plain_runs(words, least=6, times=4):
    found = []
    for q in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                stretch = words[start : start + length]
                smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
                if i > start and length >= max(least, times * q) and not smaller:
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repeating(draw):
    """Words from a small vocabulary with a phrase said several times in their midst."""
    some = lambda n: draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=n)
    phrase = some(draw.randrange(1, 40))
    return some(draw.randrange(30)) + (phrase * 7)[: draw.randrange(6 * len(phrase) + 1)] + some(draw.randrange(20))


def test_runs_equal_a_test_of_every_period(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "one", "la " * 6, "la " * 5, "ü\x85 " * 9, "a b\t\n" * 5000]
    texts += [draw.choice([" ", "\n", " \t"]).join(_repeating(draw)) for _ in range(300)]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[-1], (None, "so so so so so so so", None, None)]
    found = periodic_runs(spark.createDataFrame(rows, TEXTS).repartition(3))
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [(0, 10_000, 2)] if doc_id == 7 else _plain_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        want[doc_id, len(words), tuple(runs), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert collections.Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()) == want
    assert periodic_runs(spark.createDataFrame([], TEXTS)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(found, least_times=3)


def test_digest_names_the_first_of_the_longest_runs(spark):
    texts = ["x " + "a b " * 4 + "y " + "c d " * 4 + "z z z z z z", "nothing twice"]
    first, none = run_digests(periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).orderBy("doc_id").collect()
    lines = hashlib.sha256(b"1,8,2\n10,8,2\n18,6,1\n").hexdigest()
    assert tuple(first)[1:] == (3, 1, 8, 2, 4000, lines, hashlib.sha256(b"x a b y c d z").hexdigest())
    assert tuple(none)[1:6] == (0, None, None, None, None)
    assert tuple(none)[6:] == (hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"nothing twice").hexdigest())


def _embeddings(spark, n=300, size=8):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(n, size)) * np.arange(1, size + 1)).tolist()
    odd = [None, [], [1.0, None] + [0.0] * (size - 2), [float("nan")] * size, [float("inf")] * size, [1.0] * 3, [0.0] * size, vectors[0]]
    rows = [(i * 2, v, "x", 0.5) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    good = {r.vec_id: np.floor(64 * np.array(r.embedding, float)).astype(int) for r in table.collect() if r.vec_id < 2 * n or r.vec_id > 2 * (n + 5)}
    return table, good


@pytest.mark.parametrize("kind", ["even", "few", "copies", "flat"])
def test_spectrum_equals_that_of_the_covariance(kind):
    draw = np.random.default_rng(3)
    x = draw.integers(-30, 30, (200, 12)) + 1_000_000
    x = {"even": x, "few": x[:5], "copies": np.repeat(x[:20], 10, axis=0), "flat": np.repeat(x[:, :4], 3, axis=1)}[kind]
    one, two = Spectrum.empty(12), Spectrum.empty(12)
    for part in np.array_split(x[: len(x) // 2], 3):
        if len(part):
            one.add(part)
    for vector in x[len(x) // 2 :]:
        two.add(vector[None])
    one.merge(two)
    scatter = np.cov(x.T, bias=True) * len(x)
    assert np.allclose(one.directions.T @ one.directions, np.eye(12), atol=1e-12)
    assert np.allclose(one.directions * one.variances @ one.directions.T, scatter, atol=1e-9 * scatter.max())


def test_whitened_vectors_have_unit_covariance(spark):
    table, good = _embeddings(spark)
    found = whitened_vectors(whole_vectors(table, 1_000_000), 5).toPandas()
    x = np.stack(list(good.values())) + 1_000_000
    n, total = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - total / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    white = found.pivot(index="vec_id", columns="component", values="whitened").loc[list(good)].to_numpy()
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    first = found[found.component == 1].set_index("vec_id").loc[list(good)]
    assert first.deviation.tolist() == ((n * x - total) ** 2).sum(1).tolist() and set(found.n) == {n}
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values[::-1][:5] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    table, _ = _embeddings(spark)
    three = whitened_vectors(whole_vectors(table.where("vec_id < 6"))).toPandas()
    assert len(three) == 3 * 8 and (three[three.component > 2].whitened == 0).all() and three.identity_error.max() < 1e-9
    assert whitened_vectors(whole_vectors(table.where("vec_id = 0"))).where("whitened = 0 and deviation = 0").count() == 8
    assert whitened_vectors(whole_vectors(table.limit(0))).count() == 0


@pytest.mark.parametrize("spread", [0, 1000])
def test_products_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr("eventlag.llm.inner_products.BLOCK_ROWS", 70)
    monkeypatch.setattr("eventlag.llm.inner_products.BLOCK_QUERIES", 9)
    table, good = _embeddings(spark)
    vectors = whole_vectors(table)
    if spread:  # clusters that lie far apart, where few vectors are sent to each query
        shift = f"transform(vector, (x, i) -> x + if(i = vec_id div 2 % 5, {spread}, 0))"
        vectors = vectors.selectExpr("vec_id", f"{shift} as vector", "'clash' as score")
        good = {i: v + spread * (np.arange(8) == i // 2 % 5) for i, v in good.items()}
    found = collections.defaultdict(list)
    for r in largest_products(vectors, vectors.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for query, got in found.items():
        best = sorted((-int(v @ good[query]), i) for i, v in good.items() if i != query)[:7]
        assert got == [(i, -s) for s, i in best]
    assert set(found) == {i for i in good if i % 20 == 0}


def test_products_of_few_equal_and_large_vectors(spark):
    same = spark.createDataFrame([(i, [3, -4]) for i in range(40)], "vec_id long, vector array<long>")
    found = largest_products(same, same.where("vec_id = 5"), 4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(5, i + 1, v, 25) for i, v in enumerate([0, 1, 2, 3])]
    assert largest_products(same.where("vec_id < 3"), same, 4).count() == 6
    assert largest_products(same.limit(0), same, 4).count() == 0 and largest_products(same, same.limit(0), 4).count() == 0
    large = spark.createDataFrame([(1, [2**30, 1]), (2, [2**30, 3]), (3, [2**30, 2])], "vec_id long, vector array<long>")
    assert [r.score for r in largest_products(large, large.where("vec_id = 1")).orderBy("rank").collect()] == [2**60 + 3, 2**60 + 2]
