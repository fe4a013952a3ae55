"""Linking and whitening of vectors against plain versions, on made-up vectors with odd rows."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksift.llm import metric_join, whitening
from ticksift.llm.centroid_graph import CentroidGraph

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0]]
SCHEMA = "vec_id long, embedding array<double>"


def plain_links(rows, cosine):
    """Links and smallest reachable id of each row, by comparing all with all."""
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    close = units @ units.T >= cosine
    names = np.array([i for i, _ in rows])
    while True:
        least = np.where(close, names, names.max() + 1).min(axis=1)
        if (least == names).all():
            return {i: (int(n) - 1, int(m)) for (i, _), n, m in zip(rows, close.sum(axis=1), least)}
        names = least


@pytest.mark.parametrize("spread", [0.02, 0.2, 3.0])
def test_links_equal_all_pairs(spark, monkeypatch, spread):
    """Tight groups, loose groups that chain, and vectors without groups; a third are copies of one."""
    monkeypatch.setattr(metric_join, "PART_ROWS", 100)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 8))
    vectors = centres[rng.integers(0, 30, 600)] + rng.normal(size=(600, 8)) * spread
    vectors *= rng.uniform(0.01, 100, (600, 1))
    vectors[400:] = vectors[0]
    names = rng.permutation(600).tolist()
    rows = list(zip(names, vectors.tolist()))
    expected = plain_links(rows, 0.95)
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(ODD)] + [(None, rows[0][1])], SCHEMA)
    # Columns whose names the join uses itself.
    table = table.selectExpr("*", "1 AS cell", "'x' AS vector", "2 AS links", "3 AS copies", "4 AS least", "5 AS `a.b`")
    found = metric_join.link_vectors(table).collect()
    assert len(found) == 600 + len(ODD) + 1
    for r in found:
        links, first = expected.get(r.vec_id, (0, r.vec_id))
        assert (r.n_links, r.component_id, r.kept) == (links, first, r.vec_id is not None and first == r.vec_id)


def test_links_of_little(spark):
    table = spark.createDataFrame([(3, [1.0, 0.0]), (2, [2.0, 0.0]), (1, [1e-200, 0.0]), (0, [0.0, 1e200])], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in metric_join.link_vectors(table).collect()}
    assert found == {0: (0, 0), 1: (2, 1), 2: (2, 1), 3: (2, 1)}
    assert metric_join.link_vectors(table.filter("vec_id > 3")).count() == 0
    nothing = metric_join.link_vectors(spark.createDataFrame([(1, None)], SCHEMA)).first()
    assert tuple(nothing) == (1, 0, 1, True)


def test_pivots_only_where_they_help():
    rng = np.random.default_rng(1)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    anywhere = unit(rng.normal(size=(2000, 64)))
    grouped = unit(np.repeat(rng.normal(size=(100, 64)), 20, axis=0) + rng.normal(size=(2000, 64)) * 0.01)
    assert len(metric_join.choose_pivots(anywhere, 0.3, 10 ** 6)) == 1
    assert len(metric_join.choose_pivots(grouped, 0.3, 10 ** 6)) > 50


@pytest.mark.parametrize("kind", ["random", "whole", "flat", "equal"])
def test_leading_eigenvectors(kind):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(40, 20))
    full = {"random": rows.T @ rows, "whole": np.diag(np.arange(20.0) // 4), "flat": np.ones((20, 20)), "equal": np.eye(20)}[kind]
    values, vectors = whitening.leading_eigenvectors(full, 12)
    top = values[0]
    assert np.allclose(values, np.linalg.eigvalsh(full)[::-1][:12], atol=1e-12 * top)
    assert np.allclose(full @ vectors, vectors * values, atol=1e-11 * top)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-10)


def test_whitening(spark):
    rng = np.random.default_rng(5)
    vectors = [*(rng.normal(size=(499, 8)) * np.arange(1, 9)).tolist(), [0.0] * 8]
    odd = [v for v in ODD if v != [0.0] * 8]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), SCHEMA).withColumn("component", F.lit("x"))
    found = whitening.whiten(table, components=5).collect()
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    n, total = 500, x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - total / n) @ axes / np.sqrt(values)
    out = collections.defaultdict(dict)
    for r in found:
        out[r.component][r.vec_id] = r.whitened
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - total) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    assert sorted(out) == [1, 2, 3, 4, 5]
    for k, column in out.items():
        own, other = np.array([column[i] for i in range(n)]), expected[:, k - 1]
        assert np.allclose(own, other * np.sign(own @ other), atol=1e-8)


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], SCHEMA)
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.filter("vec_id = 1")).count() == 0
    assert whitening.whiten(table.filter("vec_id > 5")).count() == 0
    line = spark.createDataFrame([(i, [float(i), float(i)]) for i in range(5)], SCHEMA)
    assert {(r.component, round(r.explained, 9)) for r in whitening.whiten(line).collect()} == {(1, 1.0)}


def test_centroid_graph_finds_the_nearest():
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(50, 16)) * 5
    for centroids in (rng.normal(size=(2000, 16)), middles[np.sort(rng.integers(0, 50, 2000))] + rng.normal(size=(2000, 16))):
        points = centroids[::20] + rng.normal(size=(100, 16)) * 0.3
        far = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for count in (1, 10, 64, 2000):
            found, distance = CentroidGraph(centroids).nearest(points, count)
            np.testing.assert_allclose(distance, np.take_along_axis(far, found, axis=1), atol=1e-9)
            best = np.argsort(far, axis=1)[:, :count]
            assert all(len(set(row)) == count for row in found.tolist())
            assert np.mean([len(set(a) & set(b)) / count for a, b in zip(found.tolist(), best.tolist())]) >= 0.95
    assert CentroidGraph(centroids[:1]).nearest(points, 1)[0].tolist() == [[0]] * 100
