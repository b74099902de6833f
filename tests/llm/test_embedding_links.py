"""Embedding links, components and bit filters against brute force."""

import numpy as np
from pyspark.sql import functions as F

from gridstat.llm.components import connected_components
from gridstat.llm import embedding_dedup
from gridstat.llm.embedding_dedup import link_embeddings
from gridstat.llm.membership import member_filter


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 32)).astype(np.float32)
    near = base[:60] + rng.standard_normal((60, 32)).astype(np.float32) * 0.15
    vectors = np.concatenate([base, near, base[:5], 2 * base[5:9]]).astype(np.float32)
    label = np.arange(len(vectors)) % 1
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, label))]
    odd = [(1000, None, 0), (1001, [0.0] * 32, 0), (1002, [float("nan")] + [1.0] * 31, 0),
           (1003, base[0].tolist(), None), (1004, [None] + [1.0] * 31, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    name = np.arange(len(unit))
    for _ in range(20):
        name = np.where(near, name[None, :], len(unit)).min(1)
    out = {r.vec_id: r for r in link_embeddings(frame).collect()}
    assert len(out) == len(rows) + len(odd)
    assert [out[i].n_links for i in range(len(unit))] == (near.sum(1) - 1).tolist()
    assert [out[i].component_id for i in range(len(unit))] == name.tolist()
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True)
               for i, _, _ in odd)


def test_links_over_many_tables_and_tiles_match_brute_force(spark, monkeypatch):
    # Made-up vectors in clusters; small buckets and tiles, so that many tables are needed.
    monkeypatch.setattr(embedding_dedup, "BUCKET", 40)
    monkeypatch.setattr(embedding_dedup, "TILE", 50)
    rng = np.random.default_rng(7)
    for size in (70, 9):
        base = rng.standard_normal((150, size))
        x = (np.repeat(base, 5, 0) + rng.standard_normal((750, size)) * 0.12).astype(np.float32)
        label = np.arange(len(x)) // 5 % 2
        frame = spark.createDataFrame(
            [(i, v.tolist(), int(n), 1, "x") for i, (v, n) in enumerate(zip(x, label))],
            "vec_id long, embedding array<float>, label int, id int, kept string")
        unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
        near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
        out = {r.vec_id: r.n_links for r in link_embeddings(frame).collect()}
        assert [out[i] for i in range(len(x))] == (near.sum(1) - 1).tolist() and near.sum() > 1000
        assert link_embeddings(frame.limit(0)).count() == 0


def test_estimates_are_unbiased_and_within_their_bound():
    rng = np.random.default_rng(1)
    n = 100
    x = rng.standard_normal((4000, n))
    x[1::2] = x[::2] + rng.standard_normal((2000, n)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes = np.ascontiguousarray(embedding_dedup.encode(x, np.zeros((0, n)))[0]).view("<u8")
    a, b = np.arange(0, 4000, 2), np.arange(1, 4000, 2)
    estimate, factor, step = embedding_dedup.estimates(codes, a, b, n)
    exact = (x[a] * x[b]).sum(1)
    error = np.sqrt((1 - exact**2) * (1 - factor**2) / (n - 1) + step**2 / 4) / factor
    assert abs((estimate - exact).mean()) < 0.002
    assert (abs(estimate - exact) < 6 * error).all() and (estimate - exact).std() < error.mean()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (3, None)]
    out = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5))
    got = {r.node: r.component for r in out.collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_filter_never_misses_a_member(spark):
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "k")
    rows = spark.range(5000).filter(member_filter(keys, "k", F.col("id")))
    found = {r.id for r in rows.collect()}
    assert found >= set(range(0, 5000, 7)) and len(found) < 800
