"""Neighbours found by searching the graph against comparing all vectors. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from curbside.llm import nearest_neighbours as module
from curbside.llm.nearest_neighbours import greedy_search, nearest_neighbours
from tests.compare import estimated_bytes

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def search(spark, rows, k=10):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {}
    for r in sorted(nearest_neighbours(df, F.col("vec_id") % 10 == 0, k).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def all_compared(x, k=10):
    out = {}
    for q in range(0, len(x), 10):
        distance = np.sqrt(np.square(x - x[q]).sum(1))
        out[q] = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != q)[:k]
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 8)).astype(np.float32).astype(float)
    x[20:45] = x[20]  # more copies than neighbours asked for
    odd = [(100, None), (110, []), (120, [0.0] * 8), (130, [float("nan")] * 8), (140, [None] * 8), (None, [1.0] * 8), (150, [1.0])]
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    found = search(spark, rows + rows[:20] + [(*r, "") for r in odd])
    want = all_compared(x)
    assert found.keys() == want.keys()
    for q, near in want.items():
        assert [i for _, i in found[q]] == [i for _, i in near]
        np.testing.assert_allclose([d for d, _ in found[q]], [d for d, _ in near], rtol=1e-12)
    assert [i for _, i in search(spark, rows[:3])[0]] == [i for _, i in all_compared(x[:3])[0]]
    assert search(spark, rows[:1]) == search(spark, []) == {}


def test_most_neighbours_are_found_in_a_graph_of_many_blocks(spark, monkeypatch):
    for name, value in {"BLOCK_VECTORS": 100, "SHARD_VECTORS": 400, "SHARD_SEARCHES": 50, "BEAM": 40, "NEIGHBOURS": 12}.items():
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 1200)] + rng.normal(size=(1200, 16)) * 0.3
    x[1000:1100] = x[1000] + rng.normal(size=(100, 16)) * 1e-4  # near copies
    x = x.astype(np.float32).astype(float)
    found = search(spark, [(i, v.tolist(), "") for i, v in enumerate(x)])
    want = all_compared(x)
    hits = [len({i for _, i in found[q]} & {i for _, i in near}) for q, near in want.items()]
    assert all(len(near) == 10 for near in found.values()) and np.mean(hits) >= 9


def test_size_estimates_do_not_grow_with_the_steps(spark, monkeypatch):
    for name, value in {"BLOCK_VECTORS": 50, "BEAM": 20, "NEIGHBOURS": 12}.items():
        monkeypatch.setattr(module, name, value)
    estimates = []

    def search_and_note(*args):
        pool = greedy_search(*args)
        estimates.append(estimated_bytes(pool))
        return pool

    monkeypatch.setattr(module, "greedy_search", search_and_note)
    x = np.random.default_rng(4).normal(size=(300, 8))
    assert len(search(spark, [(i, v.tolist(), "") for i, v in enumerate(x)])) == 30
    assert estimates and max(estimates) < 1 << 40
