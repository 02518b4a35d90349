"""Hard negatives against all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from txnwatch.llm import hard_negatives as hn


def by_all_pairs(rows, is_anchor, positives=5, negatives=10):
    good = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            good[i] = max(good.get(i, (label, [])), (label, [math.floor(256 * x) for x in v]))
    out = []
    for a, (label, v) in good.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in good.items() if i != a and len(w) == len(v))
        for s, p, _ in [t for t in scored if t[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -s <= 100 * -n <= 90 * -s]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1024])
def test_negatives_equal_all_pairs(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "BLOCKS_READ", 5)
    monkeypatch.setattr(hn, "TOGETHER", 6)
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    got = sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    assert got and got == by_all_pairs(rows, lambda i: i % 10 == 0)


def test_odd_vectors(spark, monkeypatch):
    """Made-up vectors: equal ones, nulls, other lengths, repeated ids, large components, clashing names."""
    monkeypatch.setattr(hn, "BLOCK", 16)
    pick = random.Random(1)
    rows = [(i, [pick.choice([0.5, 1.0, 2.0]), pick.random(), pick.random()], pick.randrange(3)) for i in range(120)]
    rows += [(200 + i, [1.0, 1.0, 1.0], i % 2) for i in range(60)]
    rows += [(300, None, 1), (301, [], 1), (302, [None, 1.0, 1.0], 1), (303, [float("nan"), 1.0, 1.0], 1), (304, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1)]
    rows += [(310, [1.0, 1.0], 1), (311, [1.0, 1.0], 1), (312, [0.5, 0.5], 2), (5, [9.0, 9.0, 9.0], 2), (320, [1e4, 1e3, 0.0], 1), (321, [-1.0, -1.0, -1.0], 7), (322, [1.0, 1.0, 1.0], 7)]
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<double>, label int, size int, block string")
    got = sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()))
    assert got == by_all_pairs(rows, lambda i: i % 5 == 0)
    assert hn.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_zone_maps_leave_out_far_blocks():
    """Anchors whose windows lie above all scores of a block do not read it."""
    import numpy as np
    import pyarrow as pa

    anchor = {"anchor_id": 1, "label": 0, "vector": np.array([10.0, -10.0]).tobytes(), "low": [50.0], "high": [400.0]}
    held = hn.Anchors(pa.Table.from_pylist([anchor]))
    low, high = np.array([[1.0, 0], [-5, 1], [60, -9]]), np.array([[6.0, 2], [-1, 4], [70, -5]])
    assert held.may_need(np.array([0, 0, 0]), low, high, True).tolist() == [True, False, False]
    assert not held.may_need(np.array([0, 0, 0]), low, high, False).any()
