"""Travel rules against brute-force Python versions on random made-up rows.

Times fall on a 30-second grid so exact ten-minute gaps and bucket edges
occur often; countries include case variants, the empty string and nulls.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from txnwatch import schemas
from txnwatch.operators import rules

GAP = timedelta(minutes=10)


def make_rows(seed: int) -> list:
    rng = random.Random(seed)
    base = datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    for i in range(160):
        user = rng.choice(["u1", "u2", "u3", None])
        country = rng.choice(["US", "us", "GB", "", None, "US", "GB"])
        t = base + timedelta(seconds=30 * rng.randint(0, 120))
        rows.append((f"t{i:03d}", user, t, "fuel", 10.0, country, "x"))
    return rows


def bucket(t: datetime) -> datetime:
    return t - timedelta(minutes=t.minute % 10, seconds=t.second, microseconds=t.microsecond)


def brute_interval(rows) -> set:
    out = set()
    for r in rows:
        if r[1] is None or r[5] is None:
            continue
        for s in rows:
            if s[1] == r[1] and s[5] is not None and s[5] != r[5] and abs(s[2] - r[2]) <= GAP:
                out.add(r[0])
                break
    return out


def brute_tumbling(rows) -> set:
    groups: dict = {}
    for r in rows:
        if r[1] is not None:
            groups.setdefault((r[1], bucket(r[2])), set()).update({r[5]} if r[5] is not None else set())
    return {r[0] for r in rows if r[1] is not None and len(groups[(r[1], bucket(r[2]))]) >= 2}


def brute_hops(rows) -> set:
    out = set()
    by_user: dict = {}
    for r in rows:
        if r[1] is not None and r[5] is not None:
            by_user.setdefault(r[1], []).append(r)
    for items in by_user.values():
        items.sort(key=lambda r: (r[2], r[0]))
        for prev, cur in zip(items, items[1:]):
            if prev[5] != cur[5] and cur[2] - prev[2] <= GAP:
                out.add((prev[0], cur[0]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_travel_rules_match_brute_force(spark, seed):
    rows = make_rows(seed)
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    assert {r.txn_id for r in rules.travel_interval(tx).collect()} == brute_interval(rows)
    assert {r.txn_id for r in rules.travel_tumbling(tx).collect()} == brute_tumbling(rows)
    assert {(r.prev_txn_id, r.txn_id) for r in rules.travel_hops(tx, slice_seconds=60).collect()} == brute_hops(rows)
    sketch = {(r.user_id, r.window_start) for r in rules.suspect_windows_sketch(tx).collect()}
    exact = {(r.user_id, r.window_start) for r in rules.suspect_windows(tx).collect()}
    assert sketch == exact
