"""Vector search against all pairs, and archives against their own pages."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest

from txnwatch.llm import jobs, nearest, warc


def brute(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    out = []
    for q in sorted(set(queries) & set(usable)):
        a = usable[q]
        near = [(-(a @ b) / np.linalg.norm(a) / np.linalg.norm(b), i) for i, b in usable.items() if i != q and len(a) == len(b)]
        out += [(q, r + 1, -s) for r, (s, _) in enumerate(sorted(near)[:k])]
    return out


def check(df, queries, rows, k=5):
    got = sorted((r.query_id, r["rank"], r.score, r.id) for r in df.collect())
    want = brute(rows, queries, k)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=1e-12)
    for a, b in zip(got, got[1:]):  # equal scores go by id
        assert a[0] != b[0] or a[2] > b[2] or a[2] == b[2] and a[3] < b[3]


def test_nearest_equal_all_pairs(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    queries = [i for i, _ in rows if i % 50 == 0]
    check(nearest.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors), queries, rows)


def test_nearest_with_odd_vectors(spark, monkeypatch):
    """Made-up vectors: copies, nulls, zeros, infinities, another length; several blocks."""
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 7)
    monkeypatch.setattr(nearest, "TILE", 6)
    monkeypatch.setattr(nearest, "PAIRS", 10)
    pick = np.random.default_rng(3)
    rows = [(i, pick.normal(size=6).tolist()) for i in range(40)] + [(100 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(20)]
    rows += [(200, None), (201, []), (202, [0.0] * 6), (203, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (204, [float("inf")] * 6), (205, [1.0, 1.0]), (206, [2.0, 1.0])]
    vectors = spark.createDataFrame([*rows, rows[0], (None, [1.0] * 6)], "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    check(nearest.nearest_vectors(vectors, vectors), [i for i, _ in rows], rows)
    assert nearest.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_archived_pages_come_back(spark, corpus_dir):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet").collect()
    check_pages({r.page_id: r for r in jobs.archived_pages(spark, corpus_dir).collect()}, [(p.page_id, p.html) for p in pages])


def check_pages(got, pages):
    payloads = {i: (h or "").encode() for i, h in pages}
    first = {}
    for i, p in payloads.items():
        first[p] = max(i, first.get(p, i))
    assert got.keys() == payloads.keys()
    for i, p in payloads.items():
        revisit = len(p) >= 1000 and first[p] != i
        want = (len(p), hashlib.sha1(p).hexdigest(), "revisit" if revisit else "response", first[p] if revisit else None)
        assert tuple(got[i])[1:] == want


def test_odd_pages(spark, tmp_path):
    """Made-up pages: nulls, copies, control characters in an address, archive text inside a page."""
    pages = [(1, None, None), (2, "http://a/\r\nX: y", "é" * 600), (3, "b", "é" * 600), (4, None, "short"), (5, "c", "short")]
    pages += [(6, "d", "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50), (7, "e", "\0" * 17_000_000), (8, "f", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    df.write.parquet(str(tmp_path / "pages.parquet"))
    check_pages({r.page_id: r for r in jobs.archived_pages(spark, str(tmp_path)).collect()}, [(i, h) for i, _, h in pages])


def test_salvage_of_damaged_archives():
    """Deliberately damaged bytes: every undamaged record is found, and gaps add up."""
    records = [warc.record(i, "http://a/", b"page %d" % i * 50, hashlib.sha1(b"page %d" % i * 50).hexdigest(), 0, None) for i in range(6)]
    for parts in ([warc.member(r) for r in records], records):
        parts = list(parts)
        parts[1] = parts[1][:40] + b"\xff\xff\xff" + parts[1][43:]
        parts[3] = parts[3][: len(parts[3]) // 2]
        data = b"junk" + b"".join(parts)
        rows = list(warc.records_of(data))
        assert [r["record_id"] for r in rows if r["type"] != "gap"] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
        gaps = [r for r in rows if r["type"] == "gap"]
        assert len(gaps) == 3 and all(g["problem"] for g in gaps)
        assert sum(r["bytes"] for r in rows) == len(data)
    assert list(warc.records_of(b"")) == []


@pytest.mark.parametrize("level", [0, 6])
def test_salvage_inside_members_of_several_records(level):
    """Deliberately damaged bytes in archives that are gzipped as one member."""
    pick = random.Random(2)
    pages = [pick.randbytes(3000).hex().encode() for _ in range(40)]
    records = [warc.record(i, "http://a/", p, hashlib.sha1(p).hexdigest(), len(p), None) for i, p in enumerate(pages)]

    def ids(data):
        rows = list(warc.records_of(data))
        assert any(r.get("problem") for r in rows)
        return [int(r["record_id"][10:-1]) for r in rows if r["type"] != "gap"]

    bad = records[5].replace(pages[5][:9], b"different")
    one_bad = gzip.compress(b"".join([*records[:5], bad, *records[6:]]), level)
    assert ids(one_bad) == [i for i in range(40) if i != 5]
    whole, last = gzip.compress(b"".join(records), level), warc.member(records[0].replace(b"page:0", b"page:99"))
    half = len(whole) // 2
    for rest in (b"", last):
        cut = ids(whole[:half] + rest)
        assert cut[:19] == list(range(19)) and cut[19:] in ([], [19], [99], [19, 99]) and (99 in cut) == bool(rest)
    damaged = ids(whole[:half] + b"\xff" * 200 + whole[half + 200 :] + last)
    assert damaged[:19] == list(range(19)) and damaged[-1] == 99 and len(set(damaged)) == len(damaged)
