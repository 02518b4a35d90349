"""Removal of repeated bytes against a scan of every string."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from txnwatch.llm import substring_repeats
from txnwatch.llm.substring_repeats import suffix_order, without_repeated_bytes


def plain(rows, length):
    """Per (id, text): bytes left and number of removed runs."""
    first, out = {}, {}
    rows = sorted({(i, (t or "").encode()) for i, t in rows})
    for i, text in rows:
        for s in range(len(text) - length + 1):
            first.setdefault(text[s : s + length], (i, s))
    for i, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - length + 1):
            if first[text[s : s + length]] != (i, s):
                gone[s : s + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        out[i] = (len(text), int(gone.sum()), int((gone[:-1] & ~np.concatenate([[False], gone[:-1]])[:-1]).sum()), kept)
    return out


def found(docs, length=100):
    return {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(docs, length=length).collect()}


def test_order_of_suffixes():
    parts = [b"banana", b"ananas", b"", b"a" * 9, "né".encode()]
    data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    got = suffix_order(data, offsets, 100)[0].tolist()
    text = bytes(data)
    want = sorted(range(len(data)), key=lambda p: (text[p : text.index(b"\0", p)], np.searchsorted(offsets, p, side="right")))
    assert got == want


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found(docs) == plain([(r.doc_id, r.text) for r in docs.collect()], 100)


def test_odd_documents(spark, odd_docs, monkeypatch):
    """Made-up texts: one letter over and over, shifted copies, a passage with very many neighbours."""
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    pick = random.Random(4)
    word = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    passage, long = word(90), word(700)
    rows += [(100 + k, word(60) + passage + word(60)) for k in range(40)]
    rows += [(200 + k, word(k) + long[k * 7 :] + word(k)) for k in range(30)]
    rows += [(300, "a" * 1500), (301, "a" * 99), (302, "ab" * 400), (303, passage + passage * 3), (304, "x" + passage + word(12))]
    docs = spark.createDataFrame([*rows, (None, passage)], "doc_id long, text string")
    want = plain(rows, 100)
    assert found(docs) == want
    for name, value in (("SORTED_TOGETHER", 3), ("SORTED", 10), ("HELD", 50)):
        monkeypatch.setattr(substring_repeats, name, value)
    assert found(docs) == want
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_suffix_order_and_common_prefixes():
    pick = random.Random(8)
    contents = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(1, 40))) for _ in range(60)] + [b"ab" * 90, b"ab" * 90]
    data = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(c) + 1 for c in contents])])
    order, shared = suffix_order(data, offsets, 100)
    owner = np.searchsorted(offsets, order, side="right")
    suffixes = [data[a : offsets[o] - 1].tobytes() for a, o in zip(order, owner)]
    assert suffixes == sorted(suffixes) and len(set(order.tolist())) == len(data)
    assert shared.tolist() == [0] + [min(100, len(os.path.commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])]


def test_repeats_come_from_the_order(monkeypatch):
    """Windows are matched by their common prefixes in the order alone, so none is found without it."""
    text = bytes(range(40, 120)) * 2
    contents = [text[:120], b"x" + text[:120], text[:119] + b"y"]
    rows = np.zeros(3, substring_repeats.SEGMENT)
    rows["doc"], rows["count"] = [1, 2, 3], [len(c) - 99 for c in contents]
    found = substring_repeats.sorted_repeats(rows, contents, 100)
    assert sorted(zip(found["doc"].tolist(), found["start"].tolist())) == [(2, i + 1) for i in range(21)] + [(3, i) for i in range(20)]
    sort = substring_repeats.suffix_order
    monkeypatch.setattr(substring_repeats, "suffix_order", lambda *args: (sort(*args)[0], np.zeros(len(args[0]), np.uint8)))
    assert len(substring_repeats.sorted_repeats(rows, contents, 100)) == 0


def test_only_segments_with_partners_are_sorted():
    """A key in other surroundings is no reason to sort; a whole string in common is, wherever the key stands in it."""
    pick = random.Random(3)
    made = lambda n: bytes(pick.choice(b"abcdefgh") for _ in range(n))
    for left in range(69):
        key, string = made(32), made(100)
        string = string[:left] + key + string[left + 32 :]
        contents = [made(68 - left) + string + b"x", b"y" + string + made(left), made(34) + key + made(40), made(34) + key + made(40)]
        rows = np.zeros(4, substring_repeats.SEGMENT)
        data = np.frombuffer(key, np.uint8)
        rows["key"] = substring_repeats.ranges_hashed(data, np.array([0]), np.array([32]), substring_repeats.EXACT_VALUES)
        assert substring_repeats.with_partners(rows, contents, 100).tolist() == [0, 1]


def test_windows_in_a_row_are_one_range():
    rows = np.zeros(5, substring_repeats.SEGMENT)
    rows["doc"], rows["start"], rows["count"] = [2, 1, 1, 1, 1], [3, 2, 1, 5, 0], 1
    got = substring_repeats.joined(rows)
    assert list(zip(*(got[c].tolist() for c in ("doc", "start", "count")))) == [(1, 0, 3), (1, 5, 1), (2, 3, 1)]


def test_windows_settled_in_a_task_are_sent_as_ranges():
    """Copies of a very common string's surroundings cost a row for each range, not for each of its strings."""
    pick = random.Random(6)
    text = "".join(pick.choice("abcdefgh ") for _ in range(400))
    asked = [{"what": substring_repeats.SPLIT, "key": 1, "start": 0, "count": 301}]
    docs = pa.RecordBatch.from_pylist([{"id": i, "text": text, "asked": asked} for i in range(20)])
    sent = pa.Table.from_batches(substring_repeats._fetcher(100, 4)([docs]))
    rows = np.concatenate([np.frombuffer(r, substring_repeats.SEGMENT) for r in sent.column("rows").to_pylist()])
    repeats = rows[rows["hash"] == 0]
    assert sorted(repeats["doc"].tolist()) == list(range(1, 20)) and set(repeats["count"].tolist()) == {301}
    assert len(rows) == 301 + 19
