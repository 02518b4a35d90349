"""The language model against a plain version of its estimates, and on texts it has not seen."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnwatch.llm import language_model as lm


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def base_scores(rows):
    """By id: tokens, known ones, base score; and the number of tokens learned from."""
    seen = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    n, kinds = sum(seen.values()), len(seen)
    one = lambda t: math.log10((seen[t] + 0.1) / (n + 0.1 * (kinds + 1)))
    return {i: (len(tokens(x)), sum(seen[t] > 0 for t in tokens(x)), sum(map(one, tokens(x)))) for i, x, _ in rows}, n


@pytest.mark.parametrize("packed, group", [(8 << 20, 16 << 20), (100_000, 300_000)])
def test_stored_documents(spark, corpus_dir, monkeypatch, packed, group):
    """Also with many batches and groups, as in a large corpus."""
    monkeypatch.setattr(lm, "PACKED_BYTES", packed)
    monkeypatch.setattr(lm, "GROUP_BYTES", group)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    got = lm.text_scores(docs, F.col("doc_id") % 10 != 0).collect()
    want, n = base_scores([(r.doc_id, r.text, r.doc_id % 10 != 0) for r in docs.collect()])
    assert len(got) == len(want) and {r.train_tokens for r in got} == {n}
    for r in got:
        assert (r.n_tokens, r.n_known) == want[r.id][:2] and r.base_score == pytest.approx(want[r.id][2], rel=1e-9)
        assert r.learned == (r.id % 10 != 0) and r.score < 0
    unseen = [r for r in got if not r.learned]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_model_is_a_distribution(spark, monkeypatch):
    """After the same word, the probabilities of all words, the end and one unseen word add up to one."""
    texts = ["a b a b c", "a b d", "b a c c", "d a b", "c b a", None, "a a b"] * 5
    asked = ["b a", "b b", "b c", "b d", "b unseen", "b"]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate(asked)], "doc_id int, text string, learn boolean")
    seen = [t for text in texts for t in [None, *tokens(text)]]
    n, kinds = len(seen) - len(texts), 5
    weights, learn = [], lm.learned_weights
    monkeypatch.setattr(lm, "learned_weights", lambda *args: weights.append(learn(*args)) or weights[-1])
    got = {r.id: r.score for r in lm.text_scores(docs, F.col("learn")).collect()}
    assert len(got) == len(texts) + len(asked)
    pairs = Counter(p for t in texts for p in zip([0, *tokens(t)], tokens(t)))
    single, before = Counter(t for x in texts for t in tokens(x)), Counter()
    for (first, _), count in pairs.items():
        before[first] += count

    def log_probability(first, word):
        w = weights[0][int(lm.frequency_class(np.array([before[first]]))[0])]
        return math.log10(w[0] * pairs[first, word] / max(before[first], 1) + w[1] * single[word] / n + w[2] / (kinds + 1))

    for i, text in enumerate(asked):
        if "unseen" in text:
            continue
        assert got[100 + i] == pytest.approx(sum(log_probability(a, b) for a, b in zip([0, *tokens(text)], tokens(text))), rel=1e-9)
    assert sum(10 ** log_probability("b", word) for word in ["a", "b", "c", "d", None, "unseen"]) == pytest.approx(1)


def test_rare_words_before_others_count_by_themselves(spark):
    """In a corpus of millions of tokens, what followed a word seen three times still says what follows it."""
    filler = "SELECT id, concat_ws(' ', transform(sequence(1, 1000), i -> concat('w', pmod(hash(id, i), 50)))) AS text FROM range(4000)"
    taught = "SELECT 10000 + id, concat('rare', id % 20, ' next', id % 20) FROM range(60)"
    asked = "SELECT 20000 + id, concat('rare', id, ' next', (id + shift) % 20) FROM range(20) CROSS JOIN (VALUES (0), (1)) AS s(shift)"
    docs = spark.sql(f"{filler} UNION ALL {taught} UNION ALL {asked}")
    got = lm.text_scores(docs, F.col("id") < 20000, id_column="id").where("id >= 20000").collect()
    assert len(got) == 40
    for i in range(20):
        other, right = sorted(r.score for r in got if r.id == 20000 + i)
        assert right - other > 1.5


def test_batches_are_judged_in_little_memory():
    """Beside its tokens and their counts, a task holds few numbers for each token."""
    size, pick = 1_000_000, np.random.default_rng(1)
    distinct = np.arange(50_000, dtype=np.uint64) * np.uint64(2)
    row = {"words": distinct.tobytes(), "token": lm.thin(pick.integers(0, len(distinct), size).astype(np.uint32))}
    row |= {"size": lm.thin(np.full(size // 100, 100, np.uint32)), "id": list(range(size // 100)), "use": lm.KEPT}
    texts = pa.Table.from_pylist([row])
    counts = lm.thin(pick.integers(1, 100, len(lm.Keys.of(row["words"], row["token"]).every)))
    totals = pa.table({"part": [0], "n": [counts], "kept": [counts]})
    schema = pa.schema([("id", pa.int64()), ("learned", pa.bool_()), *((c, pa.int64()) for c in ("n", "known")), *((c, pa.float64()) for c in ("base", "score"))])
    for judged in (lm._scorer(lm.Model(10**8, 10**6, np.full((64, 3), 1 / 3)), schema), lm._judge(10**8)):
        tracemalloc.start()
        judged(texts, totals)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 110 * size


def test_weights_follow_the_estimate_that_is_right():
    cell = np.array([5 * lm.STEPS**2, 9 * lm.STEPS**2])
    n = np.array([1000.0, 1000.0])
    weights = lm.learned_weights(cell, n, np.array([0.5, 0.0]) * n, np.array([0.001, 0.1]) * n, 1000)
    assert weights[5].argmax() == 0 and weights[9].argmax() == 1 and np.allclose(weights.sum(1), 1)


def test_odd_documents(spark, odd_docs):
    rows = odd_docs.collect()
    got = sorted(lm.text_scores(odd_docs, F.col("doc_id") > 3).collect())
    want, n = base_scores([(i, r.text, r.doc_id > 3) for i, r in enumerate(rows)])
    assert len(got) == len(rows)
    for r, (count, known, base) in zip(got, want.values()):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (count, known, n) and r.base_score == pytest.approx(base, rel=1e-9)
    nothing = lm.text_scores(odd_docs, F.lit(None).cast("boolean")).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in nothing)
    assert lm.text_scores(odd_docs.limit(0), F.lit(True)).count() == 0
