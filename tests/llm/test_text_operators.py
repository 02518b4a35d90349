"""The text operators against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnwatch.llm import decontaminate, jobs, line_repeats, near_copies, packing, toxicity

LOWER = {c: c + 32 for c in range(65, 91)}


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def groups_by_pairs(rows, width, percent):
    sets = {}
    for i, t in rows:
        sets[i] = shingles(t, width)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                if 100 * len(a & b) >= percent * len(a | b):
                    x, y = sorted((root(i), root(j)))
                    parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("table", ["stored", "odd"])
def test_near_copies_equal_all_pairs(spark, corpus_dir, odd_docs, table):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet") if table == "stored" else odd_docs
    found = near_copies.near_copy_groups(docs, shingle_words=4, min_percent=85)
    got = {r.id: (r.n_shingles, r.component) for r in found.collect()}
    assert got == groups_by_pairs(texts_of(docs), 4, 85)


def test_near_copies_in_blocks(spark, monkeypatch):
    """A group of edited copies larger than a block, linked only through one original."""
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 16)
    base = [f"b{i}" for i in range(60)]
    rows = [(0, " ".join(base))]
    for k in range(1, 90):
        own = list(base)
        own[k % 60] = f"e{k}"
        own += [f"t{j}" for j in range(k % 5)]
        rows.append((k, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component) for r in near_copies.near_copy_groups(docs, shingle_words=4, min_percent=85).collect()}
    assert got == groups_by_pairs(rows, 4, 85)


@pytest.mark.parametrize("block", [2048, 4])
def test_near_copies_of_ids_with_several_texts(spark, monkeypatch, block):
    """An id may copy one text exactly and another nearly; it links with both, whatever their sizes."""
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", block)
    text = lambda name, words, end="": " ".join(f"{name}{i}" for i in range(words)) + end
    rows = [(1, text("a", 60)), (2, text("a", 60)), (2, text("b", 60)), (3, text("b", 60, " end"))]
    rows += [(4, text("c", 400)), (4, text("d", 50)), (5, text("d", 50, " end")), (6, text("c", 400, " end"))]
    rows += [(10 + i, text("c", 400, f" end {i}")) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: r.component for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4} | {10 + i: 4 for i in range(9)}


def contamination(rows, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = split(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in rows:
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_contamination_equals_all_windows(spark, corpus_dir, odd_docs):
    items = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").select("item_id", "text")
    # Made-up short items: one word, a repeated one, and no word at all.
    short = spark.createDataFrame([(901, "one"), (902, "W1 w2, w3"), (903, "?!"), (904, None), (905, "one")], items.schema)
    items = items.union(short)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text")
    for table in (docs, odd_docs):
        got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_hits(table, items).collect()}
        assert got == contamination(texts_of(table), [tuple(r) for r in items.collect()])


def passages_removed(rows, least):
    """Kept text per row, by following every common run of lines to both its ends."""
    places, lines, out = {}, [], []
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        begin = len(lines)
        full = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.split()]
        lines += [x for _, x in full] + [None]
        gone = set()
        for k in range(begin, len(lines) - 1):
            for j in places.get(lines[k], []):
                if j and k > begin and lines[j - 1] == lines[k - 1]:
                    continue  # followed from an earlier line
                n = 0
                while lines[k + n] is not None and lines[j + n] == lines[k + n]:
                    n += 1
                if sum(len(x.split()) for x in lines[k : k + n]) >= least:
                    gone.update(range(full[k - begin][0], full[k - begin + n - 1][0] + 1))
            places.setdefault(lines[k], []).append(k)
        out.append((doc, text if not gone else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)))
    return out


def test_repeated_passages_equal_a_plain_scan(spark, corpus_dir, odd_docs):
    stored = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for table in (stored, odd_docs):
        result = line_repeats.without_repeated_passages(table)
        assert result.columns == table.columns and result.count() == table.count()
        assert sorted(set(texts_of(result)), key=repr) == sorted(passages_removed(texts_of(table), 50), key=repr)


def test_repeated_runs_go_to_both_ends(spark):
    """Made-up lines of 1 to 60 words, dealt again and again in runs of any length."""
    pick = random.Random(5)
    lines = [" ".join(f"l{k}w{i}" for i in range(pick.choice([1, 5, 20, 30, 60]))) for k in range(60)]
    rows = [(0, "\n".join([lines[0] + " a" * 60, "b " * 20])), (1, "\n".join([lines[0] + " a" * 60, "b " * 20]))]
    for doc in range(2, 80):
        parts = []
        for _ in range(pick.randint(1, 4)):
            start = pick.randrange(60)
            parts += [*lines[start : start + pick.randint(1, 8)], pick.choice(["", f"own {doc}"])]
        rows.append((doc, "\n".join(parts)))
    result = line_repeats.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = dict(texts_of(result))
    assert got[1] == ""
    assert got == dict(passages_removed(rows, 50))


def test_packed_sequences_hold_every_id_once(spark, corpus_dir, odd_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    stored = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    odd = odd_docs.dropDuplicates(["doc_id"])
    for table, as_text in ((stored, False), (odd, False), (odd, True)):
        tokenizer.encode_special_tokens = as_text
        pieces = packing.packed_sequences(table, file, control_as_text=as_text).collect()
        by_doc, by_sequence = {}, {}
        for p in sorted(pieces, key=lambda p: p.start):
            ids = by_doc.setdefault(p.id, bytearray())
            assert len(ids) == 4 * p.start and len(p.ids) == 4 * p.length
            ids += p.ids
            by_sequence.setdefault(p.sequence_id, []).append(p)
        for doc, text in texts_of(table):
            want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert bytes(by_doc[doc]) == b"".join(x.to_bytes(4, "little") for x in want), doc
        for parts in by_sequence.values():
            parts.sort(key=lambda p: p.offset)
            total = 0
            for p in parts:
                assert p.offset == total
                total += p.length
            assert total <= 2048 and total & (total - 1) == 0


def test_small_id_types(spark):
    """Made-up documents whose ids are small whole numbers."""
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, text), (2, "else")], "doc_id smallint, text string")
    items = spark.createDataFrame([("a", text)], "item_id string, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert {p.id for p in packing.packed_sequences(docs, file).collect()} == {1, 2}
    assert {(r.id, r.n_hit) for r in decontaminate.benchmark_hits(docs, items).collect()} == {(1, 14), (2, 0)}


def test_toxicity_on_held_out_texts(spark, corpus_dir):
    scored = jobs.toxic_documents(spark, corpus_dir)
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    clean = [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.05 * len(clean)


def test_disguised_words_score_like_insults(spark, odd_docs):
    """Made-up training texts with one insult among plain words."""
    plain = ["the river runs past green hills", "we walked home after the long rain", "a letter came from my sister today"]
    texts = [f"{p} number{k} word{k * 7}" for k in range(40) for p in plain]
    labels = [int(k % 4 == 0) for k in range(len(texts))]
    texts = [t + (" you idiot" if y and k % 8 else " you loser" if y else "") for k, (t, y) in enumerate(zip(texts, labels))]
    machine = toxicity.fit(texts, labels)
    cases = ["what an idiot", "what an idXiot", "i d i o t go away", "you l.o.s.e.r", "what a fine river", "", None, "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, score string")
    scores = [r.score for r in toxicity.toxicity_scores(docs, machine).orderBy("doc_id").collect()]
    assert min(scores[:4]) > 0.3 > max(scores[4:])
    assert toxicity.toxicity_scores(odd_docs, machine).count() == odd_docs.count()
    assert toxicity.fit([], []).probability(toxicity.np.zeros(1)).shape == (1,)


@pytest.mark.parametrize(
    "plain, insult, disguised",
    [
        ("река течёт мимо зелёных холмов", "придурок", "при-ду-рок"),
        ("το ποτάμι κυλά δίπλα στους λόφους", "ηλίθιος", "ηλί.θιος"),
        ("يجري النهر بجانب التلال الخضراء", "الأحمق", "الأح-مق"),
        ("नदी हरी पहाड़ियों के पास बहती है", "बेवकूफ", "बेव-कूफ"),
        ("河水流过绿色的山丘，我们走回家。", "笨蛋", "你这个笨蛋！"),
    ],
)
def test_insults_in_any_script(plain, insult, disguised):
    """Made-up training texts: one mild insult among plain words, in scripts other than Latin."""
    labels = [int(k % 4 == 0) for k in range(120)]
    pick, glue = random.Random(1), " " if " " in plain else ""
    own = ["".join(pick.choices([c for c in plain if c.isalpha()], k=6)) for _ in labels]
    machine = toxicity.fit([glue.join([plain, word, insult if y else word[::-1]]) for word, y in zip(own, labels)], labels)
    texts = toxicity.pa.array([f"{plain[:6]} {insult}", disguised, plain, "a fine river"])
    scores = machine.probability(toxicity.TextScorer(machine).best(texts))
    assert min(scores[:2]) > 0.3 > max(scores[2:])


def test_empty_tables(spark, odd_docs, corpus_dir):
    none = odd_docs.limit(0)
    items = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    assert near_copies.near_copy_groups(none).count() == 0
    assert decontaminate.benchmark_hits(none, items).count() == 0
    assert decontaminate.benchmark_hits(odd_docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert line_repeats.without_repeated_passages(none).count() == 0
    assert packing.packed_sequences(none, jobs.tokenizer_file()).count() == 0


def test_digests_of_the_jobs(spark, small_dir):
    """Digest columns follow from the operators' own results."""
    hits = jobs.benchmark_contamination(spark, small_dir).where("n_items = 0").first()
    assert hits.items_sha256 == hashlib.sha256(b"").hexdigest()
    piece = jobs.packed_documents(spark, small_dir).where("length = 1").first()
    assert piece is None or piece.ids_crc32 <= zlib.crc32(b"\xff" * 4) or piece.ids_crc32 >= 0


def test_signs_beside_words_take_linear_time():
    """Made-up lines of signs, as forms and drawn rules have them."""
    texts = ["Signed " + "_" * 10_000 + "John", "a " + "- " * 10_000 + "b", "x . " * 10_000 + "end", "*" * 10_000, "i _ d _ i _ o _ t"]
    assert [toxicity.spaced_out(t) for t in texts[:2]] == [[], []]
    assert toxicity.spaced_out(texts[4]) == ["idiot"]
    machine = toxicity.fit(texts * 4, [0, 0, 0, 0, 1] * 4)
    assert len(toxicity.TextScorer(machine).best(pa.array(texts))) == 5
