"""Toxic texts, found by a subsequence string-kernel machine over their words.

Two words are alike when they share letters in the same order, near together: the
kernel sums over common three-letter subsequences, each weighted down for every
letter it skips. So "idXiot" or "i-d-i-o-t" stay close to the insult they disguise.
The machine learns from labelled texts alone. A text is a bag of words of which one
at least is toxic if the text is; landmark words span the kernel's space (Nyström),
and a linear support vector machine in that space separates toxic words from others.
Since the kernel is a dot product of letter-triple weights, the trained machine is
one table over letter triples, and scoring a word is a few look-ups. Triples of
letters other than a to z share the table's end by their hashes, so the machine learns
from labelled texts in any script.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.textscan import pieces, short_batches, white_space, words

LETTERS = 27  # 0 is padding, 1 to 26 are a to z; letters of other scripts have larger codes
HASHED_BITS = 15  # of the places for triples with other letters
TRIPLES = LETTERS**3 + (1 << HASHED_BITS)
SPAN = 7  # letters from the first to the last of a triple at most
DECAY = 0.7  # per letter of a triple's span
LONGEST = 24  # longer words are read in overlapping windows
#: Digits and signs that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Word scores that a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000
STEPS = [(i, j) for i in range(1, SPAN - 1) for j in range(i + 1, SPAN)]


#: Letters and vowel signs of scripts other than Latin, and those written without spaces.
OTHER_LETTERS = re.compile(r"[^\W\d_]|[\u0900-\u109f\u1780-\u17d3]")
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17d3\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def letters(word: str) -> str:
    """The word's letters: accents dropped, look-alikes read, the rest left out.

    A word is read in the script most of its letters are in, a to z or any other, so
    letters borrowed from another script do not hide it.
    """
    word = word.strip(".,;:!?\"'()")
    if word.isascii() and word.isalpha():
        return word.lower()
    if any(map(str.isdigit, word)) or not word.isalnum():
        word = "".join(LOOKALIKES.get(c, c) for c in word) if any(map(str.isalpha, word)) else ""
    word = unicodedata.normalize("NFD", word.lower().replace("ß", "s"))
    latin = re.sub("[^a-z]+", "", word)
    if word.isascii():
        return latin
    other = "".join(c for c in word if c >= "\u0370" and OTHER_LETTERS.match(c))
    return other if len(other) > len(latin) else latin


def readings(word: str) -> list[str]:
    """The word's letters; of a run written without spaces, those of every two neighbours.

    Each sign of such a run counts as three letters, as two of them may be a word.
    """
    if word.isascii() or not (runs := UNSPACED.findall(word)):
        return [letters(word)]
    pairs = {run[i : i + 2] for run in runs for i in range(max(1, len(run) - 1))}
    return [letters(UNSPACED.sub(" ", word)), *sorted("".join(c * 3 for c in pair) for pair in pairs)]


def coded(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of each string, or of each of its windows; and the string of each row."""
    rows, owner = [], []
    for i, s in enumerate(strings):
        if len(s) <= LONGEST:
            rows.append(s)
            owner.append(i)
        else:
            for k in range(0, len(s) - LONGEST // 2, LONGEST // 2):
                rows.append(s[k : k + LONGEST])
                owner.append(i)
    width = max([3, *map(len, rows)])
    text = "".join(r.ljust(width, "`") for r in rows)
    raw = np.frombuffer(text.encode(), np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (raw.reshape(-1, width) - 96).astype(np.int32), np.array(owner, np.int64)


def triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Letter triples of all rows (0 where one is padding), for each way to skip letters."""
    mixed = codes.size and codes.max() >= LETTERS
    for i, j in STEPS:
        if j < codes.shape[1]:
            a, b, c = codes[:, : codes.shape[1] - j], codes[:, i : codes.shape[1] - j + i], codes[:, j:]
            place = (a * LETTERS + b) * LETTERS + c
            if mixed:
                x, y, z = (v.astype(np.uint32) for v in (a, b, c))
                hashed = (((x * 2654435761 ^ y) * 2246822519 ^ z) * 3266489917) >> (32 - HASHED_BITS)
                place = np.where((a >= LETTERS) | (b >= LETTERS) | (c >= LETTERS), LETTERS**3 + hashed.astype(np.int32), place)
            yield np.where(c > 0, place, 0), DECAY ** (j - 2)


def lengths(codes: np.ndarray) -> np.ndarray:
    """Norm of each row's triple weights, which makes the kernel of equal words about 1."""
    n = (codes > 0).sum(1)
    total = sum(np.maximum(n - j, 0) * DECAY ** (2 * (j - 2)) for _, j in STEPS)
    return np.sqrt(np.maximum(total, 1e-9))


def kernel(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Dot product of each row's triple weights with the columns of ``table``."""
    total = sum(table[at].sum(1) * weight for at, weight in triples(codes))
    return total / lengths(codes).reshape(-1, *[1] * (table.ndim - 1))


def landmark_table(landmarks: list[str]) -> np.ndarray:
    codes, owner = coded(landmarks)
    norm = lengths(codes)
    table = np.zeros((TRIPLES, len(landmarks)))
    for at, weight in triples(codes):
        np.add.at(table, (at, owner[:, None]), weight / norm[:, None])
    table[0] = 0
    return table


@dataclass
class Machine:
    """``table``: weight of each letter triple; a text's score is logistic in its most toxic word's."""

    table: np.ndarray
    bias: float
    slope: np.ndarray

    def word_scores(self, strings: list[str]) -> np.ndarray:
        out = np.full(len(strings), -1.0)
        by_length = sorted((i for i, s in enumerate(strings) if len(s) > 2), key=lambda i: len(strings[i]))
        for k in range(0, len(by_length), 20_000):
            part = by_length[k : k + 20_000]
            codes, owner = coded([strings[i] for i in part])
            best = np.full(len(part), -1.0)
            np.maximum.at(best, owner, np.maximum(kernel(codes, self.table) + self.bias, -1.0))
            out[part] = best
        return out

    def probability(self, best: np.ndarray) -> np.ndarray:
        """Of each text, from its highest word score."""
        return 1 / (1 + np.exp(-(best * self.slope[1] + self.slope[0])))


def _linear_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 10.0) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine by Newton steps on its active rows."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) / c
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, wa = x[active], weight[active]
        new = np.linalg.solve(ridge + (xa * wa[:, None]).T @ xa, (xa * wa[:, None]).T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = 0.5 * w + 0.5 * new if _ > 10 else new
    return w[:-1], w[-1]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.05
        w += np.clip(np.linalg.solve(h, x.T @ (y - p) - 0.05 * w), -5, 5)
    return w


def varied(strings: list[str], most: int) -> list[str]:
    """The first strings, without those much like one already taken."""
    strings = strings[: 8 * most]
    alike = kernel(coded([s[:LONGEST] for s in strings])[0], landmark_table([s[:LONGEST] for s in strings]))
    taken: list[int] = []
    for i in range(len(strings)):
        if len(taken) < most and (not taken or alike[i, taken].max() < 0.7):
            taken.append(i)
    return [strings[i][:LONGEST] for i in taken]


def fit(texts: list[str | None], toxic: list[int], landmarks: int = 128) -> Machine:
    """Train on labelled texts. Without a word that marks toxic texts, all score low."""
    read = lru_cache(maxsize=None)(readings)
    bags = [sorted({s for w in (t or "").lower().split() for s in read(w) if len(s) > 2} | set(spaced_out(t or ""))) for t in texts]
    y = np.array(toxic, float)
    rate = y.mean() if len(y) else 0.0
    in_toxic, in_all = Counter(), Counter()
    for bag, label in zip(bags, y):
        in_all.update(bag)
        if label:
            in_toxic.update(bag)
    # Words seen in toxic texts far more often than chance would have them there.
    share = {s: (n + 4 * rate) / (in_all[s] + 4) for s, n in in_toxic.items() if n >= 3}
    surprise = lambda s: in_toxic[s] * np.log(max(share[s], 1e-9) / max(rate, 1e-9))
    marks = sorted((s for s in share if share[s] > max(0.6, 1 - (1 - rate) / 2) and surprise(s) > 6), key=lambda s: (-surprise(s), s))
    if not marks:
        return Machine(np.zeros(TRIPLES), -1.0, np.array([np.log(max(rate, 1e-3) / max(1 - rate, 1e-3)), 0.0]))
    plain = sorted(s for s, n in in_all.items() if not in_toxic[s] and n > 0)
    pick = np.random.default_rng(7)
    others = [plain[i] for i in pick.permutation(len(plain))[:3000]]
    chosen = varied(marks, landmarks // 2) + varied(others, landmarks // 2)
    table = landmark_table(chosen)
    gram = kernel(coded(chosen)[0], table)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    good = values > 1e-6 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])
    features = lambda strings: np.vstack([kernel(coded([s[:LONGEST] for s in strings[k : k + 5000]])[0], table) for k in range(0, len(strings), 5000)]) @ project
    positive, negative = marks[:400], others
    for _ in range(3):
        strings = positive + negative
        label = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
        seen = np.array([in_toxic[s] for s in positive], float)
        weight = np.r_[seen * len(negative) / seen.sum(), np.ones(len(negative))]
        w, bias = _linear_machine(features(strings), label, weight)
        machine = Machine(table @ (project @ w), bias, np.zeros(2))
        # Words of clean texts that look toxic so far are the next round's examples.
        scores = machine.word_scores(plain)
        negative = sorted(set(negative) | {plain[i] for i in np.argsort(-scores)[:1000] if scores[i] > -1})
    vocabulary = list(in_all)
    known = dict(zip(vocabulary, machine.word_scores(vocabulary).tolist()))
    best = np.array([max([-1.0, *(known[s] for s in bag)]) for bag in bags])
    machine.slope = _logistic(best[:, None], y)
    return machine


def spaced_out(text: str) -> list[str]:
    """Words written one letter at a time: ``i d i o t``.

    A letter is never one of the signs between letters, so a text is read in linear time.
    """
    return [letters(m) for m in re.findall(r"(?<!\S)(?:[^\s._*-][ ._*-]++){3,}[^\s._*-](?!\S)", text.lower())]


class TextScorer:
    """The highest word score of each text; scores of words seen before are kept."""

    def __init__(self, machine: Machine):
        self.machine = machine
        self.known, self.scores = np.zeros(0, np.uint64), np.zeros(0)

    def best(self, texts: pa.Array) -> np.ndarray:
        w = words(texts, white_space())
        best = np.full(len(texts), -1.0)
        if not len(w.hashes):
            return best
        hashes, first, inverse = np.unique(w.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            raw = w.data.tobytes()
            read = [readings(raw[s:e].decode(errors="replace")) for s, e in zip(w.starts[first[new]].tolist(), w.ends[first[new]].tolist())]
            scores = np.full(len(read), -1.0)
            np.maximum.at(scores, np.repeat(np.arange(len(read)), [len(r) for r in read]), self.machine.word_scores([s for r in read for s in r]))
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known)
            self.known = known[order]
            self.scores = np.concatenate([self.scores, scores])[order]
        each = self.scores[np.searchsorted(self.known, hashes)][inverse]
        owner = np.searchsorted(w.first, np.arange(len(each)), side="right") - 1
        full = np.flatnonzero(np.diff(w.first))
        best[full] = np.maximum.reduceat(each, w.first[full])
        # Single letters in a row may spell a word.
        single = w.ends - w.starts == 1
        runs = single[:-3] & single[1:-2] & single[2:-1] & single[3:] if len(single) > 3 else np.zeros(0, bool)
        for i in np.unique(owner[np.flatnonzero(runs)]):
            best[i] = max([best[i], *self.machine.word_scores(spaced_out(texts[int(i)].as_py()))])
        if len(self.known) > REMEMBERED:
            self.known, self.scores = np.zeros(0, np.uint64), np.zeros(0)
        return best


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, most_per_label: int
) -> tuple[list[str | None], list[int]]:
    """At most ``most_per_label`` labelled texts of each label, chosen by a hash of their ids."""
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")).where("id is not null and y in (0, 1)")
    chosen = None
    for y in (0, 1):
        part = labels.where(F.col("y") == y).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_per_label)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(chosen, "id").select("id", "text", "y").toArrow().sort_by([("id", "ascending")])
    return rows.column("text").to_pylist(), rows.column("y").to_pylist()


def toxicity_scores(docs: DataFrame, machine: Machine, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add ``score_column``, the probability that the text is toxic, to all rows.

    Whole texts are read. A null, empty or letterless text gets the score of a text
    without any toxic word. All columns pass through, and rows are never merged; a
    column that already has the score's name is replaced.
    """
    short_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != score_column]
    schema = docs.select(kept).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(machine)
        for piece in pieces(batches, text_column):
            found = machine.probability(scorer.best(piece.column(text_column)))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found)], names=[*piece.schema.names, score_column])

    from pyspark.sql.types import DoubleType

    return docs.select(kept).mapInArrow(score, schema.add(score_column, DoubleType()))
