"""Texts scored by a word-pair model with deleted interpolation.

The probability of a word after another mixes three estimates: how often it followed that
word, how often it stands anywhere, and an equal share for every word. The weights depend
on how often the word before was seen. They are learned by expectation-maximisation on the
counts of texts that were deleted from the estimates; the final estimates count all
texts learned from.

Every word and every pair is counted exactly, however rare. Texts are packed into batches.
Each batch names its distinct words and pairs, which are dealt to groups by their hash; a
group adds up what all batches have of its share and tells each batch the totals. With
them a batch is scored by itself, so a task holds one batch or one group, and no table of
words is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.textscan import GRAM_BASE, mix, pieces, short_batches, white_space, words
from txnwatch.session import run_dir

#: Bytes of text packed into a batch, and bytes of text whose words and pairs make up a group.
PACKED_BYTES, GROUP_BYTES = 8 << 20, 8 << 20
#: Rows of large binaries in a row group of Parquet, which Spark reads into memory as one:
#: a batch of texts is large, what a group tells it is not.
ROWS_OF_TEXTS, ROWS_OF_TOTALS = 1, 50
ROW_LIMIT = "parquet.block.row.count.limit"
#: One in so many texts is deleted to learn the weights.
DELETED = 10
#: What a text is used for.
SCORED, KEPT, HELD_BACK = range(3)
#: The end of a text, which also stands before the next one. Words are even numbers, pairs odd ones.
END, ODD = np.uint64(0), np.uint64(1)
#: Steps of a histogram over two estimates, by halves of powers of two.
STEPS = 80
#: Tokens judged at once, so that what lies between the counts and the scores stays small.
TOKENS_AT_ONCE = 1 << 16


def runs(size: int) -> Iterator[slice]:
    return (slice(start, start + TOKENS_AT_ONCE) for start in range(0, size, TOKENS_AT_ONCE))


def estimates(tokens: int, together: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates from the counts of pairs, words before and words."""
    return together / np.maximum(before, 1), word / max(tokens, 1)


@dataclass
class Model:
    """Totals of the texts learned from, and the weights of the estimates."""

    tokens: int
    kinds: int
    weights: np.ndarray

    def scores(self, together: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rows of known (0 or 1), base score and the model's log10 probability."""
        out = np.empty((3, len(word)))
        for some in runs(len(word)):
            pair, alone = estimates(self.tokens, together[some], before[some], word[some])
            weight = self.weights[frequency_class(before[some])]
            mixed = weight[:, 0] * pair + weight[:, 1] * alone + weight[:, 2] / (self.kinds + 1)
            base = np.log10((word[some] + 0.1) / (self.tokens + 0.1 * (self.kinds + 1)))
            out[:, some] = word[some] > 0, base, np.log10(mixed)
        return out


def frequency_class(count: np.ndarray) -> np.ndarray:
    """0 for none, then one class per power of two."""
    return np.frexp(count.astype(float))[1].clip(0, 63)


def thin(values: np.ndarray) -> bytes:
    """Numbers byte by byte, first all lowest bytes, so that small ones compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def thick(data: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(d, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for d in data]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold ``PACKED_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACKED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    found = table.column(name)
    return found.chunk(0) if found.num_chunks else pa.array([], found.type)


def _text_packer(schema: pa.Schema):
    """Batches of texts with one use: their distinct words, and each token's place among them."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for table in gathered(batches):
            uses = table.column("use").to_numpy()
            for use in np.unique(uses):
                some = table.filter(pa.array(uses == use))
                found = (words(piece.column("text"), white_space()) for piece in pieces(some.combine_chunks().to_batches(), "text"))
                found = [(np.diff(w.first), w.hashes) for w in found]
                size = np.concatenate([n for n, _ in found]) + 1
                key = np.full(size.sum(), END)
                inside = np.ones(len(key), bool)
                inside[np.cumsum(size) - 1] = False
                key[inside] = np.concatenate([hashes for _, hashes in found]) & ~ODD
                distinct, token = np.unique(key, return_inverse=True)
                row = {"batch": batch, "use": int(use), "tokens": len(key), "id": some.column("id").to_pylist(), "size": thin(size.astype(np.uint32))}
                yield pa.RecordBatch.from_pylist([row | {"words": distinct.tobytes(), "token": thin(token.astype(np.uint32))}], schema)
                batch += 1

    return pack


@dataclass
class Keys:
    """The distinct words and then pairs of a batch, and where each token's are."""

    every: np.ndarray
    order: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, packed_words: bytes, packed_token: bytes) -> Keys:
        distinct, token = np.frombuffer(packed_words, np.uint64), thick([packed_token], np.uint32)
        key = np.empty(len(token), np.uint64)
        for some in runs(len(token)):
            word = distinct[token[some]]
            before = distinct[token[some.start - 1]] if some.start else END
            key[some] = mix(np.concatenate([[before], word[:-1]]) * GRAM_BASE + word) | ODD
        order = np.argsort(key)
        key = key[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        every = np.concatenate([distinct, key[new]])
        del key
        pair = np.empty(len(token), np.int32)
        pair[order] = np.cumsum(new, dtype=np.int32) + np.int32(len(distinct) - 1)
        del order
        return cls(every, np.argsort(every, kind="stable").astype(np.int32), token, pair)

    def counts(self) -> np.ndarray:
        return np.bincount(self.word, minlength=len(self.every)) + np.bincount(self.pair, minlength=len(self.every))

    def known(self, totals: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the totals of its pair, the word before and the word."""
        n = np.empty(len(self.every))
        n[self.order] = thick(totals.sort_by("part").column(name).to_pylist(), np.int64)
        word = n[self.word]
        # A word stands before another as often as it stands anywhere; the first of all is the end.
        return n[self.pair], np.concatenate([n[:1], word[:-1]]), word


def _asker(groups: int):
    """The keys of each batch, cut into the groups' shares, with their counts in texts learned from."""
    edges = np.arange(groups, dtype=np.uint64) * np.uint64((2**64 - 1) // groups)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                batch, use, packed, token = (rows.column(c)[i].as_py() for c in ("batch", "use", "words", "token"))
                keys = Keys.of(packed, token)
                every, n = keys.every[keys.order], keys.counts()[keys.order].astype(np.uint32)
                cuts = np.append(np.searchsorted(every, edges), len(every))
                parts = np.flatnonzero(np.diff(cuts))
                share = [slice(cuts[p], cuts[p + 1]) for p in parts]
                columns = [parts.astype(np.int32), [batch] * len(parts), [use] * len(parts), [every[s].tobytes() for s in share], [thin(n[s]) for s in share]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "batch", "use", "keys", "n"])

    return ask


TOTALS = "batch long, part int, use long, kinds long, n binary, kept binary"


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of a group's keys over all batches, for each batch in the order of its keys."""
    keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    use = table.column("use").to_numpy()
    ends = np.cumsum([len(k) for k in keys])
    distinct, each = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.concatenate([thick([x], np.uint32) for x in table.column("n").to_pylist()])
    uses = np.repeat(use.astype(np.int8), np.diff(ends, prepend=0))
    kept, held_back = (np.bincount(each[uses == u], weights=n[uses == u], minlength=len(distinct)).astype(np.int64) for u in (KEPT, HELD_BACK))
    total = kept + held_back
    own = np.split(each, ends[:-1])
    kinds = np.zeros(len(keys), np.int64)  # once for the group
    kinds[0] = np.count_nonzero((total > 0) & (distinct & ODD == 0))
    # Only texts held back are judged by the kept ones.
    columns = [[thin(total[e]) for e in own], [thin(kept[e]) if u == HELD_BACK else b"" for e, u in zip(own, use)]]
    return pa.table([table.column("batch"), table.column("part"), pa.array(use), pa.array(kinds), *(pa.array(c, pa.binary()) for c in columns)], names=["batch", "part", "use", "kinds", "n", "kept"])


def _judge(tokens: int):
    """A histogram of what the kept texts say of the tokens of a batch held back."""

    def judge(texts: pa.Table, totals: pa.Table) -> pa.Table:
        row = texts.select(["words", "token"]).to_pylist()[0]
        together, before, word = Keys.of(row["words"], row["token"]).known(totals, "kept")
        followed, anywhere = estimates(tokens, together, before, word)
        step = lambda p: np.where(p > 0, np.minimum(-2 * np.log2(np.maximum(p, 1e-300)), STEPS - 2), STEPS - 1).astype(np.int64)
        cell = np.empty(len(word), np.int64)
        for some in runs(len(word)):
            cell[some] = (frequency_class(before[some]) * STEPS + step(followed[some])) * STEPS + step(anywhere[some])
        n = np.bincount(cell)
        cells = np.flatnonzero(n)
        sums = [n[cells].astype(float), *(np.bincount(cell, weights=x)[cells] for x in (followed, anywhere))]
        return pa.table([cells, *sums], names=["cell", "n", "followed", "anywhere"])

    return judge


def learned_weights(cells: np.ndarray, n: np.ndarray, followed: np.ndarray, anywhere: np.ndarray, kinds: int, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each class of contexts, by expectation-maximisation."""
    weights = np.full((64, 3), 1 / 3)
    classes = cells // (STEPS * STEPS)
    estimates = np.stack([followed / n, anywhere / n, np.full(len(n), 1 / (kinds + 1))], axis=1) if len(n) else np.zeros((0, 3))
    for _ in range(rounds):
        share = weights[classes] * estimates
        share *= (n / share.sum(1))[:, None]
        # One more token for each estimate keeps all weights above zero.
        new = np.stack([np.bincount(classes, weights=share[:, i], minlength=64) for i in range(3)], axis=1) + 1
        weights = new / new.sum(1)[:, None]
    return weights


def _scorer(model: Model, schema: pa.Schema):
    """One row per text of a batch."""

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        size = thick([row["size"]], np.uint32).astype(np.int64)
        scores = model.scores(*Keys.of(row["words"], row["token"]).known(totals, "n"))
        known, base, whole = np.add.reduceat(scores, np.cumsum(size) - size, axis=1)
        columns = [row["id"], np.full(len(size), row["use"] != SCORED), size, np.rint(known).astype(np.int64), base, whole]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return score


def text_scores(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text, by a model of the texts for which ``learn`` holds.

    Tokens are words, parted by white space and with A-Z lower-cased, and an end after each
    text; a null or empty text is its end alone. Returns one row per row of ``docs``: ``id``;
    ``learned``; ``n_tokens``; ``n_known``, those seen in texts learned from;
    ``train_tokens``, their number there; ``base_score``, by smoothed counts of single words;
    and ``score``. Without texts to learn from, all words are equally unlikely. Rows are never
    merged, also those equal in id, and other columns are not read.
    """
    spark = docs.sparkSession
    short_batches(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PACKED_BYTES)
    folder = run_dir(spark, "language-model")
    held_back = F.pmod(F.xxhash64(F.col(text_column)), F.lit(DELETED)) == 0
    use = F.when(~F.coalesce(learn, F.lit(False)), SCORED).when(held_back, HELD_BACK).otherwise(KEPT)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), use.cast("long").alias("use"))

    id_type = docs.schema["id"].dataType.simpleString()
    id_arrow = spark.createDataFrame([], docs.select("id").schema).toArrow().schema.field("id").type
    numbers, packed = [(c, pa.int64()) for c in ("batch", "use", "tokens")], [(c, pa.binary()) for c in ("size", "words", "token")]
    packer = _text_packer(pa.schema([*numbers, ("id", pa.list_(id_arrow)), *packed]))
    docs.mapInArrow(packer, f"batch long, use long, tokens long, id array<{id_type}>, size binary, words binary, token binary").write.option(ROW_LIMIT, ROWS_OF_TEXTS).parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    of_use = lambda u: F.coalesce(F.sum(F.when(F.col("use") == u, F.col("tokens"))), F.lit(0))
    kept, tokens, every = texts.agg(of_use(KEPT), of_use(KEPT) + of_use(HELD_BACK), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    # A token and its blank take about six bytes.
    asked = texts.select("batch", "use", "words", "token").mapInArrow(_asker(6 * every // GROUP_BYTES + 1), "part int, batch long, use long, keys binary, n binary")
    asked.groupBy("part").applyInArrow(_add_up, TOTALS).write.option(ROW_LIMIT, ROWS_OF_TOTALS).parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    kinds = totals.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]

    both = lambda a, b: a.groupBy("batch").cogroup(b.groupBy("batch"))
    judged = both(texts.where(F.col("use") == HELD_BACK).select("batch", "words", "token"), totals.where(F.col("use") == HELD_BACK).select("batch", "part", "kept"))
    cells = judged.applyInArrow(_judge(kept), "cell long, n double, followed double, anywhere double")
    sums = cells.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "followed", "anywhere")]).toArrow().sort_by("cell")
    model = Model(tokens, kinds, learned_weights(*(sums.column(c).to_numpy() for c in ("cell", "n", "followed", "anywhere")), kinds))

    last = pa.schema([("id", id_arrow), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    scored = both(texts.drop("tokens"), totals.select("batch", "part", "n"))
    result = scored.applyInArrow(_scorer(model, last), f"id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return result.select("id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
