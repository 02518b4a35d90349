"""Benchmark passages inside training documents, found by winnowed fingerprints.

Of every window of words the smallest k-gram hash is a fingerprint, so two texts
that share a window share a fingerprint. Documents and benchmark items join on
fingerprints, and each hit is extended both ways over equal words; a window counts
only when the extended run is as long as the window. An item shorter than a window
is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from txnwatch.llm.textscan import Words, non_alphanumeric, pieces, short_batches, words
from txnwatch.session import run_dir

#: Bits of the filter that documents' fingerprints pass before they are sent to the
#: join. Its size is fixed; a larger benchmark only lets more of them pass.
FILTER_BITS = 1 << 22

SCAN = "id {id}, n_words long, fp long, length int, at binary, around binary"


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def fingerprints(w: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed k-gram hashes of all texts, and the word where each begins."""
    span = window - gram + 1
    total = len(w.hashes) - window + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, at = w.grams(gram)
    every = np.full(len(w.hashes) - gram + 1, np.iinfo(np.uint64).max, np.uint64)
    every[at] = hashes
    least = sliding(every, span, np.minimum)[:total]
    inside = np.zeros(total, bool)
    inside[w.grams(window)[1]] = True
    least = np.where(inside, least, 0)
    edge = np.zeros(span - 1, np.uint64)
    chosen = every == sliding(np.concatenate([edge, least, edge]), span, np.maximum)[: len(every)]
    at = np.flatnonzero(chosen)
    return every[at], at


def surroundings(w: Words, at: np.ndarray, gram: int, window: int, gap: int) -> np.ndarray:
    """Hashes of the words within a window's reach of each k-gram; ``gap`` outside the text."""
    reach = window - gram
    text = np.searchsorted(w.first, at, side="right") - 1
    index = at[:, None] + np.arange(-reach, gram + reach)
    outside = (index < w.first[text][:, None]) | (index >= w.first[text + 1][:, None])
    return np.where(outside, np.uint64(gap), w.hashes[np.clip(index, 0, len(w.hashes) - 1)])


def _scanner(window: int, gram: int, short: list[int], passing: np.ndarray | None, id_type: pa.DataType):
    """Per text a row with its word count, and a row for each fingerprint that may match.

    With ``passing`` the texts are documents; without it they are benchmark items,
    whose short texts give their whole hash.
    """
    row_type = pa.schema(
        [("id", id_type), ("n_words", pa.int64()), ("fp", pa.int64()), ("length", pa.int32()), ("at", pa.binary()), ("around", pa.binary())]
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            w = words(piece.column("text"), non_alphanumeric())
            n = np.diff(w.first)
            ids = piece.column("id")
            empty = pa.nulls(len(n))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n), *(empty.cast(f.type) for f in list(row_type)[2:])], schema=row_type
            )
            fps, at = fingerprints(w, window, gram)
            if passing is not None:
                keep = passing[(fps % np.uint64(FILTER_BITS)).astype(np.int64)]
                fps, at = fps[keep], at[keep]
            around = surroundings(w, at, gram, window, gap=1 if passing is not None else 2) if len(at) else at
            owner = np.searchsorted(w.first, at, side="right") - 1
            rows = [(owner, fps, 0, [int(x).to_bytes(8, "little") for x in at - w.first[owner]], [x.tobytes() for x in around])]
            for length in short:
                hashes, at = w.grams(length)
                if passing is None:
                    whole = n[np.searchsorted(w.first, at, side="right") - 1] == length
                    hashes, at = hashes[whole], at[whole]
                else:
                    keep = passing[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)]
                    hashes, at = hashes[keep], at[keep]
                if not len(at):
                    continue
                owner = np.searchsorted(w.first, at, side="right") - 1
                order = np.lexsort((at, hashes, owner))
                owner, hashes, at = owner[order], hashes[order], at[order]
                cut = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])]))
                places = np.split((at - w.first[owner]).astype(np.int64), cut[1:])
                rows.append((owner[cut], hashes[cut], length, [p.tobytes() for p in places], [b""] * len(cut)))
            for owner, hashes, length, places, around in rows:
                if len(owner):
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(owner)),
                            pa.nulls(len(owner), pa.int64()),
                            pa.array(hashes.view(np.int64)),
                            pa.array(np.full(len(owner), length, np.int32)),
                            pa.array(places, pa.binary()),
                            pa.array(around, pa.binary()),
                        ],
                        schema=row_type,
                    )

    return scan


def _extender(window: int, gram: int, out: pa.Schema):
    reach = window - gram

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of equal words around each joined fingerprint that are as long as a window."""
        for batch in batches:
            length = batch.column("length").to_numpy()
            places = batch.column("at").to_pylist()
            whole = np.flatnonzero(length)
            count = np.array([len(places[i]) // 8 for i in whole], np.int64)
            begin = np.frombuffer(b"".join(places[i] for i in whole), np.int64)
            row = np.repeat(whole, count)
            end = begin + np.repeat(length[whole], count)
            part = np.flatnonzero(length == 0)
            if len(part):
                width = gram + 2 * reach
                take = lambda name: np.frombuffer(
                    b"".join(batch.column(name).take(pa.array(part)).to_pylist()), np.uint64
                ).reshape(-1, width)
                same = take("around") == take("item_around")
                left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(1)
                right = np.cumprod(same[:, reach + gram :], axis=1).sum(1)
                hit = same[:, reach : reach + gram].all(1) & (left + gram + right >= window)
                at = np.frombuffer(b"".join(places[i] for i in part), np.int64)
                row = np.concatenate([row, part[hit]])
                begin = np.concatenate([begin, (at - left)[hit]])
                end = np.concatenate([end, (at + gram + right)[hit]])
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("item").take(row), pa.array(begin), pa.array(end)], schema=out
            )

    return extend


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    gram: int = 5,
) -> DataFrame:
    """How much of each document stands in a benchmark.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. A window is ``window`` consecutive words of an item, or a whole
    item of fewer words. Returns per distinct id: ``id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window) and ``items`` (sorted ids, as
    strings, of the items with occurring windows).

    Null texts have no words. Documents without an id are left out; rows that share
    an id count as one document, words at the same place once. Items without an id
    mark words but are not named. Empty tables give no rows or no hits.
    """
    spark = docs.sparkSession
    short_batches(spark)
    folder = run_dir(spark, "decontaminate")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    items = items.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))

    scan = _scanner(window, gram, list(range(1, window)), None, pa.string())
    items.mapInArrow(scan, SCAN.format(id="string")).where("fp is not null").write.parquet(f"{folder}/items")
    known = spark.read.parquet(f"{folder}/items")
    bit = F.pmod(F.expr(f"fp & {FILTER_BITS - 1}"), F.lit(FILTER_BITS))
    filled = known.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
    marks = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in filled.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))"))).collect():
        marks[word] = value
    passing = np.unpackbits(marks.view(np.uint8), bitorder="little").astype(bool)
    short = [n for (n,) in known.where("length > 0").select("length").distinct().collect()]

    id_type = docs.schema["id"].dataType
    arrow_id = to_arrow_type(id_type)
    scan = _scanner(window, gram, sorted(short), passing, arrow_id)
    docs.mapInArrow(scan, SCAN.format(id=id_type.simpleString())).write.parquet(f"{folder}/documents")
    scanned = spark.read.parquet(f"{folder}/documents")

    met = scanned.where("fp is not null").join(
        known.select("fp", "length", F.col("id").alias("item"), F.col("around").alias("item_around")), ["fp", "length"]
    )
    out = pa.schema([("id", arrow_id), ("item", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])
    runs = met.select("id", "item", "length", "at", "around", "item_around").mapInArrow(
        _extender(window, gram, out), f"id {id_type.simpleString()}, item string, begin long, end long"
    )
    hit = (
        runs.distinct()
        .select("id", "item", F.explode(F.sequence("begin", F.col("end") - 1)).alias("at"))
        .groupBy("id", "at")
        .agg(F.collect_set("item").alias("items"))
        .groupBy("id")
        .agg(F.count("*").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    counted = scanned.where("n_words is not null").groupBy("id").agg(F.max("n_words").alias("n_words"))
    return counted.join(hit, "id", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated(share: int = 20):
    """The rule by which a document counts as contaminated: one word in ``share`` or more."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
