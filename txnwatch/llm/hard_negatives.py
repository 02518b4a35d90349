"""Hard negatives: vectors of another label that are nearly as close as a positive.

Vectors are rounded to whole numbers, ordered by label and along a Hilbert curve, and
written as Parquet blocks of neighbours. Each block carries the least and the largest
value of every dimension. From these, interval arithmetic tells between what bounds the
inner products of an anchor with a whole block lie, and so which blocks its windows of
scores can do without. The others are read and multiplied, and the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.llm.packing import hilbert_keys
from txnwatch.session import run_dir

#: Vectors of a block, anchors that search together, blocks and zone maps met by a task.
BLOCK, TOGETHER, BLOCKS_READ, ZONES_READ = 1024, 4096, 64, 8192
#: Dimensions and bits of the curve; anchors multiplied at once.
DIMENSIONS, BITS, TILE = 6, 8, 512

KEYED = "id long, label long, vector array<double>, anchor boolean, size int, key long"
BLOCKS = "block long, size int, label long, n int, ids binary, vectors binary, low binary, high binary, anchors binary, sure binary"
ANCHORS = "anchor_id long, label long, size int, block long, vector binary, low array<double>, high array<double>"
FOUND = "anchor_id long, slot int, id long, score double"


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Place of each vector's direction on a Hilbert curve through a few projections."""
    signs = np.random.default_rng(5).choice([-1.0, 1.0], (vectors.shape[1], DIMENSIONS))
    length = np.linalg.norm(vectors, axis=1)
    along = vectors @ signs / np.where(length > 0, length, 1)[:, None]
    return hilbert_keys(((np.tanh(along) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def packed(matrix: np.ndarray) -> bytes:
    """A matrix of whole numbers, in 16 bits each where they fit."""
    small = not matrix.size or np.abs(matrix).max() < 1 << 15
    return matrix.astype(np.int16 if small else np.float64).tobytes()


def unpacked(data: bytes, size: int, rows: int) -> np.ndarray:
    kind = np.int16 if len(data) == 2 * size * rows else np.float64
    return np.frombuffer(data, kind).astype(np.float64).reshape(rows, size)


def matrix_of(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest finite scores of each row: rows and columns, ties to the first column."""
    width = scores.shape[1]
    if width > k:
        least = np.partition(scores, width - k, axis=1)[:, width - k]
        above = scores > least[:, None]
        level = (scores == least[:, None]) & np.isfinite(scores)
        above |= level & (np.cumsum(level, axis=1) <= (k - above.sum(1))[:, None])
    else:
        above = np.isfinite(scores)
    return np.nonzero(above)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        keys = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            keys[rows] = curve_keys(matrix_of(batch.column("vector").take(pa.array(rows)), int(size)))
        yield batch.append_column("key", pa.array(keys))


def _block_writer(positives: int):
    """Blocks of vectors in order, equal in size and label, with the anchors among them."""

    def row(table: pa.Table, size: int, label: int, number: int) -> tuple:
        table = table.sort_by([("id", "ascending")])
        ids, vectors = table.column("id").to_numpy(), matrix_of(table.column("vector"), size)
        at = np.flatnonzero(table.column("anchor").to_numpy())
        scores = vectors[at] @ vectors.T
        scores[np.arange(len(at)), at] = -np.inf
        # Each anchor's positives score this at least, as so many do in its own block.
        sure = np.partition(scores, -positives, axis=1)[:, -positives] if len(ids) > positives else np.full(len(at), -np.inf)
        limits = vectors.min(0).tobytes(), vectors.max(0).tobytes()
        return number, size, label, len(ids), ids.tobytes(), packed(vectors), *limits, at.astype(np.int32).tobytes(), sure.tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        names = [c.split()[0] for c in BLOCKS.split(", ")]
        held: list[pa.RecordBatch] = []
        now = None

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row(pa.Table.from_batches(held), *now, number)))], schema=schema)

        for batch in batches:
            kinds = np.stack([batch.column("size").to_numpy().astype(np.int64), batch.column("label").to_numpy()], axis=1)
            start = 0
            while start < len(kinds):
                kind = tuple(kinds[start].tolist())
                room = BLOCK - sum(b.num_rows for b in held)
                if held and (kind != now or not room):
                    yield flush()
                    held, number, room = [], number + 1, BLOCK
                now = kind
                same = np.flatnonzero((kinds[start : start + room] != kinds[start]).any(1))
                taken = int(same[0]) if len(same) else min(room, len(kinds) - start)
                held.append(batch.slice(start, taken))
                start += taken
        if held:
            yield flush()

    whole, small, data = pa.int64(), pa.int32(), pa.binary()
    schema = pa.schema(list(zip([c.split()[0] for c in BLOCKS.split(", ")], [whole, small, whole, small, *[data] * 6])))
    return write


def write_blocks(vectors: DataFrame, folder: str, positives: int) -> DataFrame:
    """Write ``vectors`` (id, label, vector, anchor) as blocks of neighbours and read them."""
    rows = vectors.select("id", "label", "vector", "anchor", F.size("vector").alias("size"))
    keyed = rows.mapInArrow(_keyed, KEYED)
    order = ("size", "label", "key", "id")
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_block_writer(positives), BLOCKS).write.parquet(folder)
    return vectors.sparkSession.read.schema(BLOCKS).parquet(folder)


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor of each block, with the least score that its positives have."""
    for batch in batches:
        for r in batch.to_pylist():
            at, ids = np.frombuffer(r["anchors"], np.int32), np.frombuffer(r["ids"], np.int64)
            if len(at):
                vectors = unpacked(r["vectors"], r["size"], r["n"])[at]
                sure = np.frombuffer(r["sure"], np.float64)
                columns = [ids[at], np.full(len(at), r["label"]), np.full(len(at), r["size"], np.int32), np.full(len(at), r["block"])]
                parts = [pa.array([x.tolist()[i : i + 1] for i in range(len(at))], pa.list_(pa.float64())) for x in (sure, np.full(len(at), np.inf))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([v.tobytes() for v in vectors]), *parts], names=["anchor_id", "label", "size", "block", "vector", "low", "high"])


class Anchors:
    """Anchors of one task as matrices; each has windows of scores to fill."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("anchor_id", "ascending")])
        self.ids, self.labels = table.column("anchor_id").to_numpy(), table.column("label").to_numpy()
        self.vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(len(self.ids), -1)
        slots = max(map(len, table.column("low").to_pylist()), default=0)
        fill = lambda name, rest: np.array([x + [rest] * (slots - len(x)) for x in table.column(name).to_pylist()], float).reshape(len(self.ids), slots)
        self.low, self.high = fill("low", np.inf), fill("high", -np.inf)

    def may_need(self, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool) -> np.ndarray:
        """In which of the blocks any anchor may find something."""
        plus, minus = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = plus @ high.T + minus @ low.T, plus @ low.T + minus @ high.T
        fits = ((most[:, :, None] >= self.low[:, None]) & (least[:, :, None] <= self.high[:, None])).any(2)
        return (fits & ((self.labels[:, None] == labels) == same_label)).any(0)


def _chooser(same_label: bool):
    def choose(key, anchors: pa.Table, zones: pa.Table) -> pa.Table:
        """The blocks in which any of the anchors may find something."""
        chosen = np.zeros(0, np.int64)
        if anchors.num_rows and zones.num_rows:
            held, blocks, labels = Anchors(anchors), zones.column("block").to_numpy(), zones.column("label").to_numpy()
            low, high = (np.frombuffer(b"".join(zones.column(c).to_pylist()), np.float64).reshape(len(blocks), -1) for c in ("low", "high"))
            tiles = [slice(start, start + TILE) for start in range(0, len(blocks), TILE)]
            chosen = blocks[np.concatenate([held.may_need(labels[t], low[t], high[t], same_label) for t in tiles])]
        columns = [pa.array(np.full(len(chosen), k.as_py()), pa.int64()) for k in key[1:3]]
        return pa.table([*columns, pa.array(chosen, pa.int64())], names=["pool", "team", "block"])

    return choose


def _searcher(same_label: bool, k: int):
    def search(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        """The k best of each window: highest score first, ties to the smaller id."""
        out: list[np.ndarray] = []
        rows = blocks.sort_by([("block", "ascending")]).to_pylist() if anchors.num_rows else []
        everyone = Anchors(anchors) if rows else None
        for start in range(0, len(everyone.ids) if rows else 0, TILE):
            part = slice(start, start + TILE)
            ids, labels, vectors, low, high = (x[part] for x in (everyone.ids, everyone.labels, everyone.vectors, everyone.low, everyone.high))
            slots = low.shape[1]
            # The best so far: scores and ids, k of each window.
            best, names = np.full((len(ids), slots, k), -np.inf), np.zeros((len(ids), slots, k), np.int64)
            for r in rows:
                at = np.flatnonzero((labels == r["label"]) == same_label)
                if not len(at):
                    continue
                others = np.frombuffer(r["ids"], np.int64)
                scores = vectors[at] @ unpacked(r["vectors"], r["size"], r["n"]).T
                scores[ids[at][:, None] == others] = -np.inf
                for slot in range(slots):
                    floor = np.maximum(low[at, slot], best[at, slot].min(1))[:, None]
                    row, column = best_columns(np.where((scores >= floor) & (scores <= high[at, slot][:, None]), scores, -np.inf), k)
                    if not len(row):
                        continue
                    hit, first, n = np.unique(row, return_index=True, return_counts=True)
                    place = np.arange(len(row)) - np.repeat(first, n)
                    new, new_names = np.full((len(hit), k), -np.inf), np.zeros((len(hit), k), np.int64)
                    new[np.repeat(np.arange(len(hit)), n), place] = scores[row, column]
                    new_names[np.repeat(np.arange(len(hit)), n), place] = others[column]
                    all_scores = np.concatenate([best[at[hit], slot], new], axis=1)
                    all_names = np.concatenate([names[at[hit], slot], new_names], axis=1)
                    order = np.lexsort((all_names, -all_scores), axis=1)[:, :k]
                    best[at[hit], slot] = np.take_along_axis(all_scores, order, 1)
                    names[at[hit], slot] = np.take_along_axis(all_names, order, 1)
            i, slot, place = np.nonzero(np.isfinite(best))
            out.append((ids[i], slot, names[i, slot, place], best[i, slot, place]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        return pa.table([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, types)], names=["anchor_id", "slot", "id", "score"])

    return search


def search_windows(anchors: DataFrame, blocks: DataFrame, folder: str, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest scores of each anchor's windows, from the blocks that may hold them.

    ``anchors`` has anchor_id, label, size, block, vector and the windows' limits ``low``
    and ``high``. Returns anchor_id, slot (the window), rank from 1, id and score. A label's
    positives lie in its own blocks alone. Anchors search in teams, and blocks are dealt to
    parts, so that a task's share does not grow with the table.
    """
    spark = anchors.sparkSession
    pool = F.col("label") if same_label else F.lit(0).cast("long")
    anchors, blocks = anchors.withColumn("pool", pool), blocks.withColumn("pool", pool)
    shares = lambda df, **most: df.groupBy("size", "pool").agg(*[F.ceil(F.count("*") / n).alias(name) for name, n in most.items()])
    sizes = shares(anchors, teams=TOGETHER).join(shares(blocks, zone_parts=ZONES_READ, parts=BLOCKS_READ), ["size", "pool"])
    own = lambda n: F.pmod(F.xxhash64("block"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    keys = ("size", "pool", "team", "part")
    # Columns get new names of their own, since both sides of a meeting come from the same blocks.
    dealt = lambda df, part, *columns: df.withColumn("part", part).select(*[F.col(c).alias(c) for c in (*keys, *columns)]).groupBy(*keys)

    anchors = anchors.join(sizes, ["size", "pool"]).withColumn("team", own("teams"))
    asking = ("anchor_id", "label", "vector", "low", "high")
    zones = blocks.select("size", "pool", "block", "label", "low", "high").join(sizes, ["size", "pool"]).withColumn("team", every("teams"))
    asked = dealt(anchors, every("zone_parts"), *asking).cogroup(dealt(zones, own("zone_parts"), "block", "label", "low", "high"))
    chosen = "pool long, team long, block long"
    asked.applyInArrow(_chooser(same_label), chosen).write.parquet(folder)

    read = spark.read.schema(chosen).parquet(folder).join(blocks.select("size", "block", "label", "n", "ids", "vectors"), "block")
    read = read.join(sizes, ["size", "pool"])
    met = dealt(anchors, every("parts"), *asking).cogroup(dealt(read, own("parts"), "block", "label", "n", "ids", "vectors"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    found = met.applyInArrow(_searcher(same_label, k), FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("anchor_id", "slot", "rank", "id", "score")


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: float = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest negatives in a window.

    A component x counts as floor(``scale`` * x), and a score is the inner product of two
    such vectors. An anchor (a row for which ``anchor`` holds) has as positives the rows of
    its label with the highest scores. Its negatives for a positive are rows of other labels
    that score between ``window[0]`` and ``window[1]`` percent of the positive's score; those
    with the highest scores are returned, ties going to the smaller id. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without id, label or vector take no part, nor do empty vectors and those with a
    null or non-finite component. Of several rows with one id the one of largest label and
    vector counts. Only vectors of equal length are compared. A positive of negative score
    has an empty window. Scores are exact up to 2**53. Other columns are not read.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard-negatives")
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    )
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(~F.exists("vector", odd))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    rows = rows.groupBy("id").agg(F.max(F.struct("label", whole.alias("vector"), "anchor")).alias("r")).select("id", "r.*")
    blocks = write_blocks(rows, f"{folder}/blocks", positives)
    blocks.select("block", "size", "label", "n", "ids", "vectors", "anchors", "sure").where("length(anchors) > 0").mapInArrow(_anchor_rows, ANCHORS).write.parquet(f"{folder}/anchors")
    anchors = spark.read.schema(ANCHORS).parquet(f"{folder}/anchors")

    search_windows(anchors, blocks, f"{folder}/positive-blocks", True, positives).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives").select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    ranked = F.sort_array(F.collect_list(F.struct("rank", "positive_score")))
    limits = near.groupBy("anchor_id").agg(ranked.alias("p"))
    share = lambda percent: F.transform("p", lambda p: p["positive_score"] * percent / 100)
    limits = limits.select("anchor_id", share(window[0]).alias("low"), share(window[1]).alias("high"))
    far = search_windows(anchors.drop("low", "high").join(limits, "anchor_id"), blocks, f"{folder}/negative-blocks", False, negatives)
    far = far.select("anchor_id", F.col("slot") + 1, F.col("rank"), F.col("id"), F.col("score").cast("long")).toDF("anchor_id", "slot", "rank", "negative_id", "negative_score")
    return far.join(near.withColumnRenamed("rank", "slot"), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"), "negative_score"
    )
