"""Groups of near copies: all documents linked by a high Jaccard similarity.

A document is the set of its distinct word shingles. Two documents link when
their sets overlap enough; a group is everything reachable by links. No link is
missed and none is estimated:

1. Candidates. Sets of similar size are cut into the same hash ranges. Sets that
   may link differ in fewer elements than there are ranges, so at least one range
   holds the same elements in both: its content is the key they meet under. Of
   its ranges, a set sends the fullest, as many as it may differ in and one more:
   the fullest range that two linked sets share is then among those of both, and
   short ranges, which a common phrase may fill, are seldom sent. Keys are combined
   inside each task before that, so a group of very many copies sends one row per
   task and key.
2. Tiles. Documents that candidates connect are dealt to tiles by size band; large
   clusters are cut into blocks, and every two blocks of bands that can match meet
   in one tile. In a tile, hashed bitmaps bound the overlap of two sets from above
   by their bit counts, and only pairs that pass are intersected exactly.
3. Connected components of the exact links, found by distributed rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.components import connected_components
from txnwatch.llm.textscan import mix, pieces, short_batches, white_space, words
from txnwatch.session import run_dir

SIZE, NEAR, SAME, OWN = 0, 1, 2, 5
#: Keys held in a task before they are combined and sent.
HELD_KEYS = 300_000
#: A tile's block holds at most so many documents and about so many shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 500_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, back to back, and n + 1 offsets.

    A text of fewer words than ``width`` has one shingle, the whole sequence; a
    text without words has none.
    """
    w = words(texts, white_space())
    n_words = np.diff(w.first)
    hashes, at = w.grams(width)
    owner = np.searchsorted(w.first, at, side="right") - 1
    for n in range(1, width):
        short = np.flatnonzero(n_words == n)
        if len(short):
            h, begin = w.grams(n)
            hashes = np.concatenate([hashes, h[np.searchsorted(begin, w.first[short])]])
            owner = np.concatenate([owner, short])
    order = np.argsort(hashes)
    small = owner[order].astype(np.uint16) if len(texts) < 65536 else owner[order]
    order = order[np.argsort(small, kind="stable")]
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


class Bands:
    """Size bands, and into how many hash ranges the sets of each band are cut."""

    def __init__(self, percent: int):
        self.percent = percent
        ratio = max(1.35, 110 / percent)
        upper = [1]
        while upper[-1] < 1 << 31:
            upper.append(max(upper[-1] + 1, int(upper[-1] * ratio)))
        self.upper = np.array(upper, np.int64)
        self.ranges = []
        for k, most in enumerate(upper):
            # Two linked sets of at most ``most`` elements differ in at most so many.
            differ = 2 * most * (100 - percent) // (100 + percent)
            least = max(1, (upper[k - 1] + 1) * percent // 100) if k else 1
            # Few ranges with several elements each: short ones would tie documents that
            # share a common phrase. Large sets need spare ranges for those that are empty.
            expected = lambda ranges: ranges * math.exp(-least / ranges)
            spare = math.ceil(expected(differ + 1) + 2 * math.sqrt(expected(differ + 1))) if differ else 0
            while spare > 8 and spare < (empty := expected(differ + 1 + spare)) + math.sqrt(empty):
                spare += max(1, spare // 50)
            self.ranges.append(differ + 1 + spare)
        self.ranges = np.array(self.ranges, np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.upper, sizes)

    def differ(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """In how many elements sets may differ from one they link with in ``band``."""
        partner = np.minimum(self.upper[band], sizes * 100 // self.percent)
        return (sizes + partner) * (100 - self.percent) // (100 + self.percent)


def range_keys(hashes: np.ndarray, offsets: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which linked sets are sure to meet, and the set each belongs to.

    A set that may differ from another in n elements shares all but n ranges with it,
    so the fullest one they share is among the n + 1 fullest of each. Empty ranges
    give no key; a set with fewer than n + 1 others is cut again by another hash,
    until it has them, so two linked sets always share a key of one of the cuts.
    """
    sizes = np.diff(offsets)
    own = bands.of(sizes)
    reach = bands.of(sizes * 100 // bands.percent)
    out_keys, out_sets = [], []
    for up in (0, 1):
        sets = np.flatnonzero((sizes > 0) & (own + up <= reach))
        cut = 0
        while len(sets):
            n = sizes[sets]
            begin = np.concatenate([[0], np.cumsum(n)])
            take = np.repeat(offsets[sets] - begin[:-1], n) + np.arange(begin[-1])
            local = np.repeat(np.arange(len(sets)), n)
            h, band = hashes[take], own[sets] + up
            if cut:
                h = mix(h + np.uint64(cut))
                order = np.lexsort((h, local))
                h = h[order]
            part = ((h >> np.uint64(32)) * np.repeat(bands.ranges[band], n).astype(np.uint64)) >> np.uint64(32)
            edge = np.ones(len(h), bool)
            edge[1:] = (part[1:] != part[:-1]) | (local[1:] != local[:-1])
            at = np.flatnonzero(edge)
            total = np.add.reduceat(mix(h ^ np.uint64(0xA5A5A5A5A5A5A5A5)), at)
            owner = local[at]
            place = (band[owner].astype(np.uint64) << np.uint64(48)) + (np.uint64(cut) << np.uint64(40)) + part[at]
            keys = mix(total + mix(place))
            # Fullest first; equal ranges of two sets have equal keys, so ties fall alike in both.
            fullest = np.lexsort((keys, -np.diff(at, append=len(h)), owner))
            used = np.bincount(owner, minlength=len(sets))
            rank = np.arange(len(at)) - np.repeat(np.cumsum(used) - used, used)
            needed = bands.differ(n, band) + 1
            sent = fullest[rank < np.repeat(needed, used)]
            out_keys.append(keys[sent])
            out_sets.append(sets[owner[sent]])
            sets = sets[used < needed]
            cut += 1
    if not out_keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(out_keys), np.concatenate(out_sets)


def combined(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per key its smallest id; and pairs (smallest id, other id) of ids that share a key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    least = ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(keys) else ids
    other = least != ids
    pairs = np.unique(np.stack([least[other], ids[other]], 1), axis=0) if other.any() else np.zeros((0, 2), np.int64)
    return keys[first], ids[first], pairs[:, 0], pairs[:, 1]


def _packed(bucket, what, a, b) -> dict:
    return {"bucket": bucket, "what": what, "a": np.ascontiguousarray(a).tobytes(), "b": np.ascontiguousarray(b).tobytes()}


PACKED = "bucket int, what int, a binary, b binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("what", pa.int32()), ("a", pa.binary()), ("b", pa.binary())])
LINKS = "what int, a long, b long"


def _signer(width: int, percent: int, buckets: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        held: list[tuple] = []
        count = 0

        def flush():
            nonlocal held, count
            rows = []
            ids = np.concatenate([h[0] for h in held])
            spot = int(ids[0]) % buckets if len(ids) else 0
            rows.append(_packed(spot, SIZE, ids, np.concatenate([h[1] for h in held])))
            for what, k in ((NEAR, 2), (SAME, 4)):
                keys, least, a, b = combined(np.concatenate([h[k] for h in held]), np.concatenate([h[k + 1] for h in held]))
                if len(a):
                    rows.append(_packed(spot, what + 2, a, b))
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for i in np.flatnonzero(np.diff(ends)):
                    at = order[ends[i] : ends[i + 1]]
                    rows.append(_packed(int(i), what, keys[at], least[at]))
            held, count = [], 0
            return pa.RecordBatch.from_pylist(rows, PACKED_ARROW)

        for piece in pieces(batches, "text"):
            ids = piece.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            hashes, offsets = shingle_sets(piece.column("text"), width)
            sizes = np.diff(offsets)
            keys, owner = range_keys(hashes, offsets, bands)
            full = np.flatnonzero(sizes)
            whole = np.add.reduceat(mix(hashes ^ np.uint64(0x3C3C3C3C)), offsets[full]) if len(full) else np.zeros(0, np.uint64)
            held.append((ids, sizes, keys, ids[owner], mix(whole + sizes[full].astype(np.uint64)), ids[full]))
            count += len(keys) + len(ids)
            if count >= HELD_KEYS:
                yield flush()
        if held:
            yield flush()

    return sign


def _gather(table: pa.Table) -> pa.Table:
    """One bucket: ids that share a key become pairs; what was settled before passes through.

    The smallest id of each distinct set stands for it, and is given as ``OWN``.
    """
    what = table.column("what").to_numpy()
    a, b = table.column("a").to_pylist(), table.column("b").to_pylist()

    def of(kind, first_type=np.int64):
        rows = np.flatnonzero(what == kind)
        join = lambda side, t: np.frombuffer(b"".join(side[i] for i in rows), t)
        return join(a, first_type), join(b, np.int64)

    out = [(SIZE, *of(SIZE))]
    for kind in (NEAR, SAME):
        _, least, low, high = combined(*of(kind, np.uint64))
        out += [(kind, low, high), (kind, *of(kind + 2))]
    least = np.unique(least)
    out.append((OWN, least, least))
    return pa.table(
        {
            "what": np.concatenate([np.full(len(x), k, np.int32) for k, x, _ in out]),
            "a": np.concatenate([x for _, x, _ in out]),
            "b": np.concatenate([y for _, _, y in out]),
        }
    )


def exact_links(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile which links connect at all.

    Pairs already connected are not compared again, so a tile of near copies costs
    little more than one comparison per document.
    """
    sizes, n = np.diff(offsets), len(offsets) - 1
    bits = max(512, 1 << int(2 * sizes.max() - 1).bit_length())
    marks = np.zeros((n, bits), np.uint8)
    marks[np.repeat(np.arange(n), sizes), (hashes & np.uint64(bits - 1)).astype(np.int64)] = 1
    marks = np.packbits(marks, axis=1).view(np.uint64)
    may = np.zeros((n, n), bool)
    for i in range(n - 1):
        rest = marks[i + 1 :]
        mine = np.bitwise_count(marks[i] & ~rest).sum(1, dtype=np.int64)
        theirs = np.bitwise_count(rest & ~marks[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - mine, sizes[i + 1 :] - theirs)
        may[i, i + 1 :] = 100 * most >= percent * (sizes[i] + sizes[i + 1 :] - most)
    may |= may.T
    group, links = np.arange(n), []
    for i in np.argsort(-may.sum(1), kind="stable"):
        js = np.flatnonzero(may[i] & (group != group[i]))
        if not len(js):
            continue
        own = hashes[offsets[i] : offsets[i + 1]]
        length = sizes[js]
        begin = np.concatenate([[0], np.cumsum(length)])
        others = hashes[np.repeat(offsets[js] - begin[:-1], length) + np.arange(begin[-1])]
        found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        both = np.add.reduceat(found, begin[:-1], dtype=np.int64)
        for j in js[100 * both >= percent * (sizes[i] + length - both)]:
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def _tile_linker(width: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending")]).combine_chunks()
        ids, tile = table.column("id").to_numpy(), table.column("tile").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]])
        a, b = [], []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start < 2:
                continue
            texts = table.column("text").slice(start, end - start).combine_chunks()
            hashes, offsets = shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, width)
            for i, j in exact_links(hashes, offsets, percent):
                a.append(ids[start + i])
                b.append(ids[start + j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _tiles(links: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """The tiles each distinct set takes part in: columns ``id`` and ``tile``.

    An id with sets of several sizes takes part once for each size.
    """
    own = links.where(F.col("what") == OWN).select(F.col("a").alias("id"))
    sizes = links.where((F.col("what") == SIZE) & (F.col("b") > 0)).select(F.col("a").alias("id"), F.col("b").alias("n")).distinct()
    width = math.log(100 / percent) * 1.0001
    members = (
        clusters.join(own, "id", "left_semi")
        .join(sizes, "id")
        .withColumn("band", F.floor(F.log("n") / width).cast("int"))
    )
    per_band = members.groupBy("component", "band").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    per_cluster = (
        per_band.groupBy("component")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("shingles").alias("shingles"),
            F.map_from_entries(F.collect_list(F.struct("band", blocks.alias("blocks")))).alias("blocks"),
        )
        .where("docs > 1")
        .withColumn("small", (F.col("docs") <= BLOCK_DOCUMENTS) & (F.col("shingles") <= BLOCK_SHINGLES))
    )
    placed = members.select("id", "component", "band").join(per_cluster.select("component", "small", "blocks"), "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")[F.col("band")]))

    def others(step: int, make):
        count = F.coalesce(F.col("blocks")[F.col("band") + step], F.lit(0))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), make)).otherwise(F.array().cast("array<bigint>"))

    name = lambda low_band, low, high_band, high: F.xxhash64("component", low_band, low, high_band, high)
    band, block = F.col("band"), F.col("block")
    every = F.concat(
        others(0, lambda j: name(band, F.least(block, j.cast("bigint")), band, F.greatest(block, j.cast("bigint")))),
        others(1, lambda j: name(band, block, band + 1, j.cast("bigint"))),
        others(-1, lambda j: name(band - 1, j.cast("bigint"), band, block)),
    )
    return placed.select("id", F.explode(F.when(F.col("small"), F.array(F.xxhash64("component"))).otherwise(every)).alias("tile")).distinct()


def near_copy_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """The group of near copies of each document.

    Words are runs without white space, with A-Z lower-cased. Two documents link
    when 100 times the number of shared shingles is at least ``min_percent`` times
    the number of shingles of either. Returns ``id``, ``n_shingles`` and
    ``component``, the smallest id of the group.

    A null or wordless text has no shingles and links with nothing. Rows without an
    id are left out; rows that share an id count as one document with all the links
    of its rows and the size of the largest. Other columns are not read.
    """
    spark = docs.sparkSession
    short_batches(spark)
    folder = run_dir(spark, "near-copies")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    gather = docs.mapInArrow(_signer(shingle_words, min_percent, buckets), PACKED).groupBy("bucket")
    gather.applyInArrow(_gather, LINKS).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    clusters = connected_components(spark, links.where(F.col("what") != SIZE).select("a", "b"), f"{folder}/clusters")
    tiles = _tiles(links, clusters, min_percent)
    tiled = docs.join(tiles, "id").withColumn("bucket", F.pmod("tile", F.lit(buckets)))
    found = tiled.groupBy("bucket").applyInArrow(_tile_linker(shingle_words, min_percent), "a long, b long")
    same = links.where(F.col("what") == SAME).select("a", "b")
    groups = connected_components(spark, found.union(same), f"{folder}/groups")
    sizes = links.where(F.col("what") == SIZE).groupBy(F.col("a").alias("id")).agg(F.max("b").alias("n_shingles"))
    return sizes.join(groups, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
