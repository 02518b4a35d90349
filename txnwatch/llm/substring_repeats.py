"""Bytes of long strings that stand earlier in the corpus, found by a Burrows-Wheeler sort.

Sorting all suffixes of a corpus at once does not split over machines. Here texts
first fall into short segments that can only repeat each other's strings when they
share a key: the smallest k-gram hash of every window. Equal segments are settled by
their hash. Only different segments under one key are sorted, many at a time: each
round puts one more symbol in front of every segment and derives the new order of
all suffixes, and the common prefix of each with the one before, from those of the last
round by a sequential pass over the transform, from the last column to the first.
Segments that share nothing long enough around their key are left out of the sort.
Neighbours in the final order whose common prefix is a whole window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.decontaminate import sliding
from txnwatch.llm.textscan import EXACT_VALUES, buffer_of, pieces, ranges_hashed, short_batches
from txnwatch.session import run_dir

GRAM = 32
#: Segments with different strings under one key that are sorted; beyond, each of
#: their windows gets a key of its own, so no task holds a very common string's
#: surroundings.
SORTED_TOGETHER = 500
#: Segments held in a task before equal ones are combined and sent; and segments sorted
#: at once, few enough for their suffixes to stay in a processor's cache.
HELD, SORTED = 1_000_000, 250
#: Segments whose surroundings are compared at once.
COMPARED = 5_000
#: Places of a key in a string that are compared together.
PLACES = 9
#: Bytes of text whose segments make up a bucket.
BUCKET_BYTES = 2 << 20
#: Bytes of segments to sort that a task holds before it sends them.
HELD_BYTES = 1 << 24
SEGMENT = np.dtype([("key", "<u8"), ("hash", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("count", "<i4"), ("inner", "<i4")])
RANGES = "doc long, start long, end long"
#: The whole part of the logarithm to base 2 of every small number.
LEVEL = np.frexp(np.arange(1 << 17))[1] - 1


def segments(texts: pa.Array, ids: np.ndarray, length: int) -> np.ndarray:
    """Segments of all texts: runs of windows that have the same smallest k-gram."""
    data, offsets = buffer_of(texts)
    total = len(data) - length + 1
    if total <= 0:
        return np.zeros(0, SEGMENT)
    at = np.arange(len(data) - GRAM + 1)
    grams = ranges_hashed(data, at, at + GRAM, EXACT_VALUES)
    least = sliding(grams, length - GRAM + 1, np.minimum)[:total]
    edge = np.ones(total + 1, bool)
    edge[1:-1] = least[1:] != least[:-1]
    cuts = np.concatenate([offsets, np.maximum(offsets[1:] - length + 1, offsets[:-1])])
    edge[cuts[cuts <= total]] = True
    edge = np.flatnonzero(edge)
    # A long run of one key (the same letters over and over) is cut to keep segments short.
    size = np.diff(edge)
    parts = -(-size // length)
    begin = np.repeat(edge[:-1], parts) + length * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    count = np.minimum(np.repeat(edge[1:], parts) - begin, length)
    text = np.searchsorted(offsets, begin, side="right") - 1
    inside = begin + length <= offsets[text + 1]
    begin, count, text = begin[inside], count[inside], text[inside]
    out = np.empty(len(begin), SEGMENT)
    out["key"] = least[begin]
    out["hash"] = ranges_hashed(data, begin, begin + count + length - 1, EXACT_VALUES)
    out["doc"], out["start"], out["count"] = ids[text], begin - offsets[text], count
    # Only where its key occurs twice can a segment repeat strings of its own.
    edge = np.zeros(length - GRAM, np.uint64)
    chosen = np.flatnonzero(grams == sliding(np.concatenate([edge, least, edge]), length - GRAM + 1, np.maximum))
    low, high = np.searchsorted(chosen, begin), np.searchsorted(chosen, begin + count + length - GRAM)
    several = np.flatnonzero(high - low > 1)
    n = (high - low)[several]
    first = np.cumsum(n) - n
    same = grams[chosen[np.repeat(low[several] - first, n) + np.arange(n.sum())]] == np.repeat(out["key"][several], n)
    out["inner"] = 0
    if len(several):
        out["inner"][several] = np.add.reduceat(same, first, dtype=np.int64) > 1
    return out


def earliest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of equal segments, by document and start; and those at other places."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["hash"]))]
    first = np.ones(len(rows), bool)
    first[1:] = rows["hash"][1:] != rows["hash"][:-1]
    fresh = first.copy()
    fresh[1:] |= (rows["doc"][1:] != rows["doc"][:-1]) | (rows["start"][1:] != rows["start"][:-1])
    rows, first = rows[fresh], first[fresh]
    return rows[first], rows[~first]


PACKED = pa.schema([("bucket", pa.int32()), ("rows", pa.binary())])


def _bucketed(rows: np.ndarray, buckets: int) -> tuple[list[int], list[bytes]]:
    bucket = (rows["key"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(ends)).tolist()
    return used, [rows[order[ends[i] : ends[i + 1]]].tobytes() for i in used]


def _cutter(length: int, buckets: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def sent() -> pa.RecordBatch:
            first, repeats = earliest(np.concatenate(held))
            used, packed = _bucketed(first, buckets)
            if len(repeats):  # settled here: they only pass through
                repeats["hash"] = 0
                used, packed = [*used, int(repeats["doc"][0] % buckets)], [*packed, repeats.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], schema=PACKED)

        for piece in pieces(batches, "text"):
            rows = segments(piece.column("text"), piece.column("id").to_numpy(zero_copy_only=False).astype(np.int64), length)
            if len(rows):
                held.append(rows)
                count += len(rows)
            if count >= HELD:
                yield sent()
                held, count = [], 0
        if held:
            yield sent()

    return cut


SETTLED = "what int, key long, doc long, start long, count int"
REPEAT, SORT, SPLIT = 0, 1, 2


def _settle(table: pa.Table) -> pa.Table:
    """Repeats of equal segments, and the segments that share a key but are not equal."""
    rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), SEGMENT)
    passed = rows[rows["hash"] == 0]
    first, repeats = earliest(rows[rows["hash"] != 0])
    first = first[np.argsort(first["key"], kind="stable")]
    _, group, size = np.unique(first["key"], return_inverse=True, return_counts=True)
    size = size[group]
    sort = first[((size > 1) | (first["inner"] > 0)) & (size <= SORTED_TOGETHER)]
    parts = [(REPEAT, passed), (REPEAT, repeats), (SORT, sort), (SPLIT, first[size > SORTED_TOGETHER])]
    every = np.concatenate([p for _, p in parts])
    what = np.concatenate([np.full(len(p), w, np.int32) for w, p in parts])
    return pa.table({"what": what, "key": every["key"].view(np.int64), "doc": every["doc"], "start": every["start"], "count": every["count"]})


def least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low + 1 : high + 1]`` for each pair, from least values of doubling spans."""
    gap = high - low
    spans = [values]  # the k-th holds the least of 2**k values from each place on
    for k in range(int(gap.max(initial=1)).bit_length() - 1):
        spans.append(spans[-1].copy())
        np.minimum(spans[-2][: -(1 << k)], spans[-2][1 << k :], out=spans[-1][: -(1 << k)])
    level = LEVEL[gap] if len(values) <= len(LEVEL) else np.frexp(gap)[1] - 1
    every, row = np.concatenate(spans), level * np.int64(len(values)) + 1
    return np.minimum(every.take(row + low), every.take(row + high - (1 << level)))


def suffix_order(data: np.ndarray, offsets: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes of all segments in the order of their bytes, and how many
    bytes each shares with the one before, counted up to ``enough`` (at most 255).

    A segment's last place holds no byte. Each round puts one more symbol in front of
    the suffixes known so far: read in their order, the symbols before them form the
    Burrows-Wheeler transform, and sorting by symbol alone, ties in order, gives the
    order of the longer suffixes. Two neighbours that begin with the same symbol share
    one byte more than their rests did, which is the least of the common prefixes that
    lay between those rests in the order before.
    """
    before = np.zeros(len(data), np.uint8)
    before[1:] = data[:-1] + 1  # UTF-8 has no byte 255
    before[offsets[:-1]] = 0
    empty = (offsets[1:] - 1).astype(np.int32)
    size = np.diff(offsets)
    whole = np.cumsum(np.bincount(size))  # segments that a round finds complete
    suffixes, shared = empty, np.zeros(len(empty), np.uint8)
    for length in range(1, int(size.max())):
        # Symbol 0, before a complete segment, comes first and leads to no suffix.
        symbols = before.take(suffixes)
        order = np.argsort(symbols, kind="stable")[whole[length] :]
        symbols = symbols.take(order)
        rest = shared.take(order)  # right where the rests were neighbours too
        other = symbols[1:] != symbols[:-1]
        apart = np.flatnonzero((order[1:] - order[:-1] != 1) & ~other)
        rest[apart + 1] = least_between(shared, order[apart], order[apart + 1])
        longer_shared = np.zeros(len(empty) + len(order), np.uint8)
        longer_shared[len(empty) :] = np.minimum(rest, enough - 1) + 1
        longer_shared[len(empty) : len(empty) + 1] = 0
        longer_shared[len(empty) + 1 :][other] = 0
        longer = np.empty(len(empty) + len(order), np.int32)
        longer[: len(empty)] = empty
        np.take(suffixes, order, out=longer[len(empty) :])
        longer[len(empty) :] -= 1
        suffixes, shared = longer, longer_shared
    return suffixes, shared


def with_partners(rows: np.ndarray, contents: list[bytes], length: int) -> np.ndarray:
    """Segments that may share a string of ``length`` with another, or hold one twice.

    Such a string holds the segments' key. For every few places that the key can have in
    it, the bytes common to all those places must stand around the key twice.
    """
    data = np.frombuffer(b"".join(contents), np.uint8)
    size = np.array([len(c) for c in contents])
    ends = np.cumsum(size)
    at = np.arange(len(data) - GRAM + 1)
    at = at[ranges_hashed(data, at, at + GRAM, EXACT_VALUES) == np.repeat(rows["key"], size)[: len(at)]]
    owner = np.searchsorted(ends, at, side="right")
    low, high, kept = (ends - size)[owner], ends[owner], np.zeros(len(rows), bool)
    for place in range(0, length - GRAM + 1, PLACES):
        start, end = at - place, at - min(place + PLACES - 1, length - GRAM) + length
        inside = np.flatnonzero((start >= low) & (end <= high))
        found, each, n = np.unique(ranges_hashed(data, start[inside], end[inside], EXACT_VALUES), return_inverse=True, return_counts=True)
        kept[owner[inside[n[each] > 1]]] = True
    return np.flatnonzero(kept)


def whole_keys(rows: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of rows in order of their keys, each of whole keys and about ``most`` rows."""
    ends = np.append(np.flatnonzero(rows["key"][1:] != rows["key"][:-1]) + 1, len(rows))
    start = 0
    while start < len(rows):
        end = int(ends[max(np.searchsorted(ends, start + most, side="right") - 1, np.searchsorted(ends, start, side="right"))])
        yield slice(start, end)
        start = end


def sorted_repeats(rows: np.ndarray, contents: list[bytes], length: int) -> np.ndarray:
    """Windows of the segments that stand earlier in one of them, as segments of one window."""
    data = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(c) + 1 for c in contents])])
    order, shared = suffix_order(data, offsets, length)
    # Neighbours with a common prefix of a whole window begin with equal strings. No
    # shorter suffix can lie between them.
    group = np.cumsum(shared < length)
    owner = np.searchsorted(offsets, order, side="right") - 1
    shift = order - offsets[owner]
    whole = shift < rows["count"][owner]
    owner, shift, group = owner[whole], shift[whole], group[whole]
    found = np.empty(len(owner), SEGMENT)
    found["key"], found["hash"], found["count"], found["inner"] = 0, group, 1, 0
    found["doc"], found["start"] = rows["doc"][owner], rows["start"][owner] + shift
    return earliest(found)[1]


ASKED = pa.schema([("bucket", pa.int32()), ("rows", pa.binary()), ("contents", pa.list_(pa.binary()))])


def _fetcher(length: int, buckets: int):
    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of segments to sort; of the others, every window by its hash.

        Both are held for many texts and sent together, so that a bucket gets few
        large rows and equal windows of one task are sent once.
        """
        held: dict[int, tuple[list, list]] = {}
        windows: list[np.ndarray] = []
        n_windows = n_bytes = 0

        def sent() -> pa.RecordBatch:
            used, packed, texts = list(held), [np.array(r, SEGMENT).tobytes() for r, _ in held.values()], [c for _, c in held.values()]
            if windows:
                first, repeats = earliest(np.concatenate(windows))
                repeats = joined(repeats)
                repeats["hash"] = 0
                for rows in (first, repeats):
                    more, parts = _bucketed(rows, buckets)
                    used, packed, texts = used + more, packed + parts, texts + [[]] * len(more)
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary()), pa.array(texts, pa.list_(pa.binary()))], schema=ASKED)

        for piece in pieces(batches, "text"):
            data, offsets = buffer_of(piece.column("text"))
            for i, (doc, asked) in enumerate(zip(piece.column("id").to_pylist(), piece.column("asked").to_pylist())):
                text = data[offsets[i] : offsets[i + 1]]
                split = []
                for a in asked:
                    end = a["start"] + a["count"] + length - 1
                    if end > len(text):
                        continue  # of another row with the same id
                    if a["what"] == SPLIT:
                        split.append(a["start"] + np.arange(a["count"]))
                        continue
                    rows, contents = held.setdefault(a["key"] % buckets, ([], []))
                    rows.append((a["key"] & (2**64 - 1), 0, doc, a["start"], a["count"], 0))
                    contents.append(text[a["start"] : end].tobytes())
                    n_bytes += end - a["start"]
                if split:
                    at = np.concatenate(split)
                    own = np.zeros(len(at), SEGMENT)
                    own["key"] = own["hash"] = ranges_hashed(text, at, at + length, EXACT_VALUES)
                    own["doc"], own["start"], own["count"] = doc, at, 1
                    windows.append(own)
                    n_windows += len(at)
            if n_windows >= HELD or n_bytes >= HELD_BYTES:
                yield sent()
                held, windows, n_windows, n_bytes = {}, [], 0, 0
        if held or windows:
            yield sent()

    return fetch


def joined(rows: np.ndarray) -> np.ndarray:
    """Runs of windows that begin one after the other in a document, as one row each."""
    rows = rows[np.lexsort((rows["start"], rows["doc"]))]
    ends = rows["start"] + rows["count"]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["doc"][1:] != rows["doc"][:-1]) | (rows["start"][1:] != ends[:-1])
    first = np.flatnonzero(new)
    out = rows[first]
    out["count"] = ends[np.append(first[1:], len(rows)) - 1] - out["start"] if len(rows) else 0
    return out


def _ranges(rows: np.ndarray, length: int) -> pa.Table:
    return pa.table({"doc": rows["doc"], "start": rows["start"], "end": rows["start"] + rows["count"] + length - 1})


def _sorter(length: int):
    def sort(table: pa.Table) -> pa.Table:
        rows, contents, found = [], [], []
        for packed, texts in zip(table.column("rows").to_pylist(), table.column("contents").to_pylist()):
            part = np.frombuffer(packed, SEGMENT)
            if texts:
                rows.append(part)
                contents += texts
            else:
                found.append(part)
        if found:
            single = np.concatenate(found)
            found = [single[single["hash"] == 0], earliest(single[single["hash"] != 0])[1]]
        if rows:
            every = np.concatenate(rows)
            order = np.argsort(every["key"], kind="stable")
            every, contents = every[order], [contents[i] for i in order]
            chosen = np.concatenate([part.start + with_partners(every[part], contents[part], length) for part in whole_keys(every, COMPARED)])
            every, contents = every[chosen], [contents[i] for i in chosen]
            found += [sorted_repeats(every[part], contents[part], length) for part in whole_keys(every, SORTED)]
        return _ranges(joined(np.concatenate(found)) if found else np.zeros(0, SEGMENT), length)

    return sort


CUT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        data, offsets = buffer_of(piece.column("text"))
        depth = np.zeros(len(data) + 1, np.int32)
        size = np.diff(offsets)
        for side, step in (("starts", 1), ("ends", -1)):
            places = piece.column(side)
            n = places.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            at = np.minimum(places.flatten().to_numpy(), np.repeat(size, n)) + np.repeat(offsets[:-1], n)
            np.add.at(depth, at, step)
        gone = np.cumsum(depth[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[offsets[:-1][size > 0]] = gone[offsets[:-1][size > 0]]
        spans = np.concatenate([[0], np.cumsum(opens)])
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(size), pa.array(np.diff(total[offsets])), pa.array(np.diff(spans[offsets])), pa.array(kept, pa.binary())],
            schema=CUT,
        )


def without_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100) -> DataFrame:
    """Every text without the bytes of strings that stand earlier in the corpus.

    A byte goes if a string of ``length`` bytes that covers it also begins earlier: in
    a document of smaller id, or before in the same one. Strings are those of the
    input, may overlap, and never cross documents. Returns ``id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the UTF-8 bytes left.

    A null or short text loses nothing. Rows without an id are left out. Rows that
    share an id count as one document: equal rows stay equal, and what goes at a
    place in one goes there in all. Other columns are not read.
    """
    spark = docs.sparkSession
    short_batches(spark)
    folder = run_dir(spark, "substring-repeats")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    # Every task sends rows to every bucket, so small inputs get few.
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = min(size // BUCKET_BYTES + 1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    cut = docs.mapInArrow(_cutter(length, buckets), "bucket int, rows binary").groupBy("bucket")
    cut.applyInArrow(_settle, SETTLED).write.parquet(f"{folder}/settled")
    settled = spark.read.parquet(f"{folder}/settled")

    asked = (
        settled.where(F.col("what") != REPEAT)
        .groupBy(F.col("doc").alias("id"))
        .agg(F.collect_list(F.struct("what", "key", "start", "count")).alias("asked"))
    )
    fetched = docs.join(asked, "id").mapInArrow(_fetcher(length, buckets), "bucket int, rows binary, contents array<binary>")
    fetched.groupBy("bucket").applyInArrow(_sorter(length), RANGES).write.parquet(f"{folder}/sorted")
    whole = settled.where(F.col("what") == REPEAT).select("doc", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))
    ranges = whole.union(spark.read.parquet(f"{folder}/sorted")).groupBy(F.col("doc").alias("id"))
    ranges = ranges.agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return docs.join(ranges, "id", "left").mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
