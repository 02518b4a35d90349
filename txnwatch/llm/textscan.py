"""Words and word n-grams of whole Arrow batches as 64-bit hashes.

A batch's texts lie back to back in one Arrow buffer. Scanning that buffer with
numpy finds every word of every text at once, without a Python object per word,
so the cost per byte is the same for many short texts and for one very long one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text scanned at once; a longer single text is scanned whole.
SCAN_BYTES = 1 << 18

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SCAN_BYTES + 1)
        with np.errstate(over="ignore"):
            for name, base in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_values(fold: np.ndarray) -> np.ndarray:
    """A 64-bit value per byte, equal for bytes that ``fold`` makes equal."""
    return mix(fold.astype(np.uint64) + np.uint64(0x51ED27))


def white_space() -> np.ndarray:
    """Bytes that part words: space and the control characters 9 to 13."""
    parts = np.zeros(256, bool)
    parts[[0x20, *range(0x09, 0x0E)]] = True
    return parts


def non_alphanumeric() -> np.ndarray:
    """Bytes that part words: all ASCII bytes but digits and letters."""
    parts = np.ones(256, bool)
    parts[0x30:0x3A] = parts[0x41:0x5B] = parts[0x61:0x7B] = False
    parts[0x80:] = False
    return parts


LOWER_VALUES = byte_values(lower_ascii())
EXACT_VALUES = byte_values(np.arange(256, dtype=np.uint8))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and n + 1 offsets. Null is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if len(texts) == 0 or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def short_batches(spark: SparkSession) -> None:
    """Send texts to Python by the thousand: the usual batch is too large for long ones."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = SCAN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffer_of(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words inside one text, and where each begins."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        with np.errstate(over="ignore"):
            h = self.hashes[:total].copy()
            for j in range(1, n):
                h *= GRAM_BASE
                h += self.hashes[j : j + total]
        inside = np.ones(total, bool)
        for back in range(1, n):  # the last n - 1 words of a text begin no run
            at = self.first[1:] - back
            at = at[(at >= self.first[:-1]) & (at < total)]
            inside[at] = False
        at = np.flatnonzero(inside)
        return mix(h[at] + np.uint64(n)), at


def ranges_hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each byte range, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def words(texts: pa.Array, parts: np.ndarray, values: np.ndarray = LOWER_VALUES) -> Words:
    """All words of the texts: maximal runs of bytes not marked in ``parts``."""
    data, offsets = buffer_of(texts)
    inside = ~parts[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = inside[1:] != inside[:-1] if len(data) else False
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    keep = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return Words(data, starts, ends, ranges_hashed(data, starts, ends, values), np.searchsorted(starts, offsets))
