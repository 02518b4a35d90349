"""Packing of documents into fixed-length token sequences along a space-filling curve.

Each document becomes a vector of signed word-hash counts in a few dimensions, and
the Hilbert key of that point orders the corpus, so that a sequence holds documents
of like content. Spark range-sorts by the key; every task then cuts its stretch of
the curve into full sequences. What is left at a stretch's end goes into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from txnwatch.llm.textscan import EXACT_VALUES, buffer_of, pieces, ranges_hashed, short_batches, white_space, words

DIMENSIONS, BITS = 4, 12
#: Encoded pieces of text a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (n x dimensions)."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations, from the coarsest cube to the finest
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text's hashed word vector; 0 in the middle for no words."""
    w = words(texts, white_space())
    n = np.diff(w.first)
    full = np.flatnonzero(n)
    points = np.full((len(n), DIMENSIONS), 1 << (BITS - 1), np.int64)
    for d in range(DIMENSIONS):
        signs = ((w.hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1
        if len(full):
            total = np.add.reduceat(signs, w.first[full])
            scaled = np.tanh(total / np.sqrt(n[full]) / 2) * 0.5 + 0.5
            points[full, d] = np.minimum((scaled * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
    return hilbert_keys(points, BITS)


MARKS = np.isin(np.arange(256), list(b".,;:!?"))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class TextEncoder:
    """Token ids of whole batches for byte-level BPE files that split before spaces.

    A space between two other characters always begins a new piece, and so does a
    mark after a letter. Texts are cut there, equal pieces are encoded once, and their
    ids are put together again.
    """

    def __init__(self, path: str, control_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = control_as_text
        self.forget()

    def forget(self):
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and n + 1 offsets."""
        data, offsets = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        solid = (data > 0x20) & (data < 0x7F)
        cut = np.zeros(len(data) + 1, bool)
        space = data[1:-1] == 0x20
        before, after = data[:-2], data[2:]
        cut[1:-2] = space & ((solid[:-2] & (after != 0x20) & ((after < 0x09) | (after > 0x0D))) | ((before >= 0x80) & solid[2:]))
        cut[1:-1] |= LETTERS[data[:-1]] & MARKS[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        hashes, first, inverse = np.unique(
            ranges_hashed(data, starts, ends, EXACT_VALUES), return_index=True, return_inverse=True
        )
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero((at == len(self.known)) | (self.known[np.minimum(at, len(self.known) - 1)] != hashes) if len(self.known) else np.ones(len(hashes), bool))
        if len(new):
            raw = data.tobytes()
            fresh = self.tokenizer.encode_batch_fast(
                [raw[s:e].decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())], add_special_tokens=False
            )
            ids = [e.ids for e in fresh]
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            place = len(self.ids) + np.concatenate([[0], np.cumsum(length)[:-1]])
            self.ids = np.concatenate([self.ids, np.fromiter((x for i in ids for x in i), np.uint32, int(length.sum()))])
            self.place = np.insert(self.place, at[new], place)
            self.length = np.insert(self.length, at[new], length)
            self.known = np.insert(self.known, at[new], hashes[new])
            at = np.searchsorted(self.known, hashes)
        length = self.length[at][inverse]
        ends = np.cumsum(length)
        take = np.repeat(self.place[at][inverse] - (ends - length), length) + np.arange(ends[-1])
        ids = self.ids[take]
        piece_of = np.searchsorted(starts, offsets)
        if len(self.known) > REMEMBERED:
            self.forget()
        return ids, np.concatenate([[0], ends])[piece_of]


@lru_cache(maxsize=1)
def text_encoder(path: str, control_as_text: bool) -> TextEncoder:
    """One encoder per Python worker, so that tasks profit from what others encoded."""
    return TextEncoder(path, control_as_text)


def _packer(tokenizer_file: str, control_as_text: bool, end_id: int, length: int, id_type: pa.DataType, out: pa.Schema):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, control_as_text)
        sequence = TaskContext.get().partitionId() << 33
        #: The open sequence: its ids so far, and the documents that they come from.
        held: list[tuple] = []
        room = length

        def rows(parts: list[tuple], sequence: int, offset: int = 0) -> list[tuple]:
            out = []
            for doc, start, ids, total in parts:
                out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            return out

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

        done: list[tuple] = []
        for piece in pieces(batches, "text"):
            ids, offsets = encoder.encode(piece.column("text"))
            for doc, low, high in zip(piece.column("id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[low:high], np.uint32(end_id)).astype(np.uint32)
                start = 0
                while start < len(own):
                    part = own[start : start + room]
                    held.append((doc, start, part, len(own)))
                    start += len(part)
                    room -= len(part)
                    if not room:
                        done += rows(held, sequence)
                        held, room, sequence = [], length, sequence + 1
            if len(done) > 2000:
                yield batch_of(done)
                done = []
        left = length - room
        while left:  # the largest power of two that is left, again and again
            size = 1 << (left.bit_length() - 1)
            left -= size
            now = []
            while size:
                doc, start, part, total = held.pop(0)
                now.append((doc, start, part[:size], total))
                if len(part) > size:
                    held.insert(0, (doc, start + size, part[size:], total))
                size -= len(now[-1][2])
            done += rows(now, sequence)
            sequence += 1
        if done:
            yield batch_of(done)

    return pack


def packed_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 2048,
    end_id: int = 1,
    control_as_text: bool = False,
) -> DataFrame:
    """Every document's token ids, cut into pieces of sequences of ``length`` ids.

    A document is its text's ids and then ``end_id``. Returns per piece: ``id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place of the
    piece in its sequence). Each id lies in exactly one piece, and the pieces of a
    sequence lie without gaps. Sequences are full but for a few at the end of each
    partition, whose lengths are powers of two.

    The string of a control token in a text becomes that token, as in a plain call of
    the tokenizer; with ``control_as_text`` it is ordinary text.

    A null or empty text is one piece with the end id alone. Null ids and repeated
    rows are packed like any others; other columns are not read.
    """
    short_batches(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    arrow_id = to_arrow_type(docs.schema[id_column].dataType)
    schema = pa.schema(
        [("id", arrow_id), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def with_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("text"), pa.array(curve_keys(piece.column("text")))], names=["id", "text", "key"]
            )

    curve = keyed.mapInArrow(with_key, f"id {id_type}, text string, key long")
    ordered = curve.repartitionByRange("key", F.xxhash64("id")).sortWithinPartitions("key", F.xxhash64("id"))
    return ordered.mapInArrow(
        _packer(tokenizer_file, control_as_text, end_id, length, arrow_id, schema),
        f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
