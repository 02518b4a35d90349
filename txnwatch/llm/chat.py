"""Conversations formatted for training, with a mask of what a model should learn.

Rows of one conversation are brought together in order and streamed through a
compiled template, so memory does not grow with the length of a conversation: its
text leaves in chunks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.templates import compiled, unescape, unescape_line

TURN_MARKS = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
#: Characters of a chunk, but for one that a single piece makes longer.
CHUNK = 1 << 20

CHUNKS = pa.schema(
    [("id", pa.int64()), ("chunk", pa.int64()), ("text", pa.string()), ("learn", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)


def format_conversations(turns: DataFrame, template: str = TURN_MARKS) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns chunks in order: ``id``, ``chunk`` from 0, ``text``, and ``learn``, the
    ranges of the text (code points) that lie under the template's generation marks.
    A conversation of ordinary length is one chunk, and all chunks of one lie in one
    partition, in order.

    Null roles and texts are empty. Rows are ordered by turn, equal turns by role
    and text; repeated rows are turns of their own. Rows without a conv_id are left
    out. Other columns are not read.
    """
    compiled(template)  # a wrong template fails here, not in a task
    turns = turns.select(
        F.col("conv_id").cast("long").alias("id"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).where("id is not null")

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compiled(template)
        rows = (row for batch in batches for k in range(0, batch.num_rows, 1000) for row in batch.slice(k, 1000).to_pylist())
        done, held = [], 0
        for conversation, messages in groupby(rows, key=lambda r: r["id"]):
            chunk, texts, learn, at = 0, [], [], 0
            for text, learnt in write({"messages": messages}):
                if at >= CHUNK:
                    done.append({"id": conversation, "chunk": chunk, "text": "".join(texts), "learn": learn})
                    yield pa.RecordBatch.from_pylist(done, CHUNKS)
                    done, held = [], 0
                    chunk, texts, learn, at = chunk + 1, [], [], 0
                if learnt and text:
                    learn.append({"start": at, "end": at + len(text)})
                texts.append(text)
                at += len(text)
            done.append({"id": conversation, "chunk": chunk, "text": "".join(texts), "learn": learn})
            held += at
            if held >= CHUNK:
                yield pa.RecordBatch.from_pylist(done, CHUNKS)
                done, held = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, CHUNKS)

    ordered = turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(render, "id long, chunk long, text string, learn array<struct<start: long, end: long>>")


DIGESTS = pa.schema(
    [("id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def read_back(chunks: DataFrame) -> DataFrame:
    """Turns and learnt text of conversations formatted with ``TURN_MARKS``.

    Takes the chunks as ``format_conversations`` returns them. Per conversation:
    ``n_turns``, a digest of all turns, and length and digest of the learnt text.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
        done = []
        for conversation, parts in groupby(rows, key=lambda r: r["id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n, learnt, total, rest = 0, 0, 0, ""
            for part in parts:
                for span in part["learn"]:
                    text = unescape(part["text"][span["start"] : span["end"]])
                    loss.update(text.encode())
                    learnt += len(text)
                total += len(part["text"])
                rest += part["text"]
                end = 0
                for m in re.finditer(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", rest, re.S):
                    turns.update(f"{unescape_line(m[1])}\n{unescape(m[2])}\n".encode())
                    n, end = n + 1, m.end()
                rest = rest[end:]
            done.append({"id": conversation, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learnt, "loss_sha256": loss.hexdigest(), "formatted_chars": total})
            if len(done) >= 5000:
                yield pa.RecordBatch.from_pylist(done, DIGESTS)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, DIGESTS)

    return chunks.mapInArrow(read, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
