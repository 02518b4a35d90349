"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every member, record
header, length and payload digest. Where a check fails it looks for the next place
at which a valid member or version line begins, goes on from there, and reports the
bytes between as a gap. The same holds inside a member of several records, and a
damaged member gives the records it holds up to the fault.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
#: Payloads from this size on are stored once; equal ones refer to that record.
REVISIT_FROM = 1000
#: Records of a file at most, which keeps files small enough for one task each.
RECORDS_PER_FILE = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the response's head, but not its payload."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member. One that does not end in a zero byte is followed by an empty one."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = pack.compress(data) + pack.flush()
    if out[-1]:
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        out += pack.flush()
    return out


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per page into gzipped WARC files in ``folder``.

    The payload is the page's text in UTF-8; null is an empty payload. Of pages with
    equal payloads of ``REVISIT_FROM`` bytes or more, the one with the largest id is
    the response and the others revisit it. Pages without an id are left out.

    Spark's text writer puts the files in place, so a lost task leaves nothing
    behind. It ends each row with a separator: the zero byte that ends each member.
    """
    pages = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"),
    ).where("id is not null")
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("length", F.octet_length("payload"))
    shared = (
        pages.where(F.col("length") >= REVISIT_FROM)
        .groupBy("digest", "length")
        .agg(F.max("id").alias("response"), F.min("id").alias("least"))
        .where("least < response")
        .select("digest", "length", "response")
    )
    linked = pages.join(shared, ["digest", "length"], "left").withColumn("refers_to", F.when(F.col("response") != F.col("id"), F.col("response")))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500).to_pylist()
                made = [member(record(r["id"], r["url"], r["payload"], r["digest"], r["length"], r["refers_to"]))[:-1] for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["value"])

    records = linked.select("id", "url", "payload", "digest", "length", "refers_to").mapInArrow(build, "value binary")
    writer = records.select(F.col("value").cast("string")).write.option("lineSep", "\0")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def inflated(data: memoryview, start: int) -> tuple[bytes, int | None]:
    """Content of the gzip member at ``start`` and where it ends.

    Of a damaged or cut member, the content up to the fault, and None.
    """
    unpack, out, at = zlib.decompressobj(31), [], start
    while not unpack.eof:
        piece = data[at : at + 65536]
        if not len(piece):
            return b"".join(out), None
        before = unpack.copy()
        try:
            out.append(unpack.decompress(piece))
        except zlib.error:
            # A failed call gives nothing, so the piece is read again byte by byte.
            try:
                for i in range(len(piece)):
                    out.append(before.decompress(piece[i : i + 1]))
            except zlib.error:
                pass
            return b"".join(out), None
        at += len(piece)
    return b"".join(out), at - len(unpack.unused_data)


def parsed(data: bytes, start: int) -> tuple[dict, int] | str:
    """The record at ``start`` as a row and where it ends; or which check failed."""
    if not VERSION.match(data, start):
        return "no version line"
    end = data.find(b"\r\n\r\n", start)
    if end < 0:
        return "no end of header"
    fields = {}
    for line in data[start:end].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal():
        return "no length"
    block = end + 4
    end = block + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length"
    row = {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri")}
    row |= {"refers_to": fields.get("warc-refers-to"), "digest": (fields.get("warc-payload-digest") or "").removeprefix("sha1:").lower() or None}
    if not row["type"] or not row["record_id"]:
        return "missing field"
    payload = data[block:end]
    if fields.get("content-type", "").startswith("application/http"):
        head, found, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
        if not found:
            return "no end of the response's head"
        row["payload_bytes"] = int(size[1]) if size else len(payload)
    if row["type"] == "response":
        if row["digest"] and re.fullmatch("[0-9a-f]{40}", row["digest"]) and hashlib.sha1(payload).hexdigest() != row["digest"]:
            return "wrong digest"
        row["payload_bytes"] = len(payload)
    return row | {"payload": payload}, end + 4


def contained(content: bytes) -> Iterator[dict]:
    """All records of a member's content, and a row of type ``gap`` for each stretch between."""
    at, why = 0, None
    while at < len(content):
        result = parsed(content, at)
        if isinstance(result, str):
            why = why or result
            line = VERSION.search(content, at + 1)
            at = line.start() if line else len(content)
        else:
            if why:
                yield {"type": "gap", "problem": why}
            why = None
            yield result[0]
            at = result[1]
    if why:
        yield {"type": "gap", "problem": why}


def records_of(data: bytes) -> Iterator[dict]:
    """All records of an archive's bytes and, as rows of type ``gap``, what lies between."""
    view, at, lost, why = memoryview(data), 0, None, None
    salvaged: set[str] = set()

    def gap(end: int) -> Iterator[dict]:
        if lost is not None and end > lost:
            yield {"type": "gap", "start": lost, "bytes": end - lost, "problem": why}

    while at < len(data):
        found: list[dict] = []
        problem = end = None
        if data.startswith(GZIP, at):
            content, end = inflated(view, at)
            found = list(contained(content))
            if end is None:
                problem = "damaged member"
            if all(r["type"] == "gap" for r in found):
                problem = problem or (found[0]["problem"] if found else None)
                found = []
            elif problem:
                found = [{"problem": problem} | r for r in found]
                salvaged.update(r["record_id"] for r in found if r["type"] != "gap")
        else:
            result = parsed(data, at)
            if isinstance(result, str):
                problem = result
            else:
                end = result[1]
                # A damaged member that is stored without compression shows its records again.
                found = [result[0]] if result[0]["record_id"] not in salvaged else []
        if problem:
            places = [data.find(GZIP, at + 1)]
            if line := VERSION.search(data, at + 1):
                places.append(line.start())
            end = min([p for p in places if p >= 0], default=len(data))
        if problem and not found:
            if lost is None:
                lost, why = at, problem
        else:
            yield from gap(at)
            lost = None
        for row in found:
            yield row | {"start": at, "bytes": end - at}
        at = end
    yield from gap(len(data))


ROW = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("bytes", pa.int64()), ("type", pa.string()), ("problem", pa.string())]
    + [("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string())]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, gzipped or plain.

    ``file``, ``start`` and ``bytes`` tell where a row comes from; rows from inside a
    gzip member have those of the member. Rows of type ``gap`` are bytes in which no
    valid record begins, with the ``problem`` met first. Records of a damaged member
    have a ``problem`` too, as only their own checks vouch for them. ``payload_bytes`` and ``digest`` are those of the whole payload, also for
    revisits, which hold none. A file is read by one task and must fit its memory.
    """

    def salvage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for row in records_of(content.as_py()):
                    rows.append(row | {"file": path.as_py()})
                    held += len(row.get("payload") or b"") + 200
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, ROW)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ROW)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    schema = "file string, start long, bytes long, type string, problem string, record_id string, url string, refers_to string, digest string, payload_bytes long, payload binary"
    return files.mapInArrow(salvage, schema)
