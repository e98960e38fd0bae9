"""Web archives: writing pages as WARC 1.1 records and reading damaged archives back.

The reader checks every record (version line, header, length, closing blank lines, payload
digest). After a failed check it searches for the next gzip member or version line that
begins a sound record, goes on from there, and reports the bytes between as a gap. Of a
damaged gzip member it searches all that can still be decompressed.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.support import broadcast_if_small, shared_table

END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
GZIP = b"\x1f\x8b\x08"
BEGINNING = re.compile(rb"WARC/\d\.\d\r?\n|\x1f\x8b\x08")
PIECE = 1 << 16  # bytes decompressed at once
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = (
    "archive string, position long, length long, record_type string, record_id string, "
    "refers_to string, payload_digest string, payload_length long, payload binary, problem string"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes, by which archives name payloads."""
    digest = F.sha1(text.cast("binary"))
    # Five hex digits are four base32 digits, which conv() writes as 0-9 and A-V.
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    smallest_revisit: int = 0,
    records_per_file: int = 5000,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page into new archive files under the folder ``path``.

    Of pages with equal payloads of ``smallest_revisit`` bytes or more, the one with the
    largest id becomes a response record and the others revisit it; pages with smaller
    payloads are all responses. A null payload is empty; a null address gives way to one
    made from the page's id. Ids must not be null, and a repeated row is written again.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.regexp_replace(F.col(url_column), r"[\s\p{Cntrl}]+", "%20").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        base32_sha1(payload).alias("digest"),
    )
    # Only payloads that occur twice or more; as long as they are few, pages stay where they are.
    originals = (
        rows.where(F.col("size") >= smallest_revisit)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.min("id").alias("least"))
        .where("least < original")
        .select("digest", "original")
    )
    originals = broadcast_if_small(shared_table(originals, "payloads"))
    revisit = F.col("original").isNotNull() & (F.col("id") != F.col("original"))

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))

    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.concat(F.lit("urn:page:"), "id"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        # The full payload's length, which a revisit record doesn't tell otherwise.
        F.concat(F.lit("X-Payload-Length: "), "size"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("original"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    (
        rows.join(originals, "digest", "left")
        .select(F.concat(fields, F.lit("\r\n\r\n"), block).alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


@dataclass
class Record:
    """A sound record, or, when ``problem`` is set, a gap of bytes that none covers. In a gzip
    member, both have the member's place."""

    position: int
    length: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


class Damaged(ValueError):
    """A check failed where a record should begin."""


def _sound_record(data: bytes, start: int) -> Record:
    """The record that begins at ``start``, if it passes all checks."""
    version = VERSION.match(data, start)
    if not version:
        raise Damaged("no version line")
    head_end = data.find(END, start)
    if head_end < 0:
        raise Damaged("header without end")
    fields = {}
    for line in data[version.end() : head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("header line without a colon")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    begin = head_end + len(END)
    end = begin + int(length)
    if data[end : end + len(END)] != END:
        raise Damaged("content length doesn't lead to the record's end")
    payload = data[begin:end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(END)[2]
    stated = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and stated.startswith("sha1:"):
        if stated[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise Damaged("payload doesn't match its digest")
    return Record(start, end + len(END) - start, fields, payload)


def _inflate(data: bytes, start: int, most: float = math.inf) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` gives up to its end, to damage or to ``most`` bytes,
    where that is in ``data``, and what is wrong there."""
    inflate, at, size, plain, problem = zlib.decompressobj(31), start, PIECE, bytearray(), None
    while at < len(data) and not inflate.eof and len(plain) < most:
        before = inflate.copy()
        try:
            piece = inflate.decompress(data[at : at + size])
        except zlib.error as e:
            piece, problem = None, f"gzip member: {e}"
        if piece is None or len(plain) + len(piece) > most:
            # Smaller pieces lead up to the very byte.
            if size == 1:
                return bytes(plain), at, problem
            inflate, size = before, size // 2
            continue
        plain += piece
        at = min(at + size, len(data)) - len(inflate.unused_data)
    return bytes(plain), at, None if inflate.eof else "gzip member without end"


def _sound_member(data: bytes, start: int) -> tuple[list[Record], int]:
    """The sound records of the gzip member at ``start`` and the gaps between, and where to go
    on: at its end, or behind the last sound record if the member is damaged."""
    plain, end, problem = _inflate(data, start)
    parts = list(_salvage(plain, VERSION))
    sound = [p for p in parts if not p.problem]
    if not sound and (parts or problem):
        raise Damaged(problem or parts[0].problem)
    if problem:
        # Damaged bytes may have been read on into the next member.
        parts = parts[: parts.index(sound[-1]) + 1]
        end = _inflate(data, start, sound[-1].position + sound[-1].length)[1]
    for part in parts:
        part.position, part.length = start, end - start
    return parts, end


def salvage(data: bytes) -> Iterator[Record]:
    """All sound records of an archive, plain or of gzip members, and the gaps between."""
    return _salvage(data, BEGINNING)


def _salvage(data: bytes, beginning: re.Pattern) -> Iterator[Record]:
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if beginning is BEGINNING and data.startswith(GZIP, at):
                records, end = _sound_member(data, at)
            else:
                records = [_sound_record(data, at)]
                end = at + records[0].length
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            ahead = beginning.search(data, at + 1)
            at = ahead.start() if ahead else len(data)
            continue
        if gap is not None:
            yield Record(gap, at - gap, problem=problem)
            gap = None
        yield from records
        at = end
    if gap is not None:
        yield Record(gap, len(data) - gap, problem=problem)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files under ``path``, as ``RECORDS`` names them. Names
    that begin with ``_`` or ``.`` are left out, as Spark does everywhere.

    A gap has a ``problem`` and no record columns. An empty folder or file gives no rows.
    Each file is read whole by one task, so archives should stay well below 1 GB.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("archive", pa.string()),
                ("position", pa.int64()),
                ("length", pa.int64()),
                *((name, pa.string()) for name in ("record_type", "record_id", "refers_to", "payload_digest")),
                ("payload_length", pa.int64()),
                ("payload", pa.binary()),
                ("problem", pa.string()),
            ]
        )
        for batch in batches:
            for i in range(batch.num_rows):
                archive, rows, held = batch.column(0)[i].as_py(), [], 0
                for r in salvage(batch.column(1)[i].as_py()):
                    get = r.fields.get
                    size = get("x-payload-length", "")
                    own = None if r.problem else int(size) if size.isdecimal() else len(r.payload)
                    rows.append(
                        {
                            "archive": archive,
                            "position": r.position,
                            "length": r.length,
                            "record_type": get("warc-type"),
                            "record_id": get("warc-record-id"),
                            "refers_to": get("warc-refers-to"),
                            "payload_digest": get("warc-payload-digest", "").removeprefix("sha1:") or None,
                            "payload_length": own,
                            "payload": None if r.problem else r.payload,
                            "problem": r.problem,
                        }
                    )
                    held += r.length
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORDS)
