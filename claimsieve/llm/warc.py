"""Writes web pages as WARC archives and reads archives back, damaged ones included.

The writer keeps one full record of pages with equal content; the others are
revisit records that refer to it. It uses Spark's text writer with the blank
lines that end a WARC record as the line separator, so archives can go to any
store that Spark writes to, and only finished tasks leave files.

The reader checks each record's framing and payload digest. Where a check
fails it looks for the next gzip member or version line that starts a valid
record, goes on from there, and reports the bytes it left out. It does the same
within a gzip member, also in what can be read of a damaged one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.stored import store

# Keeps archive files small enough to be read whole by one task: so many records of up to
# SMALL_PAGE_BYTES, half as many of up to twice the size, and so on, so 250 MB at most.
# A larger page has a file of its own.
RECORDS_PER_FILE = 5_000
SMALL_PAGE_BYTES = 50_000

_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_PIECE = 1 << 16
_BROKEN = "broken gzip member"
_WRONG_SUM = "gzip member does not match its checksum"
_DIGESTS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base32, as WARC headers have it: four characters for every five hex digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(
    pages: DataFrame,
    path: str,
    date: Column | None = None,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page below path, which must not exist yet.

    Of pages with equal content of at least min_revisit_bytes, the one with the
    largest id becomes a response record and the others revisit it; rows that
    repeat this id are responses too. Records are named ``urn:page:`` and the id.
    A null html is an empty payload, a null url leaves out its header, and a
    null id is written as an empty one. Large pages are written to files of their own with few
    records each, in one more pass over the pages for each size that occurs.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
        html.alias("html"),
        base32_sha1(html).alias("digest"),
        F.octet_length(html).alias("bytes"),
    )
    repeated = store(
        rows.filter(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest", "bytes")
        .agg(F.max("id").alias("full"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "repeated-pages",
    )
    rows = rows.join(repeated, ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("full") != F.col("id"), F.col("full").isNotNull())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(_END)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    moment = F.current_timestamp() if date is None else date
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, header("WARC-Refers-To", name(F.col("full")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.concat(F.lit("\r\n"), "block"),
    )
    doublings = lambda size: F.greatest(F.ceil(F.log2(F.greatest(size, F.lit(1)) / SMALL_PAGE_BYTES)), F.lit(0))
    sizes = pages.select(doublings(F.octet_length(html)).alias("size")).distinct().collect()  # at most 16
    rows, mode = rows.withColumn("block", block), "errorifexists"
    for size in sorted(row["size"] for row in sizes) or [0]:
        written = rows.filter(doublings(F.col("bytes")) == size).select(record.alias("value"))
        most = max(RECORDS_PER_FILE >> size, 1)
        written.write.mode(mode).option("lineSep", _END).option("maxRecordsPerFile", most).text(path)
        mode = "append"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {key.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for key, _, value in pairs}


def _digest_agrees(stated: str, payload: bytes) -> bool | None:
    """Whether a digest in hex or base32 is the payload's; None if its algorithm or encoding is not known."""
    label, _, value = stated.rpartition(":")
    algorithm = label.lower().replace("-", "") or "sha1"
    if algorithm not in _DIGESTS:
        return None
    digest = hashlib.new(algorithm, payload).digest()
    in_base32 = base64.b32encode(digest).decode().rstrip("=")
    value = value.rstrip("=")
    if len(value) == 2 * len(digest) and re.fullmatch("[0-9A-Fa-f]+", value):
        return value.lower() == digest.hex()
    if len(value) == len(in_base32) and re.fullmatch("[A-Za-z2-7]+", value):
        return value.upper() == in_base32
    return None


def _record_at(data: bytes, at: int, proven: bool = False) -> tuple[dict, int]:
    """The record that starts at a version line, and where it ends. Raises ValueError if a check fails.

    With proven, a record also fails if no digest confirms its payload.
    """
    head = data.find(_END.encode(), at)
    if not _VERSION.match(data, at) or head < 0:
        raise ValueError("no record header")
    headers = _headers(data[at:head])
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no content length")
    begin, end = head + 4, head + 4 + int(length)
    if data[end : end + 4] != _END.encode():
        raise ValueError("record does not end where its length says")
    split = data.find(_END.encode(), begin, end) if headers.get("content-type", "").startswith("application/http") else -1
    payload = data[split + 4 : end] if split >= 0 else data[begin:end]
    kind, stated = headers.get("warc-type", ""), headers.get("warc-payload-digest", "")
    size, digest = len(payload), stated.removeprefix("sha1:")
    agrees = None if kind == "revisit" else _digest_agrees(stated, payload)
    if agrees is False:
        raise ValueError("payload does not match its digest")
    if proven and not agrees:
        raise ValueError("no digest confirms the payload")
    if kind == "revisit":  # the size and digest of the full payload, which another record holds
        told = _headers(data[begin:split]).get("content-length", "") if split >= 0 else ""
        size = int(told) if re.fullmatch("[0-9]{1,18}", told) else None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record = {
        "record_id": headers.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "url": headers.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
    return record, end + 4


def _member_at(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What can be read of the gzip member at a place, where reading ended, and what is wrong with the member."""
    stream, parts, fed, piece = zlib.decompressobj(31), [], at, _PIECE
    while not stream.eof and fed < len(data):
        before = stream.copy() if piece > 1 else None
        try:
            parts.append(stream.decompress(data[fed : fed + piece]))
            fed += piece
        except zlib.error as error:
            if before is None:
                return b"".join(parts), fed, _WRONG_SUM if "incorrect" in str(error) else _BROKEN
            stream, piece = before, 1  # byte by byte up to the fault
    if not stream.eof:
        return b"".join(parts), len(data), "gzip member is cut off"
    return b"".join(parts), min(fed, len(data)) - len(stream.unused_data), None


def _records_within(content: bytes, damaged: bool, proven: bool = False) -> tuple[list[dict], str | None]:
    """The valid records of a gzip member's content, and the first problem between them.

    In a damaged member a fault can spread to later bytes, so records after the
    first problem need a digest that confirms them; with proven, all do.
    """
    records, problem, at = [], None, 0
    while at < len(content):
        try:
            record, at = _record_at(content, at, proven)
            records.append(record)
        except ValueError as error:
            problem, proven = problem or str(error), proven or damaged
            following = _VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
    return records, problem


def read_records(data: bytes) -> Iterator[dict]:
    """The records of an archive file in order, and a row with a problem for each stretch left out.

    Each row has offset and length in the file. A member that holds several
    records gives each of them the member's place, and so it does a row with a
    problem if only some of its records are valid. A damaged member reaches up
    to the next valid record outside it. Where the fault in it can't be placed,
    only records confirmed by a digest are taken from it.
    """
    at, lost, problem = 0, None, None
    saved: list[tuple[int, dict]] = []  # from damaged members since lost, with the place of each
    read_to = 0
    while at < len(data):
        partly = None
        try:
            if data[at : at + 3] == _GZIP:
                content, end, fault = _member_at(data, at)
                records, partly = _records_within(content, fault in (_WRONG_SUM, _BROKEN))
                if fault == _WRONG_SUM and not partly:  # the fault can be in any payload
                    records, partly = _records_within(content, True, proven=True)
                if fault:
                    saved += [(at, record) for record in records]
                    read_to = max(read_to, end) if records else read_to
                    raise ValueError(fault)
                if partly and not records:
                    raise ValueError(partly)
            else:
                record, end = _record_at(data, at)
                records = [record]
                if at < read_to and any(record == known for _, known in saved):
                    raise ValueError("stored without compression in a damaged member")
        except ValueError as error:
            if lost is None:
                lost, problem = at, str(error)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield from _left_out(lost, at, problem, saved)
            lost, saved = None, []
        for record in records:
            yield {"offset": at, "length": end - at, "problem": None, **record}
        if partly:
            yield {"offset": at, "length": end - at, "problem": partly}
        at = end
    if lost is not None:
        yield from _left_out(lost, len(data), problem, saved)


def _left_out(start: int, end: int, problem: str, saved: list[tuple[int, dict]]) -> Iterator[dict]:
    """The records saved from a damaged stretch, and the row that reports it."""
    for place, record in saved:
        yield {"offset": place, "length": end - place, "problem": None, **record}
    yield {"offset": start, "length": end - start, "problem": problem}


_FIELDS = {
    "file": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "problem": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.string(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
_ROWS_AT_ONCE = 500


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archive files below path, plain or in gzip members of one or more records.

    Rows with a problem are byte ranges that hold anything but valid records;
    salvage_archives logs them. All other columns but file, offset and length are
    null there. Each file is read whole by one task, so files should stay in the
    hundreds of megabytes. An empty file has no rows.
    """
    names = [name for name in _FIELDS if with_payload or name != "payload"]
    schema = pa.schema([(name, _FIELDS[name]) for name in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = []
                for record in read_records(content.as_py() or b""):
                    rows.append({name: record.get(name) for name in names} | {"file": file.as_py()})
                    if len(rows) == _ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    columns = ", ".join(f"`{name}` {kinds[_FIELDS[name]]}" for name in names)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, columns)


def salvage_archives(spark: SparkSession, path: str, quarantine: str, with_payload: bool = True) -> DataFrame:
    """The valid records of the archive files below path, after logging every other byte range.

    The table at the path quarantine gets one row per damaged range: file,
    offset, length and problem. Archives are read once for both.
    """
    rows = store(read_archives(spark, path, with_payload), "archive-records")
    damaged = rows.filter(F.col("problem").isNotNull())
    damaged.select("file", "offset", "length", "problem").write.mode("append").parquet(quarantine)
    return rows.filter(F.col("problem").isNull()).drop("problem")
