"""Converting legacy ARC web archives to WARC, and reading both.

An ARC file begins with a version record; its number tells which fields a header line has. Every record's last field declares its
length, so contents may hold anything. Each becomes a WARC record with an identifier made from its address, time and
content, an ISO timestamp, and a SHA-256 payload digest. Of records with equal payloads of at least ``LEAST_BYTES`` bytes, the first is kept as a
response and the others become revisits that point to it.

Archives are compressed files, each read in order by one task, record by record. A header line that can't be read raises an error. Empty
payloads are kept; an archive without records gives no rows; records that are repeated entirely are all written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.tables import small_side
from titleflow.sources.scratch import saved

LEAST_BYTES = 100
NO_TIME = "1970-01-01T00:00:00Z"
BREAK = "\r\n\r\n"
#: Fields of an ARC header line by version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}


def declared_blocks(parts: Iterator[bytes], between: bytes, length_of) -> Iterator[tuple[object, bytes]]:
    """(header, block) of records whose headers declare the length of the block behind them. ``parts`` is the file, split
    at ``between``; ``length_of`` reads a header and returns what it says and the length, or None for an empty line.

    A block whose last bytes begin like ``between`` is split too early, so its last part runs into the next record: what lies behind
    the declared length is read as that record's header."""
    ahead = None
    while (part := next(parts, None) if ahead is None else ahead) is not None:
        ahead, read = None, length_of(part)
        if read is None:
            continue
        header, length = read
        block = [next(parts, b"")]
        held = len(block[0])
        while held < length:
            more = next(parts, None)
            if more is None:
                raise ValueError(f"the archive ends inside a record of {length} bytes: {part[:200]!r}")
            block.append(more)
            held += len(between) + len(more)
        whole = between.join(block)
        if held > length:
            ahead = whole[length:].removeprefix(between)
        yield header, whole[:length]


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header and body of an HTTP response; other contents are all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, _, body = block.partition(BREAK.encode())
    return head, body


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        yield from batch.column(0).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size > 8_000_000 or len(held) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """(url, ip, date, content_type, http_header, payload) of the records in compressed ARC files."""
    names = ("url", "ip", "date", "content_type", "http_header")
    schema = pa.schema([*((n, pa.string()) for n in names), ("payload", pa.binary())])

    def records(parts: Iterator[bytes]) -> Iterator[tuple]:
        fields = ARC_FIELDS["1"]

        def header(line: bytes) -> tuple[dict, int] | None:
            if not line.strip():
                return None
            values = line.decode("utf-8", "replace").rstrip("\r").split(" ")
            # The version record itself has the fields of the version that it declares.
            known = next((f for f in (fields, *ARC_FIELDS.values()) if len(f) == len(values)), None)
            if known is None or not values[-1].isdigit():
                raise ValueError(f"not an ARC header line: {line[:200]!r}")
            return dict(zip(known, values, strict=True)), int(values[-1])

        for found, block in declared_blocks(parts, b"\n", header):
            if found["url"].startswith("filedesc:"):
                fields = ARC_FIELDS[block.split(b" ", 1)[0].decode()]
                continue
            head, body = _split_http(block)
            yield *(found[n] for n in names[:-1]), head.decode("utf-8", "replace"), body

    return spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary")).mapInArrow(
        lambda batches: _batches(records(_parts(batches)), schema), ", ".join(f"{n} string" for n in names) + ", payload binary")


def iso_time(date: Column) -> Column:
    """An ARC date (UTC) as WARC writes it. Missing digits at the end stand for the earliest time; dates that don't exist become ``NO_TIME``."""
    digits = F.concat(date, F.substring(F.lit("00000101000000"), F.length(date) + 1, F.lit(14)))
    exists = digits.rlike("^[0-9]{14}$") & F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")).isNotNull() & ~digits.startswith("0000")
    iso = F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    return F.when(exists, iso).otherwise(F.lit(NO_TIME))


def to_warc(records: DataFrame, first_by: Column) -> DataFrame:
    """The records as (record_type, text): whole WARC records without their final line breaks. ``first_by`` orders records with equal
    payloads; those that share the lowest value are responses."""
    digest = F.sha2("payload", 256)
    named = F.md5(F.concat_ws("\n", "url", "date", "http_header", digest))
    uuid = F.regexp_replace(named, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-5$3-8$4-$5")
    keyed = records.withColumns({"digest": digest, "id": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")), "place": first_by})
    equal = keyed.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest").agg(
        F.min(F.struct("place", "id")).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    joined = keyed.join(small_side(saved(equal, "equal-payloads")), "digest", "left")
    again = F.coalesce(F.col("place") > F.col("first.place"), F.lit(False))
    when = iso_time(F.col("date"))
    web = F.length("http_header") > 0
    head = F.when(web, F.concat("http_header", F.lit(BREAK))).otherwise(F.lit("")).cast("binary")
    block = F.when(again, head).otherwise(F.concat(head, "payload"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").when(web, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "id"), F.concat(F.lit("WARC-Date: "), when), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                               "first.id")),
        F.concat(F.lit("Content-Type: "), F.when(web, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return joined.select(F.concat(F.concat(lines, F.lit(BREAK)).cast("binary"), block).cast("string").alias("text"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as compressed WARC files, one a task."""
    records.write.text(path, compression="gzip", lineSep=BREAK)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_type, record_id, refers_to, url, date, digest, http_header, payload) of compressed WARC files."""
    fields = {"record_type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to", "url": "warc-target-uri",
              "date": "warc-date", "digest": "warc-payload-digest"}
    schema = pa.schema([*((n, pa.string()) for n in (*fields, "http_header")), ("payload", pa.binary())])

    def header(part: bytes) -> tuple[dict, int] | None:
        if not part.strip():
            return None
        version, *lines = part.decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC header: {part[:200]!r}")
        values = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        return values, int(values["content-length"])

    def records(parts: Iterator[bytes]) -> Iterator[tuple]:
        for found, block in declared_blocks(parts, BREAK.encode(), header):
            head, body = _split_http(block)
            yield *(found.get(n) for n in fields.values()), head.decode("utf-8", "replace"), body

    return spark.read.text(path, lineSep=BREAK).select(F.col("value").cast("binary")).mapInArrow(
        lambda batches: _batches(records(_parts(batches)), schema),
        ", ".join(f"{n} string" for n in (*fields, "http_header")) + ", payload binary")
