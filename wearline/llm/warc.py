"""WARC archives: write web pages as records, read records back, put segments together and decode chunked bodies.

Equal payloads are stored once: the page of the smallest id gets a response record, the others revisit it.  Blocks
over `segment_bytes` go on in continuation records.  Reading groups these by the record they continue, orders them
by segment number, checks the total length, and takes the body out of its HTTP message.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wearline.llm.storage import shared_folder, stored

VERSION = b"WARC/1.1\r\n"
_ID = "urn:page:"
#: Pages or records that a task turns over at once, so that memory doesn't grow with Spark's batches.
SLICE_ROWS = 256


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 1 << 16) -> bytes:
    """The payload in chunked transfer framing; a chunk ends inside any version line, so that one always starts a record."""
    cuts = [0, *range(size, len(payload), size), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload)), len(payload)]
    cuts = sorted(set(cuts))
    parts = [b"%x\r\n%s\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; an unfinished last chunk gives what there is of it."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0].strip() or b"0", 16)
        if not size:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP message, without its framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*chunked", head) else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def page_records(page: str, url: str | None, payload: bytes, first: str, date: str, segment_bytes: int) -> list[bytes]:
    """The records of one page: a revisit if another page, `first`, has the same payload; else a response and its continuations.

    Ids name the page and its payload, so that pages of one number and different payloads stay apart.
    """
    digest = base32_sha1(payload)
    name = f"<{_ID}{page}:{digest}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s+", "%20", url or ""),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page != first:
        return [_record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": f"<{_ID}{first}:{digest}>",
                                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, head + b"\r\n")]
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record(fields, block)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{_ID}{page}:{digest}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name,
                                "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return records


def write_archives(pages: DataFrame, path: str, *, page: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z",
                   segment_bytes: int = 1 << 20, least_bytes: int = 0) -> None:
    """Write gzipped archives to a new folder, a record per page.

    Payloads are strings, stored as UTF-8, or bytes; null ones are empty.  Pages whose equal payloads have at least
    `least_bytes` revisit the one of the smallest id.  Ids are integers; rows of one id with different payloads get a
    record each, and rows that repeat both are one page.
    """
    rows = pages.select(F.col(page).cast("long").alias("page"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("page", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last").drop("last")
    revisits = digests.join(firsts, "digest").where("page != first").distinct()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                made = [r[:-1] for row in batch.slice(at, SLICE_ROWS).to_pylist()  # the writer ends each row with a line feed, the last byte of a record
                        for r in page_records(str(row["page"]), row["url"], row["payload"], str(row["first"]), date, segment_bytes)]
                yield pa.RecordBatch.from_pydict({"value": pa.array(made, pa.binary())})

    known = rows.join(revisits, ["page", "digest"], "left").select("page", "url", "payload", F.coalesce("first", "page").alias("first"))
    known.mapInArrow(records, "value binary").select(F.col("value").cast("string")).write.option("compression", "gzip").text(path)


_FIELDS = {"type": "warc-type", "record": "warc-record-id", "uri": "warc-target-uri", "refers_to": "warc-refers-to", "digest": "warc-payload-digest",
           "origin": "warc-segment-origin-id", "number": "warc-segment-number", "total": "warc-segment-total-length"}


def _parsed(values: DataFrame) -> DataFrame:
    """Header fields of records without their version line, block and payload; a segment has no payload yet, and a block cut short is marked."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                rows = []
                for value in batch.column(0).slice(at, SLICE_ROWS).to_pylist():
                    head, _, rest = value.partition(b"\r\n\r\n")
                    found = {k.strip().lower(): v.strip().strip("<>") for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
                    size = int(found.get("content-length") or 0)
                    segment = "warc-segment-number" in found
                    rows.append({n: found.get(name) for n, name in _FIELDS.items()} | {
                        "block": rest[:size] if segment else None, "payload": None if segment else http_payload(rest[:size]), "whole": len(rest) >= size})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [(n, pa.string()) for n in _FIELDS] + [("block", pa.binary()), ("payload", pa.binary()), ("whole", pa.bool_())]))
    return values.mapInArrow(parse, ", ".join(f"{n} string" for n in _FIELDS) + ", block binary, payload binary, whole boolean")


@F.arrow_udf(BinaryType())
def _joined_payload(segments: pa.Array) -> pa.Array:
    """The payload of a message that comes in segments."""
    return pa.array([http_payload(b"".join(b or b"" for b in blocks)) for blocks in segments.to_pylist()], pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, segments joined: type, record, uri, refers_to, digest, payload and whole.

    `whole` is false where a block is shorter than its header says, a segment is missing, or the total length differs.
    Repeated segments count once.  Archives that were not written here must not have a version line inside a block.
    """
    values = spark.read.option("lineSep", VERSION.decode()).text(path).where("value != ''")
    in_segments = F.contains(F.lower(F.substring_index("value", "\r\n\r\n", 1)), F.lit("\nwarc-segment-number:"))
    binary = F.col("value").cast("binary").alias("value")
    columns = ["type", "record", "uri", "refers_to", "digest", "whole", "payload"]
    single = _parsed(values.where(~in_segments).select(binary))
    segment = F.struct(F.col("number").cast("int").alias("number"), "block", "whole", F.col("total").cast("long").alias("total"))
    first = lambda c: F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c)
    joined = _parsed(values.where(in_segments).select(binary)).groupBy(F.coalesce("origin", "record").alias("record")) \
        .agg(*map(first, ("type", "uri", "refers_to", "digest")), F.array_sort(F.collect_set(segment)).alias("s")) \
        .withColumn("length", F.aggregate("s.block", F.lit(0).cast("long"), lambda n, b: n + F.octet_length(b))) \
        .withColumn("whole", F.forall("s.whole", lambda w: w) & F.coalesce(F.element_at("s", -1)["total"] == F.col("length"), F.lit(False))) \
        .withColumn("payload", _joined_payload("s.block"))
    return single.select(columns).union(joined.select(columns))


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1: ten hexadecimal digits at a time are eight of base 32, which the format writes with other signs."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_summary(records: DataFrame) -> DataFrame:
    """Per archived page: page_id, size and digest of its full payload, record type, and the page that it revisits."""
    number = lambda c: F.split_part(F.substr(F.col(c), F.lit(len(_ID) + 1)), F.lit(":"), F.lit(1)).cast("long")
    named = F.regexp_replace("digest", "^sha1:", "")
    found = stored(records.select(
        number("record").alias("page_id"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", named).otherwise(payload_digest(F.col("payload"))).alias("payload_digest")).distinct())
    own = found.where("record_type = 'response'")
    full = own.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes").join(full, ["refers_to", "payload_digest"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.select(columns).union(revisits.select(columns))


def archived_pages(spark: SparkSession, data_dir: str, segment_bytes: int = 1 << 13) -> DataFrame:
    """Archive all pages in a new shared folder, longer ones in segments, and list what the archives hold."""
    path = shared_folder(spark)
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path, segment_bytes=segment_bytes)
    return archive_summary(read_archives(spark, path))
