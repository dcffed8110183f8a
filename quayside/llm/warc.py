"""Web archives: write captures as WARC files, read archives back and join each capture's records.

A capture is one HTTP transaction: a request, a response (or a revisit, when the
payload is stored elsewhere already) and metadata. Archives hold these as separate
records, possibly in different files, tied together by ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CRLF = "\r\n"
BATCH_BYTES = 8 << 20
RESPONSE_COLUMNS = ["record_id", "record_type", "refers_to", "target_uri", "payload", "payload_bytes", "payload_digest"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string,"
    " payload binary, payload_bytes long, payload_digest string, fields map<string,string>"
)
ARROW_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
])


def record_urn(*identity: Column | str) -> Column:
    """A record id that follows from what identifies the record."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in identity]
    digest = F.md5(F.concat_ws("|", *[F.coalesce(part, F.lit("none")) for part in parts]))
    uuid = F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def warc_record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text; headers whose value is NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A"))
             for name, value in [*headers, ("Content-Length", F.octet_length(block))]]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block, F.lit(CRLF * 2))


def find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to): pages whose payload a page with a larger id also has.

    Works on ids and digests only. A payload shared by a third of all pages is
    combined before the shuffle; the join back is an ordinary equi-join that
    adaptive execution splits.
    """
    large = pages.where(F.col("bytes") >= least_bytes).select("page_id", "digest")
    latest = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return (
        large.join(latest.where("copies > 1"), "digest")
        .where(F.col("page_id") < F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def write_captures(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Archive ``pages`` (page_id, url, html) at ``path``: a request, a response or revisit, and metadata each.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest
    id keeps the payload and the others become revisits of it. A missing html is an
    empty payload, a missing url leaves out the headers that need one, and
    repeated rows become captures of their own. An empty table writes no record.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")
    )
    captures = (
        # The join below takes over the window's partitioning, so payloads are shuffled once.
        hashed.withColumn("copy", F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url")))
        .join(find_revisits(hashed, least_bytes), ["page_id", "digest"], "left")
        .withColumn("capture", record_urn(F.col("page_id"), F.col("digest")))
        .withColumn("capture", F.when(F.col("copy") == 1, F.col("capture")).otherwise(record_urn("capture", "copy")))
    )
    captured_at = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    place = [("WARC-Target-URI", F.col("url")), ("WARC-Date", captured_at)]
    with_capture = [*place, ("WARC-Concurrent-To", F.col("capture"))]
    asked_for = F.regexp_replace(F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1), r"\s+", "%20")
    request = warc_record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", record_urn("capture", F.lit("request"))),
         *with_capture, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(asked_for, F.lit("/")), F.lit(f" HTTP/1.1{CRLF}Host: "),
                 F.coalesce(F.regexp_extract("url", r"://([^/?#\s]*)", 1), F.lit("")), F.lit(CRLF * 2)),
    )
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(CRLF * 2))
    revisit = F.col("refers_to").isNotNull()
    response = warc_record(
        [("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", F.col("capture")), *place,
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
         ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
         ("WARC-Refers-To", F.when(revisit, record_urn("refers_to", "digest"))),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )
    metadata = warc_record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", record_urn("capture", F.lit("metadata"))),
         *with_capture, ("Content-Type", F.lit("application/warc-fields"))],
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)), F.lit("")),
    )
    # The text writer ends each row with the line feed that closes the row's last record.
    row = F.rtrim(F.concat(request, response, metadata), F.lit("\n"))
    captures.select(row.alias("value")).write.option("compression", "gzip").text(path)


def warc_fields(lines: bytes) -> dict[str, str]:
    """``name: value`` lines as a dictionary with lower-case names."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines() if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def hex_digest(value: str | None) -> str | None:
    """``sha1:...`` in hex or base32, as bare lower-case hex."""
    digest = (value or "").rpartition(":")[2]
    if len(digest) == 32:
        return base64.b32decode(digest.upper()).hex()
    return digest.lower() or None


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive, framed by their Content-Length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = b""
        while (line := stream.readline()).strip():
            head += line
        headers = warc_fields(head)
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        kind = headers.get("warc-type")
        record = {
            "record_id": headers.get("warc-record-id"), "record_type": kind,
            "concurrent_to": [headers["warc-concurrent-to"]] if "warc-concurrent-to" in headers else [],
            "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
            "payload": None, "payload_bytes": None, "payload_digest": None, "fields": [],
        }
        if headers.get("content-type", "").startswith("application/warc-fields"):
            record["fields"] = list(warc_fields(block).items())
        elif kind == "revisit":  # the payload is elsewhere; its length and digest are in the headers
            http = warc_fields(block)
            record["payload_bytes"] = int(http["content-length"]) if "content-length" in http else None
            record["payload_digest"] = hex_digest(headers.get("warc-payload-digest"))
        else:
            payload = block.partition(b"\r\n\r\n")[2] if "http" in headers.get("content-type", "") else block
            record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
        yield record


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, plain or gzipped, in any storage Spark reads.

    One task streams through one file at a time. Digests and lengths of responses
    are taken from the payload itself.
    """

    def parse(batches):
        for batch in batches:
            for body in batch.column("content"):
                raw = io.BytesIO(body.as_buffer())
                archive = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, held = [], 0
                for record in parse_archive(archive):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its requests and its metadata.

    A request or metadata record belongs to the response that it names in
    ``WARC-Concurrent-To``, or that names it. Records whose response is missing
    are kept, with a NULL ``response``. Records read without their payload give
    captures without it.
    """
    answers = F.col("record_type").isin("response", "revisit", "resource")
    responses = records.where(answers)
    named_by = responses.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("named_by"))
    companions = (
        records.where(F.col("record_type").isin("request", "metadata"))
        .join(named_by, "record_id", "left")
        .withColumn("capture_id", F.coalesce("named_by", F.get("concurrent_to", F.lit(0)), "record_id"))
        .groupBy("capture_id")
        .agg(*[F.collect_list(F.when(F.col("record_type") == kind, F.struct(*columns))).alias(name)
               for kind, name, columns in (("request", "requests", ["record_id", "target_uri"]),
                                           ("metadata", "metadata", ["record_id", "fields"]))])
    )
    response = F.struct(*[c for c in RESPONSE_COLUMNS if c in records.columns])
    return responses.select(F.col("record_id").alias("capture_id"), response.alias("response")).join(
        companions, "capture_id", "full"
    )
