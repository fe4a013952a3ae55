"""Web archives in which a payload is stored once and later captures point to it.

Only headers are compared: each page's payload digest is shuffled, and every
page after the first with the same payload becomes a revisit record that refers
to the first. The archives are then written with fresh headers, payloads of
responses only.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.llm.storage import read_files, write_records
from ticksift.session import run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
DATE = "2024-01-01T00:00:00Z"

# The digits of base 32 as Spark's conv() writes them, and as digests do.
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: each ten hexadecimal digits make eight."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add to pages ``digest``, ``n_bytes`` and ``refers_to``, the smallest page id with the same payload.

    ``refers_to`` is null for the page that holds the payload, for payloads under
    ``min_bytes`` and for pages without an id. Rows that repeat both id and
    payload all keep it.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    headed = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("n_bytes"), sha1_base32(F.col("payload")).alias("digest"))
    headers = headed.select("page_id", "digest", "n_bytes").filter(F.col("n_bytes") >= min_bytes)
    first = (headers.groupBy("digest", "n_bytes")
             .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .filter("refers_to < last").select("digest", "refers_to"))
    revisits = (headers.join(first, "digest").filter("page_id > refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    return headed.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one WARC 1.1 record per page, in files compressed with gzip.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload, a null id or url an empty field. Other columns are ignored.
    """
    record = resolve_revisits(pages, min_bytes)
    revisit = F.col("refers_to").isNotNull()
    text = lambda value: F.coalesce(F.regexp_replace(F.col(value).cast("string"), r"[\r\n]+", " "), F.lit(""))
    # The HTTP header of a revisit keeps the length of the payload that it stands for.
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes"), F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), text("page_id"),
        F.lit(f">\r\nWARC-Date: {DATE}\r\nWARC-Target-URI: "), text("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{RECORD_ID}"),
                                 F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes")), F.lit("\r\n\r\n"), http)
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    # A record ends with two line breaks; the writer adds the last character.
    write_records(record.select(F.concat(header.cast("binary"), body, F.lit(b"\r\n\r")).alias("record")), path, "gzip")


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in block.decode("utf-8").split("\r\n")[1:])
    return {name: value for name, value in pairs}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record: the page, its full payload's size and digest, and what a revisit refers to.

    ``payload`` is null for revisits, and for all unless ``with_payload``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])

    def page(field: str) -> int | None:
        digits = field.removeprefix(f"<{RECORD_ID}").removesuffix(">")
        return int(digits) if digits else None

    def records(data: pa.Buffer) -> Iterator[dict]:
        whole, at = gzip.decompress(data), 0
        while at < len(whole):
            end = whole.index(b"\r\n\r\n", at)
            head, start = _fields(whole[at:end]), end + 4
            length = int(head["Content-Length"])
            body = whole.index(b"\r\n\r\n", start) + 4
            response = head["WARC-Type"] == "response"
            yield {"page_id": page(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
                   "payload_bytes": int(_fields(whole[start:body - 4])["Content-Length"]),
                   "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                   "refers_to": page(head.get("WARC-Refers-To", "")), "url": head["WARC-Target-URI"],
                   "payload": whole[body:start + length] if response and with_payload else None}
            at = start + length + 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                some = []
                for record in records(data.as_buffer()):
                    some.append(record)
                    if len(some) == 1000:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some = []
                yield pa.RecordBatch.from_pylist(some, schema)

    return read_files(spark, path).mapInArrow(run, PAGE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to deduplicated archives and read their records back."""
    path = f"{run_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), path)
    return read_archives(spark, path, with_payload=False).drop("url", "payload")
