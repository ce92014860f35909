"""WARC archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; each
record is a frame of its own, followed by an empty skippable frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.byte_files import read_byte_files, write_byte_files
from rankloom.llm.rows import small_side, text_or_empty
from rankloom.runtime import stored_copy

#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 100
#: Records and bytes per record that the dictionary is built from, and its size.
DICTIONARY_RECORDS, DICTIONARY_RECORD_BYTES, DICTIONARY_BYTES = 500, 65_536, 65_536
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame, written after each record.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes given to the decoder at once.
READ_BYTES = 16_384
PAGE_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def make_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One WARC record; a page that refers to another is a revisit without its payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    address = quote(url, safe=";/?:@&=+$,#%[]!*'()~") if url else f"urn:page:{page_id}"
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("X-Page-ID", "" if page_id is None else page_id),
        ("X-Payload-Length", len(payload)),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", REVISIT_PROFILE),
            ("WARC-Refers-To", record_id(refers_to)),
            ("X-Refers-To-Page-ID", refers_to),
        ]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record; a payload that does not fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    if fields["WARC-Type"] == "response":
        digest = hashlib.sha256(payload).hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha256:{digest}" or int(fields["X-Payload-Length"]) != len(payload):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    return fields, payload


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary trained on ``records``; few or tiny records serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def compress_records(batches: Iterable[pa.RecordBatch], dictionary: bytes, date: str) -> Iterator[pa.RecordBatch]:
    """The byte rows of one archive: its dictionary frame, then a frame for each record."""
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    compressor = zstandard.ZstdCompressor(level=6, write_checksum=True, **shared)
    lead = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
    for batch in batches:
        frames = lead if batch.num_rows else []
        for row in zip(*(batch.column(name) for name in ("page_id", "url", "html", "digest", "refers_to"))):
            page_id, url, html, digest, refers_to = (value.as_py() for value in row)
            frames.append(compressor.compress(make_record(page_id, url, html.encode(), digest, refers_to, date)))
        if frames:
            lead = []
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["data"])


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of one archive."""
    data, at, shared = memoryview(content), 0, {}
    while at < len(data):
        magic = struct.unpack_from("<I", data, at)[0]
        if magic in SKIPPABLE:
            end = at + 8 + struct.unpack_from("<I", data, at + 4)[0]
            if magic == DICTIONARY_FRAME and end > at + 8:
                shared = {"dict_data": zstandard.ZstdCompressionDict(bytes(data[at + 8 : end]))}
            at = end
            continue
        if at == 0 or "decompressor" not in shared:
            shared["decompressor"] = zstandard.ZstdDecompressor(**shared)
        frame, parts = shared["decompressor"].decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("archive ends within a record")
            parts.append(frame.decompress(data[at : at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data)) - len(frame.unused_data)
        yield b"".join(parts)


def payload_decisions(pages: DataFrame) -> DataFrame:
    """Digests of repeated payloads that are long enough, with the smallest page id that has them."""
    seen = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    return (
        seen.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first_page")
    )


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Archive ``pages (page_id, url, html)`` in the new folder ``path``, one record per row.

    Of pages with equal payloads of at least 100 bytes the one with the smallest id
    is a response, the others are revisits that refer to it.  A null html is an empty
    payload, a null url gives a ``urn:page:`` address, a null id is written
    as an empty field and refers to an equal page that has an id.  Other
    columns are ignored; rows equal in id and payload are each a response.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"), text_or_empty("html").alias("html")
    )
    total = rows.count()
    share = min(1.0, 4 * DICTIONARY_RECORDS / max(total, 1))
    some = (
        rows.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < share * (1 << 20))
        .filter(F.octet_length("html") <= DICTIONARY_RECORD_BYTES)
        .limit(DICTIONARY_RECORDS)
        .collect()
    )
    dictionary = build_dictionary(
        [make_record(r["page_id"], r["url"], r["html"].encode(), "0" * 64, None, date) for r in some]
    )
    repeated = stored_copy(payload_decisions(rows), "repeated-payloads")
    decided = rows.withColumn("digest", F.sha2("html", 256)).join(small_side(repeated), "digest", "left")
    refers_to = F.when(~F.col("first_page").eqNullSafe(F.col("page_id")), F.col("first_page"))
    shared = spark.sparkContext.broadcast(dictionary)
    records = decided.select("page_id", "url", "html", "digest", refers_to.alias("refers_to")).mapInArrow(
        lambda batches: compress_records(batches, shared.value, date), "data binary"
    )
    write_byte_files(records, path, SEPARATOR)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; ``html`` is null for revisits."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text) if text else None
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in read_archive(content.as_py()):
                    fields, payload = parse_record(record)
                    kind = fields["WARC-Type"]
                    rows.append({
                        "page_id": number(fields["X-Page-ID"]),
                        "payload_bytes": int(fields["X-Payload-Length"]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        "record_type": kind,
                        "refers_to": number(fields.get("X-Refers-To-Page-ID")),
                        "url": fields["WARC-Target-URI"],
                        "html": payload.decode() if kind == "response" else None,
                    })
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string()),
    ])
    return read_byte_files(spark, path).mapInArrow(records, f"{PAGE_FIELDS}, url string, html string")
