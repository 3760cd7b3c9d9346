"""Web archives (WARC 1.1) compressed with Zstandard, written and read on Spark.

An archive starts with a skippable frame that holds the compression dictionary,
then has one frame for each record.  A page whose payload equals another one's is a
revisit: it refers to that page's response and stores no payload.

Spark's text writer puts the files in place, in whatever store the folder is in.  It
ends each value with a separator; here that is an empty skippable frame, which every
Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.session import run_folder
from lakeline.tables import table_path

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 16 << 10
# The dictionary is trained on the first payloads of an archive.
SAMPLES = 400
SAMPLE_BYTES = 8 << 10
READ_BYTES = 32 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    """A record's URN; page ids can be read back from it."""
    return uuid.UUID(int=0 if page_id is None else (1 << 64) + (page_id & 0xFFFFFFFFFFFFFFFF)).urn


def page_of(urn: str) -> int | None:
    number = uuid.UUID(urn).int
    return struct.unpack("<q", struct.pack("<Q", number & 0xFFFFFFFFFFFFFFFF))[0] if number >> 64 else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a page that refers to another is a revisit of it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id(page_id)}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_id(refers_to)}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for payloads like these; none if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:SAMPLE_BYTES] for p in payloads if p])
    except (zstandard.ZstdError, ValueError):
        return None


def _archives(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            for first in range(0, len(batch), 512):
                rows = list(zip(*(c.slice(first, 512).to_pylist() for c in batch.columns)))
                frames = []
                if packer is None:
                    learned = _dictionary([row[2] for row in rows[:SAMPLES]])
                    packer = zstandard.ZstdCompressor(dict_data=learned)
                    if learned:
                        frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(learned)) + learned.as_bytes())
                frames += [packer.compress(record(*row, date)) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def write_archives(pages: DataFrame, folder: str, revisit_from_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the html in UTF-8 (null: empty).  Of equal payloads with at
    least ``revisit_from_bytes`` bytes, that of the largest page id is a response
    and the others revisit it.  Repeated rows give equal records; rows without an
    id are responses.  Other columns are not read.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    digests = (own.where(F.length("payload") >= revisit_from_bytes).where("page_id is not null")
               .select("page_id", F.unhex(F.sha1("payload")).alias("digest")))
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = digests.join(newest, "digest").where("page_id <> refers_to").distinct()
    records = (own.withColumn("digest", F.unhex(F.sha1("payload"))).join(revisits, ["page_id", "digest"], "left")
               .select("page_id", "url", "payload", "refers_to"))
    (records.mapInArrow(_archives(date), "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(folder))


def frames(content: bytes) -> Iterator[bytes]:
    """Contents of an archive's frames, one for each record."""
    data, at, dictionary = memoryview(content), 0, None
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = zstandard.ZstdCompressionDict(bytes(data[8:8 + size]))
            at += 8 + size
            continue
        unpacker, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not unpacker.eof:
            piece = data[at:at + READ_BYTES]
            if not len(piece):
                raise ValueError("archive ends inside a frame")
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and full payload length of a record; raises
    ValueError if headers, lengths or digest do not fit."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if version != "WARC/1.1" or not found or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"malformed record {fields.get('WARC-Record-ID')}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    if fields["WARC-Type"] == "response" and (
            length != len(payload) or fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}"):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not fit its length or digest")
    return fields, payload, length


def _records(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.binary()] * with_payload]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

        def made(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names[:len(kinds)])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for data in frames(content.as_buffer()):
                    fields, payload, length = parsed(data)
                    link = fields.get("WARC-Refers-To")
                    rows.append((page_of(fields["WARC-Record-ID"][1:-1]), fields.get("WARC-Target-URI"), length,
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                                 link and page_of(link[1:-1]), payload)[:len(kinds)])
                    if len(rows) == 1000:
                        yield made(rows)
                        rows = []
                if rows:
                    yield made(rows)
    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """A row for each record of the archives in ``folder``: page_id, url,
    payload_bytes and payload_digest of the full payload, record_type, refers_to,
    and the payload (empty for revisits).  Damaged archives raise an error."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + ", payload binary" * with_payload)
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("content").mapInArrow(_records(with_payload), schema))


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back."""
    folder = run_folder(spark, "page_archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return read_archives(spark, folder, with_payload=False)
