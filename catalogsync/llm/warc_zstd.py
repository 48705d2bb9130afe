"""Web pages in WARC archives compressed with Zstandard, one frame for each record.

An archive starts with a skippable frame that holds its dictionary, trained on the first records
it gets; each record is then a frame of its own, so a reader can start anywhere. Spark writes the
frames itself through its text sink, to any store it knows: an empty skippable frame, which every
decoder passes over, serves as the line separator.

Pages with equal payloads of at least ``LEAST_SHARED`` bytes are stored once, under the largest id;
the others become ``revisit`` records that refer to it.

Defined cases: a null payload is stored as empty; a page without an id is always stored in full
and read back without an id; repeated rows give repeated records; line breaks inside a URL are
percent-encoded; an empty table gives no archives, and reading them no rows; extra columns are
ignored; a very long payload is one record, held in memory whole.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root

LEAST_SHARED = 1000
ARCHIVE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
DICTIONARY_MAGIC, SEPARATOR_MAGIC = 0x184D2A5D, 0x184D2A50
SEPARATOR = struct.pack("<II", SEPARATOR_MAGIC, 0).decode("ascii")
FRAME_MAGIC = 0xFD2FB528
#: Training data and size of an archive's dictionary.
TRAIN_BYTES, DICTIONARY_BYTES = 2 << 20, 32 << 10
PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (x.decode().split(":", 1) for x in lines if x)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record; raises ValueError where headers or lengths are wrong."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _headers(lines)
    length = int(fields.get("content-length", -1))
    if not mark or not version.startswith(b"WARC/") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"malformed WARC record: {version[:20]!r}, {len(rest)} bytes for a length of {length}")
    http, mark, payload = rest[:length].partition(b"\r\n\r\n")
    n_bytes = int(_headers(http.split(b"\r\n")[1:]).get("content-length", -1))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    kind, page = fields["warc-type"], lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">")
    if kind == "response" and (len(payload) != n_bytes or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['warc-record-id']} differs from its length or digest")
    return (int(x) if (x := page("warc-record-id")) else None, fields.get("warc-target-uri"), kind,
            int(page("warc-refers-to")) if kind == "revisit" else None,
            payload if kind == "response" else None, n_bytes, digest)


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for the samples, or nothing where there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def frames(records: Iterator[bytes], level: int = 3) -> Iterator[bytes]:
    """An archive's frames: the dictionary's, then one for each record."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= TRAIN_BYTES:
            break
    if not first:
        return
    raw = _train([x[:DICTIONARY_BYTES] for x in first])
    yield struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
    packer = zstandard.ZstdCompressor(
        level=level, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    yield from map(packer.compress, first)
    yield from map(packer.compress, records)


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of one archive, decoded frame by frame with the dictionary it starts with."""
    view, at, packed = memoryview(data), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == SEPARATOR_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                raw = bytes(view[8:8 + size])
                if raw[:4] == struct.pack("<I", FRAME_MAGIC):
                    raw = zstandard.ZstdDecompressor().decompress(raw)
                packed = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ValueError(f"no frame at byte {at} of the archive")
        frame, parts = zstandard.ZstdDecompressor(dict_data=packed).decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a frame")
            parts.append(frame.decompress(view[at:at + 16384]))
            at += min(16384, len(view) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``BATCH_BYTES``, so that no batch grows with the archive."""
    held, total = [], 0
    for r in rows:
        held.append(r)
        total += size(r)
        if total >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` as archives of ``archive_bytes`` of payload or less on average into ``folder``, which
    must not exist yet. Payloads are compared by digest and moved between executors once."""
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    # Payloads are read once to compare them, and once to write them.
    checkpoint_root(pages.sparkSession)
    sizes = rows.select("page_id", "digest", F.octet_length("payload").cast("long").alias("n")).checkpoint()
    shared = (sizes.where((F.col("n") >= LEAST_SHARED) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low")).where("low < refers_to"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # Both sides are dealt out alike by one key, so payloads move only once.
    # With fewer partitions than the session's, the join would deal them out again.
    n = max(int(total // archive_bytes + 1), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.concat_ws(":", "digest", "page_id").alias("key")
    revisits = (sizes.join(shared.select("digest", "refers_to"), "digest").where("page_id < refers_to")
                .select(key, "refers_to").distinct().repartition(n, "key"))
    rows = rows.select("*", key).repartition(n, "key").join(revisits, "key", "left")
    schema = pa.schema([("value", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, url, payload, refers, digest) for b in batches
                   for page, url, payload, refers, digest in zip(*(c.to_pylist() for c in b.columns)))
        yield from _batches(((f,) for f in frames(records)), schema, lambda r: len(r[0]))

    packed = rows.select("page_id", "url", "payload", "refers_to", "digest").mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, checked against their headers (``RECORDS``);
    revisits have no payload of their own."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (parse(r) for b in batches for archive in b.column(0) for r in read_archive(archive.as_py()))
        yield from _batches(rows, schema, lambda r: len(r[4] or b"") + 200)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(unpack, RECORDS)
