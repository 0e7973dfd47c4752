"""Web archives (WARC) in zstandard: write pages to them and read them back.

An archive begins with a skippable frame that holds its dictionary, learned from
its first pages. Every record is a frame of its own, so a reader needs to hold
one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.llm.common import read_table, shared_folder, written

#: First bytes of a dictionary frame, of the other skippable frames, and of a compressed frame.
DICTIONARY_FRAME, SKIPPABLE_FRAMES, ZSTD_FRAME = 0x184D2A5D, range(0x184D2A50, 0x184D2A60), b"\x28\xb5\x2f\xfd"

#: Payloads of so many bytes are stored once; shorter ones cost less than the reference to them.
REPEAT_BYTES = 1000

#: An archive's dictionary is learned from its first pages, up to so many bytes of them, and has at most so many bytes.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10

#: A new archive begins when the current one has so many bytes.
ARCHIVE_BYTES = 1 << 30

#: A payload that more than this share of all pages have is looked up by broadcast, so there are fewer than 1000 such.
FREQUENT = 0.001

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ = 1 << 16


def page_record_id(page_id: int | None) -> str:
    return f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"tag:seatflow,2024:page/{page_id}"


def make_record(kind: str, record_id: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record with its header, block and closing blank lines."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **fields, "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in lines.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, html: str | None, digest: str, original: int | None, date: str) -> bytes:
    """A page's record: its response, or a revisit of the page original that has the same payload."""
    payload = (html or "").encode("utf-8", "replace")
    name = page_record_id(page_id)
    fields = {
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else name,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if original is None or original == page_id:
        return make_record("response", name, date, fields, head + payload)
    return make_record("revisit", name, date, fields | {"WARC-Refers-To": f"<{page_record_id(original)}>", "WARC-Profile": SAME_PAYLOAD}, head)


def learn_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like the samples; empty if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Write records to one archive, with a dictionary if there is one."""

    def __init__(self, folder: str, dictionary: bytes, date: str) -> None:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4()}.warc.zst"
        self.path = f"{folder.rstrip('/')}/{name}"
        self.stream = files.open_output_stream(f"{root}/{name}", compression=None)
        self.records = self.size = 0
        if dictionary:
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        self._write(self.compressor.compress(make_record("warcinfo", page_record_id(None), date, {"Content-Type": "application/warc-fields"}, b"software: seatflow\r\n")))

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        return pa.RecordBatch.from_pydict({"path": [self.path], "records": [self.records], "bytes": [self.size]})


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of pages (page_id, url, html); the archives written: path, records, bytes.

    Of pages with the same payload of REPEAT_BYTES or more, that with the largest
    page_id is stored and the others refer to it; rows that repeat its page_id
    are stored too. A null html is an empty payload. A page without page_id gets
    a random record id, one without url has its record id as address. Characters
    that addresses can't hold are percent-encoded.

    folder must be shared by all executors. An archive counts only once the task
    that wrote it has ended well: read those that are returned, not all files in
    the folder, which may hold remains of lost tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    sizes = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    groups = sizes.where(F.col("size") >= REPEAT_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeats = written(groups.where("n > 1"))
    often = F.col("n") > pages.count() * FREQUENT
    frequent = repeats.where(often).select("digest", F.col("original").alias("_frequent"))
    # A page found among the frequent payloads goes on under a key of its own, so that no key has many rows.
    rows = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest")).join(F.broadcast(frequent), "digest", "left")
    rows = rows.withColumn("_key", F.when(F.col("_frequent").isNull(), F.col("digest")).otherwise(F.col("page_id").cast("string")))
    others = repeats.where(~often).select(F.col("digest").alias("_key"), F.col("original").alias("_other"))
    rows = rows.join(others, "_key", "left").select("page_id", "url", "html", "digest", F.coalesce("_frequent", "_other").alias("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, waiting, held = None, [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                record = page_record(*(batch.column(c)[at].as_py() for c in range(5)), date)
                if archive:
                    archive.add(record)
                    if archive.size >= ARCHIVE_BYTES:
                        yield archive.close()
                        archive = None
                    continue
                waiting.append(record)
                held += len(record)
                if held >= SAMPLE_BYTES:
                    archive, waiting, held = begun(waiting), [], 0
        if waiting:
            archive = begun(waiting)
        if archive:
            yield archive.close()

    def begun(records: list[bytes]) -> ArchiveWriter:
        archive = ArchiveWriter(folder, learn_dictionary(records), date)
        for record in records:
            archive.add(record)
        return archive

    return written(rows.mapInArrow(run, "path string, records bigint, bytes bigint"))


def read_frames(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The decompressed frames of an archive, given as its bytes in order. Raises ValueError where they can't be read."""
    source, data = iter(chunks), b""
    decompressor = zstandard.ZstdDecompressor()

    def more(size: int) -> bytes:
        nonlocal data
        parts = [data]
        while sum(map(len, parts)) < size and (chunk := next(source, b"")):
            parts.append(chunk)
        data = b"".join(parts)
        return data

    while len(more(8)) >= 8:
        magic, size = struct.unpack("<II", data[:8])
        if magic in SKIPPABLE_FRAMES:
            if len(more(8 + size)) < 8 + size:
                raise ValueError("the archive ends within a skippable frame")
            held, data = data[8 : 8 + size], data[8 + size :]
            if magic == DICTIONARY_FRAME:
                held = decompressor.decompress(held) if held.startswith(ZSTD_FRAME) else held
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (data := data or next(source, b"")):
                raise ValueError("the archive ends within a record")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ValueError(f"a frame can't be decompressed: {error}") from None
            data = frame.unused_data
        yield b"".join(parts)
    if data:
        raise ValueError("the archive ends within a frame")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(frame: bytes) -> dict:
    """What a frame's record says, with its payload and the first problem found (null if none).

    A record must have a type, an id, a date, the length that it states, and
    nothing after its end. A response's payload must have its stated length and
    digest, a revisit must say what it refers to.
    """
    head, _, rest = frame.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind, size = fields.get("warc-type"), fields.get("content-length", "")
    row = {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    row |= {"payload_bytes": None, "payload_digest": None, "payload": None, "problem": None}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]
    if not re.match(rb"WARC/1\.[01]\r\n", head):
        return row | {"problem": "not a WARC record"}
    if missing:
        return row | {"problem": f"no {missing[0]}"}
    if not re.fullmatch("[0-9]+", size) or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "length differs from content-length"}
    if kind not in ("response", "revisit"):
        return row
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _fields(http).get("content-length", "")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        stated_digest = base64.b32decode(digest).hex() if algorithm == "sha1" else ""
    except ValueError:
        stated_digest = ""
    if kind == "revisit":
        known = re.fullmatch("[0-9]+", stated) and len(stated_digest) == 40 and row["refers_to"]
        return row | {"payload_bytes": int(stated) if known else None, "payload_digest": stated_digest or None, "problem": None if known else "revisit without reference, length or digest"}
    row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}
    if stated and stated != str(len(payload)):
        return row | {"problem": "payload differs from its stated length"}
    return row | {"problem": None if digest == "" or stated_digest == row["payload_digest"] else "payload differs from its digest"}


RECORD = "path string, record_type string, record_id string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary, problem string"


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives (path), each archive read by one task that holds one record at a time.

    payload_bytes and payload_digest (SHA-1 in lower-case hexadecimal) are those
    of the full payload, for revisits as the record states them. payload is the
    response's, or null without payloads. problem says what is wrong with a
    record. Where an archive can't be read on, a last row has only path and
    problem. Null paths give no rows.
    """
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def records(path: str) -> Iterator[dict]:
        files, place = FileSystem.from_uri(path)
        with files.open_input_stream(place, compression=None) as stream:
            try:
                for frame in read_frames(iter(lambda: stream.read(_READ), b"")):
                    row = parse_record(frame)
                    yield row | {"path": path} | ({} if payloads else {"payload": None})
            except ValueError as error:
                yield {"path": path, "problem": str(error)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in records(path):
                    rows.append(row)
                    held += 256 + len(row.get("payload") or b"")
                    if held > SAMPLE_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        yield batch_of(rows)

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)

    paths = archives.select("path").where("path is not null")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages below the shared folder, and list what the archives hold for each."""
    archives = write_archives(read_table(spark, data_dir, "pages"), f"{shared_folder(spark).rstrip('/')}/archives-{uuid.uuid4()}")
    page = lambda c: F.regexp_extract(c, "page/(-?[0-9]+)$", 1).try_cast("bigint")
    rows = read_archives(archives, payloads=False).where("record_type <> 'warcinfo' or problem is not null")
    return rows.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")
