"""Archives: exact round trips and damaged files. Pages and damage are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import struct
import uuid

import pytest
import zstandard
from pyspark.sql import functions as F

from seatflow.llm import warc

PAGES = "page_id bigint, url string, html string, digest string, n bigint"


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(1)
    words = ["<p>", "</p>", "coach", "fare", "é", "漢字", "\r\n\r\n", "seat"]
    html = [" ".join(rng.choices(words, k=rng.choice([0, 5, 900]))) for _ in range(150)] + [None, "", "x" * 3_000_000]
    html += [html[5] + "y" * 1000] * 40 + ["short"] * 5
    rows = [(i, f"https://example.org/{i}?q=a b é" if i % 7 else None, x, "x", i) for i, x in enumerate(html)]
    return spark.createDataFrame([*rows, rows[-7], (None, "", html[-10], "", 0)], PAGES)


def test_round_trip(spark, pages, tmp_path):
    archives = warc.write_archives(pages, str(tmp_path))
    rows = [r for r in warc.read_archives(archives).collect() if r.record_type != "warcinfo"]
    want = pages.collect()
    assert len(rows) == len(want) == archives.agg(F.sum("records")).first()[0] and not any(r.problem for r in rows)
    html = {r.page_id: (r.html or "").encode() for r in want}
    most = {}
    for i, x in html.items():
        if len(x) >= 1000 and i is not None:
            most[x] = max(i, most.get(x, -1))
    for r in rows:
        page_id = int(r.record_id.split("/")[-1]) if r.record_id.startswith("tag:") else None
        payload = html[page_id]
        assert r.payload_bytes == len(payload) and r.payload_digest == hashlib.sha1(payload).hexdigest()
        original = most.get(payload, page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", warc.page_record_id(original)))
        assert r.payload == (payload if original == page_id else None)
    assert {r.target_uri for r in rows if r.record_id.endswith("page/1")} == {"https://example.org/1?q=a%20b%20%C3%A9"}


def test_no_pages(spark, pages, tmp_path):
    archives = warc.write_archives(pages.limit(0), str(tmp_path))
    assert archives.count() == 0 and warc.read_archives(archives).count() == 0


def test_damaged_archives(spark, tmp_path):
    date, ok = "2024-05-20T00:00:00Z", warc.page_record(1, "https://example.org", "text", hashlib.sha1(b"text").hexdigest(), None, "2024-05-20T00:00:00Z")
    pack = zstandard.ZstdCompressor().compress
    wrong = {
        "length differs from content-length": pack(ok[:-6] + b"\r\n\r\n"),
        "not a WARC record": pack(b"hello"),
        "no warc-date": pack(ok.replace(f"WARC-Date: {date}\r\n".encode(), b"")),
        "payload differs from its digest": pack(ok.replace(b"text\r\n\r\n", b"test\r\n\r\n")),
        "the archive ends within a record": pack(ok)[:-9],
        "a frame can't be decompressed": b"no frame at all",
    }
    for name, frame in wrong.items():
        (tmp_path / str(uuid.uuid4())).write_bytes(struct.pack("<II", 0x184D2A50, 3) + b"any" + pack(ok) + frame)
    paths = spark.createDataFrame([(str(p),) for p in tmp_path.iterdir()] + [(None,)], "path string")
    rows = warc.read_archives(paths).collect()
    assert sum(r.problem is None for r in rows) == len(wrong)
    assert sorted(r.problem.split(":")[0] for r in rows if r.problem) == sorted(wrong)


def test_compressed_dictionary():
    samples = [b"<html><body>page number %d of the coach timetable</body></html>" % i for i in range(2000)]
    words = zstandard.train_dictionary(2000, samples)
    shared = zstandard.ZstdCompressor(dict_data=words)
    held = zstandard.ZstdCompressor().compress(words.as_bytes())
    archive = struct.pack("<II", warc.DICTIONARY_FRAME, len(held)) + held + b"".join(shared.compress(s) for s in samples)
    assert list(warc.read_frames(archive[i : i + 7] for i in range(0, len(archive), 7))) == samples
