"""Reading archives that others wrote, and damaged ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from expected_outcomes.llm import warc


def record(version: str, number: int, payload: bytes) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload
    return (f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{number}>\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


# The second payload is made to hold what looks like records of both versions.
PAYLOADS = [b"one", b"see WARC/1.0\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\n", b""]


def archive(version: str) -> bytes:
    return b"".join(record(version, i, p) for i, p in enumerate(PAYLOADS))


@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_archives_of_both_versions(spark, tmp_path, version):
    (tmp_path / "a.warc").write_bytes(archive(version))
    (tmp_path / "empty.warc").write_bytes(b"")
    found = warc.read_records(spark, str(tmp_path)).orderBy("at").select("record_id", "payload_bytes").collect()
    assert [tuple(r) for r in found] == [(f"<urn:uuid:{i}>", len(p)) for i, p in enumerate(PAYLOADS)]


@pytest.mark.parametrize("damage", [lambda b: b[:-40], lambda b: b[3:], lambda b: b.replace(b"one", b"on"),
                                    lambda b: b + b"trailing", lambda b: b"no archive"])
def test_damaged_archives_raise_an_error(spark, tmp_path, damage):
    (tmp_path / "good.warc").write_bytes(archive("1.1"))
    (tmp_path / "bad.warc").write_bytes(damage(archive("1.1")))
    with pytest.raises(ValueError, match="bad.warc"):
        warc.read_records(spark, str(tmp_path))


def test_dates_are_utc_and_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x")], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(pages, str(tmp_path / "one"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    text = spark.read.text(str(tmp_path / "one"), wholetext=True).agg(F.max("value")).first()[0]
    stated = dt.datetime.fromisoformat(re.search(r"WARC-Date: (\S+)", text)[1])
    assert abs(dt.datetime.now(dt.timezone.utc) - stated) < dt.timedelta(minutes=5)
    warc.write_archives(pages.where("false"), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0
