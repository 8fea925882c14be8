"""WARC archives: writing pages, and reading records by their boundary chain.

A record states its length, so it points to its successor. A reader that splits
a file can't tell a record from the same bytes inside a payload. Here every
task reports all places that look like the start of a record, with the place
each would put its successor. A chain of pointers from the start of the file
then shows which of them are records; the rest is payload.

Tasks link neighbours among the places they read into runs at once, so that the
pointer jumping between tasks, which doubles its stride each round, only deals
with runs.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import materialize

#: What every record starts with, the versions that may follow, and what ends its block.
MAGIC = "WARC/1."
VERSIONS = (b"0\r\n", b"1\r\n")
END = "\r\n\r\n"
#: Payloads shorter than this many bytes are written out each time.
LEAST_REVISITED = 0
_ID = "urn:page:"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, without a prefix."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    # Ten hex digits are eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), digits, letters)


def _response_or_revisit(pages: DataFrame, id_column: str, url_column: str, payload_column: str,
                         least_revisited: int) -> DataFrame:
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), sha1_base32(payload).alias("digest"))
    # Only shared payloads need a look-up, which is small enough to broadcast unless copies abound.
    firsts = materialize(rows.where(F.col("bytes") >= least_revisited).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "payload-digests")
    found = rows.join(firsts, "digest", "left")
    return found.withColumn("refers", F.when(F.col("id") != F.col("first"), F.col("first")))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_revisited: int = LEAST_REVISITED) -> None:
    """Write one record per row to new files under `path`.

    Of rows with equal payloads the one with the smallest id is a response, the
    others are revisits that refer to it and leave the payload out. Rows that
    repeat the smallest id are responses too, as are rows without an id. Null
    payloads are empty, null URLs left out.
    """
    rows = _response_or_revisit(pages, id_column, url_column, payload_column, least_revisited)
    revisit = F.col("refers").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    # Line ends in a URL would end its header.
    url = F.regexp_replace(F.col("url"), r"[\r\n]", " ")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">"))),
        header("WARC-Target-URI", url), header("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("refers").cast("string"), F.lit(">"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every magic, with the file and split each piece is from."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))


_HEADER = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)[ \t]*$", re.M)
_CANDIDATE = ("file string, split long, at long, size long, next long, run long, type string, record_id string, "
              "refers_to string, stated_digest string, payload_bytes long, digest string")


def parse(value: bytes) -> dict | None:
    """Headers and extent of what follows a magic, or None if it is no record."""
    head = value.find(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, v in _HEADER.findall(value[:max(head, 0)].replace(b"\r\n", b"\n"))}
    length = headers.get(b"content-length", b"")
    if not value.startswith(VERSIONS) or head < 0 or not length.isdigit():
        return None
    return {"headers": headers, "start": head + 4, "end": head + 4 + int(length)}


def payload_of(block: bytes) -> tuple[int | None, bytes]:
    """The stated length of an HTTP message's payload, and the payload itself."""
    head = block.find(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)", block[:max(head, 0)])
    return int(stated[1]) if stated else None, block[head + 4:] if head >= 0 else block


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places that look like records; `at` and `next` count from the start of the split."""
    names = [c.split()[0] for c in _CANDIDATE.split(", ")]
    kinds = [pa.string() if c.split()[1] == "string" else pa.int64() for c in _CANDIDATE.split(", ")]
    here, at, run, due = None, 0, 0, None
    for batch in batches:
        rows = []
        for file, split, value in zip(*(batch[c].to_pylist() for c in ("file", "split", "value"))):
            if (file, split) != here:
                here, at, run, due, ahead = (file, split), 0, 0, None, set()
            size = len(value) + len(MAGIC)
            found = parse(value) if at or split else None  # a file starts with a magic
            row = dict.fromkeys(names) | {"file": file, "split": split, "at": at, "size": size}
            if found:
                follows = at + found["end"] + len(END) + len(MAGIC)
                if due != at or at in ahead:
                    run = at
                head = {k: found["headers"].get(k, b"").decode("utf-8", "replace") for k in
                        (b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-payload-digest")}
                row |= {"next": follows, "run": run, "type": head[b"warc-type"], "record_id": head[b"warc-record-id"],
                        "refers_to": head[b"warc-refers-to"] or None,
                        "stated_digest": head[b"warc-payload-digest"].removeprefix("sha1:") or None}
                if found["end"] <= len(value):
                    stated, payload = payload_of(value[found["start"]:found["end"]])
                    revisit = head[b"warc-type"] == "revisit"
                    row |= {"payload_bytes": stated if revisit else len(payload),
                            "digest": row["stated_digest"] if revisit else digest_of(payload)}
                if follows != at + size:
                    ahead.add(follows)
                due = follows
            at += size
            rows.append(row)
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)


def _placed(pieces: DataFrame, bases: DataFrame, *places: str) -> DataFrame:
    """Turn places within a split into places within the file."""
    joined = pieces.join(bases, ["file", "split"])
    return joined.withColumns({p: F.col(p) + F.col("base") for p in places}).drop("base")


def _reachable_runs(candidates: DataFrame) -> DataFrame:
    """(file, run, entry): runs on the chain from the start of their file, and where it enters them."""
    ends = candidates.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    entries = candidates.select("file", F.col("at").alias("next"), F.col("run").alias("to"))
    jumps = materialize(ends.join(entries, ["file", "next"]).select(
        "file", "run", "to", F.col("next").alias("entry")), "run-jumps")
    reached = materialize(candidates.where(F.col("at") == len(MAGIC)).select(
        "file", "run", F.col("at").alias("entry")), "reached-runs")
    while not jumps.isEmpty():
        onward = reached.drop("entry").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = materialize(reached.unionByName(onward).distinct(), "reached-runs")
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"), F.col("entry").alias("at"))
        jumps = materialize(jumps.join(second, ["file", "to"]).select(
            "file", "run", F.col("beyond").alias("to"), F.col("at").alias("entry")), "run-jumps")
    return reached


def _refuse_broken(pieces: DataFrame, records: DataFrame) -> None:
    """Raise an error if some file's last reachable record does not end where the file does."""
    sizes = pieces.groupBy("file").agg(F.sum("size").alias("bytes"))
    ends = records.groupBy("file").agg(F.max("next").alias("end"))
    broken = sizes.join(ends, "file", "left").where(~F.col("end").eqNullSafe(F.col("bytes"))).limit(5).collect()
    if broken:
        places = ", ".join(f"{r['file']} after byte {(r['end'] or len(MAGIC)) - len(MAGIC)}" for r in broken)
        raise ValueError(f"archives are cut off or damaged: {places}")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under `path`.

    Columns: file, at, type, record_id, refers_to, stated_digest, payload_bytes
    and digest. Both of the last are taken from the payload itself; a revisit,
    which has none, states them. Bytes in a payload that look like a record are
    left in the payload. Records may be of WARC/1.0 or 1.1. A file whose chain of
    records breaks before its end raises a ValueError; one without a byte has no records.
    """
    pieces = materialize(_fragments(spark, path).mapInArrow(_candidates, _CANDIDATE), "candidates")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(pieces.groupBy("file", "split").agg(F.sum("size").alias("bytes")).select(
        "file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base")), "split-starts")
    candidates = _placed(pieces.where("next is not null"), bases, "at", "next", "run")
    runs = _reachable_runs(candidates)
    records = candidates.join(runs, ["file", "run"]).where("at >= entry").drop("split", "size", "run", "entry")
    _refuse_broken(pieces, records)
    torn = materialize(records.where("digest is null and payload_bytes is null"), "torn-records")
    if torn.isEmpty():
        return records.drop("next")
    # Payloads that hold a magic were cut there: put their pieces together again.
    raw = _fragments(spark, path).mapInArrow(_located, "file string, split long, at long, value binary")
    parts = _placed(raw, bases, "at").join(
        torn.select("file", F.col("at").alias("start"), F.col("next").alias("end")), "file").where(
        "at >= start and at < end")
    blocks = parts.groupBy("file", F.col("start").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("from"), "value"))).alias("parts"))
    whole = blocks.select("file", "at", _joined(F.col("parts.value")).alias("found"))
    mended = torn.drop("payload_bytes", "digest").join(whole, ["file", "at"]).select(
        *torn.drop("payload_bytes", "digest").columns, "found.payload_bytes", "found.digest")
    return records.where("digest is not null or payload_bytes is not null").unionByName(mended).drop("next")


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    here, at = None, 0
    for batch in batches:
        places = []
        for file, split, value in zip(*(batch[c] for c in ("file", "split", "value"))):
            if (file.as_py(), split.as_py()) != here:
                here, at = (file.as_py(), split.as_py()), 0
            places.append(at)
            at += value.as_buffer().size + len(MAGIC)
        yield pa.RecordBatch.from_arrays([batch["file"], batch["split"], pa.array(places, pa.int64()), batch["value"]],
                                         ["file", "split", "at", "value"])


def _joined(parts: Column) -> Column:
    @F.arrow_udf("struct<payload_bytes: long, digest: string>")
    def measure(lists: pa.Array) -> pa.Array:
        out = []
        for one in lists.to_pylist():
            value = MAGIC.encode().join(one)
            found = parse(value)
            _, payload = payload_of(value[found["start"]:found["end"]])
            out.append({"payload_bytes": len(payload), "digest": digest_of(payload)})
        return pa.array(out, pa.struct([("payload_bytes", pa.int64()), ("digest", pa.string())]))

    return measure(parts)


def page_id(record_id: Column) -> Column:
    """The page id in a record id written by `write_archives`; null where there was none."""
    return F.regexp_extract(record_id, rf"^<{_ID}(-?\d+)>$", 1).try_cast("long")
