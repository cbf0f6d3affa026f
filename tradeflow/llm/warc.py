"""Web pages in WARC archives, found again through a two-level index of their URLs.

Every page is a record compressed by itself. The index sorts the records by URL with the host's labels
reversed, so a site's pages lie together, and packs them into compressed blocks. Each index file ends in
a sparse directory with the first key of every block. A lookup searches the directory by bisection, reads
one block, searches that, and then reads only the record's range of the archive.

An archive is a folder with ``*.warc.gz`` and ``*.index`` files and the table ``parts``, which lists the index
files. Tasks write and read the files through pyarrow, so the folder has to be in a store that it knows
(local or mounted paths, HDFS, S3, GCS). Files that a failed task left behind are not in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import read, sized
from tradeflow.operators.links import stored
from tradeflow.session import work_dir

# Payloads from this size on are stored once; equal ones refer to it.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 1000
# Neighbouring records are read together up to this size.
READ_BYTES = 8 << 20
CAPTURES = "key string, file string, start long, length long"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
WARCINFO = ("warcinfo", [("Content-Type", "application/warc-fields")], b"software: tradeflow\r\nformat: WARC File Format 1.1\r\n")


def url_key(url: Column) -> Column:
    """The sort key of a URL: its host's labels reversed and joined by commas, ``)``, then path and query.

    A URL without ``://`` is its own key, null has an empty one.
    """
    whole = r"(?s)^[^/?#]*?://(?:[^/?#@]*@)?([^/?#]*)([^#]*).*$"
    host = F.lower(F.regexp_extract(url, whole, 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, whole, 2))
    return F.coalesce(F.when(url.rlike(whole), key).otherwise(url), F.lit(""))


def _record_id(page: int | None) -> str:
    return f"<{uuid.UUID(int=1 << 64 if page is None else page % 2**64).urn}>"


def _page(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>")).int
    return None if number >> 64 else number - 2**64 if number >> 63 else number


def _record(kind: str, headers: list[tuple[str, str]], block: bytes, date: str) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Date", date), *headers, ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _capture(page: int | None, url: str | None, payload: bytes | None, digest: str, length: int, original: int | None, date: str) -> bytes:
    """A response, or a revisit without payload when ``original`` holds it. The HTTP header tells the payload's length."""
    headers = [("WARC-Record-ID", _record_id(page)), ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if original is not None:
        headers += [("WARC-Refers-To", _record_id(original)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    return _record("response" if original is None else "revisit", headers, http + (payload or b""), date)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def _parsed(compressed: bytes, with_payload: bool) -> tuple:
    head, rest = gzip.decompress(compressed).split(b"\r\n\r\n", 1)
    headers = _headers(head)
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    refers_to = headers.get("WARC-Refers-To")
    if refers_to is None:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        length, digest = int(_headers(http)["Content-Length"]), base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return (_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], refers_to and _page(refers_to),
            length, digest, payload if with_payload and refers_to is None else None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
            yield from zip(*(column.to_pylist() for column in part.columns))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str | None = None) -> None:
    """Write every page as a WARC record to the new ``folder`` and index it.

    The payload is the text in UTF-8, empty for null. Of equal payloads of :data:`LEAST_SHARED_BYTES` or more,
    the one with the largest id is a response and the others are revisits that refer to it; rows equal in id
    and payload are both responses. Ids are whole numbers or null. ``date`` is the time of capture (ISO
    8601, default: now).
    """
    stamp, (store, root) = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), FileSystem.from_uri(folder)
    store.create_dir(root)
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), url_key(F.col(url_col)).alias("key"), payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")).withColumn("length", F.octet_length("payload")))
    shared = rows.where(F.col("length") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisit = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    placed = (rows.join(sized(stored(shared.drop("n"))), "digest", "left").withColumn("original", revisit)
              .select("key", "id", "url", F.when(F.col("original").isNull(), F.col("payload")).alias("payload"), "digest", "length", "original"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        out, name, at, written = None, "", 0, []
        for key, *capture in _rows(batches):
            if out is None:
                name, info = f"{uuid.uuid4().hex}.warc.gz", _record(*WARCINFO, stamp)
                out, at = store.open_output_stream(f"{root}/{name}", compression=None), len(info)
                out.write(info)
            record = _capture(*capture, stamp)
            out.write(record)
            written.append((key, name, at, len(record)))
            at += len(record)
            if at >= ARCHIVE_BYTES:
                out.close()
                out = None
            if len(written) == 5000:
                yield _batch(written, ["key", "file", "start", "length"], [pa.string(), pa.string(), pa.int64(), pa.int64()])
                written = []
        if out is not None:
            out.close()
        yield _batch(written, ["key", "file", "start", "length"], [pa.string(), pa.string(), pa.int64(), pa.int64()])

    _write_index(stored(placed.mapInArrow(archived, CAPTURES)), folder)


def _write_index(captures: DataFrame, folder: str) -> None:
    """Sort the captures by key into index files, and list those with their first and last key in ``parts``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        first = next(rows, None)
        if first is None:
            return
        store, root = FileSystem.from_uri(folder)
        name, directory, at, block, key = f"{uuid.uuid4().hex}.index", [], 0, [first], first[0]
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            def close_block() -> int:
                data = zlib.compress(json.dumps(block).encode())
                directory.append((block[0][0], at, len(data)))
                return out.write(data)

            for row in rows:
                if len(block) == BLOCK_CAPTURES:
                    at, block = at + close_block(), []
                block.append(row)
                key = row[0]
            close_block()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "little"))
        yield _batch([(first[0], key, name)], ["first", "last", "file"], [pa.string()] * 3)

    order = ["key", "file", "start"]  # also splits a URL that most captures share
    (captures.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "length")
     .mapInArrow(packed, "first string, last string, file string").write.parquet(f"{folder}/parts"))


class IndexFile:
    """One index file, of which only the directory and the last block read are held."""

    def __init__(self, store: FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(self.file.read_at(length, size - 8 - length)))
        self.firsts, self.at, self.block = [entry[0] for entry in self.directory], -1, []

    def captures(self, key: str) -> Iterator[list]:
        """The captures of one key: file, start and length."""
        for at in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            if at != self.at:
                _, start, length = self.directory[at]
                self.at, self.block = at, json.loads(zlib.decompress(self.file.read_at(length, start)))
            own = itemgetter(0)
            yield from (row[1:] for row in self.block[bisect_left(self.block, key, key=own) : bisect_right(self.block, key, key=own)])


def find(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Where the captures of ``keys`` (one column, see :func:`url_key`) lie: ``file``, ``start``, ``length``.

    Repeated keys count once; keys without a capture give no row.
    """
    parts = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/parts").collect())  # one row per index file
    firsts, lasts, files = ([p[k] for p in parts] for k in range(3))

    @F.pandas_udf("array<int>")
    def holders(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: list(range(bisect_left(lasts, key), bisect_right(firsts, key))))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for part, wanted in groupby(_rows(batches), key=lambda row: row[0]):
            index, rows = IndexFile(store, f"{root}/{files[part]}"), []
            for _, key in wanted:
                for capture in index.captures(key):
                    rows.append(capture)
                    if len(rows) == 5000:
                        yield _batch(rows, ["file", "start", "length"], [pa.string(), pa.int64(), pa.int64()])
                        rows = []
            yield _batch(rows, ["file", "start", "length"], [pa.string(), pa.int64(), pa.int64()])

    wanted = keys.toDF("key").where("key is not null").distinct().select(F.explode(holders("key")).alias("part"), "key")
    return wanted.repartition("part").sortWithinPartitions("part", "key").mapInArrow(found, "file string, start long, length long")


def fetch(spark: SparkSession, folder: str, keys: DataFrame, with_payload: bool = True) -> DataFrame:
    """The archived records of ``keys``: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``payload``.

    Size and digest (SHA-1 in hex) are those of the full payload; revisits have no ``payload`` of their own.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for file, ranges in groupby(_rows(batches), key=lambda row: row[0]):
            with store.open_input_file(f"{root}/{file}") as archive:
                for run in _runs(((start, length) for _, start, length in ranges), READ_BYTES):
                    begin, end = run[0][0], sum(run[-1])
                    data = memoryview(archive.read_at(end - begin, begin))
                    yield _batch([_parsed(data[start - begin : start - begin + length], with_payload) for start, length in run], names, kinds)

    # A range is a few bytes that stand for a whole record, so the number of tasks must not follow the bytes shuffled.
    tasks, stretch = int(spark.conf.get("spark.sql.shuffle.partitions")), F.floor(F.col("start") / (8 * READ_BYTES))
    return find(spark, folder, keys).repartition(tasks, "file", stretch).sortWithinPartitions("file", "start").mapInArrow(records, RECORDS)


def _runs(ranges: Iterator[tuple[int, int]], most: int) -> Iterator[list[tuple[int, int]]]:
    """Ranges that follow each other without a gap, in lists of ``most`` bytes at most (or one range)."""
    run: list[tuple[int, int]] = []
    for start, length in ranges:
        if run and (start != sum(run[-1]) or start + length - run[0][0] > most):
            yield run
            run = []
        run.append((start, length))
    if run:
        yield run


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page, archived and read back through the index of its URL."""
    pages, folder = read(spark, data_dir, "pages"), work_dir(spark, "archive")
    write_archive(pages, folder)
    records = fetch(spark, folder, pages.select(url_key(F.col("url"))), with_payload=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
