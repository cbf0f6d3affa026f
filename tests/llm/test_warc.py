"""WARC archives: round trips, shared payloads and lookups by URL."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tradeflow.llm import warc
from tradeflow.session import work_dir

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("small", [True, False])
def test_every_page_comes_back_through_the_index(spark, monkeypatch, small):
    if small:  # many blocks, and a read for each record
        monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
        monkeypatch.setattr(warc, "READ_BYTES", 1)
    rows = [(k, f"https://h{k % 5}.example.org/{k // 3}?q=ü {k % 2}", f"<p>page {k % 40} é</p>\r\n\r\n" * (1 + k % 90)) for k in range(300)]
    rows += [(1000 + k, "http://hot.example.net/", "same " * 300) for k in range(60)]
    rows += [(-5, None, None), (None, "no scheme", "x"), (None, "", "same " * 300), (7001, "http://a.b", ""), (7002, "http://a.b\n", "y" * 999), (7003, "http://a.b", "y" * 999)]
    pages = spark.createDataFrame(rows, PAGES).withColumn("key", F.lit("clash")).withColumn("file", F.lit(0)).repartition(7)
    folder = work_dir(spark, "warc-test")
    warc.write_archive(pages, folder)
    found = warc.fetch(spark, folder, pages.select(warc.url_key(F.col("url")))).collect()
    by_payload: dict = {}
    for page, _, html in rows:
        by_payload.setdefault(html, []).append(page)
    expected = []
    for page, _, html in rows:
        body = (html or "").encode()
        ids = [p for p in by_payload[html] if p is not None]
        original = max(ids) if len(body) >= 1000 and ids and page != max(ids) else None
        expected.append((page, "response" if original is None else "revisit", original, len(body), hashlib.sha1(body).hexdigest(), None if original is not None else body))
    key = lambda r: (str(r[0]), r[4])
    assert sorted(((r.id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in found), key=key) == sorted(expected, key=key)
    one = warc.fetch(spark, folder, spark.createDataFrame([("org,example,h1)/2?q=ü 1",), ("absent",), (None,)], "k string")).collect()
    assert {r.id for r in one} == {k for k, url, _ in rows[:300] if url == "https://h1.example.org/2?q=ü 1"}


def test_keys_put_hosts_backwards(spark):
    cases = {"HTTP://User@WWW.Example.org:80/A/b?c=D#e": "org:80,example,www)/A/b?c=D", "http://a.b": "b,a)", "mailto:x": "mailto:x", None: ""}
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", warc.url_key(F.col("url")).alias("key"))
    assert {r.url: r.key for r in rows.collect()} == cases


def test_empty_table(spark):
    none, folder = spark.createDataFrame([], PAGES), work_dir(spark, "warc-test")
    warc.write_archive(none, folder)
    assert warc.fetch(spark, folder, none.select("url")).count() == 0
