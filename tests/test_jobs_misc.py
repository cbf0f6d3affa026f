"""Path texts, repeated messages, publishing round trip and the SQL functions."""

from __future__ import annotations

import hashlib
import json
from collections import Counter

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from tradeflow.functions.sql import register_functions
from tradeflow.operators import documents, trades
from tradeflow.plans import event_jobs, raw_jobs, trade_jobs
from tradeflow.sources import topic

Q = bf.Q


def _first_text(root, path):
    found = root.findall(path)
    return (found[0].text or None) if found else None


def test_path_texts_match_bruteforce(spark, odd):
    got = Counter(tuple(r) for r in trade_jobs.xml_path_text_fields(spark, odd).collect())
    expected = Counter()
    for r in spark.read.parquet(f"{odd}/raw_trades.parquet").collect():
        if bf.status(r.trade_msg)[0] != "ok":
            continue
        root = bf.parse(r.trade_msg)
        expected[(
            r.record_partition, r.record_offset,
            _first_text(root, f"{Q}header/{Q}messageId"), _first_text(root, f"{Q}header/{Q}sentBy"),
            _first_text(root, f"{Q}header/{Q}creationTimestamp"), _first_text(root, f"{Q}correlationId"),
            _first_text(root, f"{Q}trade/{Q}tradeHeader/{Q}tradeDate"),
        )] += 1
    assert got == expected


def test_repeated_messages_match_bruteforce(spark, odd):
    positions = {}
    for r in spark.read.parquet(f"{odd}/raw_trades.parquet").collect():
        if r.trade_msg is not None:
            positions.setdefault(r.trade_msg, set()).add((r.record_partition, r.record_offset))
    expected = set()
    for text, where in positions.items():
        if len(where) >= 2:
            root = bf.parse(text)
            mid = None
            if root is not None:
                found = [e for h in root if h.tag.endswith("header") for e in h if e.tag.endswith("messageId")]
                mid = (found[0].text or None) if found else None
            expected.add((hashlib.sha256(text.encode("utf-8")).hexdigest(), mid, len(where)))
    got = {tuple(r) for r in raw_jobs.repeated_trade_messages(spark, odd).collect()}
    assert got == expected


def test_sql_functions_match_dataframe_operators(spark, odd):
    register_functions(spark)
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    raw.createOrReplaceTempView("raw_for_sql_test")
    accepted = trades.accepted(trades.extract_trades(raw, keep=["trade_msg"]))
    accepted.select("trade_msg").createOrReplaceTempView("accepted_for_sql_test")
    got = Counter(tuple(sorted(r.m.items())) for r in spark.sql("select udf_parse_xml(trade_msg) as m from accepted_for_sql_test").collect())
    assert got == Counter(tuple(sorted(r.message.items())) for r in accepted.collect())
    docs = spark.sql("select trade_msg, to_json(xml2json(trade_msg)) as j from raw_for_sql_test").collect()
    direct = {r.trade_msg: r.j for r in documents.convert(raw).select("trade_msg", F.to_json("trade_msg_json").alias("j")).collect()}
    for r in docs:
        assert r.j == direct[r.trade_msg]
    bad = trades.rejected(trades.extract_trades(raw, keep=["trade_msg"])).where(F.col("trade_msg").isNotNull()).limit(1)
    bad.select("trade_msg").createOrReplaceTempView("rejected_for_sql_test")
    if bad.count():
        with pytest.raises(Exception, match="trade message rejected"):
            spark.sql("select udf_parse_xml(trade_msg) from rejected_for_sql_test").collect()
    spark.sql("create or replace temporary view sql_built as select udf_parse_xml(trade_msg) as message from accepted_for_sql_test")
    assert spark.table("sql_built").count() == accepted.count()


def test_sql_functions_in_table_builds_and_streams(spark, sf001):
    from tradeflow.session import work_dir

    register_functions(spark)
    work = work_dir(spark, "test_sql_stream")
    raw = spark.read.parquet(f"{sf001}/raw_trades.parquet")
    accepted = trades.accepted(trades.extract_trades(raw, keep=["trade_msg"])).select("trade_msg")
    accepted.write.parquet(f"{work}/accepted")
    spark.read.parquet(f"{work}/accepted").createOrReplaceTempView("accepted_batch_for_sql")
    spark.sql(f"CREATE TABLE parsed_for_sql_test USING parquet LOCATION '{work}/ctas' AS "
              "SELECT udf_parse_xml(trade_msg) AS message FROM accepted_batch_for_sql")
    assert spark.table("parsed_for_sql_test").count() == accepted.count()
    spark.sql("DROP TABLE parsed_for_sql_test")
    spark.readStream.schema("trade_msg string").parquet(f"{work}/accepted").createOrReplaceTempView("accepted_stream_for_sql")
    query = (
        spark.sql("SELECT udf_parse_xml(trade_msg) AS message, xml2json(trade_msg) AS doc FROM accepted_stream_for_sql")
        .writeStream.format("parquet").option("path", f"{work}/streamed").option("checkpointLocation", f"{work}/ck")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    streamed = spark.read.parquet(f"{work}/streamed")
    assert Counter(tuple(sorted(r.message.items())) for r in streamed.collect()) == Counter(
        tuple(sorted(r.message.items())) for r in trades.accepted(trades.extract_trades(raw)).collect()
    )


def test_latest_trade_state_matches_bruteforce(spark, odd):
    per_trade = {}
    for r in spark.read.parquet(f"{odd}/raw_trades.parquet").collect():
        message, _ = bf.extract(r.trade_msg)
        if message is None or message.get("murex_trade_id") is None:
            continue
        row = dict(zip(bf.FLAT, bf.flat(message)))
        per_trade.setdefault(row["murex_trade_id"], []).append(row)
    others = [c for c in bf.FLAT if c not in ("trade_date", "murex_trade_id")]

    def sort_key(row):
        return tuple((row[c] is not None, row[c] or "") for c in ["trade_date", *others])

    expected = set()
    for tid, rows in per_trade.items():
        newest = max(rows, key=sort_key)
        expected.add((tid, len(rows), newest["trade_date"], *[newest[c] for c in others]))
    got = {tuple(r) for r in trade_jobs.latest_trade_state(spark, odd).collect()}
    assert got == expected


def test_counterparty_counts_match_bruteforce(spark, odd):
    messages, trades_seen = Counter(), {}
    for r in spark.read.parquet(f"{odd}/raw_trades.parquet").collect():
        message, _ = bf.extract(r.trade_msg)
        if message is None:
            continue
        for role in ["party1", "party2", "clearingDCO", "clearingBroker1", "tradeSource"]:
            pid = message.get(role)
            if pid is None:
                continue
            messages[(role, pid)] += 1
            if message.get("murex_trade_id") is not None:
                trades_seen.setdefault((role, pid), set()).add(message["murex_trade_id"])
    expected = {(k[0], k[1], n, len(trades_seen.get(k, ()))) for k, n in messages.items()}
    got = {tuple(r) for r in trade_jobs.counterparty_trade_counts(spark, odd).collect()}
    assert got == expected


def test_table_helpers_routing_and_counts(spark, sf001):
    from pyspark.sql.types import LongType, StructField, StructType

    from tradeflow.operators import monitor
    from tradeflow.session import work_dir
    from tradeflow.sources import tables

    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    routed = topic.route_topics(records, {"trades_stream": "main", "trades_stream_eu": "eu", "trades_test": "main"})
    by_topic = {r.topic: r["count"] for r in records.groupBy("topic").count().collect()}
    assert routed["main"].count() == by_topic["trades_stream"] + by_topic.get("trades_test", 0)
    assert routed["eu"].count() == by_topic.get("trades_stream_eu", 0)

    path = work_dir(spark, "test_tables") + "/t"
    schema = StructType([StructField("x", LongType())])
    assert tables.create_table(spark, path, schema).count() == 0
    tables.append_table(spark.range(3).withColumnRenamed("id", "x"), path)
    assert tables.append_table(spark.range(2).withColumnRenamed("id", "x"), path).count() == 5
    assert tables.replace_table(spark.range(4).withColumnRenamed("id", "x"), path).count() == 4

    counts = {r.layer: r.row_count for r in monitor.row_counts({"records": records, "eu": routed["eu"]}).collect()}
    assert counts == {"records": records.count(), "eu": by_topic.get("trades_stream_eu", 0)}


def test_large_event_tables_are_dealt_out_by_rows(spark, tmp_path):
    # Rows made up for the test, in one file whose size alone would give one task per core.
    spark.range(500_000).withColumnRenamed("id", "event_id").coalesce(1).write.parquet(f"{tmp_path}/events.parquet")
    dealt = event_jobs.events(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
    assert dealt.agg(F.sum("count")).first()[0] == 500_000
    assert dealt.agg(F.max("count")).first()[0] < 1.1 * event_jobs.ROWS_PER_TASK
