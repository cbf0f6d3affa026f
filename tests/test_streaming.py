"""Streaming flows: incremental results equal batch results across arrivals, restarts and idle runs."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from tradeflow.operators import documents, trades
from tradeflow.plans import trade_jobs
from tradeflow.session import work_dir
from tradeflow.sources import topic
from tradeflow.streaming import flows


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_restarts_lose_and_repeat_nothing(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    work = work_dir(spark, "test_ingest")
    log = flows.RunLog(spark, f"{work}/run_log")

    def flow():
        return flows.ingest_flow(spark, f"{work}/records", f"{work}/landing", f"{work}/ck", run_log=log)

    for k in range(2):
        records.where(F.pmod("offset", F.lit(2)) == k).write.mode("append").parquet(f"{work}/records")
        flow().run_once()
    idle = flow().run_once()
    assert [r["state"] for r in idle] == ["SKIPPED"]
    landed = flows.read_raw(spark, f"{work}/landing")
    batch = topic.landed(topic.decode_records(records.where("topic = 'trades_stream'")))
    assert _rows(landed) == _rows(batch)
    assert landed.groupBy("record_partition", "record_offset").count().where("count > 1").count() == 0


def test_extraction_and_flat_table_equal_batch(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_trades.parquet")
    work = work_dir(spark, "test_extract")

    def source():
        return spark.readStream.schema(raw.schema).parquet(f"{work}/arrivals").select(*topic.METADATA_COLUMNS, "trade_msg")

    extraction = flows.extraction_flow(spark, source, f"{work}/messages", f"{work}/ck_x")
    flat = flows.flat_table_flow(spark, f"{work}/messages", f"{work}/flat", f"{work}/ck_f")
    for k in range(3):
        raw.where(F.pmod("record_offset", F.lit(3)) == k).write.mode("append").parquet(f"{work}/arrivals")
        extraction.run_once()
        flat.refresh()
    assert extraction.run_once()[0]["state"] == "SKIPPED"
    batch = trades.extract_trades(raw, keep=["record_offset"])
    expected = Counter(tuple(sorted(r.message.items())) for r in trades.accepted(batch).collect())
    got = Counter(tuple(sorted(r.message.items())) for r in flows.read_messages(spark, f"{work}/messages").collect())
    assert got == expected
    assert _rows(flows.read_flat(spark, f"{work}/flat")) == _rows(trades.to_columns(trades.accepted(batch)))
    rejected = flows.read_message_quarantine(spark, f"{work}/messages")
    assert rejected.count() == trades.rejected(batch).count()


def test_incremental_pivot_equals_batch_pivot(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_trades.parquet")
    work = work_dir(spark, "test_pivot")

    def source():
        return spark.readStream.schema(raw.schema).parquet(f"{work}/arrivals").select(*topic.METADATA_COLUMNS, "trade_msg")

    flow = flows.pivot_flow(spark, source, f"{work}/pivot", f"{work}/ck")
    for k in range(2):
        raw.where(F.pmod("record_offset", F.lit(2)) == k).write.mode("append").parquet(f"{work}/arrivals")
        flow.run_once()
    cols = ["correlationId", "messageId", "party1", "party2", "party_clearingDCO", "party_clearingBroker1", "party_tradeSource"]
    got = flows.read_pivot(spark, f"{work}/pivot").select(F.to_json("trade_msg_json").alias("j"), *cols)
    expected = documents.party_pivot(documents.convert(raw)).select(F.to_json("trade_msg_json").alias("j"), *cols)
    assert _rows(got) == _rows(expected)


def test_pipeline_runs_continuously_on_processing_time_triggers(spark, sf001):
    from tradeflow.streaming.pipeline import TradePipeline

    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    work = work_dir(spark, "test_continuous")
    records.where(F.pmod("offset", F.lit(2)) == 0).write.parquet(f"{work}/records")
    pipeline = TradePipeline(spark, f"{work}/records", f"{work}/flow",
                             ingest_interval="1 second", extraction_interval="1 second", flat_lag="1 second")
    pipeline.start()
    try:
        pipeline.wait_until_current()
        records.where(F.pmod("offset", F.lit(2)) == 1).write.mode("append").parquet(f"{work}/records")
        pipeline.wait_until_current()
    finally:
        pipeline.stop()
    batch = trades.to_columns(trades.accepted(trades.extract_trades(
        topic.landed(topic.decode_records(records.where("topic = 'trades_stream'"))))))
    assert _rows(pipeline.flat_table()) == _rows(batch)
    log = pipeline.run_log.read()
    assert log.where("state = 'SUCCEEDED'").count() >= 3


def test_failed_runs_are_logged_and_raised(spark):
    import pytest

    work = work_dir(spark, "test_failures")
    spark.range(3).write.parquet(f"{work}/src")
    log = flows.RunLog(spark, f"{work}/log")

    def source():
        return spark.readStream.schema("id long").parquet(f"{work}/src")

    unresolved = flows.Flow(spark, "unresolved", source, lambda df: df.select(F.col("missing")), f"{work}/a", f"{work}/ca", run_log=log)
    failing = flows.Flow(spark, "failing", source, lambda df: df.select(F.raise_error(F.lit("boom")).alias("x")), f"{work}/b", f"{work}/cb", run_log=log)
    for flow in (unresolved, failing):
        with pytest.raises(Exception):
            flow.run_once()
    assert sorted((r.name, r.state) for r in log.read().collect()) == [("failing", "FAILED"), ("unresolved", "FAILED")]


def test_freshness_measures_the_lag(spark, sf001):
    began = time.time()
    layers = {r.layer: r for r in trade_jobs.flat_table_freshness(spark, sf001).collect()}
    assert layers["raw"].lag_seconds == 0 and layers["raw"].rows > layers["message"].rows == layers["flat"].rows > 0
    assert 0 < layers["message"].lag_seconds < layers["flat"].lag_seconds < time.time() - began
    assert all(r.within_target == (r.lag_seconds <= 60) for r in layers.values())


def test_extra_keys_keep_values_of_every_kind_and_any_name(spark, sf001):
    values = ['{"trade_msg": "<a/>", "timestamp": 1, "reason": "late", "outcome": 7, "value_text": {"a": [1]}, "x": "s", "Timestamp": 9, "record_key": "k"}',
              '{"trade_msg": 5, "timestamp": 2, "reason": 3, "outcome": "ok", "value_text": null, "x": [true]}', "no json"]
    given = spark.read.parquet(f"{sf001}/topic_records.parquet").where("topic = 'trades_stream'").limit(1)
    records = given.crossJoin(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string"))
    records = records.withColumn("value", F.col("v").cast("binary")).withColumn("offset", F.col("i")).select(given.columns)
    work = work_dir(spark, "test_keys")
    records.write.parquet(f"{work}/records")
    flows.ingest_flow(spark, f"{work}/records", f"{work}/landing", f"{work}/ck").run_once()
    rows = flows.read_raw(spark, f"{work}/landing").orderBy("record_offset").select("trade_msg", "reason", "outcome", "value_text", "x", "timestamp", "Timestamp_2", "record_key_2").collect()
    assert [tuple(r) for r in rows] == [("<a/>", "late", "7", '{"a":[1]}', "s", 1.0, 9, "k"), (None, "3", "ok", None, "[true]", 2.0, None, None)]
    assert [(r.reason, r.value_text) for r in flows.read_ingest_quarantine(spark, f"{work}/landing").collect()] == [("not_json", "no json")]


def test_a_backlog_is_drained_in_batches_of_the_given_size(spark, sf001):
    from tradeflow.streaming.pipeline import TradePipeline

    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    work = work_dir(spark, "test_backlog")
    records.repartition(3).write.parquet(f"{work}/records")
    landed = []
    for size, batches in ((1, 3), (10**9, 1)):
        pipeline = TradePipeline(spark, f"{work}/records", f"{work}/{size}", max_bytes_per_trigger=size)
        assert sum(r["state"] == "SUCCEEDED" for r in pipeline.ingest.run_once()) == batches
        landed.append(pipeline.raw_table().count())
    assert landed[0] == landed[1] > 0
