"""Swap terms, amendments, refresh lag, path profile and named targets, against plain versions."""

from __future__ import annotations

import json
import subprocess
import sys
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from test_extraction import message

from tradeflow.functions.sql import register_functions
from tradeflow.operators import documents, monitor, trades
from tradeflow.plans import document_jobs, target_jobs
from tradeflow.session import work_dir
from tradeflow.sources.tables import create_table

NS = "{http://www.fpml.org/FpML-5/reporting}"


def swap(*rates: str) -> str:
    streams = "".join(f'<swapStream><payerPartyReference href="party1"/><calculationPeriodAmount><calculation><fixedRateSchedule><initialValue>{r}</initialValue>'
                      "</fixedRateSchedule></calculation></calculationPeriodAmount></swapStream>" for r in rates)
    return f"</tradeHeader><swap>{streams}</swap>"


def test_foreign_elements_never_pass_for_parties(spark):
    # Made-up messages: a party of another namespace follows the real ones.
    plain, foreign = message(), '<party id="party1"><partyId>WRONG</partyId></party>'
    put = lambda extra, text=plain: text.replace("</eventActivityReport>", extra + "</eventActivityReport>")
    declared = plain.replace("<eventActivityReport ", '<eventActivityReport xmlns:x="urn:other" ')
    prefixed = foreign.replace("<party", "<x:party").replace("</party", "</x:party")
    cases = [put(f'<party xmlns="urn:other" id="party1"><partyId>WRONG</partyId></party>'), put(prefixed + "<!-- <![CDATA[ -->", declared),
             put("<note><![CDATA[<x:party>]]></note>" + prefixed, declared), put(f'<!-- xmlns="{NS[1:-1]}" -->' + prefixed, declared),
             put(prefixed.replace(' id="party1"', ""), declared), put(prefixed.replace("<x:party ", '<x:party xmlns:x="urn:late" '))]
    df = spark.createDataFrame(list(enumerate([plain, *cases])), "i int, trade_msg string")
    rows = trades.extract_trades(df, keep=["i"]).collect()
    assert [(r.reason, r.message["party1"]) for r in rows] == [(None, "P1")] * len(rows)
    register_functions(spark)
    by_name = df.selectExpr("i", "udf_parse_xml(trade_msg) AS message").collect()
    assert {r.i: r.message for r in by_name} == {r.i: r.message for r in rows}


RUNS = "run_id long, name string, batch_id long, scheduled_time timestamp, completed_time timestamp, state string, input_rows long, error string"


def test_refresh_lag_and_run_history_on_a_small_log(spark):
    start = datetime(2025, 3, 1, 23, 50)
    at = lambda minutes: None if minutes is None else start + timedelta(minutes=minutes)
    runs = [  # run, job, scheduled, completed, state
        (1, "load", 0, 1.5, "SUCCEEDED"), (2, "load", 5, 5.25, "SKIPPED"), (3, "load", 6, 7, "FAILED"), (4, "load", 8, 30, "SUCCEEDED"),
        (10, "refresh", 0, 1, "SUCCEEDED"), (11, "refresh", 1.5, 2, "SUCCEEDED"), (12, "refresh", 8, 8.5, "SKIPPED"), (13, "refresh", 20, 20.25, "SUCCEEDED"),
        (14, "refresh", 31, None, "EXECUTING"), (15, "refresh", 2000, 2001, "SUCCEEDED"), (16, "other", 3, 4, "SUCCEEDED")]
    rows = [(i, name, i, at(a), at(b), state, 1, None) for i, name, a, b, state in runs]
    log = spark.createDataFrame(rows + rows[:6], RUNS).repartition(3)
    lag = {r.run_id: (r.raw_as_of, r.lag_seconds) for r in monitor.refresh_lag(log, "refresh", "load").collect()}
    assert lag == {10: (None, None), 11: (at(0), 120.0), 12: (at(5), 210.0), 13: (at(5), 915.0), 15: (at(8), 1993 * 60.0)}
    assert monitor.refresh_lag(log.limit(0), "refresh", "load").count() == 0
    recent = sorted(monitor.run_history(log, "load", at(61)).collect(), key=lambda r: r.scheduled_time, reverse=True)
    assert [r.run_id for r in recent] == [4, 3, 2]


def test_path_profile_matches_a_recursive_walk(spark, odd):
    rows = document_jobs._documents(spark, odd).select(F.to_json("trade_msg_json").alias("j")).where("j is not null").collect()
    totals: dict = defaultdict(lambda: [0, 0, 0, 0, 0])

    def walk(value, at, seen):
        if isinstance(value, list):
            for item in value:
                walk(item, at, seen)
            return
        if at:
            seen.setdefault(at, [0, 0, 0])[0 if isinstance(value, dict) else 2 if value is None else 1] += 1
        if isinstance(value, dict):
            for key, item in value.items():
                walk(item, (*at, key), seen)

    for row in rows:
        seen: dict = {}
        walk(json.loads(row.j), (), seen)
        for path, kinds in seen.items():
            total = totals["/".join(path)]
            total[:] = [total[0] + 1, *(a + b for a, b in zip(total[1:4], kinds)), max(total[4], sum(kinds))]
    assert {r[0]: list(r)[1:] for r in document_jobs.document_path_profile(spark, odd).collect()} == totals
    deep = "<a>" * 400 + "x" + "</a>" * 400
    profile = documents.path_profile(documents.convert(spark.createDataFrame([(deep,), (None,), ("<a",)], "trade_msg string")))
    assert profile.count() == 400


def test_named_targets_are_found_by_another_process(spark, sf001):
    raw, root = spark.read.parquet(f"{sf001}/raw_trades.parquet"), work_dir(spark, "test_targets")
    first = raw.where("record_offset % 2 = 0")
    target_jobs.refresh_targets(first, first, root)
    code = """
import sys
from tradeflow.session import build_session
from tradeflow.plans.target_jobs import refresh_targets
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
raw = spark.read.parquet(sys.argv[1] + "/raw_trades.parquet")
refresh_targets(raw.where("record_offset % 2 <> 0"), raw, sys.argv[2])
"""
    subprocess.run([sys.executable, "-c", code, sf001, root], check=True, cwd=Path(__file__).parent.parent)
    accepted = trades.accepted(trades.extract_trades(raw)).count()
    assert {r.target: r.row_count for r in target_jobs.target_rows(spark, root).collect()} == {"trade_message": accepted, "trades_json": raw.count(), "xml_data_out": accepted}


def test_preview_shows_any_hundred_rows(spark, sf001):
    rows = document_jobs.preview_raw_documents(spark, sf001)
    assert rows.count() == 100 and {"trade_msg", "trade_msg_json", "record_offset"} <= set(rows.columns)
    assert rows.where("trade_msg is not null and trade_msg_json is null").count() < 20
