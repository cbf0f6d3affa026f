"""Property tests: map resolution against Python dicts, and pivot against extraction."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflow.functions.xml import entries_to_map
from tradeflow.operators import documents, trades

KEYS = st.sampled_from(["party1", "party2", "usi", "Party1", "x", ""])
VALUES = st.one_of(st.none(), st.text(max_size=4))
ENTRY_LISTS = st.lists(st.lists(st.tuples(KEYS, VALUES), max_size=7), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(ENTRY_LISTS)
def test_entries_to_map_is_last_wins(spark, lists):
    rows = [(i, [{"key": k, "value": v} for k, v in entries]) for i, entries in enumerate(lists)]
    df = spark.createDataFrame(rows, "i int, e array<struct<key: string, value: string>>")
    got = {r.i: r.m for r in df.select("i", entries_to_map(F.col("e")).alias("m")).collect()}
    for i, entries in enumerate(lists):
        expected = {}
        for k, v in entries:
            expected[k] = v
        assert dict(got[i]) == expected


def test_pivot_agrees_with_extraction_when_roles_are_unique(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_trades.parquet")
    roles = ["party1", "party2", "clearingDCO", "clearingBroker1", "tradeSource"]
    extracted = trades.accepted(trades.extract_trades(raw, keep=["trade_msg"]))
    by_text = {r.trade_msg: dict(r.message) for r in extracted.collect()}
    docs = documents.convert(raw.where(F.col("trade_msg").isNotNull()))
    items = docs.select("trade_msg", documents.party_items(F.col("trade_msg_json")).alias("items"), *documents.pivot_roles(documents.party_items(F.col("trade_msg_json"))))
    checked = 0
    for r in items.collect():
        message = by_text.get(r.trade_msg)
        if message is None:
            continue
        seen = [i.role for i in r["items"]]
        # A root written with a prefix has no unprefixed party path, so the pivot finds no parties.
        if not seen or len(seen) != len(set(seen)):
            continue
        for role, column in zip(roles, ["party1", "party2", "party_clearingDCO", "party_clearingBroker1", "party_tradeSource"]):
            value = message.get(role)
            if value is not None and value != value.strip():
                continue
            assert r[column] == value
            checked += 1
    assert checked > 0
