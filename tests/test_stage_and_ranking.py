"""XML export stage and newest-first ranking."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from tradeflow.operators import monitor

FLAT_DDL = ", ".join(f"{c} string" for c in
                     ["clearingBroker1", "clearingDCO", "murex_trade_id", "party1", "party2", "tradeSource", "trade_date", "usi", "usinamespace"])


def _flat_rows():
    # Trade rows made up for the test: leading zeros, escapes, spaces, non-ASCII text and nulls.
    return [
        ("B1", "D1", "00412345", "P&1", "<P2>", "SRC", "2025-01-01T00:00:00.000Z", " U1 ", "NS0"),
        (None, None, "00000001", "Zürich", None, "東京", "2025-01-02T00:00:00.000Z", "U2", None),
        ("B1", "D1", "00412345", "P&1", "<P2>", "SRC", "2025-01-01T00:00:00.000Z", " U1 ", "NS0"),
        ("B3", "D3", "99999999", 'a"b', "c'd", "X>Y", None, "U3", "NS2"),
    ]


def _py_rank(rows, key):
    ordered = sorted(rows, key=key)
    out, prev = [], None
    for i, r in enumerate(ordered):
        k = key(r)
        rank = out[-1][0] if prev is not None and k == prev else i + 1
        out.append((rank, r))
        prev = k
    return out


def _desc_nulls_last(v):
    return (v is None, tuple(-ord(c) for c in v) if v is not None else ())


def test_top_ranked_and_global_rank_with_ties(spark):
    random.seed(7)
    # Keys drawn from a tiny domain so that ties and nulls are frequent.
    rows = [(random.choice(["a", "b", "c", None]), random.choice(["x", "y", None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "d string, m string, i long")
    ordering = [("d", True), ("m", False)]

    def key(r):
        return (_desc_nulls_last(r[0]), (r[1] is None, r[1] or ""))

    expected = _py_rank(rows, key)
    got = Counter((r["rank"], r.d, r.m, r.i) for r in monitor.global_rank(df, ordering).collect())
    assert got == Counter((rank, *r) for rank, r in expected)
    for n in (1, 5, 100, 500):
        top = Counter((r["rank"], r.d, r.m, r.i) for r in monitor.top_ranked(df, ordering, n).collect())
        assert top == Counter((rank, *r) for rank, r in expected if rank <= n)
