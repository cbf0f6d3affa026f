"""Whole-document conversion, key paths, party flattening, pivot and grouping."""

from __future__ import annotations

import json
from collections import Counter

import bruteforce as bf
from pyspark.sql import functions as F

from tradeflow.functions.documents import xml_to_object
from tradeflow.operators import documents

NS = "http://www.fpml.org/FpML-5/reporting"


def test_conversion_rules_on_a_small_document():
    # A small document written for the test.
    text = (
        f'<r xmlns="{NS}" a="1"><id>007</id><id> 8 </id><e/><m k="v">  t  </m>'
        "<x>&amp;<![CDATA[<c>]]></x><p:q xmlns:p=\"urn:p\">w</p:q></r>"
    )
    assert xml_to_object(text) == {
        "r": {
            "@xmlns": NS, "@a": "1", "id": ["007", "8"], "e": None, "m": {"@k": "v", "#text": "t"}, "x": "&<c>",
            "p:q": {"@xmlns:p": "urn:p", "#text": "w"},
        }
    }
    assert xml_to_object("<r><a>") is None


def test_namespaced_conversion_ignores_prefixes():
    plain = xml_to_object(f'<r xmlns="{NS}"><a x="1">t</a></r>', namespaces=True)
    prefixed = xml_to_object(f'<f:r xmlns:f="{NS}"><f:a x="1">t</f:a></f:r>', namespaces=True)
    assert plain == prefixed == {f"{NS}:r": {f"{NS}:a": {"@x": "1", "#text": "t"}}}


def _docs(spark, data):
    raw = spark.read.parquet(f"{data}/raw_trades.parquet")
    return documents.convert(raw)


def test_conversion_matches_bruteforce(spark, odd):
    for r in _docs(spark, odd).select("trade_msg", F.to_json("trade_msg_json").alias("j")).collect():
        expected = bf.to_document(r.trade_msg) if r.trade_msg is not None else None
        assert (json.loads(r.j) if r.j is not None else None) == expected


def _py_parties(doc):
    root = (doc or {}).get("eventActivityReport")
    if not isinstance(root, dict) or "party" not in root:
        return []
    parties = root["party"] if isinstance(root["party"], list) else [root["party"]]
    out = []
    for p in parties:
        role = p.get("@id") if isinstance(p, dict) else None
        pid = p.get("partyId") if isinstance(p, dict) else None
        if isinstance(pid, dict):
            pid = pid.get("#text")
        elif not isinstance(pid, str):
            pid = None
        out.append((role, pid))
    return out


def test_flatten_and_pivot_match_bruteforce(spark, odd):
    docs = _docs(spark, odd)
    texts = [r.trade_msg for r in docs.select("trade_msg").collect()]
    expected_rows = Counter()
    expected_pivot = {}
    for t in texts:
        doc = bf.to_document(t) if t is not None else None
        parties = _py_parties(doc)
        root = (doc or {}).get("eventActivityReport") or {}
        mid = (root.get("header") or {}).get("messageId") if isinstance(root, dict) else None
        mid = mid.get("#text") if isinstance(mid, dict) else None
        for pos, (role, pid) in enumerate(parties):
            expected_rows[(mid, pos, role, pid)] += 1
        if parties:
            cols = []
            for role in ["party1", "party2", "clearingDCO", "clearingBroker1", "tradeSource"]:
                ids = [p for r, p in parties if r == role and p is not None]
                cols.append(max(ids) if ids else None)
            expected_pivot[bf.canonical(doc)] = tuple(cols)
    got_rows = Counter(tuple(r) for r in documents.flatten_parties(docs).collect())
    assert got_rows == expected_rows
    pivot = documents.party_pivot(docs).select(F.to_json("trade_msg_json").alias("j"), "party1", "party2",
                                                "party_clearingDCO", "party_clearingBroker1", "party_tradeSource").collect()
    got_pivot = {bf.canonical(json.loads(r.j)): tuple(r)[1:] for r in pivot}
    assert len(pivot) == len(got_pivot)
    assert got_pivot == expected_pivot


def test_group_identical_counts(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    rows = raw.select("trade_msg", "record_partition", "record_offset").collect()
    groups = {}
    for r in rows:
        doc = bf.to_document(r.trade_msg) if r.trade_msg is not None else None
        if doc is None:
            continue
        g = groups.setdefault(bf.canonical(doc), [0, set()])
        g[0] += 1
        g[1].add((r.record_partition, r.record_offset))
    expected = Counter((c, len(o)) for c, o in groups.values())
    got = Counter((r.copies, r.offsets) for r in documents.group_identical(documents.convert(raw)).collect())
    assert got == expected


def test_header_fields(spark, sf001):
    docs = _docs(spark, sf001)
    out = documents.header_fields(docs, keep=["trade_msg"]).collect()
    for r in out:
        doc = bf.to_document(r.trade_msg) if r.trade_msg else None
        root = (doc or {}).get("eventActivityReport") if doc else None
        if not isinstance(root, dict):
            assert r.message_id is None
            continue
        assert r.creation_timestamp == (root.get("header") or {}).get("creationTimestamp")
        assert r.sequence_number == root.get("sequenceNumber")


def test_path_values(spark):
    # Made-up documents: a list, a lone element, empty and malformed text.
    texts = ['<r><a id="x">1</a><a id="y"><b>z</b></a><c/></r>', '<r><a id="x">007</a></r>', None, "<r>"]
    docs = documents.convert(spark.createDataFrame(list(enumerate(texts)), "n int, trade_msg string"))
    paths = [["r", "a", 1, "@id"], ["r", "a", "#text"], ["r", "a", 1], ["r", "c"], ["r", "A"]]
    got = {(r.n, r.path): r.value for r in documents.path_values(docs, paths, keep=["n"]).collect()}
    assert len(got) == len(texts) * len(paths)
    assert {k: v for k, v in got.items() if v is not None} == {
        (0, "r/a/1/@id"): "y", (0, "r/a/1"): '{"@id":"y","b":"z"}', (1, "r/a/#text"): "007"}


def test_namespaced_conversion_matches_dom_version(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    rows = documents.convert(raw, namespaces=True).select("trade_msg", F.to_json("trade_msg_json").alias("j")).collect()
    for r in rows:
        expected = bf.to_document(r.trade_msg, namespaces=True) if r.trade_msg is not None else None
        assert (json.loads(r.j) if r.j is not None else None) == expected


def test_generated_documents_match_dom_version(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from test_fuzz_extraction import MESSAGE, render

    @settings(max_examples=4, deadline=None)
    @given(st.lists(MESSAGE, min_size=1, max_size=40))
    def check(messages):
        texts = [render(m) for m in messages]
        df = spark.createDataFrame([(t,) for t in texts], "trade_msg string")
        for ns in (False, True):
            out = documents.convert(df, namespaces=ns).select("trade_msg", F.to_json("trade_msg_json").alias("j")).collect()
            for r in out:
                assert (json.loads(r.j) if r.j is not None else None) == bf.to_document(r.trade_msg, namespaces=ns)

    check()


def test_document_edge_cases_match_dom_version(spark):
    # Small documents written for the test.
    texts = [
        '<?xml version="1.0"?><!-- lead --><r><a>1<!-- c -->2</a><?pi data?><b>x<c/>y</b></r>',
        "<r>\n  <a> <![CDATA[ raw ]]> tail </a>\n  <a/>\n  <a>   </a>\n</r>",
        '<r a="&lt;&amp;&quot;" b=\'q\'><e k="1"/></r>',
        '<p:r xmlns:p="urn:p" xmlns:q="urn:q" q:attr="v" plain="w"><p:a q:x="1">t</p:a><a>u</a></p:r>',
        '<!DOCTYPE r [<!ENTITY e "expanded">]><r><a>&e;</a></r>',
        "<r/>",
        "<r><a><b><c>deep</c></b></a><a><b/></a></r>",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "trade_msg string")
    for ns in (False, True):
        rows = documents.convert(df, namespaces=ns).select("trade_msg", F.to_json("trade_msg_json").alias("j")).collect()
        for r in rows:
            assert (json.loads(r.j) if r.j is not None else None) == bf.to_document(r.trade_msg, namespaces=ns), r.trade_msg


def _arrow_steps(df):
    """Python steps of the plan whose input comes in Arrow batches, which grow to thousands of messages."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def test_messages_reach_the_conversion_in_small_batches(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    assert _arrow_steps(documents.group_identical(documents.convert(raw))) == 0


def test_path_profile_counts_documents_in_small_batches(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    assert _arrow_steps(documents.path_profile(documents.convert(raw))) == 0


def test_header_fields_convert_in_small_batches(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    assert _arrow_steps(documents.header_fields(documents.convert(raw))) == 0


def test_party_pivot_rows_convert_in_small_batches(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    assert _arrow_steps(documents.party_pivot_rows(documents.convert(raw))) == 0


def test_document_snapshot_converts_in_small_batches(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    assert _arrow_steps(documents.convert(raw)) == 0


def test_namespaced_conversion_takes_small_batches(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    assert _arrow_steps(documents.convert(raw, namespaces=True)) == 0
