"""Trade extraction against an independent ElementTree version and hand-written messages."""

from __future__ import annotations

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from tradeflow.operators import trades
from tradeflow.plans import trade_jobs

NS = "http://www.fpml.org/FpML-5/reporting"
MUREX = bf.MUREX
USI = bf.USI


def message(header="", ptis=None, parties=None, root="eventActivityReport", ns=NS, prefix=None, tail=""):
    """A small trade report assembled for the tests (all values invented)."""
    q = (prefix + ":") if prefix else ""
    decl = f'xmlns:{prefix}="{ns}"' if prefix else f'xmlns="{ns}"'
    if ptis is None:
        ptis = [
            f'<{q}issuer issuerIdScheme="OTHER-SCHEME">OTHER</{q}issuer><{q}tradeId tradeIdScheme="USI">USI-1</{q}tradeId>',
            f'<{q}tradeId tradeIdScheme="{MUREX}">00412345</{q}tradeId>',
            f'<{q}issuer issuerIdScheme="USINamespace">NS1</{q}issuer><{q}tradeId tradeIdScheme="{USI}">UTI-1</{q}tradeId>',
        ]
    if parties is None:
        parties = [("party1", "P1"), ("party2", "P2")]
    body = "".join(f"<{q}partyTradeIdentifier>{p}</{q}partyTradeIdentifier>" for p in ptis)
    party_xml = ""
    for role, pid in parties:
        attr = f' id="{role}"' if role is not None else ""
        inner = f"<{q}partyId>{pid}</{q}partyId>" if pid is not None else ""
        party_xml += f"<{q}party{attr}>{inner}</{q}party>"
    header = header or f"<{q}header><{q}messageId>M1</{q}messageId><{q}creationTimestamp>2025-01-02T03:04:05.678Z</{q}creationTimestamp></{q}header>"
    return (
        f'<?xml version="1.0"?><{q}{root} {decl}>{header}'
        f"<{q}trade><{q}tradeHeader>{body}</{q}tradeHeader></{q}trade>{party_xml}</{q}{root}>{tail}"
    )


CASES = {
    "plain": message(),
    "prefixed": message(prefix="fpml"),
    "other_namespace": message(ns="http://www.fpml.org/FpML-5/confirmation"),
    "other_root": message(root="otherReport"),
    "truncated": message()[:-40],
    "junk_after_root": message(tail="<extra/>"),
    "comment_after_root": message(tail="<!-- end -->\n"),
    "missing_murex": message(ptis=[f'<issuer issuerIdScheme="USINamespace">NS1</issuer><tradeId tradeIdScheme="{USI}">U</tradeId>']),
    "empty_murex": message(ptis=[f'<tradeId tradeIdScheme="{MUREX}"/><issuer issuerIdScheme="USINamespace">N</issuer><tradeId tradeIdScheme="{USI}">U</tradeId>']),
    "two_murex": message(ptis=[f'<tradeId tradeIdScheme="{MUREX}">FIRST</tradeId><tradeId tradeIdScheme="{MUREX}">SECOND</tradeId><issuer issuerIdScheme="USINamespace">N</issuer><tradeId tradeIdScheme="{USI}">U</tradeId>']),
    "no_namespace_issuer": message(ptis=[f'<tradeId tradeIdScheme="{MUREX}">1</tradeId><tradeId tradeIdScheme="{USI}">U</tradeId>']),
    "repeated_role": message(parties=[("party1", "Z"), ("party2", "B"), ("party1", "A")]),
    "unknown_role": message(parties=[("party3", "X"), ("Party1", "Y")]),
    "party_named_usi": message(parties=[("usi", "OVERRIDE")]),
    "no_parties": message(parties=[]),
    "party_without_id": message(parties=[("party1", "A"), (None, "B")]),
    "party_without_party_id": message(parties=[("party1", None)]),
    "empty_party_id": message(parties=[("party1", "")]),
    "spaces_kept": message(parties=[("party1", "  P1 \n")]),
    "entities_cdata_unicode": message(parties=[("party1", "A&amp;B&lt;C"), ("party2", "<![CDATA[x<y]]>"), ("tradeSource", "Zürich-東京")]),
    "comment_before_root": message().replace('<?xml version="1.0"?>', '<?xml version="1.0"?>\n<!-- a > b -->\n'),
    "doctype_before_root": message().replace('<?xml version="1.0"?>', '<?xml version="1.0"?><!DOCTYPE eventActivityReport>'),
    "gt_in_root_attribute": message().replace(f'xmlns="{NS}"', f'note="a>b" xmlns="{NS}"'),
    "no_declaration": message().replace('<?xml version="1.0"?>', ""),
    "byte_order_mark": "\ufeff" + message(),
    "single_quoted_namespace": message().replace(f'xmlns="{NS}"', f"xmlns='{NS}'"),
    "dotted_prefix": message(prefix="f.p"),
    "prefix_bound_elsewhere": message(prefix="fpml").replace(f'xmlns:fpml="{NS}"', f'xmlns="{NS}" xmlns:fpml="urn:other"'),
    "space_in_declaration": message().replace('<?xml version="1.0"?>', '<?xml version = "1.0" ?>  \n '),
}


@pytest.fixture(scope="module")
def hand_rows(spark):
    rows = [(i, name, text) for i, (name, text) in enumerate(CASES.items())] + [(len(CASES), "null", None)]
    df = spark.createDataFrame(rows, "record_offset long, name string, trade_msg string")
    out = trades.extract_trades(df, keep=["name", "trade_msg"]).collect()
    return {r.name: r for r in out}


@pytest.mark.parametrize("name", list(CASES) + ["null"])
def test_hand_written_messages_match_bruteforce(hand_rows, name):
    row = hand_rows[name]
    expected_map, expected_reason = bf.extract(row.trade_msg)
    assert row.reason == expected_reason
    assert (dict(row.message) if row.message is not None else None) == expected_map


def test_hand_written_expectations(hand_rows):
    assert hand_rows["plain"].message["murex_trade_id"] == "00412345"
    assert hand_rows["plain"].message["usi"] == "UTI-1"
    assert hand_rows["plain"].message["usinamespace"] == "NS1"
    assert hand_rows["prefixed"].reason is None
    assert hand_rows["other_namespace"].reason == "wrong_root"
    assert hand_rows["truncated"].reason == "malformed_xml"
    assert hand_rows["junk_after_root"].reason == "malformed_xml"
    assert hand_rows["comment_after_root"].reason is None
    assert hand_rows["empty_murex"].message["murex_trade_id"] is None
    assert hand_rows["two_murex"].message["murex_trade_id"] == "FIRST"
    assert hand_rows["repeated_role"].message["party1"] == "A"
    assert hand_rows["party_named_usi"].message["usi"] == "OVERRIDE"
    assert hand_rows["no_parties"].message == {
        "trade_date": "2025-01-02T03:04:05.678Z", "murex_trade_id": "00412345", "usinamespace": "NS1", "usi": "UTI-1"
    }
    assert hand_rows["spaces_kept"].message["party1"] == "  P1 \n"
    assert hand_rows["entities_cdata_unicode"].message["party1"] == "A&B<C"
    assert hand_rows["entities_cdata_unicode"].message["party2"] == "x<y"
    assert hand_rows["null"].reason == "null_message"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_raw_table_matches_bruteforce(spark, request, which):
    data = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{data}/raw_trades.parquet")
    rows = trades.extract_trades(raw, keep=["trade_msg"]).collect()
    for r in rows:
        assert (dict(r.message) if r.message is not None else None, r.reason) == bf.extract(r.trade_msg)


def test_single_parse_and_no_exchange(spark, sf001):
    plan = trades.extract_trades(spark.read.parquet(f"{sf001}/raw_trades.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml") == 1
    assert "Exchange" not in plan


def test_root_check_matches_bruteforce(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet")
    for r in trades.root_check(raw, keep=["trade_msg"]).collect():
        assert (r.status, r.root_name, r.namespace) == bf.status(r.trade_msg)


def test_party_map_and_first_ids(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_trades.parquet").withColumn("id", F.monotonically_increasing_id())
    texts = {r.id: r.trade_msg for r in raw.select("id", "trade_msg").collect()}
    for r in trades.party_id_map(raw, keep=["id"]).collect():
        assert dict(r.parties) == bf.party_map(texts[r.id])
    got = {}
    for r in trades.first_trade_id_by_scheme(raw, keep=["id"]).collect():
        got.setdefault(r.id, set()).add((r.scheme, r.trade_id, r.occurrences))
    for i, found in got.items():
        assert found == bf.first_ids(texts[i])


def test_strict_mode_fails_without_writing(spark, sf001):
    out = trade_jobs.extract_trade_messages_strict(spark, sf001).first()
    assert out.failed is True and out.rows_written == 0


def test_layer_counts_add_up(spark, sf001):
    counts = {r.layer: r.row_count for r in trade_jobs.layer_row_counts(spark, sf001).collect()}
    rejected = trade_jobs.quarantine_unparseable_messages(spark, sf001).count()
    assert counts["flat"] == counts["message"]
    assert counts["message"] + rejected == counts["raw"]


def test_elements_of_other_namespaces_are_ignored(spark):
    # Made-up messages: a party and a header of another namespace come first.
    own = "http://www.fpml.org/FpML-5/reporting"
    plain = (f'<eventActivityReport xmlns="{own}" xmlns:x="urn:other"><x:header><x:messageId>no</x:messageId></x:header>'
             '<header><x:messageId>no</x:messageId><messageId>yes</messageId></header>'
             '<party id="party1"><partyId>A</partyId></party><x:party id="party1"><x:partyId>B</x:partyId></x:party></eventActivityReport>')
    prefixed = (f'<f:eventActivityReport xmlns:f="{own}" xmlns:x="urn:other"><header><messageId>no</messageId></header>'
                '<f:header><x:messageId>no</x:messageId><f:messageId>yes</f:messageId></f:header>'
                '<f:party id="party1"><f:partyId>A</f:partyId></f:party><party id="party1"><partyId>B</partyId></party></f:eventActivityReport>')
    df = spark.createDataFrame([(0, plain), (1, prefixed)], "i int, trade_msg string")
    assert {r.message_id for r in trades.path_texts(df, keep=["i"]).collect()} == {"yes"}
    assert [r.parties for r in trades.party_id_map(df, keep=["i"]).collect()] == [{"party1": "A"}] * 2
