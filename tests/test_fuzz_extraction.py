"""Generated messages: extraction and root checks against the ElementTree version."""

from __future__ import annotations

from xml.sax.saxutils import escape, quoteattr

import bruteforce as bf
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.operators import trades

NS = bf.NS
TEXT = st.one_of(
    st.none(),
    st.just(""),
    st.sampled_from(["007", " spaced ", "a&b", "x<y>z", "Zürich", "東京", "\n\tP1\n"]),
    st.text(alphabet="ABCxyz09 -_", max_size=6),
)
ROLE = st.one_of(st.none(), st.sampled_from(["party1", "party2", "clearingDCO", "clearingBroker1", "tradeSource", "usi", "Party1", "party3"]))
PARTY = st.tuples(ROLE, TEXT, st.booleans())
SCHEME = st.sampled_from([bf.MUREX, bf.USI, "USI", "http://clearing.example/coding-scheme/trade-id", None])
TRADE_ID = st.tuples(SCHEME, TEXT)
ISSUER = st.tuples(st.sampled_from([bf.USINS, "OTHER", None]), TEXT)
MESSAGE = st.fixed_dictionaries({
    "prefix": st.sampled_from([None, "fpml"]),
    "ns": st.sampled_from([NS, NS, NS, "http://www.fpml.org/FpML-5/confirmation"]),
    "timestamp": TEXT,
    "has_timestamp": st.booleans(),
    "ptis": st.lists(st.tuples(st.lists(ISSUER, max_size=2), st.lists(TRADE_ID, max_size=3)), max_size=4),
    "parties": st.lists(PARTY, max_size=6),
    "cut": st.integers(min_value=0, max_value=3),
})


def _el(q, name, text, attrs=""):
    if text is None:
        return f"<{q}{name}{attrs}/>"
    return f"<{q}{name}{attrs}>{escape(text)}</{q}{name}>"


def render(m):
    """XML text of a generated message (all values invented)."""
    q = (m["prefix"] + ":") if m["prefix"] else ""
    decl = f'xmlns:{m["prefix"]}="{m["ns"]}"' if m["prefix"] else f'xmlns="{m["ns"]}"'
    header = _el(q, "creationTimestamp", m["timestamp"]) if m["has_timestamp"] else ""
    body = ""
    for issuers, ids in m["ptis"]:
        inner = "".join(_el(q, "issuer", t, f" issuerIdScheme={quoteattr(s)}" if s else "") for s, t in issuers)
        inner += "".join(_el(q, "tradeId", t, f" tradeIdScheme={quoteattr(s)}" if s else "") for s, t in ids)
        body += f"<{q}partyTradeIdentifier>{inner}</{q}partyTradeIdentifier>"
    parties = ""
    for role, text, has_id in m["parties"]:
        attrs = f" id={quoteattr(role)}" if role is not None else ""
        inner = _el(q, "partyId", text) if has_id else f"<{q}partyName>n</{q}partyName>"
        parties += f"<{q}party{attrs}>{inner}</{q}party>"
    doc = (f"<{q}eventActivityReport {decl}><{q}header>{header}</{q}header><{q}trade><{q}tradeHeader>{body}"
           f"</{q}tradeHeader></{q}trade>{parties}</{q}eventActivityReport>")
    return doc[: len(doc) - 7 * m["cut"]] if m["cut"] == 3 else doc


@settings(max_examples=6, deadline=None)
@given(st.lists(MESSAGE, min_size=1, max_size=60))
def test_generated_messages_match_bruteforce(spark, messages):
    texts = [render(m) for m in messages]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, trade_msg string")
    rows = {r.i: r for r in trades.extract_trades(df, keep=["i"]).collect()}
    checks = {r.i: r for r in trades.root_check(df, keep=["i"]).collect()}
    for i, text in enumerate(texts):
        expected_map, expected_reason = bf.extract(text)
        got = rows[i]
        assert got.reason == expected_reason, text
        assert (dict(got.message) if got.message is not None else None) == expected_map, text
        assert (checks[i].status, checks[i].root_name, checks[i].namespace) == bf.status(text), text
