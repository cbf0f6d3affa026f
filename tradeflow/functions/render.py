"""Rendering of trade report XML messages from table columns.

A template is XML text with ``{name}`` placeholders. Rendering is a single ``concat`` of the
template's literal pieces and the XML-escaped values, so it runs inside generated JVM code; a null
value leaves its element empty, which extraction reads back as null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.fpml import MUREX_TRADE_ID_SCHEME, REPORTING_NAMESPACE, USI_NAMESPACE_ISSUER_SCHEME, USI_SCHEME
from tradeflow.functions.xml import xml_escape

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render(template: str, values: dict[str, Column]) -> Column:
    """Fill every ``{name}`` of ``template`` with the escaped text of ``values[name]``.

    A value may also be given as ``raw:name`` in the template, in which case it is inserted without
    escaping (used for optional XML fragments built by the caller).
    """
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos : m.start()]))
        pieces.append(F.coalesce(xml_escape(values[m.group(1)].cast("string")), F.lit("")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def render_with_fragments(template: str, values: dict[str, Column], fragments: dict[str, Column]) -> Column:
    """Like :func:`render`, and ``{{name}}`` placeholders take unescaped XML ``fragments``."""
    parts = re.split(r"\{\{([A-Za-z_][A-Za-z0-9_]*)\}\}", template)
    cols: list[Column] = []
    for i, part in enumerate(parts):
        if i % 2:
            cols.append(F.coalesce(fragments[part], F.lit("")))
        elif part:
            cols.append(render(part, values))
    return F.concat(*cols)


# Trade report template. Real identifiers follow decoys under other schemes, so that a wrong
# scheme test picks the wrong value. Two swap legs make a message of realistic size.
TRADE_REPORT_TEMPLATE = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    f'<eventActivityReport xmlns="{REPORTING_NAMESPACE}" '
    'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" fpmlVersion="5-11" actualBuild="2">\n'
    "  <header>\n"
    '    <messageId messageIdScheme="http://clearing.example/coding-scheme/message-id">MSG{trade_id}</messageId>\n'
    '    <sentBy messageAddressScheme="http://clearing.example/coding-scheme/party-id">{clearing_dco}</sentBy>\n'
    '    <sendTo messageAddressScheme="http://clearing.example/coding-scheme/party-id">{party1}</sendTo>\n'
    "    <creationTimestamp>{creation_timestamp}</creationTimestamp>\n"
    "  </header>\n"
    '  <correlationId correlationIdScheme="http://clearing.example/coding-scheme/correlation-id">COR{trade_id}</correlationId>\n'
    "  <sequenceNumber>1</sequenceNumber>\n"
    "  <asOfDate>{as_of_date}</asOfDate>\n"
    '  <originatingEvent originatingEventScheme="http://clearing.example/coding-scheme/originating-event">Trade</originatingEvent>\n'
    "  <trade>\n"
    "    <tradeHeader>\n"
    "      <partyTradeIdentifier>\n"
    '        <partyReference href="tradeSource"/>\n'
    '        <tradeId tradeIdScheme="USI">USI{trade_id}</tradeId>\n'
    "      </partyTradeIdentifier>\n"
    "      <partyTradeIdentifier>\n"
    '        <partyReference href="clearingDCO"/>\n'
    '        <tradeId tradeIdScheme="http://clearing.example/coding-scheme/trade-id">decoy</tradeId>\n'
    f'        <tradeId tradeIdScheme="{MUREX_TRADE_ID_SCHEME}">{{trade_id}}</tradeId>\n'
    "      </partyTradeIdentifier>\n"
    "      <partyTradeIdentifier>\n"
    '        <issuer issuerIdScheme="http://clearing.example/coding-scheme/issuer">OTHER</issuer>\n'
    f'        <issuer issuerIdScheme="{USI_NAMESPACE_ISSUER_SCHEME}">{{usinamespace}}</issuer>\n'
    f'        <tradeId tradeIdScheme="{USI_SCHEME}">UTI{{trade_id}}</tradeId>\n'
    "      </partyTradeIdentifier>\n"
    "      <partyTradeInformation>\n"
    '        <partyReference href="party1"/>\n'
    '        <category categoryScheme="http://clearing.example/coding-scheme/category">NettingPermitted</category>\n'
    "      </partyTradeInformation>\n"
    "      <tradeDate>{trade_date}</tradeDate>\n"
    "    </tradeHeader>\n"
    "    <swap>\n"
    '      <primaryAssetClass assetClassScheme="http://www.fpml.org/coding-scheme/asset-class-simple">InterestRate</primaryAssetClass>\n'
    '      <productType productTypeScheme="http://www.fpml.org/coding-scheme/product-taxonomy">InterestRate:IRSwap:FixedFloat</productType>\n'
    "{{legs}}"
    "    </swap>\n"
    "    <documentation>\n"
    "      <masterAgreement>\n"
    '        <masterAgreementType masterAgreementTypeScheme="http://www.fpml.org/coding-scheme/master-agreement-type">ISDA</masterAgreementType>\n'
    "      </masterAgreement>\n"
    "    </documentation>\n"
    "  </trade>\n"
    '  <party id="party1">\n'
    '    <partyId partyIdScheme="http://clearing.example/coding-scheme/party-id">{party1}</partyId>\n'
    "  </party>\n"
    '  <party id="party2">\n'
    '    <partyId partyIdScheme="http://clearing.example/coding-scheme/party-id">{party2}</partyId>\n'
    "  </party>\n"
    '  <party id="clearingDCO">\n'
    '    <partyId partyIdScheme="http://clearing.example/coding-scheme/party-id">{clearing_dco}</partyId>\n'
    "  </party>\n"
    "{{broker_party}}"
    '  <party id="tradeSource">\n'
    '    <partyId partyIdScheme="http://clearing.example/coding-scheme/party-id">{trade_source}</partyId>\n'
    "  </party>\n"
    "</eventActivityReport>\n"
)

# One swap leg; the notional carries the row's value.
LEG_TEMPLATE = (
    '      <swapStream id="{leg_id}">\n'
    '        <payerPartyReference href="{payer}"/>\n'
    '        <receiverPartyReference href="{receiver}"/>\n'
    "        <calculationPeriodDates>\n"
    "          <effectiveDate><unadjustedDate>{trade_date}</unadjustedDate></effectiveDate>\n"
    "          <calculationPeriodFrequency><periodMultiplier>6</periodMultiplier><period>M</period></calculationPeriodFrequency>\n"
    "          <businessCenters>\n"
    '            <businessCenter businessCenterScheme="http://www.fpml.org/coding-scheme/business-center">GBLO</businessCenter>\n'
    '            <businessCenter businessCenterScheme="http://www.fpml.org/coding-scheme/business-center">USNY</businessCenter>\n'
    "          </businessCenters>\n"
    "        </calculationPeriodDates>\n"
    "        <calculationPeriodAmount>\n"
    "          <calculation>\n"
    "            <notionalSchedule><notionalStepSchedule>\n"
    "              <initialValue>{notional}</initialValue>\n"
    '              <currency currencyScheme="http://www.fpml.org/coding-scheme/iso4217">USD</currency>\n'
    "            </notionalStepSchedule></notionalSchedule>\n"
    '            <dayCountFraction dayCountFractionScheme="http://www.fpml.org/coding-scheme/day-count-fraction">ACT/360</dayCountFraction>\n'
    "          </calculation>\n"
    "        </calculationPeriodAmount>\n"
    "      </swapStream>\n"
)

BROKER_PARTY_TEMPLATE = (
    '  <party id="clearingBroker1">\n'
    '    <partyId partyIdScheme="http://clearing.example/coding-scheme/party-id">{clearing_broker}</partyId>\n'
    "  </party>\n"
)


def trade_id(event_id: Column) -> Column:
    """Eight-digit trade id of an event: 10000000 + (event_id * 7919 mod 90000000), non-negative."""
    return (F.lit(10_000_000) + F.pmod(F.pmod(event_id, F.lit(90_000_000)) * F.lit(7919), F.lit(90_000_000))).cast("string")


def event_fields(events: DataFrame) -> dict[str, Column]:
    """Message values derived from an events row (see :func:`render_event_messages`)."""
    tid = trade_id(F.col("event_id"))
    ts = F.col("ts")
    return {
        "trade_id": tid,
        "creation_timestamp": F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
        "as_of_date": F.date_format(ts, "yyyy-MM-dd"),
        "trade_date": F.date_format(F.date_sub(F.to_date(ts), 27), "yyyy-MM-dd"),
        "usinamespace": F.concat(F.lit("NS"), F.pmod(F.col("user_id"), F.lit(3)).cast("string")),
        "party1": F.concat(F.lit("PF_"), F.col("user_id").cast("string")),
        "party2": F.concat(F.lit("CP_"), F.pmod(F.col("event_id"), F.lit(97)).cast("string")),
        "clearing_dco": F.concat(F.lit("DCO_"), F.pmod(F.col("event_id"), F.lit(2)).cast("string")),
        "clearing_broker": F.concat(F.lit("BRK_"), F.pmod(F.col("user_id"), F.lit(7)).cast("string")),
        "trade_source": F.upper(F.col("event_type")),
        "notional": F.col("value").cast("decimal(18,2)").cast("string"),
    }


def render_event_messages(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One trade report per events row (``trade_msg``), every value derived from the row's columns.

    Identifiers: murex trade id from the event id; USI ``UTI`` + id; USI namespace ``NS`` +
    user_id mod 3; parties ``PF_`` + user_id, ``CP_`` + event_id mod 97, ``DCO_`` + event_id mod 2,
    ``BRK_`` + user_id mod 7 (the broker party is left out for ``error`` events) and the upper-cased
    event type as trade source; creation time from ``ts``.
    """
    v = event_fields(events)
    legs = F.concat(
        render(LEG_TEMPLATE, {"leg_id": F.lit("fixedLeg1"), "payer": F.lit("party1"), "receiver": F.lit("party2"), **v}),
        render(LEG_TEMPLATE, {"leg_id": F.lit("floatingLeg2"), "payer": F.lit("party2"), "receiver": F.lit("party1"), **v}),
    )
    broker = F.when(F.col("event_type").eqNullSafe(F.lit("error")), F.lit("")).otherwise(render(BROKER_PARTY_TEMPLATE, v))
    msg = render_with_fragments(TRADE_REPORT_TEMPLATE, v, {"legs": legs, "broker_party": broker})
    return events.select(*(keep or []), msg.alias("trade_msg"))


def event_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a wall-clock UTC timestamp (microseconds / 1e6), independent of session zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts.cast("timestamp_ntz"))
    return micros / F.lit(1e6)
