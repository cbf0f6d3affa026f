"""Targeted extraction of trade fields from FpML messages.

One ``from_xml`` parse with a narrow schema serves every rule here. Extraction never trims text:
values are copied exactly as written (entities and CDATA decoded) and an empty element reads as
null. A message is accepted when it is well-formed XML whose root is ``eventActivityReport`` in the
FpML reporting namespace (any prefix) and holds every fixed field. Rejected messages carry a reason
instead of a map, so callers either quarantine them or fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import fpml
from tradeflow.functions.xml import (
    entries_to_map,
    first_with_attribute,
    flat_path,
    parse_once,
    text_or_null,
)

# Narrow schema of a trade report. Every repeatable element is an array so that document order and
# first matches are kept; values are strings so that text is never converted.
TRADE_SCHEMA = (
    "header ARRAY<STRUCT<messageId: ARRAY<STRING>, sentBy: ARRAY<STRING>, "
    "creationTimestamp: ARRAY<STRING>>>, "
    "correlationId ARRAY<STRING>, "
    "trade ARRAY<STRUCT<tradeHeader: ARRAY<STRUCT<"
    "partyTradeIdentifier: ARRAY<STRUCT<"
    "issuer: ARRAY<STRUCT<_issuerIdScheme: STRING, _VALUE: STRING>>, "
    "tradeId: ARRAY<STRUCT<_tradeIdScheme: STRING, _VALUE: STRING>>>>, "
    "tradeDate: ARRAY<STRING>>>>>, "
    "party ARRAY<STRUCT<_id: STRING, partyId: ARRAY<STRING>>>, "
    "_corrupt_record STRING"
)

# The parts that extraction reads: creation time, trade identifiers, issuers and parties. Fewer
# fields make the parse cheaper.
EXTRACTION_SCHEMA = (
    "header ARRAY<STRUCT<creationTimestamp: ARRAY<STRING>>>, "
    "trade ARRAY<STRUCT<tradeHeader: ARRAY<STRUCT<"
    "partyTradeIdentifier: ARRAY<STRUCT<"
    "issuer: ARRAY<STRUCT<_issuerIdScheme: STRING, _VALUE: STRING>>, "
    "tradeId: ARRAY<STRUCT<_tradeIdScheme: STRING, _VALUE: STRING>>>>>>>>, "
    "party ARRAY<STRUCT<_id: STRING, partyId: ARRAY<STRING>>>, "
    "_corrupt_record STRING"
)

# Narrower still, for jobs that read only the parties or only the trade identifiers.
PARTY_SCHEMA = "party ARRAY<STRUCT<_id: STRING, partyId: ARRAY<STRING>>>, _corrupt_record STRING"
TRADE_ID_SCHEMA = (
    "trade ARRAY<STRUCT<tradeHeader: ARRAY<STRUCT<partyTradeIdentifier: ARRAY<STRUCT<"
    "tradeId: ARRAY<STRUCT<_tradeIdScheme: STRING, _VALUE: STRING>>>>>>>>, "
    "_corrupt_record STRING"
)

# The header paths read by path_texts by default.
HEADER_PATH_SCHEMA = (
    "header ARRAY<STRUCT<messageId: ARRAY<STRING>, sentBy: ARRAY<STRING>, creationTimestamp: ARRAY<STRING>>>, "
    "correlationId ARRAY<STRING>, "
    "trade ARRAY<STRUCT<tradeHeader: ARRAY<STRUCT<tradeDate: ARRAY<STRING>>>>>, "
    "_corrupt_record STRING"
)

PARSED = "_xml"
ROOT = "_root"
REASON = "reason"


def parse_trades(df: DataFrame, xml_col: str = "trade_msg", schema: str = EXTRACTION_SCHEMA) -> DataFrame:
    """Add the parsed message (``_xml``) and its root description (``_root``), parsing once per row."""
    return parse_once(df, xml_col, schema, PARSED, root=ROOT)


def status_column(xml_col: str = "trade_msg", namespace: str = fpml.REPORTING_NAMESPACE) -> Column:
    """'null', 'malformed', 'wrong_root', 'wrong_namespace' or 'ok' for a parsed message."""
    root = F.col(ROOT)
    well_formed = F.col(PARSED)["_corrupt_record"].isNull() & root["qname"].isNotNull() & root["closed"]
    return (
        F.when(F.col(xml_col).isNull(), F.lit("null"))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed"))
        .when(root["local"] != F.lit(fpml.ROOT_ELEMENT), F.lit("wrong_root"))
        .when(~F.coalesce(root["namespace"] == F.lit(namespace), F.lit(False)), F.lit("wrong_namespace"))
        .otherwise(F.lit("ok"))
    )


def _identifiers(field: str) -> Column:
    return flat_path(F.col(PARSED)["trade"], "tradeHeader", "partyTradeIdentifier", field)


def trade_ids() -> Column:
    """The trade identifiers of a parsed message, with their schemes, in document order."""
    return _identifiers("tradeId")


DERIVED = "_parts"


def with_parts(parsed: DataFrame, xml_col: str = "trade_msg", keep: list[str] | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """Parsed rows plus ``_parts``: status, trade ids, issuers, creation timestamps and parties.

    They are computed once, behind a generator, so the rules below read plain columns instead of
    re-walking the parsed tree (and re-testing the root) for every field. ``also`` adds fields by name.
    """
    keep = list(keep or [])
    parts = F.struct(
        status_column(xml_col).alias("status"),
        _identifiers("tradeId").alias("ids"),
        _identifiers("issuer").alias("issuers"),
        flat_path(F.col(PARSED)["header"], "creationTimestamp").alias("timestamps"),
        F.coalesce(F.col(PARSED)["party"], F.array()).alias("parties"),
        *(column.alias(name) for name, column in (also or {}).items()),
    )
    return parsed.select(*keep, F.explode(F.array(parts)).alias(DERIVED))


def _part(name: str) -> Column:
    return F.col(DERIVED)[name]


def _matches(
    murex_scheme: str = fpml.MUREX_TRADE_ID_SCHEME,
    usi_scheme: str = fpml.USI_SCHEME,
    usi_namespace_scheme: str = fpml.USI_NAMESPACE_ISSUER_SCHEME,
) -> dict[str, Column]:
    """The matched element for each fixed key (a struct, or text for trade_date); null when none."""
    return {
        "trade_date": F.get(_part("timestamps"), 0),
        "murex_trade_id": first_with_attribute(_part("ids"), "_tradeIdScheme", murex_scheme),
        "usinamespace": first_with_attribute(_part("issuers"), "_issuerIdScheme", usi_namespace_scheme),
        "usi": first_with_attribute(_part("ids"), "_tradeIdScheme", usi_scheme),
    }


def rejection_reason(
    murex_scheme: str = fpml.MUREX_TRADE_ID_SCHEME,
    usi_scheme: str = fpml.USI_SCHEME,
    usi_namespace_scheme: str = fpml.USI_NAMESPACE_ISSUER_SCHEME,
) -> Column:
    """Why the extraction rejects a message (over :func:`with_parts`), or null when it accepts it.

    An empty fixed element counts as present.
    """
    status = _part("status")
    matches = _matches(murex_scheme, usi_scheme, usi_namespace_scheme)
    reason = (
        F.when(status == "null", F.lit("null_message"))
        .when(status == "malformed", F.lit("malformed_xml"))
        .when(status != "ok", F.lit("wrong_root"))
        .when(F.size(_part("timestamps")) == 0, F.lit("missing_field:trade_date"))
    )
    for key in fpml.FIXED_MESSAGE_KEYS[1:]:
        reason = reason.when(matches[key].isNull(), F.lit(f"missing_field:{key}"))
    return (
        reason.when(F.exists(_part("parties"), lambda p: p["_id"].isNull()), F.lit("party_without_id"))
        .when(F.exists(_part("parties"), lambda p: p["partyId"].isNull()), F.lit("party_without_party_id"))
        .otherwise(F.lit(None).cast("string"))
    )


def party_entries(parties: Column, skip_without_id: bool = False) -> Column:
    """(key = party id attribute, value = first partyId text) for each top-level party, in order."""
    if skip_without_id:
        parties = F.filter(parties, lambda p: p["_id"].isNotNull())
    return F.transform(
        parties,
        lambda p: F.struct(p["_id"].alias("key"), text_or_null(F.get(p["partyId"], 0)).alias("value")),
    )


def message_map(
    murex_scheme: str = fpml.MUREX_TRADE_ID_SCHEME,
    usi_scheme: str = fpml.USI_SCHEME,
    usi_namespace_scheme: str = fpml.USI_NAMESPACE_ISSUER_SCHEME,
) -> Column:
    """The extracted text map: fixed keys first, then each party's role; later entries overwrite."""
    m = _matches(murex_scheme, usi_scheme, usi_namespace_scheme)
    values = {"trade_date": m["trade_date"], **{k: m[k]["_VALUE"] for k in fpml.FIXED_MESSAGE_KEYS[1:]}}
    fixed = F.array(
        *[F.struct(F.lit(k).alias("key"), text_or_null(values[k]).alias("value")) for k in fpml.FIXED_MESSAGE_KEYS]
    )
    return entries_to_map(F.concat(fixed, party_entries(_part("parties"))))


def extract_trades(
    df: DataFrame,
    xml_col: str = "trade_msg",
    keep: list[str] | None = None,
    murex_scheme: str = fpml.MUREX_TRADE_ID_SCHEME,
    usi_scheme: str = fpml.USI_SCHEME,
    usi_namespace_scheme: str = fpml.USI_NAMESPACE_ISSUER_SCHEME,
    schema: str = EXTRACTION_SCHEMA,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Every input row with ``message`` (map, null when rejected) and ``reason`` (null when accepted).

    ``keep`` names input columns to carry along, for example the record metadata used by a quarantine.
    ``schema`` may hold more than the extraction reads, and ``also`` returns columns of the parsed message
    beside the map. The plan holds a single parse and no exchange.
    """
    keep = list(keep or [])
    parsed = parse_trades(df.select(*dict.fromkeys(keep + [xml_col])), xml_col, schema)
    parts = with_parts(parsed, xml_col, keep, also)
    reason = rejection_reason(murex_scheme, usi_scheme, usi_namespace_scheme)
    # The reason is fixed behind one more generator, so the map's guard does not re-derive it.
    checked = parts.select(*keep, F.explode(F.array(F.struct(reason.alias("r"), F.col(DERIVED).alias("d")))).alias("_c"))
    checked = checked.select(*keep, F.col("_c.r").alias(REASON), F.col("_c.d").alias(DERIVED))
    return checked.select(
        *keep,
        F.when(F.col(REASON).isNull(), message_map(murex_scheme, usi_scheme, usi_namespace_scheme)).alias("message"),
        F.col(REASON),
        *(F.col(DERIVED)[name].alias(name) for name in also or {}),
    )


def accepted(extracted: DataFrame) -> DataFrame:
    """Rows of :func:`extract_trades` that form the message table."""
    return extracted.where(F.col(REASON).isNull())


def rejected(extracted: DataFrame) -> DataFrame:
    """Rows of :func:`extract_trades` that go to the quarantine."""
    return extracted.where(F.col(REASON).isNotNull())


def fail_on_rejection(extracted: DataFrame, partition_col: str = "record_partition", offset_col: str = "record_offset") -> DataFrame:
    """Strict mode: raise on the first rejected row, naming its reason and position; else pass rows on."""
    error = F.raise_error(
        F.concat(
            F.lit("trade message rejected: "),
            F.col(REASON),
            F.lit(" at partition "),
            F.coalesce(F.col(partition_col).cast("string"), F.lit("null")),
            F.lit(" offset "),
            F.coalesce(F.col(offset_col).cast("string"), F.lit("null")),
        )
    )
    return extracted.where(F.when(F.col(REASON).isNotNull(), error.cast("boolean")).otherwise(F.lit(True)))


def to_columns(df: DataFrame, message_col: str = "message", keys=fpml.FLAT_COLUMNS, keep: list[str] | None = None) -> DataFrame:
    """Spread a message map into one text column per key; absent keys give null, other keys are dropped."""
    return df.select(
        *(keep or []), *[F.try_element_at(F.col(message_col), F.lit(k)).alias(k) for k in keys]
    )


def flatten_trades(df: DataFrame, xml_col: str = "trade_msg", keep: list[str] | None = None) -> DataFrame:
    """Accepted messages straight to the flat trade columns, in one pass."""
    return to_columns(accepted(extract_trades(df, xml_col, keep=keep)), keep=keep)


def party_id_map(df: DataFrame, xml_col: str = "trade_msg", keep: list[str] | None = None) -> DataFrame:
    """For qualifying messages: ``parties`` = role to partyId text, later duplicates winning.

    Parties without an id attribute are skipped; an empty or missing partyId gives null. Only the
    parties are parsed.
    """
    keep = list(keep or [])
    parsed = parse_trades(df.select(*dict.fromkeys(keep + [xml_col])), xml_col, PARTY_SCHEMA)
    checked = parsed.select(
        *keep, F.explode(F.array(F.struct(status_column(xml_col).alias("status"), F.col(PARSED)["party"].alias("party")))).alias("_p")
    )
    parties = F.coalesce(F.col("_p.party"), F.array())
    return checked.where(F.col("_p.status") == "ok").select(
        *keep, entries_to_map(party_entries(parties, skip_without_id=True)).alias("parties")
    )


def first_trade_id_by_scheme(df: DataFrame, xml_col: str = "trade_msg", keep: list[str] | None = None) -> DataFrame:
    """One row per (qualifying message, distinct tradeIdScheme): first trade id and occurrences.

    Computed inside each row with array functions, so no shuffle is needed; only the trade
    identifiers are parsed.
    """
    keep = list(keep or [])
    parsed = parse_trades(df.select(*dict.fromkeys(keep + [xml_col])), xml_col, TRADE_ID_SCHEMA)
    checked = parsed.select(
        *keep, F.explode(F.array(F.struct(status_column(xml_col).alias("status"), _identifiers("tradeId").alias("ids")))).alias("_p")
    )
    ids = F.col("_p.ids")
    schemes = F.array_distinct(F.transform(ids, lambda t: t["_tradeIdScheme"]))
    per_scheme = F.transform(
        schemes,
        lambda s: F.struct(
            s.alias("scheme"),
            text_or_null(F.get(F.filter(ids, lambda t: t["_tradeIdScheme"].eqNullSafe(s)), 0)["_VALUE"]).alias("trade_id"),
            F.size(F.filter(ids, lambda t: t["_tradeIdScheme"].eqNullSafe(s))).alias("occurrences"),
        ),
    )
    return (
        checked.where(F.col("_p.status") == "ok")
        .select(*keep, F.explode(per_scheme).alias("s"))
        .select(*keep, "s.scheme", "s.trade_id", "s.occurrences")
    )


# Paths read by :func:`path_texts`: output column -> steps under the root.
HEADER_PATHS = {
    "message_id": ("header", "messageId"),
    "sent_by": ("header", "sentBy"),
    "creation_timestamp": ("header", "creationTimestamp"),
    "correlation_id": ("correlationId",),
    "trade_date": ("trade", "tradeHeader", "tradeDate"),
}


def path_texts(
    df: DataFrame,
    paths: dict[str, tuple[str, ...]] = HEADER_PATHS,
    xml_col: str = "trade_msg",
    keep: list[str] | None = None,
    schema: str = HEADER_PATH_SCHEMA,
) -> DataFrame:
    """Text of the first element on each path under the root, for qualifying messages only.

    Paths must be covered by ``schema`` (:data:`TRADE_SCHEMA` covers every path used here). Text is
    not trimmed; an empty element or a missing path gives null.
    """
    keep = list(keep or [])
    parsed = parse_trades(df.select(*dict.fromkeys(keep + [xml_col])), xml_col, schema)
    cols = []
    for name, steps in paths.items():
        top = F.col(PARSED)[steps[0]]
        if len(steps) == 1:
            elements = F.coalesce(top, F.array())
        else:
            elements = flat_path(top, *steps[1:])
        cols.append(text_or_null(F.get(elements, 0)).alias(name))
    return parsed.where(status_column(xml_col) == "ok").select(*keep, *cols)


def root_check(df: DataFrame, xml_col: str = "trade_msg", keep: list[str] | None = None) -> DataFrame:
    """Classify each message: status, root local name and namespace (both null unless it parsed)."""
    keep = list(keep or [])
    parsed = parse_once(df.select(*dict.fromkeys(keep + [xml_col])), xml_col, "_corrupt_record STRING", PARSED, root=ROOT)
    status = status_column(xml_col)
    parsed_ok = ~status.isin("null", "malformed")
    return parsed.select(
        *keep,
        status.alias("status"),
        F.when(parsed_ok, F.col(ROOT)["local"]).alias("root_name"),
        F.when(parsed_ok, F.col(ROOT)["namespace"]).alias("namespace"),
    )


def message_ids(df: DataFrame, xml_col: str = "trade_msg", keep: list[str] | None = None) -> DataFrame:
    """``message_id`` = first header/messageId text when the text is well-formed XML, else null."""
    keep = list(keep or [])
    schema = "header ARRAY<STRUCT<messageId: ARRAY<STRING>>>, _corrupt_record STRING"
    parsed = parse_once(df.select(*dict.fromkeys(keep + [xml_col])), xml_col, schema, PARSED, root=ROOT)
    well_formed = F.col(PARSED)["_corrupt_record"].isNull() & F.col(ROOT)["qname"].isNotNull() & F.col(ROOT)["closed"]
    first = text_or_null(F.get(flat_path(F.col(PARSED)["header"], "messageId"), 0))
    return parsed.select(*keep, F.when(F.coalesce(well_formed, F.lit(False)), first).alias("message_id"))
