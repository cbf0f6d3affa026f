"""SQL access to the trade functions: ``xml2json`` and ``udf_parse_xml`` callable by name.

``xml2json(text)`` returns the VARIANT document of :mod:`tradeflow.functions.documents`.
``udf_parse_xml(text)`` returns the extracted trade map of :mod:`tradeflow.operators.trades` and
raises an error naming the reason for a message the extraction rejects. Both work in queries,
``CREATE TABLE … AS SELECT`` and streaming inserts. ``udf_parse_xml`` is a SQL function over one
``from_xml`` parse: its argument is parsed once and handed to helper functions, so the work stays
in the JVM; only ``xml2json`` runs Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tradeflow.functions import fpml
from tradeflow.functions.documents import document_json_udf
from tradeflow.functions.xml import LAST_END_TAG_PATTERN, TRAILING_MISC_PATTERN, ROOT_TAG_PATTERN, ROOT_TAG_CAPTURE_PATTERN, TAIL_END_TAG_PATTERN, XMLNS_PATTERN, EXACT_TEXT_OPTIONS, ROOT_PATTERN, own_elements_sql, sql_text
from tradeflow.operators.trades import EXTRACTION_SCHEMA


def _parsed_type() -> str:
    return StructType.fromDDL(EXTRACTION_SCHEMA).simpleString()


def _ids(p: str, field: str) -> str:
    return (
        f"flatten(transform(coalesce({p}.trade, array()), t -> flatten(transform(coalesce(t.tradeHeader, array()), "
        f"h -> flatten(transform(coalesce(h.partyTradeIdentifier, array()), i -> coalesce(i.{field}, array())))))))"
    )


def _first(p: str, field: str, attr: str, value: str) -> str:
    return f"get(filter({_ids(p, field)}, x -> x.{attr} = {sql_text(value)}), 0)"


def _timestamps(p: str) -> str:
    return f"flatten(transform(coalesce({p}.header, array()), h -> coalesce(h.creationTimestamp, array())))"


def statements() -> list[str]:
    ptype = _parsed_type()
    root = "tradeflow_root_tag(content)"
    murex = _first("p", "tradeId", "_tradeIdScheme", fpml.MUREX_TRADE_ID_SCHEME)
    usins = _first("p", "issuer", "_issuerIdScheme", fpml.USI_NAMESPACE_ISSUER_SCHEME)
    usi = _first("p", "tradeId", "_tradeIdScheme", fpml.USI_SCHEME)
    opts = ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in EXACT_TEXT_OPTIONS.items())
    prefix = f"CASE WHEN tag_name LIKE '%:%' THEN substring_index(tag_name, ':', 1) ELSE '' END"
    return [
        # Root start tag of the text, scanned once.
        "CREATE OR REPLACE TEMPORARY FUNCTION tradeflow_root_tag(content STRING) RETURNS STRING "
        f"RETURN regexp_extract(content, {sql_text(ROOT_TAG_CAPTURE_PATTERN)}, 1)",
        # Namespace URI bound to the root's prefix.
        "CREATE OR REPLACE TEMPORARY FUNCTION tradeflow_root_namespace(tag_name STRING, attrs STRING) RETURNS STRING "
        f"RETURN nullif(concat(get(filter(arrays_zip(regexp_extract_all(attrs, {sql_text(XMLNS_PATTERN)}, 1), "
        f"regexp_extract_all(attrs, {sql_text(XMLNS_PATTERN)}, 2), regexp_extract_all(attrs, {sql_text(XMLNS_PATTERN)}, 3)), "
        f"d -> d['0'] = {prefix}), 0)['1'], get(filter(arrays_zip(regexp_extract_all(attrs, {sql_text(XMLNS_PATTERN)}, 1), "
        f"regexp_extract_all(attrs, {sql_text(XMLNS_PATTERN)}, 2), regexp_extract_all(attrs, {sql_text(XMLNS_PATTERN)}, 3)), "
        f"d -> d['0'] = {prefix}), 0)['2']), '')",
        # Rejection reason from the text, its root tag and its parse.
        f"CREATE OR REPLACE TEMPORARY FUNCTION tradeflow_reason(content STRING, tag STRING, p {ptype}) RETURNS STRING RETURN "
        "CASE WHEN content IS NULL THEN 'null_message' "
        f"WHEN p._corrupt_record IS NOT NULL OR tag = '' OR NOT (CASE WHEN regexp_extract(tag, {sql_text('^' + ROOT_TAG_PATTERN)}, 3) = '/' "
        f"THEN content RLIKE {sql_text(ROOT_PATTERN + TRAILING_MISC_PATTERN + '$')} "
        f"WHEN regexp_extract(substring_index(content, '</', -1), {sql_text(TAIL_END_TAG_PATTERN)}, 1) = regexp_extract(tag, {sql_text('^' + ROOT_TAG_PATTERN)}, 1) THEN true "
        f"ELSE regexp_extract(content, {sql_text(LAST_END_TAG_PATTERN)}, 1) = regexp_extract(tag, {sql_text('^' + ROOT_TAG_PATTERN)}, 1) END) "
        "THEN 'malformed_xml' "
        f"WHEN substring_index(regexp_extract(tag, {sql_text('^' + ROOT_TAG_PATTERN)}, 1), ':', -1) <> {sql_text(fpml.ROOT_ELEMENT)} "
        f"OR NOT coalesce(tradeflow_root_namespace(regexp_extract(tag, {sql_text('^' + ROOT_TAG_PATTERN)}, 1), "
        f"regexp_extract(tag, {sql_text('^' + ROOT_TAG_PATTERN)}, 2)) = {sql_text(fpml.REPORTING_NAMESPACE)}, false) THEN 'wrong_root' "
        f"WHEN size({_timestamps('p')}) = 0 THEN 'missing_field:trade_date' "
        f"WHEN {murex} IS NULL THEN 'missing_field:murex_trade_id' "
        f"WHEN {usins} IS NULL THEN 'missing_field:usinamespace' "
        f"WHEN {usi} IS NULL THEN 'missing_field:usi' "
        "WHEN exists(coalesce(p.party, array()), x -> x._id IS NULL) THEN 'party_without_id' "
        "WHEN exists(coalesce(p.party, array()), x -> x.partyId IS NULL) THEN 'party_without_party_id' "
        "END",
        # Map entries resolved last-wins, keys kept at their first position.
        "CREATE OR REPLACE TEMPORARY FUNCTION tradeflow_entries_map(e ARRAY<STRUCT<key: STRING, value: STRING>>) "
        "RETURNS MAP<STRING, STRING> RETURN map_from_entries(transform(filter(transform(e, (x, i) -> struct(x.key AS key, i AS i)), "
        "x -> NOT exists(slice(e, 1, x.i), y -> y.key = x.key)), x -> struct(x.key AS key, "
        "element_at(filter(e, y -> y.key = x.key), -1).value AS value)))",
        # The extracted map of an accepted message.
        f"CREATE OR REPLACE TEMPORARY FUNCTION tradeflow_trade_map(p {ptype}) RETURNS MAP<STRING, STRING> RETURN "
        "tradeflow_entries_map(concat(array("
        f"struct('trade_date' AS key, nullif(get({_timestamps('p')}, 0), '') AS value), "
        f"struct('murex_trade_id' AS key, nullif({murex}._VALUE, '') AS value), "
        f"struct('usinamespace' AS key, nullif({usins}._VALUE, '') AS value), "
        f"struct('usi' AS key, nullif({usi}._VALUE, '') AS value)), "
        "transform(coalesce(p.party, array()), x -> struct(x._id AS key, nullif(get(x.partyId, 0), '') AS value))))",
        f"CREATE OR REPLACE TEMPORARY FUNCTION tradeflow_checked(content STRING, tag STRING, p {ptype}) RETURNS MAP<STRING, STRING> RETURN "
        "CASE WHEN tradeflow_reason(content, tag, p) IS NULL THEN tradeflow_trade_map(p) "
        "ELSE raise_error(concat('trade message rejected: ', tradeflow_reason(content, tag, p))) END",
        "CREATE OR REPLACE TEMPORARY FUNCTION udf_parse_xml(content STRING) RETURNS MAP<STRING, STRING> RETURN "
        f"tradeflow_checked(content, {root}, from_xml({own_elements_sql('content')}, {sql_text(EXTRACTION_SCHEMA)}, map({opts})))",
        "CREATE OR REPLACE TEMPORARY FUNCTION xml2json(xml_string STRING) RETURNS VARIANT RETURN "
        "try_parse_json(tradeflow_xml2json_text(xml_string))",
    ]


def register_functions(spark: SparkSession) -> None:
    """Register ``xml2json`` and ``udf_parse_xml`` (and their helpers) in the session."""
    spark.udf.register("tradeflow_xml2json_text", document_json_udf())
    for statement in statements():
        spark.sql(statement)
