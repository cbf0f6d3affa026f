"""Operators over converted documents: conversion, key paths, party flattening, pivot and grouping."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions import fpml
from tradeflow.functions.documents import as_list, doc_get, doc_node, document, text_of

METADATA = ["record_topic", "record_partition", "record_offset", "record_key", "record_timestamp"]
ROOT = fpml.ROOT_ELEMENT


def convert(df: DataFrame, xml_col: str = "trade_msg", out_col: str = "trade_msg_json", namespaces: bool = False) -> DataFrame:
    """Add the VARIANT document of ``xml_col`` (null for null or malformed XML).

    The conversion sits behind a generator, so a later filter on the document cannot be pushed
    beneath it and run the conversion a second time.
    """
    return df.select("*", F.explode(F.array(document(F.col(xml_col), namespaces))).alias(out_col))


def header_fields(docs: DataFrame, doc_col: str = "trade_msg_json", keep: list[str] | None = None) -> DataFrame:
    """Header values read from documents by key path, as text."""
    d = F.col(doc_col)
    return docs.select(
        *(keep or []),
        doc_get(d, ROOT, "correlationId", "#text").alias("correlation_id"),
        doc_get(d, ROOT, "header", "messageId", "#text").alias("message_id"),
        doc_get(d, ROOT, "header", "creationTimestamp").alias("creation_timestamp"),
        doc_get(d, ROOT, "sequenceNumber").alias("sequence_number"),
        doc_get(d, ROOT, "asOfDate").alias("as_of_date"),
    )


def path_values(docs: DataFrame, paths: list[list[str | int]], doc_col: str = "trade_msg_json", keep: list[str] | None = None) -> DataFrame:
    """One row per document and path: the path's keys joined by ``/`` and the text found there.

    Each path lists keys from the document's top; a whole number steps into an array, from 0. An object
    or array gives its JSON text. A null document or a step that leads nowhere gives null.
    """
    found = F.array(*[
        F.struct(F.lit("/".join(map(str, path))).alias("path"), doc_get(F.col(doc_col), *path).alias("value")) for path in paths
    ])
    return docs.select(*(keep or []), F.explode(found).alias("_found")).select(*(keep or []), "_found.path", "_found.value")


_PATH_COUNTS = T.StructType().add("path", T.StringType()).add("objects", T.IntegerType()).add("texts", T.IntegerType()).add("nulls", T.IntegerType())


@F.udf(returnType=T.ArrayType(_PATH_COUNTS), useArrow=False)
def _paths(text: str | None) -> list[tuple] | None:
    """The key paths of a JSON text, with the number of values of each kind."""
    if text is None:
        return None
    found: dict[str, list[int]] = {}
    waiting = [("", json.loads(text))]
    while waiting:
        at, value = waiting.pop()
        if isinstance(value, list):
            waiting += [(at, item) for item in value]
            continue
        if at:
            found.setdefault(at, [0, 0, 0])[0 if isinstance(value, dict) else 2 if value is None else 1] += 1
        if isinstance(value, dict):
            waiting += [(f"{at}/{key}" if at else key, item) for key, item in value.items()]
    return [(path, *kinds) for path, kinds in found.items()]


def path_profile(docs: DataFrame, doc_col: str = "trade_msg_json") -> DataFrame:
    """One row per key path (keys joined by ``/``): ``documents``, ``objects``, ``texts``, ``nulls``, ``most_per_document``.

    Elements of an array are values at the array's own path. Each document is reduced to its distinct
    paths before the shuffle. Null documents are left out.
    """
    found = docs.where(F.col(doc_col).isNotNull()).select(F.inline(_paths(F.to_json(doc_col))))
    return found.groupBy("path").agg(
        F.count("*").alias("documents"), *(F.sum(kind).alias(kind) for kind in ("objects", "texts", "nulls")),
        F.max(F.col("objects") + F.col("texts") + F.col("nulls")).cast("bigint").alias("most_per_document"))


def parties(doc: Column) -> Column:
    """``array<variant>`` of the document's top-level party elements (a lone party counts as one)."""
    return as_list(doc_node(doc, ROOT, "party"))


def party_role(party: Column) -> Column:
    return F.try_variant_get(party, "$['@id']", "string")


def party_id(party: Column) -> Column:
    """partyId's ``#text``, or partyId itself when it is plain text; null when absent or empty."""
    return text_of(F.try_variant_get(party, "$['partyId']", "variant"))


def message_id(doc: Column) -> Column:
    return doc_get(doc, ROOT, "header", "messageId", "#text")


def flatten_parties(docs: DataFrame, doc_col: str = "trade_msg_json", keep: list[str] | None = None) -> DataFrame:
    """One row per party element of each document (``LATERAL FLATTEN``), keeping the message id."""
    d = F.col(doc_col)
    return (
        docs.select(*(keep or []), message_id(d).alias("message_id"), F.posexplode(parties(d)).alias("pos", "party"))
        .select(
            *(keep or []),
            "message_id",
            F.col("pos").cast("int").alias("pos"),
            party_role(F.col("party")).alias("role"),
            party_id(F.col("party")).alias("party_id"),
        )
    )


def document_key(doc: Column) -> Column:
    """Grouping key of a document: SHA-256 of its canonical JSON (object keys sorted)."""
    return F.sha2(F.to_json(doc), 256)


def party_items(doc: Column) -> Column:
    """``array<struct<role, id>>`` of the document's parties (as :func:`flatten_parties` reads them)."""
    return F.transform(parties(doc), lambda p: F.struct(party_role(p).alias("role"), party_id(p).alias("id")))


def pivot_roles(items: Column, roles=fpml.PIVOT_ROLES) -> list[Column]:
    """For each role: the greatest non-null party id among the parties with exactly that role.

    Computed inside the row from the party items, so distinct documents need no shuffle beyond
    their deduplication.
    """
    out = []
    for role, name in roles:
        ids = F.transform(F.filter(items, _has_role(role)), lambda x: x["id"])
        out.append(F.array_max(ids).alias(name))
    return out


def _has_role(role: str):
    # A one-argument lambda per role: Spark reads a second argument as the element index.
    return lambda x: x["role"] == F.lit(role)


def party_pivot_rows(docs: DataFrame, doc_col: str = "trade_msg_json") -> DataFrame:
    """Pivot columns for every document row that has at least one party, plus its grouping key.

    The party items are read out of the document once, behind a generator, and every role column
    and the filter work from them.
    """
    d = F.col(doc_col)
    once = F.struct(
        d.alias("doc"),
        document_key(d).alias("doc_key"),
        party_items(d).alias("items"),
        doc_get(d, ROOT, "correlationId", "#text").alias("correlationId"),
        message_id(d).alias("messageId"),
    )
    rows = docs.select(F.explode(F.array(once)).alias("_d")).select("_d.*")
    return rows.where(F.size("items") > 0).select(
        "doc_key", F.col("doc").alias("trade_msg_json"), "correlationId", "messageId", *pivot_roles(F.col("items"))
    )


PIVOT_COLUMNS = ["trade_msg_json", "correlationId", "messageId"] + [name for _, name in fpml.PIVOT_ROLES]


def party_pivot(docs: DataFrame, doc_col: str = "trade_msg_json") -> DataFrame:
    """The ad hoc party report: one row per distinct document with parties, roles pivoted.

    Equal documents collapse (``GROUP BY ALL`` over the document); since every output column is a
    function of the document, the group keeps any one row. Partial aggregation collapses copies
    before the shuffle, so a document repeated many times does not overload one task.
    """
    rows = party_pivot_rows(docs, doc_col)
    firsts = [F.any_value(c).alias(c) for c in PIVOT_COLUMNS]
    return rows.groupBy("doc_key").agg(*firsts).select(*PIVOT_COLUMNS)


def group_identical(docs: DataFrame, doc_col: str = "trade_msg_json") -> DataFrame:
    """One row per distinct document: message id, copies and distinct (partition, offset) pairs.

    The message id is a function of the document, so it joins the grouping key instead of being
    carried as an aggregate. Copies are first counted per (document, position), which splits a
    heavily repeated document across tasks by position before the per-document totals, and both
    levels aggregate partially before their shuffle.
    """
    d = F.col(doc_col)
    keyed = docs.where(d.isNotNull()).select(
        document_key(d).alias("doc_key"), message_id(d).alias("message_id"), "record_partition", "record_offset"
    )
    per_position = keyed.groupBy("doc_key", "message_id", "record_partition", "record_offset").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_position.groupBy("doc_key", "message_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("offsets"))
        .select("message_id", "copies", "offsets")
    )
