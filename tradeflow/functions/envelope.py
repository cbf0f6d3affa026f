"""JSON envelopes around trade messages: decoding, defect classes, key inference and encoding.

An envelope is a JSON object ``{"trade_msg": <xml text>, "timestamp": <epoch seconds>, ...}`` carried
as a record's UTF-8 value. Values are parsed once into a VARIANT and read with typed paths, which
keeps JSON kinds apart: a number written as a string does not pass as a timestamp, and a number does
not pass as a message text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from tradeflow.functions.documents import variant_type

# The envelope's two fixed keys, with the types they are read as.
ENVELOPE_SCHEMA = StructType([StructField("trade_msg", StringType()), StructField("timestamp", DoubleType())])

_INTEGRAL = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL = ("float", "double")


# Marks the end of a record value while it is parsed.
_END = "end of value"


def value_text(value: Column) -> Column:
    """The record value as text when it is valid UTF-8, else null."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_value(value: Column) -> Column:
    """VARIANT of a record value that is UTF-8 JSON; null for tombstones, bad UTF-8 or bad JSON.

    Spark's parser stops at the end of the first value. Read as the first of two array elements, a value
    with anything but white space after it is bad JSON or moves the second element.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value_text(value), F.lit(f',"{_END}"]')))
    alone = lambda p: F.try_variant_get(p, "$[1]", "string") == _END
    return F.get(F.transform(F.array(pair), lambda p: F.when(alone(p), F.try_variant_get(p, "$[0]", "variant"))), 0)


# JSON kinds by the leading word of a VARIANT schema; decimals are integral only with scale 0.
_JSON_KINDS = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "VOID": "null", "BOOLEAN": "boolean",
    "TINYINT": "integral", "SMALLINT": "integral", "INT": "integral", "BIGINT": "integral",
    "INTEGRALDECIMAL": "integral", "DECIMAL": "fractional", "FLOAT": "fractional", "DOUBLE": "fractional",
}


def json_kind(v: Column) -> Column:
    """'object', 'array', 'string', 'boolean', 'integral', 'fractional', 'null', or null when absent.

    One chain of expressions over one ``schema_of_variant``, ending in a map lookup, so the value
    is examined once however the result is used.
    """
    lookup = F.create_map(*[F.lit(x) for kv in _JSON_KINDS.items() for x in kv])
    word = F.regexp_extract(F.regexp_replace(variant_type(v), r"^DECIMAL\(\d+,0\)$", "INTEGRALDECIMAL"), r"^[A-Z_]+", 0)
    return F.element_at(lookup, word)


def with_parsed(df: DataFrame, value_col: str = "value", alias: str = "_env") -> DataFrame:
    """Add the parsed envelope as a column computed once per row (behind a generator), so filters on
    it are not pushed beneath the parse and do not parse again."""
    return df.select("*", F.explode(F.array(parse_value(F.col(value_col)))).alias(alias))


def _key_path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def typed(node: Column, data_type: DataType) -> Column:
    """A JSON value (VARIANT) as ``data_type``, null when its kind does not fit."""
    k = json_kind(node)
    if isinstance(data_type, StringType):
        ok = k == "string"
    elif isinstance(data_type, DoubleType):
        ok = k.isin("integral", "fractional")
    elif isinstance(data_type, LongType):
        ok = k == "integral"
    elif isinstance(data_type, BooleanType):
        ok = k == "boolean"
    else:
        ok = k.isin("object", "array")
    return F.when(ok, F.try_variant_get(node, "$", data_type.simpleString()))


def field_value(parsed: Column, key: str, data_type: DataType) -> Column:
    """Top-level ``key`` of a parsed envelope as ``data_type``, null when its JSON kind does not fit."""
    return typed(F.try_variant_get(parsed, _key_path(key), "variant"), data_type)


def other_keys(parsed: Column, text: Column) -> Column:
    """The envelope's keys beyond :data:`ENVELOPE_SCHEMA` in the order written, each with its value as JSON text; null if none."""
    others = F.map_filter(F.try_variant_get(parsed, "$", "map<string,variant>"), lambda key, _: ~key.isin(ENVELOPE_SCHEMA.names))
    placed = F.transform(F.map_entries(others), lambda e: F.struct(
        F.instr(text, F.concat(F.lit('"'), e["key"], F.lit('"'))).alias("at"), e["key"].alias("key"), F.to_json(e["value"]).alias("value")))
    ordered = F.transform(F.array_sort(placed), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return F.when(F.size(others) > 0, ordered)


def is_object(parsed: Column) -> Column:
    return F.coalesce(json_kind(parsed) == "object", F.lit(False))


def decode_columns(parsed: Column, schema: StructType = ENVELOPE_SCHEMA) -> list[Column]:
    """One column per declared key, each null where the key is absent or of another kind."""
    return [field_value(parsed, f.name, f.dataType).alias(f.name) for f in schema.fields]


def defect(value: Column, parsed: Column | None = None) -> Column:
    """First envelope defect: tombstone, not_json, not_object, no_payload, bad_timestamp, else ok.

    ``parsed`` is the value's parsed envelope when already computed (see :func:`with_parsed`).
    """
    if parsed is None:
        parsed = parse_value(value)
    msg_kind = json_kind(F.try_variant_get(parsed, "$.trade_msg", "variant"))
    ts_kind = json_kind(F.try_variant_get(parsed, "$.timestamp", "variant"))
    return (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(~is_object(parsed), F.lit("not_object"))
        .when(~F.coalesce(msg_kind == "string", F.lit(False)), F.lit("no_payload"))
        .when(~F.coalesce(ts_kind.isin("integral", "fractional"), F.lit(False)), F.lit("bad_timestamp"))
        .otherwise(F.lit("ok"))
    )


def value_type(kinds: Column) -> Column:
    """Column type for a key from the set of JSON kinds of its non-null values."""

    def only(*allowed):
        return F.forall(kinds, lambda k: k.isin(*allowed))

    return (
        F.when(F.size(kinds) == 0, F.lit("null"))
        .when(only("integral"), F.lit("bigint"))
        .when(only("integral", "fractional"), F.lit("double"))
        .when(only("string"), F.lit("string"))
        .when(only("boolean"), F.lit("boolean"))
        .when(only("object"), F.lit("struct"))
        .when(only("array"), F.lit("array"))
        .otherwise(F.lit("mixed"))
    )


def encode(trade_msg: Column, timestamp: Column) -> Column:
    """UTF-8 JSON envelope bytes with exactly the keys trade_msg and timestamp; nulls as JSON null."""
    body = F.to_json(
        F.struct(trade_msg.cast("string").alias("trade_msg"), timestamp.cast("double").alias("timestamp")),
        {"ignoreNullFields": "false"},
    )
    return F.encode(body, "UTF-8")
