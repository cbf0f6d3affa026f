"""Whole-document conversion of XML text into a nested semi-structured value.

The shape of a converted document follows the data: the root element's name is the single top-level
key; attributes become ``@name`` keys (namespace declarations included); text beside attributes or
children goes under ``#text``; repeated sibling names form an array in document order while a single
one is not wrapped; an element with only text is that text, trimmed; an empty element is null; all
leaves are strings. Spark's own ``from_xml`` to VARIANT converts numeric-looking text (``007`` becomes
``7``), so the conversion walks the standard library's expat events inside a Python UDF, emits JSON
text, and ``parse_json`` turns that into a VARIANT on the JVM side. The UDF takes messages in Spark's
small row batches: an Arrow batch holds up to 10,000 of them, which is gigabytes of a worker's memory.

With ``namespaces=True`` element and attribute names are qualified by namespace URI
(``URI:local``) and namespace declarations are dropped, so a prefixed document converts to the same
value as one using the default namespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _build_converter():
    """Return (to_object, to_json_text) closures.

    They are built inside a function, with their imports inside, so that Spark ships them to
    executors by value: workers need only the standard library, not this package.
    """
    import json
    from xml.parsers import expat

    def to_object(text, namespaces=False):
        parser = expat.ParserCreate("utf-8", namespace_separator=":" if namespaces else None)
        # Each frame: [element object, text chunks]; the bottom frame collects the root.
        frames = [[{}, []]]

        def start(name, attrs):
            frames.append([{"@" + key: value for key, value in attrs.items()}, []])

        def end(name):
            node, chunks = frames.pop()
            text_value = "".join(chunks).strip()
            if node:
                if text_value:
                    node["#text"] = text_value
                value = node
            else:
                value = text_value or None
            parent = frames[-1][0]
            if name not in parent:
                parent[name] = value
            elif isinstance(parent[name], list):
                parent[name].append(value)
            else:
                parent[name] = [parent[name], value]

        def characters(data):
            frames[-1][1].append(data)

        parser.StartElementHandler = start
        parser.EndElementHandler = end
        parser.CharacterDataHandler = characters
        parser.buffer_text = True
        try:
            parser.Parse(text.encode("utf-8"), True)
        except expat.ExpatError:
            return None
        return frames[0][0]

    def to_json_text(text, namespaces=False):
        if text is None:
            return None
        obj = to_object(text, namespaces)
        if obj is None:
            return None
        try:
            return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
        except RecursionError:
            # Nesting deeper than the serializer can follow: treated as not convertible, so one
            # pathological message cannot fail the task.
            return None

    return to_object, to_json_text


xml_to_object, xml_to_json_text = _build_converter()
xml_to_object.__doc__ = "Convert one XML text to nested dicts, lists and strings; None when it is not well-formed."
xml_to_json_text.__doc__ = "JSON text of :func:`xml_to_object`; None for null or malformed input."


def _converter(namespaces: bool):
    _, to_json_text = _build_converter()
    return lambda text: to_json_text(text, namespaces)


_document_json = F.udf(_converter(False), StringType(), useArrow=False)
_document_json_namespaced = F.udf(_converter(True), StringType(), useArrow=False)


def document_json_udf(namespaces: bool = False):
    """The conversion UDF (XML text to JSON text), for registration by name."""
    return _document_json_namespaced if namespaces else _document_json


def document_json(xml: Column, namespaces: bool = False) -> Column:
    """JSON text of the converted document."""
    return (_document_json_namespaced if namespaces else _document_json)(xml)


def document(xml: Column, namespaces: bool = False) -> Column:
    """VARIANT document of XML text; null for null or malformed text."""
    return F.try_parse_json(document_json(xml, namespaces))


def _path(*keys: str | int) -> str:
    parts = []
    for key in keys:
        if isinstance(key, int):
            parts.append(f"[{key}]")
            continue
        escaped = key.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def doc_get(doc: Column, *keys: str | int, as_type: str = "string") -> Column:
    """Value at a key path of a document, cast to ``as_type``; null when any key is missing.

    A whole number steps into an array, from 0.
    As text, a JSON null gives null and an object or array gives its JSON text.
    """
    return F.try_variant_get(doc, _path(*keys), as_type)


def doc_node(doc: Column, *keys: str) -> Column:
    """Sub-document at a key path (VARIANT), or null."""
    return F.try_variant_get(doc, _path(*keys), "variant")


# Kind of a VARIANT value from the leading word of its schema; each value is looked up once.
_KINDS = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "VOID": "null", "BOOLEAN": "boolean",
    "TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint",
    "FLOAT": "float", "DOUBLE": "double", "DECIMAL": "decimal", "DATE": "date", "TIMESTAMP": "timestamp",
    "TIMESTAMP_NTZ": "timestamp_ntz", "BINARY": "binary",
}


def variant_type(value: Column) -> Column:
    """Schema of a VARIANT value with nested element types cut off (``DECIMAL(p,s)`` is kept whole)."""
    return F.regexp_replace(F.schema_of_variant(value), r"^(OBJECT|ARRAY)<.*$", "$1")


def kind(value: Column) -> Column:
    """Kind of a VARIANT value: 'object', 'array', 'string', 'null', or the scalar type's name."""
    lookup = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    return F.element_at(lookup, F.regexp_extract(variant_type(value), r"^[A-Z_]+", 0))


def as_list(value: Column) -> Column:
    """A VARIANT array as ``array<variant>``; any other non-null value as a one-element array."""
    return (
        F.when(value.isNull() | (kind(value) == "null"), F.array().cast("array<variant>"))
        .when(kind(value) == "array", F.try_variant_get(value, "$", "array<variant>"))
        .otherwise(F.array(value))
    )


def text_of(value: Column, key: str = "#text") -> Column:
    """Text of a converted element: the string itself, or its ``#text`` when it is an object."""
    k = kind(value)
    return F.when(k == "string", F.try_variant_get(value, "$", "string")).when(
        k == "object", F.try_variant_get(value, _path(key), "string")
    )
