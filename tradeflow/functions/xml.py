"""JVM-side helpers for XML text columns.

Parsing uses Spark's built-in ``from_xml`` with narrow all-string schemas, so values keep their exact
text (``007`` stays ``007``) and the work stays inside whole-stage code generation. ``from_xml``
neither checks the root element's name or namespace nor rejects content after the root, so
:func:`root_info` reads the root start tag with a regular expression and adds those checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for exact text: keep surrounding white space, match names whatever their prefix.
EXACT_TEXT_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Optional byte-order mark, then XML declaration, processing instructions, comments, white space and
# a document type declaration, in any order; possessive so that a failed match cannot backtrack.
PROLOG_PATTERN = (
    r"^\x{FEFF}?(?:\s|<\?(?:[^?]|\?(?!>))*\?>|<!--(?:[^-]|-(?!->))*-->"
    r"|<!DOCTYPE(?:[^\[>]|\[[^\]]*\])*>)*+"
)
# Root start tag: qualified name, attributes, optional self-closing slash.
ROOT_TAG_PATTERN = r"<([A-Za-z_][^\s/>]*)((?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*+)\s*(/?)>"
ROOT_PATTERN = PROLOG_PATTERN + ROOT_TAG_PATTERN
# The same start tag captured whole, so that the long text is scanned once.
ROOT_TAG_CAPTURE_PATTERN = PROLOG_PATTERN + "(" + ROOT_TAG_PATTERN.replace("(", "(?:").replace("(?:?", "(?") + ")"
# Namespace declarations among the root's attributes: prefix (empty for the default), URI.
XMLNS_PATTERN = r"\sxmlns(?::([^\s=]+))?\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
# Comments, processing instructions and white space that may follow the root element.
TRAILING_MISC_PATTERN = r"(?:\s|<!--(?:[^-]|-(?!->))*-->|<\?(?:[^?]|\?(?!>))*\?>)*+"
# The last end tag of the text, followed only by such trailing content.
LAST_END_TAG_PATTERN = r"</([^\s>]+)\s*>" + TRAILING_MISC_PATTERN + r"$"
# The same test on the text after the final "</", which is all that is needed unless trailing
# comments themselves contain "</".
TAIL_END_TAG_PATTERN = r"^([^\s>]+)\s*>" + TRAILING_MISC_PATTERN + r"$"


# Root start tags are looked for in this many leading characters first; the whole text is
# scanned only when the prolog is longer.
_ROOT_SCAN_PREFIX = 1024


# An XML declaration alone, as the text before the first ">".
_DECLARATION_ONLY = r"^\x{FEFF}?\s*<\?xml(?:[^?]|\?(?!$))*\?$"
# A complete start tag without its closing ">", white space allowed before it.
_START_TAG_BODY = r"^\x{FEFF}?\s*" + ROOT_TAG_PATTERN[:-1] + "$"


def root_tag(xml: Column) -> Column:
    """The root element's start tag as written ('' when there is none).

    Most messages are an XML declaration followed by the root, so the tag is the text between the
    first and second ">" (or before the first, without a declaration). That cut is accepted only
    when an anchored pattern confirms it is one complete start tag; anything else (comments or a
    document type first, ">" inside an attribute value) falls back to scanning the prolog.
    """
    first = F.substring_index(xml, ">", 1)
    second = F.substring_index(F.substring_index(xml, ">", 2), ">", -1)
    candidate = F.when(first.rlike(_DECLARATION_ONLY), second).otherwise(first)
    fast = F.concat(F.regexp_replace(candidate, r"^\x{FEFF}?\s*", ""), F.lit(">"))
    head = F.regexp_extract(F.substring(xml, 1, _ROOT_SCAN_PREFIX), ROOT_TAG_CAPTURE_PATTERN, 1)
    scanned = F.when(head != F.lit(""), head).otherwise(F.regexp_extract(xml, ROOT_TAG_CAPTURE_PATTERN, 1))
    return F.when(candidate.rlike(_START_TAG_BODY), fast).otherwise(scanned)


def root_info(xml: Column, tag: Column | None = None) -> Column:
    """Struct describing the root element of XML text, without parsing the body.

    Fields: ``qname`` (as written, null when no root start tag is found), ``local``, ``prefix``,
    ``namespace`` (URI bound to the root's prefix, or the default namespace; null when none) and
    ``closed`` (true when nothing but comments, processing instructions or white space follows the
    root element). ``closed`` complements ``from_xml``'s corrupt-record check, which does not look past
    the root's end tag. ``tag`` is the precomputed :func:`root_tag`, if any.
    """
    if tag is None:
        tag = root_tag(xml)
    # The tag holds the name and the attributes; namespace declarations are read from it directly.
    qname = F.nullif(F.regexp_extract(tag, r"^<([^\s/>]+)", 1), F.lit(""))
    self_closing = tag.endswith("/>")
    prefix = F.when(qname.contains(":"), F.substring_index(qname, ":", 1)).otherwise(F.lit(""))
    local = F.substring_index(qname, ":", -1)
    # The declaration binding the root's prefix (the default namespace when there is none), read
    # with a pattern built for that prefix; prefixes are XML names, so only "." needs escaping.
    binding = F.concat(
        F.lit(r"\sxmlns"),
        F.when(prefix == F.lit(""), F.lit("")).otherwise(F.concat(F.lit(":"), F.replace(prefix, F.lit("."), F.lit(r"\.")))),
        F.lit(r"\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"),
    )
    uri = [F.call_function("regexp_extract", tag, binding, F.lit(i)) for i in (1, 2)]
    namespace = F.nullif(F.concat(*uri), F.lit(""))
    # A self-closing root may be followed only by trailing content; otherwise the last end tag
    # must close the root. The cheap tail test settles almost every row; the full scan runs only
    # for rows that fail it.
    tail = F.regexp_extract(F.substring_index(xml, "</", -1), TAIL_END_TAG_PATTERN, 1)
    closed = (
        F.when(self_closing, xml.rlike(ROOT_PATTERN + TRAILING_MISC_PATTERN + "$"))
        .when(tail == qname, F.lit(True))
        .otherwise(F.regexp_extract(xml, LAST_END_TAG_PATTERN, 1) == qname)
    )
    return F.struct(
        qname.alias("qname"),
        local.alias("local"),
        prefix.alias("prefix"),
        namespace.alias("namespace"),
        closed.alias("closed"),
    )


def sql_text(text: str) -> str:
    """SQL string literal, with backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Everything in angle brackets: comments, CDATA, instructions and declarations first, then tags.
_MARKUP = r"""<!--(?s:.*?)-->|<!\[CDATA\[(?s:.*?)\]\]>|<\?(?s:.*?)\?>|<![^>]*>|</?[^\s/>!?](?:[^"'>]++|"[^"]*"|'[^']*')*+>"""


def own_elements_sql(xml: str) -> str:
    """SQL for the XML text ``xml`` (itself SQL) with elements outside the root's namespace renamed to ``_foreign``.

    ``from_xml`` matches names whatever their namespace, so such elements could pass for the root's own. Most
    messages declare namespaces only in their root tag and use no prefix; they are told by three searches
    for plain text and stay as they are. For others, one pass over the tags keeps the declarations in scope.
    """
    declared, tag_name = sql_text(XMLNS_PATTERN), "regexp_extract(tag, '^</?([^\\\\s/>]+)', 1)"
    head = f"substring_index({xml}, '>', CASE WHEN startswith({xml}, '<?xml') THEN 2 ELSE 1 END)"
    other_scopes = (
        f"(substring_index({xml}, 'xmlns', size(split({head}, 'xmlns'))) <> {xml} "
        f"OR exists(regexp_extract_all({head}, 'xmlns:([^\\\\s=]+)', 1), prefix -> contains({xml}, concat('<', prefix, ':'))))"
    )
    added = (
        f"transform(arrays_zip(regexp_extract_all(tag, {declared}, 1), regexp_extract_all(tag, {declared}, 2), regexp_extract_all(tag, {declared}, 3)), "
        "d -> struct(s.depth + 1 AS depth, coalesce(d['0'], '') AS prefix, concat(coalesce(d['1'], ''), coalesce(d['2'], '')) AS uri))"
    )
    in_scope = f"CASE WHEN tag LIKE '</%' OR NOT contains(tag, 'xmlns') THEN s.scopes ELSE concat(s.scopes, {added}) END"
    uri = f"coalesce(try_element_at(filter(scopes, x -> x.prefix = CASE WHEN contains({tag_name}, ':') THEN substring_index({tag_name}, ':', 1) ELSE '' END), -1).uri, '')"
    after = (
        "named_struct('depth', CASE WHEN tag LIKE '</%' THEN s.depth - 1 WHEN tag LIKE '%/>' THEN s.depth ELSE s.depth + 1 END, "
        "'scopes', CASE WHEN tag LIKE '</%' THEN filter(scopes, x -> x.depth < s.depth) WHEN tag LIKE '%/>' THEN s.scopes ELSE scopes END, "
        "'root', coalesce(s.root, uri), 'foreign', concat(s.foreign, CASE WHEN uri = coalesce(s.root, uri) THEN '0' ELSE '1' END))"
    )
    step = f"element_at(transform(array({in_scope}), scopes -> element_at(transform(array({uri}), uri -> {after}), 1)), 1)"
    foreign = (
        "aggregate(tags, named_struct('depth', 0, 'scopes', array(struct(0 AS depth, '' AS prefix, '' AS uri)), 'root', CAST(NULL AS STRING), 'foreign', ''), "
        "(s, tag) -> CASE WHEN tag LIKE '<!%' OR tag LIKE '<?%' "
        f"THEN named_struct('depth', s.depth, 'scopes', s.scopes, 'root', s.root, 'foreign', concat(s.foreign, '0')) ELSE {step} END, s -> s.foreign)"
    )
    renamed = "transform(tags, (t, i) -> CASE WHEN substr(flags, i + 1, 1) = '1' THEN regexp_replace(t, '^(</?)[^\\\\s/>]+', '$1_foreign') ELSE t END)"
    rebuilt = (
        f"element_at(transform(array(regexp_extract_all({xml}, {sql_text(_MARKUP)}, 0)), tags -> element_at(transform(array({foreign}), flags -> "
        f"array_join(zip_with(split({xml}, {sql_text(_MARKUP)}), concat({renamed}, array('')), (a, b) -> concat(coalesce(a, ''), coalesce(b, ''))), '')), 1)), 1)"
    )
    return f"CASE WHEN {other_scopes} THEN {rebuilt} ELSE {xml} END"


def parse_once(df, xml_col: str, schema: str, alias: str = "_xml", options: dict | None = None, root: str | None = None):
    """Add ``alias`` = ``from_xml(xml_col, schema)`` as a column that is computed once per row.

    The parse sits behind a generator so that later filters and projections on parsed fields refer
    to its output instead of being rewritten into further copies of the parse. With ``root``, the
    root description (:func:`root_info`) is added under that name, its long-text scan done once
    behind the same generator.
    """
    opts = dict(EXACT_TEXT_OPTIONS)
    if options:
        opts.update(options)
    parsed = F.from_xml(F.expr(own_elements_sql(f"`{xml_col}`")), schema, opts)
    if root is None:
        return df.select("*", F.explode(F.array(parsed)).alias(alias))
    once = F.explode(F.array(F.struct(parsed.alias("p"), root_tag(F.col(xml_col)).alias("t")))).alias("_once")
    out = df.select("*", once)
    return out.select(
        *df.columns, F.col("_once.p").alias(alias), root_info(F.col(xml_col), F.col("_once.t")).alias(root)
    )


def flat_path(items: Column, *fields: str) -> Column:
    """All elements reached by following ``fields`` through nested arrays of structs, in document order."""
    out = items
    for name in fields:
        out = F.flatten(F.transform(F.coalesce(out, F.array()), _child_elements(name)))
    return F.coalesce(out, F.array())


def _child_elements(name: str):
    # A one-argument lambda per field: Spark reads a second argument as the element index.
    return lambda x: F.coalesce(x[name], F.array())


def first_with_attribute(items: Column, attr: str, value: str) -> Column:
    """First element (a struct) of ``items`` whose ``attr`` field equals ``value``; null when none."""
    return F.get(F.filter(items, lambda x: x[attr] == F.lit(value)), 0)


def text_or_null(value: Column) -> Column:
    """Element text as parsed, with an empty element read as null."""
    return F.nullif(value, F.lit(""))


def entries_to_map(entries: Column) -> Column:
    """Map from an array of (key, value) structs where a repeated key takes its last value.

    Keys keep the position of their first occurrence, as repeated assignment into an ordered
    dictionary would, and the map is built without relying on a session-wide duplicate-key policy.
    Arrays whose keys are all distinct, the usual case, go straight to ``map_from_entries``.
    """
    keys = F.transform(entries, lambda e: e["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), F.map_from_entries(entries)).otherwise(
        _resolve_repeated_keys(entries)
    )


def _resolve_repeated_keys(entries: Column) -> Column:
    indexed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("i")))
    firsts = F.filter(
        indexed,
        lambda x: ~F.exists(F.slice(entries, F.lit(1), x["i"]), lambda y: y["key"] == x["key"]),
    )
    resolved = F.transform(
        firsts,
        lambda x: F.struct(
            x["key"].alias("key"),
            F.element_at(F.filter(entries, lambda y: y["key"] == x["key"]), -1)["value"].alias("value"),
        ),
    )
    return F.map_from_entries(resolved)


def xml_escape(value: Column) -> Column:
    """Escape text for use as XML element content; readers would turn a bare carriage return into a line feed."""
    value = F.replace(F.replace(F.replace(value, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    return F.replace(value, F.lit("\r"), F.lit("&#13;"))
