"""Plain-Python versions of the XML rules, written independently of the Spark jobs.

They use the standard library (ElementTree, json, and a DOM tree for documents) one message at a time
and serve only as test oracles over small inputs.
"""

from __future__ import annotations

import hashlib
import json
import xml.etree.ElementTree as ET

NS = "http://www.fpml.org/FpML-5/reporting"
Q = "{" + NS + "}"
MUREX = "http://clearing.example/coding-scheme/murex-trade-id"
USI = "http://www.fpml.org/coding-scheme/external/unique-transaction-identifier"
USINS = "USINamespace"
FLAT = ["clearingBroker1", "clearingDCO", "murex_trade_id", "party1", "party2", "tradeSource", "trade_date", "usi", "usinamespace"]


def parse(msg):
    try:
        return ET.fromstring(msg.encode("utf-8"))
    except ET.ParseError:
        return None


def split_tag(tag):
    if tag.startswith("{"):
        ns, local = tag[1:].split("}", 1)
        return ns, local
    return None, tag


def status(msg):
    if msg is None:
        return "null", None, None
    root = parse(msg)
    if root is None:
        return "malformed", None, None
    ns, local = split_tag(root.tag)
    if local != "eventActivityReport":
        return "wrong_root", local, ns
    if ns != NS:
        return "wrong_namespace", local, ns
    return "ok", local, ns


def _ptis(root):
    return root.findall(f"{Q}trade/{Q}tradeHeader/{Q}partyTradeIdentifier")


def extract(msg):
    """(map, reason) following the extraction rules."""
    st, _, _ = status(msg)
    if st == "null":
        return None, "null_message"
    if st == "malformed":
        return None, "malformed_xml"
    if st != "ok":
        return None, "wrong_root"
    root = parse(msg)
    found = {}
    ts = root.findall(f"{Q}header/{Q}creationTimestamp")
    found["trade_date"] = ts[0] if ts else None
    tids = [t for p in _ptis(root) for t in p.findall(f"{Q}tradeId")]
    issuers = [t for p in _ptis(root) for t in p.findall(f"{Q}issuer")]
    found["murex_trade_id"] = next((t for t in tids if t.get("tradeIdScheme") == MUREX), None)
    found["usinamespace"] = next((t for t in issuers if t.get("issuerIdScheme") == USINS), None)
    found["usi"] = next((t for t in tids if t.get("tradeIdScheme") == USI), None)
    for key in ["trade_date", "murex_trade_id", "usinamespace", "usi"]:
        if found[key] is None:
            return None, f"missing_field:{key}"
    parties = root.findall(f"{Q}party")
    if any(p.get("id") is None for p in parties):
        return None, "party_without_id"
    if any(p.find(f"{Q}partyId") is None for p in parties):
        return None, "party_without_party_id"
    res = {k: (found[k].text or None) for k in ["trade_date", "murex_trade_id", "usinamespace", "usi"]}
    for p in parties:
        res[p.get("id")] = p.find(f"{Q}partyId").text or None
    return res, None


def flat(message):
    return tuple(message.get(k) for k in FLAT)


def party_map(msg):
    root = parse(msg)
    res = {}
    for p in root.findall(f"{Q}party"):
        if p.get("id") is None:
            continue
        pid = p.find(f"{Q}partyId")
        res[p.get("id")] = (pid.text or None) if pid is not None else None
    return res


def first_ids(msg):
    root = parse(msg)
    tids = [t for p in _ptis(root) for t in p.findall(f"{Q}tradeId")]
    out = {}
    for t in tids:
        s = t.get("tradeIdScheme")
        if s not in out:
            out[s] = [t.text or None, 0]
        out[s][1] += 1
    return {(s, v[0], v[1]) for s, v in out.items()}


def to_document(msg, namespaces=False):
    """Nested document of an XML text, built from a DOM tree: '@' attributes, '#text', arrays for
    repeated names, trimmed text, None for empty elements; None when the text is malformed."""
    from xml.dom import minidom
    from xml.parsers.expat import ExpatError

    try:
        dom = minidom.parseString(msg.encode("utf-8"))
    except ExpatError:
        return None
    xmlns = "http://www.w3.org/2000/xmlns/"

    def name_of(node):
        if namespaces:
            return f"{node.namespaceURI}:{node.localName}" if node.namespaceURI else node.localName
        return node.tagName

    def convert(el):
        obj = {}
        for i in range(el.attributes.length):
            attr = el.attributes.item(i)
            if namespaces:
                if attr.namespaceURI == xmlns:
                    continue
                key = f"{attr.namespaceURI}:{attr.localName}" if attr.namespaceURI else attr.localName
            else:
                key = attr.name
            obj["@" + key] = attr.value
        text = []
        for child in el.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                k, v = name_of(child), convert(child)
                if k not in obj:
                    obj[k] = v
                elif isinstance(obj[k], list):
                    obj[k].append(v)
                else:
                    obj[k] = [obj[k], v]
            elif child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
                text.append(child.data)
        joined = "".join(text).strip()
        if obj:
            if joined:
                obj["#text"] = joined
            return obj
        return joined or None

    root = dom.documentElement
    return {name_of(root): convert(root)}


def canonical(doc):
    return json.dumps(doc, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def sha256(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
