"""Messages with names and identifiers replaced by pseudonyms."""

from __future__ import annotations

import hmac
import re
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = re.compile(rb"""<(?:[^"'>]|"[^"]*"|'[^']*')*>""")


def _contents(data: bytes, names: frozenset[str]) -> list[tuple[int, int, str]] | None:
    """Where the elements called ``names`` have their content, and its trimmed text; only elements that hold text alone.

    None when ``data`` is not well-formed XML.
    """
    parser = expat.ParserCreate("utf-8")
    found, open_elements = [], []  # each open element: where its tag starts, its text, whether it has children

    def start(name, attributes):
        if open_elements:
            open_elements[-1][2] = True
        open_elements.append([parser.CurrentByteIndex, [], False])

    def end(name):
        begin, text, has_children = open_elements.pop()
        value = "".join(text).strip(" \t\n\r")
        if value and not has_children and name.rpartition(":")[2] in names:
            found.append((_TAG.match(data, begin).end(), parser.CurrentByteIndex, value))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda text: open_elements[-1][1].append(text)
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return None
    return found


def pseudonym(text: str, secret: str) -> str:
    return "P" + hmac.digest(secret.encode(), text.encode(), "sha256").hex()[:16]


def _masked(xml: str, secret: str, names: frozenset[str]) -> str | None:
    data, parts, at = xml.encode(), [], 0
    contents = _contents(data, names)
    if contents is None:
        return None
    for begin, end, text in contents:
        parts += [data[at:begin], pseudonym(text, secret).encode()]
        at = end
    return b"".join([*parts, data[at:]]).decode()


def mask_messages(df: DataFrame, secret: str, names: list[str], xml_col: str = "trade_msg", keep: list[str] | None = None) -> DataFrame:
    """Every well-formed message with the text of the elements ``names`` replaced; all else stays as written.

    Names are matched without prefix, in any namespace and at any depth. Equal texts get equal pseudonyms, which
    only the holder of ``secret`` can link to a known text. Empty elements and those with children stay.
    Messages that are not well-formed are left out, since nothing in them can be masked safely.
    """
    keep, wanted = list(keep or []), frozenset(names)

    def mask(messages: pd.Series) -> pd.Series:
        return messages.map(lambda xml: _masked(xml, secret, wanted), na_action="ignore")

    # The generator keeps the filter from running the function a second time.
    masked = F.explode(F.array(F.pandas_udf(mask, T.StringType())(F.col(xml_col)))).alias(xml_col)
    return df.select(*keep, masked).where(F.col(xml_col).isNotNull())
