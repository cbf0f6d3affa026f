"""Removal of passages that repeat across documents.

A rolling hash over the lines' hashes decides where a document is cut into chunks, so equal passages
are mostly cut alike wherever they stand. Passages whose borders fall inside a chunk are found by every
two neighbouring lines and every long line. Of what occurs again, the first copy stays; a later one counts
only after its bytes were compared with the first. Repeated pieces that touch make one passage, which is
removed if it is long enough: stock lines of code or a greeting stay.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import read, sized
from tradeflow.operators.links import stored

MIN_LINES = 2
# A repeated passage is removed from this many words on.
PASSAGE_WORDS = 50
# A line of this many words is a passage by itself.
LONG_LINE = 50
_MULTIPLIER = 0x9E3779B97F4A7C15


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.rstrip("\r\n").encode("utf-8", "surrogatepass"))


def _borders(lines: list[str]) -> list[int]:
    """Where chunks begin and end: after each line whose rolling hash (over itself and the line before) is
    smaller than its neighbours', which makes chunks of two lines or more, three on average."""
    own = [_hash(line) for line in lines]
    rolling = [(a * _MULTIPLIER + b) % 2**64 for a, b in zip([0, *own], own)]
    return [0, *(i + 1 for i in range(1, len(lines) - 1) if rolling[i - 1] > rolling[i] <= rolling[i + 1]), len(lines)]


def chunks(text: str) -> list[str]:
    """``text`` cut at line ends chosen by content; the chunks joined give the text back."""
    lines = text.splitlines(keepends=True)
    borders = _borders(lines)
    return ["".join(lines[a:b]) for a, b in zip(borders, borders[1:])]


def passages(lines: list[str]) -> dict[tuple[int, int], int]:
    """What is removed when it repeats, as (first line, key) with the line after its end.

    These are the chunks of two or more lines with text, every two neighbouring lines with text (and the
    blank ones between) and every line of :data:`LONG_LINE` words. The key is a hash of the text without
    its final line break, which a text's last line lacks.
    """
    worded = [i for i, line in enumerate(lines) if not line.isspace()]
    borders = _borders(lines)
    spans = [(i, i + 1) for i in worded if len(lines[i]) >= 2 * LONG_LINE - 1 and len(lines[i].split()) >= LONG_LINE]
    spans += [(i, k + 1) for i, k in zip(worded, worded[1:])]
    spans += [(a, b) for a, b in zip(borders, borders[1:]) if bisect_left(worded, b) - bisect_left(worded, a) >= MIN_LINES]
    return {(a, _signed(_hash("".join(lines[a:b])))): b for a, b in spans}


def _signed(key: int) -> int:
    return key - 2**64 if key >= 2**63 else key


_PLACE = T.StructType().add("no", T.IntegerType()).add("key", T.LongType())
_PLACES = T.ArrayType(_PLACE)
_COPIES = T.ArrayType(T.StructType([*_PLACE.fields]).add("original", T.BooleanType()).add("passage", T.StringType()))


def _listed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in parts:
        yield pd.Series([[{"no": no, "key": key} for no, key in passages(t.splitlines(keepends=True))] if t else [] for t in texts], dtype=object)


def _copies(text: str, places: list[dict]) -> list[dict]:
    """The first copies among ``places``, and as few of the later copies as cover the same lines, with their text.

    A later copy that overlaps its own first one, as in a run of equal lines, is none.
    """
    lines = text.splitlines(keepends=True)
    ends = passages(lines)
    known = [(p["no"], ends[p["no"], p["key"]], p["key"], p["original"]) for p in places if (p["no"], p["key"]) in ends]
    first = {key: end for _, end, key, original in known if original}
    cover: list[tuple] = []
    for place in sorted((p for p in known if not p[3] and p[0] >= first.get(p[2], 0)), key=lambda p: (p[0], -p[1])):
        if cover and place[1] <= cover[-1][1]:
            continue
        if len(cover) > 1 and place[0] <= cover[-2][1]:
            cover.pop()
        cover.append(place)
    return [{"no": a, "key": key, "original": original, "passage": "".join(lines[a:b]).rstrip("\r\n")}
            for a, b, key, original in [*(p for p in known if p[3]), *cover]]


def _with_text(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, places in parts:
        yield pd.Series([_copies(t, p) for t, p in zip(texts, places)], dtype=object)


def _remaining(text: str, repeated: list[dict]) -> tuple[str, int]:
    """``text`` without its long repeated passages, and their number. Blank lines between repeated lines belong to the passage."""
    lines = text.splitlines(keepends=True)
    ends = passages(lines)
    known = {i for r in repeated for i in range(r["no"], ends.get((r["no"], r["key"]), 0))}
    kept, passage, n_removed = [], [], 0
    for i, line in enumerate([*lines, None]):
        if i in known or passage and line is not None and line.isspace():
            passage.append(i)
            continue
        while passage and passage[-1] not in known:  # blank lines after the passage stay
            kept.append(passage.pop())
        if sum(len(lines[k].split()) for k in passage) >= PASSAGE_WORDS:
            n_removed += 1
        else:
            kept += passage
        kept.append(i)
        passage = []
    return "".join(lines[k] for k in sorted(kept) if k < len(lines)), n_removed


_EDITED = T.StructType().add("text", T.StringType()).add("n_removed", T.IntegerType())


def _without(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, repeated in parts:
        yield pd.DataFrame([(None, 0) if t is None else _remaining(t, found) for t, found in zip(texts, repeated)], columns=["text", "n_removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages of :data:`PASSAGE_WORDS` words or more cut out of the text, and their number ``n_removed``.

    The copy with the smallest (id, position) stays; a null id comes first. Texts without a repeated passage,
    null and empty texts are unchanged; a text of which nothing is left is empty. Rows that are equal in id
    and text count as one document. Other columns are kept; one named ``n_removed`` is replaced.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    positions = stored(texts.select("id", F.inline(F.pandas_udf(_listed, _PLACES)(F.col("text")))))
    first = (positions.groupBy("key").agg(F.min(F.struct("id", "no")).alias("first"), F.max(F.struct("id", "no")).alias("last"))
             .where(F.col("first") != F.col("last")).select("key", "first"))
    places = (positions.join(sized(stored(first)), "key")
              .groupBy(F.col("id").alias("place_id")).agg(F.collect_set(F.struct("no", "key", (F.struct("id", "no") == F.col("first")).alias("original"))).alias("places")))
    found = stored(texts.where("text is not null").join(stored(places), F.col("id").eqNullSafe(F.col("place_id")))
                   .select("id", F.inline(F.pandas_udf(_with_text, _COPIES)(F.col("text"), F.col("places")))))
    originals = stored(found.where("original").select("key", F.col("passage").alias("first_passage")).dropDuplicates(["key"]))
    # Compared as a filter, so that long texts are no join keys; the join can then split a passage that most documents share.
    same = F.col("passage").startswith(F.col("first_passage")) & (F.octet_length("passage") <= F.octet_length("first_passage"))
    repeated = stored(found.where("not original").join(sized(originals, 100_000), "key").where(same)
                      .groupBy("id").agg(F.collect_set(F.struct("no", "key")).alias("_repeated"))
                      .select(F.col("id").alias("_id"), "_repeated"))
    # Called nondeterministic, or a caller's filter on the result would have Spark edit every text twice, with
    # a second Python worker for each task.
    edited = F.pandas_udf(_without, _EDITED).asNondeterministic()
    has = F.col("_repeated").isNotNull()
    joined = docs.drop("n_removed").join(sized(repeated, 100_000), F.col(id_col).eqNullSafe(F.col("_id")), "left")
    # Only texts with something to remove travel to Python.
    return (joined.withColumn("_edited", edited(F.when(has, F.col(text_col)), F.coalesce("_repeated", F.array().cast(_PLACES))))
            .withColumn(text_col, F.when(has, F.col("_edited.text")).otherwise(F.col(text_col)))
            .withColumn("n_removed", F.coalesce("_edited.n_removed", F.lit(0))).drop("_id", "_repeated", "_edited"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many were removed."""
    return remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
