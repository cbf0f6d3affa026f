"""Credentials in texts, with look-alikes sorted out by a random forest.

Anything that could be a secret (a long token with a digit, or a value assigned to a name) is a
candidate. The forest judges it by its length, character transitions, dictionary coverage, the path
of its document and the words around it, and is trained on labelled findings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of what is learned: labelled findings read for training, and words in the dictionary.
TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 20_000
MIN_LENGTH = 8
CONTEXT = 60
WORD_BUCKETS, PATH_BUCKETS = 24, 4

DIGIT = re.compile(r"[0-9]")
TOKEN_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-.=:@")
ASSIGNED = re.compile(r"[=:][ \t]*[\"']?([^\s\"'=:]{%d,})" % MIN_LENGTH)
LETTERS = re.compile(r"[^\W\d_]+")
CLASSES = str.maketrans("".join(map(chr, range(33, 127))), "".join(
    "d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in map(chr, range(33, 127))))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that could be secrets, in order and without overlaps."""
    spans, at = [], 0
    while found := DIGIT.search(text, at):
        start, end = found.span()
        while start > at and text[start - 1] in TOKEN_CHARACTERS:
            start -= 1
        while end < len(text) and text[end] in TOKEN_CHARACTERS:
            end += 1
        at = end
        start = max(start, *(text.rfind(mark, start, end - MIN_LENGTH) + 1 for mark in "=:"))  # the value, not its name
        end -= len(text[start:end]) - len(text[start:end].rstrip(".:-="))
        if end - start >= MIN_LENGTH:
            spans.append((start, end))
    taken = set(spans)
    spans += [m.span(1) for m in ASSIGNED.finditer(text) if not any(a < m.end(1) and m.start(1) < b for a, b in taken)]
    return sorted(spans)


def features(before: str, value: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """Numbers that describe one candidate, each between 0 and about 10."""
    classes = value.translate(CLASSES)
    counts = [value.count(c) for c in set(value)]
    letters = LETTERS.findall(value)
    covered = sum(len(w) for w in letters if len(w) > 2 and w.lower() in dictionary)
    row = [
        math.log2(len(value)), sum(a != b for a, b in zip(classes, classes[1:])) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in counts), covered / len(value),
        *(classes.count(k) / len(value) for k in "duls"), max((len(w) for w in letters), default=0) / len(value),
        float(all(c in "0123456789abcdef" for c in value)), float(before.rstrip(" \"'").endswith(("=", ":"))),
    ]
    words, paths = [0.0] * WORD_BUCKETS, [0.0] * PATH_BUCKETS
    for word in LETTERS.findall(before)[-3:] + LETTERS.findall(after)[:1]:
        if word.lower() in dictionary or before.rstrip(" =:\"'").endswith(word):  # common words, and the name assigned to
            words[zlib.crc32(word.lower().encode()) % WORD_BUCKETS] = 1.0
    for part in LETTERS.findall(path):
        paths[zlib.crc32(part.lower().encode()) % PATH_BUCKETS] = 1.0
    return row + words + paths


def common_words(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """The :data:`DICTIONARY_WORDS` words that occur most often in the corpus."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")).where(F.length("word") > 2)
    top = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return frozenset(r.word for r in top.collect())


def train(findings: DataFrame, dictionary: frozenset[str]) -> RandomForestClassificationModel | None:
    """A forest from labelled findings: before, value, after, path (texts) and is_secret.

    At most about :data:`TRAINING_FINDINGS` rows are used, chosen by a hash. Rows without a value or
    label are skipped. Without findings of both kinds there is nothing to tell apart, and no forest.
    """
    rows = findings.where("value <> '' and is_secret is not null")
    counts = {r.is_secret: r["count"] for r in rows.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, TRAINING_FINDINGS / sum(counts.values()))
    rows = rows.where(F.pmod(F.xxhash64("before", "value"), F.lit(1_000_000)) < int(1_000_000 * share))
    shared = findings.sparkSession.sparkContext.broadcast(dictionary)

    @F.pandas_udf("array<double>")
    def described(before: pd.Series, value: pd.Series, after: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([features(*row, shared.value) for row in zip(before, value, after, path)])

    text = lambda name: F.coalesce(name, F.lit(""))
    labelled = rows.select(array_to_vector(described(text("before"), "value", text("after"), text("path"))).alias("features"),
                           F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=7).fit(labelled)


def scan(docs: DataFrame, model: RandomForestClassificationModel | None, dictionary: frozenset[str], keep: list[Column],
         text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text: ``keep``, ``start`` and ``end`` (characters), ``probability`` and ``is_secret``.

    Values are not returned. Null and empty texts have no candidates; a null path counts as an empty one.
    Without a model every candidate has to be looked at: it counts as a secret, with a null probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)  # bounded by DICTIONARY_WORDS

    def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            yield pd.Series([
                [{"start": a, "end": b, "features": features(t[max(0, a - CONTEXT) : a], t[a:b], t[b : b + CONTEXT], p or "", shared.value)}
                 for a, b in candidates(t)] if t else [] for t, p in zip(texts, paths)], dtype=object)

    listed = F.pandas_udf(found, "array<struct<start: int, end: int, features: array<double>>>")
    rows = (docs.select(F.struct(*keep).alias("kept"), F.explode(listed(F.col(text_col), F.col(path_col))).alias("c"))
            .select("kept", "c.start", "c.end", array_to_vector("c.features").alias("features")))
    if model is None:
        return rows.select("kept.*", "start", "end", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    return (model.transform(rows).select("kept.*", "start", "end", vector_to_array("probability")[1].alias("probability"))
            .withColumn("is_secret", F.col("probability") >= 0.5))
