"""Groups of near-duplicate texts.

Texts are compared as sets of five-word shingles. ProbMinHash signatures, in which shingles arrive at
random times at a rate of their weight, agree in a component with the texts' probability Jaccard
similarity. With equal weights that is the Jaccard similarity of the sets, however often a text repeats a
passage; a text with repeats gets a second signature weighted by counts. Texts whose signatures agree in a
whole band are candidates; the exact Jaccard similarity of their shingle sets decides, and connected
texts form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import read, sized, word_hashes
from tradeflow.operators.links import components, stored

WIDTH = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares none of 24 bands of 5 components in about 1 of 14,000 cases.
BANDS, ROWS = 24, 5
# Bits of a text's outline; each shingle flips one, so two outlines differ in at most as many bits as the sets in shingles.
OUTLINE_BITS = 1024
# Texts are hashed together in blocks of about this many words, which take some 100 MB.
BLOCK_WORDS = 500_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` (arrays of word hashes) in runs of about :data:`BLOCK_WORDS` words, never splitting a text."""
    lengths = texts.map(len).to_numpy(np.int64)
    return (block for _, block in texts.groupby((np.cumsum(lengths) - lengths) // BLOCK_WORDS))


def shingles(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of five words of each text, as hashes in ascending order, with their counts and text's position.

    A shorter text is one shingle, an empty one has none.
    """
    lengths = texts.map(len).to_numpy(np.int64)
    words = np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64).view(np.uint64)
    text, ends = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths)
    left = ends[text] - np.arange(len(words))  # words from here to the text's end
    hashes = np.zeros(len(words), np.uint64)
    for k in range(min(WIDTH, len(words))):
        longer = _mixed(hashes[: len(words) - k] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
        hashes[: len(longer)] = np.where(left[: len(longer)] > k, longer, hashes[: len(longer)])
    whole = (left >= WIDTH) | (left == lengths[text])
    hashes, text = hashes[whole], text[whole]
    borders = np.searchsorted(text, np.arange(len(texts) + 1))
    for start, end in zip(borders, borders[1:]):
        hashes[start:end].sort()
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)])
    return hashes[first], np.diff(np.r_[first, len(hashes)]), text[first]


def signatures(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """For each text (a row) and component the element that arrives there first; ``text`` ascends.

    Every element arrives again and again at random components, at exponential intervals whose rate is
    its weight. An element is done once its next arrival is later than its text's latest first arrival.
    """
    first, winner = np.full((texts, size), np.inf), np.zeros((texts, size), np.uint64)
    times, turn = np.zeros(len(elements)), 0
    while len(elements):
        turn += 1
        draw = _mixed(elements + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        times = times - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        latest = np.repeat(first[text[starts]].max(axis=1), np.diff(np.r_[starts, len(text)]))
        active = np.flatnonzero(times < latest)
        elements, weights, times, text = elements[active], weights[active], times[active], text[active]
        at = (_mixed(draw[active] ^ np.uint64(0xA0761D6478BD642F)) % np.uint64(size)).astype(np.int64) + text * size
        np.minimum.at(first.reshape(-1), at, times)
        won = first.reshape(-1)[at] == times
        winner.reshape(-1)[at[won]] = elements[won]
    return winner


def band_keys(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One key per text (a row) and band of its signature."""
    rows = signatures(elements, weights, text, texts).reshape(texts, BANDS, ROWS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (texts, 1))
    for k in range(ROWS):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


@F.pandas_udf(T.StructType().add("n", T.IntegerType()).add("bands", T.ArrayType(T.LongType())).add("outline", T.ArrayType(T.LongType())))
def _hashed(words: pd.Series) -> pd.DataFrame:
    """The number of distinct shingles, one key per band of the signatures, and the outline.

    A text without words has no keys.
    """
    sizes, bands, outlines = [], [], []
    for block in blocks(words):
        elements, counts, text = shingles(block)
        keys = band_keys(elements, np.ones(len(elements)), text, len(block))
        repeats = np.bincount(text[counts > 1], minlength=len(block)) > 0
        some, place = repeats[text], np.cumsum(repeats) - 1
        weighted = band_keys(elements[some], counts[some].astype(float), place[text[some]], int(repeats.sum()))
        n = np.bincount(text, minlength=len(block))
        sizes += n.tolist()
        bands += [np.r_[row, weighted[at][weighted[at] != row]] if again else row if size else row[:0]
                  for row, size, again, at in zip(keys, n, repeats, place)]
        flips = np.bincount(text * OUTLINE_BITS + (elements % np.uint64(OUTLINE_BITS)).astype(np.int64), minlength=len(block) * OUTLINE_BITS)
        outlines += list(np.packbits((flips & 1).astype(bool).reshape(len(block), OUTLINE_BITS), axis=1).view(np.int64))
    return pd.DataFrame({"n": sizes, "bands": bands, "outline": outlines})


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingle_set(words: pd.Series) -> pd.Series:
    # 32 bits tell a text's shingles apart well enough: a chance match moves the similarity by less than a thousandth.
    out = []
    for block in blocks(words):
        elements, _, text = shingles(block)
        short = (elements >> np.uint64(32)).astype(np.uint32).view(np.int32)
        out += [np.unique(part) for part in np.split(short, np.searchsorted(text, np.arange(1, len(block))))]
    return pd.Series(out)


def _may_match(n: str, outline: str, other_n: str, other_outline: str) -> Column:
    """False only for texts that are less alike than :data:`SIMILARITY`, by their sizes and outlines."""
    differing = sum((F.bit_count(F.col(outline)[k].bitwiseXOR(F.col(other_outline)[k])) for k in range(OUTLINE_BITS // 64)), F.lit(0))
    return ((F.least(n, other_n) >= SIMILARITY * F.greatest(n, other_n))
            & (differing * (1 + SIMILARITY) <= (F.col(n) + F.col(other_n)) * (1 - SIMILARITY) + 1e-6))


def _sides(table: DataFrame, *columns: str) -> list[DataFrame]:
    """``table`` by ``a`` and by ``b``, the two ids of a pair."""
    return [table.select(F.col("id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in columns)) for k in "ab"]


def _outlined(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs (a, b) that their outlines leave open."""
    pairs = stored(pairs)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    left, right = (sized(side, 100_000) for side in _sides(stored(distinct.join(sized(ids), "id", "left_semi").select("id", "n", "outline")), "n", "outline"))
    return pairs.join(left, "a").join(right, "b").where(_may_match("n_a", "outline_a", "n_b", "outline_b")).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of :data:`SIMILARITY` or more."""
    pairs = stored(pairs)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = stored(texts.join(sized(ids), "id", "left_semi").select("id", _shingle_set(word_hashes(F.col("text"))).alias("set")))
    left, right = _sides(sets, "set")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return stored(pairs.join(left, "a").join(right, "b")
                  .where(shared >= SIMILARITY * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _placed(members: DataFrame, roots: DataFrame, order: Column) -> DataFrame:
    """``members`` with their class ``root``, and the ``hub`` of their band (the first by ``order``) with its own."""
    rooted = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    hubs = rooted.groupBy("band").agg(F.min(F.struct(order.alias("order"), F.col("id").alias("hub"), F.col("root").alias("hub_root"))).alias("h"))
    return rooted.join(hubs.select("band", "h.hub", "h.hub_root"), "band")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``class_id`` (the smallest id of its class) and ``class_size``.

    Equal texts are copies and share a class, also when they have no words. Null texts stand alone.
    Words are runs of letters and digits without regard to case. Ids should be unique: rows that share
    an id share a class. Rows with a null id have a null class.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = stored(texts.where("text is not null").select("id", F.md5(F.col("text").cast("binary")).alias("digest"),
                                                         _hashed(word_hashes(F.col("text"))).alias("s"))
                  .select("id", "digest", "s.*"))
    distinct = stored(rows.groupBy("digest").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "bands", "outline"))))
    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = stored(banded.join(shared, "band"))
    links, roots = None, members.select("id", F.col("id").alias("root")).limit(0)
    # One member stands for its band and the others are compared with it, in turn the one with the
    # smallest id and one picked by hash. That connects large classes without comparing all their pairs.
    for order in (F.col("id"), F.xxhash64("band", "id")):
        placed = _placed(members, roots, order)
        pairs = placed.where("root <> hub_root").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        near = _verified(_outlined(pairs, distinct), texts)
        if links is None or not near.isEmpty():
            links = near if links is None else links.union(near)
            roots = components(links)
    # What is still apart from its band's class is compared with every member of another class.
    placed = stored(_placed(members, roots, F.col("id")))
    apart = placed.where("root <> hub_root").select("band", F.col("id").alias("x"), F.col("root").alias("x_root"))
    near = placed.join(apart.select("band").distinct(), "band", "left_semi").select("band", "id", "root").join(distinct.drop("digest"), "id")
    apart = apart.join(distinct.select(F.col("id").alias("x"), *(F.col(c).alias(f"x_{c}") for c in ("n", "bands", "outline"))), "x")
    first_shared = F.get(F.array_intersect("bands", "x_bands"), F.lit(0)) == F.col("band")  # a pair meets once
    rest = (apart.join(near, "band")
            .where((F.col("root") != F.col("x_root")) & _may_match("n", "outline", "x_n", "x_outline") & first_shared)
            .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct())
    late = _verified(rest, texts)
    if not late.isEmpty():
        roots = components(links.union(late))
    classes = (distinct.select("digest", "id").join(roots, "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class_id")))
    found = stored(rows.select("id", "digest").join(classes, "digest").groupBy("id").agg(F.min("class_id").alias("class_id")))
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    known = found.join(sizes, "class_id")
    return (docs.select(F.col(id_col).alias("id")).join(known, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size")))


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without near duplicates of a document with a smaller id; all columns are kept."""
    surplus = stored(near_duplicate_classes(docs, id_col).where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_surplus")))
    return docs.join(sized(surplus), F.col(id_col) == F.col("_surplus"), "left_anti")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))
