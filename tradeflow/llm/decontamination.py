"""Documents that contain benchmark items, also with a few words replaced.

Spaced seeds hash only some of the words in a window, so a replaced word at an ignored place does not
hide a match. Seeds of documents and items are joined, and around every hit the words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import bound, read, sized, word_hashes
from tradeflow.operators.links import stored

# Places of the hashed words in a window. Every overlap that EQUAL_SHARE accepts has all words of one of these
# masks in place somewhere, whichever words are replaced.
MASKS = [(0, 1, 2, 3), (0, 1, 3, 4)]
# Shorter items have to be a whole sentence or line, word for word; under LEAST_EVIDENCE words they tell nothing.
LEAST_WORDS = 9
LEAST_EVIDENCE = 3
SENTENCE_END = r"[.!?\u2026\u3002\uff01\uff1f\n\r]+"
# An overlap is a stretch of this many words (or the whole item, if shorter) of which this share is equal.
STRETCH = 20
EQUAL_SHARE = 0.8


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def seeds(words: Column, masks: list[tuple[int, ...]]) -> Column:
    """Seeds of a word-hash array at every word, laid mask after mask, null where a window passes the end."""

    def of_mask(w: Column, mask: tuple[int, ...]) -> Column:
        return F.transform(w, lambda _, i: F.when(i + mask[-1] < F.size(w), F.xxhash64(*(F.get(w, i + k) for k in mask))))

    return bound(words, lambda w: F.concat(*(of_mask(w, mask) for mask in masks)))


def _placed_seeds(rows: DataFrame, key: str, masks: list[tuple[int, ...]], place: str) -> DataFrame:
    """One row per seed: ``key``, ``place`` (index of its first word) and ``seed``."""
    listed = rows.select(key, seeds(F.col("words"), masks).alias("seeds"))
    return (listed.select(key, (F.size("seeds") / len(masks)).alias("n"), F.posexplode("seeds").alias("at", "seed")).where("seed is not null")
            .select(key, (F.col("at") % F.col("n")).cast("int").alias(place), "seed"))


def _whole_sentences(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Texts of which a sentence or line is one of the short ``items``: row_key, id, item, ``equal_words``."""
    sentences = texts.select("row_key", "id", F.explode(F.array_distinct(F.split("text", SENTENCE_END))).alias("sentence"))
    found = sentences.select("row_key", "id", word_hashes(F.col("sentence")).alias("said")).where(F.size("said").between(LEAST_EVIDENCE, LEAST_WORDS - 1))
    keyed = items.select("item", "words", F.xxhash64("words").alias("sentence_key"))
    return (found.withColumn("sentence_key", F.xxhash64("said")).join(sized(stored(keyed)), "sentence_key").where("said = words")
            .select("row_key", "id", "item", F.size("words").alias("equal_words")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ``row_key``, id, item, ``equal_words``.

    Words are compared without regard to case and punctuation. ``equal_words`` counts the item's words
    found in place. Items under :data:`LEAST_WORDS` words match only a whole sentence or line; null texts and
    items under :data:`LEAST_EVIDENCE` words match nothing. Repeated items are reported once per item id.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words"))
                   .where(F.size("words") >= LEAST_EVIDENCE).withColumn("item_key", F.xxhash64("item", "words")).dropDuplicates(["item_key"]))
    long, short = (items.where(F.size("words") >= LEAST_WORDS), items.where(F.size("words") < LEAST_WORDS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _row_key(id_col, text_col).alias("row_key"))
    probes = stored(_placed_seeds(long, "item_key", MASKS, "item_place"))
    hits = (_placed_seeds(texts.select("row_key", word_hashes(F.col("text")).alias("words")), "row_key", MASKS, "place")
            .join(sized(probes), "seed")
            .select("row_key", "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    # A repeated alignment of one item is checked with the others of its document, so each text is split once.
    candidates = stored(hits.groupBy("row_key", "item_key").agg(F.collect_set("shift").alias("shifts")))
    aligned = (texts.join(sized(candidates), "row_key").withColumn("doc_words", word_hashes(F.col("text"))).drop("text")
               .join(sized(items), "item_key"))

    def overlap(words: Column, item: Column, shift: Column) -> Column:
        equal = F.transform(item, lambda w, i: F.coalesce(F.get(words, i + shift) == w, F.lit(False)))
        width = F.least(F.lit(STRETCH), F.size(item))
        return bound(equal, lambda e: F.when(
            F.exists(F.sequence(F.lit(1), F.size(item) - width + 1),
                     lambda i: F.size(F.filter(F.slice(e, i, width), lambda x: x)) >= EQUAL_SHARE * width),
            F.size(F.filter(e, lambda x: x))))

    checked = bound(F.col("doc_words"), lambda words: F.array_max(F.transform(F.col("shifts"), lambda s: overlap(words, F.col("words"), s))))
    found = aligned.select("row_key", "id", "item", checked.alias("equal_words")).where("equal_words is not null")
    if not short.isEmpty():  # spares most benchmarks another pass over all texts
        found = found.union(_whole_sentences(texts, short))
    return found.groupBy("row_key", F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("equal_words").alias("equal_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = stored(contaminated_documents(docs, benchmark, id_col, text_col).select(F.col("row_key").alias("_found")).distinct())
    return docs.join(sized(found), _row_key(id_col, text_col) == F.col("_found"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("row_key")
