"""Quality rules whose thresholds come from the corpus.

Each document is measured; quantile sketches of the measures are built per language and source and
merged upwards where a group is small. A document is rejected when a measure lies far outside the
spread of its own group, so a table-heavy source or a language with long words sets its own limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import bound, read, sized
from tradeflow.operators.links import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
BREAK_CHARACTERS = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
CAPITAL_RUN = r"\p{Lu}{3,}"

# Measure: the least distance from the median to a limit. It spares a few stray symbols, capitals or lines
# and one repeated phrase where nearly all documents of a group have none.
FLOORS = {"word_length": 0.5, "symbol_share": 0.02, "capital_share": 0.02, "repeat_share": 0.05, "line_repeat_share": 0.1}
# Limits lie this many times as far from the median as the lowest and highest tenth of the documents begin.
REACH = 4.0
TENTHS = (0.1, 0.5, 0.9)
MIN_GROUP = 200
SKETCH_K = 400


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in ``words``, the first copy included."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        same = lambda e, other: F.coalesce(e.w == other.w, F.lit(False))
        repeated = bound(ordered, lambda o: F.transform(
            F.filter(o, lambda e, k: same(e, F.get(o, k - 1)) | same(e, F.get(o, k + 1))), lambda e: e.i))
        # Each repeated window adds its words up to the start of the next one.
        return bound(F.sort_array(repeated), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width)))),
            F.lit(0), lambda total, n: total + n))

    def count(hashes: Column) -> Column:
        windows = F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width)))),
                          1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), count)


def measures(text: Column) -> Column:
    """Struct of counts over one whole text; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    with_word = lambda lines: F.filter(lines, lambda line: _without(line, BREAK_CHARACTERS) > 0)
    return F.struct(
        bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
        F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - _without(text, SYMBOLS)).otherwise(0).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(CAPITAL_RUN)).cast("long").alias("n_capital_runs"),
        bound(F.split(text, "\n"), lambda lines: F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.when(F.size(F.array_distinct(lines)) == F.size(lines), F.lit(0)).otherwise(
                bound(with_word(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))).cast("long").alias("n_dup_lines"))).alias("lines"))


def _shares(m) -> dict[str, Column]:
    share = lambda part, whole: m(part) / F.greatest(m(whole), F.lit(1))
    return {
        "word_length": share("words.word_chars", "words.n_words"), "symbol_share": share("n_symbols", "words.word_chars"),
        "capital_share": share("n_capital_runs", "words.n_words"), "repeat_share": share("words.n_repeat_words", "words.n_words"),
        "line_repeat_share": share("lines.n_dup_lines", "lines.n_lines"),
    }


def _base_failed(m) -> Column:
    return (m("words.n_words") < 10) | (100 * m("words.n_repeat_words") > 20 * m("words.n_words"))


def measured(docs: DataFrame, keep: list[Column], text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``keep``, ``lang``, ``source`` and the struct ``m`` of :func:`measures` for every document."""
    return docs.select(*keep, F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       measures(F.col(text_col)).alias("m"))


def thresholds(rows: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per (lang, source), one row per group.

    Limits are the median plus and minus :data:`REACH` times the distance between median and upper
    (lower) decile, at least :data:`FLOORS`. Groups under :data:`MIN_GROUP` documents take the limits of their language, or
    of the whole corpus when that is small too; all come from merged sketches. Documents that fail
    the base rules are left out. Null languages and sources form groups of their own.
    """
    m = lambda name: F.col(f"m.{name}")
    names = list(FLOORS)
    sketches = stored(rows.where(~_base_failed(m)).select("lang", "source", *(c.alias(k) for k, c in _shares(m).items()))
                      .groupBy("lang", "source")
                      .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(k, SKETCH_K).alias(k) for k in names)))
    merge = lambda *by: sketches.groupBy(*by).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(k, SKETCH_K).alias(k) for k in names))

    def limits(sketch: DataFrame, name: str, *by: str) -> DataFrame:
        columns = []
        for k, floor in FLOORS.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in TENTHS)
            columns.append(F.struct((middle - F.greatest(REACH * (middle - low), F.lit(floor))).alias("low"),
                                    (middle + F.greatest(REACH * (high - middle), F.lit(floor))).alias("high")).alias(k))
        return sketch.select(*by, F.when(F.col("n") >= (MIN_GROUP if by else 0), F.struct(*columns)).alias(name))

    own = limits(sketches, "own", "lang", "source")
    by_lang = limits(merge("lang"), "of_lang", "lang").withColumnRenamed("lang", "l")
    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("l")), "left").drop("l")
            .join(F.broadcast(limits(merge(), "of_all")), F.lit(True), "left")
            .select("lang", "source", F.coalesce("own", "of_lang", "of_all").alias("limits")))


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` of :func:`measured` with ``base_failed`` and ``kept``.

    A document passes when the base rules and every limit of its (lang, source) hold. A group whose
    documents all fail the base rules has no limits and needs none.
    """
    m = lambda name: F.col(f"m.{name}")
    inside = F.lit(True)
    for name, value in _shares(m).items():
        inside = inside & value.between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high"))
    limits = limits.select(F.col("lang").alias("l"), F.col("source").alias("s"), "limits")
    return (rows.join(sized(limits, 100_000), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("base_failed", _base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("l", "s", "limits"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judged` keeps, with all their columns. An empty table stays empty."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    limits = stored(thresholds(measured(docs, [])))
    return judged(measured(docs, [row]), limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    rows = stored(measured(read(spark, data_dir, "documents"), [F.col("doc_id")]))
    return judged(rows, stored(thresholds(rows))).select(
        "doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.lines.n_dup_lines", "m.words.n_repeat_words",
        "base_failed", "kept")
