"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A table of at most this many narrow rows (keys and a few numbers) may be broadcast.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it was counted to hold at most ``max_rows`` rows, else as it is.

    Meant for narrow, stored tables: the count is then cheap, and a larger table is left to a shuffled join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


# Letters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, kana, Chinese); each counts as a
# word. Code ranges, since looking up a character's script takes longer than all other work on a text.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
# Holds all of them in two ranges: a quick test that most texts fail.
_MAYBE_UNSPACED = r"[\x{0E00}-\x{1FFF}\x{3000}-\x{3FFFF}]"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-case words of ``text`` in order: runs of letters and digits, single letters where
    a script has no spaces. Null text has none."""
    parted = F.when(text.rlike(_MAYBE_UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.coalesce(text, F.lit("")))
    words = F.array_remove(F.split(F.lower(parted), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))
