"""Training shards of near equal bytes that keep equal texts together.

Texts are put in one order and cut into contiguous shards. A binary search finds the smallest
capacity with which a greedy pass over the ordered group sizes needs no more than the wanted number
of shards; the cuts of that pass are the shards' borders.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.common import read
from tradeflow.operators.links import stored

# Groups above this share of a shard are ordered one by one; the others in this many hash ranges.
# Both bounds are fixed, so what the driver sees does not grow with the corpus.
FINE = 200
RANGES = 65_536
ROWS_PER_BUCKET = 20_000


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Index of the first unit of each shard, for the contiguous partition whose largest shard is smallest.

    Leading units that alone reach the mean of what is left take a shard each; the search covers the
    rest, so that one very large group does not empty other shards. With fewer units than shards the
    last shards start at ``len(sizes)`` and stay empty.
    """
    ends = [0, *accumulate(sizes)]
    starts, first = [], 0
    while first < len(sizes) and len(starts) < shards - 1 and sizes[first] * (shards - len(starts)) >= ends[-1] - ends[first]:
        starts.append(first)
        first += 1
    left = shards - len(starts)

    def cuts(capacity: int) -> list[int]:
        found, at = [], first
        for _ in range(left):
            found.append(at)
            at = bisect_right(ends, ends[at] + capacity) - 1
        return found if at == len(sizes) else []

    low, high = max([0, *sizes[first:]]), ends[-1] - ends[first]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle) else (middle + 1, high)
    return starts + cuts(low)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", row_bytes: int = 8) -> DataFrame:
    """Shard and slot of every document: id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    A document's size is its UTF-8 length plus ``row_bytes``. A null text counts as an empty one.
    Equal texts share a shard, so a shard is only larger than the others when one text's copies are.
    Slots number a shard's documents from 0 without gaps, by a hash of the id; repeated rows take
    neighbouring slots. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")))
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    large = F.col("bytes") * (shards * FINE) > total
    units = (keys.groupBy("text_key").agg(F.sum("size").alias("bytes"))
             .groupBy(large.alias("large"), F.when(large, F.col("text_key")).otherwise(_hash_range(F.col("text_key"))).alias("unit"))
             .agg(F.sum("bytes").alias("bytes")).collect())
    # Large groups lead in falling size: the many small ranges after them can then even out the shards.
    units.sort(key=lambda u: (not u.large, -u.bytes if u.large else 0, u.unit))
    starts = smallest_capacity_cuts([u.bytes for u in units], shards)
    n_large = sum(u.large for u in units)
    placed = keys.sparkSession.createDataFrame(
        [(u.unit, bisect_right(starts, k) - 1) for k, u in enumerate(units[:n_large])], "text_key long, own_shard int")
    borders = [units[s].unit for s in starts if n_large <= s < len(units)]
    before = sum(s < n_large for s in starts) - 1
    small_shard = F.lit(before) + F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= _hash_range(F.col("text_key"))))
    buckets = rows // (shards * ROWS_PER_BUCKET) + 1
    sharded = (keys.join(F.broadcast(placed), "text_key", "left")
               .withColumn("shard", F.coalesce("own_shard", small_shard).cast("int"))
               .withColumn("bucket", F.pmod(F.xxhash64(id_col), F.lit(buckets))))
    in_shard = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sharded.groupBy("shard", "bucket").count()
               .select("shard", "bucket", F.coalesce(F.sum("count").over(in_shard), F.lit(0)).alias("offset")))
    in_bucket = Window.partitionBy("shard", "bucket").orderBy(id_col, "text_key")
    return (sharded.withColumn("place", F.row_number().over(in_bucket)).join(offsets, ["shard", "bucket"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def _hash_range(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - RANGES.bit_length() + 1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal bytes, equal texts together."""
    return assign_shards(read(spark, data_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
