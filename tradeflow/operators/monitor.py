"""Inspection operators: counts, newest-first orderings with ranks, time windows, redelivery and progress."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An ordering is a list of (column name, descending) pairs; nulls always sort last.
Ordering = list[tuple[str, bool]]


def sort_columns(ordering: Ordering) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in ordering]


def row_counts(tables: dict[str, DataFrame], name_col: str = "layer") -> DataFrame:
    """``count(*)`` of each table, one row per table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _before(col: str, desc: bool, bound) -> Column:
    """Rows strictly before ``bound`` on one key (nulls last)."""
    c = F.col(col)
    if bound is None:
        return c.isNotNull()
    return c.isNotNull() & ((c > F.lit(bound)) if desc else (c < F.lit(bound)))


def _equal(col: str, bound) -> Column:
    return F.col(col).eqNullSafe(F.lit(bound))


def _at_or_before(ordering: Ordering, bound: tuple) -> Column:
    """Lexicographic "not after ``bound``" for ``ordering``, nulls last."""
    cond = F.lit(True)
    for (col, desc), value in reversed(list(zip(ordering, bound))):
        cond = _before(col, desc, value) | (_equal(col, value) & cond)
    return cond


def top_ranked(df: DataFrame, ordering: Ordering, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows strictly before them) is at most ``n``, ties included, with the rank.

    A first pass over the sort columns alone finds the first ``n`` keys (a bounded heap per task), the
    only values that reach the driver. The rows are then filtered by the last of these keys, a condition
    that reaches the scan, so wide columns are read for the result only. ``df`` is read twice: give it a
    stored table rather than a costly derivation.
    """
    keys = [c for c, _ in ordering]
    narrow = df.select(*keys)
    head = narrow.orderBy(*sort_columns(ordering)).limit(n).collect()
    if not head:
        return df.select(F.lit(1).cast("bigint").alias(rank_col), *df.columns).limit(0)
    first = df.sparkSession.createDataFrame(head, narrow.schema)
    ranks = first.select(
        F.rank().over(Window.orderBy(*sort_columns(ordering))).cast("bigint").alias("_rank"),
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
    ).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    near = df.where(_at_or_before(ordering, tuple(head[-1])))
    return near.join(F.broadcast(ranks), same).select(F.col("_rank").alias(rank_col), *df.columns)


def global_rank(df: DataFrame, ordering: Ordering, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Every row with rank = 1 + rows strictly before it in ``ordering``; no single-partition window.

    Ranks are computed on distinct keys: rows are counted per key (partial aggregation collapses a
    key shared by very many rows before the shuffle), the distinct keys are range-partitioned and
    checkpointed so partition numbers stay stable, each partition's offset is the row count of the
    partitions before it (one number per partition, broadcast), and a running sum inside each
    partition adds the local position. The ranks are then joined back to the rows on the key; a
    hot key meets a single row on the other side, which adaptive execution can split. Rows come
    back with their rank rather than globally sorted, since a global sort would put all rows of a
    hot key into one task.
    """
    from tradeflow.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c, _ in ordering]
    renamed = [f"_key{i}" for i in range(len(keys))]
    key_order = [(r, desc) for r, (_, desc) in zip(renamed, ordering)]
    counts = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(F.count(F.lit(1)).alias("_n"))
    part = (
        counts.repartitionByRange(n, *sort_columns(key_order))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = part.groupBy("_pid").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    before = Window.partitionBy("_pid").orderBy(*sort_columns(key_order)).rowsBetween(Window.unboundedPreceding, -1)
    ranked_keys = part.join(F.broadcast(offsets), "_pid").select(
        *renamed,
        (F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("bigint").alias(rank_col),
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
    return df.join(ranked_keys, on=cond, how="inner").select(rank_col, *df.columns)


def within_last(df: DataFrame, epoch_col: str, seconds: float, now: float) -> DataFrame:
    """Rows whose epoch-seconds column lies in [now - seconds, now]; nulls dropped."""
    c = F.col(epoch_col)
    return df.where((c >= F.lit(now - seconds)) & (c <= F.lit(now)))


def redelivered(raw: DataFrame, key=("record_topic", "record_partition", "record_offset")) -> DataFrame:
    """Record positions present in two or more raw rows, with copies and whether all copies are equal.

    Each row is reduced to two independent hashes of all its columns (nulls included), so only the
    key and 12 bytes per row cross the shuffle; copies are identical when the smallest and largest
    hash pair agree. Counts and hash bounds aggregate partially before the shuffle.
    """
    cols = [F.col(c) for c in raw.columns]
    fingerprint = F.struct(F.xxhash64(*cols).alias("a"), F.hash(*cols).alias("b"))
    return (
        raw.select(*key, fingerprint.alias("_fp"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_fp").alias("_lo"), F.max("_fp").alias("_hi"))
        .where(F.col("copies") >= 2)
        .select(
            F.col(key[0]).alias("topic"),
            F.col(key[1]).alias("partition"),
            F.col(key[2]).alias("offset"),
            "copies",
            (F.col("_lo") == F.col("_hi")).alias("identical"),
        )
    )


def dedupe(raw: DataFrame, key=("record_topic", "record_partition", "record_offset")) -> DataFrame:
    """One row per record position; copies of a record are equal, so any one is kept."""
    return raw.dropDuplicates(list(key))


# Largest number of repeated-text hashes broadcast to select their texts (64 hex characters each,
# about 100 MB at this bound); beyond it the selection is a shuffle join.
BROADCAST_HASH_LIMIT = 1_000_000


def repeated_messages(raw: DataFrame, xml_col: str = "trade_msg", message_ids=None) -> DataFrame:
    """Texts found at two or more distinct positions: SHA-256, first message id and position count.

    Only hashes and positions are shuffled to find the repeats. The repeated hashes are
    checkpointed and counted; when there are at most :data:`BROADCAST_HASH_LIMIT` of them they are
    broadcast to pick out their texts, so the texts never cross a shuffle before that filter;
    otherwise a shuffle semi-join does it. Each distinct repeated text is parsed once.
    """
    from tradeflow.session import shared_root

    shared_root(raw.sparkSession)
    hashed = raw.where(F.col(xml_col).isNotNull()).select(
        F.sha2(F.col(xml_col), 256).alias("msg_sha256"), "record_partition", "record_offset", xml_col
    )
    positions = hashed.select("msg_sha256", "record_partition", "record_offset").distinct()
    repeats = (
        positions.groupBy("msg_sha256").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2)
    ).checkpoint(eager=True)
    keys = repeats.select("msg_sha256")
    if repeats.count() <= BROADCAST_HASH_LIMIT:
        keys = F.broadcast(keys)
    texts = hashed.join(keys, "msg_sha256", "left_semi").groupBy("msg_sha256").agg(F.any_value(xml_col).alias(xml_col))
    ids = message_ids(texts, xml_col, keep=["msg_sha256"]) if message_ids else texts.select("msg_sha256", F.lit(None).cast("string").alias("message_id"))
    return repeats.join(ids, "msg_sha256").select("msg_sha256", "message_id", "records")


def ingest_progress(records: DataFrame, raw: DataFrame, topic: str) -> DataFrame:
    """Per partition of ``topic``: topic rows and greatest offset against landed offsets in the raw table."""
    topic_side = (
        records.where(F.col("topic") == topic)
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("topic_records_rows"), F.max("offset").alias("max_topic_offset"))
    )
    raw_side = (
        raw.where(F.col("record_topic") == topic)
        .groupBy(F.col("record_partition").alias("partition"))
        .agg(F.count_distinct("record_offset").alias("raw_records"), F.max("record_offset").alias("max_raw_offset"))
    )
    return topic_side.join(raw_side, "partition", "full_outer").select(
        "partition",
        F.coalesce("topic_records_rows", F.lit(0)).cast("bigint").alias("topic_records_rows"),
        "max_topic_offset",
        F.coalesce("raw_records", F.lit(0)).cast("bigint").alias("raw_records"),
        "max_raw_offset",
    )


def run_history(runs: DataFrame, name: str, now, hours: float = 1.0, limit: int = 10) -> DataFrame:
    """At most ``limit`` runs of job ``name`` (any case) scheduled in the ``hours`` before ``now``.

    Runs logged twice count once; newest first, ties broken by run id, with a 1-based rank.
    """
    window_start = F.lit(now) - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    recent = runs.where(
        (F.lower(F.col("name")) == name.lower())
        & (F.col("scheduled_time") >= window_start)
        & (F.col("scheduled_time") <= F.lit(now))
    ).dropDuplicates(["run_id"])
    ordering = [F.col("scheduled_time").desc(), F.col("run_id").desc()]
    top = recent.orderBy(*ordering).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), *runs.columns)


def refresh_lag(runs: DataFrame, refresh_job: str, source_job: str) -> DataFrame:
    """How far behind its source each refresh left the table: run_id, refreshed_at, raw_as_of, lag_seconds.

    A run that succeeded, or was skipped for want of new rows, brings its table up to date as of its
    scheduled time. ``raw_as_of`` is the latest such time of ``source_job`` among the runs that had ended when
    the refresh was due, null if there is none. Both jobs' runs are put in order once, and the latest time is
    carried forward: within a day by a running maximum, from day to day by one row per day.
    """
    counted = runs.dropDuplicates(["run_id"]).where(
        F.col("name").isin(refresh_job, source_job) & F.col("state").isin("SUCCEEDED", "SKIPPED") & F.col("completed_time").isNotNull())
    refresh = F.col("name") == refresh_job
    events = counted.select("run_id", "completed_time", refresh.alias("refresh"), F.when(refresh, F.col("scheduled_time")).otherwise(F.col("completed_time")).alias("at"),
                            F.when(~refresh, F.col("scheduled_time")).alias("as_of")).withColumn("day", F.to_date("at"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("day").agg(F.max("as_of").alias("latest")).select("day", F.max("latest").over(before).alias("earlier"))
    # At equal times a source run that has just ended counts.
    so_far = Window.partitionBy("day").orderBy("at", "refresh").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("today", F.max("as_of").over(so_far)).where("refresh").join(days, "day").withColumn("raw_as_of", F.greatest("today", "earlier"))
    lag = (F.unix_micros("completed_time") - F.unix_micros("raw_as_of")) / 1e6
    return known.select("run_id", F.col("completed_time").alias("refreshed_at"), "raw_as_of", lag.alias("lag_seconds"))


def reconcile_exports(table: DataFrame, staged: DataFrame) -> DataFrame:
    """Each trade of the flat ``table`` and of the ``staged`` export rows: its rows, latest date on both sides and ``status``.

    Both inputs have ``murex_trade_id`` and ``trade_date`` as text. Ids are compared without surrounding white
    space; rows without one are left out. A trade is ``stale`` when the table has a later date than the exports.
    """
    trade = F.nullif(F.btrim("murex_trade_id", F.lit(" \t\n\r")), F.lit("")).alias("murex_trade_id")
    side = lambda df, name: (df.select(trade, "trade_date").where("murex_trade_id is not null").groupBy("murex_trade_id")
                             .agg(F.count("*").alias(f"{name}_rows"), F.max("trade_date").alias(f"{name}_latest")))
    status = (F.when(F.col("staged_rows").isNull(), "not_exported").when(F.col("table_rows").isNull(), "not_in_table")
              .when((F.col("table_latest") > F.col("staged_latest")) | (F.col("table_latest").isNotNull() & F.col("staged_latest").isNull()), "stale")
              .otherwise("current"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return side(table, "table").join(side(staged, "staged"), "murex_trade_id", "full_outer").select(
        "murex_trade_id", count("table_rows"), count("staged_rows"), "table_latest", "staged_latest", status.alias("status"))
