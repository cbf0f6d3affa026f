"""Jobs from the raw table to the message and flat trade tables, and views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import fpml
from tradeflow.functions.sql import register_functions
from tradeflow.operators import legs, masking, monitor, references, trades
from tradeflow.plans.common import RAW_TRADES, TOPIC_RECORDS, raw_trades, run_folder, stream_path, topic_records, written
from tradeflow.sources import topic
from tradeflow.sources.tables import append_table
from tradeflow.streaming import flows

META = topic.METADATA_COLUMNS
FLAT = list(fpml.FLAT_COLUMNS)


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.extract_trades(raw_trades(spark, data_dir), keep=META)


def extract_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade date, ids and every party id of each raw message as one text map, appended to the
    message table; rejected rows go to the quarantine with their metadata and reason."""
    work = run_folder(spark, "extract_messages")
    extracted = _extract(spark, data_dir).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(flows.MESSAGE_OUTCOME)).otherwise(F.lit(flows.QUARANTINE_OUTCOME))
    )
    extracted.write.mode("append").partitionBy("outcome").parquet(f"{work}/messages")
    return flows.read_messages(spark, f"{work}/messages").select("message")


def extract_trade_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict extraction: the first rejected message fails the job and nothing is appended.

    The failure is raised inside the write; Spark's commit protocol publishes no file of a failed
    job, so the message table is left as it was.
    """
    work = run_folder(spark, "extract_messages_strict")
    table = f"{work}/trade_message"
    strict = trades.fail_on_rejection(_extract(spark, data_dir)).select("message")
    try:
        append_table(strict, table)
    except Exception as exc:
        if "trade message rejected" not in str(exc):
            raise
        return spark.createDataFrame([(True, 0)], "failed boolean, rows_written bigint")
    written = spark.read.parquet(table).count()
    return spark.createDataFrame([(False, written)], "failed boolean, rows_written bigint")


def quarantine_unparseable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the extraction rejects, with the first reason that applies."""
    return trades.rejected(_extract(spark, data_dir)).select(
        F.col("record_partition").alias("partition"), F.col("record_offset").alias("offset"), "reason"
    )


def xml_path_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of chosen namespace-qualified paths without converting whole documents."""
    df = trades.path_texts(raw_trades(spark, data_dir), keep=["record_partition", "record_offset"])
    return df.withColumnRenamed("record_partition", "partition").withColumnRenamed("record_offset", "offset")


def swap_leg_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer, receiver, dates, notional, currency and rate of each swap leg in each accepted message."""
    df = legs.leg_terms(raw_trades(spark, data_dir), keep=["record_partition", "record_offset"])
    return df.withColumnsRenamed({"record_partition": "partition", "record_offset": "offset"})


def trade_amendment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each message of a trade changed in its swap terms; resends and redeliveries change nothing."""
    raw = raw_trades(spark, data_dir)
    return legs.amendments(written(spark, legs.message_terms(raw), "amendments"), raw)


def open_swap_positions(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Fixed-rate notional still open on the day ``as_of`` per portfolio, clearing house and currency."""
    raw = raw_trades(spark, data_dir)
    return legs.open_positions(written(spark, legs.trade_positions(raw, as_of), "open_positions"), raw)


def broken_message_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References inside messages that lead to no element or to several."""
    df = references.broken_references(raw_trades(spark, data_dir), keep=["record_partition", "record_offset"])
    return df.withColumnsRenamed({"record_partition": "partition", "record_offset": "offset"})


def mask_trade_messages(spark: SparkSession, data_dir: str, secret: str = "test-secret", names: tuple[str, ...] = fpml.NAMING_ELEMENTS) -> DataFrame:
    """The raw messages with party names and identifiers replaced by pseudonyms; give a ``secret`` of your own before sharing them."""
    df = masking.mask_messages(raw_trades(spark, data_dir), secret, list(names), keep=["record_partition", "record_offset"])
    return df.withColumnsRenamed({"record_partition": "partition", "record_offset": "offset"})


def linked_trade_identifiers(spark: SparkSession, data_dir: str, schemes: tuple[str, ...] = fpml.LINKED_ID_SCHEMES) -> DataFrame:
    """All identifiers that messages give to the same trade, each with the trade's first one."""
    return references.linked_identifiers(raw_trades(spark, data_dir), list(schemes))


def first_trade_id_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """First trade identifier under each identifier scheme of each qualifying message."""
    df = trades.first_trade_id_by_scheme(raw_trades(spark, data_dir), keep=["record_partition", "record_offset"])
    return df.select(
        F.col("record_partition").alias("partition"), F.col("record_offset").alias("offset"), "scheme", "trade_id",
        F.col("occurrences").cast("int").alias("occurrences"),
    )


def party_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying message's roles mapped to party ids, the last duplicate role winning."""
    df = trades.party_id_map(raw_trades(spark, data_dir), keep=["record_partition", "record_offset"])
    return df.select(F.col("record_partition").alias("partition"), F.col("record_offset").alias("offset"), "parties")


def message_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message classified as null, malformed, wrong root, wrong namespace or ok."""
    df = trades.root_check(raw_trades(spark, data_dir), keep=["record_partition", "record_offset"])
    return df.select(
        F.col("record_partition").alias("partition"), F.col("record_offset").alias("offset"), "status", "root_name", "namespace"
    )


def flat_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat trade table computed in one batch pass over the raw table (no storage)."""
    return trades.to_columns(trades.accepted(_extract(spark, data_dir)))


def trades_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table straight to the flat trade table in one batch job; rejects go to the quarantine.

    One parse feeds both outputs: the extraction is written once, partitioned by outcome, and the
    flat table and quarantine are its two partitions.
    """
    work = run_folder(spark, "trades_end_to_end")
    extracted = _extract(spark, data_dir)
    staged = extracted.select(
        *META, *[F.try_element_at("message", F.lit(c)).alias(c) for c in FLAT], "reason",
        F.when(F.col("reason").isNull(), F.lit("flat")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    staged.write.mode("overwrite").partitionBy("outcome").parquet(f"{work}/extracted")
    return spark.read.parquet(f"{work}/extracted").where(F.col("outcome") == "flat").select(*FLAT)


def _build_flat_table(spark: SparkSession, data_dir: str, work: str) -> tuple[flows.Flow, flows.Flow]:
    """Extraction stream into the message table, then the derived flat table stream over it."""
    source = stream_path(data_dir, RAW_TRADES)
    log = flows.RunLog(spark, f"{work}/run_log")

    def raw_stream():
        return spark.readStream.schema(topic.RAW_SCHEMA).parquet(source).select(
            *META, "trade_msg"
        )

    extraction = flows.extraction_flow(spark, raw_stream, f"{work}/messages", f"{work}/checkpoints/extract", log)
    flat = flows.flat_table_flow(spark, f"{work}/messages", f"{work}/flat", f"{work}/checkpoints/flat", log)
    extraction.run_once()
    flat.refresh()
    return extraction, flat


def flat_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat nine-column table derived by a second stream over the message table."""
    work = run_folder(spark, "flat_trade_table")
    _build_flat_table(spark, data_dir, work)
    return flows.read_flat(spark, f"{work}/flat")


def record_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log rows written by the extraction and flat-table refresh triggers."""
    work = run_folder(spark, "run_history")
    _build_flat_table(spark, data_dir, work)
    return flows.RunLog(spark, f"{work}/run_log").read()


def skip_idle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three extraction triggers after the raw table is consumed: each reads and adds nothing."""
    work = run_folder(spark, "skip_idle")
    extraction, _ = _build_flat_table(spark, data_dir, work)
    rows = []
    for trigger in (1, 2, 3):
        before = flows.read_messages(spark, f"{work}/messages").count()
        records = extraction.run_once()
        after = flows.read_messages(spark, f"{work}/messages").count()
        read = sum(r["input_rows"] or 0 for r in records)
        rows.append((trigger, read, after - before, after))
    return spark.createDataFrame(rows, "trigger int, input_rows bigint, rows_appended bigint, table_rows bigint")


# The flat table should follow the raw table within this many seconds.
TARGET_LAG_SECONDS = 60.0


def flat_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the message and flat tables lag behind the raw table, from the run log of a refresh.

    Per layer: its rows, ``lag_seconds`` from the start of the run that picked up the raw rows to the
    moment the layer held them, and whether that is within :data:`TARGET_LAG_SECONDS`.
    """
    work = run_folder(spark, "freshness")
    extraction, flat = _build_flat_table(spark, data_dir, work)
    runs = flows.RunLog(spark, f"{work}/run_log").read()
    times = runs.agg(
        F.min(F.when(F.col("name") == extraction.name, F.col("scheduled_time"))).alias("started"),
        *[F.max(F.when(F.col("name") == flow.name, F.col("completed_time"))).alias(layer)
          for layer, flow in (("message", extraction), ("flat", flat))],
    )
    lags = times.select(F.expr("stack(3, 'raw', started, 'message', message, 'flat', flat) as (layer, held)"), "started").select(
        "layer", ((F.unix_micros("held") - F.unix_micros("started")) / F.lit(1e6)).alias("lag_seconds"))
    rows = monitor.row_counts({
        "raw": raw_trades(spark, data_dir, parse=False),
        "message": flows.read_messages(spark, f"{work}/messages"),
        "flat": flows.read_flat(spark, f"{work}/flat"),
    })
    return rows.join(lags, "layer").select(
        "layer", F.col("row_count").alias("rows"), "lag_seconds", (F.col("lag_seconds") <= TARGET_LAG_SECONDS).alias("within_target"))


def newest_flat_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest flat trades by trade date, then murex trade id and USI, ties sharing a rank."""
    ordering = [("trade_date", True), ("murex_trade_id", False), ("usi", False)]
    flat = written(spark, flat_trades(spark, data_dir), "newest_flat_trades")
    return monitor.top_ranked(flat, ordering, 100).select("rank", *FLAT)


def flat_trades_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flat table sorted by trade date, newest first; equal dates share a rank.

    The other columns break ties, so a date shared by very many rows is sorted by several tasks.
    """
    flat = written(spark, flat_trades(spark, data_dir), "flat_trades_newest_first")
    ranked = monitor.global_rank(flat, [("trade_date", True)]).select("rank", *FLAT)
    return ranked.orderBy("rank", "murex_trade_id", "usi", *(c for c in FLAT if c not in ("trade_date", "murex_trade_id", "usi")))


def trade_messages_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table sorted by its trade_date value, newest first (then murex trade id, USI), with ranks."""
    messages = trades.accepted(_extract(spark, data_dir)).select(
        "message",
        F.col("message")["trade_date"].alias("_d"),
        F.col("message")["murex_trade_id"].alias("_m"),
        F.col("message")["usi"].alias("_u"),
    )
    messages = written(spark, messages, "trade_messages_newest_first")
    ranked = monitor.global_rank(messages, [("_d", True), ("_m", False), ("_u", False)])
    return ranked.select("rank", "message").orderBy("rank", F.to_json("message"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw, message and flat tables, from one scan and one parse of the raw table.

    The flat table has one row per message row by construction, so both come from the same count.
    """
    extracted = _extract(spark, data_dir)
    counts = extracted.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("reason").isNull()).alias("message"),
        F.count_if(F.col("reason").isNull() & F.col("message").isNotNull()).alias("flat"),
    )
    return counts.select(F.expr("stack(3, 'raw', raw, 'message', message, 'flat', flat) as (layer, row_count)"))


def register_trade_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``udf_parse_xml`` called by name from SQL over the raw rows the extraction accepts."""
    register_functions(spark)
    raw = raw_trades(spark, data_dir)
    view = f"raw_trades_{abs(hash(data_dir)) % 10**8}"
    trades.accepted(trades.extract_trades(raw, keep=[*META, "trade_msg"])).select("trade_msg").createOrReplaceTempView(view)
    return spark.sql(f"select udf_parse_xml(trade_msg) as message from {view}")


def trade_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from topic records through raw, message and flat tables to an XML export."""
    from tradeflow.plans.ingest_jobs import MAIN_TOPIC
    from tradeflow.streaming.pipeline import TradePipeline

    work = run_folder(spark, "trade_flow")
    pipeline = TradePipeline(spark, stream_path(data_dir, TOPIC_RECORDS), work)
    pipeline.catch_up()
    return pipeline.flat_table()


def latest_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per murex trade id: how many accepted messages carry it and the flat fields of the newest one.

    A trade appears in several messages (amendments, resends). The newest is the one with the
    greatest trade_date (its creation time); ties are broken by the remaining columns, so the
    result is deterministic. ``max`` over a struct led by trade_date aggregates partially before
    the shuffle, so a trade with very many messages still costs one small row per task.
    """
    flat = flat_trades(spark, data_dir).where(F.col("murex_trade_id").isNotNull())
    others = [c for c in FLAT if c not in ("trade_date", "murex_trade_id")]
    newest = F.max(F.struct(F.col("trade_date"), *[F.col(c) for c in others])).alias("_newest")
    per_trade = flat.groupBy("murex_trade_id").agg(F.count(F.lit(1)).alias("messages"), newest)
    return per_trade.select("murex_trade_id", "messages", *[F.col("_newest")[c].alias(c) for c in ["trade_date", *others]])


def counterparty_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party role and party id: accepted messages naming it and distinct trades among them.

    Roles are the five flat party columns. Party ids are long-tailed and one portfolio can appear
    in a large share of messages; message counts aggregate partially before the shuffle, and the
    distinct-trade count first de-duplicates (role, party, trade) so a busy party is spread by trade.
    """
    flat = flat_trades(spark, data_dir)
    roles = ["party1", "party2", "clearingDCO", "clearingBroker1", "tradeSource"]
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("party_id")) for r in roles]))
    long = flat.select("murex_trade_id", pairs.alias("p")).select("p.role", "p.party_id", "murex_trade_id").where(
        F.col("party_id").isNotNull()
    )
    return long.groupBy("role", "party_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("murex_trade_id").alias("trades")
    )
