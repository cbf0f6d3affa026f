"""Jobs that render the events table as trade messages and run them through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import fpml
from tradeflow.functions.render import event_epoch_seconds, render_event_messages
from tradeflow.operators import monitor, trades
from tradeflow.operators.partitioning import spread
from tradeflow.plans.common import EVENTS, written
from tradeflow.sources import topic
from tradeflow.sources.tables import read_table

FLAT = list(fpml.FLAT_COLUMNS)

# A row of a few bytes becomes a message of about 5 KB, so a file split of the usual size would take a task hours.
ROWS_PER_TASK = 50_000


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table, dealt out by rows: at most about :data:`ROWS_PER_TASK` per task and one task per core at least."""
    rows = read_table(spark, data_dir, EVENTS)
    return spread(rows, max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK)))


def render_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trade report XML message per events row, filled from the row's columns."""
    return render_event_messages(events(spark, data_dir), keep=["event_id"])


def extract_rendered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every events row rendered and extracted back into the nine flat trade columns."""
    rendered = render_event_messages(events(spark, data_dir), keep=["event_id"])
    return trades.flatten_trades(rendered, keep=["event_id"])


def event_envelopes(events_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rendered events wrapped as JSON envelope values, timestamp = epoch seconds of ``ts`` as UTC."""
    rendered = render_event_messages(events_df, keep=[*(keep or []), "ts"])
    return rendered.select(
        *(keep or []),
        topic.envelope.encode(F.col("trade_msg"), event_epoch_seconds(F.col("ts"))).alias("value"),
    )


def newest_trades_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events rendered, wrapped, decoded and extracted; the 100 newest trades by trade date."""
    values = event_envelopes(events(spark, data_dir))
    decoded = values.select(*topic.envelope.decode_columns(topic.envelope.parse_value(F.col("value"))))
    flat = written(spark, trades.flatten_trades(decoded), "newest_trades_from_events")
    return monitor.top_ranked(flat, [("trade_date", True), ("murex_trade_id", False)], 100).select("rank", *FLAT)


# Reference SQL (DuckDB dialect): the nine flat trade fields of each events row, computed straight
# from its columns, which rendering followed by extraction must reproduce.
_EVENT_TRADE_FIELDS = """
SELECT event_id,
       CASE WHEN event_type = 'error' THEN NULL ELSE 'BRK_' || (((user_id % 7) + 7) % 7) END AS clearingBroker1,
       'DCO_' || (((event_id % 2) + 2) % 2) AS clearingDCO,
       CAST(10000000 + (((((event_id % 90000000) + 90000000) % 90000000) * 7919) % 90000000) AS VARCHAR) AS murex_trade_id,
       'PF_' || user_id AS party1,
       'CP_' || (((event_id % 97) + 97) % 97) AS party2,
       upper(event_type) AS tradeSource,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS trade_date,
       'UTI' || CAST(10000000 + (((((event_id % 90000000) + 90000000) % 90000000) * 7919) % 90000000) AS VARCHAR) AS usi,
       'NS' || (((user_id % 3) + 3) % 3) AS usinamespace
FROM events
"""

EVENT_TRADE_FIELDS_SQL = _EVENT_TRADE_FIELDS

NEWEST_EVENT_TRADES_SQL = """
SELECT rank, clearingBroker1, clearingDCO, murex_trade_id, party1, party2, tradeSource, trade_date, usi, usinamespace
FROM (
  SELECT rank() OVER (ORDER BY trade_date DESC NULLS LAST, murex_trade_id ASC NULLS LAST) AS rank, *
  FROM (""" + _EVENT_TRADE_FIELDS + """)
) WHERE rank <= 100
"""
