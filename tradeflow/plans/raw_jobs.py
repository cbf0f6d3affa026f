"""Inspection and maintenance jobs over the raw table and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import monitor, trades
from tradeflow.plans.common import TASK_RUNS, raw_trades, run_folder
from tradeflow.sources.tables import read_table, replace_table

EXTRACTION_JOB = "parse_trade_message_task"
REFRESH_JOB = "trade_message_flat_refresh"


def latest_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest raw rows by envelope time, ties sharing a rank."""
    raw = raw_trades(spark, data_dir, parse=False)
    ordering = [("timestamp", True), ("record_partition", False), ("record_offset", False)]
    return monitor.top_ranked(raw, ordering, 100)


def messages_in_last_hour(spark: SparkSession, data_dir: str, now: float | None = None) -> DataFrame:
    """Raw rows whose envelope time lies in the hour up to ``now`` (default: the newest envelope time)."""
    raw = raw_trades(spark, data_dir, parse=False)
    if now is None:
        now = raw.agg(F.max("timestamp")).first()[0]
    if now is None:
        return raw.limit(0)
    return monitor.within_last(raw, "timestamp", 3600.0, float(now))


def redelivered_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record positions landed more than once, with copies and whether the copies are identical."""
    return monitor.redelivered(raw_trades(spark, data_dir, parse=False))


def dedupe_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table rewritten with one row per record position."""
    out = run_folder(spark, "raw_deduped")
    return replace_table(monitor.dedupe(raw_trades(spark, data_dir, parse=False)), out)


def repeated_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical XML texts landed at two or more positions, such as producer resends."""
    return monitor.repeated_messages(raw_trades(spark, data_dir, parse=False), message_ids=trades.message_ids)


def run_history(spark: SparkSession, data_dir: str, job: str = EXTRACTION_JOB, now=None) -> DataFrame:
    """At most ten runs of one job in the hour before ``now`` (default: the latest scheduled time)."""
    runs = read_table(spark, data_dir, TASK_RUNS)
    if now is None:
        now = runs.agg(F.max("scheduled_time")).first()[0]
    if now is None:
        return runs.select(F.lit(None).cast("int").alias("rank"), *runs.columns).limit(0)
    return monitor.run_history(runs, job, now)


def raw_to_flat_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the flat trade table was behind the raw table at each of its refreshes, from the run log."""
    return monitor.refresh_lag(read_table(spark, data_dir, TASK_RUNS), REFRESH_JOB, EXTRACTION_JOB)


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.

NEWEST_RAW_ROWS_SQL = """
SELECT * FROM (
  SELECT rank() OVER (ORDER BY "timestamp" DESC NULLS LAST, record_partition ASC NULLS LAST,
                      record_offset ASC NULLS LAST) AS rank, *
  FROM raw_trades
) WHERE rank <= 100
"""

LAST_HOUR_ROWS_SQL = """
SELECT * FROM raw_trades
WHERE "timestamp" >= (SELECT max("timestamp") FROM raw_trades) - 3600
  AND "timestamp" <= (SELECT max("timestamp") FROM raw_trades)
"""

REDELIVERED_RECORDS_SQL = """
SELECT record_topic AS topic, record_partition AS "partition", record_offset AS "offset", count(*) AS copies,
       count(DISTINCT row(record_key, record_timestamp, trade_msg, "timestamp", source_system)) = 1 AS identical
FROM raw_trades
GROUP BY record_topic, record_partition, record_offset
HAVING count(*) >= 2
"""

DEDUPED_RAW_SQL = """
SELECT DISTINCT ON (record_topic, record_partition, record_offset) * FROM raw_trades
"""

RECENT_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM task_runs),
     bound AS (SELECT max(scheduled_time) AS t FROM task_runs)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC) AS INTEGER) AS rank, runs.*
  FROM runs, bound
  WHERE lower(name) = 'parse_trade_message_task'
    AND scheduled_time >= bound.t - INTERVAL 1 HOUR AND scheduled_time <= bound.t
) WHERE rank <= 10
"""


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job name, over the run log with each run counted once: runs by state, rows read, mean run
    time of finished runs and the latest scheduled time, to see how each scheduled job behaves."""
    runs = read_table(spark, data_dir, TASK_RUNS).dropDuplicates(["run_id"])
    seconds = F.unix_micros(F.col("completed_time")) - F.unix_micros(F.col("scheduled_time"))
    return runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("state") == "SKIPPED").alias("skipped"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.count_if(F.col("state") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("state") == "EXECUTING").alias("executing"),
        F.coalesce(F.sum("input_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.round(F.avg(seconds) / F.lit(1e6), 3).alias("mean_seconds"),
        F.max("scheduled_time").alias("last_scheduled_time"),
    )


JOB_RUN_SUMMARY_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM task_runs)
SELECT name,
       count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE state = 'EXECUTING') AS executing,
       coalesce(sum(input_rows), 0) AS input_rows,
       round(avg(epoch_us(completed_time) - epoch_us(scheduled_time)) / 1e6, 3) AS mean_seconds,
       max(scheduled_time) AS last_scheduled_time
FROM runs GROUP BY name
"""


def late_arrivals_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition of the raw table: rows with an envelope time, rows that landed more
    than an hour after it, and the largest delay in seconds, to size watermarks and lags.

    Delay is broker time minus envelope time; rows without an envelope time are left out.
    """
    raw = raw_trades(spark, data_dir, parse=False).where(F.col("timestamp").isNotNull())
    delay = F.unix_micros(F.col("record_timestamp")) / F.lit(1e6) - F.col("timestamp")
    return raw.groupBy(F.col("record_topic").alias("topic"), F.col("record_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(3600.0)).alias("late_rows"),
        F.round(F.max(delay), 3).alias("max_delay_seconds"),
    )


LATE_ARRIVALS_SQL = """
SELECT record_topic AS topic, record_partition AS "partition", count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(record_timestamp) / 1e6 - "timestamp" > 3600.0) AS late_rows,
       round(max(epoch_us(record_timestamp) / 1e6 - "timestamp"), 3) AS max_delay_seconds
FROM raw_trades WHERE "timestamp" IS NOT NULL
GROUP BY record_topic, record_partition
"""

REFRESH_LAG_SQL = """
WITH counted AS (
  SELECT DISTINCT run_id, name, scheduled_time, completed_time FROM task_runs
  WHERE state IN ('SUCCEEDED', 'SKIPPED') AND completed_time IS NOT NULL
), refreshes AS (
  SELECT f.run_id, f.completed_time AS refreshed_at,
         (SELECT max(p.scheduled_time) FROM counted p
          WHERE p.name = 'parse_trade_message_task' AND p.completed_time <= f.scheduled_time) AS raw_as_of
  FROM counted f WHERE f.name = 'trade_message_flat_refresh'
)
SELECT run_id, refreshed_at, raw_as_of, (epoch_us(refreshed_at) - epoch_us(raw_as_of)) / 1e6 AS lag_seconds FROM refreshes
"""
