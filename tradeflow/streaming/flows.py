"""Streaming flows: topic to raw table, raw table to message table, message table to flat table.

Each flow is a Structured Streaming query from a file or Kafka source to Spark's file sink, whose
commit log makes every micro-batch land exactly once across failures and restarts. A flow's read
position is its checkpoint folder: restarting on the same folder resumes where it stopped, and a
fresh folder starts with the rows already present.

A stage's good rows and its rejects are one sink partitioned by ``outcome``, so one parse serves
both and both commit together; the table and its quarantine are the two partitions.

``run_once`` processes everything available and returns (``availableNow``); ``start`` runs on a
processing-time trigger (one minute by default, the pipeline's target lag). Each trigger is logged
in a run-log table: SUCCEEDED with the rows read, SKIPPED when there was nothing new, or FAILED
with the error.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType

from tradeflow.functions import fpml
from tradeflow.operators import legs, trades
from tradeflow.sources import topic

RUN_LOG_SCHEMA = (
    "run_id bigint, name string, batch_id bigint, scheduled_time timestamp, completed_time timestamp, "
    "state string, input_rows bigint, error string"
)

MESSAGE_OUTCOME = "message"
RAW_OUTCOME = "raw"
QUARANTINE_OUTCOME = "quarantine"


class RunLog:
    """Append-only run-log table: one row per trigger of a named job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, records: list[dict]) -> None:
        if records:
            self.spark.createDataFrame(records, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)


def _progress_value(progress, name: str):
    if isinstance(progress, dict):
        return progress.get(name)
    return getattr(progress, name, None)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class Flow:
    """A stream from ``source()`` through ``transform`` into a Parquet file sink with a saved position."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Callable[[], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        sink_path: str,
        checkpoint: str,
        partition_by: list[str] | None = None,
        run_log: RunLog | None = None,
        interval: str = "1 minute",
    ):
        self.spark = spark
        self.name = name
        self.source = source
        self.transform = transform
        self.sink_path = sink_path
        self.checkpoint = checkpoint
        self.partition_by = partition_by or []
        self.run_log = run_log
        self.interval = interval
        self.query: StreamingQuery | None = None
        self._listener: StreamingQueryListener | None = None
        # Run records of a continuously running flow, queued by the listener and written by
        # flush_log() from the caller's thread (a listener callback must not run Spark jobs).
        self._pending: list[dict] = []

    def _writer(self):
        out = self.transform(self.source())
        writer = (
            out.writeStream.format("parquet")
            .option("path", self.sink_path)
            .option("checkpointLocation", self.checkpoint)
            .outputMode("append")
            .queryName(f"{self.name}_{int(time.time() * 1e6)}")
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer

    def run_once(self) -> list[dict]:
        """Process every row available now, then stop; returns the run-log records of this trigger.

        Every micro-batch is captured through a listener (a backlog drained in capped batches can
        take far more batches than the query keeps in its recent progress).
        """
        scheduled = _now()
        listener = _ProgressCollector()
        self.spark.streams.addListener(listener)
        error = None
        query = None
        try:
            query = self._writer().trigger(availableNow=True).start()
            listener.query_id = str(query.id)
            query.awaitTermination()
        except Exception as exc:  # recorded in the run log, then raised again
            error = exc
        finally:
            if query is not None:
                if listener.query_id in listener.terminated:
                    listener.finished.set()
                listener.finished.wait(timeout=30)
            self.spark.streams.removeListener(listener)
        progress = listener.of_query() or (list(query.recentProgress) if query is not None else [])
        records = self._records(progress, scheduled, error)
        if self.run_log:
            self.run_log.append(records)
        if error is not None:
            raise error
        return records

    def _records(self, progress, scheduled: datetime, error) -> list[dict]:
        base = int(time.time() * 1e6)
        done = _now()
        records = []
        for i, p in enumerate(progress or []):
            rows = _progress_value(p, "numInputRows") or 0
            batch = _progress_value(p, "batchId")
            records.append(
                dict(run_id=base + i, name=self.name, batch_id=batch, scheduled_time=scheduled, completed_time=done,
                     state="SUCCEEDED" if rows else "SKIPPED", input_rows=int(rows), error=None)
            )
        if error is not None:
            records.append(dict(run_id=base + len(records), name=self.name, batch_id=None, scheduled_time=scheduled,
                                completed_time=done, state="FAILED", input_rows=None, error=str(error)))
        elif not any(r["state"] == "SUCCEEDED" for r in records):
            records = [dict(run_id=base, name=self.name, batch_id=None, scheduled_time=scheduled, completed_time=done,
                            state="SKIPPED", input_rows=0, error=None)]
        return records

    def start(self) -> StreamingQuery:
        """Run continuously, one micro-batch per interval; idle intervals do no work."""
        if self.run_log:
            self._listener = _RunLogListener(self)
            self.spark.streams.addListener(self._listener)
        self.query = self._writer().trigger(processingTime=self.interval).start()
        return self.query

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
            self.query = None
        if self._listener is not None:
            self.spark.streams.removeListener(self._listener)
            self._listener = None
        self.flush_log()

    def flush_log(self) -> None:
        """Write the queued run records of a continuously running flow to the run log."""
        records, self._pending = self._pending, []
        if self.run_log and records:
            self.run_log.append(records)

    def refresh(self) -> list[dict]:
        """Bring the sink up to date now and return once it has caught up."""
        if self.query is not None and self.query.isActive:
            self.query.processAllAvailable()
            self.flush_log()
            return []
        return self.run_once()


class _ProgressCollector(StreamingQueryListener):
    """Collects the progress of one query until it terminates."""

    def __init__(self):
        import threading

        self.query_id: str | None = None
        self.progress: list = []
        self.terminated: set[str] = set()
        self.finished = threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        # Kept with the query id and filtered afterwards: events can arrive before the id is known.
        self.progress.append((str(event.progress.id), event.progress))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.terminated.add(str(event.id))
        if self.query_id is not None and self.query_id in self.terminated:
            self.finished.set()

    def of_query(self) -> list:
        return [p for qid, p in self.progress if qid == self.query_id]


class _RunLogListener(StreamingQueryListener):
    """Queues a run-log row for each completed micro-batch of a continuously running flow."""

    def __init__(self, flow: Flow):
        self.flow = flow

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        if self.flow.query is None or str(p.id) != str(self.flow.query.id):
            return
        stamp = _now()
        rows = p.numInputRows or 0
        self.flow._pending.append(
            dict(run_id=int(time.time() * 1e6), name=self.flow.name, batch_id=p.batchId, scheduled_time=stamp,
                 completed_time=stamp, state="SUCCEEDED" if rows else "SKIPPED", input_rows=int(rows), error=None)
        )

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


# ---------------------------------------------------------------------------------------------
# The three stages of the trade pipeline.


def ingest_flow(
    spark: SparkSession,
    records_path: str,
    landing_path: str,
    checkpoint: str,
    routes: dict[str, str] | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    run_log: RunLog | None = None,
    interval: str = topic.BATCH_INTERVAL,
    source: str = "files",
    source_options: dict | None = None,
    max_bytes_per_trigger: int = topic.MAX_BYTES_PER_BATCH,
) -> Flow:
    """Topic records to the raw table (outcome ``raw``) and its quarantine (outcome ``quarantine``).

    Only records of topics routed to the raw table are read. Envelope keys that no column is declared for
    land with their record and become columns when the table is read, so nothing is scanned beforehand.
    A backlog needs fewer batches, and keeps more cores busy, with a larger ``max_bytes_per_trigger``.
    """
    routes = routes or {"trades_stream": "trades_stream"}
    topics = list(routes)

    def read():
        return topic.read_topic(spark, topics, source=source, path=records_path, file_glob=file_glob,
                                options=source_options, max_files_per_trigger=max_files_per_trigger,
                                max_bytes_per_trigger=max_bytes_per_trigger)

    def transform(records: DataFrame) -> DataFrame:
        decoded = topic.decode_records(records)
        return decoded.withColumn(
            topic.OUTCOME, F.when(F.col(topic.REASON).isNull(), F.lit(RAW_OUTCOME)).otherwise(F.lit(QUARANTINE_OUTCOME))
        ).withColumn(topic.VALUE_TEXT, F.when(F.col(topic.REASON).isNotNull(), F.col(topic.VALUE_TEXT)))

    return Flow(spark, "ingest_trades_stream", read, transform, landing_path, checkpoint, [topic.OUTCOME], run_log, interval)


def read_raw(spark: SparkSession, landing_path: str, stream: bool = False) -> DataFrame:
    """The raw table of an ingest flow's landing folder.

    The sink's root is read so that Spark lists files from the sink's commit log; the partition
    filter then keeps the raw rows. A stream has the declared columns only, as its schema must not change.
    """
    others = StructType([StructField(topic.OTHER_KEYS, topic.OTHER_KEYS_TYPE)])
    full = StructType(topic.RAW_SCHEMA.fields + others.fields + _QUARANTINE_FIELDS.fields + _OUTCOME.fields)
    rows = (spark.readStream if stream else spark.read).schema(full).parquet(landing_path).where(F.col(topic.OUTCOME) == RAW_OUTCOME)
    return rows.select(*topic.RAW_SCHEMA.names) if stream else topic.with_key_columns(rows)


def read_ingest_quarantine(spark: SparkSession, landing_path: str) -> DataFrame:
    """Records the ingest could not decode: topic, partition, offset, reason and value text."""
    df = spark.read.option("mergeSchema", "true").parquet(landing_path).where(F.col(topic.OUTCOME) == QUARANTINE_OUTCOME)
    return df.select(
        F.col("record_topic").alias("topic"), F.col("record_partition").alias("partition"),
        F.col("record_offset").alias("offset"), F.col(topic.REASON).alias("reason"), F.col(topic.VALUE_TEXT).alias("value_text"),
    )


_QUARANTINE_FIELDS = StructType([StructField(topic.REASON, StringType()), StructField(topic.VALUE_TEXT, StringType())])
_OUTCOME = StructType([StructField(topic.OUTCOME, StringType())])

EXTRACTION_KEEP = topic.METADATA_COLUMNS


def extraction_flow(
    spark: SparkSession,
    raw_source: Callable[[], DataFrame],
    messages_path: str,
    checkpoint: str,
    run_log: RunLog | None = None,
    interval: str = "1 minute",
) -> Flow:
    """Raw rows to the message table (``outcome=message``) and its quarantine, one parse per row."""

    def transform(raw: DataFrame) -> DataFrame:
        extracted = trades.extract_trades(raw, keep=EXTRACTION_KEEP)
        return extracted.withColumn(
            "outcome", F.when(F.col("reason").isNull(), F.lit(MESSAGE_OUTCOME)).otherwise(F.lit(QUARANTINE_OUTCOME))
        )

    return Flow(spark, "parse_trade_message_task", raw_source, transform, messages_path, checkpoint, ["outcome"], run_log, interval)


MESSAGE_TABLE_SCHEMA = StructType(
    [
        StructField("record_topic", StringType()),
        StructField("record_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("record_key", StringType()),
        StructField("record_timestamp", TimestampType()),
        StructField("message", MapType(StringType(), StringType())),
        StructField("reason", StringType()),
        StructField("outcome", StringType()),
    ]
)


def read_messages(spark: SparkSession, messages_path: str, stream: bool = False) -> DataFrame:
    """The message table (with record metadata) of an extraction flow's output folder."""
    reader = spark.readStream if stream else spark.read
    df = reader.schema(MESSAGE_TABLE_SCHEMA).parquet(messages_path).where(F.col("outcome") == MESSAGE_OUTCOME)
    return df.drop("outcome", "reason")


def read_message_quarantine(spark: SparkSession, messages_path: str) -> DataFrame:
    """Raw rows the extraction rejected, with metadata and reason."""
    df = spark.read.schema(MESSAGE_TABLE_SCHEMA).parquet(messages_path).where(F.col("outcome") == QUARANTINE_OUTCOME)
    return df.drop("outcome", "message")


def flat_table_flow(
    spark: SparkSession,
    messages_path: str,
    flat_path: str,
    checkpoint: str,
    run_log: RunLog | None = None,
    lag: str = "1 minute",
) -> Flow:
    """The derived flat trade table: a second stream over the message table, refreshed every ``lag``."""

    def read():
        return read_messages(spark, messages_path, stream=True)

    def transform(messages: DataFrame) -> DataFrame:
        return trades.to_columns(messages)

    return Flow(spark, "trade_message_flat_refresh", read, transform, flat_path, checkpoint, None, run_log, lag)


FLAT_SCHEMA = StructType([StructField(c, StringType()) for c in fpml.FLAT_COLUMNS])


def read_flat(spark: SparkSession, flat_path: str) -> DataFrame:
    return spark.read.schema(FLAT_SCHEMA).parquet(flat_path)


def pivot_flow(
    spark: SparkSession,
    raw_source: Callable[[], DataFrame],
    pivot_path: str,
    checkpoint: str,
    run_log: RunLog | None = None,
    interval: str = "1 minute",
) -> Flow:
    """Keep the party role pivot current as raw rows arrive.

    Pivot columns are computed inside each document, so a row's output never changes; the stream
    keeps the first row of each distinct document (streaming deduplication on the document key,
    whose state lives in the checkpoint) and appends it. Repeats of a document add nothing.
    """
    from tradeflow.operators import documents

    def transform(raw: DataFrame) -> DataFrame:
        rows = documents.party_pivot_rows(documents.convert(raw))
        return rows.dropDuplicates(["doc_key"]).select("doc_key", *documents.PIVOT_COLUMNS)

    return Flow(spark, "party_pivot_refresh", raw_source, transform, pivot_path, checkpoint, None, run_log, interval)


def read_pivot(spark: SparkSession, pivot_path: str) -> DataFrame:
    from tradeflow.operators import documents

    return spark.read.parquet(pivot_path).select(*documents.PIVOT_COLUMNS)


def volume_flow(
    spark: SparkSession,
    records_path: str,
    rows_path: str,
    checkpoint: str,
    topics: list[str],
    max_files_per_trigger: int | None = None,
    run_log: RunLog | None = None,
    interval: str = "1 minute",
) -> Flow:
    """New trades of topic records as narrow rows, from which :func:`read_volume` gives the totals at any moment.

    A repeat can follow its message by months, so repeats are left to the reader: the stream keeps no state that
    grows, and a late message counts in its own hour.
    """
    def read():
        return topic.read_topic(spark, topics, path=records_path, max_files_per_trigger=max_files_per_trigger)

    def transform(records: DataFrame) -> DataFrame:
        return legs.new_trades(topic.decode_envelopes(records))

    return Flow(spark, "trade_volume_refresh", read, transform, rows_path, checkpoint, None, run_log, interval)


def read_volume(spark: SparkSession, rows_path: str) -> DataFrame:
    """Trade volume per hour and currency over everything a volume flow has landed."""
    return legs.hourly_volume(spark.read.schema(VOLUME_ROWS_SCHEMA).parquet(rows_path))


VOLUME_ROWS_SCHEMA = "digest string, hour timestamp, currency string, notional double, murex_trade_id string"
