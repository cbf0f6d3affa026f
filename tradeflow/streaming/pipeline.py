"""The whole trade flow: topic records to raw table, message table, flat table and XML export.

Three checkpointed streams chained through their file-sink tables, then a batch export of the flat
table into the stage. Every stage resumes from its own saved position, and each has its quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.sources import stage, topic
from tradeflow.streaming import flows


class TradePipeline:
    """Ingest, extraction, flat-table and export stages over one working folder."""

    def __init__(
        self,
        spark: SparkSession,
        records_path: str,
        work: str,
        file_glob: str | None = None,
        routes: dict[str, str] | None = None,
        max_files_per_trigger: int | None = None,
        xml_stage: stage.Stage | None = None,
        ingest_interval: str = topic.BATCH_INTERVAL,
        extraction_interval: str = "1 minute",
        flat_lag: str = "1 minute",
        source: str = "files",
        source_options: dict | None = None,
        max_bytes_per_trigger: int = topic.MAX_BYTES_PER_BATCH,
    ):
        self.spark = spark
        self.work = work
        self.run_log = flows.RunLog(spark, f"{work}/run_log")
        self.ingest = flows.ingest_flow(
            spark, records_path, self.landing, f"{work}/checkpoints/ingest", routes,
            file_glob=file_glob, max_files_per_trigger=max_files_per_trigger, run_log=self.run_log,
            interval=ingest_interval, source=source, source_options=source_options,
            max_bytes_per_trigger=max_bytes_per_trigger,
        )
        self.extraction = flows.extraction_flow(
            spark, self._raw_stream, self.messages, f"{work}/checkpoints/extract", self.run_log, extraction_interval
        )
        self.flat = flows.flat_table_flow(
            spark, self.messages, self.flat_path, f"{work}/checkpoints/flat", self.run_log, flat_lag
        )
        # Pass the stage of an earlier run of the same pipeline so that its export is replaced.
        self.stage = xml_stage or stage.Stage(spark, self.stage_path)

    @property
    def landing(self) -> str:
        return f"{self.work}/landing"

    @property
    def messages(self) -> str:
        return f"{self.work}/messages"

    @property
    def flat_path(self) -> str:
        return f"{self.work}/flat"

    @property
    def stage_path(self) -> str:
        return f"{self.work}/stage/xml_data_out"

    def _raw_stream(self) -> DataFrame:
        return flows.read_raw(self.spark, self.landing, stream=True).select(*topic.METADATA_COLUMNS, "trade_msg")

    def catch_up(self, export: bool = True) -> None:
        """Run every stage once over all available input, in order, then export the flat table."""
        self.ingest.run_once()
        self.extraction.run_once()
        self.flat.refresh()
        if export:
            self.export()

    def export(self) -> DataFrame:
        """Replace the stage's export with the current flat table."""
        return self.stage.export(self.flat_table())

    def start(self) -> None:
        """Run the three streams continuously on their own triggers."""
        for flow in (self.ingest, self.extraction, self.flat):
            flow.start()

    def stop(self) -> None:
        for flow in (self.ingest, self.extraction, self.flat):
            flow.stop()

    def wait_until_current(self) -> None:
        """While running continuously, return once every stage has processed what is available."""
        for flow in (self.ingest, self.extraction, self.flat):
            flow.refresh()

    def raw_table(self) -> DataFrame:
        return flows.read_raw(self.spark, self.landing)

    def message_table(self) -> DataFrame:
        return flows.read_messages(self.spark, self.messages)

    def flat_table(self) -> DataFrame:
        return flows.read_flat(self.spark, self.flat_path)
