"""The trade flow into tables and a stage that the caller names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeflow.operators import trades
from tradeflow.plans.document_jobs import replace_documents
from tradeflow.sources.stage import Stage
from tradeflow.sources.targets import NamedTable

MESSAGES, DOCUMENTS, EXPORT = "trade_message", "trades_json", "xml_data_out"


def refresh_targets(arrived: DataFrame, landed: DataFrame, root: str) -> None:
    """One run of the flow under the folder ``root``, which an earlier run may have filled.

    The messages of the raw rows that just ``arrived`` are appended to ``trade_message``. ``trades_json`` is replaced
    by the documents of all rows ``landed`` so far, and the stage ``xml_data_out`` by an export of the whole
    message table. Each target changes in one step, when its new data is complete.
    """
    spark = arrived.sparkSession
    messages = NamedTable(spark, root, MESSAGES)
    messages.append(trades.accepted(trades.extract_trades(arrived)).select("message"))
    replace_documents(landed, NamedTable(spark, root, DOCUMENTS))
    Stage(spark, f"{root}/{EXPORT}").export(trades.to_columns(messages.read()))


def target_rows(spark, root: str) -> DataFrame:
    """The rows that each target holds now, read back from it: ``target``, ``row_count``."""
    targets = {MESSAGES: NamedTable(spark, root, MESSAGES), DOCUMENTS: NamedTable(spark, root, DOCUMENTS), EXPORT: Stage(spark, f"{root}/{EXPORT}")}
    return spark.createDataFrame([(name, target.read().count()) for name, target in targets.items()], "target string, row_count bigint")
