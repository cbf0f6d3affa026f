"""Jobs over converted documents: snapshot conversion, key paths, parties, pivot and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import documents
from tradeflow.plans.common import raw_trades, run_folder
from tradeflow.sources import topic
from tradeflow.sources.targets import NamedTable

META = topic.METADATA_COLUMNS


def _documents(spark: SparkSession, data_dir: str, namespaces: bool = False) -> DataFrame:
    raw = raw_trades(spark, data_dir).select(*META, "trade_msg")
    return documents.convert(raw, namespaces=namespaces)


def replace_documents(raw: DataFrame, table: NamedTable, namespaces: bool = False) -> DataFrame:
    """Convert every row of ``raw`` and replace the documents ``table``, malformed rows quarantined.

    One write holds both: the documents and, in the quarantine partition, the metadata of rows
    whose XML did not parse (their document is null). The table is read back whole.
    """
    converted = documents.convert(raw.select(*META, "trade_msg"), namespaces=namespaces).select(
        *META,
        "trade_msg_json",
        F.when(F.col("trade_msg").isNotNull() & F.col("trade_msg_json").isNull(), F.lit("quarantine"))
        .otherwise(F.lit("document"))
        .alias("outcome"),
    )
    table.replace(converted, "outcome")
    return table.read().select(*META, "trade_msg_json")


def _documents_table(spark: SparkSession, root: str | None) -> NamedTable:
    return NamedTable(spark, root or run_folder(spark, "documents"), "trades_json")


def convert_raw_to_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every raw message converted to a nested document, replacing the table ``trades_json`` under ``root``.

    Malformed messages get a null document and are also kept, with their metadata, in the
    quarantine partition of the same write. Without ``root`` the table lies in a folder of this run.
    """
    return replace_documents(raw_trades(spark, data_dir), _documents_table(spark, root))


def convert_documents_namespaced(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """As the document snapshot, with element and attribute names qualified by namespace URI
    instead of the prefix written, and without namespace declarations."""
    return replace_documents(raw_trades(spark, data_dir), _documents_table(spark, root), namespaces=True)


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key path of the converted documents, with how often and with what kinds of value it occurs."""
    return documents.path_profile(_documents(spark, data_dir))


def document_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header values read out of the documents by key path, as text."""
    return documents.header_fields(_documents(spark, data_dir), keep=META)


# Identifiers, trade date and second leg of a trade report, as key paths of its document.
REPORT_PATHS = [
    ["eventActivityReport", "header", "messageId", "#text"],
    ["eventActivityReport", "correlationId"],
    ["eventActivityReport", "trade", "tradeHeader", "tradeDate"],
    ["eventActivityReport", "trade", "swap", "swapStream", 1, "@id"],
]


def document_path_values(spark: SparkSession, data_dir: str, paths: list[list[str | int]] = REPORT_PATHS) -> DataFrame:
    """Text at each of ``paths`` in every converted document, one row per document and path."""
    return documents.path_values(_documents(spark, data_dir), paths, keep=META)


def flatten_document_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per party element of each document, with the document's message id."""
    return documents.flatten_parties(_documents(spark, data_dir))


def party_role_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties of each distinct document pivoted into five role columns: the ad hoc party report."""
    return documents.party_pivot(_documents(spark, data_dir))


def group_identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose XML converts to the same document, collapsed, with copy and position counts."""
    return documents.group_identical(_documents(spark, data_dir))


def preview_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata, XML text and converted document side by side for any 100 raw rows.

    The limit is applied before the conversion, so only those rows are converted.
    """
    raw = raw_trades(spark, data_dir, parse=False).select(*META, "trade_msg").limit(100)
    return documents.convert(raw)
