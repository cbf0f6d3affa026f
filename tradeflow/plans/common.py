"""Shared inputs of the jobs: the source tables and per-run working folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.partitioning import spread
from tradeflow.session import work_dir
from tradeflow.sources.tables import read_table, table_path

RAW_TRADES = "raw_trades"
TOPIC_RECORDS = "topic_records"
TASK_RUNS = "task_runs"
STAGED_FILES = "staged_files"
EVENTS = "events"


def raw_trades(spark: SparkSession, data_dir: str, parse: bool = True) -> DataFrame:
    """The landed raw table; spread over the cluster's cores when it is about to be parsed."""
    df = read_table(spark, data_dir, RAW_TRADES)
    return spread(df) if parse else df


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_RECORDS)


def stream_path(data_dir: str, table: str) -> str:
    """Path from which a file stream reads ``table``, whether it is stored as one file or as a folder.

    Streams take a folder or a pattern; the braces make the table's own path a pattern.
    """
    folder, name = table_path(data_dir, table).rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of this run of ``job`` and read back, so that later passes do not derive it again."""
    path = f"{run_folder(spark, job)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh working folder for one run of ``job`` (tables, stages and checkpoints it writes)."""
    return work_dir(spark, job)
