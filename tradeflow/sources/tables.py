"""Table reads and writes: scans, replaced snapshots and appends, all as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``select * from name``: scan a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def create_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create, or replace with, an empty table of ``schema``."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """``create or replace table … as select``: a snapshot that does not follow later inserts."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """``insert into … select``: append rows, without deduplication."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


# Layers of the warehouse: landed records, transformed tables, curated views.
LAYERS = ("raw", "transformed", "curated")


def create_layers(spark: SparkSession, layers=LAYERS) -> None:
    """Create one database per layer if it does not exist yet."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
