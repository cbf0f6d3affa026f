"""Parallelism helpers for row-local heavy work such as XML parsing and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch input over at least ``min_partitions`` tasks when it has fewer.

    A small table stored as one Parquet row group is read by one task, which leaves the cluster
    idle during per-row parsing; by default it is spread over one task per core. Large inputs
    already have many more splits than cores and are returned unchanged, so no shuffle is added
    where the data is big. Streams are returned as they are; their parallelism comes from the
    source.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
