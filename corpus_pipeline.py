"""The training corpus, prepared in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that the next stage gets. The last
returns token ids. ``run`` writes each stage's result as Parquet to the shared working folder, so a
lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontamination, line_dedup, near_duplicates, pieces, quality
from tradeflow.llm.common import read
from tradeflow.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return quality.keep_good_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; one of which nothing is left goes."""
    cut = line_dedup.remove_repeated_passages(docs)
    return cut.where("n_removed = 0 or trim(text) <> ''").withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_passages),
    ("near duplicates", near_duplicate_documents),
    ("benchmark decontamination", benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
