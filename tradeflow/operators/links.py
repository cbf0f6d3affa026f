"""Connected groups of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.session import shared_root

# Links of at most this many rows are connected in one task.
ONE_TASK_LINKS = 500_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later reads survive a lost executor."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def _connected(links: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest connected id of every id in all ``links`` together."""
    parts = list(links)
    if parts:
        pairs = pd.concat(parts)
        ids, places = np.unique(np.concatenate([pairs["a"], pairs["b"]]), return_inverse=True)
        a, b = places.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[a] != root[b]).any():
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"id": ids, "root": ids[root]})


def components(links: DataFrame) -> DataFrame:
    """The smallest connected id of every id in ``links`` (stored, columns a and b): ``id``, ``root``.

    Up to :data:`ONE_TASK_LINKS` links are connected in one task. In a larger one ids take the smallest root among
    their neighbours, then the root of that root, until nothing changes; long chains shrink by half each time.
    Each step is stored, so a lost executor costs one step.
    """
    links = links.select("a", "b")
    if links.limit(ONE_TASK_LINKS + 1).count() <= ONE_TASK_LINKS:
        ids = links.schema["a"].dataType
        return stored(links.coalesce(1).mapInPandas(_connected, T.StructType().add("id", ids).add("root", ids)))
    both = stored(links.union(links.select(F.col("b"), F.col("a"))))
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("root")))
    while True:
        near = both.join(roots, both.b == roots.id).groupBy(both.a.alias("id")).agg(F.min("root").alias("near"))
        nearer = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        further = roots.select(F.col("id").alias("via"), F.col("root").alias("next"))
        step = stored(nearer.join(further, "via").select("id", "old", F.least("via", "next").alias("root")))
        roots = step.select("id", "root")
        if step.where("root <> old").isEmpty():
            return roots
