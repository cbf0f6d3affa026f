"""A Merkle manifest of a dataset: one root for all rows and a proof for each.

Rows of a group are leaves in id order, the groups' roots are the leaves of one more tree. Leaves lie in
blocks that are whole subtrees. The levels above the blocks come from a butterfly exchange: in each round
the aligned partners of a block, as many as the fan-out, swap the roots that they have reached, and each
hashes the common ancestor itself. After the last round every block holds its whole path to the root, and
no pass from the root downwards is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.common import sized
from tradeflow.operators.links import stored

# A block is the largest whole subtree with at most this many leaves.
BLOCK_LEAVES = 4096
# Stands in a level of a proof where the node itself belongs among its siblings.
SELF = "*"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its number of UTF-8 bytes, a colon and the value; ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(SELF), node), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, from the leaf to the root and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(SELF), F.lit("")), 256)


def _levels(nodes: Column, fanout: int) -> Column:
    """Levels from ``nodes`` nodes to one: the digits of the last node's number to the base ``fanout``."""
    return F.when(nodes > 1, F.length(F.conv((nodes - 1).cast("string"), 10, fanout))).otherwise(0)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, leaf, kept) with their ``position`` in the group and its number of ``leaves``.

    Sorting by ranges also splits a group that holds most rows; only counts per range are added up in one place.
    """
    order = ["group", "id", "leaf"]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    ranges = ranged.groupBy("group", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("range")) - F.col("n")
    starts = stored(ranges.select("group", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("leaves")))
    return (ranged.join(sized(starts), ["group", "range"])
            .select("group", "id", "leaf", "kept", "leaves", (F.col("at") + F.col("shift")).alias("position")))


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [hashlib.sha256("".join(nodes[k : k + fanout]).encode()).hexdigest() for k in range(0, len(nodes), fanout)]


def _swapped(nodes: DataFrame, turn: int, fanout: int) -> DataFrame:
    """One round of the exchange: every block of a group with more levels left meets its partners."""
    step = fanout**turn
    digit = (F.floor(F.col("block") / step) % fanout).cast("int")
    partners = F.when(F.col("rounds") > turn, F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda k: F.col("block") + (k - digit) * step))
    sent = nodes.withColumn("digit", digit).withColumn("to", F.explode(F.coalesce(partners, F.array("block"))))
    home = F.col("to") == F.col("block")
    met = sent.groupBy("group", F.col("to").alias("block"), "rounds").agg(
        F.array_sort(F.collect_list(F.struct("digit", "node"))).alias("met"),
        F.max(F.when(home, F.col("digit"))).alias("digit"), F.max(F.when(home, F.col("path"))).alias("path"))
    level = F.array_join(F.transform("met", lambda m: F.when(m.digit == F.col("digit"), F.lit(SELF)).otherwise(m.node)), "")
    below = F.array_join(F.col("met.node"), "")  # places past the end of the row of nodes are null and left out
    up = F.col("rounds") > turn
    return met.select("group", "block", "rounds",
                      F.when(up, F.when(below != "", F.sha2(below, 256))).otherwise(F.col("met")[0].node).alias("node"),
                      F.when(up, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"))


def _forest(leaves: DataFrame, fanout: int) -> DataFrame:
    """The blocks of every group's tree: ``group``, ``rows`` (its leaves), ``levels`` inside it, ``path`` above it, ``root``."""
    inner = 1
    while fanout ** (inner + 1) <= BLOCK_LEAVES:
        inner += 1
    size = fanout**inner

    @F.pandas_udf("string")
    def subtree_root(leaves: pd.Series, levels: pd.Series) -> pd.Series:
        roots = []
        for nodes, n in zip(leaves, levels):
            for _ in range(n):
                nodes = _parents(nodes, fanout)
            roots.append(nodes[0])
        return pd.Series(roots)

    blocks = stored(
        _numbered(leaves).groupBy("group", F.floor(F.col("position") / size).alias("block"), "leaves")
        .agg(F.array_sort(F.collect_list(F.struct("position", "leaf", "id", "kept"))).alias("rows"))
        .withColumn("levels", F.least(_levels(F.col("leaves"), fanout), F.lit(inner)))
        .withColumn("node", subtree_root("rows.leaf", "levels")))
    groups = stored(blocks.groupBy("group").agg(_levels(F.count("*"), fanout).alias("rounds")))
    rounds = groups.agg(F.max("rounds")).first()[0] or 0
    # Blocks without leaves fill the last subtree up, so that every block has all its partners.
    places = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.pow(F.lit(fanout), F.col("rounds")).cast("long") - 1)))
    nodes = (places.join(blocks.select("group", "block", "node"), ["group", "block"], "left")
             .select("group", "block", "rounds", "node", F.array().cast("array<string>").alias("path")))
    for turn in range(rounds):
        nodes = _swapped(nodes, turn, fanout)
    return blocks.select("group", "block", "rows", "levels").join(nodes.select("group", "block", "path", F.col("node").alias("root")), ["group", "block"])


def _proved(forest: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf: ``id``, ``kept``, ``leaf``, ``proof`` (with the block's path above it), ``root``."""
    kinds = forest.schema["rows"].dataType.elementType
    schema = f"id {kinds['id'].dataType.simpleString()}, kept {kinds['kept'].dataType.simpleString()}, leaf string, proof array<string>, root string"

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = batch.column("rows")[k].values
                levels, path = batch.column("levels")[k].as_py(), batch.column("path")[k].as_py()
                nodes = rows.field("leaf").to_pylist()
                table = np.empty((len(rows), levels + len(path)), object)
                for level in range(levels):
                    seen = ["".join([*nodes[j - j % fanout : j], SELF, *nodes[j + 1 : j - j % fanout + fanout]]) for j in range(len(nodes))]
                    table[:, level] = np.array(seen, object)[np.arange(len(rows)) // fanout**level]
                    nodes = _parents(nodes, fanout)
                table[:, levels:] = path
                ends = np.arange(len(rows) + 1, dtype=np.int32) * table.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [rows.field("id"), rows.field("kept"), rows.field("leaf"), pa.ListArray.from_arrays(ends, pa.array(table.ravel(), pa.string())),
                     pa.array([batch.column("root")[k].as_py()] * len(rows), pa.string())], ["id", "kept", "leaf", "proof", "root"])

    return forest.select("rows", "levels", "path", "root").mapInArrow(proofs, schema)


def manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang",
             keep: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """One row per row of ``docs``: id, the columns ``keep``, ``leaf``, ``proof``, ``subroot`` and ``root``.

    ``fields`` are hashed into the leaf in that order. Groups come in byte order, a null group first; within
    a group rows ascend by id (null first), rows with equal ids by leaf. A level of ``proof`` holds the
    siblings with ``*`` for the node itself. ``fanout`` is 2 to 36. An empty table has an empty manifest.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kept = F.struct(group.alias("group"), *(column.alias(name) for name, column in (keep or {}).items()))
    trees = stored(_forest(docs.select(group.alias("group"), F.col(id_col).alias("id"), leaf_hash(*map(F.col, fields)).alias("leaf"), kept.alias("kept")), fanout))
    subroots = trees.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("id"), F.col("root").alias("leaf"), F.struct(F.lit(0)).alias("kept"))
    top = stored(_proved(_forest(subroots, fanout), fanout).select(F.col("id").alias("group"), F.col("proof").alias("above"), F.col("root").alias("top")))
    rows = _proved(trees, fanout).join(sized(top), F.col("kept.group") == F.col("group"))
    return rows.select(F.col("id").alias(id_col), *(F.col("kept")[name].alias(name) for name in keep or {}), "leaf",
                       F.concat("proof", "above").alias("proof"), F.col("root").alias("subroot"), F.col("top").alias("root"))
