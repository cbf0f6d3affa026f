"""The dataset manifest against a plain tree built in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tradeflow.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf its siblings' text level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            start = at - at % fanout
            proofs[i].append("".join(nodes[start:at] + nodes[at + 1 : start + fanout]))
        nodes, places = [digest("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)], [at // fanout for at in places]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_every_proof_matches_a_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", 5)
    sizes = {None: 1, "": 2, "de": 23, "en": 70, "fr": 17, "ée": 4}
    rows = [(k * 7 % 1000 + 1000 * g, lang, None if k % 5 == 0 else f"text {k} ü") for g, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("clash")).withColumn("group", F.lit(1))
    found = merkle.manifest(docs.repartition(5), ["doc_id", "lang", "text"], keep={"kept_text": F.col("text")}, fanout=fanout)
    found = {r.doc_id: r for r in found.withColumn("proof_sha256", merkle.proof_digest(F.col("proof")))
             .withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)
    trees = {}
    for lang in sizes:
        members = sorted(r for r in rows if r[1] == lang)
        trees[lang] = members, *tree([leaf(*r) for r in members], fanout)
    root, above = tree([trees[lang][1] for lang in sizes], fanout)
    for (members, subroot, proofs), upper in zip(trees.values(), above):
        for member, proof in zip(members, proofs):
            row = found[member[0]]
            assert (row.leaf, row.subroot, row.root, row.folded) == (leaf(*member), subroot, root, root)
            assert row.proof_sha256 == digest("".join(proof + upper)) and row.kept_text == member[2]


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (None, None, None)], "doc_id long, lang string, text string")
    rows = merkle.manifest(docs, ["text"])
    wrong = rows.where(merkle.folded(merkle.leaf_hash(F.lit("z")), F.col("proof")) == F.col("root"))
    assert rows.count() == 4 and wrong.count() == 0
    assert merkle.manifest(docs.limit(0), ["text"]).count() == 0
    alone = merkle.manifest(docs.limit(1), ["text"]).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
