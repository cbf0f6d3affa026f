"""Each stage of the corpus pipeline, and all of them, on small documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tradeflow.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(21)
    texts = {i: "\n".join(sentence(rng, 15) for _ in range(8)) for i in range(30)}
    passage, item = "\n".join(sentence(rng, 20) for _ in range(4)), sentence(rng, 40)
    texts[100] = texts[0].replace(texts[0].split()[50], "changed")  # a near copy
    texts[101] = texts[1]  # an exact copy
    texts[102], texts[103] = (f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 30)}" for _ in range(2))
    texts[104] = f"{sentence(rng, 50)} {item} {sentence(rng, 50)}"
    texts |= {105: "too short", 106: None, 107: "", 108: "#$% " * 40}
    path = work_dir(spark, "pipeline-test")
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else "web", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


# What each stage changes when it gets all documents: those that go, and those whose text gets shorter.
EFFECTS = {"quality rules": ({105, 106, 107, 108}, set()), "line dedup": ({101}, {100, 103}), "near duplicates": ({100, 101}, set()), "benchmark decontamination": ({104}, set())}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_takes_out_what_it_should(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, out = {r.doc_id: r for r in docs.collect()}, stage(spark, docs, folder)
    after = {r.doc_id: r for r in out.collect()}
    gone, shorter = EFFECTS[name]
    assert out.columns == docs.columns and before.keys() - after.keys() == gone
    assert {i for i, r in after.items() if r.text != before[i].text} == shorter
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in after.values())
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_texts_are_edited_once_also_where_some_are_dropped(spark, folder):
    out = corpus_pipeline.repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert out._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [") == 1


def test_the_whole_pipeline_gives_token_ids(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in out.where("n_tokens > 0 and restored").collect()} == {*range(30), 100, 102, 103}  # of 100 only the changed line is left
