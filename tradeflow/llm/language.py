"""Language identification of mixed-language text.

Every word gets a score per language from letter triples; scripts rule languages out beforehand. The
best sequence of languages over the words, where each switch costs a penalty, labels the text's spans.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import read

# Bounds of what is learned: documents read for it, and letter triples kept (the most frequent).
TRAINING_DOCS = 20_000
TRIPLES = 60_000
SWITCH_PENALTY = 12.0
CACHED_WORDS = 400_000
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")

# First code point of each script's range, in order; letters between belong to the range before them.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"),
]
_STARTS = [start for start, _ in SCRIPT_STARTS]


def script(letter: str) -> str:
    return SCRIPT_STARTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def triples(word: str) -> list[str]:
    padded = f" {word.lower()} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def even_share(sizes: dict[str, int], total: int) -> dict[str, float]:
    """The share to take of each group so that about ``total`` rows are taken: small groups whole, the others evenly."""
    shares, left = {}, total
    for k, (name, n) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        shares[name] = min(1.0, left / (len(sizes) - k) / n)
        left -= n * shares[name]
    return shares


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict:
    """A model from rows with a text and a language; other rows are skipped.

    At most about :data:`TRAINING_DOCS` rows are read, chosen by a hash of id and text. Each language has
    its own share of them, so a rare one is learned from all its rows.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    shares = even_share({r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}, TRAINING_DOCS)
    if shares:
        share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
        rows = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(2**40)) < share * 2**40)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words.update((lang, w) for w in WORD.findall(text))
        found: Counter = Counter()
        for (lang, word), n in words.items():
            found[lang, script(word[0]), ""] += n
            for t in triples(word):
                found[lang, "", t] += n
        yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "script", "triple", "n"])

    counts = rows.mapInPandas(count, "lang string, script string, triple string, n long").groupBy("lang", "script", "triple").agg(F.sum("n").alias("n"))
    scripts = counts.where("triple = ''").collect()
    langs = sorted({r.lang for r in scripts})
    top = (counts.where("triple <> ''").groupBy("triple").pivot("lang", langs).agg(F.sum("n")).fillna(0)
           .orderBy(F.desc(sum((F.col(f"`{x}`") for x in langs), F.lit(0))), "triple").limit(TRIPLES).collect()) if langs else []
    table = np.array([list(r)[1:] for r in top], float).reshape(len(top), len(langs)) + 0.5
    logs = np.log(table / table.sum(axis=0))
    total = Counter()
    for r in scripts:
        total[r.lang] += r.n
    return {
        "langs": langs, "triples": {r.triple: tuple(row) for r, row in zip(top, logs.tolist())},
        # A language is a candidate for the scripts of at least a hundredth of its words.
        "scripts": {s: [any(r.lang == x and r.script == s and 100 * r.n >= total[x] for r in scripts) for x in langs] for s in {r.script for r in scripts}},
        "common": int(np.argmax([total[x] for x in langs])) if langs else 0,
    }


class WordScores(dict):
    """Row of each word in a growing table of scores per language (log-likelihoods less their mean)."""

    def __init__(self, model: dict):
        super().__init__()
        self.model, self.letters = model, []
        self.table = np.zeros((1024, len(model["langs"])))

    def __missing__(self, word: str) -> int:
        k = len(self.model["langs"])
        found = [self.model["triples"][t] for t in triples(word) if t in self.model["triples"]]
        score = [math.fsum(column) for column in zip(*found)] if found else [0.0] * k
        allowed = self.model["scripts"].get(script(word[0]), [])
        if any(allowed):
            lowest = min(score) - SWITCH_PENALTY
            score = [s if ok else lowest for s, ok in zip(score, allowed)]
        middle = sum(score) / k
        row = self[word] = len(self.letters)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = [s - middle for s in score]
        self.letters.append(len(word))
        return row


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language index of each word that maximises the summed scores less ``penalty`` per switch.

    Equal sums prefer fewer switches, then the earlier language.
    """
    best = int(np.argmax(scores.sum(axis=0)))
    gains = np.cumsum(scores - scores[:, [best]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gains[:-1]]), axis=0)
    # Two stretches in other languages can share one switch, so each has to gain more than half of it.
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    value, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(value)), key=value.__getitem__)
        switched = value[top] - penalty
        back.append([i if v >= switched else top for i, v in enumerate(value)])
        value = [max(v, switched) + s for v, s in zip(value, row)]
    path = [max(range(len(value)), key=value.__getitem__)]
    for previous in reversed(back):
        path.append(previous[path[-1]])
    return np.array(path[::-1])


def label_languages(docs: DataFrame, model: dict, keep: list[Column], text_col: str = "text") -> DataFrame:
    """``keep`` plus ``lang_pred``, ``score`` and ``spans`` for every document.

    ``spans`` lists (start, end, lang) by character position, covering the words; ``lang_pred`` is the
    language of most letters and ``score`` its share of them. Texts that are null or have no letter,
    and all texts under a model that learned nothing, get ``und``, 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by TRIPLES

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        words, langs = WordScores(model), model["langs"]
        for texts in batches:
            out = []
            for text in texts:
                found = WORD.findall(text) if text and langs else []
                if not found:
                    out.append((UNKNOWN, 0.0, []))
                    continue
                if len(words) > CACHED_WORDS:
                    words = WordScores(model)
                at = [words[w] for w in found]
                path = best_path(words.table[at])
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                if len(cuts) == 2:
                    ends = [(text.index(found[0]), text.rindex(found[-1]) + len(found[-1]))]
                    top, share = int(path[0]), 1.0
                else:
                    places = [m.span() for m in WORD.finditer(text)]
                    ends = [(places[a][0], places[b - 1][1]) for a, b in zip(cuts, cuts[1:])]
                    letters = np.bincount(path, [words.letters[i] for i in at], len(langs))
                    top = int(np.argmax(letters))
                    share = float(letters[top] / letters.sum())
                out.append((langs[top], share, [{"start": a, "end": b, "lang": langs[path[k]]} for (a, b), k in zip(ends, cuts)]))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "spans"])

    labelled = F.pandas_udf(label, "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
    return docs.select(*keep, labelled(F.col(text_col)).alias("_label")).select("*", "_label.*").drop("_label")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return label_languages(docs, model, [F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out")])
