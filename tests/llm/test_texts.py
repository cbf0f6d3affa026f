"""Deduplication, token files, languages, secrets and SentencePiece on small rows, against plain versions."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import language, line_dedup, near_duplicates, pieces, secret_scan, token_files

DOCS = "doc_id long, text string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, None, "", "", "!!", "!!", "one two", "One, two.", "three"]
    for n in (30, 60, 200):
        base = words(rng, n)
        texts += [" ".join(base), " ".join(base)]
        for changes in (1, 2, 3, 5, 8):
            for _ in range(4):
                copy = list(base)
                for k in rng.sample(range(n), changes):
                    copy[k] = "changed"
                texts.append(" ".join(copy))
                base = copy if rng.random() < 0.3 else base  # drifting copies form chains
    sets = [None if t is None else {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := "".join(c if c.isalnum() else " " for c in t.lower()).split()) else set() for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(range(len(texts)), 2):
        x, y = sets[a], sets[b]
        if texts[a] is not None and texts[a] == texts[b] or x and y and len(x & y) >= 0.8 * len(x | y):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("id", F.lit("clash")).withColumn("band", F.lit(0))
    out = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in out} == {i: root(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {root(i) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeat_counts_do_not_part_equal_shingle_sets(spark):
    rng = random.Random(16)
    texts = []
    for _ in range(16):
        base, phrase = words(rng, 100), words(rng, 10)
        texts += [" ".join(base + phrase * times) for times in (50, 3)]
    out = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: r.class_id for r in out} == {i: i - i % 2 for i in range(32)}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(6)
    ids = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.integers(1, 6, 200).astype(float), rng.integers(1, 6, 200).astype(float)
    x, y = np.zeros(300), np.zeros(300)
    x[:200], y[100:] = a / a.sum(), b / b.sum()
    both = (x > 0) & (y > 0)
    expected = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    elements, text = np.concatenate([ids[:200], ids[100:]]), np.repeat([0, 1], 200)
    first, second = near_duplicates.signatures(elements, np.concatenate([a, b]), text, 2, 4000)
    agree = first == second
    assert abs(agree.mean() - expected) < 0.03


def test_repeated_passages_leave_their_first_copy(spark):
    rng = random.Random(7)
    line = lambda: " ".join(words(rng, 12))
    shared = [line() for _ in range(14)]
    texts = ["\n".join([*(line() for _ in range(k)), *shared, *(line() for _ in range(3))]) for k in range(5)]
    texts += ["\n".join(line() for _ in range(20)), None, "", "\n\n\n", shared[0], "\n".join(shared), "\r\n".join(shared[:3])]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("key", F.lit("clash")).withColumn("n_removed", F.lit(9))
    out = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert all("".join(line_dedup.chunks(t)) == t for t in texts if t)
    for i in (0, 5, 6, 7, 8, 9):
        assert (out[i].text, out[i].n_removed) == (texts[i], 0)
    for i in range(1, 5):
        assert out[i].n_removed and sum(x in out[i].text for x in shared) < 10
        own = [x for x in texts[i].split("\n") if x not in shared]
        assert all(x in out[i].text for x in own[1:-1])
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_go_between_differing_neighbours(spark):
    rng = random.Random(17)
    line = lambda n=12: " ".join(words(rng, n))
    passages = [[line(60)], [line(20), line(30)], [line(25), "", line(25)], [line(10), line(10), line(30)]]
    texts = ["\n".join(x for p in passages for x in [line(), *p, line()]) for _ in range(12)]
    texts += ["\n".join(["again", "again", "again", line()]), "\n".join([line(), passages[1][0], line()])]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    out = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    shared = {x for p in passages for x in p if x}
    assert out[0].text == texts[0]
    for i in range(1, 12):
        assert out[i].text.split("\n") == [x for x in texts[i].split("\n") if x and x not in shared]
        assert out[i].n_removed == 4
    assert all((out[i].text, out[i].n_removed) == (texts[i], 0) for i in (12, 13))


def test_repeated_passages_match_a_plain_scan(spark):
    rng = random.Random(19)
    pool = [" ".join(words(rng, rng.choice([1, 3, 12, 30, 55]))) for _ in range(40)] + ["else:", "    return 0", ""]
    texts = []
    for _ in range(60):
        lines = [rng.choice(pool) if rng.random() < 0.5 else " ".join(words(rng, 9)) for _ in range(rng.randint(1, 12))]
        start = rng.randint(0, 30)
        texts.append("\n".join(lines + pool[start : start + rng.randint(0, 6)] + lines[:1]))
    seen, expected = {}, []
    pieces_of = []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        worded = [k for k, x in enumerate(lines) if x.strip()]
        spans = [(k, k + 1) for k in worded if len(lines[k].split()) >= 50] + [(a, b + 1) for a, b in zip(worded, worded[1:])]
        pieces_of.append((lines, [(a, b, "\n".join(lines[a:b])) for a, b in spans]))
        for a, b, piece in sorted(pieces_of[-1][1]):
            seen.setdefault(piece, (i, a, b))
    for i, (lines, spans) in enumerate(pieces_of):
        repeated = {k for a, b, piece in spans if seen[piece][:2] != (i, a) and (seen[piece][0] != i or a >= seen[piece][2]) for k in range(a, b)}
        out, k = [], 0
        while k < len(lines):
            end = k
            while end < len(lines) and (end in repeated or end > k and not lines[end].strip() and repeated & set(range(end, next((m for m in range(end, len(lines)) if lines[m].strip()), end) + 1))):
                end += 1
            if sum(len(x.split()) for x in lines[k:end]) < 50:
                end = max(end, k + 1)
                out += lines[k:end]
            k = end
        expected.append("".join(out).replace(" ", ""))
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], DOCS).repartition(4)
    found = {r.doc_id or 0: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert [found[i].replace("\n", "").replace(" ", "") for i in range(60)] == expected
    assert sum(len(found[i]) < len(t) for i, t in enumerate(texts)) > 10


def test_common_code_lines_stay(spark):
    code = "def f{0}(x):\n    y = x + {0}\n    if y:\n        return {0}\n    else:\n        return 0\n"
    docs = spark.createDataFrame([(i, code.format(i)) for i in range(8)], DOCS)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()} == {i: code.format(i) for i in range(8)}


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(8)
    for n in (0, 1, 8, 513, 3000):
        values = rng.integers(0, 70_000 if n == 513 else 60, n)
        matrix = token_files.WaveletMatrix.build(values)
        assert (matrix.values() == values).all() and [matrix[i] for i in range(0, n, 41)] == values[::41].tolist()
        for v in {*values[:5].tolist(), 61, 2**20}:
            places = np.flatnonzero(values == v)
            assert matrix.rank(v) == len(places) and matrix.rank(v, n // 2) == (places < n // 2).sum()
            assert [matrix.select(v, k) for k in range(len(places))] == places.tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 50)
    texts = ["Ça va? L'ÉTÉ's foo.bar, x\ty\nz  end.", None, "", "ΑΣ ΣΑΣ. İ 12.5 don't 漢字 ẞ e\u0301", "word " * 300, "a<|endoftext|>b \x1c c", *(" ".join(words(random.Random(9), 30)) for _ in range(20))]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)][::-1], DOCS).withColumn("id", F.lit("clash"))
    folder = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(docs, folder, path, end_id=1)
    tokenizer, start, expected, every = Tokenizer.from_file(path), 0, [], []
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, every = start + len(ids), every + ids
    assert sorted(tuple(r) for r in token_files.read_token_files(spark, folder).collect()) == expected
    assert sum(r.n for r in token_files.token_counts(spark, folder, every[0]).collect()) == every.count(every[0])
    token_files.write_token_files(docs.limit(0), folder + "-none", path, end_id=1)
    assert token_files.read_token_files(spark, folder + "-none").count() == 0


LETTERS = {"aa": "abcde", "bb": "cdefgh", "gr": "αβγδε"}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(words(rng, 30, LETTERS[k])), k) for i in range(120) for k in [("aa", "bb", "gr")[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "no label", None)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    mixed = [" ".join(words(rng, 25, LETTERS[k])) for k in ("aa", "gr", "bb")]
    texts = [(f" ".join(words(rng, 20, LETTERS[k])), k) for k in LETTERS for _ in range(10)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    test = spark.createDataFrame([(t, k) for t, k in texts] + [(" ".join(mixed), "mixed")], "text string, lang_pred string")
    out = language.label_languages(test, model, [F.col("text"), F.col("lang_pred").alias("want")]).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in out if r.want != "mixed")
    spans = next(r.spans for r in out if r.want == "mixed")
    assert [s.lang for s in spans] == ["aa", "gr", "bb"] and " ".join(mixed)[spans[1].start : spans[1].end] == mixed[1]
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.label_languages(test, nothing, []).collect()} == {"und"}


def test_rare_languages_are_learned_beside_large_ones(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCS", 60)
    rng = random.Random(18)
    rows = [(i, "abc bcd", "aa") for i in range(3000)] + [(5000 + i, " ".join(words(rng, 9, LETTERS["gr"])), "gr") for i in range(5)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model["langs"] == ["aa", "gr"]
    assert language.even_share({"a": 1000, "b": 10, "c": 100}, 210) == {"b": 1.0, "c": 1.0, "a": 0.1}


@pytest.mark.parametrize("seed", range(20))
def test_best_path_matches_all_paths(seed):
    from itertools import product

    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 3, (7, 3))
    value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 4.0 * sum(a != b for a, b in zip(path, path[1:]))
    assert value(language.best_path(scores, 4.0)) == pytest.approx(max(map(value, product(range(3), repeat=7))))


def test_two_stretches_can_share_one_switch():
    assert language.best_path(np.array([[10.0, 0, -20], [-20, 0, 10]]), 12.0).tolist() == [0, 2]


def test_forest_tells_secrets_from_look_alikes(spark):
    # All values here are made up for the test.
    rng = random.Random(11)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))

    def finding(i):
        kind = i % 4
        before, value = [("the password=", hexes(18)), ("use token: ", hexes(32)), ("at commit ", hexes(40)), ("on day ", f"2024-01-{10 + i % 20}")][kind]
        return before, value, " and so on", "src/config", kind < 2

    schema = "before string, value string, after string, path string, is_secret boolean"
    dictionary = frozenset(["the", "password", "use", "token", "commit", "day", "and"])
    model = secret_scan.train(spark.createDataFrame([finding(i) for i in range(400)] + [(None, None, None, None, True)], schema), dictionary)
    held_out = [finding(i) for i in range(80)]
    texts = [(i, f"Some {b}{v}{a}", p) for i, (b, v, a, p, _) in enumerate(held_out)] + [(900, None, None), (901, "", "x"), (902, "plain words only", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    out = secret_scan.scan(docs, model, dictionary, [F.col("doc_id")]).collect()
    right = sum(r.is_secret == held_out[r.doc_id][4] for r in out)
    assert len(out) == 80 and right >= 76
    assert all(texts[r.doc_id][1][r.start : r.end] == held_out[r.doc_id][1] for r in out)


def test_without_labels_of_both_kinds_every_candidate_counts(spark):
    # The value is made up for the test.
    schema = "before string, value string, after string, path string, is_secret boolean"
    docs = spark.createDataFrame([(1, "key=abcdef123456", "x"), (2, None, None)], "doc_id long, text string, source string")
    for rows in ([], [("a", "b12345678", "c", "d", True)]):
        model = secret_scan.train(spark.createDataFrame(rows, schema), frozenset())
        assert [(r.doc_id, r.is_secret) for r in secret_scan.scan(docs, model, frozenset(), [F.col("doc_id")]).collect()] == [(1, True)]
    assert secret_scan.common_words(docs.limit(0)) == frozenset()


def test_pieces_equal_the_library_and_round_trip(spark):
    model = pieces.default_model()
    transducer = pieces.PieceTransducer(model)
    rng, pool = random.Random(12), list(transducer.ids)
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(1, 8))) for _ in range(1500)]
    texts += ["".join(rng.choice("ab cdeéü  \n\t▁漢字☃🎉.,!1230THEthe") for _ in range(30)) for _ in range(500)] + [" " * 37, "a" * 3000, "\x00\r\n"]
    # Long runs without a space: digits, as in base64, Chinese, Thai, one rare symbol.
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts += ["".join(rng.choice(letters) for _ in range(5000)) for letters in ("0123456789", base64, "漢字仮名交文章中国人", "กขคงจฉชซ", "☃")]
    for text in texts:
        ids = transducer.encode(text)
        assert ids.tolist() == transducer.processor.encode(text), text
        assert transducer.decode(ids) == transducer.processor.decode(ids.tolist())
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "Hello  wörld\n")], DOCS).withColumn("id", F.lit(0))
    out = sorted((r.doc_id, r.token_ids, r.n_tokens, r.restored) for r in pieces.encode_documents(docs, model).where("doc_id > 1").collect())
    assert out == [(2, [], 0, True), (3, transducer.processor.encode("Hello  wörld\n"), len(transducer.processor.encode("Hello  wörld\n")), True)]
    assert pieces.encode_documents(docs, model).where("token_ids is null").count() == 2


def test_a_word_that_is_one_piece_needs_no_border_tests():
    transducer = pieces.PieceTransducer(pieces.default_model())
    assert transducer.shortest_path("▁international") == ["▁international"]
    assert not transducer.follows


def test_the_words_met_first_stay_when_others_have_to_go(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 20)
    monkeypatch.setattr(pieces, "KEPT_WORDS", 5)
    transducer = pieces.PieceTransducer(pieces.default_model())
    text = " ".join(f"word{'abcdefghij'[k % 10] * (k // 10 + 1)}" for k in range(100))
    transducer.encode("the first words that come")
    first = list(transducer)[:5]
    assert transducer.encode(text).tolist() == transducer.processor.encode(text)
    assert list(transducer)[:5] == first and len(transducer) <= 21
