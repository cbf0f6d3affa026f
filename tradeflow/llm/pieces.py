"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The model file gives the normaliser, the pieces with their scores and the byte fallback. Composed with
a word, the transducer has one arc per piece that fits at a position. For a unigram model an arc
weighs the piece's negative score. For a merge (BPE) model arcs weigh nothing, but a piece may follow
another only if no merge would have joined them across the border; the one path left is the encoding.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import read

SPACE = "▁"
CACHED_WORDS = 300_000
# Of these, so many stay when the others have to go.
KEPT_WORDS = 60_000
# Longer words hardly ever come again.
CACHED_LENGTH = 40
INSIDE = "inside"


class PieceTransducer(dict):
    """Encodes and decodes with one SentencePiece model; as a mapping, it holds the ids of words met so far."""

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        model = self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.ids = {p: i for i, p in enumerate(names) if not special(i)}
        self.scores = [model.get_score(i) for i in range(size)]
        self.worst = min(self.scores) - 10.0
        self.merges = _is_merge_model(self.ids, self.scores)
        # Every start of a piece (merge models) or end of one (unigram models), with the piece or its score where
        # it is a piece itself: a search for arcs can stop at the first text that is not among them.
        self.heads: dict[str, str] = {}
        self.tails: dict[str, float | str] = {}
        if self.merges:
            self.heads = {p[:k]: "" for p in self.ids for k in range(2, len(p))} | {p: p for p in self.ids}
        else:
            self.tails = {p[k:]: INSIDE for p in self.ids for k in range(1, len(p))}
            self.tails.update((p, self.scores[i]) for p, i in self.ids.items())
        self.pairs = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.output = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else
                       " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        # No piece holds a line break or a space mark after another character, so texts part there.
        inner = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.word = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", re.DOTALL)

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; none for single characters."""
        if piece not in self.parts:
            symbols = list(piece)
            while len(symbols) > 2:
                options = [(self.scores[self.ids[a + b]], -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.ids]
                if not options:
                    break
                k = -max(options)[1]
                symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            self.parts[piece] = (symbols[0], symbols[1]) if len(symbols) == 2 else None
        return self.parts[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends in these two pieces."""
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            known = self.follows[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: str, right: str) -> bool:
        # Undo the merges next to the border, latest first. At each moment the two pieces that touch
        # must not have a merge that comes before the one that was just undone.
        rank = lambda piece: self.scores[self.ids[piece]] if piece in self.ids and len(piece) > 1 else float("inf")
        undone, from_left = -float("inf"), True
        while True:
            joined = self.ids.get(left + right)
            if joined is not None:
                score = self.scores[joined]
                # Of equal scores the leftmost merge comes first.
                if score > undone or score == undone and not from_left:
                    return False
            a, b = rank(left), rank(right)
            if a == b == float("inf"):
                return True
            if a < b:
                parts, undone, from_left = self.last_merge(left), a, True
                if parts is None:
                    return True
                left = parts[1]
            else:
                parts, undone, from_left = self.last_merge(right), b, False
                if parts is None:
                    return True
                right = parts[0]

    def shortest_path(self, word: str) -> list[str]:
        """The pieces of the path of least weight; characters without a piece stand for themselves."""
        return self._only_path(word) if self.merges else self._lightest_path(word)

    def _only_path(self, word: str) -> list[str]:
        # Arcs are tried longest first. Only one path leads to each position, so a position that the end
        # can't be reached from is never tried again.
        heads, follows, size = self.heads, self.follows, len(word)
        path: list[str] = []
        untried: list[list[str]] = []
        dead: set[int] = set()
        start, before = 0, ""
        while start < size:
            if len(untried) == len(path):
                arcs, end = [word[start]], start + 2
                while end <= size and (piece := heads.get(word[start:end])) is not None:
                    if piece:
                        arcs.append(piece)
                    end += 1
                untried.append(arcs)
            arcs = untried[-1]
            while arcs:
                piece = arcs.pop()
                if start + len(piece) in dead:
                    continue
                fits = not path or follows.get((before, piece))
                if fits is None:
                    fits = self.may_follow(before, piece)
                if fits:
                    path.append(piece)
                    start += len(piece)
                    before = piece
                    break
            else:
                dead.add(start)
                untried.pop()
                start -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _lightest_path(self, word: str) -> list[str]:
        tails, worst = self.tails, self.worst
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for end in range(1, len(word) + 1):
            piece = word[end - 1 : end]
            start, found, known = end - 1, None, tails.get(piece, worst)
            known = worst if known is INSIDE else known
            while known is not None:
                if known is not INSIDE and (found is None or best[start][0] - known < found[0]):
                    found = (best[start][0] - known, start, piece)
                if start == 0:
                    break
                start -= 1
                piece = word[start:end]
                known = tails.get(piece)
            best.append(found)
        path, end = [], len(word)
        while end:
            _, start, piece = best[end]
            path.append(piece)
            end = start
        return path[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.forget()
        # The path parts wherever no piece reaches across, as before a full stop or between rare symbols.
        borders = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.pairs]
        if borders:
            ids = b"".join([self[word[a:b]] for a, b in zip([0, *borders], [*borders, len(word)])])
        else:
            ids = self._ids(word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Keep only the :data:`KEPT_WORDS` words met first, which are mostly the frequent ones."""
        kept = dict(islice(self.items(), KEPT_WORDS))
        self.clear()
        self.update(kept)

    def _ids(self, word: str) -> bytes:
        out = array("i")
        for piece in self.shortest_path(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode())
            else:
                out.append(self.unknown)
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join([self[w] for w in self.word.findall(self.processor.normalize(text))]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that the normaliser puts in front; broken bytes become U+FFFD."""
        output = self.output
        return b"".join([output[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def _is_merge_model(ids: dict[str, int], scores: list[float]) -> bool:
    """Merge models score pieces by whole-numbered rank, unigram models by log-probability."""
    return all(float(scores[i]).is_integer() for i in ids.values())


@functools.lru_cache(maxsize=1)
def _transducer(model: str) -> PieceTransducer:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return PieceTransducer(model)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as token ids: id, ``token_ids``, ``n_tokens`` and ``restored``.

    ``restored`` says whether decoding the ids gives the text back. Null texts have null ids, 0 tokens
    and count as restored; empty texts have an empty list.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _transducer(model)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                texts = part.column(1).to_pylist()
                ids = [pieces.encode(t) if t else np.empty(0, np.int32) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()),
                                                 mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(np.diff(ends), pa.int32()),
                     pa.array([t is None or pieces.decode(i) == t.replace(SPACE, " ") for t, i in zip(texts, ids)])],
                    ["id", "token_ids", "n_tokens", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>, n_tokens int, restored boolean").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document encoded with the model file (default: ``piece_bpe_32k.model`` in TOKENIZER_DIR)."""
    return encode_documents(read(spark, data_dir, "documents"), model or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
