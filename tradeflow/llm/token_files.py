"""Token ids packed into shard files that answer questions without being unpacked.

Documents are encoded in ascending id order and their ids, each document closed by an end id, are cut
into shards. A shard is one compressed Parquet file with one row: the ids as a wavelet matrix (one
plane of bits per bit of an id, with the ones before each block counted) and the documents' ends.
Counting a token, finding its occurrences and reading single tokens need only a few bits per plane.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.common import read, sized
from tradeflow.session import work_dir

SHARD_TOKENS = 2_000_000
BLOCK = 512
CACHED_WORDS = 600_000
SHARD_SCHEMA = ("partition int, piece int, n_tokens long, zeros array<long>, planes array<binary>, ranks array<binary>, "
                "doc_ids array<long>, ends array<long>")
# Words of these letters are one token group whatever stands around them.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WaveletMatrix:
    """A sequence of unsigned integers with access, rank and select in one step per bit plane."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        width = max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in reversed(range(width)):
            ones = (values & values.dtype.type(1 << level)).astype(bool)
            low = values[np.flatnonzero(~ones)]  # several times faster than the mask itself
            zeros.append(len(low))
            packed = np.packbits(ones, bitorder="little")
            planes.append(packed.tobytes())
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.uint32) if len(packed) else []
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            values = np.concatenate([low, values[np.flatnonzero(ones)]])
        return cls(len(values), zeros, planes, ranks)

    def _ones(self, level: int, i: int) -> int:
        """Set bits before position ``i`` of a plane."""
        block = i // BLOCK
        part = self.planes[level][block * BLOCK // 8 : i // 8 + 1]
        whole = int(np.bitwise_count(part[: i // 8 - block * BLOCK // 8]).sum())
        rest = int(part[-1] & ((1 << i % 8) - 1)).bit_count() if i % 8 else 0
        return int(self.ranks[level][block]) + whole + rest

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i // 8]) >> i % 8 & 1

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._ones(level, i)
            value, i = value << 1 | bit, zeros + ones if bit else i - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` before ``end`` lie after the last plane."""
        if value >> len(self.zeros):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, start), self._ones(level, end)
            if value >> len(self.zeros) - 1 - level & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (default: in all)."""
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def select(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``value``."""
        start, end = self._range(value, self.n)
        if not 0 <= k < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        at = start + k
        for level in reversed(range(len(self.zeros))):
            zeros, bit = self.zeros[level], value >> len(self.zeros) - 1 - level & 1
            wanted, low, high = at - zeros if bit else at, 0, self.n
            while low < high:  # the first prefix that holds more than ``wanted`` such bits
                middle = (low + high + 1) // 2
                ones = self._ones(level, middle)
                low, high = (middle, high) if (ones if bit else middle - ones) <= wanted else (low, middle - 1)
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~ones)] = out[: self.zeros[level]]
            before[np.flatnonzero(ones)] = out[self.zeros[level] :] | out.dtype.type(1 << len(self.zeros) - 1 - level)
            out = before
        return out


class WordIds(dict):
    """Ids of space-separated words as little-endian 32-bit bytes, each word encoded once.

    For tokenizers that split at white space and drop it, lower-case the text and map bytes to
    letters before merging. Plain words go straight to the merge model, others through all steps.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        to_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: to_letters.pre_tokenize_str(chr(c))[0][0] for c in [*range(0x61, 0x7B), *range(0xC0, 0x100)]}

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if PLAIN_WORD.fullmatch(word):
            lower = word.lower()
            if lower != word:
                ids = self[lower]
            else:
                letters = word if word.isascii() else word.translate(self.letters)
                ids = self._bytes([t.id for t in self.model.tokenize(letters)])
        elif word[-1:] in (".", ",") and PLAIN_WORD.fullmatch(word[:-1]):
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        return b"".join([self[w] for w in text.replace("\n", " ").split(" ")]) if text else b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document with the tokenizer file ``tokenizer`` and write the shard files to the new folder ``path``.

    Null and empty texts hold the end id alone. Rows with a null id come first; rows with the same id
    follow each other in text order. An empty table gives a folder without shards.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end, partition = WordIds(tokenizer), WordIds._bytes([end_id]), TaskContext.get().partitionId()
        piece, ids, doc_ids, ends, size = 0, [], [], [], 0

        def shard() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({
                "partition": [partition], "piece": [piece], "n_tokens": [matrix.n], "zeros": [matrix.zeros],
                "planes": [[p.tobytes() for p in matrix.planes]], "ranks": [[r.tobytes() for r in matrix.ranks]],
                "doc_ids": [doc_ids], "ends": [ends]})

        for batch in batches:
            for doc_id, text in zip(batch["id"].astype("object").where(batch["id"].notna(), None), batch["text"]):
                encoded = words.encode(text) + end
                size += len(encoded) // 4
                ids.append(encoded), doc_ids.append(doc_id), ends.append(size)
                if size >= SHARD_TOKENS:
                    yield shard()
                    piece, ids, doc_ids, ends, size = piece + 1, [], [], [], 0
        if ids:
            yield shard()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(F.col("id")).sortWithinPartitions("id", "text")
     .mapInPandas(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path))


def token_counts(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of one token id in each shard, with the position of the first: partition, piece, n, first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = WaveletMatrix(row.n_tokens, row.zeros, row.planes, row.ranks)
                n = matrix.rank(token)
                yield pd.DataFrame({"partition": [row.partition], "piece": [row.piece], "n": [n], "first": [matrix.select(token, 0) if n else -1]})

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInPandas(count, "partition int, piece int, n long, first long")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shard files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = memoryview(WaveletMatrix(row.n_tokens, row.zeros, row.planes, row.ranks).values().astype("<u4")).cast("B")
                ends = np.asarray(row.ends)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.before + starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends)]})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("partition", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("partition", "piece", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return (shards.join(sized(offsets), ["partition", "piece"])
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded, written to shard files and read back from them.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = work_dir(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents"), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path)
