"""Token-id files: every document's token ids, one after the other, with the
document boundaries as an Elias-Fano sequence.

A corpus becomes a folder of shards in ascending ``doc_id`` order and a
``shards`` table that lists them. A shard is, in this order:

- ids: little-endian, 2 bytes each where the vocabulary allows it, else 4
- boundaries: where each document ends in the ids (Elias-Fano)
- doc_ids: ascending, less the smallest (Elias-Fano); null ids come first and are only counted
- a JSON footer, its length (8 bytes) and the magic bytes ``TIDS``

Boundaries take about 2 + log2(mean document length) bits per document, and
``select`` finds any of them without a table of offsets.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.words import PartCodes, blocks

MAGIC = b"TIDS"
SAMPLE = 256  # one position in so many set bits is kept for select()
SHARDS_DDL = "shard int, path string, n_docs long, n_ids long"


class EliasFano:
    """A non-decreasing sequence of whole numbers from 0, in near-minimal space.

    Each number's low bits are stored as they are; the high bits are a bitmap in
    which the i-th set bit, less i, is the high part of the i-th number.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[SAMPLE - 1::SAMPLE]])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        bits = np.zeros(n + (top >> low_bits) + 1, np.uint8)
        bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(bits, bitorder="little"))

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8:(b + 7) // 8], bitorder="little")[a % 8:][:b - a]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number: find the block of the bitmap that holds the i-th set bit, then the bit."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        part = self.high[block * SAMPLE:(block + 1) * SAMPLE]
        bit = np.flatnonzero(np.unpackbits(part, bitorder="little"))[i - self.before[block]]
        return ((block * SAMPLE * 8 + int(bit) - i) << self.low_bits) | int(self._low(i, i + 1)[0])

    def slice(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` to ``last - 1``."""
        if last <= first:
            return np.zeros(0, np.int64)
        a = int(np.searchsorted(self.before, first, "right")) - 1
        b = int(np.searchsorted(self.before, last - 1, "right"))
        ones = np.flatnonzero(np.unpackbits(self.high[a * SAMPLE:b * SAMPLE], bitorder="little"))
        ones = ones[first - self.before[a]:last - self.before[a]] + a * SAMPLE * 8
        return ((ones - np.arange(first, last)) << self.low_bits) | self._low(first, last)

    def dump(self) -> tuple[dict, bytes]:
        return ({"n": self.n, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)},
                self.low.tobytes() + self.high.tobytes())

    @classmethod
    def load(cls, head: dict, data: bytes) -> EliasFano:
        data = np.frombuffer(data, np.uint8)
        return cls(head["n"], head["low_bits"], data[:head["low"]], data[head["low"]:head["low"] + head["high"]])


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path`` (a plain path or a URI) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class ShardReader:
    """Random access to one shard's documents."""

    def __init__(self, path: str):
        store, place = filesystem(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        n = int.from_bytes(tail[:8], "little")
        self.head = json.loads(self.file.read_at(n, size - 12 - n))
        self.n_docs, self.dtype = self.head["n_docs"], np.dtype(f"<u{self.head['width']}")
        at = self.head["n_ids"] * self.dtype.itemsize
        both = []
        for part in (self.head["ends"], self.head["doc_ids"]):
            length = part["low"] + part["high"]
            both.append(EliasFano.load(part, self.file.read_at(length, at)))
            at += length
        self.ends, self.ids = both

    def start(self, i: int) -> int:
        return self.ends.select(i - 1) if i else 0

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document."""
        return self._tokens(self.start(i), self.ends.select(i))

    def _tokens(self, a: int, b: int) -> np.ndarray:
        w = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((b - a) * w, a * w), self.dtype)

    def runs(self, tokens: int = 4_000_000) -> Iterator[tuple[list, int, np.ndarray, np.ndarray]]:
        """(doc_ids, first start, ends, ids) of consecutive documents, about ``tokens`` ids at a time."""
        i, nulls = 0, self.head["null_ids"]
        while i < self.n_docs:
            j = min(self.n_docs, i + 4096)
            start, ends = self.start(i), self.ends.slice(i, j)
            ends = ends[:max(1, int(np.searchsorted(ends, start + tokens, "right")))]
            j = i + len(ends)
            known = self.ids.slice(max(0, i - nulls), max(0, j - nulls)) + self.head["first_id"]
            yield [None] * (j - i - len(known)) + known.tolist(), start, ends, self._tokens(start, int(ends[-1]))
            i = j


@lru_cache(maxsize=2)
def text_codes(tokenizer_file: str) -> tuple[PartCodes, int]:
    """Token ids of texts as little-endian 32-bit numbers, by the tokenizers
    library, and the vocabulary's size. One memo per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    spec = json.loads(tokenizer.to_str())
    step = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or step.get("type") != "ByteLevel" or step.get("add_prefix_space") or not step.get("use_regex", True):
        raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
    size = tokenizer.get_vocab_size()
    # A byte-level token has one character for each byte.
    length = np.array([len(tokenizer.id_to_token(i) or "") for i in range(size)])

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(parts: list[str]) -> list[bytes]:
        # Space-led parts that end in a visible character are encoded in one string
        # and told apart by their lengths; the library's cost per call is high.
        out = {}
        joint = [x for x in parts if x[:1] == " " and not x[-1].isspace()]
        groups = [joint[i:i + 500] for i in range(0, len(joint), 500)]
        for group, got in zip(groups, ids(["".join(g) for g in groups])):
            ends = np.searchsorted(np.cumsum(length[got]), np.cumsum([len(x.encode()) for x in group])) + 1
            data, a = got.tobytes(), 0
            for part, b in zip(group, (ends * 4).tolist()):
                out[part] = data[a:b]
                a = b
        rest = [x for x in parts if x not in out]
        out.update(zip(rest, (x.tobytes() for x in ids(rest))))
        return [out[x] for x in parts]

    return PartCodes(encode), size


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` of every row (null: empty), append ``end_id``, and write shards
    under ``folder`` in ascending ``doc_id`` order (nulls first; rows that repeat an id
    stay, one after the other). Returns the ``shards`` table: shard, path, n_docs, n_ids.

    Each attempt of a task writes a file of its own, and the table lists those of the
    attempts that Spark committed: files of lost or repeated tasks are never read.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, size = text_codes(tokenizer_file)
        kind = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], kind).tobytes()
        doc_ids, lengths, file = [], [], None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex}.tids"
        store, place = filesystem(path)
        for batch in batches:
            if file is None:
                store.create_dir(os.path.dirname(place))
                file = store.open_output_stream(place)
            doc_ids += batch.column(0).to_pylist()
            for block in blocks(x.as_py() or "" for x in batch.column(1)):
                for code in codes.of(block):
                    file.write(np.frombuffer(code, "<u4").astype(kind).tobytes() + end)
                    lengths.append(len(code) // 4 + 1)
        if file is None:
            return
        known = np.array([x for x in doc_ids if x is not None], np.int64)
        first = int(known[0]) if len(known) else 0
        ends, ends_data = EliasFano.of(np.cumsum(lengths)).dump()
        ids, ids_data = EliasFano.of(known - first).dump()
        foot = json.dumps({"width": kind.itemsize, "n_docs": len(lengths), "n_ids": int(sum(lengths)), "ends": ends,
                           "doc_ids": ids, "first_id": first, "null_ids": len(doc_ids) - len(known)}).encode()
        file.write(ends_data + ids_data + foot + len(foot).to_bytes(8, "little") + MAGIC)
        file.close()
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "path": [path], "n_docs": [len(lengths)], "n_ids": [int(sum(lengths))]})

    # The text's hash deals a much repeated doc_id to several shards.
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id"))
    table = f"{folder}/shards"
    ordered.mapInArrow(shards, SHARDS_DDL).write.parquet(table)
    return docs.sparkSession.read.schema(SHARDS_DDL).parquet(table)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files under ``folder``: doc_id, start (ids of all
    documents before it), n_tokens (with the end id) and ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for doc_ids, start, ends, ids in ShardReader(path).runs():
                    cuts = np.concatenate([[0], ends - start])
                    data = memoryview(ids.astype("<u4").tobytes())
                    crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(base + start + cuts[:-1], pa.int64()),
                         pa.array(np.diff(cuts), pa.int64()), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARDS_DDL).parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    based = shards.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return (based.repartition(F.col("path"))
            .mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long"))
