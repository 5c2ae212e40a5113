"""Byte-level byte-pair encoding and decoding by a table of merge ranks.

The next merge comes from a queue with one bucket per rank. A two-level bitmap
marks the buckets in use, so the lowest rank is two find-first-set steps away
however long the piece is: a piece of n bytes takes about n steps, where
searching all pairs for each merge would take n squared.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.words import PartCodes, blocks, held_alone

# Pieces that are merged separately: contractions, then words, numbers and signs with the
# space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 8  # bits of a rank in the lower bitmap
MASK = (1 << LEAF) - 1
REMEMBERED = 400_000  # parts of texts whose ids a worker keeps


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(pieces: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Token ids of every piece, as little-endian unsigned 32-bit numbers: in each piece the
    pair of lowest rank is merged first, of equal ranks the leftmost.

    Pieces must not be empty. They lie behind each other in one linked list, so that they
    share one queue; the entry between two pieces has no successor and joins no pair.
    """
    if not pieces:
        return []
    data = b"\n".join(pieces) + b"\n"
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
    raw = np.frombuffer(data, np.uint8)
    single = np.full(256, -1, np.int32)
    for x in np.unique(raw).tolist():
        single[x] = ranks[bytes((x,))]
    codes, where = np.unique(raw[:-1].astype(np.int32) << 8 | raw[1:], return_inverse=True)
    first = np.append(np.array([ranks.get(bytes(divmod(x, 256)), -1) for x in codes.tolist()], np.int32)[where], np.int32(-1))
    first[ends] = first[ends - 1] = -1
    order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0):]
    used, starts = np.unique(first[order], return_index=True)
    # Positions by the rank of the pair that starts there; an entry is stale if ``pair`` differs.
    buckets = {rank: x.tolist() for rank, x in zip(used.tolist(), np.split(order, starts[1:]))}
    leaves: dict[int, int] = {}
    for rank in buckets:
        leaves[rank >> LEAF] = leaves.get(rank >> LEAF, 0) | 1 << (rank & MASK)
    top = sum(1 << high for high in leaves)

    steps = np.arange(1, len(data) + 1, dtype=np.int32)
    before = array("i", (steps - 2).tobytes())
    steps[ends] = -1
    after = array("i", steps.tobytes())
    pair = array("i", first.tobytes())
    ids = single[raw]
    ids[ends] = -1
    ids = array("i", ids.tobytes())
    rank_of = ranks.get
    while top:
        high = (top & -top).bit_length() - 1
        low = leaves[high]
        rank = lowest = high << LEAF | (low & -low).bit_length() - 1
        bucket = buckets[rank]
        while bucket and lowest == rank:  # a merge can make a pair of lower rank, which goes first
            i = heappop(bucket)
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[gone]
            after[i] = end
            before[end] = i
            ids[i] = rank
            ids[gone] = pair[gone] = -1
            left = before[i]
            for start, stop in ((i, after[end]), (left, end if after[left] >= 0 else -1)):
                new = rank_of(data[start:stop], -1) if stop >= 0 else -1
                pair[start] = new
                if new < 0:
                    continue
                if new in buckets:
                    heappush(buckets[new], start)
                else:
                    buckets[new] = [start]
                    leaves[new >> LEAF] = leaves.get(new >> LEAF, 0) | 1 << (new & MASK)
                    top |= 1 << (new >> LEAF)
                if new < lowest:
                    lowest = new
        if not bucket:
            del buckets[rank]
            leaves[high] ^= 1 << (rank & MASK)
            if not leaves[high]:
                top ^= 1 << high
    found = np.frombuffer(ids, np.int32)
    stops = (4 * np.cumsum(found >= 0)[ends]).tolist()
    joined = found[found >= 0].astype("<u4").tobytes()
    return [joined[a:b] for a, b in zip([0, *stops], stops)]


class BytePairs:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.codes = PartCodes(self._parts, limit=REMEMBERED)

    def _parts(self, parts: list[str]) -> list[bytes]:
        """Ids of every part: a piece that is a token stays whole, others are merged."""
        split = list(map(self.pieces, parts))
        ids = {x: self.ranks.get(x.encode()) for x in set(chain.from_iterable(split))}
        open_pieces = [x for x, rank in ids.items() if rank is None]
        ids = {x: rank.to_bytes(4, "little") for x, rank in ids.items() if rank is not None}
        for block in blocks(open_pieces, 500_000):
            ids.update(zip(block, merge([x.encode() for x in block], self.ranks)))
        return [b"".join(map(ids.__getitem__, x)) for x in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return self.codes.of(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@held_alone
def coder(rank_file: str) -> BytePairs:
    """One coder, with its memo, per worker process."""
    return BytePairs(read_ranks(rank_file))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` to every row: the ids of its whole ``text`` (null: none) as
    little-endian unsigned 32-bit numbers. An earlier column of that name is replaced."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        own = coder(rank_file)
        encoded = [pa.array(own.encode(block), pa.binary()) for block in blocks((t.as_py() or "" for t in texts), 1_000_000)]
        return pa.concat_arrays(encoded) if encoded else pa.array([], pa.binary())

    return docs.withColumn("token_ids", ids(F.col("text")))


def decode_ids(ids: Column | str, rank_file: str) -> Column:
    """The bytes that ``ids``, as made by ``encode_texts``, stand for."""
    @F.pandas_udf("binary")
    def decoded(codes):
        own = coder(rank_file)
        return codes.map(own.decode)

    return decoded(ids)


def coding_digest(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every ``text`` in one pass: doc_id, n_tokens, and the SHA-256 of
    the ids (little-endian unsigned 32-bit) and of the decoded bytes. Null counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(rank_file)
        for batch in batches:
            out = []
            for block in blocks(x.as_py() or "" for x in batch.column(1)):
                for ids in own.encode(block):
                    out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                hashlib.sha256(own.decode(ids)).hexdigest()))
            n, a, b = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
