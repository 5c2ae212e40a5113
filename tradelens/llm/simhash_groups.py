"""Near-duplicate texts by SimHash fingerprints.

Fingerprints that differ in few bits are found through anchors: the codewords of
a covering code, so that every 64-bit pattern has one nearest anchor. Two linked
fingerprints have a pattern halfway between them; both are sent to the anchor of
every pattern within half the distance, meet at the halfway pattern's anchor, and
are compared there. No linked pair is missed, and a fingerprint takes about 20
rows whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.storage import written

SEED = 42
# The covering code: two binary Golay codes of 23 bits (every pattern is within three bits
# of one codeword) and a Hamming code of 15 bits (within one bit), side by side.
PARTS = ((23, 0b101011100011, 3), (23, 0b101011100011, 3), (15, 0b10011, 1))  # bits, generator, radius
CODED_BITS = 61


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of a whole text.

    A-Z become lower case, words are split at ASCII white space, and every run of
    ``words`` words (repeats included; a shorter text is one run) is hashed with XXH64.
    A bit is set if more than half the hashes have it. A text without words gives 0.
    """
    import xxhash
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    n, counts = len(parts) - words + 1, np.zeros(64, np.int64)
    for a in range(0, n, 1 << 16):
        block = parts[a:a + (1 << 16) + words - 1]
        runs = map(b" ".join, zip(*(block[i:] for i in range(words))))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, runs, repeat(SEED))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (a signed 64-bit number) of every row; null text is empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(x.as_py() or "", words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(codes, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        rows, "doc_id long, text_hash long, fingerprint long")


def _remainders(patterns: np.ndarray, bits: int, generator: int) -> np.ndarray:
    """Remainder of each pattern, as a polynomial over two elements, by the generator."""
    patterns, degree = patterns.copy(), generator.bit_length() - 1
    for i in range(bits - 1, degree - 1, -1):
        patterns ^= np.where(patterns >> np.uint64(i) & np.uint64(1), np.uint64(generator << (i - degree)), np.uint64(0))
    return patterns


@lru_cache(maxsize=None)
def _corrections(bits: int, generator: int, radius: int) -> np.ndarray:
    """By remainder: the bits to flip to reach the nearest codeword."""
    flips = np.array([sum(1 << i for i in c) for k in range(radius + 1) for c in combinations(range(bits), k)], np.uint64)
    table = np.zeros(1 << (generator.bit_length() - 1), np.uint64)
    table[_remainders(flips, bits, generator)] = flips
    return table


def nearest_anchor(patterns: np.ndarray) -> np.ndarray:
    """The anchor of each 64-bit pattern; the topmost bits, which no code covers, are dropped."""
    out, at = np.zeros_like(patterns), 0
    for bits, generator, radius in PARTS:
        part = patterns >> np.uint64(at) & np.uint64((1 << bits) - 1)
        part = part ^ _corrections(bits, generator, radius)[_remainders(part, bits, generator)]
        out |= part << np.uint64(at)
        at += bits
    return out


def anchors(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for each anchor at which a fingerprint is compared."""
    half = (max_bits + 1) // 2
    flips = np.array([sum(1 << i for i in c) for k in range(half + 1) for c in combinations(range(CODED_BITS), k)], np.uint64)
    near = np.sort(nearest_anchor(codes[:, None] ^ flips[None, :]), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]


def links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (src, dst) of different ``fingerprint`` values that differ in at most
    ``max_bits`` bits, each at least once. ``codes`` holds every value once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for a in range(0, len(own), 4096):
                part = own[a:a + 4096]
                row, anchor = anchors(part.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(part[row])], ["anchor", "code"])

    sent = codes.select("fingerprint").mapInArrow(rows, "anchor long, code long")
    a, b = sent.alias("a"), sent.alias("b")
    near = F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= max_bits
    return a.join(b, (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.code") < F.col("b.code")) & near).select(
        F.col("a.code").alias("src"), F.col("b.code").alias("dst"))


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """doc_id, text_hash, fingerprint and component_id of every row."""
    own = written(fingerprints(docs, words), "fingerprints")
    codes = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    groups = connected_components(links(codes, max_bits))
    member = written(codes.join(groups, codes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-members")
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return own.join(written(member.join(smallest, "component").select("fingerprint", "component", "component_id"),
                            "fingerprint-groups"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links reach, the row's own included
    (null only if the whole group has none).
    """
    return _grouped(docs, words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest doc_id."""
    first = _grouped(docs, words, max_bits).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first"))
    stay = first.select(F.coalesce("first.doc_id", F.lit(0)).alias("id"), F.col("first.text_hash").alias("hash"))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    return keyed.join(stay, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
