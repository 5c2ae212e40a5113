"""Packing of whole documents into as few token sequences of a fixed length as possible.

Documents are cut only where they are longer than a sequence. What is left to pack is dealt at random
to blocks of bounded size, and each block is packed by a grouping genetic algorithm on several islands.
A crossover takes whole well-filled sequences over from one packing into another, dissolves the sequences
there that hold the same documents, and packs the displaced documents anew by best fit. Between epochs,
each island's best packing migrates to the next island of its block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import written
from tradelens.llm.token_files import text_codes
from tradelens.llm.words import blocks

BLOCK = 1 << 16  # documents, about
ISLANDS, EPOCHS, GENERATIONS, PACKINGS = 3, 2, 12, 4
MOST_SLACK = 48  # tokens
PIECES_DDL = "doc_id long, piece int, start long, length long, ids binary"
ISLAND_DDL = "block long, island int, items binary, lengths binary, packings array<binary>"


def best_fit(lengths: list[int], capacity: int, slack: int) -> list[list[int]]:
    """Sequences (lists of places in ``lengths``), each begun with the longest document left.

    The next document is the longest that fits if at most ``slack`` tokens then stay free; otherwise
    two documents that fill the room together, if there are such. Bit i of ``here`` says that a document
    of i tokens is left, and bit capacity - i of ``mirror`` the same, so pairs are found in one step.
    """
    left: dict[int, list[int]] = {}
    for i, length in enumerate(lengths):
        left.setdefault(length, []).append(i)
    here = sum(1 << x for x in left)
    mirror = sum(1 << capacity - x for x in left)
    found = []
    while here:
        own, room, length = [], capacity, here.bit_length() - 1
        while True:
            same = left[length]
            own.append(same.pop())
            room -= length
            if not same:
                del left[length]
                here ^= 1 << length
                mirror ^= 1 << capacity - length
            fitting = here & (1 << room + 1) - 1
            if not fitting:
                break
            length = fitting.bit_length() - 1
            if room - length > slack:
                half = room + 1 >> 1
                pairs = (here & mirror >> capacity - room) >> half
                longer = half + (pairs & -pairs).bit_length() - 1
                if pairs and (2 * longer != room or len(left[longer]) > 1):
                    length = longer
        found.append(own)
    return found


def _numbered(found: list[list[int]], n: int) -> np.ndarray:
    """The sequence of each document."""
    out = np.zeros(n, np.int32)
    out[np.fromiter((i for own in found for i in own), np.int64, n)] = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return out


def cost(packing: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Less is better: the number of sequences, then how evenly they are filled."""
    used = np.bincount(packing, lengths)
    return len(used), -float(((used / capacity) ** 2).sum())


def crossed(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``one`` with about half of the full sequences of ``other`` in it. Sequences of ``one`` that hold the same
    documents are dissolved, as are those with room left; the displaced documents are packed by best fit."""
    used, brought = np.bincount(one, lengths), np.bincount(other, lengths)
    taken = (brought >= np.median(brought)) & (rng.random(len(brought)) < 0.5)
    injected = taken[other]
    dissolved = used < capacity
    dissolved[one[injected]] = True
    displaced = np.flatnonzero(dissolved[one] & ~injected)
    out = np.where(injected, other, one + len(brought))
    again = _numbered(best_fit(lengths[displaced].tolist(), capacity, int(rng.integers(MOST_SLACK))), len(displaced))
    out[displaced] = again + len(brought) + len(used)
    return np.unique(out, return_inverse=True)[1].astype(np.int32)


def evolved(packings: list[np.ndarray], lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Up to PACKINGS packings after GENERATIONS crossovers, the best first. It ends early when no packing can be better."""
    while len(packings) < PACKINGS:
        packings = [*packings, _numbered(best_fit(lengths.tolist(), capacity, int(rng.integers(MOST_SLACK))), len(lengths))]
    rated = sorted(((cost(x, lengths, capacity), i, x) for i, x in enumerate(packings)), key=lambda r: r[:2])
    for i in range(GENERATIONS):
        if rated[0][0][0] <= -(-int(lengths.sum()) // capacity):
            break
        a, b = rng.choice(len(rated), 2, replace=False)
        child = crossed(rated[a][2], rated[b][2], lengths, capacity, rng)
        rated = sorted([*rated, (cost(child, lengths, capacity), len(packings) + i, child)], key=lambda r: r[:2])[:PACKINGS]
    return [x for _, _, x in rated]


def pack_lengths(items: DataFrame, capacity: int, seed: int = 1) -> DataFrame:
    """(item, sequence_id, offset) for ``items`` (item: a unique number, length: 1 to ``capacity``).

    sequence_id is the smallest item of a sequence; offset is where the item begins there.
    """
    dealt = -(-items.count() // BLOCK) or 1
    block = F.pmod(F.xxhash64(F.lit(seed), "item"), F.lit(dealt))

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                item, length = (rows.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(item)  # collected in any order
                both = item[order].astype("<i8").tobytes(), length[order].astype("<i4").tobytes()
                yield pa.RecordBatch.from_pylist([{"block": one, "island": i, "items": both[0], "lengths": both[1], "packings": []}
                                                  for i in range(ISLANDS)], batch_schema)

    batch_schema = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("items", pa.binary()), ("lengths", pa.binary()),
                              ("packings", pa.list_(pa.binary()))])

    def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<i4").astype(np.int64)
                rng = np.random.default_rng([seed, row["block"], row["island"], len(row["packings"])])
                found = evolved([np.frombuffer(x, "<i4") for x in row["packings"]], lengths, capacity, rng)
                yield pa.RecordBatch.from_pylist([row | {"packings": [x.tobytes() for x in found]}], batch_schema)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                items, lengths = np.frombuffer(row["items"], "<i8"), np.frombuffer(row["lengths"], "<i4").astype(np.int64)
                packing = min((np.frombuffer(x, "<i4") for x in row["best"]), key=lambda x: cost(x, lengths, capacity))
                order = np.argsort(packing, kind="stable")
                first = np.flatnonzero(np.diff(packing[order], prepend=-1))
                size = np.diff(np.append(first, len(order)))
                before = np.cumsum(lengths[order]) - lengths[order]
                yield pa.RecordBatch.from_arrays([pa.array(items[order]), pa.array(np.repeat(items[order][first], size)),
                                                  pa.array(before - np.repeat(before[first], size))], ["item", "sequence_id", "offset"])

    grouped = items.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item", "length")).alias("rows"))
    islands = grouped.mapInArrow(started, ISLAND_DDL)
    for i in range(EPOCHS):
        if i:
            guests = islands.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.slice("packings", 1, 1).alias("guest"))
            islands = islands.join(guests, ["block", "island"]).select(
                "block", "island", "items", "lengths", F.concat("guest", F.slice("packings", 1, PACKINGS - 1)).alias("packings"))
        islands = written(islands.repartition("block", "island").mapInArrow(epoch, ISLAND_DDL), "islands")
    best = islands.groupBy("block").agg(F.first("items").alias("items"), F.first("lengths").alias("lengths"),
                                        F.collect_list(F.get("packings", F.lit(0))).alias("best"))
    return best.mapInArrow(places, "item long, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length and ids of the pieces of every document: its token ids and ``end_id``.

    All pieces but the first are ``capacity`` long. Ids are little-endian, of
    2 bytes each where the vocabulary allows it, else 4.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, size = text_codes(tokenizer_file)
        kind = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        end, width = np.array([end_id], kind).tobytes(), kind.itemsize
        for batch in batches:
            at = 0
            for texts in blocks(x.as_py() or "" for x in batch.column(1)):
                doc, piece, start, length, ids = [], [], [], [], []
                for i, code in enumerate(codes.of(texts), at):
                    data = np.frombuffer(code, "<u4").astype(kind).tobytes() + end
                    n = len(data) // width
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    doc += [i] * (len(cuts) - 1)
                    piece += range(len(cuts) - 1)
                    start += cuts[:-1]
                    length += [b - a for a, b in zip(cuts, cuts[1:])]
                    ids += [data[a * width:b * width] for a, b in zip(cuts, cuts[1:])]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, PIECES_DDL)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, seed: int = 1) -> DataFrame:
    """doc_id, piece, start (ids of the document before it), length, ids, sequence_id and offset of all pieces.

    Null text is empty and has the end id alone. Rows that repeat a doc_id are packed separately. An empty
    table gives no rows. Ids are as in ``token_pieces``.
    """
    pieces = written(token_pieces(docs, tokenizer_file, capacity, end_id).withColumn("item", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < capacity)
    places = written(pack_lengths(rest.select("item", "length"), capacity, seed), "places")
    return full.unionByName(rest.join(places, "item")).drop("item")


def ids_crc32(ids: Column | str, length: Column | str) -> Column:
    """CRC-32 of each row's ``length`` ids as little-endian unsigned 32-bit numbers."""
    @F.arrow_udf("long")
    def checked(codes: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.frombuffer(x.as_buffer(), f"<u{len(x.as_buffer()) // n}").astype("<u4"))
                         for x, n in zip(codes, counts.to_pylist())], pa.int64())

    return checked(ids, length)


def packing_digest(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``pack_documents`` with a checksum in place of the ids."""
    return pack_documents(docs, tokenizer_file, capacity, end_id).select(
        "doc_id", "piece", "start", "length", ids_crc32("ids", "length").alias("ids_crc32"), "sequence_id", "offset")
