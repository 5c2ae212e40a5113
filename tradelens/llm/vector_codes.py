"""Compression of vectors to short codes by a codebook for each of their parts.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
its position's codebook. The codebooks are learned by Lloyd's rounds in whole numbers, so that every
run gives the same bits. The parts live with the owners of their entries: partitions by position,
entry and a salt, which splits entries with very many members. An owner finds its members' new nearest
entries and adds up members where they lie; only parts whose entry changes are sent to another owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import written

LIMIT = 1 << 26  # larger components count as this: sums of squares then fit 64 bits
MEMBERS = 4096  # of an entry for each of its salts, about
OWNER = ["position", "entry", "salt"]
PARTS_DDL = "member long, position int, entry int, salt int, part array<int>"


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``table`` with ``vector``, floor(scale * x) of every component of ``embedding``, in its place.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    value = lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    others = [F.col(f"`{c}`") for c in table.columns if c.lower() not in ("embedding", "vector")]
    return table.where(F.col("embedding").isNotNull() & usable).select(*others, F.transform("embedding", value).alias("vector"))


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest entry (ties: the first) and the squared distance to it."""
    entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for a in range(0, len(parts), 4096):
        own = parts[a:a + 4096].astype(np.int64)
        far = np.zeros((len(own), len(book)), np.int64)
        for x, y in zip(own.T, book.T):
            far += (x[:, None] - y) ** 2
        entry[a:a + 4096] = best = far.argmin(axis=1)
        distance[a:a + 4096] = far[np.arange(len(own)), best]
    return entry, distance


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(lists), width), np.int32)
    size = lists.value_lengths().to_numpy()
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def _part_rows(member: np.ndarray, position: np.ndarray, entry: np.ndarray, salt: np.ndarray, part: np.ndarray, **more) -> pa.RecordBatch:
    ends = np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]
    columns = {"member": pa.array(member, pa.int64()), "position": pa.array(position, pa.int32()), "entry": pa.array(entry, pa.int32()),
               "salt": pa.array(salt, pa.int32()), "part": pa.ListArray.from_arrays(pa.array(ends), pa.array(part.ravel(), pa.int32()))}
    return pa.RecordBatch.from_pydict(columns | {k: pa.array(v) for k, v in more.items()})


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of its members; entries without members stay.

    Sums are made where the members lie: what is collected has one row for each entry.
    """
    width = books.shape[2]
    sums = members.groupBy("position", "entry").agg(F.count(F.lit(1)), *[F.sum(F.get("part", F.lit(i))) for i in range(width)])
    books = books.copy()
    for position, entry, n, *total in sums.collect():
        books[position, entry] = [x // n for x in total]
    return books


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for ``vectors`` (vec_id, vector of whole numbers): parts x entries x components.

    They start as the vectors with the smallest vec_ids (nulls last; of equal ids, the smaller
    vector first); fewer vectors make fewer entries. Vectors shorter than the longest, and a length that
    ``parts`` does not divide, are filled up with zeros.
    """
    own = written(vectors.select("vec_id", "vector").withColumn("member", F.monotonically_increasing_id()), "code-vectors")
    n, length = own.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, -(-(length or 0) // parts))
    first = own.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = _matrix(first, parts * width).reshape(-1, parts, width).transpose(1, 0, 2).astype(np.int64)
    if not n or not rounds:
        return books
    salts = -(-n // MEMBERS)

    def placed(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column(1), parts * width).reshape(-1, parts, width)
            member = batch.column(0).to_numpy()
            for i in range(parts if len(member) else 0):
                yield _part_rows(member, np.full(len(member), i), nearest(found[:, i], books[i])[0], member % salts, found[:, i])

    members = written(own.select("member", "vector").mapInArrow(placed, PARTS_DDL).repartition(*OWNER), "code-members")
    books = _updated(members, books)
    for _ in range(rounds - 1):
        def placed_again(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                member, position, entry, salt = (batch.column(i).to_numpy() for i in range(4))
                part, new = _matrix(batch.column(4), width), entry.copy()
                for i in np.unique(position):
                    here = position == i
                    new[here] = nearest(part[here], books[i])[0]
                if len(member):
                    yield _part_rows(member, position, new, salt, part, moves=new != entry)

        found = written(members.mapInArrow(placed_again, PARTS_DDL + ", moves boolean"), "code-members")
        moved = written(found.where("moves").drop("moves").repartition(*OWNER), "code-moves")
        members = found.where("not moves").drop("moves").union(moved)
        books = _updated(members, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code`` (the entry of each part, one byte each) and ``error`` (the squared distance to what the
    code stands for) to every row. Earlier columns of these names are replaced."""
    parts, _, width = books.shape

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def coded(lists: pa.Array) -> pa.Array:
        found = _matrix(lists, parts * width).reshape(-1, parts, width)
        both = [nearest(found[:, i], books[i]) for i in range(parts)] if len(found) else []
        code = np.stack([x for x, _ in both], axis=1).astype(np.uint8) if both else np.zeros((0, parts), np.uint8)
        return pa.StructArray.from_arrays([pa.array([x.tobytes() for x in code], pa.binary()),
                                           pa.array(sum((x for _, x in both), np.zeros(len(found), np.int64)))], ["code", "error"])

    kept = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ("code", "error")]).alias("row")
    return vectors.select(kept, coded("vector").alias("coded")).select("row.*", "coded.*")


def decoded_vector(code: Column | str, books: np.ndarray, scale: int = 256) -> Column:
    """The vector that a code stands for, in the scale of the embeddings."""
    @F.arrow_udf("array<double>")
    def decoded(codes: pa.Array) -> pa.Array:
        entry = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, len(books))
        values = books[np.arange(len(books)), entry].reshape(len(entry), -1)
        ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
        return pa.ListArray.from_arrays(ends, pa.array((values.ravel() + 0.5) / scale))

    return decoded(code)


def code_report(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """vec_id, code (two hex digits for each part), error, label_error (sum over the rows with the same
    label, nulls together) and codebooks_sha256 (of all components as text, by part, entry and place)."""
    vectors = whole_vectors(table.select("vec_id", "label", "embedding"))
    books = learn_codebooks(vectors, parts, entries, rounds)
    coded = written(encode_vectors(vectors, books).drop("vector"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
