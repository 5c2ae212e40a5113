"""Exact duplicates of whole texts, found by their bytes.

Texts are partitioned by length and content hash, and every partition inserts
them into a compressed radix trie. Its terminal nodes hold the owner (the row that
stays) and the number of rows, so equal texts meet at one node and a hash
collision cannot merge different ones.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 128 << 20  # bytes of text that a trie holds in memory

Entry = tuple[bytes, int | None, int]  # text, largest doc_id, number of rows


class Node:
    __slots__ = ("label", "below", "owner", "rows")

    def __init__(self, label: bytes):
        self.label, self.below, self.owner, self.rows = label, {}, None, 0


class TextTrie:
    """Owners and row counts by whole text. ``size`` is the number of bytes held."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, owner: int | None, rows: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(text) - at + 200
                node = child
                break
            if not text.startswith(child.label, at):
                same, most = 1, min(len(child.label), len(text) - at)
                while same < most:  # the first `same` bytes are equal; the first `most + 1` are not
                    middle = (same + most + 1) // 2
                    if text.startswith(child.label[:middle], at):
                        same = middle
                    else:
                        most = middle - 1
                fork = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.below[child.label[0]] = child
                self.size += 200
                child = fork
            at += len(child.label)
            node = child
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner
        node.rows += rows

    def entries(self, below: int | None = None) -> Iterator[Entry]:
        """Every text with its owner and row count; ``below``: only those that start with this byte."""
        stack = [(self.root, b"")] if below is None else [(self.root.below[below], b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.rows:
                yield text, node.owner, node.rows
            stack.extend((child, text) for child in node.below.values())

    def largest(self) -> int:
        """The first byte of the subtree below the root that holds most."""
        held = {}
        for byte, child in self.root.below.items():
            stack, held[byte] = [child], 0
            while stack:
                node = stack.pop()
                held[byte] += len(node.label) + 200
                stack.extend(node.below.values())
        return max(held, key=held.get)


def owners(entries: Iterable[Entry], budget: int = BUDGET, skip: int = 0) -> Iterator[Entry]:
    """Merge entries of equal texts.

    When the trie holds more than ``budget`` bytes, its largest subtree moves to a
    temporary file, as do later texts that belong there. Each file is merged after
    the rest, in a trie that starts behind the bytes its texts share (``skip``).
    """
    trie, spilled, shared, firsts = TextTrie(), {}, {}, {}

    def spill(byte: int, entry: Entry) -> None:
        pickle.dump(entry, spilled[byte])
        first, n = firsts.setdefault(byte, entry[0]), min(shared.get(byte, len(entry[0])), len(entry[0]))
        while first[:n] != entry[0][:n]:
            n //= 2
        shared[byte] = max(n, 1)

    head = b""
    for text, owner, rows in entries:
        head, rest = text[:skip], text[skip:]
        if rest and rest[0] in spilled:
            spill(rest[0], (rest, owner, rows))
            continue
        trie.insert(rest, owner, rows)
        while trie.size > budget and trie.root.below:
            byte = trie.largest()
            if len(trie.root.below) == 1 and not trie.root.below[byte].below:
                break  # a single text
            spilled[byte] = tempfile.TemporaryFile()
            for entry in trie.entries(byte):
                spill(byte, entry)
            del trie.root.below[byte]
            rest = TextTrie()
            for entry in trie.entries():
                rest.insert(*entry)
            trie = rest
    for text, owner, rows in trie.entries():
        yield head + text, owner, rows
    del trie
    for byte, file in spilled.items():
        with file:
            file.seek(0)
            for text, owner, rows in owners(_load(file), budget, shared[byte]):
                yield head + text, owner, rows


def _load(file) -> Iterator[Entry]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _packed(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``size`` bytes; the first column has the long values."""
    block, held = [], 0
    for row in rows:
        block.append(row)
        held += len(row[0]) + 50
        if held > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)
            block, held = [], 0
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)


def _local_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners within a task's own rows. A full trie is passed on and a new one begun:
    what leaves here is merged after the shuffle."""
    def found() -> Iterator[Entry]:
        trie = TextTrie()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                trie.insert((text.as_py() or "").encode(), doc_id, 1)
                if trie.size > BUDGET:
                    yield from trie.entries()
                    trie = TextTrie()
        yield from trie.entries()

    yield from _packed(found(), ["content", "keep_id", "group_size"], [pa.binary(), pa.int64(), pa.int64()])


def _merged_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = ((text.as_py(), owner, rows) for batch in batches for text, owner, rows in
               zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()))
    rows = ((hashlib.sha256(text).hexdigest(), owner, n) for text, owner, n in owners(entries))
    yield from _packed(rows, ["text_sha256", "keep_id", "group_size"], [pa.string(), pa.int64(), pa.int64()])


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per different text: text_sha256, keep_id (the largest doc_id that has it)
    and group_size. Null counts as empty. Copies in one task are merged before the shuffle."""
    local = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(_local_owners, "content binary, keep_id long, group_size long"))
    return (local.repartition(F.length("content"), F.xxhash64("content"))
            .mapInArrow(_merged_owners, "text_sha256 string, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id is kept. If several rows share both,
    one of them is. A group without any doc_id has a null keep_id and keeps one row.
    """
    same = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
            .groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("n")))
    return (same.join(text_owners(docs), "text_sha256")
            .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))
