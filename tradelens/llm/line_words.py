"""Words of many lines at once, as arrays of numbers, and the runs of words that lines share.

Near lines have runs of RUN words in common. Few other lines do, so a count of such runs tells
which lines can have a near one at all. All steps work on blocks of lines of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.words import blocks

LINE = r"[^\n]{1,65000}\n?|\n"  # a line with its line break; longer lines are taken in parts
LONGEST = 1 << 16  # more words than a line can have
RUN = 3
BLOCK = 1 << 20  # runs that are held at once
STEP = 0x9E3779B97F4A7C15
LENGTHS = 0.17  # logarithm of the ratio of lengths in one class; there are 64 classes


@lru_cache(maxsize=None)
def _letters() -> np.ndarray:
    """Whether each character belongs to words: letters and numbers, all of which lie below the end."""
    return np.array([chr(i).isalnum() for i in range(0x33480)] + [False])


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice of ``values``, in order: differences of one running sum of powers."""
    bits = max(16, len(values).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _powers(STEP, bits)[:len(values)], out=total[1:])
    return _mixed((total[ends] - total[starts]) * _powers(pow(STEP, -1, 1 << 64), bits)[starts])


def words_of_lines(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and where each line's words start (and the last one's end)."""
    codes = np.frombuffer(("\n".join(lines).lower() + "\n").encode("utf-32-le"), np.uint32)
    inside = np.zeros(len(codes) + 1, bool)
    np.take(_letters(), codes, mode="clip", out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return _hashes(codes, starts, ends), np.r_[0, np.searchsorted(starts, np.flatnonzero(codes == 10))]


def common_runs(similarity: float) -> np.ndarray:
    """For a line of each length: how many runs it shares at least with any near line, if all its runs differ.
    An edit changes RUN runs of the longer line at most."""
    n = np.arange(2 * LONGEST)
    kept = n - RUN + 1 - RUN * np.floor(n * (1 - similarity) + 1e-9).astype(int)
    return np.minimum.accumulate(kept[::-1])[::-1][:LONGEST]


def _runs(signs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs within lines of ``n`` words, and the line of each."""
    line = np.repeat(np.arange(len(n)), n)
    count = max(0, len(signs) - RUN + 1)
    h = np.zeros(count, np.uint64)
    for i in range(RUN):
        h = (h << np.uint64(16)) | signs[i:count + i].astype(np.uint64)
    whole = line[:count] == line[len(line) - count:]
    return _mixed(h[whole]), line[:count][whole]


def line_table(docs: DataFrame, similarity: float) -> DataFrame:
    """One row for each line with words of ``docs`` (_id, _text, text): _id, _text, _at (its number there), n (words),
    ``line`` (a hash of its words in order), ``signs`` and ``common``.

    ``signs`` has one character for each word, in UTF-16: one of 49,152 by the word's hash, so two different words seldom
    share one. ``common`` is the number of runs that the line shares at least with any near line; below 1, it may share none.
    """
    least = common_runs(similarity)
    cut = re.compile(LINE)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks((x or "" for x in batch.column("text").to_pylist()), 500_000):
                lines = [cut.findall(x) for x in texts]
                sizes = [len(x) for x in lines]
                words, bounds = words_of_lines([x.removesuffix("\n") for own in lines for x in own] or [""])
                n = np.diff(bounds)
                signs = (words % np.uint64(0xC000) + np.uint64(0x1000)).astype(">u2")
                h, line = _runs(signs, n)
                own = np.sort((line.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
                again = np.bincount((own[1:][own[1:] == own[:-1]] >> np.uint64(40)).astype(int), minlength=len(n))
                # Runs of one line are told apart by fewer bits later; a few may fall together.
                common = least[n] - again - n // 50
                kept = np.flatnonzero(n)
                at = np.concatenate([np.arange(k) for k in sizes]) if sum(sizes) else np.zeros(1, int)
                doc = pa.array(np.repeat(np.arange(len(sizes)), sizes)[kept] + done)
                blob = pa.Array.from_buffers(pa.binary(), len(kept), [
                    None, pa.py_buffer(np.r_[0, np.cumsum(2 * n[kept])].astype(np.int32)), pa.py_buffer(signs)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("_id").take(doc), batch.column("_text").take(doc), pa.array(at[kept].astype(np.int32)),
                    pa.array(n[kept].astype(np.int32)), pa.array(_hashes(words, bounds[:-1], bounds[1:])[kept].view(np.int64)),
                    blob, pa.array(common[kept].astype(np.int32))], ["_id", "_text", "_at", "n", "line", "signs", "common"])
                done += len(texts)

    return docs.select("_id", "_text", "text").mapInArrow(
        rows, "_id long, _text long, _at int, n int, line long, signs binary, common int")


def _sent(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of lines, in ``parts`` by their hash. Each is one number: 26 bits of the hash, 6 of the line's length, 32 of the line."""
    def pieces(found: list[np.ndarray], part: list[np.ndarray]) -> pa.RecordBatch:
        run, place = np.concatenate(found), np.concatenate(part)
        order = np.argsort(place, kind="stable")
        sizes = np.bincount(place, minlength=parts)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.Array.from_buffers(pa.binary(), parts, [
            None, pa.py_buffer(np.r_[0, np.cumsum(8 * sizes)].astype(np.int32)), pa.py_buffer(run[order])])], ["part", "runs"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part, held = [], [], 0
        for batch in batches:
            line, first = np.unique(batch.column("line").to_numpy(), return_index=True)
            n = batch.column("n").to_numpy()[first]
            signs = batch.column("signs").take(pa.array(first))
            h, of = _runs(np.frombuffer(b"".join(signs.to_pylist()), ">u2"), n)
            own = ((np.log(n) / LENGTHS).astype(np.uint64) << np.uint64(32)) | (line.view(np.uint64) & np.uint64(0xFFFFFFFF))
            found.append((h >> np.uint64(38) << np.uint64(38)) | own[of])
            part.append(((h & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32))
            held += len(h)
            if held >= BLOCK:
                yield pieces(found, part)
                found, part, held = [], [], 0
        if held:
            yield pieces(found, part)
    return rows


def shared_runs(lines: DataFrame, similarity: float) -> DataFrame:
    """(low, shared): how many runs of a line other lines of about its length have too.
    ``low`` is the lower half of the line's hash; lines with the same one are counted together."""
    words = lines.agg(F.sum("n")).first()[0] or 0
    apart = int(-np.log(similarity) / LENGTHS) + 1

    def counted(table: pa.Table) -> pa.Table:
        runs = np.sort(np.frombuffer(b"".join(table.column("runs").to_pylist()), np.uint64))
        runs = runs[np.r_[True, runs[1:] != runs[:-1]][:len(runs)]]
        # In order of length: where the next line's length is too far, so are all others.
        size = (runs >> np.uint64(32)).astype(np.int64)
        near = (size[1:] >> 6 == size[:-1] >> 6) & (size[1:] - size[:-1] <= apart)
        low = np.sort((runs[np.r_[near, False][:len(runs)] | np.r_[False, near][:len(runs)]] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]][:len(low)])
        return pa.table({"low": pa.array(low[starts].astype(np.int64)), "shared": pa.array(np.diff(np.r_[starts, len(low)]))})

    sent = lines.select("line", "n", "signs").mapInArrow(_sent(words // BLOCK + 1), "part int, runs binary")
    return (sent.where(F.octet_length("runs") > 0).groupBy("part").applyInArrow(counted, "low long, shared long")
            .groupBy("low").agg(F.sum("shared").alias("shared")))
