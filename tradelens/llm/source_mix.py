"""Mixing sources to target weights, with exact quotas and a uniform order.

Every source's documents are permuted by a hash and cut into blocks. A source with a
large target is passed through more than once; the last pass stops where its target is
reached. The blocks are then shared out among the output shards by a splitting tree:
each half of the shards gets a multivariate hypergeometric draw of every source's blocks,
down to single shards, so each shard is a fair sample of the whole mix. Each shard puts
its documents in random order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import written

BLOCKS = 256  # of each source
KEY_BITS = 62
FILL = 500  # documents among which the last ones of a source are chosen, at least
PLAN_DDL = ("_source string, source_size long, target double, passes int, cut long, chosen array<long>, shards array<int>")


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; none in null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source. ``weights`` repeat over the sources in order and
    divide ``share`` of all words; no target exceeds ``most`` times its source's size, and
    what that leaves is divided among the others by weight."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, n in enumerate(sizes) if n]
    while open_:
        total = sum(weight[i] for i in open_)
        full = [i for i in open_ if left * weight[i] / total >= most * sizes[i]]
        for i in full or open_:
            target[i] = most * sizes[i] if full else left * weight[i] / total
        left -= sum(target[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows). Shards differ by one block at most."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards)
    return np.vstack([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def _cuts(rows: DataFrame, rest: dict[str, float]) -> dict[str, tuple[int, list[int]]]:
    """For each source: the key up to which all documents are taken, and the keys of further
    ones that fill ``rest``.

    Sums over ranges of keys narrow the place down until a few hundred documents are left;
    in their order, each that still fits is taken, and then one more if that comes nearer. So a
    source misses its target by half of its longest document at most.
    """
    spark = rows.sparkSession  # ranges are one row for each source, made here: safe to broadcast
    ranges = {s: (0, 1 << KEY_BITS, r) for s, r in rest.items() if r > 0}
    found, out = {}, {s: (0, []) for s in rest}
    while ranges:
        step = {s: max(1, (b - a) // BLOCKS) for s, (a, b, _) in ranges.items()}
        now = spark.createDataFrame([(s, a, b, step[s]) for s, (a, b, _) in ranges.items()], "_source string, low long, high long, step long")
        sums = (rows.join(F.broadcast(now), "_source").where("key >= low and key < high")
                .groupBy("_source", F.expr("(key - low) div step").alias("bin")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
        bins: dict[str, list] = {s: [] for s in ranges}
        for row in sums.collect():  # at most BLOCKS + 1 rows for a source
            bins[row[0]].append((row.bin, row["size"], row.n))
        for source, (low, high, left) in list(ranges.items()):
            todo = sorted(bins[source])
            while todo and todo[0][1] <= left:
                left -= todo.pop(0)[1]
            del ranges[source]
            if not todo:
                out[source] = (high, [])
                continue
            first, n, last = todo[0][0], 0, 0
            for last, _, rows_in_bin in todo:
                n += rows_in_bin
                if n >= FILL:
                    break
            a, b = low + first * step[source], min(high, low + (last + 1) * step[source])
            if n > 20 * FILL and b - a > 1:
                ranges[source] = (a, b, left)
            else:
                found[source] = (a, b, left)
    if found:
        now = spark.createDataFrame([(s, a, b) for s, (a, b, _) in found.items()], "_source string, low long, high long")
        near = (rows.join(F.broadcast(now), "_source").where("key >= low and key < high and size > 0")
                .groupBy("_source", "key").agg(F.sum("size").alias("size")).orderBy("_source", "key"))
        chosen: dict[str, list[int]] = {s: [] for s in found}
        left = {s: r for s, (_, _, r) in found.items()}
        best: dict[str, tuple[float, int]] = {}
        for source, key, size in near.collect():  # at most 20 * FILL documents for a source
            if size <= left[source]:
                chosen[source].append(key)
                left[source] -= size
            else:
                best[source] = min(best.get(source, (math.inf, 0)), (size, key))
        for source, (low, _, _) in found.items():
            size, key = best.get(source, (math.inf, 0))
            if size - left[source] < left[source]:  # one more comes nearer than none
                chosen[source].append(key)
            out[source] = (low, chosen[source])
    return out


def mix_plan(docs: DataFrame, shards: int = 64, seed: int = 1, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """One row per source: its size, its target, and where each block of each pass goes.

    Sources are ordered by code point, null last. The plan is made from sums by source, so
    the driver holds some thousand numbers for each source and no documents.
    """
    rows = written(keyed(docs, seed).select("_source", "key", word_count("text").alias("size")), "mix-sizes")
    totals = {r[0]: r[1] for r in rows.groupBy("_source").agg(F.sum("size")).collect()}
    names = sorted(totals, key=lambda s: (s == "", s))
    targets = dict(zip(names, source_targets([totals[s] for s in names], weights, share, most)))
    passes = {s: int(targets[s] // totals[s]) if totals[s] else 0 for s in names}
    cuts = _cuts(rows, {s: targets[s] - passes[s] * totals[s] for s in names})
    # The last pass is cut within a block; that block counts as one.
    width = (1 << KEY_BITS) // BLOCKS
    ends = {s: max([cuts[s][0] - 1, *cuts[s][1]]) for s in names}
    quotas = np.array([passes[s] * BLOCKS + (ends[s] // width + 1 if ends[s] >= 0 else 0) for s in names], np.int64)
    rng = np.random.default_rng(seed)
    counts = split_quotas(quotas, shards, rng) if names else np.zeros((shards, 0), int)
    plan = [(s, totals[s], float(targets[s]), passes[s], cuts[s][0], cuts[s][1],
             rng.permutation(np.repeat(np.arange(shards), counts[:, i])).tolist()) for i, s in enumerate(names)]
    return written(docs.sparkSession.createDataFrame(plan, PLAN_DDL), "mix-plan")


def keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``_source`` (null told apart from every name) and ``key``, which permutes a source's
    documents. Rows that agree in doc_id, source and text are taken together."""
    source = F.col("source").cast("string")
    return docs.withColumn("_source", F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))).withColumn(
        "key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", source, "text"), 64 - KEY_BITS))


def place_documents(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """Add source_size, target and ``places``: the output shard of each copy that the mix takes."""
    block = F.expr(f"cast(key div {(1 << KEY_BITS) // BLOCKS} as int)")
    last = (F.col("key") < F.col("cut")) | F.array_contains("chosen", F.col("key"))
    taken = F.col("passes") + F.when(last, 1).otherwise(0)
    copies = F.when(taken > 0, F.sequence(F.lit(0), taken - 1)).otherwise(F.array().cast("array<int>"))
    return (keyed(docs, seed).join(plan, "_source")
            .withColumn("places", F.transform(copies, lambda p: F.get("shards", p * BLOCKS + block)))
            .drop("_source", "passes", "cut", "chosen", "shards"))


def mix_by_plan(docs: DataFrame, plan: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """The rows of the mix, each output shard in a random order of its own."""
    placed = place_documents(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", "text"), plan, seed)
    copies = placed.select("_row", "key", F.posexplode("places").alias("_copy", "_shard"))
    return (copies.repartitionById(shards, F.col("_shard")).sortWithinPartitions("_shard", F.xxhash64(F.lit(seed + 1), "key", "_copy"))
            .select("_row.*"))


def mix_sources(docs: DataFrame, shards: int = 64, seed: int = 1, **weighting) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: rows are repeated or left out as the targets
    ask, spread over ``shards`` partitions and in random order there. ``weighting`` as in
    ``mix_plan``. A null source is a source of its own; empty texts go with their block."""
    return mix_by_plan(docs, mix_plan(docs, shards, seed, **weighting), shards, seed)


def mix_report(docs: DataFrame, shards: int = 64, seed: int = 1, **weighting) -> DataFrame:
    """What the mix takes of each document: doc_id, size (words), source_size, target (of its
    source) and taken (words, repeats counted).

    The words are those of the rows that ``mix_sources`` returns. Rows that repeat doc_id, source
    and text share what is taken of them evenly.
    """
    rows = docs.select("doc_id", "source", "text")
    plan = mix_plan(rows, shards, seed, **weighting)
    mixed = (keyed(mix_by_plan(rows, plan, shards, seed), seed).groupBy("_source", "key")
             .agg(F.sum(word_count("text")).alias("words")))
    sizes = (keyed(rows, seed).select("doc_id", "_source", "key", word_count("text").alias("size"))
             .groupBy("doc_id", "_source", "key", "size").agg(F.count(F.lit(1)).alias("copies")))
    found = sizes.join(mixed, ["_source", "key"], "left").join(plan.select("_source", "source_size", "target"), "_source")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "size", "source_size", "target",
                        F.coalesce(F.expr("words div copies"), F.lit(0)).cast("long").alias("taken"),
                        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")
