"""A uniform random shuffle of a table into shards of exact sizes.

Three steps, all in DataFrame operations. A communication matrix says how many
rows go from each source partition to each shard: it is drawn as a multivariate
hypergeometric table, so it is distributed as if the whole table had been shuffled
at once. Then each partition permutes its rows and deals them out by its line of the
matrix, and each shard permutes what it got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import written

SPREAD = 7  # standard deviations around the mean within which a count is drawn (a share of 1e-11 lies beyond)
MIN_BITS = 8  # a shard's rows are put in order in 2^8 parts at least


def _uniform(*parts: Column | int) -> Column:
    """A number from 0 to below 1 that follows from ``parts``."""
    code = F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])
    return code.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items are marked, if ``marked`` of all ``total`` are.

    Inverts the distribution function: probabilities follow from each other by their
    ratio, so they are summed once for the total and once up to ``uniform`` of it.
    """
    total, marked, drawn = (x.cast("double") for x in (total, marked, drawn))
    share = marked / F.greatest(total, F.lit(1.0))
    spread = F.sqrt(drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1.0))) * SPREAD + SPREAD
    low = F.greatest(F.lit(0.0), drawn - (total - marked), F.floor(drawn * share - spread).cast("double"))
    high = F.least(drawn, marked, F.ceil(drawn * share + spread).cast("double"))
    steps = F.sequence(low.cast("long"), high.cast("long"))

    def ratio(k: Column) -> Column:
        """Probability of k + 1 over that of k."""
        return (marked - k) * (drawn - k) / ((k + 1) * F.greatest(total - marked - drawn + k + 1, F.lit(1.0)))

    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
    weight = F.aggregate(steps, start, lambda a, k: F.struct(
        (a["p"] * ratio(k)).alias("p"), (a["sum"] + a["p"]).alias("sum")), lambda a: a["sum"])
    begin = F.struct(F.lit(1.0).alias("p"), (weight * uniform).alias("left"), low.cast("long").alias("k"))
    return F.aggregate(steps, begin, lambda a, k: F.struct(
        (a["p"] * ratio(k)).alias("p"), (a["left"] - a["p"]).alias("left"),
        F.when((a["left"] >= a["p"]) & (k < high), k + 1).otherwise(a["k"]).alias("k")), lambda a: a["k"])


def _draw(room: Column, drawn: Column, seed: int, *node: Column) -> Column:
    """Counts by shard for ``drawn`` rows, if the shards have ``room``."""
    start = F.struct(F.array().cast("array<bigint>").alias("out"), drawn.alias("left"),
                     F.aggregate(room, F.lit(0).cast("long"), lambda a, x: a + x).alias("total"))
    numbered = F.transform(room, lambda x, i: F.struct(x.alias("room"), i.alias("i")))

    def step(a: Column, x: Column) -> Column:
        k = F.struct(hypergeometric(a["total"], x["room"], a["left"], _uniform(seed, *node, x["i"])).alias("k"))
        # One-element transform: the count is used three times but drawn once.
        return F.transform(F.array(k), lambda d: F.struct(
            F.concat(a["out"], F.array(d["k"])).alias("out"), (a["left"] - d["k"]).alias("left"),
            (a["total"] - x["room"]).alias("total")))[0]

    return F.aggregate(numbered, start, step, lambda a: a["out"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """(block, counts): rows that each block sends to each shard.

    ``sizes`` has one row (block, n) per source partition. Shards differ by one row at
    most. The list of blocks is halved again and again, and each half is dealt its part of
    the shards' room.
    """
    levels = max(0, sizes.count() - 1).bit_length()
    nodes = sizes.agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("blocks"), F.sum("n").alias("n"))
    extra = F.col("n") % shards
    nodes = nodes.where("n > 0").select("blocks", F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(F.col("n") / shards) + F.when(s < extra, 1).otherwise(0)).cast("array<bigint>").alias("room"))
    half = F.ceil(F.size("blocks") / 2).cast("int")
    for level in range(levels):
        if level == 5:
            nodes = nodes.repartition(F.col("blocks")[0]["block"])  # enough nodes to share the work
        first = F.slice("blocks", F.lit(1), half)
        drawn = F.aggregate(first, F.lit(0).cast("long"), lambda a, b: a + b["n"])
        nodes = nodes.withColumn("first", _draw(F.col("room"), drawn, seed, F.lit(level), F.col("blocks")[0]["block"]))
        rest = F.slice("blocks", half + 1, F.size("blocks"))
        nodes = nodes.select(F.explode(F.array(
            F.struct(first.alias("blocks"), F.col("first").alias("room")),
            F.struct(rest.alias("blocks"), F.zip_with("room", "first", lambda a, b: a - b).alias("room")))).alias("x"))
        nodes = nodes.select("x.*").where(F.size("blocks") > 0)
    return nodes.select(F.col("blocks")[0]["block"].alias("block"), F.col("room").alias("counts"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (its place there, from 0) to every row.

    Each row is equally likely to get any place. Shards differ by one row at most, and
    equal rows are separate rows. Columns of these names are replaced, all others stay.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")])
    # Each partition permutes its rows; their numbers then hold the partition and the place in it.
    own = written(rows.select(kept.alias("row"), F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("code"))
                  .sortWithinPartitions("code").select("row", F.monotonically_increasing_id().alias("at")), "shard-rows")
    own = own.withColumns({"block": F.shiftright("at", 33), "place": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = written(own.groupBy("block").agg(F.count(F.lit(1)).alias("n")), "shard-sizes")
    matrix = communication_matrix(sizes, shards, seed)
    ends = written(matrix.select("block", F.transform(
        F.sequence(F.lit(1), F.lit(shards)), lambda i: F.aggregate(
            F.slice("counts", F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + x)).alias("ends")), "shard-matrix")

    # A shard's rows are put in order in parts, of which there are as many as there were partitions.
    bits = max(MIN_BITS, (sizes.count() - 1).bit_length())
    code = F.xxhash64(F.lit(seed + 1), "at")
    dealt = own.join(ends, "block").select(
        "row", "at", F.size(F.filter("ends", lambda e: e <= F.col("place"))).alias("shard"),
        code.alias("code"), F.shiftrightunsigned(code, 64 - bits).alias("chunk"))
    chunks = dealt.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = written(chunks.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "shard-chunks")
    inside = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("code", "at"))
    return (dealt.withColumn("inside", inside).join(chunks, ["shard", "chunk"])
            .select("row.*", "shard", (F.col("before") + F.col("inside") - 1).alias("slot")))


def document_places(docs: DataFrame, shards: int = 24, seed: int = 1) -> DataFrame:
    """Where a shuffle of the whole documents puts each: doc_id, size (UTF-8 bytes of the text plus 8),
    text_crc32, law, shard, slot, grown_shard. The law is ``rows``: shards hold equal
    numbers of rows, give or take one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs, shards, seed).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
