"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are reduced to their words. First, the runs of words that lines share tell which lines can have a
near one at all. Two lines with few edits between them also share one of their rarest runs, so those
lines are joined on these; pairs are then checked by their edit distance in words. Of each connected
group of lines one occurrence stays.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.line_words import LINE, RUN, common_runs, line_table, shared_runs
from tradelens.llm.storage import discard, written

RANKS = 1 << 16  # buckets that words are counted in
MARKS = ["m0", "m1"]
WORDLIKE = r"[\p{L}\p{N}]"
PLACE = ["_id", "_text", "_at"]
# More keys than edits can change, for each word: long lines must share as many, which few do by chance.
SPARE = 0.04


def words_of(text: Column | str) -> Column:
    """Words and numbers in lower case: what lines are compared by."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORDLIKE + "++"), F.lit(0))


def word_hashes(text: Column | str) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def word_ranks(docs: DataFrame) -> Column:
    """How common the words of each of RANKS buckets are, as an array of 0 (rare) to 127."""
    words = docs.select(F.explode(word_hashes("text")).alias("h"))
    found = dict(words.groupBy(F.pmod("h", F.lit(RANKS)).alias("bucket")).count().collect())
    ranks = [min(127, int(3 * math.log2(found.get(i, 0) + 1))) for i in range(RANKS)]
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def fingerprints(lines: DataFrame, ranks: Column, similarity: float, run: int = 2, spare: float = 0.0) -> DataFrame:
    """n (words), MARKS, ``keys`` and ``shared`` of all ``lines`` with words in their ``text``, next to their other columns.

    Each word flips one of the 128 bits of MARKS, so an edit changes two bits at most.

    ``keys`` are the line's rarest runs of ``run`` words. An edit changes ``run`` of them at most, so of
    one more than the allowed edits change, one is in the other line too. As all lines sort their runs
    in the same order, it is among the other line's keys. ``ranks`` only keeps common runs
    from being keys; the shared key is there with any ranks. 31 bits of each key are kept: lines that
    share one by chance are told apart later.

    With ``spare`` more keys for each word, near lines share as many more: at least the smaller ``shared`` of the
    two. Lines with few different runs may have fewer in common, so theirs is smaller.
    """
    own = [c for c in lines.columns if c != "text"]
    # Lines without words go by a search that ends at the first one: a filter on the hashes makes them twice.
    hashed = lines.where(F.col("text").rlike(WORDLIKE)).select(*own, word_hashes("text").alias("hashes"))
    # A word's rank, then the first 56 bits of its hash.
    ranked = F.transform("hashes", lambda h: F.call_function("shiftleft", F.get(ranks, F.pmod(h, F.lit(RANKS)).cast("int")), F.lit(56))
                         .bitwiseOR(F.shiftrightunsigned(h, 8)))
    hashed = hashed.withColumn("ranked", ranked)
    runs, count = F.col("ranked"), F.greatest(F.size("hashes") - (run - 1), F.lit(0))
    for i in range(1, run):  # the rank of the run's rarest word, then a hash of all its words
        runs = F.zip_with(F.slice(runs, 1, count), F.slice("ranked", i + 1, count), lambda a, b: F.least(a, b).bitwiseAND(
            F.lit(0x7F << 56)).bitwiseOR(F.shiftrightunsigned(F.xxhash64(a, b), 8)))
    changed = F.floor(F.size("hashes") * (run * (1 - similarity)) + 1e-9).cast("int")
    wanted = F.floor(F.size("hashes") * spare).cast("int") + 1
    marks = [F.expr(f"aggregate(hashes, 0L, (m, h) -> m ^ shiftleft(if((shiftrightunsigned(h, 6) & 1) = {j}, 1L, 0L), "
                    "cast(h & 63 as int)))").alias(m) for j, m in enumerate(MARKS)]
    found = hashed.select(*own, F.size("hashes").alias("n"), *marks,
                          F.transform(F.slice(F.sort_array(F.array_distinct(runs)), 1, changed + wanted),
                                      lambda k: k.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("keys"), changed.alias("changed"))
    # With all keys there, as many stay as are wanted; a line with fewer has only those that edits leave.
    return found.withColumn("shared", F.greatest(F.size("keys") - F.col("changed"), F.lit(1))).drop("changed")


def _edits(n: Column, other: Column, similarity: float) -> Column:
    """The most edits between near lines of ``n`` and ``other`` words."""
    return F.floor(F.greatest(n, other) * (1 - similarity) + 1e-9)


def _close(n: str, other: str, similarity: float) -> Column:
    """Whether lines of so many words can be near; false if one is null."""
    return F.coalesce(F.abs(F.col(n) - F.col(other)) <= _edits(F.col(n), F.col(other), similarity), F.lit(False))


def _near(a: str, b: str, similarity: float) -> Column:
    """False only for lines whose lengths or MARKS differ more than the allowed edits can change them."""
    bits = sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in MARKS), F.lit(0))
    return _close(f"{a}.n", f"{b}.n", similarity) & (bits <= 2 * _edits(F.col(f"{a}.n"), F.col(f"{b}.n"), similarity))


def _buckets(lines: DataFrame, similarity: float) -> DataFrame:
    """(key, line, n, pivot, pivot_n) of all lines that share a key with another line of about their length.
    ``pivot`` is the smallest line of the key's bucket.

    In order of length, a line's closest length is next to it: where that is too far, so are all others.
    """
    bucket = Window.partitionBy("key")
    by_length = bucket.orderBy("n", "line")
    sent = lines.select("line", "n", F.explode("keys").alias("key"))
    company = (sent.withColumns({"before": F.lag("n").over(by_length), "after": F.lead("n").over(by_length)})
               .where(_close("n", "before", similarity) | _close("n", "after", similarity)).drop("before", "after"))
    return (company.withColumns({"first": F.min(F.struct("line", "n")).over(bucket), "last": F.max("line").over(bucket)})
            .where("first.line < last").select("key", "line", "n", F.col("first.line").alias("pivot"), F.col("first.n").alias("pivot_n")))


def _pairs_to_pivots(buckets: DataFrame, similarity: float) -> DataFrame:
    """(src, dst): each line with the pivots of its keys."""
    return (buckets.where((F.col("line") != F.col("pivot")) & _close("n", "pivot_n", similarity))
            .select(F.col("line").alias("src"), F.col("pivot").alias("dst")).distinct())


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``pairs`` that ``groups`` (node, component) does not connect yet."""
    for end in ("src", "dst"):
        pairs = (pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")), end, "left")
                 .withColumn(f"_{end}", F.coalesce(f"_{end}", end)))
    return pairs.where("_src != _dst").select("src", "dst")


def _pairs_between_groups(buckets: DataFrame, traits: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(src, dst): all pairs of near lines that ``groups`` (node, component) does not connect yet.
    Pivots have been compared with their whole buckets before, so the other pairs have all keys they share here."""
    own = (buckets.where("line != pivot").select("key", "line")
           .join(groups.withColumnRenamed("node", "line"), "line", "left")
           .withColumn("component", F.coalesce("component", "line")))
    mixed = own.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = written(own.join(mixed.select("key"), "key", "left_semi")
                    .join(traits.drop("words"), "line"), "open-buckets")
    a, b = open_.alias("a"), open_.alias("b")
    pairs = written(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
                           & _near("a", "b", similarity))
                    .groupBy(F.col("a.line").alias("src"), F.col("b.line").alias("dst"))
                    .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("a.shared", "b.shared")).alias("shared"))
                    .where("common >= shared").select("src", "dst"), "open-pairs")
    discard(open_)
    return pairs


def similar(a: str, b: str, similarity: float) -> Column:
    """Whether the edit distance of columns ``a`` and ``b`` is at most 1 - ``similarity`` of
    the longer length."""
    most = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - similarity) + 1e-9).cast("int")
    return (F.abs(F.length(a) - F.length(b)) <= most) & (F.call_function("levenshtein", F.col(a), F.col(b), most) >= 0)


def _similar_pairs(pairs: DataFrame, traits: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose lines have the edit similarity."""
    near = (pairs.join(traits.alias("a"), F.col("a.line") == F.col("src")).join(traits.alias("b"), F.col("b.line") == F.col("dst"))
            .where(_near("a", "b", similarity)).select("src", "dst", F.col("a.words").alias("a"), F.col("b.words").alias("b")))
    return written(near.repartition("src", "dst").where(similar("a", "b", similarity)).select("src", "dst"), "near-lines")


def _near_groups(lines: DataFrame, similarity: float, run: int) -> DataFrame:
    """(node, component) of all ``lines`` (line, signs) with a near one among them."""
    coded = lines.select("line", F.regexp_replace(F.hex("signs"), "(.{4})", "$1 ").alias("text"))  # each word as four digits
    ranks = word_ranks(coded)
    # Edits can change all longer runs of the shortest lines, which have shorter ones as keys too.
    short = int(np.flatnonzero(common_runs(similarity) < 1).max())
    if short < 100:
        keyed = fingerprints(coded, ranks, similarity, RUN, SPARE).union(
            fingerprints(coded.where(F.length("text") <= 5 * short), ranks, similarity, run))
    else:
        keyed = fingerprints(coded, ranks, similarity, run, SPARE)
    keyed = written(keyed, "line-keys")
    traits = written(keyed.drop("keys").distinct().join(
        lines.select("line", F.decode("signs", "UTF-16BE").alias("words")), "line"), "line-traits")
    buckets = written(_buckets(keyed, similarity), "line-buckets")
    pivots = written(_pairs_to_pivots(buckets, similarity), "line-pivots")
    first = _similar_pairs(pivots.groupBy("src").agg(F.min("dst").alias("dst")), traits, similarity)
    others = _similar_pairs(_apart(pivots, connected_components(first)), traits, similarity)
    stars = connected_components(first.union(others))
    between = _similar_pairs(_pairs_between_groups(buckets, traits, stars, similarity), traits, similarity)
    discard(keyed, traits, buckets, pivots, first, others)
    return connected_components(stars.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(between))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines, in their columns and with the rest of each text unchanged.

    Lines are linked if they have the same words in the same order, or at least ``min_words`` words
    each and an edit similarity in words (1 - distance / longer length) of at least ``similarity``. Of
    each connected group the first occurrence by (doc_id, line) stays. Lines without words always
    stay. A document that is left without words is dropped; null texts and texts that lose no line
    stay as they are. Rows that repeat both doc_id and text are treated alike. A line of over 65,000
    characters is compared in parts of that length, each like a line of its own.

    Lines are first compared with one pivot, then with one for each key of theirs where that is in another
    group, which connects most of a large group; then all near lines that are still in different groups are compared. So no link between
    groups is lost, and a group of many near copies takes few comparisons.
    """
    keyed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_text"), "text")
    # Pairs of words serve unless so many edits are allowed that they can change every pair of a line.
    run = 2 if min_words - 1 > 2 * (1 - similarity) * min_words + 1e-9 else 1
    lines = written(line_table(keyed, similarity), "lines")
    kinds = written(lines.groupBy("line").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n")), "line-kinds")
    long = lines.where(F.col("n") >= min_words)
    shared = written(shared_runs(long, similarity), "shared-runs")
    # Each different line once, so that a very common one doesn't fill the buckets of its keys.
    some = written(long.join(shared, F.col("line").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("low"), "left")
                   .where(F.coalesce("shared", F.lit(0)) >= F.col("common")).select("line", "signs").dropDuplicates(["line"]), "open-lines")
    places = written(lines.select(*PLACE, "line"), "all-line-places")
    discard(lines, shared)
    groups = _near_groups(some, similarity, run)

    # The first occurrence of each group, for all lines that occur more than once.
    grouped = kinds.join(groups.withColumnRenamed("node", "line"), "line", "left")
    stays = grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("group_first"))
    repeated = (grouped.where("n > 1 or component is not null").join(stays, "component", "left")
                .select("line", F.coalesce("group_first", "first").alias("first")))
    repeated = written(repeated, "repeated-lines")
    discard(kinds, some)
    gone = (places.join(repeated, "line").where(~F.struct(*PLACE).eqNullSafe(F.col("first")))
            .groupBy("_id", "_text").agg(F.collect_set("_at").alias("_gone"))
            .select(F.col("_id").alias("_gone_id"), F.col("_text").alias("_gone_text"), "_gone"))
    joined = keyed.join(gone, (F.col("_text") == F.col("_gone_text")) & F.col("_id").eqNullSafe(F.col("_gone_id")), "left")
    rest = F.array_join(F.filter(F.regexp_extract_all("text", F.lit(LINE), F.lit(0)),
                                 lambda x, i: ~F.array_contains("_gone", i)), "")
    cleaned = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text"))
                                .when(F.col("text").endswith("\n"), rest).otherwise(F.regexp_replace(rest, r"\n\z", "")))
    return cleaned.where(F.col("_gone").isNull() | F.col("text").rlike(WORDLIKE)).select(
        *[F.col("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])
