"""Ordered-series building blocks that never gather one series into one task.

A series is the rows of one key (normally ``system_id``) in a fixed order. A
single system may hold a large share of all rows, so nothing here partitions
by the key alone:

* ``number_rows`` gives each row its 1-based position in its series with a
  range-partitioned sort: Spark's range partitioner splits a large series
  over many tasks, and a small per-(key, chunk) count table supplies offsets.
* Positions define fixed-size *blocks*. ``running`` computes running
  aggregates inside each block and adds the carry from earlier blocks, taken
  from a small per-block table.
* ``rolling`` copies the last ``lookback`` rows of each block into the
  following block(s) (a halo), so row-count windows of up to ``lookback + 1``
  rows are exact inside every block.
* ``exact_quantiles`` and ``value_ranks`` order values the same way, so exact
  quantiles and ranks come from positions instead of from one task's buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tradelens.sources.sinks import stored

DEFAULT_BLOCK_ROWS = 1 << 17
POS = "pos"
BLK = "_blk"
# Marker column: every series of the frame lies within one block.
SINGLE = "_single_block"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def largest_series(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of the largest key (0 for an empty frame): one small aggregate."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.agg(F.coalesce(F.max("_size"), F.lit(0))).collect()[0][0]


def is_single_block(df: DataFrame) -> bool:
    """Whether ``df`` was numbered with every series inside one block."""
    return SINGLE in df.columns


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *,
                pos: str = POS, chunks: int | None = None,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``pos``, the 1-based position of each row within its key in ``order``.

    ``order`` must be a total order within a key (end it with a unique column).
    The largest key is measured first. When it fits one block of
    ``block_rows`` rows, a window per key numbers the rows (every task then
    holds whole, bounded series) and the frame is marked so that ``running``
    and ``rolling`` use plain windows. Otherwise the data is range-partitioned
    on (keys, order) and sorted inside each partition; positions are the
    in-partition index plus the number of rows of the same key in earlier
    partitions, so no key is gathered into one task.
    """
    if largest_series(df, keys) <= block_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({pos: F.row_number().over(w).cast("long"), SINGLE: F.lit(True)})
    return _number_rows_ranged(df, keys, order, pos=pos, chunks=chunks)


def _number_rows_ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *,
                        pos: str, chunks: int | None) -> DataFrame:
    n = chunks or _shuffle_partitions(df)
    # The chunk tags come from one range partitioner; storing the tagged rows
    # pins them, so the count table and the rows agree (a second exchange
    # would sample its own ranges).
    ordered = reuse(df.repartitionByRange(n, *_cols(keys), *order)
                    .sortWithinPartitions(*_cols(keys), *order)
                    .withColumns({"_chunk": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    stats = ordered.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"),
                                                 F.min("_mid").alias("_mid0"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = small_side(stats.select(*keys, "_chunk", "_off", "_mid0"))
    return (ordered.join(offsets, [*keys, "_chunk"])
            .withColumn(pos, F.col("_off") + F.col("_mid") - F.col("_mid0") + 1)
            .drop("_chunk", "_mid", "_off", "_mid0"))


def reuse(df: DataFrame) -> DataFrame:
    """Store a frame that several steps read (a row table and its own aggregate): it is computed once, and
    later steps plan against the stored rows instead of a lineage that would double with every step."""
    return stored(df, "series_steps")


# A per-(key, chunk) or per-(key, block) table is broadcast only below this many
# rows, proven by counting it; larger ones join by shuffle.
SMALL_TABLE_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def per_key(df: DataFrame) -> DataFrame:
    """A table of one row per key, computed once and broadcast if small: joins with it then leave long series in place."""
    return small_side(reuse(df))


def block_of(pos_col: Column, block_rows: int) -> Column:
    return F.floor((pos_col - 1) / F.lit(block_rows)).cast("long")


def with_block(df: DataFrame, block_rows: int, pos: str = POS) -> DataFrame:
    return df.withColumn(BLK, block_of(F.col(pos), block_rows))


# --- running aggregates -----------------------------------------------------

def running(df: DataFrame, keys: Sequence[str], specs: dict[str, tuple[str, Column]], *,
            block_rows: int = DEFAULT_BLOCK_ROWS, pos: str = POS) -> DataFrame:
    """Add running aggregates from the first row of the series to this one.

    ``specs`` maps an output name to ``(kind, column)`` with kind one of
    ``sum``, ``count``, ``max``, ``min``, ``product``. Nulls are skipped; the
    result is the aggregate of the non-null values so far (null when there
    are none; ``count`` gives 0).
    """
    if is_single_block(df):
        cum = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
        fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "product": F.product}
        return df.withColumns({name: fns[kind](col).over(cum) for name, (kind, col) in specs.items()})
    blocked = with_block(df, block_rows, pos)
    local_w = (Window.partitionBy(*keys, BLK).orderBy(pos)
               .rowsBetween(Window.unboundedPreceding, 0))
    out = blocked
    block_aggs = []
    for name, (kind, col) in specs.items():
        if kind == "count":
            local = F.count(col).over(local_w)
            block_aggs.append(F.count(col).alias(f"_b_{name}"))
        elif kind == "product":
            local = F.product(col).over(local_w)
            block_aggs.append(F.product(col).alias(f"_b_{name}"))
        else:
            agg_fn = {"sum": F.sum, "max": F.max, "min": F.min}[kind]
            local = agg_fn(col).over(local_w)
            block_aggs.append(agg_fn(col).alias(f"_b_{name}"))
        out = out.withColumn(f"_l_{name}", local)

    # Block totals come from the windowed rows, which are already partitioned
    # by (keys, block), so they need no second exchange of the data.
    out = reuse(out)
    blocks = out.groupBy(*keys, BLK).agg(*block_aggs)
    prior = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for name, (kind, _) in specs.items():
        b = F.col(f"_b_{name}")
        if kind in ("sum", "count"):
            carries.append(F.sum(b).over(prior).alias(f"_c_{name}"))
        elif kind == "product":
            carries.append(F.product(b).over(prior).alias(f"_c_{name}"))
        else:
            fn = F.max if kind == "max" else F.min
            carries.append(fn(b).over(prior).alias(f"_c_{name}"))
    blocks = small_side(blocks.select(*keys, BLK, *carries))
    out = out.join(blocks, [*keys, BLK], "left")
    for name, (kind, _) in specs.items():
        carry, local = F.col(f"_c_{name}"), F.col(f"_l_{name}")
        if kind == "sum":
            value = F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
                F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
        elif kind == "count":
            value = F.coalesce(carry, F.lit(0)) + local
        elif kind == "product":
            value = F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
                F.coalesce(carry, F.lit(1.0)) * F.coalesce(local, F.lit(1.0)))
        elif kind == "max":
            value = F.greatest(carry, local)
        else:
            value = F.least(carry, local)
        out = out.withColumn(name, value)
    drop = [c for c in out.columns if c.startswith(("_l_", "_c_"))]
    return out.drop(*drop, BLK)


# --- rolling windows ----------------------------------------------------------

def rolling(df: DataFrame, keys: Sequence[str], lookback: int,
            build: Callable[[DataFrame, WindowSpec], DataFrame], *,
            block_rows: int = DEFAULT_BLOCK_ROWS, pos: str = POS) -> DataFrame:
    """Apply row-count windows that look back at most ``lookback`` rows.

    ``build(frame, w)`` adds columns using ``w`` (partitioned per block and
    ordered by position) with frames such as ``w.rowsBetween(1 - n, 0)``;
    stacked windows are fine as long as their total lookback fits. Each row is
    also copied into the later blocks whose windows can reach it, and only a
    block's own rows are returned.
    """
    if is_single_block(df):
        return build(df, Window.partitionBy(*keys).orderBy(pos))
    home = block_of(F.col(pos), block_rows)
    reach = block_of(F.col(pos) + F.lit(lookback), block_rows)
    expanded = (df.withColumn("_home", home)
                .withColumn(BLK, F.explode(F.sequence(home, reach)))
                .withColumn("_is_home", F.col(BLK) == F.col("_home")))
    w = Window.partitionBy(*keys, BLK).orderBy(pos)
    built = build(expanded, w)
    return built.where("_is_home").drop("_home", BLK, "_is_home")


def rolling_groups(df: DataFrame, keys: Sequence[str], lookback: int, *,
                   block_rows: int = DEFAULT_BLOCK_ROWS, pos: str = POS) -> DataFrame:
    """The halo-expanded rows of ``rolling`` with ``_blk`` and ``_is_home`` columns.

    Used where a block is processed by grouped pandas code; the caller keeps
    only ``_is_home`` rows.
    """
    if is_single_block(df):
        return df.withColumns({BLK: F.lit(0).cast("long"), "_is_home": F.lit(True)})
    home = block_of(F.col(pos), block_rows)
    reach = block_of(F.col(pos) + F.lit(lookback), block_rows)
    return (df.withColumn("_home", home)
            .withColumn(BLK, F.explode(F.sequence(home, reach)))
            .withColumn("_is_home", F.col(BLK) == F.col("_home"))
            .drop("_home"))


def drop_window_values(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_") and "__" in c[1:]])


def full(fn: Callable[[Column], Column], col: Column, w: WindowSpec, n: int) -> Column:
    """``fn`` over the last ``n`` rows, null unless all ``n`` exist and are non-null."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, fn(col).over(frame))


def with_part_values(df: DataFrame, w: WindowSpec, name: str, col: Column, size: int, most: int, *,
                     squares: bool = True) -> DataFrame:
    """Keep the sum and squared deviations of the last ``size`` rows, and of the parts of as many rows before
    them up to ``most`` rows, for ``part_moments``. Null where a part isn't full. ``part_mean`` needs no ``squares``."""
    frame = w.rowsBetween(1 - size, 0)
    is_full = F.count(col).over(frame) == size
    first = {f"_{name}__s0": F.when(is_full, F.sum(col).over(frame))}
    if squares:
        first[f"_{name}__q0"] = F.when(is_full, F.var_pop(col).over(frame) * size)
    df = df.withColumns(first)
    return df.withColumns({f"{c[:-1]}{at}": F.lag(c, at).over(w) for at in range(size, most, size) for c in first})


def part_mean(name: str, size: int, n: int) -> Column:
    """Mean of the last ``n`` rows (a multiple of ``size``), null unless all exist and are non-null.

    The sum is put together from parts, so each row adds up only ``size`` values, and a value leaves no rounding
    error behind once it is out of the window."""
    return sum((F.col(f"_{name}__s{at}") for at in range(size, n, size)), F.col(f"_{name}__s0")) / n


def part_moments(name: str, size: int, n: int, at: int = 0) -> tuple[Column, Column]:
    """Sum and squared deviations from the mean of the last ``n`` rows (``size`` or its double, fourfold and so on),
    put together from parts as in ``part_mean``."""
    if n == size:
        return F.col(f"_{name}__s{at}"), F.col(f"_{name}__q{at}")
    (late, late_q), (early, early_q) = (part_moments(name, size, n // 2, x) for x in (at, at + n // 2))
    return late + early, late_q + early_q + (late - early) * (late - early) / n


def part_stddev(name: str, size: int, n: int, *, sample: bool = True) -> Column:
    """Standard deviation of the last ``n`` rows, from ``part_moments``; 0 for a constant run."""
    return F.sqrt(part_moments(name, size, n)[1] / (n - 1 if sample else n))


# --- exact order statistics ------------------------------------------------------

def value_ranks(df: DataFrame, keys: Sequence[str], value: str, *, tiebreak: Sequence[str] = (),
                pos: str = POS) -> DataFrame:
    """Number the non-null values of each key in ascending order (1-based ``pos``)."""
    order = [F.col(value).asc()] + [F.col(c).asc() for c in tiebreak]
    return number_rows(df.where(F.col(value).isNotNull()), keys, order, pos=pos)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], *,
                    prob_col: str = "p", out: str = "q", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per key, one row per (key, prob).

    Equals numpy's default ``quantile``: with n values sorted ascending and
    h = (n - 1)·p, the result is v[floor(h)] + (h - floor(h))·(v[floor(h)+1] - v[floor(h)]).
    Values are numbered in ascending order, each row learns its key's count,
    and one grouped aggregate picks the two neighbours of every quantile by
    position (combined map-side, so a large key is reduced in parallel).
    Keys without non-null values give no rows.
    """
    vals = df.select(*keys, value).where(F.col(value).isNotNull())
    ranked = number_rows(vals, keys, [F.col(value).asc()], block_rows=block_rows)
    if is_single_block(ranked):
        ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    else:
        counts = ranked.groupBy(*keys).agg(F.max(POS).alias("_n"))
        ranked = ranked.join(small_side(counts), list(keys))
    n, pos, v = F.col("_n"), F.col(POS), F.col(value)
    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        lo = F.floor((n - 1) * F.lit(float(p))).cast("long") + 1
        hi = F.least(lo + 1, n)
        aggs += [F.max(F.when(pos == lo, v)).alias(f"_lo{i}"), F.max(F.when(pos == hi, v)).alias(f"_hi{i}")]
    picked = ranked.groupBy(*keys).agg(*aggs)
    rows = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        q = F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
        rows.append(F.struct(F.lit(float(p)).alias(prob_col), q.alias(out)))
    return picked.select(*keys, F.inline(F.array(*rows)))


def quantile_columns(df: DataFrame, keys: Sequence[str], value: str,
                     named_probs: dict[str, float]) -> DataFrame:
    """Exact quantiles as columns: one row per key, one column per name."""
    q = exact_quantiles(df, keys, value, list(named_probs.values()))
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
            for name, p in named_probs.items()]
    return q.groupBy(*keys).agg(*aggs)
