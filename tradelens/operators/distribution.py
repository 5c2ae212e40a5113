"""Shape of each system's return distribution: view range, histogram, kernel
density, box-plot summary and normal Q-Q points, all as long tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import distributions as D
from tradelens.operators import resampling as R
from tradelens.operators import series as S

KEY = ("system_id",)
RETURN_COL = "PctGain"


def _r() -> Column:
    """The return column."""
    return F.col(RETURN_COL)


HIST_BINS = 80
KDE_POINTS = 200


def return_view_range(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """p1 and p99 widened by 10% of their magnitude, and the count of returns outside."""
    q = S.quantile_columns(trades, keys, "PctGain", {"p1": 0.01, "p99": 0.99})
    q = q.withColumns({"lo": F.col("p1") - 0.1 * F.abs("p1"), "hi": F.col("p99") + 0.1 * F.abs("p99")})
    rets = trades.where(_r().isNotNull()).select(*keys, "PctGain")
    outside = rets.join(q.select(*keys, "lo", "hi"), list(keys)).groupBy(*keys).agg(
        F.count_if((_r() < F.col("lo")) | (_r() > F.col("hi"))).alias("n_outside"))
    return q.join(outside, list(keys), "left").select(*keys, "p1", "p99", "lo", "hi", "n_outside")


def return_histogram(trades: DataFrame, keys: Sequence[str] = KEY, bins: int = HIST_BINS) -> DataFrame:
    """Probability-density histogram over ``bins`` equal bins from min to max.

    The last bin also holds the maximum. A constant sample gives one bin with
    a null density.
    """
    rets = trades.where(_r().isNotNull()).select(*keys, "PctGain")
    stats = rets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(_r()).alias("_lo"), F.max(_r()).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    b = F.least(F.floor((_r() - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    counts = (rets.join(stats.select(*keys, "_lo", "_w"), list(keys))
              .withColumn("bin", F.when(F.col("_w") > 0, b).otherwise(F.lit(1)))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.withColumn("bin", F.explode(F.when(F.col("_w") > 0, F.sequence(F.lit(1), F.lit(bins)))
                                                .otherwise(F.array(F.lit(1)))))
    out = grid.join(counts, [*keys, "bin"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    return out.select(
        *keys, F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.col("count").cast("long"),
        F.when(F.col("_w") > 0, F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"))


def return_kde(trades: DataFrame, keys: Sequence[str] = KEY, points: int = KDE_POINTS, *,
               block_rows: int = R.BLOCK_ROWS) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points over the view range.

    Bandwidth h = s·n^(-1/5) (s the sample σ); only for n > 2 and s > 0. Each block of a
    system's returns gives one partial sum for every grid point, and these are added up.
    """
    rets = trades.where(_r().isNotNull()).select(*keys, "seq", "PctGain")
    stats = rets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(_r()).alias("_s"))
    rng = return_view_range(trades, keys).select(*keys, "lo", "hi")
    par = (stats.where((F.col("_n") > 2) & (F.col("_s") > 0)).join(rng, list(keys))
           .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))))

    @F.arrow_udf("array<double>")
    def sums(values: pa.Array, lo: pa.Array, hi: pa.Array, h: pa.Array) -> pa.Array:
        found = []
        for own, a, b, width in zip(values, lo.to_pylist(), hi.to_pylist(), h.to_pylist()):
            grid, total = a + np.arange(points) * (b - a) / (points - 1), np.zeros(points)
            own = own.values.to_numpy()
            for i in range(0, len(own), 8192):
                total += np.exp(-((grid[:, None] - own[i:i + 8192]) / width) ** 2 / 2).sum(axis=1)
            found.append(total)
        return pa.array(found, pa.list_(pa.float64()))

    blocks = R.return_blocks(rets, keys, block_rows, "density_blocks").select(*keys, "values").join(par, list(keys))
    parts = blocks.select(*keys, "_n", "_h", "lo", "hi", F.posexplode(sums("values", "lo", "hi", "_h")).alias("j", "_k"))
    out = parts.groupBy(*keys, "j", "_n", "_h", "lo", "hi").agg(F.sum("_k").alias("_k"))
    return out.select(*keys, F.col("j").cast("int"), (F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
                      (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))


def box_plot_stats(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier count of Profit (or PctGain when a
    system has no Profit)."""
    has = trades.groupBy(*keys).agg(F.max(F.col("Profit").isNotNull()).alias("_has"))
    v = trades.join(has, list(keys)).select(
        *keys, F.when(F.col("_has"), F.col("Profit")).otherwise(_r()).alias("_v"),
        F.when(F.col("_has"), F.lit("Profit")).otherwise(F.lit("PctGain")).alias("value_col"))
    q = S.quantile_columns(v, keys, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    j = v.where(F.col("_v").isNotNull()).join(q, list(keys))
    lo_fence = F.col("q1") - 1.5 * F.col("_iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("_iqr")
    w = j.groupBy(*keys, "value_col", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("n_outliers"))
    return w.select(*keys, "value_col", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("n_outliers").cast("long"))


def qq_points(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The i-th smallest return against the normal quantile of
    0.01 + 0.98·(i - 1)/(n - 1), with the line mean + σ_pop × quantile."""
    rets = trades.where(_r().isNotNull()).select(*keys, "seq", "PctGain")
    stats = rets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg(_r()).alias("_m"),
                                    F.stddev_pop(_r()).alias("_sd"))
    ranked = S.number_rows(rets, keys, [_r().asc(), F.col("seq").asc()], pos="i")
    j = ranked.join(stats.where(F.col("_n") >= 2), list(keys))
    theo = D.normal_ppf(0.01 + 0.98 * (F.col("i") - 1) / (F.col("_n") - 1))
    return j.select(*keys, F.col("i").cast("long"), theo.alias("theoretical"), _r().alias("sample"),
                    (F.col("_m") + F.col("_sd") * theo).alias("line"))
