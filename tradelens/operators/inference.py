"""Significance tests on each system's trade returns, one row per key.

Returns are the non-null ``PctGain`` values of a trade series, in seq order.
Test statistics come from grouped aggregates; p-values are applied to the
aggregated rows (see ``tradelens.functions.distributions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import distributions as D
from tradelens.operators import series as S
from tradelens.operators.trades import trade_positions

KEY = ("system_id",)
RETURN_COL = "PctGain"


def _r() -> Column:
    """The return column."""
    return F.col(RETURN_COL)


WILCOXON_EXACT_MAX = 50
WILCOXON_ENUM_MAX = 13
ACF_LAGS = (1, 2, 5)


def returns_only(trades: DataFrame) -> DataFrame:
    return trades.where(_r().isNotNull())


# --- t-test --------------------------------------------------------------------

def t_columns(n: Column, mean: Column, std: Column) -> tuple[Column, Column]:
    """One-sample t statistic and two-sided p for mean 0.

    σ = 0 gives ±Infinity and p = 0 (both null if the mean is 0 too); n < 2 gives nulls.
    """
    inf = F.lit(float("inf"))
    t = (F.when(n < 2, F.lit(None))
         .when(std == 0, F.when(mean > 0, inf).when(mean < 0, -inf))
         .otherwise(mean / (std / F.sqrt(n))))
    p = (F.when(n < 2, F.lit(None))
         .when(std == 0, F.when(mean != 0, F.lit(0.0)))
         .otherwise(D.t_two_sided_p(mean / (std / F.sqrt(n)), n - 1)))
    return t.cast("double"), p.cast("double")


def t_test(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    agg = trades.groupBy(*keys).agg(F.count(_r()).alias("n"), F.avg(_r()).alias("_m"), F.stddev_samp(_r()).alias("_s"))
    t, p = t_columns(F.col("n"), F.col("_m"), F.col("_s"))
    return agg.select(*keys, "n", t.alias("t_stat"), p.alias("t_pval"))


# --- binomial ------------------------------------------------------------------

def binom_p(n: Column, k: Column) -> Column:
    m = F.least(k, n - k)
    return F.when(n > 0, F.least(F.lit(1.0), 2 * D.binom_cdf_half(m, n)))


def binomial_test(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    agg = trades.groupBy(*keys).agg(F.count(_r()).alias("n"), F.count_if(_r() > 0).alias("k"))
    return agg.select(*keys, "n", "k", binom_p(F.col("n"), F.col("k")).alias("binom_pval"))


# --- Jarque-Bera ---------------------------------------------------------------

def jb_columns(n: Column, skew: Column, kurt: Column) -> tuple[Column, Column]:
    jb = F.when((n > 0) & skew.isNotNull() & kurt.isNotNull(), n / 6.0 * (skew * skew + kurt * kurt / 4.0))
    return jb, F.exp(-jb / 2.0)


def jarque_bera(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    agg = trades.groupBy(*keys).agg(F.count(_r()).alias("n"), F.skewness(_r()).alias("_s"), F.kurtosis(_r()).alias("_k"))
    jb, p = jb_columns(F.col("n"), F.col("_s"), F.col("_k"))
    return agg.select(*keys, "n", jb.alias("jb_stat"), p.alias("jb_pval"))


# --- runs and autocorrelation (need order) ---------------------------------------

def lagged_returns(trades: DataFrame, keys: Sequence[str] = KEY, *,
                   block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Returns numbered in seq order with their 1, 2 and 5 earlier returns."""
    rets = trade_positions(returns_only(trades).select(*keys, "seq", "PctGain"), keys)

    def build(df, w):
        return df.withColumns({f"_lag{k}": F.lag("PctGain", k).over(w) for k in ACF_LAGS})
    return S.rolling(rets, keys, max(ACF_LAGS), build, block_rows=block_rows)


def runs_test(trades: DataFrame, keys: Sequence[str] = KEY, *,
              block_rows: int = S.DEFAULT_BLOCK_ROWS, lagged: DataFrame | None = None) -> DataFrame:
    """Wald-Wolfowitz runs test on the win/loss sequence."""
    lagged = lagged if lagged is not None else lagged_returns(trades, keys, block_rows=block_rows)
    change = (F.col("_lag1").isNotNull() & ((F.col("PctGain") > 0) != (F.col("_lag1") > 0))).cast("long")
    agg = lagged.groupBy(*keys).agg(F.count(_r()).alias("n"), F.count_if(_r() > 0).alias("_n1"),
                                    F.sum(change).alias("_changes"))
    # A key whose returns are all null has no lagged row, but a result.
    agg = trades.select(*keys).distinct().join(agg, list(keys), "left").fillna(0, ["n", "_n1", "_changes"])
    return agg.select(*keys, *runs_columns(F.col("n"), F.col("_n1"), F.col("_changes")))


def runs_columns(n: Column, n1: Column, changes: Column) -> list[Column]:
    n0 = n - n1
    a = 2.0 * n1.cast("double") * n0.cast("double")
    nd = n.cast("double")
    expected = 1 + F.try_divide(a, nd)
    var = F.try_divide(a * (a - nd), nd * nd * (nd - 1))
    ok = (n >= 2) & (n1 > 0) & (n0 > 0) & (var > 0)
    runs = F.when(n >= 2, 1 + changes).cast("long")
    z = F.when(ok, (runs - expected) / F.sqrt(var))
    return [n.alias("n"), runs.alias("runs"), z.alias("runs_z"), D.normal_two_sided_p(z).alias("runs_pval")]


def autocorrelation(trades: DataFrame, keys: Sequence[str] = KEY, *,
                    block_rows: int = S.DEFAULT_BLOCK_ROWS, lagged: DataFrame | None = None) -> DataFrame:
    """acf at lags 1, 2, 5 with the whole-sample mean and denominator."""
    lagged = lagged if lagged is not None else lagged_returns(trades, keys, block_rows=block_rows)
    means = lagged.groupBy(*keys).agg(F.avg(_r()).alias("_m"), F.count(_r()).alias("_n"))
    x = lagged.join(means, list(keys))
    c = _r() - F.col("_m")
    aggs = [F.sum(c * c).alias("_den"), F.first("_n").alias("_n")]
    for k in ACF_LAGS:
        aggs.append(F.sum(c * (F.col(f"_lag{k}") - F.col("_m"))).alias(f"_num{k}"))
    agg = trades.select(*keys).distinct().join(x.groupBy(*keys).agg(*aggs), list(keys), "left")
    return agg.select(*keys, *[
        F.when((F.col("_n") > k) & (F.col("_den") != 0),
               F.coalesce(F.col(f"_num{k}"), F.lit(0.0)) / F.col("_den")).alias(f"acf_lag{k}")
        for k in ACF_LAGS])


# --- Wilcoxon signed-rank ------------------------------------------------------------

def _exact_wilcoxon_cdf(m: Column, t: Column) -> Column:
    """P(W+ <= t) under H0 without ties: subset-sum counts of {1..m} over 2^m."""
    total = (m * (m + 1) / 2).cast("int")
    init = F.transform(F.sequence(F.lit(0), total), lambda w: F.when(w == 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    counts = F.aggregate(
        F.sequence(F.lit(1), m.cast("int")), init,
        lambda acc, k: F.transform(acc, lambda x, w: x + F.when(w >= k, F.element_at(acc, w - k + 1)).otherwise(F.lit(0)).cast("long")))
    upto = F.slice(counts, 1, F.floor(t).cast("int") + 1)
    return F.aggregate(upto, F.lit(0).cast("long"), lambda a, x: a + x) / F.pow(F.lit(2.0), m)


def wilcoxon_test(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Wilcoxon signed-rank test of the returns against 0 (zeros dropped).

    Ranks of |r| (average ranks for ties) come from positions in |r| order.
    The p-value is exact for m <= 50 without ties, enumerated over all sign
    assignments for m <= 13 with ties, otherwise normal with tie correction.
    """
    nz = returns_only(trades).where(_r() != 0).select(*keys, "seq", F.abs(_r()).alias("_a"), (_r() > 0).alias("_pos"))
    ranked = S.number_rows(nz, keys, [F.col("_a").asc(), F.col("seq").asc()])
    ties = ranked.groupBy(*keys, "_a").agg(
        F.count(F.lit(1)).alias("_t"), F.avg(S.POS).alias("_rank"), F.count_if("_pos").alias("_npos"))
    per = ties.groupBy(*keys).agg(
        F.sum("_t").alias("m"),
        F.sum(F.col("_npos") * F.col("_rank")).alias("_wplus"),
        F.sum(F.col("_t") ** 3 - F.col("_t")).alias("_tie"),
        F.max("_t").alias("_maxt"))
    m = F.col("m").cast("double")  # its powers leave the range of a long
    total = m * (m + 1) / 2.0
    t_stat = F.least(F.col("_wplus"), total - F.col("_wplus"))
    per = per.withColumn("wilcoxon_stat", t_stat)
    z = (F.col("wilcoxon_stat") - m * (m + 1) / 4.0) / F.sqrt(m * (m + 1) * (2 * m + 1) / 24.0 - F.col("_tie") / 48.0)
    exact_ok = (m <= WILCOXON_EXACT_MAX) & (F.col("_maxt") == 1)
    exact_p = F.least(F.lit(1.0), 2 * _exact_wilcoxon_cdf(m, F.col("wilcoxon_stat")))
    per = per.withColumn("_p", F.when(exact_ok, exact_p).otherwise(D.normal_two_sided_p(z)))

    # Small samples with ties: enumerate every sign assignment of the average ranks.
    enum_keys = per.where((m <= WILCOXON_ENUM_MAX) & (F.col("_maxt") > 1)).select(*keys, "m", "wilcoxon_stat")
    ranks = ranked.join(enum_keys.select(*keys), list(keys)).join(
        ties.select(*keys, "_a", "_rank"), [*keys, "_a"]).groupBy(*keys).agg(
        F.array_sort(F.collect_list("_rank")).alias("_ranks"))
    masks = enum_keys.join(ranks, list(keys)).withColumn(
        "_mask", F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), F.col("m")).cast("int") - 1)))
    wp = F.aggregate(F.sequence(F.lit(0), F.col("m").cast("int") - 1), F.lit(0.0),
                     lambda a, i: a + F.when(F.pmod(F.floor(F.col("_mask") / F.pow(F.lit(2), i)), F.lit(2)) == 1,
                                             F.element_at(F.col("_ranks"), i + 1)).otherwise(F.lit(0.0)))
    tol = 1e-9
    enum = masks.withColumn("_w", wp).groupBy(*keys).agg(
        F.count_if(F.col("_w") <= F.col("wilcoxon_stat") + tol).alias("_le"),
        F.count(F.lit(1)).alias("_all"))
    enum = enum.select(*keys, F.least(F.lit(1.0), 2 * F.col("_le") / F.col("_all")).alias("_pe"))
    per = per.join(enum, list(keys), "left")
    # Keys with returns but no non-zero ones get m = 0 and nulls.
    keys_df = trades.select(*keys).distinct()
    out = keys_df.join(per, list(keys), "left")
    return out.select(*keys, F.coalesce(F.col("m"), F.lit(0)).cast("long").alias("m"),
                      F.when(F.col("m") > 0, F.col("wilcoxon_stat")).alias("wilcoxon_stat"),
                      F.when(F.col("m") > 0, F.coalesce(F.col("_pe"), F.col("_p"))).alias("wilcoxon_pval"))
