"""Time-based breakdowns: drawdown state of each trade (as-of join), market
regimes (interval joins), calendar years, profit concentration, and the
drawdown-versus-peak comparison of trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators import performance as P
from tradelens.operators import series as S
from tradelens.operators import trades as T

KEY = ("system_id",)
RETURN_COL = "PctGain"


def _r() -> Column:
    """The return column."""
    return F.col(RETURN_COL)


# A regime calendar is broadcast only below this many rows (checked by a count).
CALENDAR_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """The calendar broadcast when a count proves it small, else joined by shuffle."""
    return S.small_side(df, CALENDAR_MAX_ROWS)


# --- as-of join ----------------------------------------------------------------------

def equity_state(dd: DataFrame) -> DataFrame:
    """Per equity row: in_dd = equity below its running peak (false on null equity)."""
    return dd.withColumn("in_dd", F.coalesce(F.col("equity") < F.col("highest_high"), F.lit(False)))


def trade_drawdown_asof(trades: DataFrame, equity: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Backward as-of join: each trade takes the state of the last equity row of
    its key with Date <= DateOut (highest seq on equal dates).

    ``equity`` carries ``Date``, ``seq`` and ``in_dd``. Each calendar day with equity rows or
    trades knows its own equity rows and the last one before it, so trades meet them by an
    equality join on the day, and only days are put in order. No match, or a null DateOut, gives false.
    """
    own = equity.where(F.col("Date").isNotNull()).groupBy(*keys, F.to_date("Date").alias("_day")).agg(
        F.array_sort(F.collect_list(F.struct("Date", "seq", "in_dd"))).alias("_rows"))
    closed = trades.withColumn("_day", F.to_date("DateOut"))
    days = own.join(closed.where(F.col("_day").isNotNull()).select(*keys, "_day").distinct(), [*keys, "_day"], "full")
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.last(F.try_element_at("_rows", F.lit(-1)), ignorenulls=True).over(earlier))
    same_day = F.try_element_at(F.filter("_rows", lambda row: row["Date"] <= F.col("DateOut")), F.lit(-1))
    return (closed.join(days, [*keys, "_day"], "left").withColumn("_match", F.coalesce(same_day, F.col("_before")))
            .withColumns({"matched_date": F.col("_match.Date"), "in_drawdown": F.coalesce(F.col("_match.in_dd"), F.lit(False))})
            .drop("_day", "_rows", "_before", "_match"))


# --- regimes -------------------------------------------------------------------------

def regime_trades(trades: DataFrame, regimes: DataFrame) -> DataFrame:
    """(trade, regime) pairs where the regime contains the whole trade."""
    reg = bounded_broadcast(regimes.select("regime", "period_start", "period_end"))
    cond = (F.col("DateIn") >= F.col("period_start")) & (F.col("DateOut") <= F.col("period_end"))
    return trades.join(reg, cond)


def regime_equity_return(equity: DataFrame, regimes: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key and regime: rows inside the period and last / first equity - 1."""
    reg = bounded_broadcast(regimes.select("regime", "period_start", "period_end"))
    inside = equity.join(reg, (F.col("Date") >= F.col("period_start")) & (F.col("Date") <= F.col("period_end")))
    order = F.struct("Date", "seq")
    agg = inside.groupBy(*keys, "regime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("equity", order).alias("_first"), F.max_by("equity", order).alias("_last"))
    # Every (system, regime) pair gets a row: systems times the bounded calendar.
    grid = equity.select(*keys).distinct().crossJoin(reg.select("regime"))
    out = grid.join(agg, [*keys, "regime"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    ret = F.when((n >= 2), F.try_divide(F.col("_last"), F.col("_first")) - 1)
    return out.select(*keys, "regime", n.alias("n_rows"), ret.alias("net_return"))


def regime_performance(trades: DataFrame, equity: DataFrame, regimes: DataFrame,
                       keys: Sequence[str] = KEY) -> DataFrame:
    """Per key with trades and every regime: trade count, return, win rate, profit factor."""
    pres = T.column_presence(trades, keys)
    inside = regime_trades(trades, regimes).join(pres, list(keys))
    port = F.when(F.col("has_fraction"), _r() * F.col("Fraction")).otherwise(_r())
    agg = inside.groupBy(*keys, "regime").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_if(_r() > 0).alias("_wins"),
        F.coalesce(F.sum(port), F.lit(0.0)).alias("_sum"), *P.gross_aggs())
    eq_ret = regime_equity_return(equity, regimes, keys).select(*keys, "regime", F.col("net_return").alias("_eq_ret"))
    has_eq = equity.select(*keys).distinct().withColumn("_has_eq", F.lit(True))
    # Every (system, regime) pair gets a row: systems times the bounded calendar.
    grid = trades.select(*keys).distinct().crossJoin(bounded_broadcast(regimes.select("regime")))
    out = (grid.join(agg, [*keys, "regime"], "left").join(has_eq, list(keys), "left")
           .join(eq_ret, [*keys, "regime"], "left"))
    n = F.coalesce(F.col("n_trades"), F.lit(0)).cast("long")
    has = n > 0
    net = F.when(has, F.when(F.coalesce(F.col("_has_eq"), F.lit(False)), F.col("_eq_ret")).otherwise(F.col("_sum")))
    return out.select(*keys, "regime", n.alias("n_trades"), net.alias("net_return"),
                      F.when(has, F.col("_wins") / n).alias("win_rate"),
                      F.when(has, P.profit_factor_expr(F.col("gross_profit"), F.col("gross_loss"))).alias("profit_factor"))


# --- calendar years --------------------------------------------------------------------

def with_outlier_years(yearly: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Add z_score against the key's mean and sample σ of yearly returns, and outlier_year."""
    stats = yearly.groupBy(*keys).agg(F.avg("net_return").alias("_m"), F.stddev_samp("net_return").alias("_s"))
    z = F.when(F.coalesce(F.col("_s"), F.lit(0.0)) != 0, (F.col("net_return") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    return (yearly.join(stats, list(keys)).withColumn("z_score", z)
            .withColumn("outlier_year", F.coalesce(F.abs(F.col("z_score")) > 2, F.lit(False)))
            .drop("_m", "_s"))


def annual_returns_equity(equity: DataFrame, trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key and calendar year of the equity curve: last/first non-null equity - 1,
    that year's trade count and profit, and the outlier flag."""
    valued = equity.where(F.col("Date").isNotNull())
    order = F.when(F.col("equity").isNotNull(), F.struct("Date", "seq"))
    years = valued.groupBy(*keys, F.year("Date").alias("year")).agg(
        F.min_by("equity", order).alias("_first"), F.max_by("equity", order).alias("_last"))
    tr_year = trades.where(F.col("DateOut").isNotNull()).groupBy(*keys, F.year("DateOut").alias("year")).agg(
        F.count(_r()).alias("_n"), F.coalesce(F.sum("Profit"), F.lit(0.0)).alias("_profit"))
    pres = T.column_presence(trades, keys).select(*keys, "has_profit")
    out = years.join(tr_year, [*keys, "year"], "left").join(pres, list(keys), "left")
    net_return = F.try_divide(F.col("_last"), F.col("_first")) - 1
    net_profit = F.when(F.coalesce(F.col("has_profit"), F.lit(False)), F.coalesce(F.col("_profit"), F.lit(0.0))) \
        .otherwise(F.col("_last") - F.col("_first"))
    yearly = out.select(*keys, F.col("year").cast("int"), net_return.alias("net_return"),
                        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_trades"),
                        net_profit.alias("net_profit"))
    return with_outlier_years(yearly, keys)


def annual_returns_trades(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key and exit year, from trades alone: summed (not compounded) returns."""
    pres = S.per_key(T.column_presence(trades, keys))
    x = trades.where(F.col("DateOut").isNotNull()).join(pres, list(keys))
    port = F.when(F.col("has_fraction"), _r() * F.col("Fraction")).otherwise(_r())
    agg = x.groupBy(*keys, F.year("DateOut").alias("year"), "has_profit").agg(
        F.coalesce(F.sum(port), F.lit(0.0)).alias("net_return"), F.count(_r()).alias("n_trades"),
        F.coalesce(F.sum("Profit"), F.lit(0.0)).alias("_profit"))
    yearly = agg.select(*keys, F.col("year").cast("int"), "net_return", F.col("n_trades").cast("long"),
                        F.when(F.col("has_profit"), F.col("_profit")).otherwise(F.col("net_return")).alias("net_profit"))
    return with_outlier_years(yearly, keys)


def yearly_rows(equity: DataFrame, trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Equity-based years for keys with equity rows, trade-based years for the rest."""
    from_eq = annual_returns_equity(equity, trades, keys)
    eq_keys = S.per_key(equity.select(*keys).distinct())
    from_tr = annual_returns_trades(trades.join(eq_keys, list(keys), "left_anti"), keys)
    return from_eq.unionByName(from_tr)


def annual_outlier_years(yearly: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key: number of years, mean and σ of yearly returns, the ±2σ band, outliers."""
    agg = yearly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("net_return").alias("mean_return"),
        F.stddev_samp("net_return").alias("std_return"),
        F.count_if("outlier_year").alias("n_outlier_years"))
    pos = F.coalesce(F.col("std_return") > 0, F.lit(False))
    return agg.select(*keys, F.col("n_years").cast("long"), "mean_return", "std_return",
                      F.when(pos, F.col("mean_return") + 2 * F.col("std_return")).alias("upper"),
                      F.when(pos, F.col("mean_return") - 2 * F.col("std_return")).alias("lower"),
                      F.col("n_outlier_years").cast("long"))


def profit_concentration(yearly: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Best year by net profit (earliest on ties) and its share of the total."""
    agg = yearly.groupBy(*keys).agg(
        F.max_by("year", F.struct(F.col("net_profit"), -F.col("year"))).alias("best_year"),
        F.max("net_profit").alias("best_profit"), F.sum("net_profit").alias("total_profit"))
    share = F.when(F.col("total_profit") == 0, F.lit(0.0)).otherwise(F.col("best_profit") / F.col("total_profit"))
    return agg.select(*keys, F.col("best_year").cast("int"), "best_profit", "total_profit",
                      share.alias("contribution_pct"))


# --- in drawdown versus at peak ----------------------------------------------------------

SIDES = ("in_drawdown", "at_peak")


def dip_flags(trades: DataFrame, equity_dd: DataFrame, keys: Sequence[str] = KEY, *,
              block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each trade with ``in_drawdown``: by the equity curve (as-of) when the key has
    one, else by the equity rebuilt from its trades."""
    eq_keys = S.per_key(equity_dd.select(*keys).distinct())
    with_eq = trades.join(eq_keys, list(keys), "left_semi")
    without = trades.join(eq_keys, list(keys), "left_anti")
    asof = trade_drawdown_asof(with_eq, equity_state(equity_dd), keys)
    rebuilt = T.equity_from_trades(T.ensure_positions(without, keys, block_rows=block_rows), keys,
                                   block_rows=block_rows).withColumnRenamed("in_dd", "in_drawdown")
    cols = [c for c in trades.columns if c not in (S.POS, S.SINGLE)] + ["in_drawdown"]
    return asof.select(*cols).unionByName(rebuilt.select(*cols))


def equity_dip_analysis(flagged: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Two rows per key (in_drawdown, at_peak): n, win rate, mean return,
    profit factor and mean MAE of the trades on that side."""
    aggs = []
    for side, cond in (("in_drawdown", F.col("in_drawdown")), ("at_peak", ~F.col("in_drawdown"))):
        r = F.when(cond, _r())
        aggs += [F.count_if(cond).alias(f"{side}__n"), F.count_if(cond & (_r() > 0)).alias(f"{side}__w"),
                 F.avg(r).alias(f"{side}__avg"),
                 F.coalesce(F.sum(F.when(r > 0, r)), F.lit(0.0)).alias(f"{side}__gp"),
                 F.abs(F.coalesce(F.sum(F.when(r <= 0, r)), F.lit(0.0))).alias(f"{side}__gl"),
                 F.avg(F.when(cond, F.col("PctMAE"))).alias(f"{side}__mae")]
    agg = flagged.groupBy(*keys).agg(*aggs)
    rows = []
    for side in SIDES:
        n = F.col(f"{side}__n")
        rows.append(F.struct(
            F.lit(side).alias("side"), n.cast("long").alias("n"),
            F.when(n > 0, F.col(f"{side}__w") / n).alias("win_rate"),
            F.col(f"{side}__avg").alias("avg_profit"),
            F.when(n > 0, P.profit_factor_expr(F.col(f"{side}__gp"), F.col(f"{side}__gl"))).alias("profit_factor"),
            F.col(f"{side}__mae").alias("avg_mae")))
    return agg.select(*keys, F.inline(F.array(*rows)))


def mae_comparison(dip: DataFrame, keys: Sequence[str] = KEY, *, tolerance: float = 0.005) -> DataFrame:
    """Whether mean MAE is worse for trades closed in drawdown than at the peak."""
    wide = dip.groupBy(*keys).agg(
        F.max(F.when(F.col("side") == "in_drawdown", F.col("avg_mae"))).alias("mae_in_drawdown"),
        F.max(F.when(F.col("side") == "at_peak", F.col("avg_mae"))).alias("mae_at_peak"))
    both = (F.col("mae_in_drawdown").isNotNull() & F.col("mae_at_peak").isNotNull()
            & (F.col("mae_in_drawdown") != 0) & (F.col("mae_at_peak") != 0))
    diff = F.when(both, F.col("mae_in_drawdown") - F.col("mae_at_peak"))
    label = F.when(diff < -tolerance, "worse").when(F.abs(diff) <= tolerance, "similar")
    return wide.select(*keys, "mae_in_drawdown", "mae_at_peak", diff.alias("mae_diff"), label.alias("label"))
