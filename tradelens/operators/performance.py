"""Per-system performance metrics of trade returns and profits.

Aggregates are plain ``groupBy`` aggregations: Spark combines them map-side,
so a system with a very large share of the trades is reduced in parallel.
"Returns" are the non-null ``PctGain`` values; a zero return is a loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import whole_days
from tradelens.operators import series as S
from tradelens.operators.trades import STARTING_EQUITY

KEY = ("system_id",)
DAYS_PER_YEAR = 365.25
RETURN_COL = "PctGain"


def _r() -> Column:
    """The return column."""
    return F.col(RETURN_COL)


def profit_factor_expr(gross_profit: Column, gross_loss: Column) -> Column:
    """Gross profit over gross loss; +Infinity when there is no loss."""
    return F.when(gross_loss == 0, F.lit(float("inf"))).otherwise(gross_profit / gross_loss)


def gross_aggs(r: Column | None = None) -> list[Column]:
    r = _r() if r is None else r
    return [F.coalesce(F.sum(F.when(r > 0, r)), F.lit(0.0)).alias("gross_profit"),
            F.abs(F.coalesce(F.sum(F.when(r <= 0, r)), F.lit(0.0))).alias("gross_loss")]


def profit_factor(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """gross_profit, gross_loss and their ratio per key."""
    return (trades.groupBy(*keys).agg(*gross_aggs())
            .withColumn("profit_factor", profit_factor_expr(F.col("gross_profit"), F.col("gross_loss"))))


def span_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_rows"),
            whole_days(F.min("DateIn"), F.max("DateOut")).alias("days")]


def trades_per_year_expr(n_rows: Column, days: Column) -> Column:
    return F.when((n_rows > 0) & (days > 0), n_rows / (days / F.lit(DAYS_PER_YEAR))).otherwise(F.lit(0.0))


def trades_per_year(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Rows / (days from the first DateIn to the last DateOut / 365.25); 0 if undefined."""
    return (trades.groupBy(*keys).agg(*span_aggs())
            .withColumn("trades_per_year", trades_per_year_expr(F.col("n_rows"), F.col("days"))))


def annualized_trade_return(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Mean return × trades per year."""
    agg = trades.groupBy(*keys).agg(*span_aggs(), F.avg(_r()).alias("_mean"))
    tpy = trades_per_year_expr(F.col("n_rows"), F.col("days"))
    return agg.select(*keys, tpy.alias("trades_per_year"), (F.col("_mean") * tpy).alias("ann_return"))


def sharpe_expr(mean: Column, std: Column, n: Column, tpy: Column) -> Column:
    """mean / σ × √(trades per year); 0 when σ is 0; null with fewer than two returns."""
    return F.when(n < 2, F.lit(None)).when(std == 0, F.lit(0.0)).otherwise(mean / std * F.sqrt(tpy))


def sharpe_ratio(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Annualised Sharpe ratio (risk-free rate 0) using each key's trades per year."""
    agg = trades.groupBy(*keys).agg(*span_aggs(), F.avg(_r()).alias("_mean"),
                                    F.stddev_samp(_r()).alias("_std"), F.count(_r()).alias("_n"))
    tpy = trades_per_year_expr(F.col("n_rows"), F.col("days"))
    return agg.select(*keys, tpy.alias("trades_per_year"),
                      sharpe_expr(F.col("_mean"), F.col("_std"), F.col("_n"), tpy).alias("sharpe"))


def cagr_profits_expr(end_value: Column, days: Column, has_profit: Column, n_rows: Column) -> Column:
    ok = has_profit & (n_rows > 0) & (days > 0) & (end_value > 0)
    return F.when(ok, F.pow(end_value / STARTING_EQUITY, F.lit(DAYS_PER_YEAR) / days) - 1)


def cagr_profits(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Growth of 100,000 plus total Profit over the trading span; null without Profit."""
    agg = trades.groupBy(*keys).agg(*span_aggs(), F.sum("Profit").alias("_sum"),
                                    F.max(F.col("Profit").isNotNull()).alias("_has"))
    end_value = F.when(F.col("_has"), STARTING_EQUITY + F.col("_sum"))
    return agg.select(*keys, end_value.alias("end_value"), "days",
                      cagr_profits_expr(end_value, F.col("days"), F.col("_has"), F.col("n_rows")).alias("cagr"))


def summary_metrics(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Count, win rate, mean, median, σ, profit factor, skewness, excess kurtosis, sem.

    Moments are the population ones (m3/m2^1.5, m4/m2² - 3). The median is an
    exact order statistic computed by position, not by one task's buffer.
    """
    agg = trades.groupBy(*keys).agg(
        F.count(_r()).alias("n_trades"),
        F.count_if(_r() > 0).alias("_wins"),
        F.avg(_r()).alias("mean_return"),
        F.stddev_samp(_r()).alias("std_return"),
        *gross_aggs(),
        F.skewness(_r()).alias("skewness"),
        F.kurtosis(_r()).alias("kurtosis"))
    med = S.quantile_columns(trades, keys, "PctGain", {"median_return": 0.5})
    n = F.col("n_trades")
    return (agg.join(med, list(keys), "left").select(
        *keys, n,
        F.when(n > 0, F.col("_wins") / n).alias("win_rate"),
        "mean_return", "median_return",
        F.when(n >= 2, F.col("std_return")).alias("std_return"),
        profit_factor_expr(F.col("gross_profit"), F.col("gross_loss")).alias("profit_factor"),
        "skewness", "kurtosis",
        F.when(n >= 2, F.col("std_return") / F.sqrt(n)).alias("sem")))
