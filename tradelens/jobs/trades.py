"""Trade-list jobs: rolling trade statistics and per-system performance metrics.

Each job reads ``trade_list`` from ``base_dir``, keeps one row per
(system_id, seq) and orders each system's trades by seq (file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import performance as P
from tradelens.operators import trades as T
from tradelens.sources.tables import TRADE_COLUMNS, trade_rows

RANGE_LO = 100
RANGE_HI = 500
BASE = ["system_id", "seq", "Trade", "PctGain"]


def _series(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return T.trade_positions(trade_rows(spark, base_dir, columns))


def rolling_win_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win share over the last 25-200 trades with a ±4σ control band."""
    return T.rolling_win_rate(_series(spark, base_dir, BASE)).select(*BASE, "win", *T.WIN_COLUMNS)


def rolling_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean return over the last 25-200 trades with a ±4σ control band."""
    return T.rolling_gain(_series(spark, base_dir, BASE)).select(*BASE, *T.GAIN_COLUMNS)


def trades_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every input column plus the rolling win-rate and gain groups."""
    sheet = T.trades_sheet(_series(spark, base_dir))
    return sheet.select(*TRADE_COLUMNS, "trade_num", "pct_gain", "win", *T.WIN_COLUMNS, *T.GAIN_COLUMNS)


def trade_range_slice(spark: SparkSession, base_dir: str, lo: int = RANGE_LO, hi: int = RANGE_HI) -> DataFrame:
    """Rolling metrics over all trades, shown for trade numbers lo..hi."""
    sheet = T.trades_sheet(_series(spark, base_dir, BASE))
    return sheet.where(F.col("Trade").between(lo, hi)).select(*BASE, "win_pct_avg", "gain_avg")


def equity_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity path rebuilt from the trades, its peak and the below-peak flag."""
    cols = BASE + ["Profit", "Fraction"]
    return T.equity_from_trades(_series(spark, base_dir, cols)).select(*BASE, "value", "peak", "in_dd")


def summary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, win rate, mean, median, σ, profit factor, skewness, kurtosis, sem."""
    return P.summary_metrics(trade_rows(spark, base_dir, ["system_id", "seq", "PctGain"]))


def profit_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross gains over gross losses of the returns."""
    return P.profit_factor(trade_rows(spark, base_dir, ["system_id", "seq", "PctGain"]))


def trades_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades per year over each system's trading span."""
    return P.trades_per_year(trade_rows(spark, base_dir, ["system_id", "seq", "DateIn", "DateOut"]))


def annualized_trade_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean return scaled by trades per year."""
    return P.annualized_trade_return(trade_rows(spark, base_dir, ["system_id", "seq", "DateIn", "DateOut", "PctGain"]))


def sharpe_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of the returns."""
    return P.sharpe_ratio(trade_rows(spark, base_dir, ["system_id", "seq", "DateIn", "DateOut", "PctGain"]))


def cagr_profits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound growth of 100,000 plus total Profit."""
    return P.cagr_profits(trade_rows(spark, base_dir, ["system_id", "seq", "DateIn", "DateOut", "Profit"]))


def max_drawdown_profits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest drawdown of 100,000 plus running Profit."""
    return T.profit_path_drawdown(_series(spark, base_dir, ["system_id", "seq", "Profit"]))


def max_drawdown_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest drawdown of the compounded returns."""
    return T.compounded_drawdown(_series(spark, base_dir, ["system_id", "seq", "PctGain"]))


# --- SQL statements of the same results -------------------------------------------

_T = "WITH t AS (SELECT DISTINCT * FROM trade_list)\n"

PROFIT_FACTOR_SQL = _T + """
SELECT system_id, coalesce(sum(PctGain) FILTER (WHERE PctGain > 0), 0) AS gross_profit,
  abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) AS gross_loss,
  CASE WHEN abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) = 0 THEN 'Infinity'::DOUBLE
       ELSE coalesce(sum(PctGain) FILTER (WHERE PctGain > 0), 0)
            / abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) END AS profit_factor
FROM t GROUP BY system_id
"""

TRADES_PER_YEAR_SQL = _T + """
SELECT system_id, count(*) AS n_rows, CAST(floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) AS BIGINT) AS days,
  CASE WHEN floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) > 0
       THEN count(*) / (floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) / 365.25) ELSE 0 END AS trades_per_year
FROM t GROUP BY system_id
"""

ANNUALIZED_TRADE_RETURN_SQL = _T + """
SELECT system_id, trades_per_year, mean_r * trades_per_year AS ann_return FROM (
  SELECT system_id, avg(PctGain) AS mean_r,
    CASE WHEN floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) > 0
         THEN count(*) / (floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) / 365.25) ELSE 0 END AS trades_per_year
  FROM t GROUP BY system_id)
"""

SHARPE_RATIO_SQL = _T + """
SELECT system_id, tpy AS trades_per_year,
  CASE WHEN n < 2 THEN NULL WHEN s = 0 THEN 0 ELSE m / s * sqrt(tpy) END AS sharpe
FROM (SELECT system_id, count(PctGain) AS n, avg(PctGain) AS m, stddev_samp(PctGain) AS s,
        CASE WHEN floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) > 0
             THEN count(*) / (floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) / 365.25) ELSE 0 END AS tpy
      FROM t GROUP BY system_id)
"""

CAGR_PROFITS_SQL = _T + """
SELECT system_id, end_value, days,
  CASE WHEN end_value IS NOT NULL AND days > 0 AND end_value > 0
       THEN pow(end_value / 100000, 365.25 / days) - 1 END AS cagr
FROM (SELECT system_id, CASE WHEN count(Profit) > 0 THEN 100000 + sum(Profit) END AS end_value,
        CAST(floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) AS BIGINT) AS days FROM t GROUP BY system_id)
"""

SUMMARY_METRICS_SQL = _T + """
SELECT system_id, count(PctGain) AS n_trades,
  CASE WHEN count(PctGain) > 0 THEN count(PctGain) FILTER (WHERE PctGain > 0) / count(PctGain) END AS win_rate,
  avg(PctGain) AS mean_return, quantile_cont(PctGain, 0.5) AS median_return,
  CASE WHEN count(PctGain) >= 2 THEN stddev_samp(PctGain) END AS std_return,
  CASE WHEN abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) = 0 THEN 'Infinity'::DOUBLE
       ELSE coalesce(sum(PctGain) FILTER (WHERE PctGain > 0), 0)
            / abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) END AS profit_factor,
  CASE WHEN var_pop(PctGain) > 0 THEN
    avg(pow(PctGain - m, 3)) / pow(var_pop(PctGain), 1.5) END AS skewness,
  CASE WHEN var_pop(PctGain) > 0 THEN kurtosis_pop(PctGain) END AS kurtosis,
  CASE WHEN count(PctGain) >= 2 THEN stddev_samp(PctGain) / sqrt(count(PctGain)) END AS sem
FROM (SELECT *, avg(PctGain) OVER (PARTITION BY system_id) AS m FROM t) GROUP BY system_id
"""

MAX_DRAWDOWN_PROFITS_SQL = _T + """
, e AS (SELECT system_id, seq, CASE WHEN Profit IS NOT NULL THEN 100000 + sum(Profit) OVER
          (PARTITION BY system_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS v FROM t),
p AS (SELECT *, max(v) OVER (PARTITION BY system_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk FROM e)
SELECT system_id, min((v - pk) / nullif(pk, 0)) AS max_dd FROM p GROUP BY system_id
"""

MAX_DRAWDOWN_RETURNS_SQL = _T + """
, r AS (SELECT system_id, seq, exp(sum(ln(1 + PctGain)) OVER (PARTITION BY system_id ORDER BY seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS v FROM t WHERE PctGain IS NOT NULL),
p AS (SELECT *, max(v) OVER (PARTITION BY system_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk FROM r)
SELECT k.system_id, m.max_dd FROM (SELECT DISTINCT system_id FROM t) k
LEFT JOIN (SELECT system_id, min((v - pk) / nullif(pk, 0)) AS max_dd FROM p GROUP BY system_id) m USING (system_id)
"""

ROLLING_WIN_RATE_SQL = _T + """
, w AS (SELECT system_id, seq, Trade, PctGain, CASE WHEN PctGain > 0 THEN 1 ELSE 0 END::BIGINT AS win,
  row_number() OVER (PARTITION BY system_id ORDER BY seq) AS pos FROM t),
r AS (SELECT *,
""" + ",\n".join(
    f"  CASE WHEN pos >= {n} THEN avg(win) OVER (PARTITION BY system_id ORDER BY seq ROWS BETWEEN {n - 1} "
    f"PRECEDING AND CURRENT ROW) END AS win_pct_{n}" for n in T.ROLL_WINDOWS) + """ FROM w),
a AS (SELECT *, (win_pct_25 + win_pct_50 + win_pct_100 + win_pct_200) / 4 AS win_pct_avg FROM r),
s AS (SELECT *, CASE WHEN count(win_pct_avg) OVER w25 = 25 THEN stddev_samp(win_pct_avg) OVER w25 END AS win_pct_std
      FROM a WINDOW w25 AS (PARTITION BY system_id ORDER BY seq ROWS BETWEEN 24 PRECEDING AND CURRENT ROW))
SELECT system_id, seq, Trade, PctGain, win, win_pct_25, win_pct_50, win_pct_100, win_pct_200, win_pct_avg,
  win_pct_std, win_pct_avg + 4 * win_pct_std AS win_pct_upper, win_pct_avg - 4 * win_pct_std AS win_pct_lower FROM s
"""

ROLLING_GAIN_SQL = _T + """
, r AS (SELECT system_id, seq, Trade, PctGain,
""" + ",\n".join(
    f"  CASE WHEN count(PctGain) OVER (PARTITION BY system_id ORDER BY seq ROWS BETWEEN {n - 1} PRECEDING AND "
    f"CURRENT ROW) = {n} THEN avg(PctGain) OVER (PARTITION BY system_id ORDER BY seq ROWS BETWEEN {n - 1} "
    f"PRECEDING AND CURRENT ROW) END AS gain_avg_{n}" for n in T.ROLL_WINDOWS) + """ FROM t),
a AS (SELECT *, (gain_avg_25 + gain_avg_50 + gain_avg_100 + gain_avg_200) / 4 AS gain_avg FROM r),
s AS (SELECT *, CASE WHEN count(gain_avg) OVER w25 = 25 THEN stddev_samp(gain_avg) OVER w25 END AS gain_std
      FROM a WINDOW w25 AS (PARTITION BY system_id ORDER BY seq ROWS BETWEEN 24 PRECEDING AND CURRENT ROW))
SELECT system_id, seq, Trade, PctGain, gain_avg_25, gain_avg_50, gain_avg_100, gain_avg_200, gain_avg, gain_std,
  gain_avg + 4 * gain_std AS gain_upper, gain_avg - 4 * gain_std AS gain_lower FROM s
"""
