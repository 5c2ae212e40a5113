"""Jobs that combine trades with equity curves, regimes and calendar years,
and the fragility verdict built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import equity as E
from tradelens.operators import fragility as FR
from tradelens.operators import periods as PD
from tradelens.plans import verdict as V
from tradelens.sources.sinks import stored
from tradelens.sources.tables import equity_rows, regimes, trade_rows

TRADE_COLS = ["system_id", "seq", "Trade", "DateIn", "DateOut", "PctGain", "Profit", "PctMAE", "Fraction"]


def _trades(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    return trade_rows(spark, base_dir, cols or TRADE_COLS)


def _equity_dd(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.drawdown(E.equity_positions(equity_rows(spark, base_dir)))


def trade_drawdown_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade tagged with its system's drawdown state when it closed."""
    tr = _trades(spark, base_dir, ["system_id", "seq", "Trade", "PctGain", "DateOut"])
    out = PD.trade_drawdown_asof(tr, PD.equity_state(_equity_dd(spark, base_dir)))
    return out.select("system_id", "seq", "Trade", "PctGain", "DateOut", "matched_date", "in_drawdown")


def equity_dip_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades closed in drawdown versus at the equity peak."""
    flagged = PD.dip_flags(_trades(spark, base_dir), _equity_dd(spark, base_dir))
    return PD.equity_dip_analysis(flagged)


def mae_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Is mean adverse excursion worse in drawdown than at the peak?"""
    return PD.mae_comparison(equity_dip_analysis(spark, base_dir))


def regime_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """(trade, regime) pairs for regimes that contain the whole trade."""
    tr = _trades(spark, base_dir, ["system_id", "seq", "Trade", "DateIn", "DateOut", "PctGain"])
    return PD.regime_trades(tr, regimes(spark, base_dir)).select(
        "system_id", "seq", "regime", "Trade", "DateIn", "DateOut", "PctGain")


def regime_equity_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity return of each system inside each regime period."""
    return PD.regime_equity_return(equity_rows(spark, base_dir), regimes(spark, base_dir))


def regime_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading results of each system inside each regime period."""
    return PD.regime_performance(_trades(spark, base_dir), equity_rows(spark, base_dir), regimes(spark, base_dir))


def annual_returns_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-year equity returns with trade counts, profit and outlier flags."""
    return PD.annual_returns_equity(equity_rows(spark, base_dir), _trades(spark, base_dir))


def annual_returns_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-year returns estimated from trades alone."""
    return PD.annual_returns_trades(_trades(spark, base_dir))


def annual_outlier_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, ±2σ band and outlier count of each system's yearly returns."""
    return PD.annual_outlier_years(PD.yearly_rows(equity_rows(spark, base_dir), _trades(spark, base_dir)))


def profit_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best year by profit and its share of the total."""
    return PD.profit_concentration(PD.yearly_rows(equity_rows(spark, base_dir), _trades(spark, base_dir)))


def trim_top_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades left after removing each system's top 5% by Profit (or return)."""
    return FR.trim_top_quantile(_trades(spark, base_dir)).select(
        "system_id", "seq", "Trade", "PctGain", "Profit", "threshold")


def outlier_stress_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key metrics before and after removing the top 5% of trades."""
    tr = _trades(spark, base_dir)
    return V.fragility_parts(tr, equity_rows(spark, base_dir))["stress"]


def significance_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    """t-test before and after removing the top 5% of returns."""
    return FR.significance_decay(_trades(spark, base_dir, ["system_id", "seq", "PctGain"]))


def fragility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROBUST / FRAGILE verdict per system."""
    return stored(V.fragility_report(_trades(spark, base_dir), equity_rows(spark, base_dir)), "fragility_verdicts")


def system_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All systems screened on one table, ranked by Sharpe."""
    return V.system_scorecard(_trades(spark, base_dir), equity_rows(spark, base_dir))


# --- SQL statements of the same results -------------------------------------------

REGIME_TRADES_SQL = """
SELECT t.system_id, t.seq, r.regime, t.Trade, t.DateIn, t.DateOut, t.PctGain
FROM (SELECT DISTINCT system_id, seq, Trade, DateIn, DateOut, PctGain FROM trade_list) t
JOIN regimes r ON t.DateIn >= r.period_start AND t.DateOut <= r.period_end
"""

REGIME_EQUITY_RETURN_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
a AS (SELECT e.system_id, r.regime, count(*) AS n, arg_min_null(e.equity, (e.Date, e.seq)) AS f,
        arg_max_null(e.equity, (e.Date, e.seq)) AS l
      FROM e JOIN regimes r ON e.Date >= r.period_start AND e.Date <= r.period_end GROUP BY ALL)
SELECT k.system_id, r.regime, CAST(coalesce(a.n, 0) AS BIGINT) AS n_rows,
  CASE WHEN a.n >= 2 AND a.f <> 0 THEN a.l / a.f - 1 END AS net_return
FROM (SELECT DISTINCT system_id FROM e) k CROSS JOIN regimes r
LEFT JOIN a ON a.system_id = k.system_id AND a.regime = r.regime
"""

ANNUAL_RETURNS_TRADES_SQL = """
WITH t AS (SELECT DISTINCT system_id, seq, DateOut, PctGain, Profit, Fraction FROM trade_list),
p AS (SELECT system_id, count(Profit) > 0 AS hp, count(Fraction) > 0 AS hf FROM t GROUP BY system_id),
y AS (SELECT t.system_id, CAST(year(DateOut) AS INT) AS year,
        coalesce(sum(CASE WHEN p.hf THEN PctGain * Fraction ELSE PctGain END), 0) AS net_return,
        CAST(count(PctGain) AS BIGINT) AS n_trades, any_value(p.hp) AS hp, coalesce(sum(Profit), 0) AS pr
      FROM t JOIN p USING (system_id) WHERE DateOut IS NOT NULL GROUP BY ALL),
z AS (SELECT *, CASE WHEN hp THEN pr ELSE net_return END AS net_profit,
        avg(net_return) OVER (PARTITION BY system_id) AS m, stddev_samp(net_return) OVER (PARTITION BY system_id) AS s
      FROM y)
SELECT system_id, year, net_return, n_trades, net_profit,
  CASE WHEN coalesce(s, 0) <> 0 THEN (net_return - m) / s ELSE 0 END AS z_score,
  coalesce(abs(CASE WHEN coalesce(s, 0) <> 0 THEN (net_return - m) / s ELSE 0 END) > 2, false) AS outlier_year
FROM z
"""

ANNUAL_RETURNS_EQUITY_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve WHERE Date IS NOT NULL),
t AS (SELECT DISTINCT system_id, seq, DateOut, PctGain, Profit FROM trade_list),
p AS (SELECT system_id, count(Profit) > 0 AS hp FROM t GROUP BY system_id),
ye AS (SELECT system_id, CAST(year(Date) AS INT) AS year,
         arg_min(equity, (Date, seq)) FILTER (WHERE equity IS NOT NULL) AS f,
         arg_max(equity, (Date, seq)) FILTER (WHERE equity IS NOT NULL) AS l FROM e GROUP BY ALL),
yt AS (SELECT system_id, CAST(year(DateOut) AS INT) AS year, count(PctGain) AS n, coalesce(sum(Profit), 0) AS pr
       FROM t WHERE DateOut IS NOT NULL GROUP BY ALL),
y AS (SELECT ye.system_id, ye.year, CASE WHEN ye.f <> 0 THEN ye.l / ye.f - 1 END AS net_return,
        CAST(coalesce(yt.n, 0) AS BIGINT) AS n_trades,
        CASE WHEN coalesce(p.hp, false) THEN coalesce(yt.pr, 0) ELSE ye.l - ye.f END AS net_profit
      FROM ye LEFT JOIN yt USING (system_id, year) LEFT JOIN p USING (system_id)),
z AS (SELECT *, avg(net_return) OVER (PARTITION BY system_id) AS m,
        stddev_samp(net_return) OVER (PARTITION BY system_id) AS s FROM y)
SELECT system_id, year, net_return, n_trades, net_profit,
  CASE WHEN coalesce(s, 0) <> 0 THEN (net_return - m) / s ELSE 0 END AS z_score,
  coalesce(abs(CASE WHEN coalesce(s, 0) <> 0 THEN (net_return - m) / s ELSE 0 END) > 2, false) AS outlier_year
FROM z
"""

TRIM_TOP_QUANTILE_SQL = """
WITH t AS (SELECT DISTINCT system_id, seq, Trade, PctGain, Profit FROM trade_list),
p AS (SELECT system_id, count(Profit) > 0 AS hp FROM t GROUP BY system_id),
v AS (SELECT t.*, CASE WHEN p.hp THEN Profit ELSE PctGain END AS v FROM t JOIN p USING (system_id)),
q AS (SELECT system_id, quantile_cont(v, 0.95) AS threshold FROM v WHERE v IS NOT NULL GROUP BY system_id)
SELECT v.system_id, v.seq, v.Trade, v.PctGain, v.Profit, q.threshold FROM v JOIN q USING (system_id)
WHERE v.v <= q.threshold
"""
