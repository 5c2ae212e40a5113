"""Jobs that set results side by side: calendar years, kinds of trades, live trading
and the time before it, and all systems held as one portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.distributions import t_two_sided_p
from tradelens.operators import equity as E
from tradelens.operators import performance as P
from tradelens.operators import series as S
from tradelens.operators import trades as T
from tradelens.operators.similarity import most_similar
from tradelens.sources.tables import equity_rows, read_table, trade_rows

BREAKDOWN_COLUMNS = ("Strategy", "Symbol", "Side", "Reason")
DEFAULT_LIVE_START = "2025-08-25"
PHASE_KEYS = ("system_id", "phase")
PHASE_METRICS = ("n_trades", "win_rate", "mean_return", "profit_factor", "cagr", "max_dd")


def _return_aggs() -> list:
    """n_returns, win_rate and mean_return of the non-null returns, and the parts of the profit factor."""
    r = F.col("PctGain")
    return [F.count(r).alias("n_returns"), F.try_divide(F.count_if(r > 0), F.count(r)).alias("win_rate"),
            F.avg(r).alias("mean_return"), *P.gross_aggs()]


def yearly_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest drawdown of each curve within each calendar year, from all earlier peaks (max_dd)
    and from peaks of that year alone (year_dd), with the year's return."""
    keys = ("system_id", "year")
    whole = E.drawdown(E.equity_positions(equity_rows(spark, base_dir)))
    dated = (whole.withColumns({"whole_dd": F.col("drawdown"), "year": F.year("Date")})
             .drop("highest_high", "drawdown").where(F.col("year").isNotNull()))
    place = F.when(F.col("equity").isNotNull(), F.col(S.POS))
    return E.drawdown(dated, keys).groupBy(*keys).agg(
        F.min("whole_dd").alias("max_dd"), F.min("drawdown").alias("year_dd"),
        (F.try_divide(F.max_by("equity", place), F.min_by("equity", place)) - 1).alias("net_return"))


def rolling_sharpe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of each system's last 25 to 200 trades; 0 if their returns are all equal."""
    base = ["system_id", "seq", "Trade", "PctGain"]
    trades = trade_rows(spark, base_dir, [*base, "DateIn", "DateOut"])
    pace = P.trades_per_year(trades).select("system_id", "trades_per_year")

    def build(df: DataFrame, w) -> DataFrame:
        part = min(T.ROLL_WINDOWS)
        df = S.with_part_values(df, w, "ret", F.col("PctGain"), part, max(T.ROLL_WINDOWS))
        for n in T.ROLL_WINDOWS:
            total, squares = S.part_moments("ret", part, n)
            df = df.withColumn(f"sharpe_{n}", F.when(squares == 0, F.lit(0.0)).otherwise(total / n / F.sqrt(squares / (n - 1))))
        return S.drop_window_values(df)

    rolled = S.rolling(T.trade_positions(trades.select(*base)), T.KEY, max(T.ROLL_WINDOWS) - 1, build)
    return rolled.join(pace, "system_id").select(
        *base, *[(F.col(f"sharpe_{n}") * F.sqrt("trades_per_year")).alias(f"sharpe_{n}") for n in T.ROLL_WINDOWS])


def trade_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of each system's trades by strategy, symbol, side and exit reason. Case and padding
    of these cells don't matter; null and blank cells are one value."""
    trades = trade_rows(spark, base_dir, ["system_id", "seq", *BREAKDOWN_COLUMNS, "PctGain", "Profit"])
    cells = F.array(*[F.struct(F.lit(c).alias("dimension"), F.coalesce(F.trim(F.lower(c)), F.lit("")).alias("value"))
                      for c in BREAKDOWN_COLUMNS])
    keys = ["system_id", "dimension", "value"]
    return (trades.select("system_id", "PctGain", "Profit", F.inline(cells)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_trades"), *_return_aggs(), F.sum("Profit").alias("net_profit"))
            .select(*keys, "n_trades", "win_rate", "mean_return",
                    P.profit_factor_expr(F.col("gross_profit"), F.col("gross_loss")).alias("profit_factor"), "net_profit"))


def daily_returns(curves: DataFrame) -> DataFrame:
    """system_id, day and return since the system's previous day, from each day's last positive equity."""
    closes = (curves.where((F.col("equity") > 0) & F.col("Date").isNotNull())
              .groupBy("system_id", F.to_date("Date").alias("day")).agg(F.max_by("equity", F.struct("Date", "seq")).alias("close")))
    before = F.lag("close").over(Window.partitionBy("system_id").orderBy("day"))
    return closes.select("system_id", "day", (F.col("close") / before - 1).alias("day_return")).where("day_return is not null")


def portfolio_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity and drawdown of 100,000 spread evenly over all systems with a return on the day.

    The running values take one row per calendar day, whatever the number of systems.
    """
    days = daily_returns(equity_rows(spark, base_dir)).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_systems"), F.avg("day_return").alias("portfolio_return"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    start = F.lit(T.STARTING_EQUITY)
    return (days.withColumn("equity", start * F.product(1 + F.col("portfolio_return")).over(so_far))
            .withColumn("highest_high", F.greatest(start, F.max("equity").over(so_far)))
            .withColumn("drawdown", F.col("equity") / F.col("highest_high") - 1))


def similar_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five systems whose daily returns move most like each system's own."""
    return most_similar(daily_returns(equity_rows(spark, base_dir)))


def compare_phases(systems: DataFrame, trades: DataFrame, curves: DataFrame, default_start: str) -> DataFrame:
    """One row per system: results before and since its live start, and Welch's t-test of the returns."""
    start = F.coalesce(F.col("live_start").cast("timestamp_ntz"), F.lit(default_start).cast("timestamp_ntz"))
    systems = systems.select("system_id", start.alias("live_start"))

    def phased(df: DataFrame, at: str) -> DataFrame:
        phase = F.when(F.col(at) >= F.col("live_start"), "live").when(F.col(at) < F.col("live_start"), "backtest")
        return df.join(systems, "system_id").withColumn("phase", phase).drop("live_start").where("phase is not null")

    returns = phased(trades, "DateIn").groupBy(*PHASE_KEYS).agg(*_return_aggs(), F.var_samp("PctGain").alias("var"))
    equity = phased(curves, "Date")
    growth = E.cagr_equity(equity, PHASE_KEYS).select(*PHASE_KEYS, "cagr")
    depth = E.max_drawdown(E.drawdown(E.equity_positions(equity, PHASE_KEYS), PHASE_KEYS), PHASE_KEYS)
    figures = returns.join(growth.join(depth, list(PHASE_KEYS)), list(PHASE_KEYS), "full").select(
        *PHASE_KEYS, F.coalesce("n_returns", F.lit(0)).alias("n_trades"), "win_rate", "mean_return",
        P.profit_factor_expr(F.coalesce("gross_profit", F.lit(0.0)), F.coalesce("gross_loss", F.lit(0.0))).alias("profit_factor"),
        "cagr", "max_dd", "var")
    both = figures.groupBy("system_id").agg(*[
        F.max(F.when(F.col("phase") == phase, F.col(c))).alias(f"{phase}_{c}")
        for c in (*PHASE_METRICS, "var") for phase in ("backtest", "live")])
    x = systems.join(both, "system_id", "left").fillna(0, ["backtest_n_trades", "live_n_trades"]).fillna(
        float("inf"), ["backtest_profit_factor", "live_profit_factor"])
    n, m = F.col("live_n_trades"), F.col("backtest_n_trades")
    a, b = F.col("live_var") / n, F.col("backtest_var") / m
    ok = (n >= 2) & (m >= 2) & (a + b > 0)
    x = x.withColumns({"welch_t": F.when(ok, (F.col("live_mean_return") - F.col("backtest_mean_return")) / F.sqrt(a + b)),
                       "_dof": F.when(ok, (a + b) * (a + b) / (a * a / (n - 1) + b * b / (m - 1)))})
    return x.select("system_id", "live_start", *[f"{phase}_{c}" for c in PHASE_METRICS for phase in ("backtest", "live")],
                    "welch_t", t_two_sided_p(F.col("welch_t"), F.col("_dof")).alias("welch_pval"))


def live_vs_backtest(spark: SparkSession, base_dir: str, default_start: str = DEFAULT_LIVE_START) -> DataFrame:
    """Whether each system performs in live trading as it did before."""
    return compare_phases(read_table(spark, base_dir, "systems"),
                          trade_rows(spark, base_dir, ["system_id", "seq", "DateIn", "PctGain"]),
                          equity_rows(spark, base_dir), default_start)


# --- SQL statements of the same results -------------------------------------------

YEARLY_DRAWDOWN_SQL = """
WITH e AS (SELECT DISTINCT * FROM equity_curve),
p AS (SELECT *, year("Date") AS y, row_number() OVER w AS pos,
  max(equity) OVER w AS pk, max(equity) OVER (PARTITION BY system_id, year("Date") ORDER BY "Date", seq) AS ypk
  FROM e WINDOW w AS (PARTITION BY system_id ORDER BY "Date" NULLS LAST, seq))
SELECT system_id, CAST(y AS INT) AS year, min(equity / nullif(pk, 0) - 1) AS max_dd, min(equity / nullif(ypk, 0) - 1) AS year_dd,
  arg_max(equity, pos) FILTER (WHERE equity IS NOT NULL) / nullif(arg_min(equity, pos) FILTER (WHERE equity IS NOT NULL), 0) - 1 AS net_return
FROM p WHERE y IS NOT NULL GROUP BY system_id, y
"""

ROLLING_SHARPE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_list),
d AS (SELECT system_id, count(*) AS n, floor(date_diff('microsecond', min(DateIn), max(DateOut)) / 86400000000) AS days FROM t GROUP BY 1),
f AS (SELECT system_id, CASE WHEN days > 0 THEN n / (days / 365.25) ELSE 0 END AS tpy FROM d)
SELECT system_id, seq, Trade, PctGain,
""" + ",\n".join(f"""  CASE WHEN count(PctGain) OVER w{n} < {n} THEN NULL WHEN max(PctGain) OVER w{n} = min(PctGain) OVER w{n} THEN 0
    ELSE avg(PctGain) OVER w{n} / stddev_samp(PctGain) OVER w{n} * sqrt(tpy) END AS sharpe_{n}""" for n in T.ROLL_WINDOWS) + """
FROM t JOIN f USING (system_id) WINDOW
""" + ",\n".join(f"  w{n} AS (PARTITION BY system_id ORDER BY seq ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)" for n in T.ROLL_WINDOWS)

TRADE_BREAKDOWN_SQL = "WITH t AS (SELECT DISTINCT * FROM trade_list), v AS (\n" + "\nUNION ALL ".join(
    f"SELECT system_id, '{c}' AS dimension, coalesce(trim(lower({c})), '') AS value, PctGain AS r, Profit FROM t"
    for c in BREAKDOWN_COLUMNS) + """)
SELECT system_id, dimension, value, count(*) AS n_trades,
  CASE WHEN count(r) > 0 THEN count(*) FILTER (WHERE r > 0) / count(r) END AS win_rate, avg(r) AS mean_return,
  CASE WHEN coalesce(sum(r) FILTER (WHERE r <= 0), 0) = 0 THEN 'Infinity'::DOUBLE
       ELSE coalesce(sum(r) FILTER (WHERE r > 0), 0) / abs(sum(r) FILTER (WHERE r <= 0)) END AS profit_factor,
  sum(Profit) AS net_profit
FROM v GROUP BY ALL
"""

PORTFOLIO_CURVE_SQL = """
WITH c AS (SELECT system_id, CAST("Date" AS DATE) AS day, arg_max(equity, ("Date", seq)) AS v
  FROM equity_curve WHERE equity > 0 AND "Date" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT day, v / lag(v) OVER (PARTITION BY system_id ORDER BY day) - 1 AS r FROM c),
d AS (SELECT day, count(r) AS n_systems, avg(r) AS portfolio_return FROM r WHERE r IS NOT NULL GROUP BY day),
e AS (SELECT *, 100000 * exp(sum(ln(1 + portfolio_return)) OVER (ORDER BY day)) AS equity FROM d),
h AS (SELECT *, greatest(100000, max(equity) OVER (ORDER BY day)) AS highest_high FROM e)
SELECT *, equity / highest_high - 1 AS drawdown FROM h
"""

SIMILAR_SYSTEMS_SQL = """
WITH c AS (SELECT system_id, CAST("Date" AS DATE) AS day, arg_max(equity, ("Date", seq)) AS v
  FROM equity_curve WHERE equity > 0 AND "Date" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT system_id, day, v / lag(v) OVER (PARTITION BY system_id ORDER BY day) - 1 AS r FROM c),
p AS (SELECT a.system_id, b.system_id AS other_id, count(*) AS n_days, corr(a.r, b.r) AS correlation
  FROM r a JOIN r b ON a.day = b.day AND a.system_id <> b.system_id WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY 1, 2
  HAVING count(*) >= 30 AND max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12)
SELECT system_id, row_number() OVER (PARTITION BY system_id ORDER BY round(correlation, 12) DESC, other_id) AS rank,
  other_id, n_days, correlation FROM p QUALIFY rank <= 5
"""
