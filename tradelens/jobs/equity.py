"""Equity-curve jobs over a folder of tables.

Each job reads ``equity_curve`` (and ``regimes`` where named) from
``base_dir``, keeps one row per (system_id, seq), orders every curve by Date
(nulls last) then seq, and returns one DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over the raw tables; the tests run them in DuckDB
against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import equity as E
from tradelens.sources.tables import equity_rows

SLICE_START = "2015-01-01"
SLICE_END = "2019-12-31"
SERIES_COLS = ["system_id", "seq", "Date", "equity"]


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.equity_positions(equity_rows(spark, base_dir))


def _range_series(spark: SparkSession, base_dir: str, start: str, end: str) -> DataFrame:
    """The rows from ``start`` to ``end``, both taken as midnight, as curves of their own."""
    d = F.col("Date")
    return E.equity_positions(equity_rows(spark, base_dir, where=(d >= F.lit(start).cast("timestamp_ntz"))
                                          & (d <= F.lit(end).cast("timestamp_ntz"))))


def _drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.drawdown(_series(spark, base_dir))


def order_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each curve's rows numbered 1, 2, ... in date order."""
    return E.order_equity(equity_rows(spark, base_dir)).select(*SERIES_COLS, F.col("row").cast("long"))


def drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running peak and drawdown of every equity row."""
    return _drawdown(spark, base_dir).select(*SERIES_COLS, "highest_high", "drawdown")


def drawdown_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding and 252-row average drawdown."""
    return E.drawdown_averages(_drawdown(spark, base_dir)).select(
        *SERIES_COLS, "drawdown", "dd_avg_whole", "dd_avg_252")


def drawdown_percentile_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 1,260-row 30%/70% drawdown quantile bands."""
    return E.drawdown_percentile_bands(_drawdown(spark, base_dir)).select(
        *SERIES_COLS, "drawdown", "dd_lower_pct", "dd_upper_pct")


def rolling_cagr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 1/3/5/7/10-year (252-row years) compound growth."""
    return E.rolling_cagr(_series(spark, base_dir)).select(
        *SERIES_COLS, *[f"cagr_{n}y" for n in E.CAGR_YEARS])


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """25/50/100/200-row moving averages and their blend."""
    return E.moving_averages(_series(spark, base_dir)).select(
        *SERIES_COLS, *[f"ma_{n}" for n in E.MA_WINDOWS], "ma_avg")


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands at ±2 population σ of the blended average over 176 rows."""
    return E.bollinger_bands(_series(spark, base_dir)).select(
        *SERIES_COLS, "ma_avg", "bb_std", "bb_upper", "bb_lower")


def bollinger_bands_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same bands computed on ln(ma_avg)."""
    return E.bollinger_bands_log(_series(spark, base_dir)).select(
        *SERIES_COLS, "ma_avg", "bb_std_log", "bb_upper_log", "bb_lower_log")


def band_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive rows above the upper / below the lower band."""
    return E.band_streaks(E.bollinger_bands(_series(spark, base_dir))).select(
        *SERIES_COLS, "days_above_bb", "days_below_bb")


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log returns and annualised rolling volatility."""
    return E.rolling_volatility(_series(spark, base_dir)).select(
        *SERIES_COLS, "log_return", *[f"vol_{n}" for n in E.VOL_WINDOWS])


def volatility_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding median of the 200-row volatility."""
    return E.volatility_median(E.rolling_volatility(_series(spark, base_dir))).select(
        *SERIES_COLS, "vol_200", "vol_median")


def best_fit_channel(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Log-linear trend and channel of each curve."""
    return E.best_fit_channel(_series(spark, base_dir), as_of=as_of).select(
        *SERIES_COLS, "best_fit", "best_fit_upper", "best_fit_lower")


def channel_occupancy(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Flags and running shares above/below the fit and its channel."""
    fit = E.best_fit_channel(_series(spark, base_dir), as_of=as_of)
    return E.channel_occupancy(fit, as_of=as_of).select(
        *SERIES_COLS, "above_fit", "below_fit", "above_ceiling", "below_floor",
        "pct_above_ceiling", "pct_below_floor")


def latest_channel_stats(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Latest share of time above the ceiling and below the floor."""
    fit = E.best_fit_channel(_series(spark, base_dir), as_of=as_of)
    return E.latest_channel_stats(E.channel_occupancy(fit, as_of=as_of))


def max_drawdown_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest drawdown of each curve."""
    return E.max_drawdown(_drawdown(spark, base_dir))


def cagr_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-period compound annual growth of each curve."""
    return E.cagr_equity(equity_rows(spark, base_dir)).select(
        "system_id", "first_equity", "last_equity", "days", "cagr")


def drawdown_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drawdown ladder at levels 10% .. 95%."""
    return E.drawdown_distribution(_drawdown(spark, base_dir))


def drawdown_distribution_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drawdown ladder from a bounded-memory quantile sketch, for very long curves."""
    return E.drawdown_distribution_approx(_drawdown(spark, base_dir))


def drawdown_percentile_bands_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling five-year drawdown bands for very long curves.

    The blocked sliding-window computation is exact and already runs in
    O(n log w) per block with a bounded halo, so it serves the approximate
    query too (zero error).
    """
    return E.drawdown_percentile_bands(_drawdown(spark, base_dir)).select(
        *SERIES_COLS[:3], "dd_lower_pct", "dd_upper_pct")


def current_drawdown_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current drawdown and its place on the system's own ladder."""
    dd = _drawdown(spark, base_dir)
    return E.current_drawdown_level(dd, E.drawdown_distribution(dd)).select(
        "system_id", "current_drawdown", "level", "beyond_ladder")


def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every drawdown period from first row under water to recovery."""
    return E.drawdown_episodes(_drawdown(spark, base_dir))


def equity_date_slice(spark: SparkSession, base_dir: str, start: str = SLICE_START,
                      end: str = SLICE_END) -> DataFrame:
    """Drawdowns over the whole history, shown for a date range."""
    d = F.col("Date")
    return drawdown(spark, base_dir).where(
        (d >= F.lit(start).cast("timestamp_ntz")) & (d <= F.lit(end).cast("timestamp_ntz")))


def equity_slice_recalc(spark: SparkSession, base_dir: str, start: str = SLICE_START,
                        end: str = SLICE_END) -> DataFrame:
    """Drawdowns recomputed as if each curve started at the range start."""
    return E.drawdown(_range_series(spark, base_dir, start, end)).select(*SERIES_COLS, "highest_high", "drawdown")


def equity_sheet(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """All derived equity columns per row."""
    return _sheet_columns(E.equity_sheet(_series(spark, base_dir), as_of=as_of))


def equity_sheet_recalc(spark: SparkSession, base_dir: str, start: str = SLICE_START, end: str = SLICE_END) -> DataFrame:
    """All derived equity columns, recalculated as if each curve began and ended with the range."""
    return _sheet_columns(E.equity_sheet(_range_series(spark, base_dir, start, end)))


def _sheet_columns(sheet: DataFrame) -> DataFrame:
    return sheet.select(*SERIES_COLS, *[c for c in EQUITY_SHEET_COLUMNS if c not in ("Date", "equity")])


EQUITY_SHEET_COLUMNS = [
    "Date", "equity", "highest_high", "drawdown",
    "dd_avg_whole", "dd_avg_252", "dd_upper_pct", "dd_lower_pct",
    "cagr_1y", "cagr_3y", "cagr_5y", "cagr_7y", "cagr_10y",
    "ma_25", "ma_50", "ma_100", "ma_200", "ma_avg",
    "bb_std", "bb_upper", "bb_lower", "bb_std_log", "bb_upper_log", "bb_lower_log",
    "days_above_bb", "days_below_bb",
    "log_return", "vol_25", "vol_50", "vol_100", "vol_200", "vol_median",
    "best_fit", "best_fit_upper", "best_fit_lower", "above_fit", "below_fit",
    "above_ceiling", "below_floor", "pct_above_ceiling", "pct_below_floor",
]


# --- SQL statements of the same results -------------------------------------------

_SERIES_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos FROM e),
p AS (SELECT *, CASE WHEN equity IS NOT NULL THEN max(equity) OVER (PARTITION BY system_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS highest_high FROM s),
d AS (SELECT *, CASE WHEN highest_high <> 0 THEN equity / highest_high - 1 END AS drawdown FROM p)
"""

ORDER_EQUITY_SQL = """
SELECT system_id, seq, Date, equity,
       row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS "row"
FROM (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve)
"""

DRAWDOWN_SQL = _SERIES_SQL + "SELECT system_id, seq, Date, equity, highest_high, drawdown FROM d"

DRAWDOWN_AVERAGES_SQL = _SERIES_SQL + """
SELECT system_id, seq, Date, equity, drawdown,
  avg(drawdown) OVER (PARTITION BY system_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS dd_avg_whole,
  CASE WHEN count(drawdown) OVER w252 = 252 THEN avg(drawdown) OVER w252 END AS dd_avg_252
FROM d WINDOW w252 AS (PARTITION BY system_id ORDER BY pos ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
"""

DRAWDOWN_PERCENTILE_BANDS_SQL = _SERIES_SQL + """
SELECT system_id, seq, Date, equity, drawdown,
  quantile_cont(drawdown, 0.3) OVER w AS dd_lower_pct,
  quantile_cont(drawdown, 0.7) OVER w AS dd_upper_pct
FROM d WINDOW w AS (PARTITION BY system_id ORDER BY pos ROWS BETWEEN 1259 PRECEDING AND CURRENT ROW)
"""

MAX_DRAWDOWN_EQUITY_SQL = _SERIES_SQL + "SELECT system_id, min(drawdown) AS max_dd FROM d GROUP BY system_id"

_LADDER_LIST = "[" + ", ".join(f"{p:.2f}" for p in E.DD_LADDER) + "]"

DRAWDOWN_DISTRIBUTION_SQL = _SERIES_SQL + f"""
SELECT system_id, unnest({_LADDER_LIST}) AS percentile, -unnest(qs) AS drawdown
FROM (SELECT system_id, quantile_cont(-drawdown, {_LADDER_LIST}) AS qs
      FROM d WHERE drawdown IS NOT NULL GROUP BY system_id)
"""

CURRENT_DRAWDOWN_ALERT_SQL = _SERIES_SQL + f"""
, lad AS (SELECT system_id, unnest({_LADDER_LIST}) AS p, -unnest(qs) AS thr
          FROM (SELECT system_id, quantile_cont(-drawdown, {_LADDER_LIST}) AS qs
                FROM d WHERE drawdown IS NOT NULL GROUP BY system_id)),
cur AS (SELECT system_id, arg_max(drawdown, pos) AS current_drawdown FROM d
        WHERE drawdown IS NOT NULL GROUP BY system_id)
SELECT cur.system_id, cur.current_drawdown,
       coalesce(min(lad.p) FILTER (WHERE lad.thr <= cur.current_drawdown), 0.0) AS level,
       cur.current_drawdown < arg_max(lad.thr, lad.p) AS beyond_ladder
FROM cur JOIN lad USING (system_id) GROUP BY cur.system_id, cur.current_drawdown
"""

ROLLING_CAGR_SQL = _SERIES_SQL + """
SELECT system_id, seq, Date, equity,
""" + ",\n".join(
    f"  CASE WHEN equity / nullif(lag(equity, {252 * n}) OVER w, 0) >= 0 THEN "
    f"pow(equity / nullif(lag(equity, {252 * n}) OVER w, 0), 1.0 / {n}) - 1 END AS cagr_{n}y"
    for n in E.CAGR_YEARS) + """
FROM s WINDOW w AS (PARTITION BY system_id ORDER BY pos)
"""

MOVING_AVERAGES_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos FROM e),
m AS (SELECT system_id, seq, Date, equity,
""" + ",\n".join(
    f"  CASE WHEN count(equity) OVER (PARTITION BY system_id ORDER BY pos ROWS BETWEEN {n - 1} PRECEDING "
    f"AND CURRENT ROW) = {n} THEN avg(equity) OVER (PARTITION BY system_id ORDER BY pos ROWS BETWEEN "
    f"{n - 1} PRECEDING AND CURRENT ROW) END AS ma_{n}" for n in E.MA_WINDOWS) + """
FROM s)
SELECT *, (coalesce(ma_25, 0) + coalesce(ma_50, 0) + coalesce(ma_100, 0) + coalesce(ma_200, 0))
  / nullif((ma_25 IS NOT NULL)::INT + (ma_50 IS NOT NULL)::INT + (ma_100 IS NOT NULL)::INT
           + (ma_200 IS NOT NULL)::INT, 0) AS ma_avg
FROM m
"""

ROLLING_VOLATILITY_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos FROM e),
l AS (SELECT *, CASE WHEN equity / nullif(lag(equity) OVER (PARTITION BY system_id ORDER BY pos), 0) > 0
        THEN ln(equity / nullif(lag(equity) OVER (PARTITION BY system_id ORDER BY pos), 0)) END AS log_return
      FROM s)
SELECT system_id, seq, Date, equity, log_return,
""" + ",\n".join(
    f"  CASE WHEN count(log_return) OVER (PARTITION BY system_id ORDER BY pos ROWS BETWEEN {n - 1} PRECEDING "
    f"AND CURRENT ROW) = {n} THEN stddev_samp(log_return) OVER (PARTITION BY system_id ORDER BY pos ROWS "
    f"BETWEEN {n - 1} PRECEDING AND CURRENT ROW) * sqrt(252) END AS vol_{n}" for n in E.VOL_WINDOWS) + """
FROM l
"""

CAGR_EQUITY_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
a AS (SELECT system_id,
        arg_min(equity, (Date, seq)) FILTER (WHERE Date IS NOT NULL AND equity IS NOT NULL) AS first_equity,
        arg_max(equity, (Date, seq)) FILTER (WHERE Date IS NOT NULL AND equity IS NOT NULL) AS last_equity,
        CAST(floor(date_diff('microsecond', min(Date) FILTER (WHERE Date IS NOT NULL AND equity IS NOT NULL),
                       max(Date) FILTER (WHERE Date IS NOT NULL AND equity IS NOT NULL)) / 86400000000) AS BIGINT) AS days
      FROM e GROUP BY system_id)
SELECT system_id, first_equity, last_equity, days,
  CASE WHEN days > 0 AND first_equity > 0 AND last_equity >= 0
       THEN pow(last_equity / first_equity, 365.25 / days) - 1 END AS cagr
FROM a
"""

EQUITY_DATE_SLICE_SQL = DRAWDOWN_SQL.replace(
    "SELECT system_id, seq, Date, equity, highest_high, drawdown FROM d",
    "SELECT system_id, seq, Date, equity, highest_high, drawdown FROM d "
    "WHERE Date BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2019-12-31'")

EQUITY_SLICE_RECALC_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve
           WHERE Date BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2019-12-31'),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos FROM e),
p AS (SELECT *, CASE WHEN equity IS NOT NULL THEN max(equity) OVER (PARTITION BY system_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS highest_high FROM s)
SELECT system_id, seq, Date, equity, highest_high,
       CASE WHEN highest_high <> 0 THEN equity / highest_high - 1 END AS drawdown FROM p
"""

_MA_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos FROM e),
m AS (SELECT *,
""" + ",\n".join(
    f"  CASE WHEN count(equity) OVER (PARTITION BY system_id ORDER BY pos ROWS BETWEEN {n - 1} PRECEDING "
    f"AND CURRENT ROW) = {n} THEN avg(equity) OVER (PARTITION BY system_id ORDER BY pos ROWS BETWEEN "
    f"{n - 1} PRECEDING AND CURRENT ROW) END AS ma_{n}" for n in E.MA_WINDOWS) + """
FROM s),
a AS (SELECT *, (coalesce(ma_25, 0) + coalesce(ma_50, 0) + coalesce(ma_100, 0) + coalesce(ma_200, 0))
  / nullif((ma_25 IS NOT NULL)::INT + (ma_50 IS NOT NULL)::INT + (ma_100 IS NOT NULL)::INT
           + (ma_200 IS NOT NULL)::INT, 0) AS ma_avg FROM m),
b AS (SELECT *, CASE WHEN ma_avg > 0 THEN ln(ma_avg) END AS lm FROM a),
bb AS (SELECT *,
  CASE WHEN count(ma_avg) OVER w176 = 176 THEN stddev_pop(ma_avg) OVER w176 END AS bb_std,
  CASE WHEN count(lm) OVER w176 = 176 THEN stddev_pop(lm) OVER w176 END AS bb_std_log
  FROM b WINDOW w176 AS (PARTITION BY system_id ORDER BY pos ROWS BETWEEN 175 PRECEDING AND CURRENT ROW))
"""

BOLLINGER_BANDS_SQL = _MA_SQL + """
SELECT system_id, seq, Date, equity, ma_avg, bb_std, ma_avg + 2.0 * bb_std AS bb_upper,
  ma_avg - 2.0 * bb_std AS bb_lower FROM bb
"""

BOLLINGER_BANDS_LOG_SQL = _MA_SQL + """
SELECT system_id, seq, Date, equity, ma_avg, bb_std_log, exp(lm + 2.0 * bb_std_log) AS bb_upper_log,
  exp(lm - 2.0 * bb_std_log) AS bb_lower_log FROM bb
"""

BAND_STREAKS_SQL = _MA_SQL + """
, f AS (SELECT *, coalesce(equity > ma_avg + 2.0 * bb_std, false) AS ab,
          coalesce(equity < ma_avg - 2.0 * bb_std, false) AS be FROM bb),
g AS (SELECT *, max(CASE WHEN NOT ab THEN pos END) OVER w AS la, max(CASE WHEN NOT be THEN pos END) OVER w AS lb
      FROM f WINDOW w AS (PARTITION BY system_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT system_id, seq, Date, equity, CAST(pos - coalesce(la, 0) AS BIGINT) AS days_above_bb,
  CAST(-(pos - coalesce(lb, 0)) AS BIGINT) AS days_below_bb FROM g
"""

VOLATILITY_MEDIAN_SQL = ROLLING_VOLATILITY_SQL.replace(
    "SELECT system_id, seq, Date, equity, log_return,", "SELECT system_id, seq, Date, equity, pos, log_return,") \
    .join(["WITH v0 AS (", ")\n"]) + """
SELECT system_id, seq, Date, equity, vol_200,
  CASE WHEN count(vol_200) OVER w >= 200 THEN median(vol_200) OVER w END AS vol_median
FROM v0 WINDOW w AS (PARTITION BY system_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_FIT_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos,
        floor(date_diff('microsecond', min(Date) OVER (PARTITION BY system_id), Date) / 86400000000) AS d FROM e),
c AS (SELECT system_id,
        regr_intercept(CASE WHEN Date <= current_date AND equity > 0 THEN ln(equity) END,
                       CASE WHEN Date <= current_date AND equity > 0 THEN d END) AS a,
        regr_slope(CASE WHEN Date <= current_date AND equity > 0 THEN ln(equity) END,
                   CASE WHEN Date <= current_date AND equity > 0 THEN d END) AS b,
        count(*) FILTER (WHERE Date <= current_date AND equity > 0) AS nfit,
        min(d) FILTER (WHERE Date <= current_date AND equity > 0) AS dmin,
        max(d) FILTER (WHERE Date <= current_date AND equity > 0) AS dmax
      FROM s GROUP BY system_id),
f AS (SELECT s.*, CASE WHEN nfit >= 2 AND dmax > dmin AND Date IS NOT NULL THEN exp(a + b * d) END AS best_fit,
        CASE WHEN nfit >= 2 AND dmax > dmin AND Date IS NOT NULL THEN exp(a * 1.033 + b * d) END AS best_fit_upper,
        CASE WHEN nfit >= 2 AND dmax > dmin AND Date IS NOT NULL THEN exp(a * 0.967 + b * d) END AS best_fit_lower
      FROM s JOIN c USING (system_id)),
o AS (SELECT *, coalesce(Date <= current_date, false) AS hist FROM f),
fl AS (SELECT *,
  CAST(hist AND coalesce(equity > best_fit, false) AS BIGINT) AS above_fit,
  CAST(hist AND coalesce(equity < best_fit, false) AS BIGINT) AS below_fit,
  CAST(hist AND coalesce(equity > best_fit_upper, false) AS BIGINT) AS above_ceiling,
  CAST(hist AND coalesce(equity < best_fit_lower, false) AS BIGINT) AS below_floor FROM o),
ch AS (SELECT *,
  sum(above_ceiling) OVER w / greatest(sum(hist::INT) OVER w, 1) AS pct_above_ceiling,
  sum(below_floor) OVER w / greatest(sum(hist::INT) OVER w, 1) AS pct_below_floor
  FROM fl WINDOW w AS (PARTITION BY system_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

BEST_FIT_CHANNEL_SQL = _FIT_SQL + "SELECT system_id, seq, Date, equity, best_fit, best_fit_upper, best_fit_lower FROM ch"

CHANNEL_OCCUPANCY_SQL = _FIT_SQL + """
SELECT system_id, seq, Date, equity, above_fit, below_fit, above_ceiling, below_floor,
  pct_above_ceiling, pct_below_floor FROM ch
"""

LATEST_CHANNEL_STATS_SQL = _FIT_SQL + """
SELECT system_id, coalesce(arg_max_null(pct_above_ceiling, pos), 0.0) AS pct_above_ceiling,
  coalesce(arg_max_null(pct_below_floor, pos), 0.0) AS pct_below_floor FROM ch GROUP BY system_id
"""

DRAWDOWN_EPISODES_SQL = _SERIES_SQL + """
, u AS (SELECT *, coalesce(equity < highest_high, false) AS under FROM d),
l AS (SELECT *, coalesce(lag(under) OVER (PARTITION BY system_id ORDER BY pos), false) AS prev FROM u),
n AS (SELECT *, sum(CASE WHEN under AND NOT prev THEN 1 ELSE 0 END) OVER (PARTITION BY system_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM l),
st AS (SELECT system_id, episode, Date AS start_date FROM n WHERE under AND NOT prev),
en AS (SELECT system_id, episode, Date AS end_date FROM n WHERE NOT under AND prev),
la AS (SELECT system_id, arg_max_null(Date, pos) AS last_date FROM n GROUP BY system_id)
SELECT st.system_id, CAST(st.episode AS BIGINT) AS episode, st.start_date,
  CASE WHEN en.system_id IS NULL THEN la.last_date ELSE en.end_date END AS end_date, en.system_id IS NULL AS is_open
FROM st LEFT JOIN en USING (system_id, episode) JOIN la USING (system_id)
"""
