"""Significance-test and return-distribution jobs over ``trade_list``.

Returns are each system's non-null ``PctGain`` values in seq order, after
keeping one row per (system_id, seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import distribution as DI
from tradelens.operators import inference as I
from tradelens.operators import resampling as R
from tradelens.plans import health
from tradelens.sources.tables import trade_rows

RET = ["system_id", "seq", "PctGain"]


def _returns(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    return trade_rows(spark, base_dir, RET + (extra or []))


def t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sample two-sided t-test of mean return 0."""
    return I.t_test(_returns(spark, base_dir))


def wilcoxon_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilcoxon signed-rank test of the returns against 0."""
    return I.wilcoxon_test(_returns(spark, base_dir))


def binomial_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact binomial test of a 50% win rate."""
    return I.binomial_test(_returns(spark, base_dir))


def jarque_bera(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jarque-Bera normality test."""
    return I.jarque_bera(_returns(spark, base_dir))


def runs_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs test of win/loss independence."""
    return I.runs_test(_returns(spark, base_dir))


def autocorrelation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return autocorrelation at lags 1, 2 and 5."""
    return I.autocorrelation(_returns(spark, base_dir))


def bootstrap_mean_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap 95% interval of the mean return (10,000 resamples, seed 42)."""
    return R.bootstrap_mean_ci(_returns(spark, base_dir))


def shuffled_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each system's drawdown could have gone with the same trades in another order (1,000 orders, seed 42)."""
    return R.shuffled_drawdown(trade_rows(spark, base_dir, ["system_id", "seq", "PctGain"]))


def significance_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five tests in long form with a 5% verdict."""
    return health.significance_table(_returns(spark, base_dir))


def mean_median_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean minus median return and a skew label."""
    return health.mean_median_gap(_returns(spark, base_dir))


def health_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 25 health metrics per system."""
    return health.health_check(_returns(spark, base_dir))


def return_view_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display range of the return distribution and returns outside it."""
    return DI.return_view_range(_returns(spark, base_dir))


def return_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """80-bin density histogram of the returns."""
    return DI.return_histogram(_returns(spark, base_dir))


def return_kde(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of the returns on 200 points."""
    return DI.return_kde(_returns(spark, base_dir))


def box_plot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot summary of Profit (or returns)."""
    return DI.box_plot_stats(_returns(spark, base_dir, ["Profit"]))


def qq_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal Q-Q points of the returns."""
    return DI.qq_points(_returns(spark, base_dir))


# --- SQL statements of the same results -------------------------------------------

_T = "WITH t AS (SELECT DISTINCT system_id, seq, PctGain, Profit FROM trade_list)\n"


JARQUE_BERA_SQL = _T + """
, m AS (SELECT system_id, count(PctGain) AS n, avg(PctGain) AS mu FROM t GROUP BY system_id),
c AS (SELECT m.system_id, m.n, avg(pow(PctGain - mu, 2)) AS m2, avg(pow(PctGain - mu, 3)) AS m3,
        avg(pow(PctGain - mu, 4)) AS m4 FROM t JOIN m USING (system_id) WHERE PctGain IS NOT NULL
      GROUP BY m.system_id, m.n)
SELECT k.system_id, coalesce(c.n, 0) AS n,
  CASE WHEN c.m2 > 0 THEN c.n / 6.0 * (pow(c.m3 / pow(c.m2, 1.5), 2) + pow(c.m4 / (c.m2 * c.m2) - 3, 2) / 4) END AS jb_stat,
  CASE WHEN c.m2 > 0 THEN exp(-(c.n / 6.0 * (pow(c.m3 / pow(c.m2, 1.5), 2) + pow(c.m4 / (c.m2 * c.m2) - 3, 2) / 4)) / 2) END AS jb_pval
FROM (SELECT DISTINCT system_id FROM t) k LEFT JOIN c USING (system_id)
"""

AUTOCORRELATION_SQL = _T + """
, r AS (SELECT system_id, PctGain AS r, row_number() OVER (PARTITION BY system_id ORDER BY seq) AS i
        FROM t WHERE PctGain IS NOT NULL),
m AS (SELECT system_id, avg(r) AS mu, count(*) AS n, sum(pow(r - avg_r, 2)) AS den
      FROM (SELECT *, avg(r) OVER (PARTITION BY system_id) AS avg_r FROM r) GROUP BY system_id),
l AS (SELECT r.system_id, r.r, m.mu, m.n, m.den,
        lag(r.r, 1) OVER w AS l1, lag(r.r, 2) OVER w AS l2, lag(r.r, 5) OVER w AS l5
      FROM r JOIN m USING (system_id) WINDOW w AS (PARTITION BY r.system_id ORDER BY r.i)),
a AS (SELECT system_id, any_value(n) AS n, any_value(den) AS den,
        coalesce(sum((r - mu) * (l1 - mu)), 0) AS s1, coalesce(sum((r - mu) * (l2 - mu)), 0) AS s2,
        coalesce(sum((r - mu) * (l5 - mu)), 0) AS s5 FROM l GROUP BY system_id)
SELECT k.system_id,
  CASE WHEN a.n > 1 AND a.den <> 0 THEN a.s1 / a.den END AS acf_lag1,
  CASE WHEN a.n > 2 AND a.den <> 0 THEN a.s2 / a.den END AS acf_lag2,
  CASE WHEN a.n > 5 AND a.den <> 0 THEN a.s5 / a.den END AS acf_lag5
FROM (SELECT DISTINCT system_id FROM t) k LEFT JOIN a USING (system_id)
"""

RETURN_VIEW_RANGE_SQL = _T + """
, q AS (SELECT system_id, quantile_cont(PctGain, 0.01) AS p1, quantile_cont(PctGain, 0.99) AS p99
        FROM t WHERE PctGain IS NOT NULL GROUP BY system_id),
b AS (SELECT *, p1 - 0.1 * abs(p1) AS lo, p99 + 0.1 * abs(p99) AS hi FROM q)
SELECT b.system_id, p1, p99, lo, hi,
  count(*) FILTER (WHERE t.PctGain < lo OR t.PctGain > hi) AS n_outside
FROM b JOIN t ON t.system_id = b.system_id AND t.PctGain IS NOT NULL
GROUP BY b.system_id, p1, p99, lo, hi
"""

RETURN_HISTOGRAM_SQL = _T + """
, s AS (SELECT system_id, count(PctGain) AS n, min(PctGain) AS lo, max(PctGain) AS hi,
          (max(PctGain) - min(PctGain)) / 80 AS w FROM t WHERE PctGain IS NOT NULL GROUP BY system_id),
c AS (SELECT t.system_id, CASE WHEN s.w > 0 THEN least(CAST(floor((t.PctGain - s.lo) / s.w) AS INT) + 1, 80)
        ELSE 1 END AS bin, count(*) AS cnt
      FROM t JOIN s USING (system_id) WHERE t.PctGain IS NOT NULL GROUP BY ALL),
g AS (SELECT s.*, unnest(CASE WHEN s.w > 0 THEN generate_series(1, 80) ELSE [1] END) AS bin FROM s)
SELECT g.system_id, CAST(g.bin AS INT) AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
  CASE WHEN g.w > 0 THEN coalesce(c.cnt, 0) / (g.n * g.w) END AS density
FROM g LEFT JOIN c ON c.system_id = g.system_id AND c.bin = g.bin
"""

BOX_PLOT_STATS_SQL = """
WITH t0 AS (SELECT DISTINCT system_id, seq, PctGain, Profit FROM trade_list),
h AS (SELECT system_id, count(Profit) > 0 AS has FROM t0 GROUP BY system_id),
v AS (SELECT t0.system_id, CASE WHEN h.has THEN Profit ELSE PctGain END AS v,
        CASE WHEN h.has THEN 'Profit' ELSE 'PctGain' END AS value_col FROM t0 JOIN h USING (system_id)),
q AS (SELECT system_id, any_value(value_col) AS value_col, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v WHERE v IS NOT NULL GROUP BY system_id)
SELECT q.system_id, q.value_col, q1, median, q3,
  min(v.v) FILTER (WHERE v.v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v.v) FILTER (WHERE v.v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE v.v < q1 - 1.5 * (q3 - q1) OR v.v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q JOIN v ON v.system_id = q.system_id AND v.v IS NOT NULL
GROUP BY q.system_id, q.value_col, q1, median, q3
"""

MEAN_MEDIAN_GAP_SQL = _T + """
SELECT k.system_id, g.gap,
  CASE WHEN g.gap > 0.001 THEN 'positive' WHEN g.gap < -0.001 THEN 'negative' END AS skew_label
FROM (SELECT DISTINCT system_id FROM t) k LEFT JOIN
  (SELECT system_id, avg(PctGain) - quantile_cont(PctGain, 0.5) AS gap FROM t
   WHERE PctGain IS NOT NULL GROUP BY system_id) g USING (system_id)
"""
