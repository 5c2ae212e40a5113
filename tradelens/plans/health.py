"""Health check of each system's trade returns: summary statistics, five
significance tests, runs, autocorrelation and a bootstrap interval, joined on
the key into one row per system (and a long table of the five tests)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import inference as I
from tradelens.operators import performance as P
from tradelens.operators import resampling as R
from tradelens.operators import series as S

KEY = ("system_id",)

# Names of the five tests in the significance table, in display order.
TEST_NAMES = ["T-test (H₀: μ=0)", "Wilcoxon Signed-Rank", "Binomial (H₀: WR=50%)",
              "Jarque-Bera (Normality)", "Runs Test (Independence)"]

HEALTH_COLUMNS = [
    "n_trades", "win_rate", "mean_return", "median_return", "std_return", "profit_factor",
    "skewness", "kurtosis", "sem", "t_stat", "t_pval", "wilcoxon_stat", "wilcoxon_pval",
    "binom_pval", "jb_stat", "jb_pval", "runs", "runs_z", "runs_pval",
    "acf_lag1", "acf_lag2", "acf_lag5", "bootstrap_mean", "ci_lower", "ci_upper"]


def _tests(returns: DataFrame, keys: Sequence[str], block_rows: int,
           lagged: DataFrame | None = None) -> DataFrame:
    """t, Wilcoxon, binomial, Jarque-Bera and runs results per key."""
    R = F.col("PctGain")
    agg = returns.groupBy(*keys).agg(
        F.count(R).alias("_n"), F.avg(R).alias("_m"), F.stddev_samp(R).alias("_s"),
        F.count_if(R > 0).alias("_k"), F.skewness(R).alias("_sk"), F.kurtosis(R).alias("_ku"))
    t, tp = I.t_columns(F.col("_n"), F.col("_m"), F.col("_s"))
    jb, jbp = I.jb_columns(F.col("_n"), F.col("_sk"), F.col("_ku"))
    base = agg.select(*keys, t.alias("t_stat"), tp.alias("t_pval"),
                      I.binom_p(F.col("_n"), F.col("_k")).alias("binom_pval"),
                      jb.alias("jb_stat"), jbp.alias("jb_pval"))
    wil = I.wilcoxon_test(returns, keys).select(*keys, "wilcoxon_stat", "wilcoxon_pval")
    runs = I.runs_test(returns, keys, block_rows=block_rows, lagged=lagged).select(
        *keys, "runs", "runs_z", "runs_pval")
    return base.join(wil, list(keys), "left").join(runs, list(keys), "left")


def health_check(returns: DataFrame, keys: Sequence[str] = KEY, *, n_iter: int = 10_000, seed: int = 42,
                 block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All 25 health metrics per key."""
    returns = S.reuse(returns.select(*keys, "seq", "PctGain"))
    # The returns in seq order, with their lags, serve runs, autocorrelation and bootstrap.
    lagged = S.reuse(I.lagged_returns(returns, keys, block_rows=block_rows))
    summary = P.summary_metrics(returns, keys)
    tests = _tests(returns, keys, block_rows, lagged)
    acf = I.autocorrelation(returns, keys, block_rows=block_rows, lagged=lagged)
    boot = R.bootstrap_mean_ci(lagged, keys, n_iter=n_iter, seed=seed).drop("n")
    out = summary.join(tests, list(keys), "left").join(acf, list(keys), "left").join(boot, list(keys), "left")
    return out.select(*keys, *HEALTH_COLUMNS)


def significance_table(returns: DataFrame, keys: Sequence[str] = KEY, *, alpha: float = 0.05,
                       block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Five rows per key: test name, statistic, p-value and p < alpha."""
    tests = _tests(S.reuse(returns.select(*keys, "seq", "PctGain")), keys, block_rows)
    rows = F.array(*[
        F.struct(F.lit(name).alias("test"), stat.cast("double").alias("statistic"), F.col(p).alias("p_value"))
        for name, stat, p in [
            (TEST_NAMES[0], F.col("t_stat"), "t_pval"),
            (TEST_NAMES[1], F.col("wilcoxon_stat"), "wilcoxon_pval"),
            (TEST_NAMES[2], F.lit(None), "binom_pval"),
            (TEST_NAMES[3], F.col("jb_stat"), "jb_pval"),
            (TEST_NAMES[4], F.col("runs"), "runs_pval")]])
    long = tests.select(*keys, F.inline(rows))
    return long.withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def mean_median_gap(returns: DataFrame, keys: Sequence[str] = KEY, *, threshold: float = 0.001) -> DataFrame:
    """gap = mean - median return; 'positive' / 'negative' beyond ±threshold."""
    s = P.summary_metrics(returns, keys)
    gap = F.col("mean_return") - F.col("median_return")
    return s.select(*keys, gap.alias("gap")).withColumn(
        "skew_label", F.when(F.col("gap") > threshold, "positive").when(F.col("gap") < -threshold, "negative"))
