"""Significance tests and the bootstrap against brute-force computations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.functions import distributions as D
from tradelens.operators import distribution as DI
from tradelens.operators import inference as I
from tradelens.plans import health


def returns(spark, values, system=1):
    data = [(system, i + 1, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "system_id long, seq long, PctGain double")


def one(df):
    return df.collect()[0]


def test_distribution_functions(spark):
    r = one(spark.range(1).select(
        D.t_two_sided_p(F.lit(2.228138852), F.lit(10.0)).alias("t"),
        D.binom_cdf_half(F.lit(2), F.lit(10)).alias("b"),
        D.normal_two_sided_p(F.lit(1.959963985)).alias("z"),
        D.normal_ppf(F.lit(0.975)).alias("q")))
    assert r.t == pytest.approx(0.05, abs=1e-8)
    assert r.b == pytest.approx(56 / 1024)
    assert r.z == pytest.approx(0.05, abs=1e-8)
    assert r.q == pytest.approx(1.959963985, abs=1e-8)


def test_t_test_edge_cases(spark):
    const = one(I.t_test(returns(spark, [0.01] * 100)))
    assert const.t_stat == math.inf and const.t_pval == 0.0
    zero = one(I.t_test(returns(spark, [0.0] * 5)))
    assert zero.t_stat is None and zero.t_pval is None
    single = one(I.t_test(returns(spark, [0.02, None])))
    assert single.n == 1 and single.t_stat is None


def test_binomial(spark):
    r = one(I.binomial_test(returns(spark, [0.1, 0.2] + [-0.1] * 8)))
    assert (r.n, r.k) == (10, 2) and r.binom_pval == pytest.approx(2 * 56 / 1024)
    even = one(I.binomial_test(returns(spark, [0.1, -0.1] * 5)))
    assert even.binom_pval == 1.0


def test_runs(spark):
    alt = one(I.runs_test(returns(spark, [0.01, -0.01] * 50)))
    assert alt.runs == 100
    blocks = one(I.runs_test(returns(spark, [0.01] * 50 + [-0.01] * 50)))
    assert blocks.runs == 2 and blocks.runs_pval < 0.05
    single = one(I.runs_test(returns(spark, [0.01])))
    assert single.runs is None and single.runs_pval is None


def test_autocorrelation_example(spark):
    r = one(I.autocorrelation(returns(spark, [1, 2, None, 3, 4])))
    assert r.acf_lag1 == pytest.approx(0.25) and r.acf_lag2 == pytest.approx(-0.3) and r.acf_lag5 is None


def _wilcoxon_brute(values):
    nz = [v for v in values if v != 0]
    m = len(nz)
    order = sorted(abs(v) for v in nz)
    ranks = {}
    for a in set(order):
        idx = [i + 1 for i, x in enumerate(order) if x == a]
        ranks[a] = sum(idx) / len(idx)
    rk = [ranks[abs(v)] for v in nz]
    wplus = sum(r for r, v in zip(rk, nz) if v > 0)
    total = m * (m + 1) / 2
    t = min(wplus, total - wplus)
    if m <= 13:
        le = sum(1 for signs in itertools.product([0, 1], repeat=m)
                 if sum(r for r, s in zip(rk, signs) if s) <= t + 1e-9)
        return t, min(1.0, 2 * le / 2 ** m)
    tie = sum(c ** 3 - c for c in (order.count(a) for a in set(order)))
    z = (t - m * (m + 1) / 4) / math.sqrt(m * (m + 1) * (2 * m + 1) / 24 - tie / 48)
    return t, math.erfc(abs(z) / math.sqrt(2))


@pytest.mark.parametrize("values", [
    [0.3, -0.1, 0.25, 0.05, -0.4, 0.6, 0.15, -0.02, 0.0],
    [0.1, -0.1, 0.2, 0.2, -0.3, 0.1, 0.4, -0.2],
    [((-1) ** i) * (i % 7 + 1) / 10 + 0.01 * (i % 3) for i in range(60)],
])
def test_wilcoxon_matches_brute_force(spark, values):
    r = one(I.wilcoxon_test(returns(spark, values)))
    t, p = _wilcoxon_brute(values)
    assert r.wilcoxon_stat == pytest.approx(t) and r.wilcoxon_pval == pytest.approx(p, rel=1e-9)


def test_wilcoxon_exact_without_ties(spark):
    values = [0.31, -0.12, 0.27, 0.05, -0.44, 0.61, 0.15, -0.02, 0.09, 0.33, -0.21, 0.18, 0.07, 0.4, -0.06, 0.5]
    r = one(I.wilcoxon_test(returns(spark, values)))
    ranks = {a: i + 1 for i, a in enumerate(sorted(abs(v) for v in values))}
    wplus = sum(ranks[abs(v)] for v in values if v > 0)
    m = len(values)
    t = min(wplus, m * (m + 1) / 2 - wplus)
    counts = [0] * (m * (m + 1) // 2 + 1)
    counts[0] = 1
    for k in range(1, m + 1):
        for w in range(len(counts) - 1, k - 1, -1):
            counts[w] += counts[w - k]
    p = min(1.0, 2 * sum(counts[: int(t) + 1]) / 2 ** m)
    assert r.wilcoxon_stat == t and r.wilcoxon_pval == pytest.approx(p, rel=1e-12)


def test_jarque_bera(spark):
    rng = np.random.default_rng(42)
    normal = one(I.jarque_bera(returns(spark, rng.normal(0, 1, 1000))))
    assert normal.jb_pval > 0.01
    bimodal = one(I.jarque_bera(returns(spark, np.r_[rng.normal(0, 1, 500), rng.normal(5, 0.1, 50)])))
    assert bimodal.jb_pval < 0.05


def _exact_percentiles(values, probs):
    n = len(values)
    means = sorted(sum(c) / n for c in itertools.product(values, repeat=n))
    arr = np.array(means)
    return arr.mean(), [float(np.quantile(arr, p)) for p in probs]


def test_health_check_empty_system(spark):
    df = returns(spark, [None, None], system=2).unionByName(returns(spark, [0.01, -0.02, 0.03, 0.01]))
    rows = {r.system_id: r for r in health.health_check(df, n_iter=200).collect()}
    empty = rows[2]
    assert empty.n_trades == 0 and empty.profit_factor == math.inf
    assert all(empty[c] is None for c in health.HEALTH_COLUMNS if c not in ("n_trades", "profit_factor"))
    assert rows[1].n_trades == 4


def test_significance_table_long_form(spark):
    tab = health.significance_table(returns(spark, [0.01, -0.02, 0.03, 0.01, 0.02])).collect()
    assert [r.test for r in tab] == health.TEST_NAMES
    assert tab[2].statistic is None and all(isinstance(r.significant, bool) for r in tab)


def test_histogram_area_and_constant_sample(spark):
    rng = np.random.default_rng(1)
    h = DI.return_histogram(returns(spark, rng.normal(0, 1, 500))).toPandas()
    assert len(h) == 80 and h["count"].sum() == 500
    assert ((h.bin_hi - h.bin_lo) * h.density).sum() == pytest.approx(1.0)
    c = DI.return_histogram(returns(spark, [0.01] * 4)).collect()
    assert len(c) == 1 and c[0]["count"] == 4 and c[0].density is None


def test_kde_and_qq_against_numpy(spark):
    values = [0.01, -0.02, 0.03, 0.015, -0.005, 0.04, 0.0]
    kde = DI.return_kde(returns(spark, values)).orderBy("j").toPandas()
    x = np.array(values)
    h = x.std(ddof=1) * len(x) ** -0.2
    want = np.exp(-((kde.x.to_numpy()[:, None] - x[None, :]) / h) ** 2 / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(kde.density.to_numpy(), want, rtol=1e-10)
    qq = DI.qq_points(returns(spark, values)).orderBy("i").toPandas()
    assert list(qq["sample"]) == sorted(values)
    assert qq.theoretical.iloc[0] == pytest.approx(-2.3263478740, abs=1e-8)
