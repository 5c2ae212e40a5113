"""Reports on a few made-up trades and curve rows, against values worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from tradelens.functions.distributions import normal_ppf
from tradelens.jobs import periods, trades
from tradelens.operators.similarity import pair_correlations

D = dt.datetime
CURVE = [(D(2019, 1, 1), 100.0), (D(2019, 12, 31), 110.0), (D(2020, 1, 1), 110.0), (D(2020, 7, 1), 88.0), (D(2020, 12, 31), 99.0),
         (D(2021, 1, 1), 100.0), (D(2021, 12, 31), 130.0)]
TRADES = [(D(2019, 12, 31), 0.02, 200.0, -0.01), (D(2020, 7, 1), -0.01, -100.0, -0.03), (D(2020, 12, 31), 0.03, 300.0, -0.02),
          (D(2021, 12, 31), -0.01, -50.0, -0.01)]
TRADE_DDL = ("system_id long, seq long, Trade long, Strategy string, Symbol string, Side string, DateIn timestamp_ntz, DateOut timestamp_ntz, "
             "Bars double, PctGain double, Profit double, PctMAE double, PctMFE double, Fraction double, QtyIn long, QtyOut long, "
             "Reason string, loaded_at timestamp_ntz")


def trade(system, i, out, gain, profit, mae):
    return (system, i, i, "s", "A", "long", out - dt.timedelta(1), out, 1.0, gain, profit, mae, None, None, 1, 1, None, out)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [trade(1, i + 1, *t) for i, t in enumerate(TRADES)]
    # System 2 has no curve, and wins every other trade.
    rows += [trade(2, i, D(2020, 1, 1) + dt.timedelta(i), 0.01 if i % 2 else -0.01, None, None) for i in range(1, 301)]
    spark.createDataFrame(rows + rows[:2], TRADE_DDL).write.parquet(f"{folder}/trade_list.parquet")
    spark.createDataFrame([(1, i + 1, *r, D(2022, 1, 1)) for i, r in enumerate(CURVE)],
                          "system_id long, seq long, Date timestamp_ntz, equity double, loaded_at timestamp_ntz").write.parquet(f"{folder}/equity_curve.parquet")
    return folder


def first(df):
    return df.where("system_id = 1").first().asDict()


def test_trades_in_drawdown_and_at_the_peak(spark, base):
    got = {r.side: tuple(r)[2:] for r in periods.equity_dip_analysis(spark, base).where("system_id = 1").collect()}
    assert got["in_drawdown"] == pytest.approx((2, 0.5, 0.01, 3.0, -0.025)) and got["at_peak"] == pytest.approx((2, 0.5, 0.005, 2.0, -0.01))
    mae = first(periods.mae_comparison(spark, base))
    assert mae["label"] == "worse" and mae["mae_diff"] == pytest.approx(-0.015)


def test_stress_without_the_best_trade(spark, base):
    got = first(periods.outlier_stress_test(spark, base))
    want = {"threshold": 285.0, "removed": 1, "pre_mean_return": 0.0075, "post_mean_return": 0.0, "pre_max_dd": -0.2, "post_max_dd": -150 / 100_200,
            "pre_profit_factor": 2.5, "post_profit_factor": 1.0, "pre_n_trades": 4, "post_n_trades": 3, "post_sharpe": 0.0}
    assert {k: got[k] for k in want} == pytest.approx(want, abs=1e-12)
    decay = first(periods.significance_decay(spark, base))
    returns = np.array([t[1] for t in TRADES])
    assert decay["pre_t"] == pytest.approx(returns.mean() / (returns.std(ddof=1) / 2)) and decay["post_t"] == pytest.approx(0, abs=1e-9)
    assert decay["post_p"] == pytest.approx(1.0) and not decay["significant_pre"] and not decay["significant_post"]


def test_yearly_band_and_verdict(spark, base):
    years = first(periods.annual_outlier_years(spark, base))
    assert years == pytest.approx({"system_id": 1, "n_years": 3, "mean_return": 0.1, "std_return": 0.2, "upper": 0.5, "lower": -0.3, "n_outlier_years": 0})
    verdict = first(periods.fragility_report(spark, base))
    assert (verdict["pf_flag"], verdict["sig_flag"], verdict["conc_flag"], verdict["dip_flag"]) == (True, False, True, False)
    card = first(periods.system_scorecard(spark, base))
    assert card["verdict"] == "FRAGILE" and card["max_dd"] == pytest.approx(-0.2) and card["win_rate"] == 0.5 and card["rank"] == 1
    assert card["cagr"] == pytest.approx(1.3 ** (365.25 / 1095) - 1) and card["profit_factor"] == pytest.approx(2.5)


def test_trade_range_keeps_the_values_of_the_whole_series(spark, base):
    got = {r.seq: r for r in trades.trade_range_slice(spark, base, lo=299, hi=300).collect()}
    assert sorted(got) == [299, 300]
    assert got[300].win_pct_avg == pytest.approx((12 / 25 + 1.5) / 4) and got[300].gain_avg == pytest.approx(-0.0001)


# Uploads made up for the test.
GOOD_CURVE = b"Date,Equity\n" + "\n".join(f"{d:%Y-%m-%d},{e}" for d, e in CURVE).encode()
GOOD_TRADES = b"Trade,DateIn,DateOut,Bars,PctGain\n1,2020-01-01,2020-01-05,4,2%\n2,2020-02-01,2020-02-03,2,-1%\n"
BAD = b"Note\nnothing\n"


def test_nearly_equal_returns_have_no_correlation():
    x = np.array([[0.0, 4e-16, 0.0, 4e-16] * 10])
    y = np.random.default_rng(1).normal(0, 0.01, (1, 40))
    shared = np.ones((1, 40))
    assert math.isnan(pair_correlations(x, shared, y, shared, 30)[1][0, 0])


def test_normal_quantiles(spark):
    from statistics import NormalDist
    from pyspark.sql import functions as F
    levels = [1e-300, 1e-12, 0.001, 0.01, 0.075, 0.3, 0.5, 0.9, 0.99, 1 - 1e-9]
    got = spark.createDataFrame([(p,) for p in levels], "p double").select("p", normal_ppf(F.col("p")).alias("z")).collect()
    assert all(r.z == pytest.approx(NormalDist().inv_cdf(r.p), rel=1e-12, abs=1e-15) for r in got)
