"""Results side by side, against SQL and against values worked out by hand."""

import datetime as dt
import os

import pytest

from tests.compare import diff_frames, duck_connection
from tradelens.jobs import comparisons as C
from tradelens.jobs import equity
from tradelens.operators.similarity import most_similar

CASES = [
    (C.yearly_drawdown, C.YEARLY_DRAWDOWN_SQL, ["system_id", "year"]),
    (C.rolling_sharpe, C.ROLLING_SHARPE_SQL, ["system_id", "seq"]),
    (C.trade_breakdown, C.TRADE_BREAKDOWN_SQL, ["system_id", "dimension", "value"]),
    (C.portfolio_curve, C.PORTFOLIO_CURVE_SQL, ["day"]),
    (C.similar_systems, C.SIMILAR_SYSTEMS_SQL, ["system_id", "rank"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, job, sql, keys):
    base = os.path.join(data_dir, folder)
    problems = diff_frames(job(spark, base).toPandas(), duck_connection(base).execute(sql).df(), keys, rel=1e-7, abs_tol=1e-9)
    assert not problems, problems


def test_live_and_backtest_phases(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(n)
    systems = spark.createDataFrame([(1, day(10)), (2, None)], "system_id long, live_start timestamp_ntz")
    trades = spark.createDataFrame(
        [(1, i, day(d), r) for i, (d, r) in enumerate([(1, 0.01), (2, 0.03), (10, 0.05), (11, 0.07), (12, None)])]
        + [(1, 9, None, 5.0)], "system_id long, seq long, DateIn timestamp_ntz, PctGain double")
    curve = spark.createDataFrame([(1, 1, day(1), 200.0), (1, 2, day(2), 100.0), (1, 3, day(10), 50.0), (1, 4, day(11), 45.0)],
                                  "system_id long, seq long, Date timestamp_ntz, equity double")
    one, two = sorted(C.compare_phases(systems, trades, curve, "2025-08-25").collect())
    assert (one.backtest_n_trades, one.live_n_trades, one.live_win_rate) == (2, 2, 1.0)
    assert (one.backtest_max_dd, one.live_max_dd) == (pytest.approx(-0.5), pytest.approx(-0.1))
    t = 0.04 / (2 * 0.0002 / 2) ** 0.5  # two equal variances of two returns each: two degrees of freedom
    assert one.welch_t == pytest.approx(t) and one.welch_pval == pytest.approx(1 - t / (2 + t * t) ** 0.5)
    assert two.live_start == dt.datetime(2025, 8, 25)
    assert (two.live_n_trades, two.live_profit_factor, two.live_win_rate, two.live_cagr, two.welch_t) == (0, float("inf"), None, None, None)


def test_partners_across_blocks(spark):
    """Constant returns and short overlaps have no partners; block sizes change nothing."""
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    wave = [((7 * i) % 11 - 5) / 100 for i in range(40)]
    series = {1: wave, 2: [2 * r for r in wave], 3: [-r for r in wave], 4: [0.01] * 40, 5: wave[:29], 6: wave}
    returns = spark.createDataFrame([(s, day(i), r) for s, x in series.items() for i, r in enumerate(x)],
                                    "system_id long, day date, day_return double")
    for size in (1, 2, 100):
        got = {(r.system_id, r.rank): (r.other_id, r.n_days, round(r.correlation, 9))
               for r in most_similar(returns, partners=2, block_systems=size).collect()}
        assert got == {(1, 1): (2, 40, 1), (1, 2): (6, 40, 1), (2, 1): (1, 40, 1), (2, 2): (6, 40, 1),
                       (3, 1): (1, 40, -1), (3, 2): (2, 40, -1), (6, 1): (1, 40, 1), (6, 2): (2, 40, 1)}
    assert most_similar(returns.limit(0)).count() == 0


def test_sheet_of_a_range_stands_alone(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    sheet = equity.equity_sheet_recalc(spark, base).toPandas()
    slice_ = equity.equity_slice_recalc(spark, base).toPandas()
    assert not diff_frames(sheet[slice_.columns], slice_, ["system_id", "seq"], rel=1e-9, abs_tol=1e-12)
    first = sheet.sort_values(["system_id", "Date", "seq"]).groupby("system_id").head(1)
    assert len(first) and first[["log_return", "ma_25", "cagr_1y", "vol_25"]].isna().all().all()
