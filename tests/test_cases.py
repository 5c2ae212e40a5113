"""Hand-worked cases for equity, trade, period and verdict operators."""

import datetime as dt
import math
import os

import pytest

from tradelens.operators import equity as E
from tradelens.operators import performance as P
from tradelens.operators import periods as PD
from tradelens.operators import series as S
from tradelens.operators import trades as T
from tradelens.sources.tables import equity_rows, trade_rows

EQ_DDL = "system_id long, seq long, Date timestamp_ntz, equity double"
TR_DDL = ("system_id long, seq long, Trade long, DateIn timestamp_ntz, DateOut timestamp_ntz, "
          "PctGain double, Profit double, PctMAE double, Fraction double")


def d(s):
    return dt.datetime.fromisoformat(s) if s else None


def equity(spark, values, start="2020-01-01", system=1):
    day = dt.datetime.fromisoformat(start)
    data = [(system, i + 1, day + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, EQ_DDL)


def trades(spark, rows):
    return spark.createDataFrame(rows, TR_DDL)


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_drawdown_and_episodes(spark):
    dd = E.drawdown(E.equity_positions(equity(spark, [100, 120, 90, 120, 108])))
    assert [round(x, 12) for x in by_seq(dd, "drawdown")] == [0, 0, -0.25, 0, -0.1]
    eps = E.drawdown_episodes(dd).orderBy("episode").collect()
    assert [(e.episode, e.start_date.day, e.end_date.day, e.is_open) for e in eps] == [(1, 3, 4, False), (2, 5, 5, True)]


def test_null_equity_and_null_dates_keep_their_rows(spark):
    data = [(1, 1, d("2020-01-02"), 100.0), (1, 2, None, 50.0), (1, 3, d("2020-01-01"), None),
            (1, 4, d("2020-01-03"), 80.0), (1, 4, d("2020-01-03"), 80.0)]
    df = S.number_rows(spark.createDataFrame(data, EQ_DDL).dropDuplicates(["system_id", "seq"]),
                       ["system_id"], E.equity_order())
    dd = {r.seq: r for r in E.drawdown(df).collect()}
    assert [dd[s].pos for s in (3, 1, 4, 2)] == [1, 2, 3, 4]
    assert dd[3].highest_high is None and dd[3].drawdown is None
    assert dd[4].drawdown == pytest.approx(-0.2)
    assert dd[2].drawdown == pytest.approx(-0.5)


@pytest.mark.parametrize("values,level,beyond", [([100, 110, 120], 0.10, False), ([100, 100, 50], 0.0, True)])
def test_current_drawdown_level(spark, values, level, beyond):
    dd = E.drawdown(E.equity_positions(equity(spark, values)))
    row = E.current_drawdown_level(dd, E.drawdown_distribution(dd)).collect()[0]
    assert row.level == pytest.approx(level) and row.beyond_ladder == beyond


def test_warmups_and_square_wave_streaks(spark):
    values = [120.0, 120.0, 80.0, 80.0] * 100
    sheet = E.equity_sheet(E.equity_positions(equity(spark, values)), as_of="2030-01-01")
    rows = sheet.orderBy("pos").collect()
    assert rows[23].ma_avg is None and rows[24].ma_avg is not None
    assert rows[250].dd_avg_252 is None and rows[251].dd_avg_252 is not None
    assert rows[251].cagr_1y is None and rows[252].cagr_1y is not None
    assert rows[24].vol_25 is None and rows[25].vol_25 is not None
    assert rows[198].bb_std is None and rows[199].bb_std is not None
    assert all(r.vol_median is None for r in rows[:399])
    assert all(r.days_above_bb == 0 and r.days_below_bb == 0 for r in rows[:199])
    above = [r.days_above_bb for r in rows[199:]]
    assert max(above) >= 1 and all(x >= 0 for x in above)


def test_monotonic_curve_has_no_drawdown_and_fit(spark):
    values = [100_000 + 100_000 * i / 49 for i in range(50)]
    sheet = E.best_fit_channel(E.equity_positions(equity(spark, values)), as_of="2030-01-01")
    dd = E.drawdown(E.equity_positions(equity(spark, values)))
    assert all(x == 0 for x in by_seq(dd, "drawdown"))
    assert all(r.best_fit_lower < r.best_fit < r.best_fit_upper for r in sheet.collect())
    single = E.best_fit_channel(E.equity_positions(equity(spark, [100.0])), as_of="2030-01-01").collect()[0]
    assert single.best_fit is None


@pytest.mark.parametrize("block_rows", [16, 1000])
def test_equity_sheet_does_not_depend_on_block_size(spark, data_dir, block_rows):
    base = os.path.join(data_dir, "odd")
    rows = equity_rows(spark, base)
    small = E.equity_sheet(E.equity_positions(rows, block_rows=block_rows), as_of="2030-01-01",
                           block_rows=block_rows).toPandas()
    big = E.equity_sheet(E.equity_positions(rows), as_of="2030-01-01").toPandas()
    a = small.sort_values(["system_id", "seq"]).reset_index(drop=True).drop(columns=["_single_block"], errors="ignore")
    b = big.sort_values(["system_id", "seq"]).reset_index(drop=True).drop(columns=["_single_block"], errors="ignore")
    for c in b.columns:
        if b[c].dtype.kind == "f":
            assert ((a[c] - b[c]).abs().fillna(0) <= 1e-9 * (1 + b[c].abs().fillna(0))).all(), c
            assert (a[c].isna() == b[c].isna()).all(), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


def test_trade_rolling_constant_and_all_wins(spark):
    rows = [(1, i + 1, i + 1, d("2020-01-01"), d("2020-01-02"), 0.01, None, None, None) for i in range(229)]
    sheet = T.trades_sheet(T.trade_positions(trades(spark, rows))).orderBy("pos").collect()
    assert sheet[24].win_pct_25 == 1.0 and sheet[23].win_pct_25 is None
    assert sheet[198].win_pct_avg is None and sheet[199].win_pct_avg == 1.0
    assert sheet[222].gain_std is None and abs(sheet[223].gain_std) < 1e-12


def test_block_size_invariance_for_trades(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = trade_rows(spark, base)
    a = T.trades_sheet(T.trade_positions(rows, block_rows=50), block_rows=50).select(
        "system_id", "seq", "win_pct_std", "gain_std").toPandas()
    b = T.trades_sheet(T.trade_positions(rows)).select("system_id", "seq", "win_pct_std", "gain_std").toPandas()
    m = a.merge(b, on=["system_id", "seq"])
    assert len(m) == len(b)
    for c in ("win_pct_std", "gain_std"):
        x, y = m[f"{c}_x"], m[f"{c}_y"]
        assert ((x - y).abs().fillna(0) < 1e-9).all() and (x.isna() == y.isna()).all()


def test_profit_factor_examples(spark):
    rows = [(1, 1, 1, None, None, 0.01, None, None, None), (1, 2, 2, None, None, 0.02, None, None, None),
            (1, 3, 3, None, None, -0.005, None, None, None), (2, 1, 1, None, None, 0.01, None, None, None),
            (2, 2, 2, None, None, 0.0, None, None, None), (3, 1, 1, None, None, None, None, None, None)]
    got = {r.system_id: r.profit_factor for r in P.profit_factor(trades(spark, rows)).collect()}
    assert got[1] == pytest.approx(6.0) and got[2] == math.inf and got[3] == math.inf


@pytest.mark.parametrize("profits,expected", [([-10_000, 5_000], 0.0), ([10_000, -22_000], -0.2)])
def test_profit_path_drawdown(spark, profits, expected):
    rows = [(1, i + 1, i + 1, None, None, 0.0, float(p), None, None) for i, p in enumerate(profits)]
    got = T.profit_path_drawdown(T.trade_positions(trades(spark, rows))).collect()[0].max_dd
    assert got == pytest.approx(expected)


def test_equity_from_trades_compounds_weighted_returns(spark):
    rows = [(1, 1, 1, None, None, 0.10, None, None, 0.5), (1, 2, 2, None, None, -0.20, None, None, None),
            (1, 3, 3, None, None, 0.10, None, None, 1.0)]
    out = T.equity_from_trades(T.trade_positions(trades(spark, rows))).orderBy("seq").collect()
    assert out[0].value == pytest.approx(1.05) and out[1].value is None and not out[1].in_dd
    assert out[2].value == pytest.approx(1.155) and not out[2].in_dd


def test_asof_join_cases(spark):
    # Equity on Thu/Fri (two rows on Friday), trades exiting before the curve, on Saturday and on Friday.
    eq = spark.createDataFrame([(1, 1, d("2020-01-02"), 100.0), (1, 2, d("2020-01-03"), 90.0),
                                (1, 3, d("2020-01-03"), 101.0)], EQ_DDL)
    dd = PD.equity_state(E.drawdown(E.equity_positions(eq)))
    tr = trades(spark, [(1, 1, 1, None, d("2019-12-31"), 0.1, None, None, None),
                        (1, 2, 2, None, d("2020-01-04"), 0.1, None, None, None),
                        (1, 3, 3, None, d("2020-01-03"), 0.1, None, None, None),
                        (1, 4, 4, None, None, 0.1, None, None, None),
                        (2, 1, 1, None, d("2020-01-04"), 0.1, None, None, None)])
    got = {(r.system_id, r.seq): (r.matched_date, r.in_drawdown) for r in PD.trade_drawdown_asof(tr, dd).collect()}
    assert got[(1, 1)] == (None, False)
    assert got[(1, 2)] == (d("2020-01-03"), False)  # the later Friday row (seq 3) is a new peak
    assert got[(1, 3)] == (d("2020-01-03"), False)
    assert got[(1, 4)] == (None, False) and got[(2, 1)] == (None, False)
    dd2 = PD.equity_state(E.drawdown(E.equity_positions(eq.where("seq < 3"))))
    got2 = {r.seq: r.in_drawdown for r in PD.trade_drawdown_asof(tr.where("system_id = 1"), dd2).collect()}
    assert got2[2] is True


def test_regime_containment(spark):
    regimes = spark.createDataFrame([("COVID 2020", d("2020-02-01"), d("2020-06-30"), 1),
                                     ("H1 2020", d("2020-01-01"), d("2020-06-30"), 2)],
                                    "regime string, period_start timestamp_ntz, period_end timestamp_ntz, ord int")
    tr = trades(spark, [(1, 1, 1, d("2020-01-31"), d("2020-02-05"), 0.1, None, None, None),
                        (1, 2, 2, d("2020-03-01"), d("2020-03-05"), -0.1, None, None, None)])
    pairs = sorted((r.seq, r.regime) for r in PD.regime_trades(tr, regimes).collect())
    assert pairs == [(1, "H1 2020"), (2, "COVID 2020"), (2, "H1 2020")]
    eq = equity(spark, [100.0, 110.0], start="2019-01-01")
    perf = {r.regime: r for r in PD.regime_performance(tr, eq, regimes).collect()}
    assert perf["COVID 2020"].n_trades == 1 and perf["COVID 2020"].net_return is None
    assert perf["H1 2020"].profit_factor == pytest.approx(1.0)


def test_annual_returns_and_concentration(spark):
    eq = spark.createDataFrame([(1, 1, d("2020-01-02"), 100.0), (1, 2, d("2020-12-30"), 110.0),
                                (1, 3, d("2021-01-04"), 121.0), (1, 4, d("2021-12-30"), 121.0)], EQ_DDL)
    tr = trades(spark, [(1, 1, 1, d("2020-05-01"), d("2020-05-02"), 0.1, 100.0, None, None),
                        (1, 2, 2, d("2021-05-01"), d("2021-05-02"), -0.1, -60.0, None, None)])
    years = {r.year: r for r in PD.annual_returns_equity(eq, tr).collect()}
    assert years[2020].net_return == pytest.approx(0.10) and years[2021].net_return == pytest.approx(0.0)
    assert years[2020].net_profit == 100.0 and years[2021].n_trades == 1
    conc = PD.profit_concentration(PD.annual_returns_equity(eq, tr)).collect()[0]
    assert conc.best_year == 2020 and conc.contribution_pct == pytest.approx(2.5)


def test_default_regimes_when_calendar_missing(spark, tmp_path):
    from tradelens.sources.tables import regimes
    cal = sorted((r.regime, r.period_start.date().isoformat(), r.period_end.date().isoformat())
                 for r in regimes(spark, str(tmp_path)).collect())
    assert cal == [("Bear 2022", "2022-01-01", "2022-10-31"), ("COVID 2020", "2020-02-01", "2020-06-30"),
                   ("GFC 2008", "2007-10-01", "2009-03-31")]


def test_approximate_ladder_is_exact_on_short_curves(spark):
    import numpy as np
    from tradelens.operators import equity as E
    short = [-0.05 * i for i in range(10)]
    long = np.random.default_rng(1).random(30_000).tolist()
    rows = [(1, x) for x in short] + [(2, -x) for x in long] + [(3, None), (4, -0.5)]
    got = {(r.system_id, r.percentile): r.drawdown for r in E.drawdown_distribution_approx(
        spark.createDataFrame(rows, "system_id long, drawdown double")).collect()}
    assert len(got) == 3 * len(E.DD_LADDER)
    for p in E.DD_LADDER:
        assert abs(got[1, p] + 0.45 * p) < 1e-12 and got[4, p] == -0.5
        assert np.quantile(long, p - 0.01) <= -got[2, p] <= np.quantile(long, min(p + 0.01, 1))


def test_asof_join_orders_days_only(spark, monkeypatch):
    monkeypatch.setattr(PD.S, "number_rows", None)  # trades and equity rows are not put in one order
    curve = spark.sql("""SELECT 1L system_id, seq, CAST(t AS timestamp_ntz) Date, in_dd FROM VALUES (1L, '2020-01-02 10:00', true),
        (2L, '2020-01-02 16:00', false), (4L, '2020-01-03 09:00', true), (3L, '2020-01-03 09:00', false) AS x(seq, t, in_dd)""")
    closed = spark.sql("""SELECT 1L system_id, seq, CAST(t AS timestamp_ntz) DateOut FROM VALUES (1L, '2020-01-02 09:59'),
        (2L, '2020-01-02 10:00'), (3L, '2020-01-03 08:00'), (4L, '2020-01-03 09:00'), (5L, '2021-05-01 00:00'), (6L, null) AS x(seq, t)""")
    got = {r.seq: (r.matched_date and r.matched_date.strftime("%d %H"), r.in_drawdown) for r in PD.trade_drawdown_asof(closed, curve).collect()}
    assert got == {1: (None, False), 2: ("02 10", True), 3: ("02 16", False), 4: ("03 09", True), 5: ("03 09", True), 6: (None, False)}
