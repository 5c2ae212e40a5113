"""Composite per-system reports: the fragility verdict and the scorecard that
screens every system on one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import equity as E
from tradelens.operators import fragility as FR
from tradelens.operators import performance as P
from tradelens.operators import periods as PD
from tradelens.operators import series as S
from tradelens.operators import trades as T
from tradelens.operators.inference import t_test

KEY = ("system_id",)


def pre_trim_drawdown(trades: DataFrame, equity_dd: DataFrame, keys: Sequence[str] = KEY, *,
                      block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Max drawdown per key: the equity curve's when it has one, else its running Profit's."""
    eq = E.max_drawdown(equity_dd, keys)
    eq_keys = S.per_key(equity_dd.select(*keys).distinct())
    pr = T.profit_path_drawdown(T.ensure_positions(
        trades.join(eq_keys, list(keys), "left_anti"), keys, block_rows=block_rows), keys,
        block_rows=block_rows)
    return eq.unionByName(pr)


def stored_positions(trades: DataFrame, keys: Sequence[str] = KEY, *, block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Numbered trades, stored once for all steps (numbering stores series of several blocks itself)."""
    trades = T.ensure_positions(trades, keys, block_rows=block_rows)
    return S.reuse(trades) if S.is_single_block(trades) else trades


def fragility_parts(trades: DataFrame, equity: DataFrame, keys: Sequence[str] = KEY, *,
                    block_rows: int = S.DEFAULT_BLOCK_ROWS) -> dict[str, DataFrame]:
    """The stress test, decay test, concentration and dip analysis of every key.

    The trades are numbered once; every subset below keeps those positions.
    """
    trades = T.ensure_positions(trades, keys, block_rows=block_rows)
    equity_dd = S.reuse(E.drawdown(E.equity_positions(equity, keys, block_rows=block_rows), keys, block_rows=block_rows))
    stress = FR.outlier_stress_test(trades, pre_trim_drawdown(trades, equity_dd, keys, block_rows=block_rows),
                                    keys, block_rows=block_rows)
    decay = FR.significance_decay(trades, keys)
    conc = PD.profit_concentration(PD.yearly_rows(equity, trades, keys), keys)
    closed = trades.drop("Trade", "DateIn")
    dip = PD.equity_dip_analysis(PD.dip_flags(closed, equity_dd, keys, block_rows=block_rows), keys)
    return {"stress": stress, "decay": decay, "concentration": conc, "dip": dip, "equity_dd": equity_dd}


def fragility_report(trades: DataFrame, equity: DataFrame, keys: Sequence[str] = KEY, *,
                     block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """ROBUST / FRAGILE per key with trades, from its whole trade and equity series."""
    trades, equity = stored_positions(trades, keys, block_rows=block_rows), S.reuse(equity)
    parts = fragility_parts(trades, equity, keys, block_rows=block_rows)
    return FR.fragility_verdict(trades.select(*keys).distinct(), parts["stress"], parts["decay"],
                                parts["concentration"], parts["dip"], keys)


def system_scorecard(trades: DataFrame, equity: DataFrame, keys: Sequence[str] = KEY, *,
                     block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Growth, drawdown, Sharpe, profit factor, win rate, t-test p and verdict per
    key with trades, ranked by Sharpe (descending, nulls last, then key)."""
    trades, equity = stored_positions(trades, keys, block_rows=block_rows), S.reuse(equity)
    parts = fragility_parts(trades, equity, keys, block_rows=block_rows)
    verdict = FR.fragility_verdict(trades.select(*keys).distinct(), parts["stress"], parts["decay"],
                                   parts["concentration"], parts["dip"], keys)
    eq_keys = S.per_key(equity.select(*keys).distinct())
    cagr = E.cagr_equity(equity, keys).select(*keys, "cagr").unionByName(
        P.cagr_profits(trades.join(eq_keys, list(keys), "left_anti"), keys).select(*keys, "cagr"))
    max_dd = pre_trim_drawdown(trades, parts["equity_dd"], keys, block_rows=block_rows)
    summary = P.summary_metrics(trades, keys).select(*keys, "profit_factor", "win_rate")
    card = (trades.select(*keys).distinct()
            .join(cagr, list(keys), "left").join(max_dd, list(keys), "left")
            .join(P.sharpe_ratio(trades, keys).select(*keys, "sharpe"), list(keys), "left")
            .join(summary, list(keys), "left")
            .join(t_test(trades, keys).select(*keys, "t_pval"), list(keys), "left")
            .join(verdict.select(*keys, "verdict"), list(keys), "left"))
    ranked = S.number_rows(card, [], [F.col("sharpe").desc_nulls_last(), *[F.col(k).asc() for k in keys]],
                           pos="rank")
    return ranked.select(*keys, "cagr", "max_dd", "sharpe", "profit_factor", "win_rate", "t_pval", "verdict",
                         F.col("rank").cast("long"))
