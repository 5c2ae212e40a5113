"""Trade-list operators: file-order series, rolling win rate and gain, equity from trades.

A trade series is the rows of one key in ``seq`` order (file order, not time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators import series as S

KEY = ("system_id",)
ROLL_WINDOWS = (25, 50, 100, 200)
BAND_WINDOW = 25
STARTING_EQUITY = 100_000.0
ROLL_LOOKBACK = max(ROLL_WINDOWS) - 1 + BAND_WINDOW - 1


def trade_positions(trades: DataFrame, keys: Sequence[str] = KEY, *,
                    block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``pos``: the 1-based position in seq order."""
    return S.number_rows(trades, keys, [F.col("seq").asc()], block_rows=block_rows)


def ensure_positions(trades: DataFrame, keys: Sequence[str] = KEY, *,
                     block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``trades`` itself when it already carries positions (a subset of a numbered
    series keeps them: running values need the order, not gap-free numbers),
    otherwise numbered in seq order."""
    return trades if S.POS in trades.columns else trade_positions(trades, keys, block_rows=block_rows)


def win_flag(r: Column | None = None) -> Column:
    """1 for a positive return; 0 for zero, negative or null."""
    r = F.col("PctGain") if r is None else r
    return F.when(r > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def base_columns(trades: DataFrame) -> DataFrame:
    """Add ``trade_num``, ``pct_gain`` and ``win``."""
    return trades.withColumns({"trade_num": F.col("Trade"), "pct_gain": F.col("PctGain"),
                               "win": win_flag()})


def _band_group(df: DataFrame, w, src: Column, prefix: str, avg_name: str, trade_std: float) -> DataFrame:
    part = min(ROLL_WINDOWS)
    df = S.with_part_values(df, w, prefix, src, part, max(ROLL_WINDOWS), squares=False)
    cols = {f"{prefix}_{n}": S.part_mean(prefix, part, n) for n in ROLL_WINDOWS}
    df = S.drop_window_values(df.withColumns(cols))
    mean = sum((F.col(c) for c in cols), F.lit(0.0)) / len(cols)
    std_name, up, lo = _band_names(avg_name)
    df = df.withColumn(avg_name, mean)
    df = df.withColumn(std_name, S.full(F.stddev_samp, F.col(avg_name), w, BAND_WINDOW))
    return df.withColumns({up: F.col(avg_name) + trade_std * F.col(std_name),
                           lo: F.col(avg_name) - trade_std * F.col(std_name)})


def _band_names(avg_name: str) -> tuple[str, str, str]:
    stem = avg_name.removesuffix("_avg")
    return f"{stem}_std", f"{stem}_upper", f"{stem}_lower"


WIN_COLUMNS = [f"win_pct_{n}" for n in ROLL_WINDOWS] + [
    "win_pct_avg", "win_pct_std", "win_pct_upper", "win_pct_lower"]
GAIN_COLUMNS = [f"gain_avg_{n}" for n in ROLL_WINDOWS] + [
    "gain_avg", "gain_std", "gain_upper", "gain_lower"]


def rolling_win_rate(series: DataFrame, keys: Sequence[str] = KEY, *, trade_std: float = 4.0,
                     block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``win``, the win share over 25/50/100/200 trades, their mean and control band."""
    def build(df, w):
        df = df.withColumn("win", win_flag())
        return _band_group(df, w, F.col("win"), "win_pct", "win_pct_avg", trade_std)
    return S.rolling(series, keys, ROLL_LOOKBACK, build, block_rows=block_rows)


def rolling_gain(series: DataFrame, keys: Sequence[str] = KEY, *, trade_std: float = 4.0,
                 block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the mean return over 25/50/100/200 trades (null if any is null), their
    mean and control band."""
    def build(df, w):
        return _band_group(df, w, F.col("PctGain"), "gain_avg", "gain_avg", trade_std)
    return S.rolling(series, keys, ROLL_LOOKBACK, build, block_rows=block_rows)


def trades_sheet(series: DataFrame, keys: Sequence[str] = KEY, *, trade_std: float = 4.0,
                 block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Input columns plus ``trade_num``, ``pct_gain``, ``win`` and both rolling groups."""
    def build(df, w):
        df = base_columns(df)
        df = _band_group(df, w, F.col("win"), "win_pct", "win_pct_avg", trade_std)
        return _band_group(df, w, F.col("PctGain"), "gain_avg", "gain_avg", trade_std)
    return S.rolling(series, keys, ROLL_LOOKBACK, build, block_rows=block_rows)


def column_presence(trades: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key: whether any row holds a Profit, a Fraction, a PctGain."""
    return trades.groupBy(*keys).agg(
        F.max(F.col("Profit").isNotNull()).alias("has_profit"),
        F.max(F.col("Fraction").isNotNull()).alias("has_fraction"))


def compounded(series: DataFrame, keys: Sequence[str], factor: Column, *, block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_value``, the running product of the non-null factors, and its parts: ``_sign`` (0 once a factor
    was 0) and ``_log``, which still tells values apart beyond the largest double."""
    whole = F.when(factor != 0, factor)
    x = S.running(series, keys, {"_prod": ("product", whole), "_log": ("sum", F.ln(F.abs(whole))),
                                 "_zeros": ("sum", (factor == 0).cast("long")), "_flips": ("sum", (factor < 0).cast("long"))},
                  block_rows=block_rows)
    sign = F.when(F.col("_zeros") > 0, 0).when(F.col("_flips") % 2 == 1, -1).otherwise(1)
    return x.withColumn("_sign", sign).withColumn("_value", F.when(F.col("_zeros") > 0, F.lit(0.0)).otherwise(F.col("_prod"))).drop(
        "_prod", "_zeros", "_flips")


def equity_from_trades(series: DataFrame, keys: Sequence[str] = KEY, *,
                       block_rows: int = S.DEFAULT_BLOCK_ROWS,
                       presence: DataFrame | None = None) -> DataFrame:
    """Add ``value``, ``peak`` and ``in_dd`` from the trades alone.

    With Profit: value = 100,000 + running sum of Profit. Otherwise the running
    product of (1 + PctGain·Fraction) (Fraction 1 when the key has none). Rows
    whose own term is null get a null value; in_dd = value < running peak.
    """
    pres = presence if presence is not None else column_presence(series, keys)
    x = series.join(pres, list(keys), "left")
    frac = F.when(F.col("has_fraction"), F.col("Fraction")).otherwise(F.lit(1.0))
    x = x.withColumns({"_profit": F.when(F.col("has_profit"), F.col("Profit")),
                       "_term": F.when(~F.col("has_profit"), 1 + F.col("PctGain") * frac)})
    x = S.running(x, keys, {"_cum_profit": ("sum", F.col("_profit"))}, block_rows=block_rows)
    x = compounded(x, keys, F.col("_term"), block_rows=block_rows)
    value = F.when(F.col("has_profit"),
                   F.when(F.col("_profit").isNotNull(), STARTING_EQUITY + F.col("_cum_profit"))
                   ).otherwise(F.when(F.col("_term").isNotNull(), F.col("_value")))
    x = x.withColumn("value", value)
    x = S.running(x, keys, {"peak": ("max", F.col("value")),
                            "_log_peak": ("max", F.when(F.col("value").isNotNull() & (F.col("_sign") > 0), F.col("_log")))},
                  block_rows=block_rows)
    below = F.when(F.col("peak") < float("inf"), F.col("value") < F.col("peak")).otherwise(
        (F.col("_sign") < 1) | (F.col("_log") < F.col("_log_peak")))
    return (x.withColumn("in_dd", F.coalesce(F.col("value").isNotNull() & below, F.lit(False)))
            .drop("_profit", "_term", "_cum_profit", "_value", "_sign", "_log", "_log_peak", "has_profit", "has_fraction"))


def profit_path_drawdown(series: DataFrame, keys: Sequence[str] = KEY, *,
                         block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per key, the deepest drawdown of 100,000 plus running Profit.

    The starting capital is not a peak. Keys without any Profit give null.
    """
    series = series.select(*keys, "Profit", *[c for c in (S.POS, S.SINGLE) if c in series.columns])
    x = S.running(series, keys, {"_cum": ("sum", F.col("Profit"))}, block_rows=block_rows)
    x = x.withColumn("_e", F.when(F.col("Profit").isNotNull(), STARTING_EQUITY + F.col("_cum")))
    x = S.running(x, keys, {"_peak": ("max", F.col("_e"))}, block_rows=block_rows)
    dd = F.try_divide(F.col("_e") - F.col("_peak"), F.col("_peak"))
    return x.groupBy(*keys).agg(F.min(dd).alias("max_dd"))


def compounded_drawdown(series: DataFrame, keys: Sequence[str] = KEY, *,
                        block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per key, the deepest drawdown of the running product of (1 + return).

    Null with no returns, or when a running peak is 0.
    """
    x = compounded(series, keys, 1 + F.col("PctGain"), block_rows=block_rows)
    x = x.withColumn("_e", F.when(F.col("PctGain").isNotNull(), F.col("_value")))
    x = S.running(x, keys, {"_peak": ("max", F.col("_e")), "_log_peak": ("max", F.when(F.col("_sign") > 0, F.col("_log")))},
                  block_rows=block_rows)
    # Beyond the largest double, the ratio to the peak comes from the logarithms.
    dd = F.when(F.col("_peak") < float("inf"), F.try_divide(F.col("_e") - F.col("_peak"), F.col("_peak"))).when(
        F.col("_e").isNotNull(), F.when(F.col("_sign") == 0, F.lit(-1.0)).otherwise(
            F.col("_sign") * F.exp(F.col("_log") - F.col("_log_peak")) - 1))
    agg = x.groupBy(*keys).agg(F.min(dd).alias("_min"),
                               F.max(F.col("_e").isNotNull() & (F.col("_peak") == 0)).alias("_zero_peak"))
    return agg.select(*keys, F.when(~F.coalesce(F.col("_zero_peak"), F.lit(False)), F.col("_min")).alias("max_dd"))
