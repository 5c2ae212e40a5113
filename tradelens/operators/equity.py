"""Equity-curve operators: drawdowns, bands, rolling growth, volatility, trend channel.

Input is an equity series frame with ``system_id`` (or other ``keys``), ``seq``,
``Date`` and ``equity``, one row per (key, seq). Rows are ordered by ``Date``
(nulls last), then ``seq``; ``equity_positions`` adds that position as ``pos``.
Every rolling window counts rows, not calendar time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.dates import whole_days
from tradelens.operators import series as S

KEY = ("system_id",)
TRADING_DAYS = 252
MA_WINDOWS = (25, 50, 100, 200)
VOL_WINDOWS = (25, 50, 100, 200)
CAGR_YEARS = (1, 3, 5, 7, 10)
DD_BAND_WINDOW = 1260
BB_STD_WINDOW = 176
# Percentile ladder of the drawdown distribution: 0.10, 0.15, ..., 0.95.
DD_LADDER = tuple(round(0.10 + 0.05 * i, 2) for i in range(18))


def equity_order() -> list[Column]:
    return [F.col("Date").asc_nulls_last(), F.col("seq").asc()]


def equity_positions(eq: DataFrame, keys: Sequence[str] = KEY, *,
                     block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``pos``: the 1-based row number in (Date nulls last, seq) order."""
    return S.number_rows(eq, keys, equity_order(), block_rows=block_rows)


def order_equity(eq: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Number the rows of each curve in date order; restated days and undated rows stay."""
    return equity_positions(eq, keys).withColumnRenamed(S.POS, "row").drop(S.SINGLE)


def drawdown(series: DataFrame, keys: Sequence[str] = KEY, *,
             block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``highest_high`` (running peak of non-null equity) and ``drawdown``.

    Both are null on a null-equity row; drawdown is null where the peak is 0.
    """
    out = S.running(series, keys, {"_peak": ("max", F.col("equity"))}, block_rows=block_rows)
    hh = F.when(F.col("equity").isNotNull(), F.col("_peak"))
    return (out.withColumn("highest_high", hh)
            .withColumn("drawdown", F.try_divide(F.col("equity"), F.col("highest_high")) - 1)
            .drop("_peak"))


def drawdown_averages(dd: DataFrame, keys: Sequence[str] = KEY, *,
                      block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``dd_avg_whole`` (expanding mean) and ``dd_avg_252`` (252-row mean)."""
    out = S.running(dd, keys, {"_dd_sum": ("sum", F.col("drawdown")),
                               "_dd_n": ("count", F.col("drawdown"))}, block_rows=block_rows)
    out = out.withColumn("dd_avg_whole", F.try_divide(F.col("_dd_sum"), F.col("_dd_n"))).drop("_dd_sum", "_dd_n")
    return S.rolling(out, keys, TRADING_DAYS - 1, _dd_avg_252, block_rows=block_rows)


def _dd_avg_252(df: DataFrame, w) -> DataFrame:
    part = TRADING_DAYS // 12
    df = S.with_part_values(df, w, "dd", F.col("drawdown"), part, TRADING_DAYS, squares=False)
    return S.drop_window_values(df.withColumn("dd_avg_252", S.part_mean("dd", part, TRADING_DAYS)))


def _band_quantiles(lower_q: float, upper_q: float, window: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="mergesort")
        roll = pdf["drawdown"].astype("float64").rolling(window, min_periods=1)
        pdf["dd_lower_pct"] = roll.quantile(lower_q, interpolation="linear")
        pdf["dd_upper_pct"] = roll.quantile(upper_q, interpolation="linear")
        return pdf[pdf["_is_home"]].drop(columns=["_is_home", "_blk"])
    return fn


def drawdown_percentile_bands(dd: DataFrame, keys: Sequence[str] = KEY, *, percentile: float = 30,
                              window: int = DD_BAND_WINDOW,
                              block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``dd_lower_pct``/``dd_upper_pct``: quantiles P/100 and 1 - P/100 of the
    non-null drawdowns in this row and up to ``window - 1`` previous rows.

    Sliding exact quantiles are done per block in pandas (an O(n log w) sorted
    window); Spark's own percentile would re-sort every frame.
    """
    groups = S.rolling_groups(dd, keys, window - 1, block_rows=block_rows)
    schema = T.StructType([f for f in dd.schema.fields]
                          + [T.StructField("dd_lower_pct", T.DoubleType()),
                             T.StructField("dd_upper_pct", T.DoubleType())])
    fn = _band_quantiles(percentile / 100.0, 1 - percentile / 100.0, window)
    return groups.groupBy(*keys, S.BLK).applyInPandas(fn, schema)


def rolling_cagr(series: DataFrame, keys: Sequence[str] = KEY, *,
                 block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``cagr_{n}y``: (equity / equity 252·n rows earlier)^(1/n) - 1."""
    def build(df: DataFrame, w) -> DataFrame:
        cols = {}
        for n in CAGR_YEARS:
            prev = F.lag("equity", TRADING_DAYS * n).over(w)
            ratio = F.try_divide(F.col("equity"), prev)
            cols[f"cagr_{n}y"] = F.when(ratio >= 0, F.pow(ratio, 1.0 / n) - 1)
        return df.withColumns(cols)
    return S.rolling(series, keys, TRADING_DAYS * max(CAGR_YEARS), build, block_rows=block_rows)


def _with_mas(df: DataFrame, w) -> DataFrame:
    part = min(MA_WINDOWS)
    df = S.with_part_values(df, w, "eq", F.col("equity"), part, max(MA_WINDOWS), squares=False)
    cols = {f"ma_{n}": S.part_mean("eq", part, n) for n in MA_WINDOWS}
    return S.drop_window_values(df.withColumns(cols)).withColumn("ma_avg", _ma_avg(list(cols)))


def _ma_avg(names: Sequence[str]) -> Column:
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in names), F.lit(0.0))
    count = sum((F.col(c).isNotNull().cast("int") for c in names), F.lit(0))
    return F.when(count > 0, total / count)


def moving_averages(series: DataFrame, keys: Sequence[str] = KEY, *,
                    block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``ma_25 .. ma_200`` and ``ma_avg``, the mean of whichever exist."""
    return S.rolling(series, keys, max(MA_WINDOWS) - 1, _with_mas, block_rows=block_rows)


def _bollinger(df: DataFrame, w, n_std: float, *, linear: bool = True, log: bool = True) -> DataFrame:
    df = _with_mas(df, w)
    part = BB_STD_WINDOW // 8
    if linear:
        df = S.with_part_values(df, w, "mavg", F.col("ma_avg"), part, BB_STD_WINDOW)
        df = df.withColumn("bb_std", S.part_stddev("mavg", part, BB_STD_WINDOW, sample=False)).withColumns({
            "bb_upper": F.col("ma_avg") + n_std * F.col("bb_std"),
            "bb_lower": F.col("ma_avg") - n_std * F.col("bb_std")})
    if log:
        m = F.when(F.col("ma_avg") > 0, F.log(F.col("ma_avg")))
        df = S.with_part_values(df.withColumn("_m", m), w, "mlog", F.col("_m"), part, BB_STD_WINDOW)
        df = df.withColumn("bb_std_log", S.part_stddev("mlog", part, BB_STD_WINDOW, sample=False)).withColumns({
            "bb_upper_log": F.exp(F.col("_m") + n_std * F.col("bb_std_log")),
            "bb_lower_log": F.exp(F.col("_m") - n_std * F.col("bb_std_log"))}).drop("_m")
    return S.drop_window_values(df)


BOLLINGER_LOOKBACK = max(MA_WINDOWS) - 1 + BB_STD_WINDOW - 1


def bollinger_bands(series: DataFrame, keys: Sequence[str] = KEY, *, n_std: float = 2.0,
                    block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add moving averages, ``bb_std`` (population σ of ma_avg over 176 rows) and bands."""
    return S.rolling(series, keys, BOLLINGER_LOOKBACK,
                     lambda df, w: _bollinger(df, w, n_std, log=False), block_rows=block_rows)


def bollinger_bands_log(series: DataFrame, keys: Sequence[str] = KEY, *, n_std: float = 2.0,
                        block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add log-space bands: σ of ln(ma_avg) over 176 rows, mapped back with exp."""
    return S.rolling(series, keys, BOLLINGER_LOOKBACK,
                     lambda df, w: _bollinger(df, w, n_std, linear=False), block_rows=block_rows)


def band_streaks(bands: DataFrame, keys: Sequence[str] = KEY, *,
                 block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``days_above_bb`` / ``days_below_bb`` (negative): consecutive rows
    strictly outside the linear bands, ending at this row."""
    above = F.coalesce(F.col("equity") > F.col("bb_upper"), F.lit(False))
    below = F.coalesce(F.col("equity") < F.col("bb_lower"), F.lit(False))
    out = S.running(bands, keys, {"_na": ("max", F.when(~above, F.col(S.POS))),
                                  "_nb": ("max", F.when(~below, F.col(S.POS)))},
                    block_rows=block_rows)
    return (out.withColumn("days_above_bb", (F.col(S.POS) - F.coalesce(F.col("_na"), F.lit(0))).cast("long"))
            .withColumn("days_below_bb", -(F.col(S.POS) - F.coalesce(F.col("_nb"), F.lit(0))).cast("long"))
            .drop("_na", "_nb"))


def _volatility(df: DataFrame, w) -> DataFrame:
    prev = F.lag("equity", 1).over(w)
    ratio = F.try_divide(F.col("equity"), prev)
    df = df.withColumn("log_return", F.when(ratio > 0, F.log(ratio)))
    ann = math.sqrt(TRADING_DAYS)
    part = min(VOL_WINDOWS)
    df = S.with_part_values(df, w, "lr", F.col("log_return"), part, max(VOL_WINDOWS))
    return S.drop_window_values(df.withColumns({f"vol_{n}": S.part_stddev("lr", part, n) * ann for n in VOL_WINDOWS}))


def rolling_volatility(series: DataFrame, keys: Sequence[str] = KEY, *,
                       block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``log_return`` and ``vol_25 .. vol_200`` (sample σ × √252)."""
    return S.rolling(series, keys, max(VOL_WINDOWS), _volatility, block_rows=block_rows)


def _expanding_median(min_count: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="mergesort")
        vals = pdf["vol_200"].astype("float64")
        pdf["vol_median"] = vals.expanding(min_periods=min_count).median()
        return pdf
    return fn


def volatility_median(vol: DataFrame, keys: Sequence[str] = KEY, *, min_count: int = 200) -> DataFrame:
    """Add ``vol_median``: expanding median of non-null ``vol_200`` once ``min_count`` exist.

    An expanding median needs every earlier value, so it runs per series in
    pandas (a sorted running median), passing the other columns through.
    """
    schema = T.StructType([f for f in vol.schema.fields] + [T.StructField("vol_median", T.DoubleType())])
    return vol.groupBy(*keys).applyInPandas(_expanding_median(min_count), schema)


def best_fit_channel(series: DataFrame, keys: Sequence[str] = KEY, *, band_pct: float = 33.0,
                     as_of: Column | str | None = None) -> DataFrame:
    """Add the log-linear trend ``best_fit`` and its channel ``best_fit_upper/lower``.

    d = whole days since the key's earliest Date; fit rows have Date <= as_of
    and equity > 0; ln(equity) = a + b·d by least squares. The channel scales
    the intercept: exp(a·(1 ± band_pct/1000) + b·d).
    """
    cutoff = _as_of(as_of)
    fit_row = (F.col("Date") <= cutoff) & (F.col("equity") > 0)
    y = F.when(fit_row, F.log(F.col("equity")))
    xd = F.when(fit_row, F.col("_d"))
    fit_aggs = {"_a": F.regr_intercept(y, xd), "_b": F.regr_slope(y, xd), "_nfit": F.count(y),
                "_dmin": F.min(xd), "_dmax": F.max(xd)}
    if S.is_single_block(series):
        # Every series is bounded: per-key window aggregates, no join.
        whole = Window.partitionBy(*keys)
        x = series.withColumn("_d", whole_days(F.min("Date").over(whole), F.col("Date")).cast("double"))
        out = x.withColumns({k: v.over(whole) for k, v in fit_aggs.items()})
    else:
        series = S.reuse(series)
        first = series.groupBy(*keys).agg(F.min("Date").alias("_d0"))
        x = S.reuse(series.join(first, list(keys), "left").withColumn(
            "_d", whole_days(F.col("_d0"), F.col("Date")).cast("double")))
        coef = x.groupBy(*keys).agg(*[v.alias(k) for k, v in fit_aggs.items()])
        out = x.join(coef, list(keys), "left")
    ok = (F.coalesce((F.col("_nfit") >= 2) & (F.col("_dmax") > F.col("_dmin")), F.lit(False))
          & F.col("Date").isNotNull())
    k = band_pct / 1000.0
    return (out.withColumn("best_fit", F.when(ok, F.exp(F.col("_a") + F.col("_b") * F.col("_d"))))
            .withColumn("best_fit_upper", F.when(ok, F.exp(F.col("_a") * (1 + k) + F.col("_b") * F.col("_d"))))
            .withColumn("best_fit_lower", F.when(ok, F.exp(F.col("_a") * (1 - k) + F.col("_b") * F.col("_d"))))
            .drop("_d0", "_d", "_a", "_b", "_nfit", "_dmin", "_dmax"))


def _as_of(as_of: Column | str | None) -> Column:
    if as_of is None:
        return F.current_date().cast("timestamp_ntz")
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp_ntz")
    return as_of


def channel_occupancy(fit: DataFrame, keys: Sequence[str] = KEY, *, as_of: Column | str | None = None,
                      block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add 0/1 flags against the fit and channel, and running shares of historical
    rows above the ceiling and below the floor."""
    hist = F.coalesce(F.col("Date") <= _as_of(as_of), F.lit(False))

    def flag(cond: Column) -> Column:
        return (hist & F.coalesce(cond, F.lit(False))).cast("long")

    out = fit.withColumns({
        "above_fit": flag(F.col("equity") > F.col("best_fit")),
        "below_fit": flag(F.col("equity") < F.col("best_fit")),
        "above_ceiling": flag(F.col("equity") > F.col("best_fit_upper")),
        "below_floor": flag(F.col("equity") < F.col("best_fit_lower")),
        "_hist": hist.cast("long")})
    out = S.running(out, keys, {"_n_above": ("sum", F.col("above_ceiling")),
                                "_n_below": ("sum", F.col("below_floor")),
                                "_n_hist": ("sum", F.col("_hist"))}, block_rows=block_rows)
    denom = F.greatest(F.coalesce(F.col("_n_hist"), F.lit(0)), F.lit(1)).cast("double")
    return (out.withColumn("pct_above_ceiling", F.coalesce(F.col("_n_above"), F.lit(0)) / denom)
            .withColumn("pct_below_floor", F.coalesce(F.col("_n_below"), F.lit(0)) / denom)
            .drop("_n_above", "_n_below", "_n_hist", "_hist"))


def latest_channel_stats(channel: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Each key's running channel shares at its last series row (0.0 without a fit)."""
    return channel.groupBy(*keys).agg(
        F.coalesce(F.max_by("pct_above_ceiling", S.POS), F.lit(0.0)).alias("pct_above_ceiling"),
        F.coalesce(F.max_by("pct_below_floor", S.POS), F.lit(0.0)).alias("pct_below_floor"))


def max_drawdown(dd: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Deepest drawdown per key (null when no row has one)."""
    return dd.groupBy(*keys).agg(F.min("drawdown").alias("max_dd"))


def cagr_equity(eq: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Whole-period compound growth from the first to the last valid (dated, valued) row."""
    valid = F.col("Date").isNotNull() & F.col("equity").isNotNull()
    order_key = F.when(valid, F.struct("Date", "seq"))
    agg = eq.groupBy(*keys).agg(
        F.min_by(F.when(valid, F.col("equity")), order_key).alias("first_equity"),
        F.max_by(F.when(valid, F.col("equity")), order_key).alias("last_equity"),
        whole_days(F.min(F.when(valid, F.col("Date"))), F.max(F.when(valid, F.col("Date")))).alias("days"))
    ratio = F.try_divide(F.col("last_equity"), F.col("first_equity"))
    ok = (F.col("days") > 0) & (F.col("first_equity") > 0) & (F.col("last_equity") >= 0)
    cagr = F.when(ok, F.pow(ratio, F.lit(365.25) / F.col("days")) - 1)
    return agg.withColumn("days", F.col("days").cast("long")).withColumn("cagr", cagr)


def drawdown_distribution(dd: DataFrame, keys: Sequence[str] = KEY,
                          levels: Sequence[float] = DD_LADDER) -> DataFrame:
    """The drawdown ladder: per level p, -quantile_p(-drawdown) over non-null drawdowns."""
    neg = dd.select(*keys, (-F.col("drawdown")).alias("_negdd"))
    q = S.exact_quantiles(neg, keys, "_negdd", levels, prob_col="percentile", out="_q")
    return q.select(*keys, "percentile", (-F.col("_q")).alias("drawdown"))


def drawdown_distribution_approx(dd: DataFrame, keys: Sequence[str] = KEY,
                                 levels: Sequence[float] = DD_LADDER, accuracy: int = 10_000, steps: int = 2000) -> DataFrame:
    """The drawdown ladder from a mergeable quantile sketch (``percentile_approx``).

    One pass with bounded memory per key, combined map-side: the choice for
    very long curves. The sketch is read at ``steps`` even ranks and each level
    interpolated between its neighbouring ranks, so curves of fewer rows than
    that get the exact ladder; on longer ones ranks are off by at most
    1/steps + 1/accuracy of the count.
    """
    agg = dd.where(F.col("drawdown").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(-F.col("drawdown"), F.lit(np.linspace(0, 1, steps + 1)), accuracy).alias("_ranks"))
    x = agg.withColumn("percentile", F.explode(F.array(*[F.lit(float(p)) for p in levels])))
    place = F.col("percentile") * (F.col("_n") - 1)

    def at(index: Column) -> Column:
        return F.get("_ranks", F.round((index + 0.5) / F.col("_n") * steps).cast("int"))

    low, high = at(F.floor(place)), at(F.ceil(place))
    return x.select(*keys, "percentile", (-(low + (high - low) * (place - F.floor(place)))).alias("drawdown"))


def current_drawdown_level(dd: DataFrame, ladder: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Last non-null drawdown, the lowest ladder level whose threshold is <= it
    (0.0 if none) and whether it is deeper than the deepest level."""
    cur = dd.where(F.col("drawdown").isNotNull()).groupBy(*keys).agg(
        F.max_by("drawdown", S.POS).alias("current_drawdown"))
    j = cur.join(ladder, list(keys))
    return j.groupBy(*keys, "current_drawdown").agg(
        F.coalesce(F.min(F.when(F.col("drawdown") <= F.col("current_drawdown"), F.col("percentile"))),
                   F.lit(0.0)).alias("level"),
        F.max_by("drawdown", "percentile").alias("_deepest")
    ).withColumn("beyond_ladder", F.col("current_drawdown") < F.col("_deepest")).drop("_deepest")


def drawdown_episodes(dd: DataFrame, keys: Sequence[str] = KEY, *,
                      block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per drawdown episode: a maximal run of rows under the running peak.

    ``end_date`` is the Date of the first row back at the peak, or of the last
    row of the series when the episode is still open.
    """
    under = F.coalesce(F.col("equity") < F.col("highest_high"), F.lit(False))
    flagged = dd.withColumn("_under", under)
    flagged = S.rolling(flagged, keys, 1, lambda df, w: df.withColumn(
        "_prev_under", F.coalesce(F.lag("_under", 1).over(w), F.lit(False))), block_rows=block_rows)
    flagged = flagged.withColumns({
        "_start": F.col("_under") & ~F.col("_prev_under"),
        "_end": ~F.col("_under") & F.col("_prev_under")})
    numbered = S.running(flagged, keys, {"episode": ("sum", F.col("_start").cast("long"))},
                         block_rows=block_rows)
    starts = numbered.where("_start").select(*keys, "episode", F.col("Date").alias("start_date"))
    ends = numbered.where("_end").select(*keys, "episode", F.col("Date").alias("_end_date"),
                                         F.lit(True).alias("_closed"))
    last = dd.groupBy(*keys).agg(F.max_by("Date", S.POS).alias("_last_date"))
    closed = F.coalesce(F.col("_closed"), F.lit(False))
    return (starts.join(ends, [*keys, "episode"], "left").join(last, list(keys), "left")
            .select(*keys, F.col("episode").cast("long"), "start_date",
                    F.when(closed, F.col("_end_date")).otherwise(F.col("_last_date")).alias("end_date"),
                    (~closed).alias("is_open")))


def equity_sheet(series: DataFrame, keys: Sequence[str] = KEY, *, dd_percentile: float = 30,
                 bb_std: float = 2.0, band_pct: float = 33.0, as_of: Column | str | None = None,
                 block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All derived equity columns per row: drawdowns and their bands, rolling
    CAGR, moving averages, Bollinger bands and streaks, volatility, trend channel."""
    dd = drawdown(series, keys, block_rows=block_rows)
    dd = S.running(dd, keys, {"_dd_sum": ("sum", F.col("drawdown")),
                              "_dd_n": ("count", F.col("drawdown"))}, block_rows=block_rows)
    dd = dd.withColumn("dd_avg_whole", F.try_divide(F.col("_dd_sum"), F.col("_dd_n"))).drop("_dd_sum", "_dd_n")

    def build(df: DataFrame, w) -> DataFrame:
        df = _dd_avg_252(df, w)
        cagr = {}
        for n in CAGR_YEARS:
            ratio = F.try_divide(F.col("equity"), F.lag("equity", TRADING_DAYS * n).over(w))
            cagr[f"cagr_{n}y"] = F.when(ratio >= 0, F.pow(ratio, 1.0 / n) - 1)
        df = df.withColumns(cagr)
        df = _bollinger(df, w, bb_std)
        return _volatility(df, w)

    wide = S.rolling(dd, keys, TRADING_DAYS * max(CAGR_YEARS), build, block_rows=block_rows)
    wide = band_streaks(wide, keys, block_rows=block_rows)
    wide = best_fit_channel(wide, keys, band_pct=band_pct, as_of=as_of)
    wide = channel_occupancy(wide, keys, as_of=as_of, block_rows=block_rows)
    if S.is_single_block(wide):
        # Whole, bounded series per key: both pandas steps in one grouped pass.
        schema = T.StructType([f for f in wide.schema.fields]
                              + [T.StructField(c, T.DoubleType())
                                 for c in ("dd_lower_pct", "dd_upper_pct", "vol_median")])
        fn = _bands_and_median(dd_percentile / 100.0, 1 - dd_percentile / 100.0, DD_BAND_WINDOW, 200)
        return wide.groupBy(*keys).applyInPandas(fn, schema).drop(S.SINGLE)
    wide = drawdown_percentile_bands(wide, keys, percentile=dd_percentile, block_rows=block_rows)
    return volatility_median(wide, keys).drop(S.SINGLE)


def _bands_and_median(lower_q: float, upper_q: float, window: int, min_count: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="mergesort")
        roll = pdf["drawdown"].astype("float64").rolling(window, min_periods=1)
        pdf["dd_lower_pct"] = roll.quantile(lower_q, interpolation="linear")
        pdf["dd_upper_pct"] = roll.quantile(upper_q, interpolation="linear")
        pdf["vol_median"] = pdf["vol_200"].astype("float64").expanding(min_periods=min_count).median()
        return pdf
    return fn
