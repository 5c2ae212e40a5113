"""Readers for the warehouse tables and the series views built on them.

Equity curves and trade lists arrive with exact copies of rows (same
``system_id`` and ``seq``); every series view keeps one of each.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EQUITY_COLUMNS = ["system_id", "seq", "Date", "equity"]
TRADE_COLUMNS = [
    "system_id", "seq", "Trade", "Strategy", "Symbol", "Side", "DateIn", "DateOut",
    "Bars", "PctGain", "Profit", "PctMAE", "PctMFE", "Fraction", "QtyIn", "QtyOut",
    "Reason", "loaded_at",
]
SERIES_KEY = ("system_id",)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def distinct_rows(df: DataFrame, key: tuple[str, ...] = ("system_id", "seq")) -> DataFrame:
    """Keep one row per ``key``; rows sharing it are exact copies."""
    return df.dropDuplicates(list(key))


def equity_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """Equity curve rows, one per (system_id, seq), with the requested columns.

    ``where`` is applied before copies are dropped (copies are equal in every
    column), so it reaches the parquet scan.
    """
    cols = columns or EQUITY_COLUMNS
    df = read_table(spark, base_dir, "equity_curve").select(*cols)
    return distinct_rows(df.where(where) if where is not None else df)


def trade_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Trade rows, one per (system_id, seq), with the requested columns (``where``
    as for ``equity_rows``)."""
    cols = columns or TRADE_COLUMNS
    df = read_table(spark, base_dir, "trade_list").select(*cols)
    return distinct_rows(df.where(where) if where is not None else df)


# The default market regimes (name, first day, last day), used when no calendar is given.
DEFAULT_REGIMES = [
    ("GFC 2008", "2007-10-01", "2009-03-31"),
    ("COVID 2020", "2020-02-01", "2020-06-30"),
    ("Bear 2022", "2022-01-01", "2022-10-31"),
]
REGIME_DDL = "regime string, period_start timestamp_ntz, period_end timestamp_ntz, ord int"


def default_regimes(spark: SparkSession) -> DataFrame:
    rows = [(name, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), i + 1)
            for i, (name, a, b) in enumerate(DEFAULT_REGIMES)]
    return spark.createDataFrame(rows, REGIME_DDL)


def regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market-regime calendar: regime, period_start, period_end, ord.

    A missing or empty calendar means the three default regimes.
    """
    path = os.path.join(base_dir, "regimes.parquet")
    if not os.path.exists(path) and "://" not in path:
        return default_regimes(spark)
    cal = read_table(spark, base_dir, "regimes").select("regime", "period_start", "period_end", "ord")
    return cal if cal.limit(1).count() > 0 else default_regimes(spark)


def returns_of(trades: DataFrame) -> DataFrame:
    """The non-null returns of each series, with their seq."""
    return trades.where(F.col("PctGain").isNotNull())
