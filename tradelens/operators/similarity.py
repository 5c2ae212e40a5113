"""Systems whose daily returns move together.

Systems are dealt into blocks, and one task compares two blocks as matrices of systems by
days, so no pair of single returns ever becomes a row. Each task hands on only the best
partners it saw for each system.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SYSTEMS = 256  # systems in a block, about
EQUAL = 1e-12  # returns no further apart count as all equal
PARTNER_DDL = "system_id long, other_id long, n_days long, correlation double"


def _returns_matrix(rows: pd.DataFrame, first: int, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns less their system's mean (0 where none), and where there is one."""
    values, known = np.zeros((len(rows), days)), np.zeros((len(rows), days))
    for i, (at, returns) in enumerate(zip(rows["days"], rows["returns"])):
        values[i, np.asarray(at) - first] = np.asarray(returns) - np.mean(returns)
        known[i, np.asarray(at) - first] = 1
    return values, known


def pair_correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray,
                      least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of every row of x with every row of y over them.

    The correlation is NaN with fewer than ``least`` shared days or when one side is constant there.
    """
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = (x * x) @ in_y.T, in_x @ (y * y).T
    with np.errstate(all="ignore"):
        var_x, var_y = square_x - sum_x * sum_x / n, square_y - sum_y * sum_y / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    enough = n >= least
    # Hardly any spread left: the differences above are rounding, so these pairs are worked out directly.
    flat = (var_x <= np.maximum(1e-6 * square_x, n * EQUAL ** 2)) | (var_y <= np.maximum(1e-6 * square_y, n * EQUAL ** 2))
    for i, j in np.argwhere(enough & flat):
        both = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = x[i, both], y[j, both]
        found[i, j] = np.nan if min(np.ptp(a), np.ptp(b)) <= EQUAL else np.corrcoef(a, b)[0, 1]
    return n, np.where(enough, np.clip(found, -1, 1), np.nan)


def _best(ids: np.ndarray, others: np.ndarray, n: np.ndarray, found: np.ndarray, partners: int) -> pd.DataFrame:
    """For each row, its ``partners`` best columns; columns are in ascending order of id."""
    order = np.argsort(-np.round(found, 12), axis=1, kind="stable")[:, :partners]  # NaN comes last
    best = pd.DataFrame({"system_id": np.repeat(ids, order.shape[1]), "other_id": others[order].ravel(),
                         "n_days": np.take_along_axis(n, order, 1).ravel().astype("int64"),
                         "correlation": np.take_along_axis(found, order, 1).ravel()})
    return best[best["correlation"].notna()]


def most_similar(returns: DataFrame, partners: int = 5, min_days: int = 30, block_systems: int = BLOCK_SYSTEMS) -> DataFrame:
    """system_id, rank, other_id, n_days, correlation: for each system, the others whose returns
    correlate best with its own over shared days, the smaller id first on ties.

    ``returns`` has system_id, day and day_return, at most one row per system and day.
    """
    series = returns.groupBy("system_id").agg(
        F.collect_list(F.struct(F.unix_date("day").alias("day"), F.col("day_return").alias("r"))).alias("s")).select(
        "system_id", F.col("s.day").alias("days"), F.col("s.r").alias("returns"))
    blocks = -(-returns.select("system_id").distinct().count() // block_systems) or 1
    own = F.pmod(F.xxhash64("system_id"), F.lit(blocks)).cast("int")
    paired = (series.withColumn("block", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other"))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        rows = rows.sort_values("system_id")
        first = min(min(d) for d in rows["days"])
        days = max(max(d) for d in rows["days"]) - first + 1
        a = rows[rows["block"] == low]
        x = _returns_matrix(a, first, days)
        ids = a["system_id"].to_numpy()
        if low == high:
            n, found = pair_correlations(*x, *x, min_days)
            upper = np.triu(np.ones(found.shape, bool), 1)
            found = np.where(upper, found, found.T)  # the same figure from both sides
            np.fill_diagonal(found, np.nan)
            return _best(ids, ids, n, found, partners)
        b = rows[rows["block"] == high]
        others = b["system_id"].to_numpy()
        n, found = pair_correlations(*x, *_returns_matrix(b, first, days), min_days)
        return pd.concat([_best(ids, others, n, found, partners), _best(others, ids, n.T, found.T, partners)])

    best = paired.groupBy("low", "high").applyInPandas(compare, PARTNER_DDL)
    rank = F.row_number().over(Window.partitionBy("system_id").orderBy(F.round("correlation", 12).desc(), "other_id"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= partners).select(
        "system_id", "rank", "other_id", "n_days", "correlation")
