"""Drawdowns under other orders of the trades, and resampling in blocks."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tradelens.operators import trades as T

DDL = "system_id long, seq long, PctGain double"


def frame(spark, values, system=1):
    return spark.createDataFrame([(system, i, v) for i, v in enumerate(values)], DDL)


def drawdown(values):
    path = np.cumprod(1 + np.array(values))
    return (path / np.maximum.accumulate(path) - 1).min()


@pytest.mark.parametrize("loss, fall", [(-1.0, -1.0), (-0.5, -0.5), (-1.5, -1 - 0.5 * 1.01 ** 10)])
def test_losses_after_the_largest_double(spark, loss, fall):
    series = spark.range(1, 80_001).select(F.lit(1).cast("long").alias("system_id"), F.col("id").alias("seq"), F.col("id").alias("pos"),
                                           F.when(F.col("id") == 79_990, loss).otherwise(0.01).alias("PctGain"))
    assert T.compounded_drawdown(series).first().max_dd == pytest.approx(fall)
    flagged = T.equity_from_trades(series.withColumns({"Profit": F.lit(None).cast("double"), "Fraction": F.lit(None).cast("double")}))
    assert flagged.where("seq = 79990").first().in_dd and not flagged.where("seq = 79989").first().in_dd
