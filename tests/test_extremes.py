"""Inputs at the edge: very long series, series without returns, and odd upload cells."""

import pytest
from pyspark.sql import functions as F
from tradelens.operators import inference, trades


def test_compounded_drawdown_beyond_the_largest_double(spark):
    series = spark.range(1, 100_001).select(F.lit(1).cast("long").alias("system_id"), F.col("id").alias("seq"), F.col("id").alias("pos"),
                                            F.when(F.col("id") == 90_000, -0.5).otherwise(0.01).alias("PctGain"))
    assert trades.compounded_drawdown(series).first().max_dd == pytest.approx(-0.5)


def test_systems_without_returns_have_a_row(spark):
    rows = [(1, i, 0.01 * (-1) ** i) for i in range(12)] + [(2, 1, None), (2, 2, None)]
    series = spark.createDataFrame(rows, "system_id long, seq long, PctGain double")
    runs = {r.system_id: r for r in inference.runs_test(series).collect()}
    assert (runs[1].n, runs[1].runs) == (12, 12) and (runs[2].n, runs[2].runs, runs[2].runs_z) == (0, None, None)
    assert {r.system_id: r.acf_lag1 is None for r in inference.autocorrelation(series).collect()} == {1: False, 2: True}


def test_wilcoxon_of_millions_of_returns(spark):
    series = spark.range(1, 1_800_001).select(F.lit(1).cast("long").alias("system_id"), F.col("id").alias("seq"), F.col("id").alias("pos"),
                                              F.when(F.col("id") % 2 == 0, 0.01).otherwise(-0.01).alias("PctGain"))
    assert inference.wilcoxon_test(series).first().wilcoxon_pval == pytest.approx(1.0)
