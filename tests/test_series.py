"""Blocked series helpers against plain single-partition computations."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelens.operators import equity as E
from tradelens.operators import series as S
from tradelens.operators import trades as T


def _frame(spark, n_keys=3, n_rows=157, seed=7):
    rnd = random.Random(seed)
    data = []
    for k in range(n_keys):
        size = n_rows * (k + 1) if k < 2 else 1  # one long key, one single-row key
        for i in range(size):
            v = None if rnd.random() < 0.05 else round(rnd.gauss(0, 1), 3)
            data.append((k, i * 3 + 1, v))  # seq has gaps
    return spark.createDataFrame(data, "k long, seq long, v double")


def test_number_rows_matches_row_number(spark):
    df = _frame(spark)
    got = S.number_rows(df, ["k"], [F.col("seq").asc()], chunks=5, block_rows=10)
    assert not S.is_single_block(got)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy("seq")))
    bad = got.join(want, ["k", "seq"]).where(F.col("pos") != F.col("want")).count()
    assert bad == 0 and got.count() == df.count()


def test_number_rows_nulls_last_and_ties(spark):
    data = [(1, 5, None), (1, 2, 3.0), (1, 1, 3.0), (1, 9, 1.0), (2, 1, None)]
    df = spark.createDataFrame(data, "k long, seq long, v double")
    want = {(1, 9): 1, (1, 1): 2, (1, 2): 3, (1, 5): 4, (2, 1): 1}
    for block_rows in (2, 100):
        got = S.number_rows(df, ["k"], [F.col("v").asc_nulls_last(), F.col("seq").asc()], chunks=3,
                            block_rows=block_rows)
        assert {(r.k, r.seq): r.pos for r in got.collect()} == want


@pytest.mark.parametrize("block_rows", [1, 7, 64, 1 << 17])
def test_running_matches_cumulative_window(spark, block_rows):
    df = S.number_rows(_frame(spark), ["k"], [F.col("seq").asc()], chunks=4, block_rows=block_rows)
    got = S.running(df, ["k"], {"s": ("sum", F.col("v")), "c": ("count", F.col("v")),
                                "mx": ("max", F.col("v")), "mn": ("min", F.col("v")),
                                "p": ("product", 1 + F.col("v") / 10)}, block_rows=block_rows)
    cum = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "pos", F.sum("v").over(cum).alias("ws"), F.count("v").over(cum).alias("wc"),
                     F.max("v").over(cum).alias("wmx"), F.min("v").over(cum).alias("wmn"),
                     F.product(1 + F.col("v") / 10).over(cum).alias("wp"))
    for r in got.join(want, ["k", "pos"]).collect():
        assert r.c == r.wc
        for a, b in ((r.s, r.ws), (r.mx, r.wmx), (r.mn, r.wmn), (r.p, r.wp)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("block_rows", [5, 50, 1 << 17])
def test_rolling_matches_plain_window(spark, block_rows):
    df = S.number_rows(_frame(spark), ["k"], [F.col("seq").asc()], chunks=4, block_rows=block_rows)

    def build(frame, w):
        frame = frame.withColumn("m10", S.full(F.avg, F.col("v"), w, 10))
        return frame.withColumn("sd", S.full(F.stddev_samp, F.col("m10"), w, 4)).withColumn(
            "lag3", F.lag("v", 3).over(w))

    got = S.rolling(df, ["k"], 12, build, block_rows=block_rows)
    want = build(df, Window.partitionBy("k").orderBy("pos")).select(
        "k", "pos", F.col("m10").alias("w10"), F.col("sd").alias("wsd"), F.col("lag3").alias("wl"))
    joined = got.join(want, ["k", "pos"]).collect()
    assert len(joined) == df.count()
    for r in joined:
        for a, b in ((r.m10, r.w10), (r.sd, r.wsd), (r.lag3, r.wl)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("block_rows", [8, 1 << 17])
def test_exact_quantiles_match_numpy(spark, block_rows):
    df = _frame(spark, seed=3)
    probs = [0.0, 0.01, 0.1, 0.25, 0.5, 0.95, 1.0]
    got = {(r.k, r.p): r.q for r in S.exact_quantiles(df, ["k"], "v", probs, block_rows=block_rows).collect()}
    pdf = df.toPandas()
    for k, g in pdf.groupby("k"):
        vals = g["v"].dropna().to_numpy()
        for p in probs:
            assert math.isclose(got[(k, p)], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_quantiles_skip_all_null_key(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, 4.0)], "k long, seq long, v double")
    got = S.exact_quantiles(df, ["k"], "v", [0.5]).collect()
    assert [(r.k, r.q) for r in got] == [(2, 4.0)]


def test_moments_from_parts(spark):
    # Made up for the test: a huge value, which leaves no trace once out of the window, a null and a constant run.
    values = [float(i * i % 17) for i in range(60)]
    values[5], values[30], values[44:] = 1e15, None, [0.1] * 16
    frame = spark.createDataFrame(list(enumerate(values)), "pos long, v double")
    w = Window.orderBy("pos")
    total, squares = S.part_moments("v", 3, 12)
    got = S.with_part_values(frame, w, "v", F.col("v"), 3, 12).select("pos", total.alias("total"), squares.alias("squares")).collect()
    for r in got:
        own = values[max(0, r.pos - 11):r.pos + 1]
        if len(own) < 12 or None in own:
            assert r.total is None and r.squares is None
        else:
            mean = sum(own) / 12
            assert r.total == pytest.approx(sum(own)) and r.squares == pytest.approx(sum((x - mean) ** 2 for x in own), rel=1e-9, abs=1e-12)
    assert got[-1].squares == 0


@pytest.mark.parametrize("sheet", ["trades", "equity"])
def test_rolling_values_add_up_few_rows_per_row(spark, sheet):
    if sheet == "trades":
        got = T.trades_sheet(spark.createDataFrame([(1, 1, 7, 0.1)], "system_id long, seq long, Trade long, PctGain double").withColumn("pos", F.col("seq")))
    else:
        curve = spark.sql("SELECT 1L system_id, 1L seq, timestamp_ntz'2020-01-01' Date, 5D equity")
        got = E.equity_sheet(E.equity_positions(curve))
    with_all_fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set("spark.sql.debug.maxToStringFields", with_all_fields)
    lengths = [int(n) + 1 for n in re.findall(r"RowFrame, -(\d+), currentrow", plan)]
    assert lengths and max(lengths) <= 25  # windows of up to 252 rows are put together from parts


def test_stored_steps_are_compressed_tables(spark):
    stored = S.reuse(spark.range(10).withColumn("v", F.lit(1.0)))
    assert stored.inputFiles() and stored.count() == 10


def test_joins_with_a_row_per_key_leave_long_series_in_place(spark):
    frame = _frame(spark)
    plan = frame.join(S.per_key(frame.groupBy("k").agg(F.max("v").alias("m"))), "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
