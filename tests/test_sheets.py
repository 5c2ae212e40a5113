"""Sheet exports hold unchanged values for any choice of groups; windows forget what has left them."""

import os

import pytest
from pyspark.sql import functions as F
from tradelens.operators import equity as E
from tradelens.operators import trades as T
from tradelens.sources import sinks


def test_windows_forget_what_left_them(spark):
    rows = spark.range(1, 401).select(F.lit(1).alias("system_id"), F.col("id").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("Date"),
                                      F.when(F.col("id") == 1, 1e18).otherwise(100.0).alias("equity"), F.lit(0.0123).alias("PctGain"))
    means = E.moving_averages(E.equity_positions(rows)).where("seq > 25").select("ma_25").distinct().collect()
    assert [r.ma_25 for r in means] == [100.0]
    gains = T.rolling_gain(T.trade_positions(rows)).where("gain_std is not null").select("gain_std").distinct().collect()
    assert [r.gain_std for r in gains] == [0.0]


def test_many_keys_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "TASK_ROWS", 5)
    sheet = spark.range(200).select((F.col("id") % 40).alias("system_id"), F.col("id").alias("pos"), F.col("id").alias("v"))
    sinks.write_sheet_csv(sheet, f"{tmp_path}/out", ["system_id"], "pos")
    files = [f for folder in (tmp_path / "out").glob("system_id=*") for f in folder.glob("part-*.csv")]
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 4
