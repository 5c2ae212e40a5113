"""Upload parsing (encodings, quoting, headers, cell formats) and stream restarts."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tradelens.streaming import equity_stream as ES
from tradelens.streaming import trade_stream as TS

FILES_DDL = "file_id long, system_id long, kind string, file_name string, uploaded_at timestamp_ntz, body binary"


def cells(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


def _files(spark, bodies):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i + 1, sys_id, kind, f"f{i}.csv", t0 + dt.timedelta(hours=i), body)
            for i, (sys_id, kind, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FILES_DDL)


# The files below are made up for the test.
EQ_UTF8_BOM = "﻿Date,System Equity Curve\r\n01/02/2020,\"$1,000.00\"\r\n\r\n2020-01-01,\"($5.00)\"\r\n".encode("utf-8")
EQ_CP1252 = "DATE,Note,Balance\n2020-01-01,ok,€100\n2020-01-02,Übertrag,€101\n".encode("cp1252")
EQ_LATIN1 = b"date,equity\n2020-01-01,\x81100\n"
EQ_NO_DATE = b"NoDate,Wrong\n2020-01-01,1\n"
TR_GOOD = (b'PctGain,bars,DateOut,DateIn,Trade,Profit,Symbol,Note\n'
           b'(1.5%),12 bars,01/03/2020,01/02/2020,007,"($1,200.50)",ABC,"said ""hi"", left"\n'
           b'0.02,3,2020-01-06,2020-01-04,8,10,XYZ,\n')
TR_NO_GAIN = b"Trade,DateIn,DateOut,Bars\n1,2020-01-01,2020-01-02,1\n"
TR_BAD_TRADE = b"Trade,DateIn,DateOut,Bars,PctGain\nx1,2020-01-01,2020-01-02,1,0.1\n"


TRADE_DDL = "system_id long, seq long, PctGain double, Profit double, DateOut timestamp_ntz"


def test_trade_stream_restart_counts_rows_once(spark):
    src = tempfile.mkdtemp(prefix="trade-src-")
    out = tempfile.mkdtemp(prefix="trade-out-")
    t = dt.datetime(2021, 1, 1)
    first = [(1, i, 0.01 * (i % 3 - 1), 10.0, t) for i in range(1, 11)]
    spark.createDataFrame(first, TRADE_DDL).write.parquet(os.path.join(src, "b1"))
    schema = spark.read.parquet(os.path.join(src, "b1")).schema
    pattern = os.path.join(src, "b*")
    for extra_dir, extra in (("b2", first[:4] + [(1, 11, 0.05, None, t), (2, 1, None, None, None)]), (None, None)):
        q = TS.start_trade_stream(spark, pattern, schema, os.path.join(out, "summary"),
                                  os.path.join(out, "ck"), available_now=True)
        q.awaitTermination()
        if extra_dir:
            spark.createDataFrame(extra, TRADE_DDL).write.parquet(os.path.join(src, extra_dir))
    q = TS.start_trade_stream(spark, pattern, schema, os.path.join(out, "summary"), os.path.join(out, "ck"),
                              available_now=True)
    q.awaitTermination()
    got = {r.system_id: r for r in TS.read_summary(spark, os.path.join(out, "summary")).collect()}
    assert got[1].n_trades == 11 and got[1].n_returns == 11 and got[1].net_profit == 100.0
    assert got[2].n_trades == 1 and got[2].n_returns == 0 and got[2].win_rate is None
    assert got[2].profit_factor == math.inf


def test_equity_stream_late_rows(spark):
    src = tempfile.mkdtemp(prefix="eq-src-")
    state = tempfile.mkdtemp(prefix="eq-state-")
    ddl = "system_id long, seq long, Date timestamp_ntz, equity double"
    d0 = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(1, 1, d0, 100.0), (1, 3, d0 + dt.timedelta(days=2), 90.0)], ddl).write.parquet(
        os.path.join(src, "b1"))
    schema = spark.read.parquet(os.path.join(src, "b1")).schema
    run = lambda: ES.start_equity_stream(spark, os.path.join(src, "b*"), schema, os.path.join(state, "s"),
                                         os.path.join(state, "ck"), available_now=True).awaitTermination()
    run()
    # A late row dated between the two earlier ones, plus a copy of an earlier row.
    spark.createDataFrame([(1, 2, d0 + dt.timedelta(days=1), 120.0), (1, 1, d0, 100.0)], ddl).write.parquet(
        os.path.join(src, "b2"))
    run()
    r = ES.read_summary(spark, os.path.join(state, "s")).collect()[0]
    assert r.peak == 120.0 and r.equity == 90.0 and r.max_dd == pytest.approx(-0.25)
    assert r.current_drawdown == pytest.approx(-0.25) and r.last_date == d0 + dt.timedelta(days=2)


def test_sheet_csv_round_trip(spark, tmp_path):
    from tradelens.sources.sinks import read_sheet_csv, write_sheet_csv
    ddl = "system_id long, seq long, pos long, Date timestamp_ntz, equity double, drawdown double"
    rows = [(s, q, q, dt.datetime(2020, 1, q, 9, 30), 100.0 + q * s, None if q == 2 else -0.001 * q)
            for s in (1, 2) for q in range(1, 6)]
    sheet = spark.createDataFrame(rows, ddl)
    path = str(tmp_path / "sheet")
    write_sheet_csv(sheet.drop("seq").withColumn("seq", F.col("pos")), path, ["system_id"], "pos")
    for s in (1, 2):
        files = [f for f in os.listdir(os.path.join(path, f"system_id={s}")) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(path, f"system_id={s}", files[0]), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "Date,equity,drawdown,seq"
        assert [int(line.split(",")[-1]) for line in lines[1:]] == [1, 2, 3, 4, 5]
    back = read_sheet_csv(spark, path, "Date timestamp_ntz, equity double, drawdown double, seq long, "
                                       "system_id long")
    got = sorted((r.system_id, r.seq, r.Date, r.equity, r.drawdown) for r in back.collect())
    assert got == sorted((s, q, d, e, dd) for s, q, _, d, e, dd in rows)


def test_export_stream_keeps_latest_upload(spark, tmp_path):
    from tradelens.streaming import export_stream as XS
    src, state = tmp_path / "src", tmp_path / "state"
    t0 = dt.datetime(2024, 1, 1)
    first = [(1, 7, "trades", "a.csv", t0, TR_GOOD), (2, 7, "equity", "b.csv", t0, EQ_CP1252)]
    spark.createDataFrame(first, FILES_DDL).write.parquet(str(src / "b1"))
    schema = spark.read.parquet(str(src / "b1")).schema

    def run():
        XS.start_export_stream(spark, str(src / "b*"), schema, str(state), str(tmp_path / "ck"),
                               available_now=True).awaitTermination()
    run()
    later = [(3, 7, "trades", "c.csv", t0 + dt.timedelta(days=1), TR_NO_GAIN),
             (4, 7, "equity", "d.csv", t0 - dt.timedelta(days=1), EQ_UTF8_BOM)]
    spark.createDataFrame(later, FILES_DDL).write.parquet(str(src / "b2"))
    run()
    run()
    got = {r.kind: r for r in XS.read_current(spark, str(state)).collect()}
    assert (got["trades"].file_id, got["trades"].valid, got["trades"].n_rows) == (3, False, 0)
    assert (got["equity"].file_id, got["equity"].valid, got["equity"].n_rows) == (2, True, 2)
    assert got["equity"].first_date == dt.datetime(2020, 1, 1)
