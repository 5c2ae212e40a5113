"""Streaming jobs run to completion over a folder's tables.

Each job starts its stream with an available-now trigger (everything present
is processed, then the stream stops), using a fresh state and checkpoint
folder under the job output root, and returns the resulting state table.
Run continuously, the same streams keep the tables current as files arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.sinks import new_output_dir
from tradelens.sources.tables import read_table
from tradelens.streaming import equity_stream as ES
from tradelens.streaming import export_stream as XS
from tradelens.streaming import trade_stream as TS
from tradelens.streaming.common import table_glob


def trade_stream_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-system trade totals kept current by a trade stream."""
    out = new_output_dir(spark, "trade_stream")
    schema = read_table(spark, base_dir, "trade_list").schema
    q = TS.start_trade_stream(spark, table_glob(base_dir, "trade_list"), schema,
                              os.path.join(out, "summary"), os.path.join(out, "checkpoint"), available_now=True)
    q.awaitTermination()
    return TS.read_summary(spark, os.path.join(out, "summary"))


def equity_stream_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-system latest equity, peak and drawdown kept current by an equity stream."""
    out = new_output_dir(spark, "equity_stream")
    schema = read_table(spark, base_dir, "equity_curve").schema
    q = ES.start_equity_stream(spark, table_glob(base_dir, "equity_curve"), schema,
                               os.path.join(out, "state"), os.path.join(out, "checkpoint"), available_now=True)
    q.awaitTermination()
    return ES.read_summary(spark, os.path.join(out, "state"))


def export_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (system, kind) current upload kept by a stream of uploaded files."""
    out = new_output_dir(spark, "export_stream")
    schema = read_table(spark, base_dir, "csv_exports").schema
    q = XS.start_export_stream(spark, table_glob(base_dir, "csv_exports"), schema,
                               os.path.join(out, "state"), os.path.join(out, "checkpoint"), available_now=True)
    q.awaitTermination()
    return XS.read_current(spark, os.path.join(out, "state"))


TRADE_STREAM_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT system_id, seq, PctGain, Profit, DateOut FROM trade_list)
SELECT system_id, count(*) AS n_trades, count(PctGain) AS n_returns,
  CASE WHEN count(PctGain) > 0 THEN count(*) FILTER (WHERE PctGain > 0) / count(PctGain) END AS win_rate,
  coalesce(sum(PctGain) FILTER (WHERE PctGain > 0), 0) AS gross_profit,
  abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) AS gross_loss,
  CASE WHEN abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) = 0 THEN 'Infinity'::DOUBLE
       ELSE coalesce(sum(PctGain) FILTER (WHERE PctGain > 0), 0)
            / abs(coalesce(sum(PctGain) FILTER (WHERE PctGain <= 0), 0)) END AS profit_factor,
  sum(Profit) AS net_profit, max(DateOut) AS last_exit
FROM t GROUP BY system_id
"""

EQUITY_STREAM_DRAWDOWN_SQL = """
WITH e AS (SELECT DISTINCT system_id, seq, Date, equity FROM equity_curve),
s AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY Date NULLS LAST, seq) AS pos FROM e),
p AS (SELECT *, CASE WHEN equity IS NOT NULL THEN max(equity) OVER (PARTITION BY system_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS hh FROM s),
a AS (SELECT system_id, max(Date) AS last_date,
        arg_max(equity, (Date, seq)) FILTER (WHERE Date IS NOT NULL AND equity IS NOT NULL) AS equity,
        max(equity) AS peak, min(CASE WHEN hh <> 0 THEN equity / hh - 1 END) AS max_dd FROM p GROUP BY system_id)
SELECT system_id, last_date, equity, peak, CASE WHEN peak <> 0 THEN equity / peak - 1 END AS current_drawdown, max_dd
FROM a WHERE peak IS NOT NULL
"""
