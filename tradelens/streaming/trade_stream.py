"""Running per-system trade totals, kept current as closed trades stream in.

Exact copies (same system_id and seq) are dropped by a stateful streaming
``dropDuplicates`` wherever they arrive, however late; the totals are plain
streaming aggregates, so Spark's state store and checkpoint make a restart
count every row exactly once. Each micro-batch upserts the changed systems'
rows into a summary table partitioned by system_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.streaming.common import read_or_empty, upsert_partitions

RETURN_COL = "PctGain"


def _r() -> Column:
    """The return column."""
    return F.col(RETURN_COL)


SUMMARY_DDL = ("system_id bigint, n_trades bigint, n_returns bigint, win_rate double, gross_profit double, "
               "gross_loss double, profit_factor double, net_profit double, last_exit timestamp_ntz")


def trade_totals(trades: DataFrame) -> DataFrame:
    """The totals as a (streaming or batch) aggregate of distinct trade rows."""
    agg = trades.dropDuplicates(["system_id", "seq"]).groupBy("system_id").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count(_r()).alias("n_returns"),
        F.count_if(_r() > 0).alias("_wins"),
        F.coalesce(F.sum(F.when(_r() > 0, _r())), F.lit(0.0)).alias("gross_profit"),
        F.abs(F.coalesce(F.sum(F.when(_r() <= 0, _r())), F.lit(0.0))).alias("gross_loss"),
        F.sum("Profit").alias("net_profit"), F.max("DateOut").alias("last_exit"))
    pf = F.when(F.col("gross_loss") == 0, F.lit(float("inf"))).otherwise(F.col("gross_profit") / F.col("gross_loss"))
    return agg.select("system_id", "n_trades", "n_returns",
                      F.when(F.col("n_returns") > 0, F.col("_wins") / F.col("n_returns")).alias("win_rate"),
                      "gross_profit", "gross_loss", pf.alias("profit_factor"), "net_profit", "last_exit")


def start_trade_stream(spark: SparkSession, source: str, schema, summary_path: str, checkpoint: str,
                       *, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from trade files at ``source`` into ``summary_path``."""
    stream = spark.readStream.schema(schema).parquet(source)

    def upsert(batch: DataFrame, _epoch: int) -> None:
        upsert_partitions(batch, summary_path, ["system_id"])

    writer = (trade_totals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return read_or_empty(spark, summary_path, SUMMARY_DDL).select(*[c.split()[0] for c in SUMMARY_DDL.split(", ")])
