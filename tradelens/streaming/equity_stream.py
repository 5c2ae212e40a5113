"""Each system's latest equity, peak and drawdown, kept current as equity rows
stream in, late rows included.

The maximum drawdown depends on the order of the whole curve, so a late row
can change it; each micro-batch therefore appends its rows to a history table
partitioned by system_id and recomputes the summary of only the systems it
touched, which it upserts into the summary table. A retried batch appends
copies that the recompute drops (rows equal in system_id and seq count once),
so a restart never counts a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators import equity as E
from tradelens.streaming.common import read_or_empty, upsert_partitions

SUMMARY_DDL = ("system_id bigint, last_date timestamp_ntz, equity double, peak double, "
               "current_drawdown double, max_dd double")


def equity_summary(rows: DataFrame) -> DataFrame:
    """Latest state per system from its distinct equity rows."""
    rows = rows.dropDuplicates(["system_id", "seq"])
    dd = E.drawdown(E.equity_positions(rows))
    valid = F.col("Date").isNotNull() & F.col("equity").isNotNull()
    agg = dd.groupBy("system_id").agg(
        F.max("Date").alias("last_date"),
        F.max_by(F.when(valid, F.col("equity")), F.when(valid, F.struct("Date", "seq"))).alias("equity"),
        F.max("equity").alias("peak"), F.min("drawdown").alias("max_dd"))
    return agg.where(F.col("peak").isNotNull()).select(
        "system_id", "last_date", "equity", "peak",
        (F.try_divide(F.col("equity"), F.col("peak")) - 1).alias("current_drawdown"), "max_dd")


def start_equity_stream(spark: SparkSession, source: str, schema, state_dir: str, checkpoint: str,
                        *, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from equity files at ``source``; state lives in ``state_dir``."""
    history = os.path.join(state_dir, "history")
    summary = os.path.join(state_dir, "summary")
    cols = ["system_id", "seq", "Date", "equity"]

    def update(batch: DataFrame, _epoch: int) -> None:
        new = batch.select(*cols)
        new.write.mode("append").partitionBy("system_id").parquet(history)
        touched = new.select("system_id").distinct()
        rows = batch.sparkSession.read.parquet(history).join(touched, "system_id", "left_semi")
        upsert_partitions(equity_summary(rows), summary, ["system_id"])

    writer = (spark.readStream.schema(schema).parquet(source).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(update))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(state_dir, "summary"), SUMMARY_DDL).select(
        "system_id", "last_date", "equity", "peak", "current_drawdown", "max_dd")
