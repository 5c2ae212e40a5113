"""Continuous ingest of uploaded CSV files.

Each micro-batch parses only its new uploads (equity or trades by kind) and
writes their typed rows and quarantine entries under the file's id, so a
retried batch rewrites the same folders. A small pointer table keyed by
(system_id, kind) keeps the latest upload (greatest uploaded_at, then
file_id) with its validity, row count and date range; readers take a
system's current typed rows through it, so a newer file replaces older ones
and an invalid latest file leaves the system without data of that kind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.sources import csv_exports as CX
from tradelens.streaming.common import read_or_empty, upsert_partitions

POINTER_DDL = ("system_id bigint, kind string, file_id bigint, uploaded_at timestamp_ntz, valid boolean, "
               "n_rows bigint, first_date timestamp_ntz, last_date timestamp_ntz")


def parse_uploads(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(per-file facts, typed equity rows, typed trade rows, quarantine) of a set of uploads."""
    eq, q_eq = CX.ingest_equity(files)
    tr, q_tr = CX.ingest_trades(files)
    eq_stats = eq.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("Date").alias("first_date"),
                                         F.max("Date").alias("last_date"))
    tr_stats = tr.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("DateOut").alias("first_date"),
                                         F.max("DateOut").alias("last_date"))
    quarantine = q_eq.unionByName(q_tr)
    facts = (files.select("file_id", "system_id", "kind", "uploaded_at")
             .join(eq_stats.unionByName(tr_stats), "file_id", "left")
             .join(quarantine.select("file_id", F.lit(True).alias("_bad")), "file_id", "left")
             .select("system_id", "kind", "file_id", "uploaded_at",
                     (~F.coalesce(F.col("_bad"), F.lit(False))).alias("valid"),
                     F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                     "first_date", "last_date"))
    facts = facts.withColumn("n_rows", F.when(F.col("valid"), F.col("n_rows")).otherwise(F.lit(0)).cast("long"))
    return facts, eq, tr, quarantine


def latest_per_key(facts: DataFrame) -> DataFrame:
    """The latest upload per (system_id, kind)."""
    cols = [c for c in facts.columns if c not in ("system_id", "kind")]
    best = facts.groupBy("system_id", "kind").agg(
        F.max_by(F.struct(*cols), F.struct("uploaded_at", "file_id")).alias("_b"))
    return best.select("system_id", "kind", "_b.*")


def start_export_stream(spark: SparkSession, source: str, schema, state_dir: str, checkpoint: str,
                        *, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting uploads from ``source``; outputs live in ``state_dir``."""
    pointer = os.path.join(state_dir, "current")

    def update(batch: DataFrame, epoch: int) -> None:
        facts, eq, tr, quarantine = parse_uploads(batch)
        upsert_partitions(eq, os.path.join(state_dir, "typed_equity"), ["file_id"])
        upsert_partitions(tr, os.path.join(state_dir, "typed_trades"), ["file_id"])
        upsert_partitions(quarantine, os.path.join(state_dir, "quarantine"), ["file_id"])
        touched = facts.select("system_id", "kind").distinct()
        old = read_or_empty(batch.sparkSession, pointer, POINTER_DDL).join(touched, ["system_id", "kind"], "left_semi")
        merged = latest_per_key(old.select(*facts.columns).unionByName(facts))
        # The pointer table is read above, so the merge is staged first; the
        # staging folder is per batch, so a retried batch rewrites it.
        staged = os.path.join(state_dir, "staging", f"batch={epoch}")
        merged.write.mode("overwrite").parquet(staged)
        upsert_partitions(batch.sparkSession.read.parquet(staged), pointer, ["system_id", "kind"])

    writer = (spark.readStream.schema(schema).parquet(source).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(update))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(state_dir, "current"), POINTER_DDL).select(
        "system_id", "kind", "file_id", "valid", "n_rows", "first_date", "last_date")
