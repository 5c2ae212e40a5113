"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_glob(base_dir: str, table: str) -> str:
    """A path pattern matching ``<base_dir>/<table>.parquet`` whether it is one
    file or a folder of files (a file stream source needs a pattern or folder)."""
    return os.path.join(base_dir, f"{table}.parque[t]")


def upsert_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Replace, in the table at ``path``, exactly the key partitions present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema_ddl`` before its first write."""
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema_ddl)
        raise
