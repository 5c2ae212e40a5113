"""Intermediate tables in the cluster's shared folder, and reading the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import ensure_checkpoint_dir, shuffles_freed


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_made: dict[str, str] = {}  # the folders of this process's tables, by their unique names


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, read back.

    Cuts the lineage: a lost executor costs the rows it was working on, not the
    steps before. Unlike ``checkpoint()``, the plan runs only once.
    """
    path = new_folder(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    _made[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned, once nothing that is still to run reads them."""
    for table in tables:
        for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & set(_made):
            jvm, session = table.sparkSession._jvm, table.sparkSession._jsparkSession
            path = jvm.org.apache.hadoop.fs.Path(_made.pop(name))
            path.getFileSystem(session.sessionState().newHadoopConf()).delete(path, True)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
