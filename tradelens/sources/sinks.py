"""Sinks: headed CSV sheets per system, and where job outputs go."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import shuffles_freed

OUTPUT_CONF = "spark.tradelens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for files a job writes.

    ``spark.tradelens.output.dir`` when set, else the shared
    ``spark.checkpoint.dir``; only a local-mode session without either gets a
    fresh folder of its own under the system temp directory.
    """
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="tradelens-out-")
    raise ValueError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder ``<root>/<name>/<unique id>``."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new output folder, read back: computed once for all that is made of it."""
    path = new_output_dir(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Text is written and read as it is: padding stays, quotes are doubled, times keep microseconds.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


TASK_ROWS = 500_000  # about so many rows are sorted and written by one task, unless one key has more


def write_sheet_csv(sheet: DataFrame, path: str, keys: Sequence[str], order: str) -> None:
    """Write one headed UTF-8 CSV per key under ``path/<key>=<value>/``, rows in ``order``.

    A key's file is written by one task, which sorts on disk if its rows don't fit in memory.
    """
    n = max(int(sheet.sparkSession.conf.get("spark.sql.shuffle.partitions")), sheet.count() // TASK_ROWS)
    (sheet.repartition(n, *[F.col(k) for k in keys]).sortWithinPartitions(*keys, order)
     .drop(order).write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(*keys).csv(path))


def read_sheet_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read back a sheet written by ``write_sheet_csv`` with its column types."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema_ddl).csv(path)
