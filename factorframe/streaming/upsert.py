"""A keyed table maintained by micro-batches, safe to replay.

Each micro-batch writes the rows it changed, one full row per key, into its
own ``batch_id=N`` folder, overwriting it. A batch that is replayed after a
restart writes the same folder again, so nothing is counted twice. The
current table is the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch's rows under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key."""
    versions = spark.read.parquet(path)
    newest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Every row ever appended (append-only tables)."""
    return spark.read.parquet(path).drop("batch_id")
