"""Typed tables and the observation view a fit trains on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def observations(ratings: DataFrame, *extra: str) -> DataFrame:
    """Matrix observations from rating events.

    Rows with a null rating are not observations; repeated rows stay separate
    observations. Ids become 0-based matrix indexes: ``row_id = viewer_id - 1``
    and ``col_id = title_id - 1``. ``extra`` names rating columns to carry along.
    """
    return ratings.where(F.col("rating").isNotNull()).select(
        (F.col("viewer_id") - 1).alias("row_id"),
        (F.col("title_id") - 1).alias("col_id"),
        F.col("rating").cast("double").alias("value"),
        *extra,
    )


def ordered_observations(ratings: DataFrame) -> DataFrame:
    """Observations with the event-time columns SGD visits them by."""
    return observations(ratings, "ingested_at", "rated_at")


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the ``ratings`` table in a folder of tables."""
    return observations(read_table(spark, tables_dir, "ratings"))
