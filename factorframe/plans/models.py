"""Which saved model a report scores, read from the ``factor_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.sources.factor_text import load_model
from factorframe.sources.tables import read_table

#: The run and epoch that serve predictions and error reports.
SERVING_PREFIX = "models/k10-d2-b60/"
SERVING_EPOCH = 3
#: The rank-20 run used by the export and file-scoring reports.
EXPORT_PREFIX = "models/k20-d3-b50/"
EXPORT_EPOCH = 2
#: The retried run whose first epoch patches the serving vectors.
RETRY_PREFIX = "models/k10-d4-b60-retry/"


def factor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "factor_lines")


def serving_model(spark: SparkSession, tables_dir: str,
                  prefix: str = SERVING_PREFIX, epoch: int = SERVING_EPOCH):
    """``(W, H)`` keyed by 0-based row and column ids."""
    return load_model(factor_lines(spark, tables_dir), prefix, epoch)


def model_sql(prefix: str = SERVING_PREFIX, epoch: int = SERVING_EPOCH) -> str:
    """SQL common-table expressions ``w(id, k, x)`` and ``h(id, k, x)`` of a saved epoch.

    Long form, 0-based ids and components, as plain SQL over ``factor_lines``.
    """
    w_file, h_file = f"{prefix}W_{epoch}.csv", f"{prefix}H_{epoch}.csv"
    return f"""
w_text AS (
  SELECT line_no - 1 AS id, unnest(string_split(line, ',')) AS s,
         generate_subscripts(string_split(line, ','), 1) - 1 AS k
  FROM factor_lines WHERE file_name = '{w_file}'),
w AS (SELECT id, k, CAST(trim(s) AS DOUBLE) AS x FROM w_text),
h_text AS (
  SELECT line_no - 1 AS k, unnest(string_split(line, ',')) AS s,
         generate_subscripts(string_split(line, ','), 1) - 1 AS id
  FROM factor_lines WHERE file_name = '{h_file}'),
h AS (SELECT id, k, CAST(trim(s) AS DOUBLE) AS x FROM h_text)"""
