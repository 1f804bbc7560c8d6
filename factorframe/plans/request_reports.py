"""Fit requests: validation, and running every valid request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.requests import validate_requests
from factorframe.sinks.side_table import set_aside
from factorframe.sources.tables import read_table


def validate_fit_requests(spark: SparkSession, tables_dir: str,
                          rejected_path: str | None = None) -> DataFrame:
    """Which requests can run, why the others cannot (these are also written aside), and how often each came."""
    set_aside(rejected_fit_requests(spark, tables_dir), "rejected-requests", rejected_path)
    v = validate_requests(read_table(spark, tables_dir, "fit_requests"))
    return v.select("request_id", "valid", "reason", "n_submissions")


def rejected_fit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side table of requests that cannot run, with every submitted field and the reason."""
    return validate_requests(read_table(spark, tables_dir, "fit_requests")).where(~F.col("valid"))


#: Reference SQL (DuckDB, over the tables as views) of the validation report.
VALIDATE_FIT_REQUESTS_SQL = """
SELECT request_id, reason IS NULL AS valid, reason, n_submissions FROM (
  SELECT request_id, count(*) AS n_submissions,
         CASE WHEN any_value(rank) IS NULL OR any_value(rank) < 1 THEN 'rank'
              WHEN any_value(blocks) IS NULL OR any_value(blocks) < 1 THEN 'blocks'
              WHEN any_value(epochs) IS NULL OR any_value(epochs) < 0 THEN 'epochs'
              WHEN any_value(beta) IS NULL OR isnan(any_value(beta)) OR isinf(any_value(beta))
                   OR any_value(beta) <= 0 OR any_value(beta) > 1 THEN 'beta'
              WHEN any_value(reg) IS NULL OR isnan(any_value(reg)) OR isinf(any_value(reg))
                   OR any_value(reg) < 0 THEN 'reg'
         END AS reason
  FROM fit_requests GROUP BY request_id)"""
