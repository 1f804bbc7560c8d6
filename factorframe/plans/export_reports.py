"""Exports to the text layouts the fit jobs read and write, with read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.plans.models import EXPORT_EPOCH, EXPORT_PREFIX, factor_lines
from factorframe.session import scratch_path
from factorframe.sinks import factor_text
from factorframe.sinks.rating_text import write_rating_text
from factorframe.sources.factor_text import load_model, nonzero
from factorframe.sources.tables import read_table

EXPORT_RANK = 20


def _largest(spark, tables_dir, column):
    r = read_table(spark, tables_dir, "ratings").where(F.col("rating").isNotNull())
    return int(r.agg(F.max(column)).first()[0] or 0)


def write_row_factors(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The rank-20 run's row vectors as a dense ``W`` file of ``N`` lines, zero-filled."""
    W, _ = load_model(factor_lines(spark, tables_dir), EXPORT_PREFIX, EXPORT_EPOCH)
    path = out_path or scratch_path(spark, "W")
    factor_text.write_row_factors(spark, nonzero(W), _largest(spark, tables_dir, "viewer_id"),
                                  EXPORT_RANK, path)
    return factor_text.read_back(spark, path)


def write_col_factors(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The rank-20 run's column vectors as a transposed ``H`` file of 20 lines, zero-filled."""
    _, H = load_model(factor_lines(spark, tables_dir), EXPORT_PREFIX, EXPORT_EPOCH)
    path = out_path or scratch_path(spark, "H")
    factor_text.write_col_factors(spark, nonzero(H), _largest(spark, tables_dir, "title_id"),
                                  EXPORT_RANK, path)
    return factor_text.read_back(spark, path)


def ratings_to_text_export(spark: SparkSession, tables_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """The typed ratings as headerless ``viewer,title,rating`` text, read back."""
    path = out_path or scratch_path(spark, "ratings-text")
    write_rating_text(read_table(spark, tables_dir, "ratings"), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


#: Reference SQL (DuckDB, over the tables as views) of the exports above.
def _dense_sql(side: str) -> str:
    from factorframe.plans.models import model_sql
    top = "viewer_id" if side == "W" else "title_id"
    line = "id" if side == "W" else "k"
    pos = "k" if side == "W" else "id"
    return f"""WITH {model_sql(EXPORT_PREFIX, EXPORT_EPOCH)},
src AS (SELECT * FROM {side.lower()}
        WHERE id IN (SELECT id FROM {side.lower()} GROUP BY id HAVING bool_or(x <> 0))),
n AS (SELECT max({top}) AS n FROM ratings WHERE rating IS NOT NULL),
grid AS (SELECT i.range AS id, k.range AS k FROM n, range(n.n) i, range({EXPORT_RANK}) k),
filled AS (
  SELECT g.id, g.k, CASE WHEN round(coalesce(s.x, 0.0), 4) = 0 THEN '0.0000'
                         ELSE printf('%.4f', round(coalesce(s.x, 0.0), 4)) END AS t
  FROM grid g LEFT JOIN src s ON s.id = g.id AND s.k = g.k)
SELECT {line} + 1 AS line_no, string_agg(t, ',' ORDER BY {pos}) AS line FROM filled GROUP BY {line}"""


WRITE_ROW_FACTORS_SQL = _dense_sql("W")
WRITE_COL_FACTORS_SQL = _dense_sql("H")
RATINGS_TO_TEXT_EXPORT_SQL = """
SELECT CAST(viewer_id AS VARCHAR) || ',' || CAST(title_id AS VARCHAR) || ',' || CAST(rating AS VARCHAR)
       AS line
FROM ratings WHERE rating IS NOT NULL"""
