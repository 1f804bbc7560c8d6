"""Upkeep of the tables around a fit: erasing closed accounts and renumbering the matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.erasure import BEFORE_ID, closed_accounts, without_accounts
from factorframe.operators.renumber import renumber
from factorframe.session import checkpoint_dir, scratch_path
from factorframe.sinks.rating_text import write_rating_text
from factorframe.sources.tables import read_table

#: Blocks per axis of the fit for which ids are renumbered.
NUM_BLOCKS = 3


def erase_closed_accounts(spark: SparkSession, tables_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """What was erased for each closed account; the cleaned tables are written to ``cleaned_dir``.

    That is a new folder, beside the checkpoints if not given. The given tables stay as they are.
    """
    checkpoint_dir(spark)
    tables = {name: read_table(spark, tables_dir, name)
              for name in ("ratings", "heldout_ratings", "probe_cells", "rating_lines", "factor_lines")}
    erased = closed_accounts(read_table(spark, tables_dir, "viewers"), tables).checkpoint()
    cleaned_dir = cleaned_dir or scratch_path(spark, "cleaned-tables")
    for name, table in without_accounts(tables, erased).items():
        table.write.parquet(f"{cleaned_dir.rstrip('/')}/{name}.parquet")
    return erased


def renumber_for_even_blocks(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """New indexes of viewers and titles that leave no gaps and balance the blocks of a fit.

    The ratings under these numbers are written to ``text_path`` (beside the checkpoints if not given) as
    headerless ``row,col,value`` text, whose ids begin at 1.
    """
    checkpoint_dir(spark)
    rated = read_table(spark, tables_dir, "ratings").where("rating is not null").select("viewer_id", "title_id", "rating")
    degrees = [rated.groupBy(F.lit(side).alias("side"), F.col(key).alias("id")).agg(F.count("*").alias("degree"))
               for side, key in (("row", "viewer_id"), ("col", "title_id"))]
    numbers = renumber(degrees[0].unionByName(degrees[1]).checkpoint(), NUM_BLOCKS).checkpoint()
    new = lambda side, key: numbers.where(F.col("side") == side).select(
        F.col("id").alias(key), (F.col("new_id") + 1).alias(f"new_{key}"))
    moved = rated.join(new("row", "viewer_id"), "viewer_id").join(new("col", "title_id"), "title_id").select(
        F.col("new_viewer_id").alias("viewer_id"), F.col("new_title_id").alias("title_id"), "rating")
    write_rating_text(moved, text_path or scratch_path(spark, "renumbered-ratings"))
    return numbers


#: Reference SQL (DuckDB, over the tables as views) of what is erased.
ERASE_CLOSED_ACCOUNTS_SQL = rf"""
WITH traces AS (
  SELECT viewer_id, 1 AS kind FROM ratings UNION ALL SELECT viewer_id, 2 FROM heldout_ratings
  UNION ALL SELECT viewer_id, 3 FROM probe_cells
  UNION ALL SELECT TRY_CAST(regexp_extract(line, '^{BEFORE_ID}([0-9]+)', 1) AS BIGINT), 4 FROM rating_lines
  UNION ALL SELECT line_no, 5 FROM factor_lines
  WHERE regexp_matches(file_name, 'W_[0-9]+\.csv$') AND len(list_filter(
    string_split(line, ','), lambda x: coalesce(TRY_CAST(trim(x) AS DOUBLE), 1) <> 0)) > 0)
SELECT viewer_id, count(*) FILTER (kind = 1) AS n_ratings, count(*) FILTER (kind = 2) AS n_heldout,
       count(*) FILTER (kind = 3) AS n_probes, count(*) FILTER (kind = 4) AS n_lines,
       count(*) FILTER (kind = 5) AS n_vectors
FROM traces WHERE viewer_id >= 1 AND viewer_id NOT IN (SELECT viewer_id FROM viewers) GROUP BY viewer_id"""
