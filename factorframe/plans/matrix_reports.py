"""Reports on the rating matrix itself: shape, degrees, cells, blocks, baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.operators import matrix
from factorframe.operators.factors import init_factors as _init, observed_ids
from factorframe.operators.ratings import current_ratings
from factorframe.sources.tables import read_observations, read_table


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns (largest index + 1) and the number of observations."""
    return matrix.matrix_shape(read_observations(spark, tables_dir))


def row_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per matrix row: the count the row regularizer divides by."""
    return matrix.row_degrees(read_observations(spark, tables_dir))


def col_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per matrix column: the count the column regularizer divides by."""
    return matrix.col_degrees(read_observations(spark, tables_dir))


def coalesce_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per cell with repeated listings summed and counted."""
    return matrix.coalesce_cells(read_observations(spark, tables_dir))


def assign_blocks(spark: SparkSession, tables_dir: str, num_blocks: int = 3) -> DataFrame:
    """Each observation with its row block, column block and stratum for ``d = 3``."""
    return matrix.assign_blocks(read_observations(spark, tables_dir), num_blocks)


def stratum_observations(spark: SparkSession, tables_dir: str, num_blocks: int = 3,
                         stratum: int = 1) -> DataFrame:
    """The observations one sub-epoch trains together (``d = 3``, ``s = 1``)."""
    blocked = matrix.assign_blocks(read_observations(spark, tables_dir), num_blocks)
    return matrix.select_stratum(blocked, stratum).select(
        "row_id", "col_id", "value", "row_block", "col_block")


def block_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work per block and stratum for ``d`` of 2, 3 and 4, to pick a balanced ``d``."""
    return matrix.block_load_profile(spark, read_observations(spark, tables_dir), (2, 3, 4))


def factor_shard_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work of each block of a 3 by 3 fit, and how much of it can only run in sequence."""
    return matrix.block_balance(read_observations(spark, tables_dir), 3)


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting zero and of predicting the mean: the bar a model must clear."""
    return matrix.baseline_rmse(read_observations(spark, tables_dir))


def degree_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate degree distribution per side, with exact maxima, to spot hot ids."""
    return matrix.degree_quantiles(read_observations(spark, tables_dir))


def approx_matrix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts of rows, columns and cells, for sizing a fit."""
    return matrix.approx_profile(read_observations(spark, tables_dir))


def init_factors(spark: SparkSession, tables_dir: str, rank: int = 10, seed: int = 7) -> DataFrame:
    """Seeded Gaussian start vectors (std 0.01) for every observed row and column."""
    return _init(observed_ids(read_observations(spark, tables_dir)), rank, seed)


def ratings_current_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest rating per viewer and title, with how many rows the pair had."""
    return current_ratings(read_table(spark, tables_dir, "ratings"))


#: Reference SQL (DuckDB, over the tables as views) of the reports above.
OBSERVATIONS_SQL = """
obs AS (
  SELECT viewer_id - 1 AS row_id, title_id - 1 AS col_id, CAST(rating AS DOUBLE) AS value
  FROM ratings WHERE rating IS NOT NULL)"""

MATRIX_SHAPE_SQL = f"""WITH {OBSERVATIONS_SQL}
SELECT max(row_id) + 1 AS n_rows, max(col_id) + 1 AS n_cols, count(*) AS n_entries FROM obs"""

ROW_DEGREES_SQL = f"""WITH {OBSERVATIONS_SQL}
SELECT row_id AS id, count(*) AS degree FROM obs GROUP BY row_id"""

COL_DEGREES_SQL = f"""WITH {OBSERVATIONS_SQL}
SELECT col_id AS id, count(*) AS degree FROM obs GROUP BY col_id"""

COALESCE_CELLS_SQL = f"""WITH {OBSERVATIONS_SQL}
SELECT row_id, col_id, sum(value) AS value, count(*) AS multiplicity FROM obs GROUP BY row_id, col_id"""

BLOCKED_SQL = """
shape AS (SELECT max(row_id) + 1 AS n, max(col_id) + 1 AS m FROM obs),
blocked AS (
  SELECT row_id, col_id, value,
         CAST(row_id // ((n + 2) // 3) AS INTEGER) AS row_block,
         CAST(col_id // ((m + 2) // 3) AS INTEGER) AS col_block
  FROM obs, shape)"""

ASSIGN_BLOCKS_SQL = f"""WITH {OBSERVATIONS_SQL}, {BLOCKED_SQL}
SELECT row_id, col_id, value, row_block, col_block,
       CAST(((row_block - col_block) % 3 + 3) % 3 AS INTEGER) AS stratum
FROM blocked"""

STRATUM_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_SQL}, {BLOCKED_SQL}
SELECT row_id, col_id, value, row_block, col_block FROM blocked
WHERE (col_block + 1) % 3 = row_block"""

BLOCK_LOAD_PROFILE_SQL = f"""WITH {OBSERVATIONS_SQL},
shape AS (SELECT max(row_id) + 1 AS n, max(col_id) + 1 AS m FROM obs),
ds AS (SELECT * FROM (VALUES (2), (3), (4)) t(d)),
grid AS (
  SELECT d, r.range AS row_block, c.range AS col_block
  FROM ds, LATERAL range(d) r, LATERAL range(d) c),
tagged AS (
  SELECT d, row_id, col_id, row_id // ((n + d - 1) // d) AS row_block,
         col_id // ((m + d - 1) // d) AS col_block
  FROM obs, shape, ds),
counts AS (
  SELECT d, row_block, col_block, count(*) AS n_entries,
         count(DISTINCT row_id) AS n_row_ids, count(DISTINCT col_id) AS n_col_ids
  FROM tagged GROUP BY d, row_block, col_block)
SELECT CAST(g.d AS INTEGER) AS d, CAST(g.row_block AS INTEGER) AS row_block,
       CAST(g.col_block AS INTEGER) AS col_block,
       CAST(((g.row_block - g.col_block) % g.d + g.d) % g.d AS INTEGER) AS stratum,
       coalesce(n_entries, 0) AS n_entries, coalesce(n_row_ids, 0) AS n_row_ids,
       coalesce(n_col_ids, 0) AS n_col_ids
FROM grid g LEFT JOIN counts USING (d, row_block, col_block)"""

BASELINE_RMSE_SQL = f"""WITH {OBSERVATIONS_SQL}
SELECT count(*) AS n_entries, avg(value) AS mean_value, sqrt(avg(value * value)) AS rmse_zero,
       sqrt(var_pop(value)) AS rmse_mean
FROM obs"""

RATINGS_CURRENT_CELLS_SQL = """
SELECT viewer_id, title_id, rating, rated_at, ingested_at, n_rows FROM (
  SELECT viewer_id, title_id, rating, rated_at, ingested_at,
         count(*) OVER (PARTITION BY viewer_id, title_id) AS n_rows,
         row_number() OVER (PARTITION BY viewer_id, title_id
                            ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS pick
  FROM ratings WHERE rating IS NOT NULL)
WHERE pick = 1"""


FACTOR_SHARD_BALANCE_SQL = """WITH o AS (
  SELECT viewer_id - 1 AS r, title_id - 1 AS c FROM ratings WHERE rating IS NOT NULL),
b AS (SELECT r, c, CAST(r // (SELECT CAST(ceil((max(r) + 1) / 3) AS BIGINT) FROM o) AS INTEGER) AS row_block,
             CAST(c // (SELECT CAST(ceil((max(c) + 1) / 3) AS BIGINT) FROM o) AS INTEGER) AS col_block FROM o),
g AS (SELECT CAST(i AS INTEGER) AS row_block, CAST(j AS INTEGER) AS col_block FROM range(3) a(i), range(3) b(j)),
rs AS (SELECT row_block, col_block, sum(n) AS n, max(n) AS m
       FROM (SELECT row_block, col_block, r, count(*) AS n FROM b GROUP BY ALL) GROUP BY ALL),
cs AS (SELECT row_block, col_block, max(n) AS m
       FROM (SELECT row_block, col_block, c, count(*) AS n FROM b GROUP BY ALL) GROUP BY ALL)
SELECT g.row_block, g.col_block, coalesce(rs.n, 0) AS n_entries, coalesce(rs.m, 0) AS max_row_entries,
       coalesce(cs.m, 0) AS max_col_entries, greatest(coalesce(rs.m, 0), coalesce(cs.m, 0)) AS sequential_steps
FROM g LEFT JOIN rs USING (row_block, col_block) LEFT JOIN cs USING (row_block, col_block)"""
