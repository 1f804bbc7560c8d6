"""Reports that score the serving model against ratings or requested cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.functions.vectors import is_all_zero
from factorframe.operators import scoring
from factorframe.operators.factors import merge_factors as _merge, observed_ids
from factorframe.operators.factors import warm_start_factors as _warm, as_factors
from factorframe.plans.models import (RETRY_PREFIX, SERVING_EPOCH, SERVING_PREFIX,
                                      factor_lines, serving_model)
from factorframe.sources.factor_text import file_vectors, model_file
from factorframe.sources.tables import observations, read_observations, read_table


def _probe_cells(spark, tables_dir):
    return read_table(spark, tables_dir, "probe_cells").select(
        "probe_id", "viewer_id", "title_id",
        (F.col("viewer_id") - 1).alias("row_id"), (F.col("title_id") - 1).alias("col_id"))


def predict_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of every requested viewer and title cell."""
    W, H = serving_model(spark, tables_dir)
    return scoring.predict(_probe_cells(spark, tables_dir), W, H).select(
        "probe_id", "viewer_id", "title_id", "prediction")


def reconstruct_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full product ``W·H`` over all rows of the W file and columns of the H file."""
    W, H = serving_model(spark, tables_dir)
    lines = factor_lines(spark, tables_dir).where(
        F.col("file_name") == model_file(SERVING_PREFIX, "H", SERVING_EPOCH))
    n_cols = lines.select(F.max(F.size(F.split("line", ",", -1)))).first()[0] or 0
    return scoring.reconstruct(W, H, int(n_cols))


def training_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared errors and RMSE of the serving model over all observations."""
    W, H = serving_model(spark, tables_dir)
    return scoring.training_loss(read_observations(spark, tables_dir), W, H)


def reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluator's mean squared error, repeated cells scored against their sum."""
    W, H = serving_model(spark, tables_dir)
    return scoring.reconstruction_error(read_observations(spark, tables_dir), W, H)


def heldout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving model's error on ratings made after everything it was trained on."""
    W, H = serving_model(spark, tables_dir)
    return scoring.heldout_error(observations(read_table(spark, tables_dir, "heldout_ratings")), W, H)


def rating_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation with its prediction and residual, for error analysis."""
    W, H = serving_model(spark, tables_dir)
    obs = observations(read_table(spark, tables_dir, "ratings"), "viewer_id", "title_id", "rated_at")
    return scoring.predict(obs, W, H).select(
        "viewer_id", "title_id", "rated_at", "value", "prediction", "residual")


def per_viewer_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the serving model per viewer."""
    W, H = serving_model(spark, tables_dir)
    obs = observations(read_table(spark, tables_dir, "ratings"), "viewer_id")
    return scoring.error_by(obs, W, H, "viewer_id")


def per_title_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the serving model per title, the most popular ones included."""
    W, H = serving_model(spark, tables_dir)
    obs = observations(read_table(spark, tables_dir, "ratings"), "title_id")
    return scoring.error_by(obs, W, H, "title_id")


def error_by_degree_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error by viewer activity: bucket ``floor(log2(ratings per viewer))``."""
    W, H = serving_model(spark, tables_dir)
    per_row = scoring.error_by(read_observations(spark, tables_dir), W, H, "row_id")
    bucket = (F.length(F.bin(F.col("n_entries"))) - 1).cast("int")
    return (per_row.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_viewers"),
                 F.sum("n_entries").cast("long").alias("n_entries"),
                 F.sum("nzsl").alias("nzsl"))
            .select("bucket", "n_viewers", "n_entries",
                    F.sqrt(F.col("nzsl") / F.col("n_entries")).alias("rmse")))


def probe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requested cells the serving model can score with real vectors."""
    W, H = serving_model(spark, tables_dir)
    has = lambda v, key: (v.where(~is_all_zero(F.col("factors")))
                          .select(F.col("id").alias(key), F.lit(True).alias(f"_{key}")))
    p = (_probe_cells(spark, tables_dir)
         .join(has(W, "row_id"), "row_id", "left").join(has(H, "col_id"), "col_id", "left"))
    r, c = F.col("_row_id").isNotNull(), F.col("_col_id").isNotNull()
    return p.agg(F.count(F.lit(1)).alias("n_probes"),
                 F.count_distinct("viewer_id", "title_id").alias("n_pairs"),
                 F.count(F.when(r, 1)).alias("with_row"),
                 F.count(F.when(c, 1)).alias("with_col"),
                 F.count(F.when(r & c, 1)).alias("with_both"))


def merge_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving row vectors patched by the retried run's non-zero first-epoch vectors."""
    lines = factor_lines(spark, tables_dir)
    base_file = model_file(SERVING_PREFIX, "W", SERVING_EPOCH)
    upd_file = model_file(RETRY_PREFIX, "W", 0)
    v = file_vectors(lines.where(F.col("file_name").isin(base_file, upd_file)), readable_only=False)
    base = v.where((F.col("prefix") == SERVING_PREFIX) & (F.col("epoch") == SERVING_EPOCH))
    upd = v.where((F.col("prefix") == RETRY_PREFIX) & (F.col("epoch") == 0)
                  & ~is_all_zero(F.col("factors")))
    return _merge(base.select("id", "factors"), upd.select("id", "factors"))


def warm_start_factors(spark: SparkSession, tables_dir: str, rank: int = 10,
                       seed: int = 7) -> DataFrame:
    """Start vectors for a new fit: saved where non-zero, seeded random otherwise."""
    W, H = serving_model(spark, tables_dir)
    ids = observed_ids(read_observations(spark, tables_dir))
    return _warm(ids, as_factors(W, H), rank, seed)


from factorframe.plans.models import model_sql as _model_sql
from factorframe.plans.matrix_reports import OBSERVATIONS_SQL as _OBS

#: Reference SQL (DuckDB, over the tables as views) of the reports above.
#: ``cell_pred(row_id, col_id, prediction)`` covers observed cells with both vectors.
_CELL_PRED = f"""{_model_sql()},
cells AS (SELECT DISTINCT row_id, col_id FROM obs),
cell_pred AS (
  SELECT c.row_id, c.col_id, sum(w.x * h.x) AS prediction
  FROM cells c JOIN w ON w.id = c.row_id JOIN h ON h.id = c.col_id AND h.k = w.k
  GROUP BY c.row_id, c.col_id),
scored AS (
  SELECT obs.*, coalesce(p.prediction, 0.0) AS prediction,
         obs.value - coalesce(p.prediction, 0.0) AS residual
  FROM obs LEFT JOIN cell_pred p USING (row_id, col_id))"""

PREDICT_CELLS_SQL = f"""WITH {_model_sql()},
probes AS (SELECT probe_id, viewer_id, title_id FROM probe_cells),
pred AS (
  SELECT p.probe_id, sum(w.x * h.x) AS prediction
  FROM probes p JOIN w ON w.id = p.viewer_id - 1 JOIN h ON h.id = p.title_id - 1 AND h.k = w.k
  GROUP BY p.probe_id)
SELECT probe_id, viewer_id, title_id, coalesce(prediction, 0.0) AS prediction
FROM probes LEFT JOIN pred USING (probe_id)"""

TRAINING_LOSS_SQL = f"""WITH {_OBS}, {_CELL_PRED}
SELECT count(*) AS n_entries, sum(residual * residual) AS nzsl,
       sqrt(sum(residual * residual) / count(*)) AS rmse
FROM scored"""

RECONSTRUCTION_ERROR_SQL = f"""WITH {_OBS}, {_CELL_PRED},
cell_sum AS (SELECT row_id, col_id, sum(value) AS v, count(*) AS m FROM obs GROUP BY ALL)
SELECT CAST(sum(m) AS BIGINT) AS n_entries, count(*) AS n_cells,
       sum(m * (v - coalesce(p.prediction, 0.0)) * (v - coalesce(p.prediction, 0.0))) / sum(m) AS mse
FROM cell_sum LEFT JOIN cell_pred p USING (row_id, col_id)"""

RATING_RESIDUALS_SQL = f"""WITH
obs AS (
  SELECT viewer_id - 1 AS row_id, title_id - 1 AS col_id, CAST(rating AS DOUBLE) AS value,
         viewer_id, title_id, rated_at
  FROM ratings WHERE rating IS NOT NULL), {_CELL_PRED}
SELECT viewer_id, title_id, rated_at, value, prediction, residual FROM scored"""

PER_VIEWER_ERROR_SQL = f"""WITH {_OBS}, {_CELL_PRED}
SELECT row_id + 1 AS viewer_id, count(*) AS n_entries, sum(residual * residual) AS nzsl,
       sqrt(sum(residual * residual) / count(*)) AS rmse
FROM scored GROUP BY row_id"""

PER_TITLE_ERROR_SQL = f"""WITH {_OBS}, {_CELL_PRED}
SELECT col_id + 1 AS title_id, count(*) AS n_entries, sum(residual * residual) AS nzsl,
       sqrt(sum(residual * residual) / count(*)) AS rmse
FROM scored GROUP BY col_id"""

ERROR_BY_DEGREE_BUCKET_SQL = f"""WITH {_OBS}, {_CELL_PRED},
per_viewer AS (
  SELECT row_id, count(*) AS n, sum(residual * residual) AS sse FROM scored GROUP BY row_id)
SELECT CAST(floor(log2(n)) AS INTEGER) AS bucket, count(*) AS n_viewers,
       CAST(sum(n) AS BIGINT) AS n_entries, sqrt(sum(sse) / sum(n)) AS rmse
FROM per_viewer GROUP BY 1"""

PROBE_COVERAGE_SQL = f"""WITH {_model_sql()},
wv AS (SELECT id FROM w GROUP BY id HAVING bool_or(x <> 0)),
hv AS (SELECT id FROM h GROUP BY id HAVING bool_or(x <> 0)),
p AS (
  SELECT viewer_id, title_id,
         viewer_id - 1 IN (SELECT id FROM wv) AS r, title_id - 1 IN (SELECT id FROM hv) AS c
  FROM probe_cells)
SELECT count(*) AS n_probes, count(DISTINCT (viewer_id, title_id)) AS n_pairs,
       count(*) FILTER (WHERE r) AS with_row, count(*) FILTER (WHERE c) AS with_col,
       count(*) FILTER (WHERE r AND c) AS with_both
FROM p"""

RECONSTRUCT_DENSE_SQL = f"""WITH {_model_sql()},
rows_ AS (SELECT DISTINCT id FROM w),
cols_ AS (SELECT DISTINCT id FROM h),
pred AS (SELECT w.id AS row_id, h.id AS col_id, sum(w.x * h.x) AS prediction
         FROM w JOIN h ON w.k = h.k GROUP BY ALL)
SELECT r.id AS row_id, c.id AS col_id, coalesce(prediction, 0.0) AS prediction
FROM rows_ r CROSS JOIN cols_ c LEFT JOIN pred ON pred.row_id = r.id AND pred.col_id = c.id"""

MERGE_FACTORS_SQL = f"""WITH
base AS (
  SELECT line_no - 1 AS id,
         list_transform(string_split(line, ','), lambda s: CAST(trim(s) AS DOUBLE)) AS f
  FROM factor_lines WHERE file_name = '{SERVING_PREFIX}W_{SERVING_EPOCH}.csv'),
upd AS (
  SELECT * FROM (
    SELECT line_no - 1 AS id,
           list_transform(string_split(line, ','), lambda s: CAST(trim(s) AS DOUBLE)) AS f
    FROM factor_lines WHERE file_name = '{RETRY_PREFIX}W_0.csv')
  WHERE NOT list_bool_and(list_transform(f, lambda x: x = 0)))
SELECT coalesce(upd.id, base.id) AS id, coalesce(upd.f, base.f) AS factors,
       upd.id IS NOT NULL AS from_update
FROM base FULL JOIN upd ON base.id = upd.id"""


HELDOUT_RMSE_SQL = f"""WITH {_model_sql()},
o AS (SELECT row_number() OVER () AS i, viewer_id - 1 AS r, title_id - 1 AS c, rating AS v
      FROM heldout_ratings WHERE rating IS NOT NULL),
wk AS (SELECT id FROM w GROUP BY id HAVING bool_or(x <> 0)),
hk AS (SELECT id FROM h GROUP BY id HAVING bool_or(x <> 0)),
p AS (SELECT i, sum(w.x * h.x) AS p FROM o JOIN w ON w.id = r JOIN h ON h.id = c AND h.k = w.k GROUP BY i),
s AS (SELECT pow(v - coalesce(p, 0), 2) AS e, r IN (SELECT id FROM wk) AND c IN (SELECT id FROM hk) AS known
      FROM o LEFT JOIN p USING (i))
SELECT count(*) AS n_entries, sqrt(avg(e)) AS rmse, count(*) FILTER (known) AS n_known,
       sqrt(avg(e) FILTER (known)) AS rmse_known FROM s"""
