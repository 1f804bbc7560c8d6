"""Reports over saved factor files and raw rating drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorframe.operators import snapshots
from factorframe.operators.scoring import reconstruction_error
from factorframe.plans.models import EXPORT_EPOCH, EXPORT_PREFIX, factor_lines, model_sql as _model_sql
from factorframe.sinks.side_table import set_aside
from factorframe.sources import rating_text
from factorframe.sources.factor_text import file_vectors, load_model
from factorframe.sources.tables import read_observations, read_table


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def text_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of the rating drops as 0-based observations."""
    good, _ = rating_text.parse_rating_lines(rating_lines(spark, tables_dir))
    return good


def parse_rating_lines(spark: SparkSession, tables_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Every good drop line as a typed observation; bad lines are written aside with the reason."""
    good, bad = rating_text.parse_rating_lines(rating_lines(spark, tables_dir))
    set_aside(bad, "quarantined-lines", quarantine_path)
    return good


def quarantined_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bad drop lines with their text and the reason they were set aside."""
    _, bad = rating_text.parse_rating_lines(rating_lines(spark, tables_dir))
    return bad


def rating_lines_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file: good lines and the count of each rejection reason."""
    return rating_text.quality_report(rating_lines(spark, tables_dir))


def parse_factor_lines(spark: SparkSession, tables_dir: str,
                       unreadable_path: str | None = None) -> DataFrame:
    """One factor vector per run, side, epoch and id; unreadable files are listed aside."""
    set_aside(unreadable_factor_files(spark, tables_dir), "unreadable-files", unreadable_path)
    return file_vectors(factor_lines(spark, tables_dir))


def unreadable_factor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved files that cannot be read, with the reason."""
    return snapshots.unreadable_files(factor_lines(spark, tables_dir))


def validate_saved_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved file: ragged lines, bad or non-finite fields and all-zero lines."""
    return snapshots.validate_files(factor_lines(spark, tables_dir))


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch: files present, usable pairs, and where each run's sequence ends."""
    return snapshots.inventory(factor_lines(spark, tables_dir))


def factor_norm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector sizes per saved file, to catch divergence, collapse or unfilled ids."""
    return snapshots.norm_summary(factor_lines(spark, tables_dir))


def snapshot_factor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each run's vectors still move from one epoch to the next."""
    return snapshots.factor_drift(factor_lines(spark, tables_dir))


def snapshot_loss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss and RMSE of every reported epoch of every run."""
    return snapshots.loss_curve(read_observations(spark, tables_dir),
                                factor_lines(spark, tables_dir))


def fit_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every saved epoch is better than predicting the mean rating."""
    return snapshots.gain_over_mean(read_observations(spark, tables_dir), factor_lines(spark, tables_dir))


def score_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruction error of every reported epoch against the ratings table."""
    return snapshots.score_epochs(read_observations(spark, tables_dir),
                                  factor_lines(spark, tables_dir))


def score_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruction error of every reported epoch against the rating drops."""
    return snapshots.score_epochs(text_observations(spark, tables_dir),
                                  factor_lines(spark, tables_dir))


def score_saved_model_files(spark: SparkSession, tables_dir: str,
                            prefix: str = EXPORT_PREFIX, epoch: int = EXPORT_EPOCH,
                            quarantine_path: str | None = None) -> DataFrame:
    """The evaluator's error of one saved model against the good lines of the rating drops."""
    W, H = load_model(factor_lines(spark, tables_dir), prefix, epoch)
    return reconstruction_error(parse_rating_lines(spark, tables_dir, quarantine_path), W, H)


from factorframe.sources.factor_text import DOUBLE_PATTERN as _DOUBLE, FILE_PATTERN as _FILE
from factorframe.sources.rating_text import INTEGER_PATTERN as _INT

#: Reference SQL (DuckDB, over the tables as views) of the reports above.
CLASSIFIED_LINES_SQL = rf"""
t AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM rating_lines),
f AS (SELECT *, string_split(txt, ',') AS fs FROM t),
g AS (
  SELECT *, regexp_replace(fs[1], '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(fs[2], '^\s+|\s+$', '', 'g') AS b,
         regexp_replace(fs[3], '^\s+|\s+$', '', 'g') AS c
  FROM f),
classified AS (
  SELECT *, CASE
    WHEN regexp_matches(txt, '^\s*$') THEN 'blank'
    WHEN len(fs) < 3 THEN 'fields'
    WHEN NOT (regexp_matches(a, '{_INT}') AND regexp_matches(b, '{_INT}')
              AND regexp_matches(c, '{_INT}'))
         OR TRY_CAST(a AS BIGINT) IS NULL OR TRY_CAST(b AS BIGINT) IS NULL THEN 'number'
    WHEN TRY_CAST(a AS BIGINT) < 1 OR TRY_CAST(b AS BIGINT) < 1 THEN 'id'
  END AS reason
  FROM g)"""

PARSE_RATING_LINES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT file_name, line_no, TRY_CAST(a AS BIGINT) - 1 AS row_id, TRY_CAST(b AS BIGINT) - 1 AS col_id,
       TRY_CAST(c AS DOUBLE) AS value
FROM classified WHERE reason IS NULL"""

RATING_LINES_QUALITY_REPORT_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_good,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'fields') AS n_fields,
       count(*) FILTER (WHERE reason = 'number') AS n_number,
       count(*) FILTER (WHERE reason = 'id') AS n_id
FROM classified GROUP BY file_name"""

FILE_STATS_SQL = rf"""
fl AS (
  SELECT file_name, line_no,
         regexp_extract(file_name, '{_FILE}', 1) AS prefix,
         regexp_extract(file_name, '{_FILE}', 2) AS side,
         CAST(regexp_extract(file_name, '{_FILE}', 3) AS INTEGER) AS epoch,
         string_split(regexp_replace(line, '\r$', ''), ',') AS fs
  FROM factor_lines WHERE regexp_matches(file_name, '{_FILE}')),
vals AS (
  SELECT *, list_transform(fs, lambda s: CASE WHEN regexp_matches(regexp_replace(s, '^\s+|\s+$', '', 'g'),
                                                               '{_DOUBLE}')
                                          THEN TRY_CAST(regexp_replace(s, '^\s+|\s+$', '', 'g') AS DOUBLE)
                                     END) AS v
  FROM fl),
stats AS (
  SELECT prefix, side, epoch, count(*) AS n_lines,
         CAST(min(len(v)) AS INTEGER) AS min_fields, CAST(max(len(v)) AS INTEGER) AS max_fields,
         CAST(sum(len(list_filter(v, lambda x: x IS NULL))) AS BIGINT) AS n_bad_fields,
         CAST(sum(len(list_filter(v, lambda x: isnan(x) OR isinf(x)))) AS BIGINT) AS n_nonfinite,
         count(*) FILTER (WHERE list_bool_and(list_transform(v, lambda x: coalesce(x = 0, false))))
           AS n_zero_lines
  FROM vals GROUP BY prefix, side, epoch)"""

VALIDATE_SAVED_FACTORS_SQL = f"""WITH {FILE_STATS_SQL}
SELECT *, min_fields = max_fields AND n_bad_fields = 0 AS readable FROM stats"""

SNAPSHOT_INVENTORY_SQL = f"""WITH {FILE_STATS_SQL},
files AS (
  SELECT prefix, side, epoch, min_fields = max_fields AND n_bad_fields = 0 AS ok,
         CASE WHEN side = 'W' THEN min_fields ELSE n_lines END AS rnk
  FROM stats),
epochs AS (SELECT prefix, unnest(range(0, max(epoch) + 1)) AS epoch FROM files GROUP BY prefix),
inv AS (
  SELECT e.prefix, CAST(e.epoch AS INTEGER) AS epoch, w.ok IS NOT NULL AS has_w,
         h.ok IS NOT NULL AS has_h,
         coalesce(w.ok AND h.ok AND w.rnk = h.rnk, false) AS usable
  FROM epochs e
  LEFT JOIN files w ON w.prefix = e.prefix AND w.epoch = e.epoch AND w.side = 'W'
  LEFT JOIN files h ON h.prefix = e.prefix AND h.epoch = e.epoch AND h.side = 'H')
SELECT *, bool_and(usable) OVER (PARTITION BY prefix ORDER BY epoch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reported
FROM inv"""

SCORE_SAVED_MODEL_FILES_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
obs AS (SELECT TRY_CAST(a AS BIGINT) - 1 AS row_id, TRY_CAST(b AS BIGINT) - 1 AS col_id,
               TRY_CAST(c AS DOUBLE) AS value FROM classified WHERE reason IS NULL),
{_model_sql(EXPORT_PREFIX, EXPORT_EPOCH)},
cell_sum AS (SELECT row_id, col_id, sum(value) AS v, count(*) AS m FROM obs GROUP BY ALL),
cell_pred AS (
  SELECT c.row_id, c.col_id, sum(w.x * h.x) AS prediction
  FROM cell_sum c JOIN w ON w.id = c.row_id JOIN h ON h.id = c.col_id AND h.k = w.k
  GROUP BY c.row_id, c.col_id)
SELECT CAST(sum(m) AS BIGINT) AS n_entries, count(*) AS n_cells,
       sum(m * (v - coalesce(p.prediction, 0.0)) * (v - coalesce(p.prediction, 0.0))) / sum(m) AS mse
FROM cell_sum LEFT JOIN cell_pred p USING (row_id, col_id)"""

#: ``vec(prefix, side, epoch, id, k, x)``: long-form vectors of every readable file.
VECTORS_SQL = f"""{FILE_STATS_SQL},
readable AS (SELECT prefix, side, epoch FROM stats
             WHERE min_fields = max_fields AND n_bad_fields = 0),
fields AS (
  SELECT v.prefix, v.side, v.epoch, v.line_no, unnest(v.v) AS x,
         generate_subscripts(v.v, 1) AS pos
  FROM vals v JOIN readable USING (prefix, side, epoch)),
vec AS (
  SELECT prefix, side, epoch,
         CASE WHEN side = 'W' THEN line_no - 1 ELSE pos - 1 END AS id,
         CASE WHEN side = 'W' THEN pos - 1 ELSE line_no - 1 END AS k, x
  FROM fields)"""

PARSE_FACTOR_LINES_SQL = f"""WITH {VECTORS_SQL}
SELECT prefix, side, epoch, id, list(x ORDER BY k) AS factors FROM vec
GROUP BY prefix, side, epoch, id"""

FACTOR_NORM_SUMMARY_SQL = f"""WITH {VECTORS_SQL},
per AS (
  SELECT prefix, side, epoch, id, bool_and(x = 0) AS zero, bool_or(isnan(x) OR isinf(x)) AS bad,
         sqrt(sum(x * x)) AS norm
  FROM vec GROUP BY prefix, side, epoch, id)
SELECT prefix, side, epoch, count(*) AS n_vectors, count(*) FILTER (WHERE zero) AS n_zero,
       count(*) FILTER (WHERE bad) AS n_nonfinite,
       avg(norm) FILTER (WHERE NOT zero AND NOT bad) AS mean_norm,
       max(norm) FILTER (WHERE NOT zero AND NOT bad) AS max_norm
FROM per GROUP BY prefix, side, epoch"""

SNAPSHOT_FACTOR_DRIFT_SQL = f"""WITH {VECTORS_SQL},
ranks AS (
  SELECT prefix, side, epoch, CASE WHEN side = 'W' THEN min_fields ELSE n_lines END AS r
  FROM stats WHERE min_fields = max_fields AND n_bad_fields = 0),
pairs AS (
  SELECT a.prefix, a.side, a.epoch FROM ranks a
  JOIN ranks b ON a.prefix = b.prefix AND a.side = b.side AND b.epoch = a.epoch - 1 AND a.r = b.r),
dist AS (
  SELECT c.prefix, c.side, c.epoch, c.id, sqrt(sum((c.x - p.x) * (c.x - p.x))) AS d
  FROM vec c JOIN pairs USING (prefix, side, epoch)
  JOIN vec p ON p.prefix = c.prefix AND p.side = c.side AND p.epoch = c.epoch - 1
            AND p.id = c.id AND p.k = c.k
  GROUP BY c.prefix, c.side, c.epoch, c.id)
SELECT prefix, side, epoch, count(*) AS n_ids, avg(d) AS mean_shift, max(d) AS max_shift
FROM dist GROUP BY prefix, side, epoch"""

_REPORTED_VECTORS_SQL = f"""{VECTORS_SQL},
files AS (
  SELECT prefix, side, epoch, min_fields = max_fields AND n_bad_fields = 0 AS ok,
         CASE WHEN side = 'W' THEN min_fields ELSE n_lines END AS rnk
  FROM stats),
epochs AS (SELECT prefix, unnest(range(0, max(epoch) + 1)) AS epoch FROM files GROUP BY prefix),
inv AS (
  SELECT e.prefix, e.epoch, coalesce(w.ok AND h.ok AND w.rnk = h.rnk, false) AS usable
  FROM epochs e
  LEFT JOIN files w ON w.prefix = e.prefix AND w.epoch = e.epoch AND w.side = 'W'
  LEFT JOIN files h ON h.prefix = e.prefix AND h.epoch = e.epoch AND h.side = 'H'),
reported AS (
  SELECT prefix, epoch FROM (
    SELECT *, bool_and(usable) OVER (PARTITION BY prefix ORDER BY epoch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rep
    FROM inv) WHERE rep),
rvec AS (SELECT vec.* FROM vec JOIN reported USING (prefix, epoch))"""


def _snapshot_error_sql(obs_sql: str, mean: bool) -> str:
    """Squared error of every reported epoch; with ``mean``, cells are summed and scored per listing."""
    if mean:
        cells = "cells AS (SELECT row_id, col_id, sum(value) AS value, count(*) AS m FROM obs GROUP BY ALL)"
    else:
        cells = "cells AS (SELECT row_id, col_id, value, 1 AS m FROM obs)"
    return f"""WITH {obs_sql}, {_REPORTED_VECTORS_SQL}, {cells},
keys AS (SELECT DISTINCT row_id, col_id FROM cells),
pred AS (
  SELECT w.prefix, w.epoch, c.row_id, c.col_id, sum(w.x * h.x) AS p
  FROM keys c JOIN rvec w ON w.side = 'W' AND w.id = c.row_id
  JOIN rvec h ON h.side = 'H' AND h.prefix = w.prefix AND h.epoch = w.epoch
              AND h.id = c.col_id AND h.k = w.k
  GROUP BY ALL),
scored AS (
  SELECT r.prefix, CAST(r.epoch AS INTEGER) AS epoch, c.m,
         c.value - coalesce(pred.p, 0.0) AS e
  FROM reported r CROSS JOIN cells c
  LEFT JOIN pred ON pred.prefix = r.prefix AND pred.epoch = r.epoch
                AND pred.row_id = c.row_id AND pred.col_id = c.col_id)"""


_RATING_OBS_SQL = """
obs AS (
  SELECT viewer_id - 1 AS row_id, title_id - 1 AS col_id, CAST(rating AS DOUBLE) AS value
  FROM ratings WHERE rating IS NOT NULL)"""
_TEXT_OBS_SQL = f"""{CLASSIFIED_LINES_SQL},
obs AS (SELECT TRY_CAST(a AS BIGINT) - 1 AS row_id, TRY_CAST(b AS BIGINT) - 1 AS col_id,
               TRY_CAST(c AS DOUBLE) AS value FROM classified WHERE reason IS NULL)"""

SNAPSHOT_LOSS_CURVE_SQL = _snapshot_error_sql(_RATING_OBS_SQL, mean=False) + """
SELECT prefix, epoch, count(*) AS n_entries, sum(e * e) AS nzsl, sqrt(sum(e * e) / count(*)) AS rmse
FROM scored GROUP BY prefix, epoch"""

SCORE_SNAPSHOTS_SQL = _snapshot_error_sql(_RATING_OBS_SQL, mean=True) + """
SELECT prefix, epoch, sum(m * e * e) / sum(m) AS mse FROM scored GROUP BY prefix, epoch"""

SCORE_SNAPSHOT_FILES_SQL = _snapshot_error_sql(_TEXT_OBS_SQL, mean=True) + """
SELECT prefix, epoch, sum(m * e * e) / sum(m) AS mse FROM scored GROUP BY prefix, epoch"""


FIT_VS_BASELINE_SQL = f"""WITH curve AS ({SNAPSHOT_LOSS_CURVE_SQL}),
base AS (SELECT stddev_pop(rating) AS baseline_rmse FROM ratings)
SELECT prefix, epoch, rmse, baseline_rmse, baseline_rmse - rmse AS gain,
       NOT isnan(rmse) AND baseline_rmse > rmse AS learned FROM curve, base"""
