"""Recommendations and similar titles from the serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.fold_in import fold_in_rows
from factorframe.operators.recommend import top_k
from factorframe.operators.segments import segment_vectors
from factorframe.plans.models import serving_model
from factorframe.session import checkpoint_dir
from factorframe.sinks.side_table import set_aside
from factorframe.sources.factor_text import nonzero, usable_vectors
from factorframe.sources.tables import read_observations, read_table

#: Rank of the serving run, and the penalty on the vector of a viewer new to it.
RANK, NEW_VIEWER_REG = 10, 0.1
#: Segments of viewers, and favourite titles named for each.
SEGMENTS, FAVOURITES = 8, 10


def _catalogue(spark, tables_dir, H):
    titles = read_table(spark, tables_dir, "titles").select((F.col("title_id") - 1).alias("id"))
    return H.join(titles, "id", "left_semi")


def _pairs(spark, tables_dir, table):
    """Each viewer and title with a row in a ratings table, once."""
    return (read_table(spark, tables_dir, table)
            .select((F.col("viewer_id") - 1).alias("qid"), (F.col("title_id") - 1).alias("iid"))
            .distinct())


def _for_viewers(top):
    return top.select((F.col("qid") + 1).alias("viewer_id"), "rank",
                      (F.col("iid") + 1).alias("title_id"), F.col("score").alias("prediction"))


def _recommendations(spark, tables_dir, approximate):
    W, H = serving_model(spark, tables_dir)
    return _for_viewers(top_k(spark, nonzero(W), nonzero(_catalogue(spark, tables_dir, H)), k=10,
                              exclude=_pairs(spark, tables_dir, "ratings"), approximate=approximate))


def _similar(spark, tables_dir, approximate):
    _, H = serving_model(spark, tables_dir)
    items = usable_vectors(_catalogue(spark, tables_dir, H))
    top = top_k(spark, items, items, k=10, exclude_self=True, cosine=True,
                approximate=approximate)
    return top.select((F.col("qid") + 1).alias("title_id"), "rank",
                      (F.col("iid") + 1).alias("other_title_id"), F.col("score").alias("similarity"))


def top_k_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every known viewer, the ten unrated catalogue titles with the highest prediction."""
    return _recommendations(spark, tables_dir, False)


def approx_top_k_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten recommendations from candidates found in single precision."""
    return _recommendations(spark, tables_dir, True)


def recommend_new_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten recommendations for viewers who have ratings but no vector in the serving model."""
    W, H = serving_model(spark, tables_dir)
    unknown = read_observations(spark, tables_dir).join(
        nonzero(W).select(F.col("id").alias("row_id")), "row_id", "left_anti")
    viewers = fold_in_rows(unknown, nonzero(H), RANK, NEW_VIEWER_REG)
    return _for_viewers(top_k(spark, viewers, nonzero(_catalogue(spark, tables_dir, H)), k=10,
                              exclude=_pairs(spark, tables_dir, "ratings")))


def viewer_taste_segments(spark: SparkSession, tables_dir: str, favourites_path: str | None = None) -> DataFrame:
    """Each viewer's segment of like taste and the distance from its centre.

    The titles with the highest mean prediction in each segment are written to ``favourites_path``, or
    beside the checkpoints: ``segment, rank, title_id, name, prediction``.
    """
    checkpoint_dir(spark)
    W, H = serving_model(spark, tables_dir)
    viewers, centres = segment_vectors(usable_vectors(W), SEGMENTS)
    # A segment's mean prediction is that of its mean vector.
    tastes = spark.createDataFrame([*enumerate(centres)], "id long, factors array<double>")
    names = read_table(spark, tables_dir, "titles").select("title_id", "name")
    best = top_k(spark, tastes, _catalogue(spark, tables_dir, H), k=FAVOURITES)
    set_aside(best.select(F.col("qid").cast("int").alias("segment"), "rank", (F.col("iid") + 1).alias("title_id"),
                          F.col("score").alias("prediction")).join(names, "title_id"), "segment-favourites", favourites_path)
    return viewers.select((F.col("id") + 1).alias("viewer_id"), "segment", "distance")


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recommended titles the viewers went on to rate, against recommending popular ones."""
    W, H = serving_model(spark, tables_dir)
    seen = _pairs(spark, tables_dir, "ratings")
    known = nonzero(W)
    targets = (_pairs(spark, tables_dir, "heldout_ratings").join(seen, ["qid", "iid"], "left_anti")
               .join(known.select(F.col("id").alias("qid")), "qid", "left_semi"))
    viewers = known.join(targets.select(F.col("qid").alias("id")), "id", "left_semi")
    titles = nonzero(_catalogue(spark, tables_dir, H))
    # Popularity is a model of one component: every viewer's is 1, a title's its number of ratings.
    n_ratings = (read_table(spark, tables_dir, "ratings").groupBy((F.col("title_id") - 1).alias("id"))
                 .agg(F.count("*").cast("double").alias("n")))
    popular = titles.select("id").join(n_ratings, "id", "left").select(
        "id", F.array(F.coalesce("n", F.lit(0.0))).alias("factors"))
    everyone = viewers.select("id", F.array(F.lit(1.0)).alias("factors"))
    lists = (top_k(spark, viewers, titles, k=10, exclude=seen).withColumn("list_kind", F.lit("model"))
             .unionByName(top_k(spark, everyone, popular, k=10, exclude=seen)
                          .withColumn("list_kind", F.lit("popular"))))
    hits = (lists.join(targets.withColumn("hit", F.lit(1)), ["qid", "iid"], "left")
            .groupBy("list_kind").agg(F.count("*").alias("n_recommended"), F.count("hit").alias("n_hits")))
    totals = targets.agg(F.count_distinct("qid").alias("n_viewers"), F.count("*").alias("n_targets"))
    none = F.lit(0).cast("long")
    return (totals.withColumn("list_kind", F.explode(F.array(F.lit("model"), F.lit("popular"))))
            .join(hits, "list_kind", "left")
            .withColumns({"n_recommended": F.coalesce("n_recommended", none), "n_hits": F.coalesce("n_hits", none)})
            .select("list_kind", "n_viewers", "n_recommended", "n_targets", "n_hits",
                    F.try_divide("n_hits", "n_recommended").alias("precision"),
                    F.try_divide("n_hits", "n_targets").alias("recall")))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every known catalogue title, the ten most similar titles by cosine of factors."""
    return _similar(spark, tables_dir, False)


def approx_similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest titles by cosine from candidates found in single precision."""
    return _similar(spark, tables_dir, True)


from factorframe.plans.models import model_sql as _model_sql

#: Reference SQL (DuckDB, over the tables as views): every pair scored, then ranked.
TOP_K_RECOMMENDATIONS_SQL = f"""WITH {_model_sql()},
wv AS (SELECT id FROM w GROUP BY id HAVING bool_or(x <> 0)),
hv AS (SELECT id FROM h WHERE id + 1 IN (SELECT title_id FROM titles)
       GROUP BY id HAVING bool_or(x <> 0)),
seen AS (SELECT DISTINCT viewer_id - 1 AS row_id, title_id - 1 AS col_id FROM ratings),
pred AS (
  SELECT w.id AS row_id, h.id AS col_id, sum(w.x * h.x) AS prediction
  FROM w JOIN h ON w.k = h.k
  WHERE w.id IN (SELECT id FROM wv) AND h.id IN (SELECT id FROM hv)
  GROUP BY w.id, h.id),
cand AS (SELECT * FROM pred ANTI JOIN seen USING (row_id, col_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY prediction DESC, col_id) AS rnk
           FROM cand)
SELECT row_id + 1 AS viewer_id, CAST(rnk AS INTEGER) AS rank, col_id + 1 AS title_id, prediction
FROM ranked WHERE rnk <= 10"""

RECOMMENDATION_BACKTEST_SQL = f"""WITH {_model_sql()},
wv AS (SELECT id FROM w GROUP BY id HAVING bool_or(x <> 0)),
hv AS (SELECT id FROM h WHERE id + 1 IN (SELECT title_id FROM titles)
       GROUP BY id HAVING bool_or(x <> 0)),
seen AS (SELECT DISTINCT viewer_id - 1 AS v, title_id - 1 AS t FROM ratings),
targets AS (
  SELECT DISTINCT viewer_id - 1 AS v, title_id - 1 AS t FROM heldout_ratings
  WHERE viewer_id - 1 IN (SELECT id FROM wv)
  EXCEPT SELECT v, t FROM seen),
score AS (
  SELECT w.id AS v, h.id AS t, sum(w.x * h.x) AS s FROM w JOIN h ON w.k = h.k
  WHERE w.id IN (SELECT v FROM targets) AND h.id IN (SELECT id FROM hv) GROUP BY w.id, h.id),
popularity AS (SELECT title_id - 1 AS t, count(*) AS n FROM ratings GROUP BY title_id),
cand AS (SELECT v, t, s, coalesce(n, 0) AS n FROM score ANTI JOIN seen USING (v, t) LEFT JOIN popularity USING (t)),
lists AS (
  SELECT 'model' AS list_kind, v, t, row_number() OVER (PARTITION BY v ORDER BY s DESC, t) AS place FROM cand
  UNION ALL
  SELECT 'popular', v, t, row_number() OVER (PARTITION BY v ORDER BY n DESC, t) FROM cand),
counted AS (
  SELECT list_kind, count(l.v) AS n_recommended, count(g.v) AS n_hits
  FROM (VALUES ('model'), ('popular')) kinds(list_kind)
  LEFT JOIN (SELECT * FROM lists WHERE place <= 10) l USING (list_kind)
  LEFT JOIN targets g ON g.v = l.v AND g.t = l.t GROUP BY list_kind),
totals AS (SELECT count(DISTINCT v) AS n_viewers, count(*) AS n_targets FROM targets)
SELECT list_kind, n_viewers, n_recommended, n_targets, n_hits,
       n_hits / nullif(n_recommended, 0) AS precision, n_hits / nullif(n_targets, 0) AS recall
FROM counted, totals"""

SIMILAR_TITLES_SQL = f"""WITH {_model_sql()},
hv AS (SELECT id FROM h WHERE id + 1 IN (SELECT title_id FROM titles)
       GROUP BY id HAVING bool_or(x <> 0) AND NOT bool_or(isnan(x) OR isinf(x))),
hh AS (SELECT * FROM h WHERE id IN (SELECT id FROM hv)),
norms AS (SELECT id, sqrt(sum(x * x)) AS n FROM hh GROUP BY id),
dots AS (SELECT a.id AS a, b.id AS b, sum(a.x * b.x) AS d FROM hh a JOIN hh b ON a.k = b.k AND a.id <> b.id
         GROUP BY a.id, b.id),
sim AS (SELECT a, b, d / (na.n * nb.n) AS similarity FROM dots
        JOIN norms na ON na.id = a JOIN norms nb ON nb.id = b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rnk FROM sim)
SELECT a + 1 AS title_id, CAST(rnk AS INTEGER) AS rank, b + 1 AS other_title_id, similarity
FROM ranked WHERE rnk <= 10"""
