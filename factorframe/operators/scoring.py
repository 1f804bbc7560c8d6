"""Predictions and errors of a factor model ``V ≈ W·H`` on observed cells.

A model is two DataFrames ``id long, factors array<double>``: ``W`` keyed by
row id and ``H`` by column id. A missing vector predicts 0. Observations are
joined to ``W`` by a shuffle on ``row_id`` and to ``H`` on ``col_id``; the
column side is catalogue-sized, so adaptive execution broadcasts it once its
real size is known, and otherwise splits the partition of a very popular
column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.functions.vectors import dot_or_zero, is_all_zero, known_ranks, written_dot, zeros

#: Products of components that one aggregation computes for each cell; Spark compiles them all.
PRODUCTS_AT_ONCE = 400
#: About how many cells a task predicts when all are wanted.
CELLS_OF_A_TASK = 20_000_000


def _side(vectors: DataFrame, key: str, name: str, *keys: str) -> DataFrame:
    return vectors.select(*keys, F.col("id").alias(key), F.col("factors").alias(name))


def predict(cells: DataFrame, W: DataFrame, H: DataFrame) -> DataFrame:
    """``cells`` plus ``prediction = w·h`` and, when they have a ``value``, ``residual``."""
    joined = (cells.join(_side(W, "row_id", "_w"), "row_id", "left")
              .join(_side(H, "col_id", "_h"), "col_id", "left"))
    out = joined.withColumn("prediction", dot_or_zero(F.col("_w"), F.col("_h"), known_ranks(W, H)))
    if "value" in cells.columns:
        out = out.withColumn("residual", F.col("value") - F.col("prediction"))
    return out.select(*cells.columns, "prediction", *(["residual"] if "value" in cells.columns else []))


def reconstruct(W: DataFrame, H: DataFrame, n_cols: int) -> DataFrame:
    """Every cell ``(row_id, col_id)`` with ``row_id`` from ``W`` and ``col_id < n_cols``.

    The result has ``|W| × n_cols`` rows by definition, so filter ``W`` to the
    rows you need first. The row vectors are dealt out evenly, as a saved file may lie in one
    partition. Each then fans out over the column range and meets its column vector by an
    equi-join on ``col_id``; a column without a vector predicts 0.
    """
    if n_cols <= 0:
        return W.select(F.col("id").alias("row_id"), F.lit(None).cast("long").alias("col_id"),
                        F.lit(None).cast("double").alias("prediction")).where(F.lit(False))
    tasks = max(W.sparkSession.sparkContext.defaultParallelism, W.count() * n_cols // CELLS_OF_A_TASK)
    cells = W.repartition(tasks, "id").select(
        F.col("id").alias("row_id"), F.col("factors").alias("_w"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_cols - 1).cast("long"))).alias("col_id"))
    return (cells.join(_side(H, "col_id", "_h"), "col_id", "left")
            .select("row_id", "col_id", dot_or_zero(F.col("_w"), F.col("_h"), known_ranks(W, H)).alias("prediction")))


def training_loss(obs: DataFrame, W: DataFrame, H: DataFrame) -> DataFrame:
    """``n_entries, nzsl, rmse``: squared error over observations, without the penalty."""
    r = predict(obs.select("row_id", "col_id", "value"), W, H)
    return (r.agg(F.count(F.lit(1)).alias("n_entries"),
                  F.sum(F.col("residual") * F.col("residual")).alias("nzsl"))
            .withColumn("rmse", F.sqrt(F.col("nzsl") / F.col("n_entries"))))


def error_by(obs: DataFrame, W: DataFrame, H: DataFrame, key: str) -> DataFrame:
    """``key, n_entries, nzsl, rmse`` per value of an observation column."""
    r = predict(obs, W, H)
    return (r.groupBy(key).agg(F.count(F.lit(1)).alias("n_entries"),
                               F.sum(F.col("residual") * F.col("residual")).alias("nzsl"))
            .withColumn("rmse", F.sqrt(F.col("nzsl") / F.col("n_entries"))))


def reconstruction_error(obs: DataFrame, W: DataFrame, H: DataFrame) -> DataFrame:
    """``n_entries, n_cells, mse``: the evaluator's mean squared error.

    Repeated cells are summed into one value, as a sparse-matrix build does,
    and a cell listed ``m`` times is scored ``m`` times. No square root.
    """
    from factorframe.operators.matrix import coalesce_cells
    cells = coalesce_cells(obs)
    r = predict(cells, W, H)
    return r.agg(
        F.sum("multiplicity").cast("long").alias("n_entries"),
        F.count(F.lit(1)).alias("n_cells"),
        (F.sum(F.col("multiplicity") * F.col("residual") * F.col("residual"))
         / F.sum("multiplicity")).alias("mse"))


def heldout_error(obs: DataFrame, W: DataFrame, H: DataFrame) -> DataFrame:
    """RMSE over all observations, and over those whose row and column the model has learned.

    One row: ``n_entries, rmse, n_known, rmse_known``; an RMSE over nothing is null.
    """
    scored = (obs.join(W.select(F.col("id").alias("row_id"), F.col("factors").alias("_w")), "row_id", "left")
              .join(H.select(F.col("id").alias("col_id"), F.col("factors").alias("_h")), "col_id", "left"))
    error = F.col("value") - dot_or_zero(F.col("_w"), F.col("_h"), known_ranks(W, H))
    learned = lambda name: F.col(name).isNotNull() & ~is_all_zero(F.col(name))
    known = learned("_w") & learned("_h")
    return scored.agg(
        F.count(F.lit(1)).alias("n_entries"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.count(F.when(known, F.lit(1))).alias("n_known"),
        F.sqrt(F.avg(F.when(known, error * error))).alias("rmse_known"))


def keyed_squared_error(cells: DataFrame, vectors: DataFrame, keys: list[str],
                        weight: str | None = None, models: list | None = None) -> DataFrame:
    """Weighted squared error of many models at once: ``keys..., sse``.

    ``vectors`` holds ``keys..., side ('W'|'H'), id, factors`` for several models (saved
    epochs of runs). All models' vectors of an id are joined into one row, so each cell
    is joined once per side, and its errors are summed before anything is shuffled.
    A cell missing a vector predicts 0. ``models`` are rows of the keys and the ``rank`` of each
    model, if already known. Models beyond PRODUCTS_AT_ONCE ranks in all take further passes.
    """
    if models is None:
        models = vectors.groupBy(*keys).agg(F.max(F.size("factors")).alias("rank")).collect()
    kinds = {k: vectors.schema[k].dataType for k in keys}
    batches, room = [], 0
    for m in models:
        if m["rank"] > room:
            batches.append([])
            room = PRODUCTS_AT_ONCE
        batches[-1].append(m)
        room -= m["rank"]
    if not batches:
        return vectors.select(*keys, F.lit(0.0).alias("sse")).limit(0)
    return reduce(DataFrame.union, [_batch_squared_error(cells, vectors, kinds, weight, b) for b in batches])


def _batch_squared_error(cells: DataFrame, vectors: DataFrame, kinds: dict, weight: str | None,
                         models: list) -> DataFrame:
    key_of = lambda m: [F.lit(m[k]).cast(kind).alias(k) for k, kind in kinds.items()]
    by_model = F.map_from_entries(F.collect_list(F.struct(F.struct(*kinds), "factors")))

    def own(m) -> Column:
        found = F.coalesce(F.try_element_at("of", F.struct(*key_of(m))), zeros(m["rank"]))
        return F.when(F.size(found) == m["rank"], found).otherwise(
            F.raise_error(F.lit("factor vectors of different rank")))

    # The components of all models stand one after the other, zeros where a model has no vector.
    gathered = vectors.groupBy("side", "id").agg(by_model.alias("of")).select(
        "side", "id", F.transform(F.concat(*map(own, models)), lambda x: F.coalesce(x, F.lit(0.0))).alias("of"))
    W, H = (gathered.where(F.col("side") == side).select(F.col("id").alias(key), F.col("of").alias(name))
            for side, key, name in (("W", "row_id", "_w"), ("H", "col_id", "_h")))
    none = F.array(*[F.lit(0.0)] * sum(m["rank"] for m in models))
    scored = (cells.join(W, "row_id", "left").join(H, "col_id", "left")
              .select((F.col(weight) if weight else F.lit(1.0)).alias("_weight"), "value",
                      F.coalesce("_w", none).alias("_w"), F.coalesce("_h", none).alias("_h")))
    sums, start = [], 0
    for m in models:
        error = F.col("value") - written_dot(F.col("_w"), F.col("_h"), range(start, start + m["rank"]))
        sums.append(F.struct(*key_of(m), F.coalesce(F.sum(F.col("_weight") * error * error), F.lit(0.0)).alias("sse")))
        start += m["rank"]
    return scored.agg(F.array(*sums).alias("of")).select(F.inline("of"))
