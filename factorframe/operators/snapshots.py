"""Saved runs: which epochs exist and are usable, and how their factors behave.

Input is a lines DataFrame of factor files (see
:mod:`factorframe.sources.factor_text`). A saved epoch is *usable* when both
of its files exist and are readable and the ``W`` field count equals the
``H`` line count (the rank); it is *reported* when it and every earlier
epoch of its run are usable, so a run stops at its first gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.vectors import distance, has_nonfinite, is_all_zero, norm
from factorframe.operators.matrix import coalesce_cells
from factorframe.operators.scoring import keyed_squared_error
from factorframe.sources.factor_text import FILE_KEYS, file_stats, file_vectors, model_file


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: shape, bad and non-finite fields, all-zero lines and readability."""
    return file_stats(lines).select(
        *FILE_KEYS, "n_lines", "min_fields", "max_fields", "n_bad_fields",
        "n_nonfinite", "n_zero_lines", "readable")


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Files that cannot be used, with the reason."""
    st = file_stats(lines)
    reason = (F.when(F.col("min_fields") != F.col("max_fields"), F.lit("ragged lines"))
              .otherwise(F.lit("fields that do not read as numbers")))
    return st.where(~F.col("readable")).select("file_name", *FILE_KEYS, reason.alias("reason"))


def file_rank(stats: DataFrame) -> DataFrame:
    """``prefix, side, epoch, readable, rank``: the rank a file stores."""
    rank = F.when(F.col("side") == "W", F.col("min_fields")).otherwise(F.col("n_lines"))
    return stats.select(*FILE_KEYS, "readable", rank.alias("rank"),
                        F.col("min_fields").alias("fields"))


def inventory(lines: DataFrame) -> DataFrame:
    """Per run and epoch ``0 .. last``: which files exist, usable and reported."""
    return _ranked_inventory(lines).drop("rank")


def _ranked_inventory(lines: DataFrame) -> DataFrame:
    st = file_stats(lines)
    w = st.where(F.col("side") == "W").select(
        "prefix", "epoch", F.col("readable").alias("w_ok"), F.col("min_fields").alias("w_rank"))
    h = st.where(F.col("side") == "H").select(
        "prefix", "epoch", F.col("readable").alias("h_ok"), F.col("n_lines").alias("h_rank"))
    epochs = (st.groupBy("prefix").agg(F.max("epoch").alias("last"))
              .select("prefix", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("epoch")))
    inv = (epochs.join(w, ["prefix", "epoch"], "left").join(h, ["prefix", "epoch"], "left")
           .select("prefix", "epoch",
                   F.col("w_ok").isNotNull().alias("has_w"),
                   F.col("h_ok").isNotNull().alias("has_h"),
                   F.coalesce(F.col("w_ok") & F.col("h_ok") & (F.col("w_rank") == F.col("h_rank")),
                              F.lit(False)).alias("usable"),
                   F.col("w_rank").alias("rank")))
    so_far = Window.partitionBy("prefix").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    return inv.withColumn("reported", F.min(F.col("usable").cast("int")).over(so_far) == 1)


def reported_errors(cells: DataFrame, lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Squared error of every reported epoch: ``prefix, epoch, sse``.

    Only the reported epochs' files are read again, as the inventory has found them readable.
    """
    models = _ranked_inventory(lines).where("reported").select("prefix", "epoch", "rank").collect()
    files = [model_file(m["prefix"], side, m["epoch"]) for m in models for side in "WH"]
    vectors = file_vectors(lines.where(F.col("file_name").isin(files)), readable_only=False)
    return keyed_squared_error(cells, vectors, ["prefix", "epoch"], weight, models)


def loss_curve(obs: DataFrame, lines: DataFrame) -> DataFrame:
    """Training loss of every reported epoch: ``prefix, epoch, n_entries, nzsl, rmse``."""
    t = obs.count()
    return reported_errors(obs.select("row_id", "col_id", "value"), lines).select(
        "prefix", "epoch", F.lit(t).cast("long").alias("n_entries"), F.col("sse").alias("nzsl"),
        F.sqrt(F.col("sse") / F.lit(float(t))).alias("rmse"))


def gain_over_mean(obs: DataFrame, lines: DataFrame) -> DataFrame:
    """How far every reported epoch's error is below that of always predicting the mean value.

    Returns ``prefix, epoch, rmse, baseline_rmse, gain, learned``; a run whose error is not a
    number has learned nothing.
    """
    baseline = obs.agg(F.stddev_pop("value")).first()[0]
    gain = F.lit(baseline) - F.col("rmse")
    return loss_curve(obs, lines).select(
        "prefix", "epoch", "rmse", F.lit(baseline).alias("baseline_rmse"), gain.alias("gain"),
        (~F.isnan(gain) & (gain > 0)).alias("learned"))


def score_epochs(obs: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconstruction error (cells summed, scored once per listing) of every reported epoch."""
    t = obs.count()
    return reported_errors(coalesce_cells(obs), lines, "multiplicity").select(
        "prefix", "epoch", (F.col("sse") / F.lit(float(t))).alias("mse"))


def norm_summary(lines: DataFrame) -> DataFrame:
    """Per readable file: how many vectors are zero, non-finite, and the norms of the rest."""
    v = file_vectors(lines)
    f = F.col("factors")
    zero, bad = is_all_zero(f), has_nonfinite(f)
    rest = ~zero & ~bad
    return v.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.count(F.when(zero, F.lit(1))).alias("n_zero"),
        F.count(F.when(bad, F.lit(1))).alias("n_nonfinite"),
        F.avg(F.when(rest, norm(f))).alias("mean_norm"),
        F.max(F.when(rest, norm(f))).alias("max_norm"))


def factor_drift(lines: DataFrame) -> DataFrame:
    """How far vectors move between consecutive readable epochs of the same rank."""
    ranks = file_rank(file_stats(lines)).where("readable")
    v = file_vectors(lines)
    cur = v.alias("c")
    prev = v.select("prefix", "side", (F.col("epoch") + 1).alias("epoch"), "id",
                    F.col("factors").alias("prev"))
    same_rank = (ranks.alias("a").join(
        ranks.select("prefix", "side", (F.col("epoch") + 1).alias("epoch"),
                     F.col("rank").alias("prev_rank")), ["prefix", "side", "epoch"])
        .where(F.col("rank") == F.col("prev_rank")).select("prefix", "side", "epoch"))
    pairs = (cur.join(same_rank, ["prefix", "side", "epoch"], "left_semi")
             .join(prev, ["prefix", "side", "epoch", "id"]))
    shift = distance(F.col("factors"), F.col("prev"))
    return pairs.groupBy("prefix", "side", "epoch").agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg(shift).alias("mean_shift"),
        F.max(shift).alias("max_shift"))
