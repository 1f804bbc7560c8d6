"""Blocked SGD against golden values and a plain loop."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from factorframe.operators.matrix import assign_blocks
from factorframe.plans.fit_jobs import FitJob, fit_and_score, run_fit
from factorframe.sources.factor_text import load_model
from factorframe.sources.tables import ordered_observations, read_table
from tests.bruteforce import dsgd

OBS_SCHEMA = "row_id long, col_id long, value double, t long"


def as_dict(factors):
    return {(r["side"], r["id"]): np.array(r["factors"]) for r in factors.collect()}


def start_frame(spark, w, h):
    rows = [("W", k, [float(x) for x in v]) for k, v in w.items()] + \
           [("H", k, [float(x) for x in v]) for k, v in h.items()]
    return spark.createDataFrame(rows, "side string, id long, factors array<double>")


def small_matrix():
    # Made-up ratings with repeated cells, a zero value and unobserved ids.
    rng = np.random.default_rng(3)
    rows = []
    for t in range(400):
        i, j = int(rng.integers(0, 23)), int(rng.integers(0, 17))
        if i == 5 or j == 9:
            continue
        rows.append((i, j, float(rng.integers(0, 6)), t))
    rows += [(0, 0, 0.0, 1000), (0, 0, 4.0, 1001), (22, 16, 5.0, 1002)]
    return rows


def test_strata_partition_the_observations(spark, sf0001):
    obs = ordered_observations(read_table(spark, sf0001, "ratings"))
    blocked = assign_blocks(obs, 3)
    assert blocked.count() == obs.count()
    clash = (blocked.groupBy("stratum", "col_block").agg(F.countDistinct("row_block").alias("n"))
             .where("n > 1").count())
    assert clash == 0


def _table_fit_reference(spark, tables_dir, d, epochs, strata=None, first_epoch=0, start_epoch=0):
    obs = ordered_observations(read_table(spark, tables_dir, "ratings")).toPandas()
    obs = obs.sort_values(["ingested_at", "rated_at", "row_id", "col_id", "value"], kind="stable")
    W, H = load_model(read_table(spark, tables_dir, "factor_lines"), "models/k10-d2-b60/", start_epoch)
    sw = {r["id"]: r["factors"] for r in W.collect()}
    sh = {r["id"]: r["factors"] for r in H.collect()}
    rows = list(zip(obs.row_id, obs.col_id, obs.value))
    return dsgd(rows, sw, sh, 10, d, epochs, 0.6, 0.1, first_epoch=first_epoch, strata=strata)


def _assert_factors(got, w, h):
    assert set(got) == {("W", i) for i in w} | {("H", j) for j in h}
    for (side, i), vec in got.items():
        np.testing.assert_allclose(vec, (w if side == "W" else h)[i], rtol=1e-9, atol=1e-12)
