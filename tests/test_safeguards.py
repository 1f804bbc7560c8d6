"""Inputs that must stop a job or must not be mixed up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from factorframe.operators.scoring import keyed_squared_error
from factorframe.sources.factor_text import load_model, read_factor_file

OBS = "row_id long, col_id long, value double"
STATE = "side string, id long, factors array<double>"


def test_error_of_an_exact_model_is_zero(spark):
    w, h = [0.1, 0.7, 1.3], [0.3, 1.1]
    cells = spark.createDataFrame([(i, j, a * b) for i, a in enumerate(w) for j, b in enumerate(h)], OBS)
    vectors = spark.createDataFrame(
        [("W", i, [a]) for i, a in enumerate(w)] + [("H", j, [b]) for j, b in enumerate(h)], STATE)
    both = vectors.withColumn("m", F.lit(1)).union(vectors.where("id != 1").withColumn("m", F.lit(2)))
    sse = {r["m"]: r["sse"] for r in keyed_squared_error(cells, both, ["m"]).collect()}
    assert sse[1] == 0.0
    assert sse[2] == pytest.approx(sum((a * b) ** 2 for i, a in enumerate(w) for j, b in enumerate(h) if 1 in (i, j)))


@pytest.mark.parametrize("w_lines, reason", [
    (None, "absent"), (["1,2", "3"], "field counts"), (["1,x", "2,3"], "no numbers")])
def test_unreadable_models_are_named(spark, w_lines, reason):
    rows = [("m/H_0.csv", 1, "1,2"), ("m/H_0.csv", 2, "3,4")]
    rows += [("m/W_0.csv", i + 1, line) for i, line in enumerate(w_lines or [])]
    with pytest.raises(ValueError, match=f"m/W_0.csv.*{reason}"):
        load_model(spark.createDataFrame(rows, "file_name string, line_no long, line string"), "m/", 0)


def test_unreadable_factor_file(spark, scratch):
    spark.createDataFrame([("1,2",), ("3",)], "line string").coalesce(1).write.text(f"{scratch}/w")
    with pytest.raises(ValueError, match="field counts"):
        read_factor_file(spark, f"{scratch}/w", "W")
