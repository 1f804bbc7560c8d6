"""Hand-computed values on a 5 × 4 matrix with an unobserved row and column."""

from __future__ import annotations

import pytest

from factorframe.operators.matrix import assign_blocks, col_degrees, matrix_shape, row_degrees
from factorframe.operators.scoring import reconstruction_error, training_loss

CELLS = [(0, 0, 5.0), (0, 1, 3.0), (1, 0, 4.0), (1, 3, 1.0), (3, 1, 2.0), (3, 3, 5.0),
         (4, 0, 1.0), (4, 3, 4.0)]
VEC = "id long, factors array<double>"


def obs(spark, extra=()):
    return spark.createDataFrame(list(CELLS) + list(extra), "row_id long, col_id long, value double")


def test_blocks_and_strata(spark):
    got = [(r["row_block"], r["col_block"], r["stratum"])
           for r in assign_blocks(obs(spark), 3).orderBy("row_id", "col_id").collect()]
    assert got == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 2), (1, 0, 1), (1, 1, 0),
                   (2, 0, 2), (2, 1, 1)]
    assert matrix_shape(obs(spark)).first().asDict() == {"n_rows": 5, "n_cols": 4, "n_entries": 8}
    assert {r["id"]: r["degree"] for r in row_degrees(obs(spark)).collect()} == {0: 2, 1: 2, 3: 2, 4: 2}
    assert {r["id"]: r["degree"] for r in col_degrees(obs(spark)).collect()} == {0: 3, 1: 2, 3: 3}


@pytest.mark.parametrize("extra, nzsl, rmse, mse", [
    ((), 19.0, 1.541104, 2.375),
    (((0, 0, 2.0),), 28.0, 1.763834, 3.0),
])
def test_losses_of_fixed_factors(spark, extra, nzsl, rmse, mse):
    W = spark.createDataFrame([(0, [1.0, 1.0]), (1, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 1.0])], VEC)
    H = spark.createDataFrame([(0, [3.0, 2.0]), (1, [1.0, 2.0]), (3, [1.0, 4.0])], VEC)
    loss = training_loss(obs(spark, extra), W, H).first()
    assert loss["nzsl"] == pytest.approx(nzsl)
    assert loss["rmse"] == pytest.approx(rmse, abs=1e-6)
    assert reconstruction_error(obs(spark, extra), W, H).first()["mse"] == pytest.approx(mse)
