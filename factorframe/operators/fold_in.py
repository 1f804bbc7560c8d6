"""Vectors for rows that a saved model has never seen, without refitting it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in_rows(obs: DataFrame, H: DataFrame, rank: int, reg: float) -> DataFrame:
    """The best vector of every row in ``obs`` for fixed column vectors: ``id, factors``.

    Minimizes ``sum (value - w·h)² + reg · |w|²`` over the row's observations of columns in
    ``H``; other observations are ignored, and a row without any is left out. The normal
    equations are sums over observations, so a row of any length is added up before the
    shuffle, and only ``rank² / 2`` sums of it move. ``reg`` must be above zero.
    """
    if not reg > 0:
        raise ValueError(f"reg must be above zero, got {reg}")
    upper = np.triu_indices(rank)
    h = lambda k: F.get("factors", F.lit(int(k)))
    sums = [F.sum(h(a) * h(b)) for a, b in zip(*upper)] + [F.sum(F.col("value") * h(k)) for k in range(rank)]
    equations = (obs.join(H.select(F.col("id").alias("col_id"), "factors"), "col_id")
                 .groupBy("row_id").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)])
                 .select("row_id", F.array(*[f"s{i}" for i in range(len(sums))]).alias("sums")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("sums").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            left = np.zeros((batch.num_rows, rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = flat[:, :-rank]
            left += reg * np.eye(rank)
            vectors = np.linalg.solve(left, flat[:, -rank:, None])[:, :, 0]
            yield pa.record_batch({"id": batch.column("row_id"),
                                   "factors": pa.array(list(vectors), pa.list_(pa.float64()))})

    return equations.mapInArrow(solve, "id long, factors array<double>")
