"""Submitted fit requests: collapse resubmissions and check parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def request_reason(rank="rank", blocks="blocks", epochs="epochs", beta="beta", reg="reg"):
    """The first rule a request breaks, or null when it can run."""
    r, b, e, be, rg = (F.col(x) for x in (rank, blocks, epochs, beta, reg))
    return (F.when(r.isNull() | (r < 1), F.lit("rank"))
            .when(b.isNull() | (b < 1), F.lit("blocks"))
            .when(e.isNull() | (e < 0), F.lit("epochs"))
            .when(~_finite(be) | (be <= 0) | (be > 1), F.lit("beta"))
            .when(~_finite(rg) | (rg < 0), F.lit("reg")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: the request, ``n_submissions``, ``valid`` and ``reason``.

    Resubmissions repeat the whole row, so any one of them stands for all.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    collapsed = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        *[F.first(c).alias(c) for c in cols])
    return (collapsed.withColumn("reason", request_reason())
            .withColumn("valid", F.col("reason").isNull()))
