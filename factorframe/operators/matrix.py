"""Shape, degrees, blocking and profiles of a sparse observation matrix.

Every operator takes observations ``row_id long, col_id long, value double``
(one row per observation, repeats kept) and stays one aggregation: partial
aggregates are combined map-side, so a very popular id costs no single task
more than its share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shape:
    """``n_rows`` and ``n_cols`` are largest index + 1; ``n_entries`` counts observations."""
    n_rows: int
    n_cols: int
    n_entries: int


def matrix_shape(obs: DataFrame) -> DataFrame:
    """One row ``n_rows, n_cols, n_entries`` in a single pass."""
    return obs.agg(
        F.coalesce(F.max("row_id") + 1, F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.max("col_id") + 1, F.lit(0)).cast("long").alias("n_cols"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def collect_shape(obs: DataFrame) -> Shape:
    """The shape as driver-side integers (one row comes back)."""
    row = matrix_shape(obs).first()
    return Shape(int(row["n_rows"]), int(row["n_cols"]), int(row["n_entries"]))


def row_degrees(obs: DataFrame) -> DataFrame:
    """``id, degree``: observations per row, repeats counted each time."""
    return obs.groupBy(F.col("row_id").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def col_degrees(obs: DataFrame) -> DataFrame:
    """``id, degree``: observations per column, repeats counted each time."""
    return obs.groupBy(F.col("col_id").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def coalesce_cells(obs: DataFrame) -> DataFrame:
    """One row per cell: the sum of its listed values and how often it was listed.

    This is what building a sparse matrix from a list of triples does with
    repeated cells.
    """
    return obs.groupBy("row_id", "col_id").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("multiplicity"))


def block_size(n: int, num_blocks: int) -> int:
    """Ids per block along an axis of length ``n``: ``ceil(n / d)``, at least 1."""
    return max(1, -(-n // num_blocks))


def block_columns(n_rows: int, n_cols: int, num_blocks: int) -> dict:
    """Expressions for ``row_block``, ``col_block`` and ``stratum``.

    Blocks are contiguous id ranges; an observation trains in sub-epoch ``s``
    when ``(col_block + s) mod d = row_block``, so its stratum is
    ``(row_block - col_block) mod d``.
    """
    rb = F.floor(F.col("row_id") / F.lit(block_size(n_rows, num_blocks))).cast("int")
    cb = F.floor(F.col("col_id") / F.lit(block_size(n_cols, num_blocks))).cast("int")
    return {"row_block": rb, "col_block": cb,
            "stratum": F.pmod(rb - cb, F.lit(num_blocks)).cast("int")}


def assign_blocks(obs: DataFrame, num_blocks: int, shape: Shape | None = None) -> DataFrame:
    """Each observation with its row block, column block and stratum."""
    shape = shape or collect_shape(obs)
    return obs.withColumns(block_columns(shape.n_rows, shape.n_cols, num_blocks))


def select_stratum(blocked: DataFrame, stratum: int) -> DataFrame:
    """The observations of one sub-epoch: ``d`` blocks sharing no row or column block."""
    return blocked.where(F.col("stratum") == stratum)


def block_load_profile(spark: SparkSession, obs: DataFrame, block_counts=(2, 3, 4),
                       shape: Shape | None = None) -> DataFrame:
    """Observation and distinct-id counts of every block for several block counts.

    All block counts are profiled in one scan: each observation is tagged with
    its block under every ``d`` and aggregated once. Empty blocks come from a
    small grid of all ``d × d`` block pairs.
    """
    shape = shape or collect_shape(obs)
    tagged = obs.select(
        "row_id", "col_id",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("d"),
                     block_columns(shape.n_rows, shape.n_cols, d)["row_block"].alias("row_block"),
                     block_columns(shape.n_rows, shape.n_cols, d)["col_block"].alias("col_block"))
            for d in block_counts])).alias("b"))
    counts = tagged.groupBy(F.col("b.d").alias("d"), F.col("b.row_block").alias("row_block"),
                            F.col("b.col_block").alias("col_block")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("row_id").alias("n_row_ids"),
        F.countDistinct("col_id").alias("n_col_ids"))
    grid = spark.createDataFrame(
        [(d, r, c) for d in block_counts for r in range(d) for c in range(d)],
        "d int, row_block int, col_block int")
    return (grid.join(counts, ["d", "row_block", "col_block"], "left")
            .select("d", "row_block", "col_block",
                    F.pmod(F.col("row_block") - F.col("col_block"), F.col("d")).cast("int").alias("stratum"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_entries", "n_row_ids", "n_col_ids")]))


def baseline_rmse(obs: DataFrame) -> DataFrame:
    """Error of predicting 0 and of predicting the global mean (population form)."""
    # var_pop merges per-partition moments stably, so one pass gives the
    # centred error without a second scan for the mean.
    return obs.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.avg("value").alias("mean_value"),
        F.sqrt(F.avg(F.col("value") * F.col("value"))).alias("rmse_zero"),
        F.sqrt(F.var_pop("value")).alias("rmse_mean"))


def degree_quantiles(obs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of row and column degrees, with exact maxima and id counts.

    Degrees come from one partial aggregation per side; ``percentile_approx``
    then summarises them without sorting all ids.
    """
    def side(name: str, degrees: DataFrame) -> DataFrame:
        agg = degrees.agg(
            F.percentile_approx("degree", list(quantiles), accuracy).alias("qs"),
            F.max("degree").alias("max_degree"),
            F.count(F.lit(1)).alias("n_ids"))
        rows = agg.select(
            F.explode(F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                F.col("qs").alias("degree"))).alias("z"), "n_ids", "max_degree")
        approx = rows.select(F.lit(name).alias("side"), F.col("z.q").alias("q"),
                             F.col("z.degree").cast("long").alias("degree"), "n_ids")
        top = agg.select(F.lit(name).alias("side"), F.lit(1.0).alias("q"),
                         F.col("max_degree").cast("long").alias("degree"), "n_ids")
        return approx.unionByName(top)

    return side("row", row_degrees(obs)).unionByName(side("col", col_degrees(obs)))


def approx_profile(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact observation count with HyperLogLog++ estimates of distinct rows, columns and cells."""
    agg = obs.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.approx_count_distinct("row_id", rsd).alias("approx_rows"),
        F.approx_count_distinct("col_id", rsd).alias("approx_cols"),
        F.approx_count_distinct(F.struct("row_id", "col_id"), rsd).alias("approx_cells"))
    return agg.withColumn(
        "density", F.col("approx_cells") / (F.col("approx_rows") * F.col("approx_cols")))


def block_balance(obs: DataFrame, d: int) -> DataFrame:
    """Per block of a ``d`` by ``d`` fit, its observations and the most of any one row and column.

    Observations that share a row or column train one after another, so the larger maximum
    (``sequential_steps``) is the least time a block takes. Empty blocks have zeros.
    """
    shape = collect_shape(obs)
    row_block = F.floor(F.col("row_id") / F.lit(max(1, block_size(shape.n_rows, d)))).cast("int").alias("row_block")
    col_block = F.floor(F.col("col_id") / F.lit(max(1, block_size(shape.n_cols, d)))).cast("int").alias("col_block")
    keys = ["row_block", "col_block"]
    rows = (obs.groupBy(row_block, col_block, "row_id").count().groupBy(*keys)
            .agg(F.sum("count").alias("n_entries"), F.max("count").alias("max_row_entries")))
    cols = (obs.groupBy(row_block, col_block, "col_id").count().groupBy(*keys)
            .agg(F.max("count").alias("max_col_entries")))
    blocks = obs.sparkSession.range(d * d).select(
        F.floor(F.col("id") / d).cast("int").alias("row_block"), (F.col("id") % d).cast("int").alias("col_block"))
    return (blocks.join(rows, keys, "left").join(cols, keys, "left")
            .fillna(0, ["n_entries", "max_row_entries", "max_col_entries"])
            .withColumn("sequential_steps", F.greatest("max_row_entries", "max_col_entries")))
