"""Vector arithmetic on ``array<double>`` columns, kept inside Spark's codegen."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: With more products, Java no longer compiles the method that computes them.
WRITTEN_OUT = 48


def with_rank(vectors: DataFrame, rank: int) -> DataFrame:
    """Note on the ``factors`` column that all its vectors have this rank, for ``known_ranks``."""
    return vectors.withColumn("factors", F.col("factors").alias("factors", metadata={"rank": rank}))


def known_ranks(*models: DataFrame) -> list[int]:
    """The ranks noted on the ``factors`` columns, none if a column has no note."""
    notes = [m.schema["factors"].metadata.get("rank") for m in models]
    return [] if None in notes else sorted(set(notes))


def written_dot(a: Column, b: Column, places: Iterable[int]) -> Column:
    """Inner product over some places, written out one by one so that Spark compiles it."""
    return reduce(lambda total, i: total + a[i] * b[i], places, F.lit(0.0))


def dot(a: Column, b: Column, ranks: Iterable[int] = ()) -> Column:
    """Inner product of two equal-length arrays.

    ``ranks`` are all lengths that occur, if they are known. Up to WRITTEN_OUT products are then
    written out and compiled; otherwise Spark interprets a loop over each pair of arrays.
    Arrays of different lengths raise an error instead of silently giving
    null, which a later ``sum`` would skip.
    """
    unequal = F.raise_error(F.lit("factor vectors of different rank"))
    if not 0 < sum(ranks := sorted(set(ranks))) <= WRITTEN_OUT:
        checked = F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x * y)).otherwise(unequal)
        return F.aggregate(checked, F.lit(0.0), lambda acc, x: acc + x)
    result = unequal.cast("double")
    for rank in reversed(ranks):
        result = F.when((F.size(a) == rank) & (F.size(b) == rank), written_dot(a, b, range(rank))).otherwise(result)
    return result


def dot_or_zero(a: Column, b: Column, ranks: Iterable[int] = ()) -> Column:
    """``dot(a, b, ranks)``, or 0.0 when either vector is missing."""
    return F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(dot(a, b, ranks))


def norm(a: Column) -> Column:
    """Euclidean length."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length arrays."""
    diff = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))


def is_all_zero(a: Column) -> Column:
    """True when every component equals 0."""
    return F.forall(a, lambda x: x == 0.0)


def has_nonfinite(a: Column) -> Column:
    """True when a component is NaN or infinite."""
    return F.exists(a, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))


def zeros(rank: int) -> Column:
    """A zero vector of the given rank."""
    return F.array_repeat(F.lit(0.0), rank)


def unit_uniform(*parts: Column) -> Column:
    """A deterministic uniform draw in (0, 1) from hashing ``parts``.

    The top 53 bits of ``xxhash64`` are shifted into [0, 2^53) and offset by
    one half, so neither 0 nor 1 is reachable. The value depends only on the
    inputs, never on partitioning or row order.
    """
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 53))


def gaussian_vector(rank: int, seed: int, side: Column, ident: Column,
                    mean: float = 0.0, std: float = 0.01) -> Column:
    """``rank`` independent Normal(mean, std²) draws keyed by (seed, side, id, k).

    Box–Muller over two hashed uniforms per component.
    """
    def component(k: Column) -> Column:
        u0 = unit_uniform(F.lit(seed), side, ident, k, F.lit(0))
        u1 = unit_uniform(F.lit(seed), side, ident, k, F.lit(1))
        z = F.sqrt(F.lit(-2.0) * F.log(u0)) * F.cos(F.lit(2.0 * 3.141592653589793) * u1)
        return F.lit(mean) + F.lit(std) * z

    return F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), component)


def format_fixed4(x: Column) -> Column:
    """Four-decimal text of a double, rounding half away from zero, never ``-0.0000``."""
    rounded = F.round(x, 4)
    return F.format_string("%.4f", F.when(rounded == 0.0, F.lit(0.0)).otherwise(rounded))
