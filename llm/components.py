"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.session import scratch_path


#: Where ``stored`` notes the tables it writes, within a block of ``temporary_tables``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession, earlier: list[str] | None = None) -> Iterator[list[str]]:
    """Delete what ``stored`` writes within this block when it ends, also after an error.

    Gives the list of these tables' paths, in the order written; take one out to keep it. ``earlier`` are tables
    kept from previous blocks, which go too. Results must be written before the block ends.
    """
    made = list(earlier or [])
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or else its smaller) neighbours on its least neighbour."""
    both = links if not larger else links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hung = both.join(least, "a")
    if larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(hung.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has two columns of one sortable type; direction, repeats and links
    of a node with itself don't matter. Returns (node, component) for every node
    that is linked with another one; an empty table gives an empty result.

    Large and small stars alternate (Kiveris et al., SoCC 2014) until nothing
    moves, which takes about as many steps as the logarithm of the longest path.
    A step is two grouped minima with joins, so no node's links need to fit in a
    task and nothing but two numbers per step reaches the driver.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a != b").distinct())
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = state
        large = _stars(edges, larger=True).where("a != b").distinct()
        edges = stored(_stars(large, larger=False).where("a != b").distinct(), "links")
