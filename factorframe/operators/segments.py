"""Segments of like vectors: k-means from several starts, with no segment left empty."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Random starts, of which the best result counts.
STARTS = 5
#: Steps of one start at most.
STEPS = 100


def _squared_distance(vector: Column, centre: list[float]) -> Column:
    return reduce(lambda total, i: total + (vector[i] - centre[i]) * (vector[i] - centre[i]), range(len(centre)), F.lit(0.0))


def nearest(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add ``segment``, the number of the nearest centre, and ``squared``, the squared distance from it."""
    options = F.array(*[F.struct(_squared_distance(F.col("factors"), c).alias("squared"), F.lit(i).alias("segment"))
                        for i, c in enumerate(centres)])
    return vectors.withColumn("_near", F.array_min(options)).select(*vectors.columns, "_near.segment", "_near.squared")


def _means(assigned: DataFrame, rank: int) -> list[list[float]]:
    means = assigned.groupBy("segment").agg(F.array(*[F.avg(F.col("factors")[i]) for i in range(rank)]).alias("mean"))
    return [r["mean"] for r in means.orderBy("segment").collect()]


def segment_vectors(vectors: DataFrame, k: int, seed: int = 0) -> tuple[DataFrame, list[list[float]]]:
    """Group ``id, factors`` into ``k`` segments with a small sum of squared distances.

    Returns ``id, factors, segment, distance`` and the segments' centres, each the mean of its vectors.
    Equal vectors share a segment. There are fewer than ``k`` segments only if there are fewer different vectors.
    Only centres and single vectors reach the driver.
    """
    vectors = vectors.select("id", "factors").persist()
    try:
        few = [r["factors"] for r in vectors.select("factors").distinct().limit(k + 1).collect()]
        if not few:
            return vectors.select("*", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")), []
        if len(few) <= k:
            k, centres = len(few), few
        else:
            points = vectors.select(array_to_vector("factors").alias("features")).persist()
            try:
                models = [KMeans(k=k, seed=seed + i, maxIter=STEPS, tol=1e-6).fit(points) for i in range(STARTS)]
            finally:
                points.unpersist()
            best = min(models, key=lambda m: m.summary.trainingCost)
            centres = [c.tolist() for c in best.clusterCenters()]
        while True:
            assigned = nearest(vectors, centres)
            centres_found = _means(assigned, len(few[0]))
            if len(centres_found) == k:
                break
            # A segment came out empty. The vector farthest from all centres begins another one.
            far = assigned.agg(F.max(F.struct("squared", "factors")).alias("far")).first()["far"]
            centres = [*centres_found, far["factors"]]
        assigned = assigned.drop("squared").checkpoint()
    finally:
        vectors.unpersist()
    own = F.array(*[F.array(*map(F.lit, c)) for c in centres_found])
    gap = F.zip_with("factors", own[F.col("segment")], lambda x, y: (x - y) * (x - y))
    return assigned.withColumn("distance", F.sqrt(F.aggregate(gap, F.lit(0.0), lambda a, x: a + x))), centres_found
