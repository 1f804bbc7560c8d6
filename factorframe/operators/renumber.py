"""New matrix indexes without gaps, dealt so that every block of a fit holds about as many observations.

Ids of about the same degree are interchangeable, so the plan is made for classes of degrees: how
many ids of each class every block gets. There are at most a few thousand classes whatever the
number of ids, and only they reach the driver. The ids find their new numbers in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Degrees with more digits are grouped by these leading ones, so those of a class differ by less than 1%.
EXACT_DIGITS = 3
#: Ids that are numbered in one sequence, about.
IDS_AT_ONCE = 100_000
#: Exchanges between blocks go on while each makes the fullest block smaller by this share.
LEAST_GAIN = 1e-4
#: Up to so many ids, TRIES random deals are compared too, since a few large ids may need several moves at once.
FEW_IDS, TRIES = 30, 200


def block_quotas(degrees: np.ndarray, counts: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many ids of each class every block gets; one row per class, one column per block.

    ``degrees`` (falling) and ``counts`` describe the classes, ``room`` the ids that each block takes,
    as many as there are in all. Classes are dealt from the largest degree down, always
    to the emptiest blocks; then ids change places while that makes the fullest block smaller.
    """
    quotas = np.zeros((len(degrees), len(room)), np.int64)
    load, room = np.zeros(len(room)), room.copy()
    for c, (degree, count) in enumerate(zip(degrees, counts)):
        # The highest common level to which these ids can fill the blocks.
        given = lambda level: np.clip((level - load) // degree, 0, room).astype(np.int64)
        low, high = load.min(), load.max() + degree * (count + 1)
        while high - low > degree / 4:
            middle = (low + high) / 2
            low, high = (middle, high) if given(middle).sum() <= count else (low, middle)
        own = given(low)
        for _ in range(int(count - own.sum())):
            own[np.argmin(np.where(own < room, load + degree * own, np.inf))] += 1
        quotas[c] = own
        load += degree * own
        room -= own
    deals = [quotas]
    if counts.sum() <= FEW_IDS:
        ids, blocks = np.repeat(np.arange(len(counts)), counts), np.repeat(np.arange(len(load)), quotas.sum(axis=0))
        for seed in range(TRIES):
            deals.append(np.zeros_like(quotas))
            np.add.at(deals[-1], (np.random.default_rng(seed).permutation(ids), blocks), 1)
    for deal in deals:
        load = degrees @ deal
        while _exchange(deal, degrees, load):
            pass
    return min(deals, key=lambda deal: (degrees @ deal).max())


def _exchange(quotas: np.ndarray, degrees: np.ndarray, load: np.ndarray) -> bool:
    """Let an id of the fullest block change places with a smaller one elsewhere, if that helps."""
    full = int(np.argmax(load))
    own = np.flatnonzero(quotas[:, full])
    for other in np.argsort(load):
        theirs = np.flatnonzero(quotas[:, other])[::-1]  # by rising degree
        if other == full or not len(theirs) or not len(own):
            continue
        gap = load[full] - load[other]
        at = np.searchsorted(degrees[theirs], degrees[own] - gap / 2)
        for near in (np.clip(at, 0, len(theirs) - 1), np.clip(at - 1, 0, len(theirs) - 1)):
            moved = degrees[own] - degrees[theirs[near]]
            gain = np.minimum(moved, gap - moved)
            best = int(np.argmax(gain))
            if gain[best] > LEAST_GAIN * load[full]:
                a, b = own[best], theirs[near[best]]
                quotas[a, full] -= 1
                quotas[b, full] += 1
                quotas[a, other] += 1
                quotas[b, other] -= 1
                load[full] -= moved[best]
                load[other] += moved[best]
                return True
    return False


def _degree_class(degree: Column) -> Column:
    step = F.pow(F.lit(10.0), F.greatest(F.length(degree.cast("string")) - EXACT_DIGITS, F.lit(0))).cast("long")
    return F.floor(degree / step).cast("long") * step


def renumber(degrees: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``new_id`` and ``block`` to ``side, id, degree``.

    The ``n`` ids of a side get the numbers from 0 to ``n - 1``. A block is a range of
    ``ceil(n / num_blocks)`` of them, as in a fit.
    """
    spark = degrees.sparkSession
    ids = degrees.withColumn("class", _degree_class(F.col("degree")))
    classes = ids.groupBy("side", "class").agg(F.count("*").alias("n"), F.avg("degree").alias("degree")).collect()
    places = []
    for side in sorted({r["side"] for r in classes}):
        own = sorted((r for r in classes if r["side"] == side), key=lambda r: -r["class"])
        counts = np.array([r["n"] for r in own], np.int64)
        total = int(counts.sum())
        size = -(-total // num_blocks)
        starts = np.minimum(np.arange(num_blocks + 1) * size, total)
        quotas = block_quotas(np.array([r["degree"] for r in own]), counts, np.diff(starts))
        first_id = starts[:-1] + np.cumsum(quotas, axis=0) - quotas
        first_place = np.cumsum(quotas, axis=1) - quotas
        places += [(side, own[c]["class"], b, int(first_place[c, b]), int(first_place[c, b] + quotas[c, b]), int(first_id[c, b]))
                   for c, b in zip(*(x.tolist() for x in np.nonzero(quotas)))]
    places = spark.createDataFrame(places, "side string, class long, block int, begin long, end long, first_id long")

    # A class may hold most ids, so it is numbered in parts whose sizes are known beforehand.
    n_parts = sum(r["n"] for r in classes) // IDS_AT_ONCE + 1
    ids = ids.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_parts)))
    before = Window.partitionBy("side", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ids.groupBy("side", "class", "part").agg(F.count("*").alias("n"))
             .select("side", "class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("side", "class", "part").orderBy("id")) - 1
    numbered = ids.withColumn("within", within).join(parts, ["side", "class", "part"]).withColumn(
        "place", F.col("within") + F.col("before"))
    return (numbered.join(places, ["side", "class"]).where("place >= begin and place < end")
            .select("side", "id", "degree", (F.col("first_id") + F.col("place") - F.col("begin")).alias("new_id"), "block"))
