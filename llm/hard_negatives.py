"""Hard negatives for training embeddings: near an anchor, but of another label than its positives.

Vectors are cut into segments. Of each, the mean and the deviation (the length of what is left when
the mean is taken away) are stored, which bounds a segment's part in an inner product: it is the
length times the means' product, give or take the deviations' product. Summed up, long segments rule
out most rows and short ones more, so exact scores are needed for few.

Every anchor has to meet every row. Both are dealt into blocks of bounded size, and a task
takes one block of each; only the best few rows of an anchor leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.components import stored

#: A score is the inner product of components times SCALE, rounded down.
SCALE = 256
#: Components beyond this can't be scored within a long integer.
LARGEST = 1 << 20
#: Components in a segment, from the coarse level to the fine one.
SEGMENTS = (16, 4)
ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 8192

_STORED = "vec_id long, label long, vector binary, coarse binary, fine binary"


def segment_summary(vectors: np.ndarray, size: int) -> np.ndarray:
    """For each segment of ``size`` components, its mean times the root of ``size``, and its deviation."""
    padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % size)))
    parts = padded.reshape(len(vectors), -1, size)
    means = parts.mean(axis=2)
    deviations = np.sqrt(np.square(parts - means[:, :, None]).sum(axis=2))
    return np.stack([means * np.sqrt(size), deviations], axis=2).reshape(len(vectors), -1)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column(2)], np.int64)
        vectors = [b""] * len(sizes)
        levels = [[b""] * len(sizes) for _ in SEGMENTS]
        flat, ends = batch.column(2).flatten().to_numpy(), np.cumsum(sizes)
        for size in np.unique(sizes[sizes > 0]):
            at = np.flatnonzero(sizes == size)
            own = flat[(ends[at] - size)[:, None] + np.arange(size)]
            for row, vector, *summaries in zip(at, own.astype("<i4"), *[segment_summary(own, s) for s in SEGMENTS]):
                vectors[row] = vector.tobytes()
                for level, summary in zip(levels, summaries):
                    level[row] = summary.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *[pa.array(x, pa.binary()) for x in (vectors, *levels)]],
            ["vec_id", "label", "vector", "coarse", "fine"])


def _matrix(column: pa.ChunkedArray, dtype: str, width: int) -> np.ndarray:
    """Rows of numbers; missing ones at the end are zero."""
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in column.to_pylist()), dtype).reshape(len(column), -1)


class _Block:
    """Rows and anchors of one task; rows stand by label, those that repeat an id once."""

    def __init__(self, rows: pa.Table, anchors: pa.Table):
        rows = rows.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("vector", "ascending")])
        rows = rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1]).sort_by("label")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        both = []
        for name, dtype in (("vector", "<i4"), ("coarse", "<f8"), ("fine", "<f8")):
            width = max([8, *(len(x) for t in (rows, anchors) for x in t[name].to_pylist())])
            both.append([_matrix(t[name], dtype, width) for t in (rows, anchors)])
        (vectors, wanted), *levels = both
        largest = [float(np.abs(x).max(initial=0)) for x in (vectors, wanted)]
        # Floats are faster, and exact for sums below 2**53.
        exact = np.float64 if largest[0] * largest[1] * vectors.shape[1] < 2**53 else np.int64
        self._vectors, self._wanted, self._levels = vectors.astype(exact), wanted.astype(exact), levels
        self._slack = 1 + 1e-9 * largest[0] * largest[1] * vectors.shape[1]

    def label_range(self, label: int) -> tuple[int, int]:
        return tuple(np.searchsorted(self.labels, [label, label + 1]).tolist())

    def scores(self, anchor: int, at: np.ndarray,
               keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of the rows ``at`` that ``keep`` leaves by their least and largest scores, and exact scores."""
        for rows, anchors in self._levels:
            bounds = np.stack([anchors[anchor], anchors[anchor]], axis=1)
            bounds[1::2, 0] *= -1
            least, most = _product(rows, at, bounds).T
            at = at[keep(least - self._slack, most + self._slack)]
        return at, _product(self._vectors, at, self._wanted[anchor]).astype(np.int64)


def _product(matrix: np.ndarray, at: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``at``; when these are most rows, gathering them costs more than it saves."""
    return (matrix @ other)[at] if 3 * len(at) > len(matrix) else matrix[at] @ other


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value, or less than any if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, ties by the smaller id."""
    at = np.flatnonzero(scores >= _kth(scores, k))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _positives(k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = _Block(rows, anchors)
            for i, (own, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist())):
                same = np.arange(*block.label_range(label))
                at, scores = block.scores(i, same[block.ids[same] != own], lambda least, most: most >= _kth(least, k))
                best = _first(block.ids[at], scores, k)
                found += [(own, j, s) for j, s in zip(block.ids[at[best]].tolist(), scores[best].tolist())]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(k: int, least_percent: int, most_percent: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = _Block(rows, anchors)
            for i, (own, label, wanted) in enumerate(zip(*(
                    anchors[name].to_pylist() for name in ("vec_id", "label", "positive_scores")))):
                ranges = [(p, -(-least_percent * p // 100), most_percent * p // 100) for p in wanted]

                def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    kept = np.zeros(len(least), bool)
                    for _, low, high in ranges:
                        surely = least[(least >= low) & (most <= high)]
                        kept |= (most >= max(low, _kth(surely, k))) & (least <= high)
                    return kept

                start, end = block.label_range(label)
                others = np.concatenate([np.arange(start), np.arange(end, len(block.ids))])
                at, scores = block.scores(i, others[block.ids[others] != own], keep)
                for p, low, high in ranges:
                    fit = np.flatnonzero((scores >= low) & (scores <= high))
                    best = fit[_first(block.ids[at[fit]], scores[fit], k)]
                    found += [(own, p, j, s) for j, s in zip(block.ids[at[best]].tolist(), scores[best].tolist())]
        return _table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    return run


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``embeddings`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor`` is a condition
    on ``vec_id`` and ``label``. Other columns are ignored. An anchor's positives are the
    ``n_positives`` rows of its label with the highest scores, itself left out. For each of them, the
    first ``n_negatives`` rows of other labels are returned that have ``least_percent`` to
    ``most_percent`` of its score. Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``; an anchor without positives, or a positive without negatives, has no rows.

    Rows with a null in any column or component take no part, nor do those with a
    component that isn't finite or is beyond LARGEST. Rows that repeat an id count once: that with the
    least label, then vector. Of vectors with different lengths, the shorter counts as ending in zeros.
    """
    valid = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = stored(embeddings.where("vec_id is not null and label is not null").where(valid)
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("whole"))
                  .mapInArrow(_summarise, _STORED), "vectors")
    parts = [F.min(F.struct("label", "vector", "coarse", "fine")).alias("own")]
    anchors = stored(rows.where(is_anchor).groupBy("vec_id").agg(*parts).select("vec_id", "own.*"), "anchors")
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1

    def against_all_rows(anchors: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = rows.select("*", number(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
        right = anchors.select("*", number(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
        keys = ["row_block", "anchor_block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)

    def ranked(found: DataFrame, keys: list[str], score: str, other: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(score), other)))

    positives = stored(ranked(
        against_all_rows(anchors, _positives(n_positives), "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_score", "positive_id").where(F.col("rank") <= n_positives).drop("rank"), "positives")
    wanted = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("positive_score").alias("positive_scores"))
    negatives = ranked(
        against_all_rows(anchors.join(wanted, "vec_id"), _negatives(n_negatives, least_percent, most_percent),
                         "anchor_id long, positive_score long, negative_id long, negative_score long"),
        ["anchor_id", "positive_score"], "negative_score", "negative_id").where(F.col("rank") <= n_negatives)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
