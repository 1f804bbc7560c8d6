"""Top-k retrieval over factor vectors: recommendations and similar items.

Queries (viewers, or titles for similarity) stay distributed. Items are
catalogue-sized: they are counted, cut into chunks of about
``chunk_values`` components, and each chunk is broadcast once. A task scores a
batch of queries against a chunk with one matrix product and keeps only the
best ``k`` per query, so no query-item pair ever becomes a row. With more than
one chunk, each chunk's top ``k`` are merged by a window over at most
``k × chunks`` rows per query.

Ties are broken by the smaller item id. Excluded items (titles a viewer has
already rated, or the query item itself) never appear.

An approximate search scores all items in single precision, which halves the
work and the broadcast's traffic through memory, keeps SPARE times ``k`` of them per query
and ranks these by their exact scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "qid long, rank int, iid long, score double"
#: Candidates that an approximate search scores exactly, as a multiple of ``k``.
SPARE = 4
#: Score-matrix cells computed at once per task (bounds task memory).
CELL_BUDGET = 1 << 22


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and place (from 0) of the ``k`` best finite scores of every row.

    Of equal scores, the one in the lower column comes first.
    """
    scores = np.where(np.isfinite(scores), scores, -np.inf)
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else -np.inf
    row, col = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = place < k
    return row[best], col[best], place[best]


def _excluded_positions(item_ids: np.ndarray, excluded) -> np.ndarray:
    if not excluded:
        return np.zeros(0, np.int64)
    ex = np.asarray(excluded, np.int64)
    pos = np.searchsorted(item_ids, ex)
    ok = pos < len(item_ids)
    pos, ex = pos[ok], ex[ok]
    return pos[item_ids[pos] == ex]


def _scorer(bc, k: int, cosine: bool, approximate: bool):
    """The ``mapInArrow`` function: top ``k`` of one broadcast item chunk per query."""
    def run(batches):
        item_ids, items = bc.value
        norms = np.linalg.norm(items, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            rough = (items / norms[:, None] if cosine else items).astype(np.float32) if approximate else None
        step = max(1, CELL_BUDGET // max(1, len(item_ids)))
        spare = min(SPARE * k, len(item_ids))
        for batch in batches:
            qid = batch.column("qid").to_numpy()
            if len(qid) == 0:
                continue
            q = np.asarray(batch.column("factors").flatten()
                           .to_numpy(zero_copy_only=False), np.float64).reshape(len(qid), -1)
            if len(items) and q.shape[1] != items.shape[1]:
                raise ValueError("query and item vectors have different ranks")
            gone = [_excluded_positions(item_ids, ex) for ex in batch.column("exclude").to_pylist()]
            qn = np.linalg.norm(q, axis=1)
            out_q, out_r, out_i, out_s = [], [], [], []
            for a in range(0, len(qid), step):
                own = q[a:a + step]
                if approximate:
                    s = own.astype(np.float32) @ rough.T
                else:
                    s = own @ items.T
                    if cosine:
                        with np.errstate(divide="ignore", invalid="ignore"):
                            s = s / (qn[a:a + step, None] * norms[None, :])
                for r, out in enumerate(gone[a:a + step]):
                    s[r, out] = -np.inf
                if approximate:
                    s[np.isnan(s)] = -np.inf
                    near = np.sort(np.argpartition(s, len(item_ids) - spare, axis=1)[:, len(item_ids) - spare:], axis=1)
                    left = np.take_along_axis(s, near, axis=1) > -np.inf
                    s = np.einsum("qnk,qk->qn", items[near], own)
                    if cosine:
                        with np.errstate(divide="ignore", invalid="ignore"):
                            s = s / (qn[a:a + step, None] * norms[near])
                    s[~left] = -np.inf
                row, col, place = _top_k(s, k)
                out_q.append(qid[a + row])
                out_r.append(place + 1)
                out_i.append(item_ids[near[row, col] if approximate else col])
                out_s.append(s[row, col])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out_q), pa.int64()),
                 pa.array(np.concatenate(out_r), pa.int32()),
                 pa.array(np.concatenate(out_i), pa.int64()),
                 pa.array(np.concatenate(out_s), pa.float64())],
                names=["qid", "rank", "iid", "score"])
    return run


def top_k(spark: SparkSession, queries: DataFrame, items: DataFrame, k: int = 10,
          exclude: DataFrame | None = None, exclude_self: bool = False, cosine: bool = False,
          chunk_values: int = 2_500_000, approximate: bool = False) -> DataFrame:
    """Best ``k`` items per query: ``qid, rank, iid, score``.

    ``queries`` and ``items`` are ``id long, factors array<double>``;
    ``exclude`` holds ``qid, iid`` pairs that must not be returned. Scores are
    dot products, or cosines with ``cosine``; they are exact also in an
    ``approximate`` search, which may only miss an item whose rough score is too low.
    """
    n_values = items.agg(F.sum(F.size("factors"))).first()[0] or 0
    n_chunks = max(1, math.ceil(n_values / chunk_values))
    q = queries.select(F.col("id").alias("qid"), "factors")
    if exclude is not None or exclude_self:
        parts = []
        if exclude is not None:
            parts.append(exclude.select("qid", "iid"))
        if exclude_self:
            parts.append(q.select("qid", F.col("qid").alias("iid")))
        ex = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        lists = ex.groupBy("qid").agg(F.array_sort(F.collect_set("iid")).alias("exclude"))
        q = q.join(lists, "qid", "left")
    else:
        q = q.withColumn("exclude", F.lit(None).cast("array<long>"))
    results = []
    chunk_of = F.pmod(F.xxhash64("id"), F.lit(n_chunks))
    for c in range(n_chunks):
        chunk = items.where(chunk_of == c) if n_chunks > 1 else items
        rows = chunk.orderBy("id").collect()
        if not rows:
            continue
        ids = np.array([r["id"] for r in rows], np.int64)
        mat = np.array([r["factors"] for r in rows], np.float64).reshape(len(rows), -1)
        bc = spark.sparkContext.broadcast((ids, mat))
        results.append(q.mapInArrow(_scorer(bc, k, cosine, approximate), OUTPUT_SCHEMA))
    if not results:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    if n_chunks > 1:
        w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("iid"))
        out = (out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return out
