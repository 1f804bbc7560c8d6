"""Fit jobs from the command line: rating text in, dense ``W`` and ``H`` text out.

``python -m factorframe.plans.fit_jobs RANK BLOCKS EPOCHS BETA REG INPUT W_OUT H_OUT``
reads headerless ``row,col,value`` text (1-based ids; bad lines are set aside,
never fatal), fits by blocked SGD from a seeded random start and writes the
factors in the dense layouts. Options add the loss after every epoch,
per-epoch snapshots, the one-machine trainer (``--sequential``, one block)
and scoring of the exported, rounded factors.
"""

from __future__ import annotations

import argparse
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators.factors import as_factors
from factorframe.operators.requests import validate_requests
from factorframe.operators.scoring import reconstruction_error
from factorframe.operators.training import SGDConfig, factorize
from factorframe.session import path_exists, require_new
from factorframe.sinks.factor_text import write_col_factors, write_row_factors
from factorframe.sinks.side_table import set_aside
from factorframe.sources.factor_text import model_file, read_factor_file
from factorframe.sources.rating_text import parse_rating_lines, read_lines
from factorframe.sources.tables import observations


@dataclass
class FitJob:
    """One fit: the trainer's eight positional arguments plus options."""
    rank: int
    blocks: int
    epochs: int
    beta: float
    reg: float
    input_path: str
    w_path: str | None
    h_path: str | None
    seed: int = 0
    init_mean: float = 0.0
    init_std: float = 0.01
    track_loss: bool = False
    snapshot_prefix: str | None = None
    quarantine_path: str | None = None
    score: bool = False
    resume: bool = False

    def config(self) -> SGDConfig:
        return SGDConfig(rank=self.rank, num_blocks=self.blocks, epochs=self.epochs,
                         beta=self.beta, reg=self.reg, seed=self.seed,
                         init_mean=self.init_mean, init_std=self.init_std)


def read_text_observations(spark: SparkSession, path: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Good lines of rating text with their place in the input: ``file_name, line_no``.

    The fit visits observations in file-name and line order within each
    block, as the one-machine trainer reads its file.
    """
    good, bad = parse_rating_lines(read_lines(spark, path))
    if quarantine_path:
        set_aside(bad, "quarantined-lines", quarantine_path)
    return good.select("row_id", "col_id", "value", "file_name", "line_no")


def run_fit(spark: SparkSession, job: FitJob, obs: DataFrame | None = None):
    """Fit ``job`` and write its factors; returns the :class:`FitResult`.

    ``obs`` overrides reading ``job.input_path`` (observations with any order
    columns of ``file_name, line_no`` or ``ingested_at, rated_at``). Output paths must be
    new, which is checked before the fit begins.

    With ``job.resume``, the fit goes on after the last epoch that is complete under the snapshot
    prefix. It starts from the saved vectors, which have four decimals.
    """
    if job.resume and not job.snapshot_prefix:
        raise ValueError("only a fit with saved epochs can be resumed")
    saved = [[model_file(job.snapshot_prefix, side, epoch) for side in "WH"]
             for epoch in range(job.epochs)] if job.snapshot_prefix else []
    done, start = 0, None
    if job.resume:
        complete = [all(path_exists(spark, path) for path in paths) for paths in saved]
        done = [*complete, False].index(False)
        if done:
            start = as_factors(*(read_factor_file(spark, path, side) for path, side in zip(saved[done - 1], "WH")))
    require_new(spark, job.w_path, job.h_path, *([] if job.resume else chain(*saved)))
    if obs is None:
        obs = read_text_observations(spark, job.input_path, job.quarantine_path)
    order = [c for c in ("file_name", "line_no", "ingested_at", "rated_at") if c in obs.columns]

    def snapshot(epoch: int, factors: DataFrame) -> None:
        if job.snapshot_prefix:
            from factorframe.sinks.factor_text import write_model
            write_model(factors, job.snapshot_prefix, epoch, shape.n_rows, shape.n_cols, job.rank)

    if job.snapshot_prefix:
        from factorframe.operators.matrix import collect_shape
        shape = collect_shape(obs)
    config = replace(job.config(), epochs=job.epochs - done)
    res = factorize(spark, obs, config, start, order, job.track_loss, first_epoch=done,
                    on_epoch=snapshot if job.snapshot_prefix else None)
    W = res.factors.where(F.col("side") == "W").select("id", "factors")
    H = res.factors.where(F.col("side") == "H").select("id", "factors")
    if job.w_path:
        write_row_factors(spark, W, res.shape.n_rows, job.rank, job.w_path)
    if job.h_path:
        write_col_factors(spark, H, res.shape.n_cols, job.rank, job.h_path)
    return res


def score_exported(spark: SparkSession, ratings_path: str, w_path: str, h_path: str) -> DataFrame:
    """The evaluator's error of exported (rounded) factor files on rating text."""
    good, _ = parse_rating_lines(read_lines(spark, ratings_path))
    return reconstruction_error(good, read_factor_file(spark, w_path, "W"),
                                read_factor_file(spark, h_path, "H"))


def fit_and_score(spark: SparkSession, job: FitJob) -> DataFrame:
    """Train, export, read the text back and score it: the error of the rounded model."""
    run_fit(spark, job)
    return score_exported(spark, job.input_path, job.w_path, job.h_path)


def run_requests(spark: SparkSession, requests: DataFrame, ratings: DataFrame, out_root: str,
                 parallel: int = 4) -> DataFrame:
    """Run every valid request on the ratings, each with its own parameters.

    Requests with the same number of blocks share one blocking and train
    together (one cogroup per sub-epoch for all of them); the groups run
    concurrently so their short stages overlap. Requests without a seed use
    seed 0; a side without an output path is not written. Returns one row per
    valid request with its final training loss, or status ``diverged`` (and
    no files) when its factors stopped being finite.
    """
    from factorframe.operators.scoring import keyed_squared_error
    from factorframe.operators.training import factorize_together

    valid = validate_requests(requests).where("valid").orderBy("request_id").collect()
    obs = observations(ratings, "ingested_at", "rated_at")
    by_blocks: dict[int, list] = {}
    for r in valid:
        by_blocks.setdefault(int(r["blocks"]), []).append(r)

    def group(rows):
        cfgs = {int(r["request_id"]): SGDConfig(
            rank=int(r["rank"]), num_blocks=int(r["blocks"]), epochs=int(r["epochs"]),
            beta=float(r["beta"]), reg=float(r["reg"]), seed=int(r["seed"] or 0), init_mean=0.5)
            for r in rows}
        fit = factorize_together(spark, obs, cfgs, order_cols=["ingested_at", "rated_at"])
        factors = fit.factors
        shape = fit.shape
        health = {r["model"]: r["ok"] for r in factors.groupBy("model").agg(
            F.min(F.forall("factors", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf"))).cast("int"))
            .alias("ok")).collect()}
        vectors = factors.where(F.col("model").isin([m for m, ok in health.items() if ok]))
        sse = {r["model"]: r["sse"] for r in keyed_squared_error(
            obs.select("row_id", "col_id", "value"), vectors, ["model"]).collect()}
        out = []
        for r in rows:
            m = int(r["request_id"])
            head = (m, int(r["rank"]), int(r["blocks"]), int(r["epochs"]), float(r["beta"]),
                    float(r["reg"]))
            if not health.get(m):
                out.append((*head, None, None, "diverged", None, None, None))
                continue
            w_path = f"{out_root}/{r['w_path']}" if r["w_path"] else None
            h_path = f"{out_root}/{r['h_path']}" if r["h_path"] else None
            mine = factors.where(F.col("model") == m)
            if w_path:
                write_row_factors(spark, mine.where(F.col("side") == "W").select("id", "factors"),
                                  shape.n_rows, int(r["rank"]), w_path)
            if h_path:
                write_col_factors(spark, mine.where(F.col("side") == "H").select("id", "factors"),
                                  shape.n_cols, int(r["rank"]), h_path)
            t = shape.n_entries
            out.append((*head, w_path, h_path, "fitted", t, float(sse[m]), float((sse[m] / t) ** 0.5)))
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = [row for part in pool.map(group, by_blocks.values()) for row in part]
    return spark.createDataFrame(rows, "request_id long, rank int, blocks int, epochs int, "
                                       "beta double, reg double, w_path string, h_path string, "
                                       "status string, n_entries long, nzsl double, rmse double")


def parse_args(argv: list[str]) -> FitJob:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    for name, kind in (("rank", int), ("blocks", int), ("epochs", int), ("beta", float),
                       ("reg", float), ("input_path", str), ("w_path", str), ("h_path", str)):
        p.add_argument(name, type=kind)
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--init-mean", type=float, default=0.0)
    p.add_argument("--init-std", type=float, default=0.01)
    p.add_argument("--trace-loss", action="store_true", help="print loss and RMSE after every epoch")
    p.add_argument("--snapshot-prefix", help="write <prefix>W_<e>.csv and H_<e>.csv every epoch")
    p.add_argument("--resume", action="store_true", help="go on after the last complete saved epoch")
    p.add_argument("--sequential", action="store_true", help="one block: the one-machine trainer")
    p.add_argument("--quarantine", help="where to write the bad input lines")
    p.add_argument("--score", action="store_true", help="score the exported factors on the input")
    a = p.parse_args(argv)
    return FitJob(a.rank, 1 if a.sequential else a.blocks, a.epochs, a.beta, a.reg, a.input_path,
                  a.w_path, a.h_path, a.seed, a.init_mean, a.init_std, a.trace_loss,
                  a.snapshot_prefix, a.quarantine, a.score, a.resume)


def main(argv: list[str] | None = None) -> int:
    from factorframe.session import build_session
    job = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("factorframe-fit")
    res = run_fit(spark, job)
    for epoch, nzsl, rmse in res.history:
        print(f"epoch {epoch}: nzsl {nzsl:.6f} rmse {rmse:.6f}")
    if job.score:
        print("reconstruction error:", score_exported(spark, job.input_path, job.w_path,
                                                      job.h_path).first()["mse"])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
