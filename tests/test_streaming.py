"""Streaming jobs: restarts and replayed micro-batches leave the same tables."""

from __future__ import annotations

import datetime as dt
import os

from factorframe.operators.ratings import current_ratings
from factorframe.sources.rating_text import parse_rating_lines, read_lines
from factorframe.streaming import jobs, upsert
from tests.compare import assert_same_rows


def _write(path, name, lines):
    with open(os.path.join(path, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_drops_ingest_across_restarts(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    table, bad, ckpt = (os.path.join(scratch, x) for x in ("table", "bad", "ckpt"))
    # Made-up drop files with good and bad lines.
    _write(source, "a.csv", ["1,2,3", "viewer,title,rating", "2,2,5,2020-01-01"])
    jobs.run_to_end(jobs.ingest_rating_lines(spark, source, table, bad, ckpt, text_files=True))
    _write(source, "b.csv", ["3,1,4", "", "0,1,1", "3,1,4"])
    jobs.run_to_end(jobs.ingest_rating_lines(spark, source, table, bad, ckpt, text_files=True))
    got = upsert.read_appended(spark, table).select("file_name", "line_no", "row_id", "col_id", "value")
    want, _ = parse_rating_lines(read_lines(spark, source))
    assert_same_rows(got.collect(), want.collect())
    assert upsert.read_appended(spark, bad).count() == 3


def _events(spark, rows):
    t0 = dt.datetime(2021, 1, 1)
    return spark.createDataFrame(
        [(v, t, r, t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=h + g), "app")
         for v, t, r, h, g in rows], jobs.RATINGS_SCHEMA)


def test_current_ratings_survive_a_replayed_batch(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, x) for x in ("events", "current", "ckpt"))
    first = [(1, 1, 4, 5, 0), (1, 1, 2, 3, 0), (2, 1, None, 1, 0), (2, 3, 5, 1, 0)]
    # A late row with an older rating time, a re-sent copy and a newer re-rating.
    second = [(1, 1, 1, 4, 30), (2, 3, 5, 1, 0), (2, 3, 3, 2, 0), (3, 3, 0, 1, 0)]
    _events(spark, first).write.parquet(source, mode="append")
    jobs.run_to_end(jobs.current_ratings_stream(spark, source, table, ckpt))
    _events(spark, second).write.parquet(source, mode="append")
    jobs.run_to_end(jobs.current_ratings_stream(spark, source, table, ckpt))
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget that the last micro-batch was committed, as after a crash right after its write.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    jobs.run_to_end(jobs.current_ratings_stream(spark, source, table, ckpt))
    got = upsert.read_current(spark, table, ["viewer_id", "title_id"]).select(
        "viewer_id", "title_id", "rating", "rated_at", "ingested_at", "n_rows")
    want = current_ratings(_events(spark, first + second))
    assert_same_rows(got.collect(), want.collect())
    counts = {(r["viewer_id"], r["title_id"]): r["n_rows"] for r in got.collect()}
    assert counts[(1, 1)] == 3 and counts[(2, 3)] == 3 and (2, 1) not in counts
