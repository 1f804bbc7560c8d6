"""Reading rating text and factor files, and writing them back."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from factorframe.sinks.rating_text import write_rating_text
from factorframe.sources.factor_text import file_stats, file_vectors
from factorframe.sources.rating_text import parse_rating_lines, quality_report, read_lines

LINES = "file_name string, line_no long, line string"


def lines_frame(spark, texts, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_rating_line_rules(spark):
    # Made-up drop lines covering every rule, with odd spacing and junk.
    texts = ["1,2,3", " 4 , 5 ,0 ", "1,2,3,2005-01-01", "1,2,3,anything,else", "7,8,5\r",
             "", "   ", "viewer,title,rating", "﻿1,2,3", "1,2", "1;2;3", "1,2,3.5",
             "1,2,n/a", "0,2,3", "1,-1,3", "+2,3,-4", "1,2,3\r\r", "99999999999999999999,1,1"]
    good, bad = parse_rating_lines(lines_frame(spark, texts))
    got = {r["line_no"]: (r["row_id"], r["col_id"], r["value"]) for r in good.collect()}
    assert got == {1: (0, 1, 3.0), 2: (3, 4, 0.0), 3: (0, 1, 3.0), 4: (0, 1, 3.0),
                   5: (6, 7, 5.0), 16: (1, 2, -4.0), 17: (0, 1, 3.0)}
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {6: "blank", 7: "blank", 8: "number", 9: "number", 10: "fields",
                       11: "fields", 12: "number", 13: "number", 14: "id", 15: "id",
                       18: "number"}
    report = quality_report(lines_frame(spark, texts)).first()
    assert report["n_lines"] == len(texts)
    assert report["n_good"] + report["n_blank"] + report["n_fields"] + report["n_number"] \
        + report["n_id"] == len(texts)


def test_read_lines_numbers_every_file(spark, scratch):
    folder = os.path.join(scratch, "drops")
    os.makedirs(folder)
    for name, n in (("a.csv", 5), ("b.csv", 3)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(f"{i},{i},1\n" for i in range(1, n + 1)))
    rows = read_lines(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_name"]), []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.csv"]) == [(i, f"{i},{i},1") for i in range(1, 6)]
    assert sorted(by_file["b.csv"]) == [(i, f"{i},{i},1") for i in range(1, 4)]


def test_read_lines_numbers_across_splits(spark, scratch):
    path = os.path.join(scratch, "big.csv")
    n = 60000
    with open(path, "w") as fh:
        fh.write("".join(f"{i},1,1\n" for i in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_lines(spark, path).select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == n
    assert all(r["line"] == f"{r['line_no']},1,1" for r in rows)


def test_factor_file_readability_and_transpose(spark):
    rows = [("r/W_0.csv", 1, "1.0,2.0"), ("r/W_0.csv", 2, "0,0"), ("r/W_0.csv", 3, " 3 ,nan"),
            ("r/H_0.csv", 1, "1,2,3"), ("r/H_0.csv", 2, "4,5,6"),
            ("r/W_1.csv", 1, "1,2"), ("r/W_1.csv", 2, "1"),
            ("r/H_1.csv", 1, "1,x,3"), ("notes.txt", 1, "hello")]
    lines = spark.createDataFrame(rows, LINES)
    stats = {(r["side"], r["epoch"]): r for r in file_stats(lines).collect()}
    assert stats[("W", 0)]["readable"] and stats[("W", 0)]["n_nonfinite"] == 1
    assert stats[("W", 0)]["n_zero_lines"] == 1
    assert not stats[("W", 1)]["readable"] and not stats[("H", 1)]["readable"]
    assert stats[("H", 1)]["n_bad_fields"] == 1
    v = {(r["side"], r["epoch"], r["id"]): r["factors"] for r in file_vectors(lines).collect()}
    assert v[("W", 0, 0)] == [1.0, 2.0] and v[("W", 0, 1)] == [0.0, 0.0]
    assert v[("W", 0, 2)][0] == 3.0 and np.isnan(v[("W", 0, 2)][1])
    assert v[("H", 0, 0)] == [1.0, 4.0] and v[("H", 0, 2)] == [3.0, 6.0]
    assert not any(k[1] == 1 for k in v)


def test_rating_text_round_trip(spark, sf0001, scratch):
    ratings = spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))
    write_rating_text(ratings, f"{scratch}/ratings")
    good, bad = parse_rating_lines(read_lines(spark, f"{scratch}/ratings"))
    assert bad.count() == 0
    want = (ratings.where("rating IS NOT NULL")
            .select((F.col("viewer_id") - 1).alias("row_id"), (F.col("title_id") - 1).alias("col_id"),
                    F.col("rating").cast("double").alias("value")))
    assert good.select("row_id", "col_id", "value").exceptAll(want).count() == 0
    assert want.exceptAll(good.select("row_id", "col_id", "value")).count() == 0


def test_lines_are_numbered_without_moving_them(spark, scratch):
    spark.range(50).selectExpr("cast(id as string) as line").repartition(3).write.text(f"{scratch}/lines")
    plan = read_lines(spark, f"{scratch}/lines")._jdf.queryExecution().executedPlan().toString()
    text_side = plan[:plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in text_side and "Exchange" not in text_side
