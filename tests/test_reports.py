"""Reports without exact SQL: statistical, approximate and law-based checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.operators import scoring
from factorframe.operators.recommend import top_k
from factorframe.plans import file_reports, matrix_reports, model_reports, recommend_reports, request_reports
from factorframe.plans.models import serving_model
from tests.compare import duck
from factorframe.plans.recommend_reports import SIMILAR_TITLES_SQL, TOP_K_RECOMMENDATIONS_SQL


def test_init_factors_statistics(spark, sf001):
    rows = matrix_reports.init_factors(spark, sf001).collect()
    obs = duck(sf001).execute(
        "SELECT count(DISTINCT viewer_id), count(DISTINCT title_id) FROM ratings "
        "WHERE rating IS NOT NULL").fetchall()[0]
    assert sum(r["side"] == "W" for r in rows) == obs[0]
    assert sum(r["side"] == "H" for r in rows) == obs[1]
    x = np.array([c for r in rows for c in r["factors"]])
    n = len(x)
    assert abs(x.mean()) <= 4 * 0.01 / math.sqrt(n)
    assert abs(x.std(ddof=1) - 0.01) <= 0.01 * 4 / math.sqrt(n)
    assert len({tuple(r["factors"]) for r in rows}) == len(rows)
    again = {(r["side"], r["id"]): r["factors"] for r in
             matrix_reports.init_factors(spark, sf001).repartition(3).collect()}
    assert all(again[(r["side"], r["id"])] == r["factors"] for r in rows)


def test_warm_start_keeps_saved_vectors(spark, sf001):
    rows = model_reports.warm_start_factors(spark, sf001).collect()
    fresh = [c for r in rows if not r["from_saved"] for c in r["factors"]]
    assert all(len(r["factors"]) == 10 for r in rows)
    assert any(r["from_saved"] for r in rows) and fresh
    saved = {(side, r["id"]): r["factors"] for side, vectors in zip("WH", serving_model(spark, sf001))
             for r in vectors.collect() if any(r["factors"])}
    for r in rows:
        assert r["from_saved"] == ((r["side"], r["id"]) in saved)
        assert not r["from_saved"] or r["factors"] == saved[r["side"], r["id"]]


def test_degree_quantiles_within_rank_error(spark, sf001):
    got = {(r["side"], r["q"]): r for r in matrix_reports.degree_quantiles_approx(spark, sf001).collect()}
    con = duck(sf001)
    for side, col in (("row", "viewer_id"), ("col", "title_id")):
        degs = sorted(x for (x,) in con.execute(
            f"SELECT count(*) FROM ratings WHERE rating IS NOT NULL GROUP BY {col}").fetchall())
        n = len(degs)
        assert got[(side, 1.0)]["degree"] == degs[-1]
        for q in (0.5, 0.9, 0.99):
            r = got[(side, q)]
            assert r["n_ids"] == n
            lo = sum(d < r["degree"] for d in degs) + 1
            hi = sum(d <= r["degree"] for d in degs)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_profile_within_five_percent(spark, sf001):
    r = matrix_reports.approx_matrix_profile(spark, sf001).first()
    exact = duck(sf001).execute(
        "SELECT count(*), count(DISTINCT viewer_id), count(DISTINCT title_id), "
        "count(DISTINCT (viewer_id, title_id)) FROM ratings WHERE rating IS NOT NULL").fetchall()[0]
    assert r["n_entries"] == exact[0]
    for got, want in zip((r["approx_rows"], r["approx_cols"], r["approx_cells"]), exact[1:]):
        assert abs(got - want) <= 0.05 * want
    assert r["density"] == pytest.approx(r["approx_cells"] / (r["approx_rows"] * r["approx_cols"]))


@pytest.mark.parametrize("query, sql, key", [
    (recommend_reports.approx_top_k_recommendations, TOP_K_RECOMMENDATIONS_SQL, "viewer_id"),
    (recommend_reports.approx_similar_titles, SIMILAR_TITLES_SQL, "title_id"),
])
def test_approximate_retrieval_recall(spark, sf001, query, sql, key):
    got = query(spark, sf001).collect()
    exact = duck(sf001).execute(sql).fetchall()
    want = {}
    for q, _, item, _ in exact:
        want.setdefault(q, set()).add(item)
    mine = {}
    for r in got:
        mine.setdefault(r[key], []).append(r)
    assert set(mine) == set(want)
    recall = np.mean([len(want[q] & {r[2] for r in mine[q]}) / len(want[q]) for q in want])
    assert recall >= 0.9
    assert all(len(mine[q]) == len(want[q]) for q in want)


def test_per_viewer_and_title_errors_add_up(spark, sf001):
    total = model_reports.training_loss(spark, sf001).first()
    for q in (model_reports.per_viewer_error, model_reports.per_title_error):
        rows = q(spark, sf001).collect()
        assert sum(r["nzsl"] for r in rows) == pytest.approx(total["nzsl"], rel=1e-9)
        assert sum(r["n_entries"] for r in rows) == total["n_entries"]


def test_snapshot_curves_agree_with_single_model_scores(spark, sf001):
    curve = {(r["prefix"], r["epoch"]): r for r in file_reports.snapshot_loss_curve(spark, sf001).collect()}
    one = model_reports.training_loss(spark, sf001).first()
    assert curve[("models/k10-d2-b60/", 3)]["nzsl"] == pytest.approx(one["nzsl"], rel=1e-9)
    mse = {(r["prefix"], r["epoch"]): r["mse"] for r in file_reports.score_snapshots(spark, sf001).collect()}
    assert mse[("models/k10-d2-b60/", 3)] == pytest.approx(
        model_reports.reconstruction_error(spark, sf001).first()["mse"], rel=1e-9)
    inv = {(r["prefix"], r["epoch"]): r for r in file_reports.snapshot_inventory(spark, sf001).collect()}
    assert set(curve) == {k for k, r in inv.items() if r["reported"]} == set(mse)


def test_drift_pairs_only_readable_same_rank_files(spark, sf001):
    rows = file_reports.snapshot_factor_drift(spark, sf001).collect()
    keys = {(r["prefix"], r["side"], r["epoch"]) for r in rows}
    assert ("models/k10-d4-b60-retry/", "W", 1) not in keys
    assert ("models/k10-d4-b60-retry/", "H", 1) in keys
    assert all(r["epoch"] >= 1 and r["max_shift"] >= r["mean_shift"] >= 0 for r in rows)


@pytest.mark.parametrize("report, sql, key", [
    (recommend_reports.approx_top_k_recommendations, TOP_K_RECOMMENDATIONS_SQL, "viewer_id"),
    (recommend_reports.approx_similar_titles, SIMILAR_TITLES_SQL, "title_id"),
])
def test_approximate_search_recall(spark, sf001, report, sql, key):
    got = report(spark, sf001).collect()
    want = {}
    scores = {}
    for q, _, item, score in duck(sf001).execute(sql).fetchall():
        want.setdefault(q, set()).add(item)
        scores[(q, item)] = score
    mine = {}
    for r in got:
        mine.setdefault(r[key], {})[r[2]] = r[3]
    assert set(mine) == set(want)
    assert np.mean([len(want[q] & set(mine[q])) / len(want[q]) for q in want]) >= 0.9
    for q, found in mine.items():
        assert len(found) == len(want[q])
        for item, score in found.items():
            if (q, item) in scores:
                assert score == pytest.approx(scores[(q, item)], rel=1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_new_viewers_get_their_least_squares_recommendations(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    W, H = serving_model(spark, tables_dir)
    known = {r["id"] + 1 for r in W.collect() if any(r["factors"])}
    title = {r["id"] + 1: np.array(r["factors"]) for r in H.collect() if any(r["factors"])}
    con = duck(tables_dir)
    catalogue = sorted({t for (t,) in con.execute("SELECT title_id FROM titles").fetchall()} & set(title))
    rated = {}
    for viewer, item, value in con.execute("SELECT viewer_id, title_id, rating FROM ratings").fetchall():
        if viewer not in known:
            rated.setdefault(viewer, []).append((item, value))
    want = {}
    for viewer, rows in rated.items():
        used = [(title[t], v) for t, v in rows if v is not None and t in title]
        if used:
            h, v = np.array([x for x, _ in used]), np.array([x for _, x in used], float)
            w = np.linalg.solve(h.T @ h + 0.1 * np.eye(10), h.T @ v)
            left = [t for t in catalogue if t not in {t for t, _ in rows}]
            want[viewer] = sorted((-float(w @ title[t]), t) for t in left)[:10]
    got = {}
    for r in recommend_reports.recommend_new_viewers(spark, tables_dir).orderBy("viewer_id", "rank").collect():
        got.setdefault(r["viewer_id"], []).append(r)
    assert got.keys() == {v for v, best in want.items() if best}
    for viewer, rows in got.items():
        assert [r["rank"] for r in rows] == list(range(1, len(want[viewer]) + 1))
        assert [r["title_id"] for r in rows] == [t for _, t in want[viewer]]
        np.testing.assert_allclose([r["prediction"] for r in rows], [-s for s, _ in want[viewer]], rtol=1e-7)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_good_and_rejected_rows_make_up_the_input(spark, request, scratch, tables):
    tables_dir = request.getfixturevalue(tables)
    count = lambda what: duck(tables_dir).execute(f"SELECT count({what[0]}) FROM {what[1]}").fetchone()[0]
    good = file_reports.parse_rating_lines(spark, tables_dir, f"{scratch}/lines").count()
    bad = spark.read.parquet(f"{scratch}/lines")
    assert good + bad.count() == count(("*", "rating_lines"))
    assert bad.where("reason is null").count() == 0
    checked = request_reports.validate_fit_requests(spark, tables_dir, f"{scratch}/requests")
    rejected = spark.read.parquet(f"{scratch}/requests")
    assert checked.where("valid").count() + rejected.count() == count(("DISTINCT request_id", "fit_requests"))
    read = file_reports.parse_factor_lines(spark, tables_dir, f"{scratch}/files")
    unread = spark.read.parquet(f"{scratch}/files")
    assert (read.select("prefix", "side", "epoch").distinct().count() + unread.count()
            == count(("DISTINCT file_name", "factor_lines")))


@pytest.mark.parametrize("approximate", [False, True])
def test_retrieval_in_chunks_ranks_ties_by_id(spark, approximate):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, 2).astype(float) for i in range(60)}  # many equal scores
    frame = lambda ids: spark.createDataFrame([(i, vectors[i].tolist()) for i in ids], "id long, factors array<double>")
    seen = spark.createDataFrame([(q, q + 1) for q in range(5)], "qid long, iid long")
    want = {(q, place + 1): i for q in range(5) for place, (_, i) in enumerate(sorted(
        (-vectors[q] @ vectors[i], i) for i in vectors if i != q + 1)[:4])}
    for chunk_values in (10_000, 30):
        got = top_k(spark, frame(range(5)), frame(vectors), k=4, exclude=seen, chunk_values=chunk_values,
                    approximate=approximate).collect()
        found = {(r["qid"], r["rank"]): r["iid"] for r in got}
        assert found.keys() == want.keys()
        if not approximate:
            assert found == want
    assert top_k(spark, frame(range(5)), frame([]), k=4, approximate=approximate).count() == 0


def test_dense_product_of_one_partition_uses_all_cores(spark, scratch):
    def vectors(n):
        rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(n)], "id long, factors array<double>")
        rows.coalesce(1).write.parquet(f"{scratch}/{n}")
        return spark.read.parquet(f"{scratch}/{n}")

    cells = scoring.reconstruct(vectors(200), vectors(6), 7).withColumn("task", F.spark_partition_id()).collect()
    assert {(r["row_id"], r["col_id"]): r["prediction"] for r in cells} == {
        (i, j): i * j + 1.0 if j < 6 else 0.0 for i in range(200) for j in range(7)}
    assert len({r["task"] for r in cells}) == spark.sparkContext.defaultParallelism
