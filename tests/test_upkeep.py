"""Erasing accounts, renumbering the matrix, segments of viewers and publishing models."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.operators.erasure import closed_accounts, line_owner
from factorframe.operators.renumber import block_quotas
from factorframe.operators.segments import segment_vectors
from factorframe.plans import recommend_reports, upkeep_reports
from factorframe.sources.tables import read_table
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erased_accounts_leave_no_trace(spark, folder, request, scratch):
    tables_dir, cleaned = request.getfixturevalue(folder), f"{scratch}/cleaned"
    erased = upkeep_reports.erase_closed_accounts(spark, tables_dir, cleaned).collect()
    assert_same_rows(erased, duck(tables_dir).execute(upkeep_reports.ERASE_CLOSED_ACCOUNTS_SQL).fetchall())
    tables = {name: read_table(spark, cleaned, name)
              for name in ("ratings", "heldout_ratings", "probe_cells", "rating_lines", "factor_lines")}
    viewers = read_table(spark, tables_dir, "viewers")
    assert closed_accounts(viewers, tables).count() == 0

    gone = {r["viewer_id"] for r in erased}
    for name, column in (("ratings", "n_ratings"), ("heldout_ratings", "n_heldout"), ("probe_cells", "n_probes"),
                         ("rating_lines", "n_lines")):
        before = read_table(spark, tables_dir, name)
        lost = before.exceptAll(tables[name])
        assert lost.count() == sum(r[column] for r in erased) and tables[name].exceptAll(before).count() == 0
    before = read_table(spark, tables_dir, "factor_lines")
    changed = before.exceptAll(tables["factor_lines"])
    assert tables["factor_lines"].count() == before.count()
    assert all("W_" in r["file_name"] and r["line_no"] in gone for r in changed.collect())


def test_owner_of_a_raw_line(spark):
    lines = {"7,1,5": 7, "﻿ 007,x": 7, "+12": 12, "\t+ 3 4,5,1": 3, "": None, ",7": None, "x7,1,1": None, "-7,1,1": None,
             "99999999999999999999,1,1": None, "7.5,1": 7}
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", line_owner(F.col("line")).alias("id"))
    assert {r["line"]: r["id"] for r in found.collect()} == lines


def _best_load(ids: list[int], room: list[int]) -> int:
    """The smallest possible fullest block, found by trying every distribution."""
    return min(max(sum(d for d, b in zip(ids, blocks) if b == block) for block in range(len(room)))
               for blocks in set(itertools.permutations([b for b, n in enumerate(room) for _ in range(n)])))


def test_quotas_are_near_the_best_distribution():
    rng = np.random.default_rng(3)
    for n in [1, 2, 4, 5, 6, 7, 8] * 4:
        ids = sorted((rng.pareto(1.0, n) * 20 + 1).astype(int).tolist(), reverse=True)
        size = -(-n // 3)
        room = np.diff(np.minimum(np.arange(4) * size, n))
        degrees, counts = (np.array(x) for x in zip(*Counter(ids).items()))
        quotas = block_quotas(degrees.astype(float), counts, room)
        assert quotas.sum(axis=0).tolist() == room.tolist() and quotas.sum(axis=1).tolist() == counts.tolist()
        assert (degrees @ quotas).max() <= 1.05 * max(_best_load(ids, room.tolist()), sum(ids) / 3)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_renumbered_ratings_are_the_same_ratings(spark, folder, request, scratch):
    tables_dir, path = request.getfixturevalue(folder), f"{scratch}/text"
    numbers = upkeep_reports.renumber_for_even_blocks(spark, tables_dir, path).collect()
    rated = [(r["viewer_id"], r["title_id"], r["rating"])
             for r in read_table(spark, tables_dir, "ratings").where("rating is not null").collect()]
    old = {}
    for side, at in (("row", 0), ("col", 1)):
        own = [r for r in numbers if r["side"] == side]
        degrees = Counter(r[at] for r in rated)
        assert {r["id"]: r["degree"] for r in own} == degrees
        assert sorted(r["new_id"] for r in own) == list(range(len(degrees)))
        load = Counter()
        for r in own:
            assert r["block"] == r["new_id"] // -(-len(own) // 3)
            load[r["block"]] += r["degree"]
        # A single id with more than a third of all ratings fills its block alone.
        assert max(load.values()) <= 1.05 * max(len(rated) / 3, max(degrees.values()) + len(own) / 3)
        old[side] = {r["new_id"] + 1: r["id"] for r in own}
    lines = [tuple(map(int, r["value"].split(","))) for r in spark.read.text(path).collect()]
    assert Counter((old["row"][a], old["col"][b], c) for a, b, c in lines) == Counter(rated)


def test_planted_segments_are_found(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 10, (8, 4))
    planted = np.repeat(np.arange(8), [200, 40, 40, 40, 40, 40, 3, 1])
    points = centres[planted] + rng.normal(0, 0.1, (len(planted), 4))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, factors array<double>")
    rows, found = segment_vectors(vectors, 8)
    rows = rows.collect()
    assert len({(planted[r["id"]], r["segment"]) for r in rows}) == 8
    for r in rows:
        mean = points[planted == planted[r["id"]]].mean(axis=0)
        assert np.allclose(found[r["segment"]], mean) and math.isclose(
            r["distance"], np.linalg.norm(points[r["id"]] - mean), abs_tol=1e-9)


@pytest.mark.parametrize("n_different", [0, 1, 3, 9])
def test_segments_of_few_vectors(spark, n_different):
    vectors = spark.createDataFrame([(i, [float(i % n_different) ** 3, 1.0]) for i in range(4 * n_different)],
                                    "id long, factors array<double>")
    rows = segment_vectors(vectors, 8)[0].collect()
    assert len(rows) == 4 * n_different and len({r["segment"] for r in rows}) == min(8, n_different)
    assert len({(r["segment"], r["id"] % n_different) for r in rows}) == n_different


def test_favourites_of_segments(spark, sf0001, scratch):
    rows = recommend_reports.viewer_taste_segments(spark, sf0001, f"{scratch}/favourites").collect()
    W, H = ({r["id"]: np.array(r["factors"]) for r in side.collect()}
            for side in recommend_reports.serving_model(spark, sf0001))
    titles = {r["title_id"] for r in read_table(spark, sf0001, "titles").collect()}
    named = spark.read.parquet(f"{scratch}/favourites").orderBy("segment", "rank").collect()
    for segment in range(8):
        own = [W[r["viewer_id"] - 1] for r in rows if r["segment"] == segment]
        means = {i + 1: float(np.mean([w @ h for w in own])) for i, h in H.items() if i + 1 in titles}
        best = sorted(means.values(), reverse=True)[:10]
        assert np.allclose([r["prediction"] for r in named if r["segment"] == segment], best)
        assert all(math.isclose(means[r["title_id"]], r["prediction"], abs_tol=1e-9) for r in named if r["segment"] == segment)
