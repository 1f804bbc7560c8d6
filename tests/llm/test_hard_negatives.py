"""Hard negatives against a plain ranking of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.hard_negatives import SEGMENTS, mine_hard_negatives, segment_summary


def plain_negatives(rows, is_anchor, n_positives=5, n_negatives=3, least=50, most=95):
    """The mined rows of [(vec_id, embedding, label)], each anchor ranked against every row."""
    known = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, label) or vector is None or any(x is None or not abs(x) < 2**20 for x in vector):
            continue
        own = (label, np.array([math.floor(256 * x) for x in vector], "<i4").tobytes())
        known[vec_id] = min(own, known.get(vec_id, own))
    width = max((len(v) for _, v in known.values()), default=0)
    vectors = {i: np.frombuffer(v.ljust(width, b"\0"), "<i4").astype(object) for i, (_, v) in known.items()}
    found = set()
    for anchor in filter(is_anchor, known):
        others = sorted((-int(vectors[anchor] @ vectors[i] if width else 0), i) for i in known if i != anchor)
        positives = [(i, -s) for s, i in others if known[i][0] == known[anchor][0]][:n_positives]
        for positive, score in positives:
            near = [(i, -s) for s, i in others if known[i][0] != known[anchor][0]
                    and least * score <= -100 * s <= most * score][:n_negatives]
            found |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(near, 1)}
    return found


def mined(df, *args):
    rows = [tuple(r) for r in mine_hard_negatives(df, *args).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_same_as_ranking_all_rows(spark, monkeypatch, spread):
    """With little spread around a few centres, the bounds rule out most rows; with much, none."""
    monkeypatch.setattr("llm.hard_negatives.ROWS_PER_BLOCK", 150)
    monkeypatch.setattr("llm.hard_negatives.ANCHORS_PER_BLOCK", 20)
    draw = np.random.default_rng(3)
    centres = np.repeat(draw.normal(size=(6, 5)), 4, axis=1)
    vectors = (centres[draw.integers(6, size=500)] + spread * draw.normal(size=(500, 20))).astype(np.float32)
    rows = [(i, v, int(label), None) for i, (v, label) in enumerate(zip(vectors.tolist(), draw.integers(4, size=500)))]
    found = mined(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0)
    assert found and found == plain_negatives([r[:3] for r in rows], lambda i: i % 9 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (0, [0.5, 1.0], 2), (1, [1.0, 1.9], 1), (2, [0.9, 1.5, 7.0], 2),
            (3, [0.9, 1.5], 2), (4, None, 1), (5, [1.0, None], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 2),
            (8, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (9, [], 1), (10, [], 3), (11, [-1.0, -2.0], 1),
            (12, [1e6, 1e6], 1), (13, [9e5, 3e5], 2), (14, [2e6, 1.0], 2), (12, [1e6, 1e6], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert mined(df, F.lit(True)) == plain_negatives(rows, lambda i: True)
    assert mined(df.limit(0), F.lit(True)) == set()


def test_segments_bound_the_inner_product():
    draw = np.random.default_rng(4)
    vectors = draw.integers(-300, 300, size=(80, 37)).astype(np.float64)
    exact = vectors @ vectors.T
    gaps = []
    for size in SEGMENTS:
        summary = segment_summary(vectors, size)
        signs = np.tile([1, -1], summary.shape[1] // 2)
        least, most = (summary * signs) @ summary.T, summary @ summary.T
        assert (least <= exact + 1e-6).all() and (exact <= most + 1e-6).all()
        gaps.append((most - least).mean())
    assert gaps[1] < gaps[0]
