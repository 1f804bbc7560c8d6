"""Language model scores against plain counts, and against the base model on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from factorframe.sources.tables import read_table
from llm import language_model
from llm.language_model import from_planes, learn_weights, planes, score_texts


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def plain_scores(rows):
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score) for each row."""
    fold = lambda doc_id: zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 7
    counts = Counter(t for i, text in rows if fold(i) != 2 for t in tokens_of(text))
    total, types = sum(counts.values()), len(counts)
    result = []
    for doc_id, text in rows:
        own = tokens_of(text)
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        result.append((doc_id, fold(doc_id) == 2, len(own), sum(t in counts for t in own), total, base))
    return sorted(result, key=str)


def check(df):
    found = sorted((tuple(r)[:6] for r in score_texts(df).collect()), key=str)
    expected = plain_scores([tuple(r) for r in df.select("doc_id", "text").collect()])
    assert [f[:5] for f in found] == [e[:5] for e in expected]
    assert np.allclose([f[5] for f in found], [e[5] for e in expected], rtol=1e-9)


@pytest.mark.parametrize("block_chars", [12_000_000, 200_000])
def test_base_scores(spark, sf001, monkeypatch, block_chars):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block_chars)
    check(read_table(spark, sf001, "documents"))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a A a"), (3, "a A a"), (None, "b"), (4, "x" * 100_000), (5, "w " * 100_000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, block int")
    check(df)
    check(df.where("doc_id = 4"))
    assert score_texts(df.limit(0)).count() == 0


def test_model_beats_the_base_on_held_out_texts(spark):
    """Made-up sentences in which the next word mostly follows from the one before."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        word, words = 0, []
        for _ in range(60):
            word = (word * 3 + rng.integers(0, 2)) % 200 if rng.random() < 0.9 else rng.integers(0, 1000)
            words.append(f"w{word}")
        rows.append((i, " ".join(words)))
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").toPandas()
    assert scores.score.sum() > 0.8 * scores.base_score.sum() and (scores.score < 0).all()


def test_probabilities_add_up_to_one():
    """Over all known words and the unknown one, after any context."""
    counts = np.array([5.0, 3.0, 2.0, 0.0])
    pairs = np.array([2.0, 1.0, 0.0, 0.0])
    shares = language_model.estimates(counts, np.full(4, 3.0), pairs, counts.sum(), 3)
    weights = learn_weights(np.array([2, 2]), shares[:, :2], np.array([4.0, 1.0]))
    assert np.isclose((weights[2][:, None] * shares).sum(), 1)


def test_planes():
    values = np.array([0, 1, 2**40, 2**64 - 1], np.uint64)
    assert (from_planes(planes(values), np.uint64) == values).all() and len(from_planes(b"", np.uint64)) == 0
