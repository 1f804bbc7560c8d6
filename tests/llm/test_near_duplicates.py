"""Near-duplicate groups against a plain comparison of all pairs."""

import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.sources.tables import read_table
from llm.keyed_joins import with_hash_near
from llm.near_duplicates import (drop_near_duplicates, near_duplicate_groups, near_duplicate_rate_by_source, shingle_sets,
                                 signatures)


def plain_groups(rows, percent, width=5):
    """(doc_id, n_shingles, component_id, kept) by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        windows = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}
        sets.append(windows if words else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if not sets[i] or not sets[j] or group[i] == group[j]:
            continue
        both = len(sets[i] & sets[j])
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((d, len(s), least.get(g), d == least.get(g))
                   for (d, _), s, g in zip(rows, sets, group)), key=str)


def found_groups(df, percent=80):
    return sorted(map(tuple, near_duplicate_groups(df, percent).select(
        "doc_id", "n_shingles", "component_id", "kept").collect()), key=str)


@pytest.mark.parametrize("percent", [80, 85])
def test_same_groups_as_all_pairs_on_documents(spark, sf0001, percent):
    documents = read_table(spark, sf0001, "documents")
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert found_groups(documents, percent) == plain_groups(rows, percent)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One\vTWO"), (6, "two one"),
            (7, long_text), (8, long_text + " end"), (9, "É é"), (10, "é é"), (None, "one two"),
            (None, "alone in the world of words"), (4, "one two"), (4, "another text of this id"),
            (11, "a" * 70 + "b"), (12, "a" * 6 + "b" + "a" * 64)]
    df = spark.createDataFrame([(d, t, 0, b"") for d, t in rows],
                               "doc_id long, text string, n_shingles int, set_id binary")
    assert found_groups(df) == plain_groups(rows, 80)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", None), (1, "A b c d e f", None), (2, None, "x"),
            (2, None, "x"), (None, "a b c d e f", "x"), (None, "alone", "x"), (4, "", "x"), (1, "other text", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [rows[1], rows[3], rows[6], rows[7], rows[8]], key=str)


def test_chain_of_edits_is_one_group_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("llm.near_duplicates.TILE_SHINGLES", 1500)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):
        words[(i * 7) % 120] = f"edit{i}"
        rows.append((100 - i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(df) == plain_groups(rows, 80)


def test_empty_table(spark):
    assert found_groups(spark.createDataFrame([], "doc_id long, text string")) == []


def test_signatures_estimate_the_similarity():
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base[i * 3:i * 3 + 200]).encode() for i in range(40)]
    sets = shingle_sets(texts)
    rows = signatures(sets)
    errors = []
    for i, j in combinations(range(40), 2):
        both = len(np.intersect1d(sets[i], sets[j]))
        errors.append((rows[i] == rows[j]).mean() - both / (len(sets[i]) + len(sets[j]) - both))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_filter_lets_all_wanted_rows_and_few_others_through(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") > 0, F.xxhash64("id")).alias("hash"))
    near = with_hash_near(rows, rows.where("id % 20 = 1").select("hash"), "hash")
    found = {r.id for r in near.collect()}
    assert found >= set(range(1, 40_000, 20)) and len(found) < 2000 + 38_000 / 10
    assert with_hash_near(rows, rows.select("hash").limit(0), "hash").count() == 0


def test_rate_by_source(spark, sf0001):
    rows = read_table(spark, sf0001, "documents").select("doc_id", "text", "source").collect()
    # The text's words as the report sees them: everything else becomes a space.
    bare = [(r.doc_id, r.text and "".join(c if unicodedata.category(c)[0] in "LM" or c.isdecimal() else " " for c in r.text.lower()))
            for r in rows]
    source_of = {r.doc_id: r.source for r in rows}
    dropped = lambda percent: Counter(source_of[doc_id] for doc_id, *_, kept in plain_groups(bare, percent) if not kept)
    most, least, total = dropped(75), dropped(85), Counter(r.source for r in rows)
    found = {r.source: r for r in near_duplicate_rate_by_source(spark, sf0001).collect()}
    assert found.keys() == total.keys() and sum(most.values())
    for source, r in found.items():
        assert r.n_documents == total[source] and r.drop_rate == r.n_dropped / r.n_documents
        assert least[source] <= r.n_dropped <= most[source]
