"""Quality rules against plain counts."""

import re
from collections import Counter

from factorframe.sources.tables import read_table
from llm.quality_rules import apply_rules, measure, quality_of_documents

FIELDS = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def plain_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


ODD = [None, "", " \n\t\n", "a", "a a a", "a a a a", "a b c a b c", "x\nx \nx\n\nx", "#*$%&|<>é&",
       "a b c d\na b c d\v" * 20, " \x85  word two ", "a b c x a b c y b c y " * 3,
       "w " * 60_000, " ".join(map(str, range(60_000)))]


def test_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
        found = quality_of_documents(spark, folder).select(*FIELDS).collect()
        assert sorted(map(tuple, found), key=str) == sorted((plain_counts(*r) for r in rows), key=str)


def test_odd_rows(spark):
    df = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(ODD)] * 2,
                               "doc_id long, text string, source string, words string")
    found = measure(df).select(*FIELDS).collect()
    assert sorted(map(tuple, found)) == sorted([plain_counts(i, t) for i, t in enumerate(ODD)] * 2)
    assert measure(df.limit(0)).count() == 0 and apply_rules(df.limit(0)).count() == 0


def prose(seed, n=60):
    """Words of letters only, since digits don't tell lines apart."""
    return " ".join(f"w{seed}x{i}" for i in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))


def test_shared_lines_go_and_copies_stay(spark):
    notice = "All 3 rights  reserved by the owners of this site " + prose("n", 30)
    rows = [(i, f"{prose(i)}\n{notice.replace('3', str(i))}", "a") for i in range(40)]
    rows += [(100 + i, f"{prose(i, 15)}\n{notice}\n{notice}", "a") for i in range(5)]
    article = [prose(f"art{k}", 12) for k in range(10)]
    rows += [(200 + i, "\n".join(article), "a") for i in range(60)]
    rows += [(300 + i, "\n".join(article[:i % 10] + ["edit " + prose(i, 3)] + article[i % 10 + 1:]), "a") for i in range(60)]
    rows += [(400, f"{prose(400)}\n{notice}", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in apply_rules(df).collect()}
    assert texts == {i: t.split("\n")[0] if i < 40 else t for i, t, _ in rows if not 100 <= i < 105}
    assert apply_rules(df).columns == df.columns


def test_shared_lines_that_occur_together_all_go(spark):
    menu = [prose(f"menu{k}", 12) for k in range(3)]
    rows = [(i, "\n".join(menu[:2] + [prose(f"own{i}k{k}", 12) for k in range(n_own)] + menu[2:]), host)
            for host, n_own, ids in (("a", 5, range(300)), ("b", 2, range(300, 600))) for i in ids]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in apply_rules(df).collect()}
    assert texts == {i: "\n".join(t.split("\n")[2:-1]) for i, t, host in rows if host == "a"}


def test_ordinary_lines_stay_on_large_hosts(spark):
    rows = [(i, "\n".join([prose(i), "Thank you." if i % 20 == 0 else prose(f"end{i}", 2), "Home About Contact"]), "a")
            for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in apply_rules(df).collect()}
    assert texts == {i: t.rsplit("\n", 1)[0] for i, t, _ in rows}


def test_long_shared_lines_go_from_large_hosts(spark):
    menu = prose("menu", 30)
    rows = [(i, f"{menu}\n{prose(i)}" if i % 12 == 0 else prose(i), "a") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in apply_rules(df).collect()} == {i: t.removeprefix(f"{menu}\n") for i, t, _ in rows}
