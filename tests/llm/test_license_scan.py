"""Licences of a small tree of files against plain cosines and a walk up the folders."""

import math
import re
from collections import Counter

from factorframe.sources.tables import read_table
from llm.license_scan import LEAST_SCORE, PARAGRAPH_END, RARE_SHARE, TEMPLATES, scan_licenses, versions

APACHE = "Licensed under the Apache License, Version 2.0."
FILES = [
    ("LICENSE", "Released under the MIT License."), ("main.c", "int main;"),
    ("lib/COPYING.txt", f"Terms\n\n{TEMPLATES['GPL-3.0'][4]}\n\nmore"), ("lib/a/b/c.py", "pass"),
    ("lib/a/LICENSE", "no known terms"), ("lib/d.py", f"# {APACHE}\n" + "the version of the work under this\n" * 50),
    ("libx/e.py", None), ("", ""), (None, "text"), (None, APACHE), ("lib/d.py", "x"), ("lib/d.py", "x"),
    ("lib/prose.txt", "the use of this is under a version of the work and to any person in the terms"),
]


def words(text):
    return [t for t in re.split("[^a-z0-9]+", (text or "").lower()) if t]


def plain_best(texts):
    """The best template and its cosine for each text, with every passage compared."""
    frequency = Counter(t for text in texts for t in set(words(text)))
    rarity = lambda t: 1 - math.log(max(RARE_SHARE, frequency[t] / len(texts)))
    vector = lambda text: {t: n * rarity(t) for t, n in Counter(words(text)).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    templates = [(name, vector(n), versions(name, words(n))) for name, notices in TEMPLATES.items() for n in notices]
    result = []
    for text in texts:
        best = (0, None)
        for passage in {*(text or "").split("\n"), *re.split(PARAGRAPH_END, text or "")}:
            if own := vector(passage):
                best = max([best, *((sum(own.get(t, 0) * x for t, x in v.items()) / length(own) / length(v), n)
                                    for n, v, stated in templates if stated <= own.keys())], key=lambda b: (b[0], b[1] or ""))
        result.append(best if best[0] >= LEAST_SCORE else (None, None))
    return result


def test_tree(spark):
    df = spark.createDataFrame([(p, t, i) for i, (p, t) in enumerate(FILES)], "path string, text string, license int")
    rows = scan_licenses(df.withColumnRenamed("license", "n")).orderBy("n").collect()
    for row, (score, name) in zip(rows, plain_best([t for _, t in FILES]), strict=True):
        assert row.own_license == name and (score is None or math.isclose(row.own_score, score))
    assert [r.license for r in rows] == ["MIT", "MIT", "GPL-3.0", "unknown", "unknown", "Apache-2.0", "MIT", "MIT",
                                         None, "Apache-2.0", "GPL-3.0", "GPL-3.0", "GPL-3.0"]
    assert rows[3].licensed_by == "lib/a/LICENSE" and rows[10].licensed_by == "lib/COPYING.txt" and rows[5].licensed_by == "lib/d.py"
    assert scan_licenses(df).count() == len(FILES) and scan_licenses(df.limit(0)).count() == 0


def test_notices_in_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    texts = [r.text for r in documents.orderBy("doc_id").collect()]
    rows = scan_licenses(documents.selectExpr("string(doc_id) path", "doc_id", "text")).orderBy("doc_id").collect()
    assert [r.own_license for r in rows] == [name for _, name in plain_best(texts)]
    assert any(r.own_license for r in rows)


def test_scores_do_not_depend_on_the_number_of_files(spark):
    notices = [(f"{i}.c", text) for i, text in enumerate([f"{APACHE} Frobnicator", TEMPLATES["MIT"][1]])]
    files = spark.createDataFrame(notices + [(f"x{i}", "int main of the file") for i in range(18)], "path string, text string")
    scores = lambda df: {r.path: round(r.own_score, 9) for r in scan_licenses(df).where("own_score > 0").collect()}
    few = scores(files)
    assert set(few) == {"0.c", "1.c"} and scores(files.crossJoin(spark.range(500)).drop("id")) == few
    lone = files.union(spark.range(20_000).selectExpr("concat('y', id)", "'int main of the file'"))
    assert set(scores(lone)) == set(few)


def test_versions_and_close_licences(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    bsd = f"Copyright 2020 A. Nyone\n\n{TEMPLATES['BSD-2-Clause'][1]}:\n\n1. Source code must retain this notice."
    cases = {
        gpl.format(2): "GPL-2.0", gpl.format(3): "GPL-3.0", "// SPDX-License-Identifier: GPL-2.0\nint x;": "GPL-2.0",
        gpl.replace("General", "Lesser General").replace("program", "library").format(2.1): "LGPL-2.1",
        gpl.replace("General", "Affero General").format(3): "AGPL-3.0",
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */": "(MIT OR GPL-2.0)",
        bsd: "BSD-2-Clause", f"{bsd}\n\n3. {TEMPLATES['BSD-3-Clause'][2]}": "BSD-3-Clause",
        TEMPLATES["ISC"][1]: "ISC", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "CC0 1.0 Universal": "CC0-1.0", "Licensed under GPLv2": "GPL-2.0", "Licensed under the GPLv3.": "GPL-3.0",
    }
    files = spark.createDataFrame([(f"{i}.c", text) for i, text in enumerate(cases)], "path string, text string")
    files = files.union(spark.range(2000).selectExpr("concat('x', id)", "'int main of the file'"))
    found = {r.path: r.own_license for r in scan_licenses(files).where("own_license is not null").collect()}
    assert found == {f"{i}.c": name for i, name in enumerate(cases.values())}


def test_headers_inside_comments(spark):
    conditions, rest = (re.sub(r"\s+", " ", TEMPLATES[name][1 + i]) for i, name in enumerate(("BSD-2-Clause", "BSD-3-Clause")))
    clauses = ["1. Redistributions of source code must retain the above copyright notice.",
               "2. Redistributions in binary form must reproduce the above copyright notice.", f"3. {rest}"]
    wrap = lambda text: re.findall(r".{1,70}(?: |$)", text)
    files = []
    for first, mark, last in (("#", "#", "#"), ("//", "//", "//"), ("/*", " *", " */"), ("", "", "")):
        for between in ([], [""]):
            for kept, name in ((3, "BSD-3-Clause"), (2, "BSD-2-Clause")):
                lines = [*wrap(f"{conditions}:"), ""]
                for clause in clauses[:kept]:
                    lines += wrap(clause) + between
                text = "\n".join([first, *(f"{mark} {line}".rstrip() for line in lines), last, "import os"])
                files.append((f"f{len(files)}.py", text, name))
    df = spark.createDataFrame(files, "path string, text string, expected string")
    assert [r.asDict() for r in scan_licenses(df).where("own_license is distinct from expected").collect()] == []
