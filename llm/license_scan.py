"""Licences of files: cosine similarity to templates, then inheritance from folders above.

Everything runs in DataFrame functions. Each line and each paragraph of a file is a sparse
TF-IDF vector, compared with those of known licence notices. An SPDX tag names its licence
itself. A file without a notice of its own has the licence of the nearest folder above it
that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.components import stored

#: Cosine from which a notice counts as one of a template.
LEAST_SCORE = 0.7
#: Words in a smaller share of the files all weigh the same.
RARE_SHARE = 0.01
#: Names of files that hold for their whole folder.
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
#: Those of them that hold terms even if these aren't known; "license_check.py" may be a program.
TERMS_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)(-[^/.]*)?[0-9.]*(\.(txt|md|rst|html?|lesser|lib))?$"
#: The licence of a folder whose terms aren't known.
UNKNOWN = "unknown"
#: Where a paragraph ends: at lines without a letter or digit, such as a bare comment mark, and before numbered clauses.
PARAGRAPH_END = r"\n[^0-9A-Za-z]*\n|\n(?=[^0-9A-Za-z\n]*[0-9]{1,2}[.)][ \t])"
#: A licence expression after its tag.
SPDX_TAG = "SPDX-License-Identifier:"
_SPDX = SPDX_TAG + r"[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"



def _gnu(name: str, short: str, version: str, date: str, kind: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"Licensed under the GNU {short} v{version}.",
        f"Licensed under the {short}v{version}.",
        f"GNU {name} Version {version}, {date}",
        f"""This {kind} is free software: you can redistribute it and/or modify it under the terms of
        the GNU {name} as published by the Free Software Foundation, either version
        {version} of the License, or (at your option) any later version.""",
    ]


def _creative_commons() -> dict[str, list[str]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{short}-{version}": [
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
        f"Creative Commons {name} {version} {scope} Public License",
    ] for short, name in kinds.items() for version, scope in (
        ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))}


#: Usual notices of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ],
    "ISC": [
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "0BSD": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted."""],
    "Zlib": [
        "Released under the zlib License.",
        """This software is provided 'as-is', without any express or implied warranty. In no event will
        the authors be held liable for any damages arising from the use of this software.""",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.",
                "Boost Software License - Version 1.0 - August 17th, 2003"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Released under the Unlicense."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "Creative Commons Legal Code CC0 1.0 Universal",
        """To the extent possible under law, the author has dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide.""",
    ],
    # Without a version, any that was ever published may be chosen.
    "GPL-1.0-or-later": ["This work is licensed under the GNU General Public License."],
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "June 1991", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007"),
    "MPL-1.1": ["""The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License."""],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ],
    **{f"EPL-{version}": [f"Eclipse Public License - v {version}", f"""This program and the accompanying materials are
        made available under the terms of the Eclipse Public License v{version}"""] for version in ("1.0", "2.0")},
    **_creative_commons(),
}
#: Licences whose text is part of another one's, which then holds.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}

_BETWEEN = "[^a-z0-9]+"


def terms(text: Column) -> Column:
    """The lower-case words and numbers of a text."""
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def _notices() -> list[tuple[str, Counter]]:
    return [(name, Counter(t for t in re.split(_BETWEEN, text.lower()) if t))
            for name, texts in TEMPLATES.items() for text in texts]


def versions(name: str, notice: Counter) -> set[str]:
    """The terms of a notice that state its licence's version, such as "3", "v3" or "gplv3"."""
    number = re.search(r"-(\d+)\.(\d+)$", name)
    return {t for t in notice if number and (re.fullmatch(f"[a-z]*{number[1]}", t) or t == number[2] != "0")}


def _folder(path: Column) -> Column:
    """The part of a path before its last slash; empty for a file at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """Add the licence of every file, from its own notice or from a folder above.

    ``files`` has ``path`` and ``text``; all other columns stay, the text goes. New columns
    (replacing any of these names): ``own_license`` and ``own_score``, the first SPDX tag's expression
    and 1, or else the best template and its cosine if that reaches LEAST_SCORE and the passage
    states the template's version; ``license``, which is the own one or else that of the nearest
    folder with a licence file, UNKNOWN if its terms aren't known; and ``licensed_by``, the path of the deciding file.

    All are null if nothing is found; a null path inherits nothing. Of several licence files in a
    folder, the best score decides, then the path. Each row counts on its own, repeated ones too.

    A word's weight follows from the share of files that have it, with a floor at RARE_SHARE, so a
    notice scores the same among any number of files, also with a name or year in it.
    """
    notices = _notices()
    vocabulary = sorted(set().union(*(n for _, n in notices)))
    words = terms(F.coalesce("text", F.lit("")))

    # Only words above the floor are kept: at most 1 / RARE_SHARE times those of an average file.
    n_files = files.count()
    common = stored(files.select(F.explode(F.array_distinct(words)).alias("term")).groupBy("term").count()
                    .where(F.col("count") > RARE_SHARE * n_files)
                    .select("term", (1 - F.log(F.col("count") / n_files)).alias("rarity")), "common-words")
    unseen = 1 - math.log(RARE_SHARE)
    rarity = dict.fromkeys(vocabulary, unseen) | dict(common.where(F.col("term").isin(vocabulary)).collect())
    weights, deciding = [], set()
    for i, (name, counts) in enumerate(notices):
        length = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in counts.items()))
        own = [(n * rarity[t] / length, t) for t, n in sorted(counts.items(), key=lambda c: rarity[c[0]])]
        stated = versions(name, counts)
        weights += [(i, name, len(stated), t, w, int(t in stated)) for w, t in own]
        # Common terms that together can't reach the score decide nothing, so a text needs another.
        total = 0.0
        for w, t in own:
            total += w * w
            if total >= LEAST_SCORE ** 2:
                deciding.add(t)

    spark = files.sparkSession
    weights = F.broadcast(spark.createDataFrame(weights, "notice int, name string, n_versions int, term string, weight double, is_version int"))
    passages = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", PARAGRAPH_END)))
    deciding = F.array(*map(F.lit, sorted(deciding)))
    is_candidate = F.arrays_overlap(words, deciding)
    passages = F.filter(passages, lambda passage: F.arrays_overlap(terms(passage), deciding))
    # "-only" and "-or-later" say which versions hold besides the named one.
    tag = F.when(F.contains("text", F.lit(SPDX_TAG)), F.nullif(F.regexp_replace(
        F.regexp_extract("text", _SPDX, 1), r"(?<=[0-9])(-only|-or-later|\+)", ""), F.lit("")))
    rows = stored(
        files.withColumns({"_passages": F.when(is_candidate, passages), "_tag": tag, "_row": F.monotonically_increasing_id()})
        .drop("text", "own_license", "own_score", "license", "licensed_by"), "license-candidates")

    tf = (rows.select("_row", F.posexplode("_passages").alias("passage", "text"))
          .select("_row", "passage", F.explode(terms(F.col("text"))).alias("term"))
          .groupBy("_row", "passage", "term").count()
          .join(common, "term", "left")
          .withColumn("value", F.col("count") * F.coalesce("rarity", F.lit(unseen))))
    lengths = tf.groupBy("_row", "passage").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    scores = (tf.join(weights, "term").groupBy("_row", "passage", "notice", "name", "n_versions")
              .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"), F.sum("is_version").alias("stated"))
              .where("stated = n_versions")
              .join(lengths, ["_row", "passage"])
              .select("_row", F.struct((F.col("dot") / F.col("length")).alias("score"), "name").alias("best"))
              .where(F.col("best.score") >= LEAST_SCORE)
              .groupBy("_row").agg(F.max("best").alias("best"), F.collect_set("best.name").alias("names")))
    name = F.col("best.name")
    for part, whole in EXTENDED.items():
        name = F.when((name == part) & F.array_contains("names", whole), whole).otherwise(name)
    rows = stored(rows.drop("_passages").join(scores, "_row", "left")
                  .withColumns({"own_license": F.coalesce("_tag", name),
                                "own_score": F.when(F.col("_tag").isNotNull(), 1.0).otherwise(F.col("best.score"))})
                  .drop("best", "names", "_tag"), "licenses")

    folders = (rows.where(F.col("path").rlike(TERMS_FILE)
                          | F.col("own_license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
               .groupBy(_folder(F.col("path")).alias("folder"))
               .agg(F.min(F.struct((-F.coalesce("own_score", F.lit(0.0))).alias("order"), F.col("path").alias("from_path"),
                                   F.coalesce("own_license", F.lit(UNKNOWN)).alias("name"))).alias("found")))
    # A file's folders, nearest first in order of length: "a/b" and "a" and "" for "a/b/file".
    parts = F.split(_folder(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (rows.where("own_license is null and path is not null")
                 .select("_row", F.explode(F.array_distinct(above)).alias("folder"))
                 .join(folders, "folder")
                 .groupBy("_row").agg(F.max_by("found", F.length("folder")).alias("found")))
    return rows.join(inherited, "_row", "left").withColumns({
        "license": F.coalesce("own_license", "found.name"),
        "licensed_by": F.when(F.col("own_license").isNotNull(), F.col("path")).otherwise(F.col("found.from_path")),
    }).drop("_row", "found")
