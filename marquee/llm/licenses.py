"""Finding license notices in documents.

Templates are found with MinHash over overlapping windows of text. A window is twice as long as a
template and the next one starts a template's length further on, so every notice lies in one window
whole. Each band is a single minimum. A window that holds four fifths of a template's shingles
has a Jaccard similarity of at least 0.36 with it; with 32 bands, one in a million of them is
missed. Windows that share a band are then compared with the template exactly.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import packed, unpacked
from marquee.llm.words import NOT_ALPHANUMERIC, ascii_lower, words

SHINGLE = 5
BANDS = 32
CONTAINMENT = 0.8

# Wording of common notices, by the license's short name.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License",
            "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies",
            "Licensed under the ISC License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0",
                "made available under the terms of the Eclipse Public License v2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to",
                "Licensed under CC0 1.0"],
    "CC-BY-3.0": ["Licensed under CC BY 3.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}
# The GNU licenses share their wording; the first name of each is for notices without a version.
for _name, _title, _versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                 ("AGPL", "Affero General", ("3",))):
    TEMPLATES[_name] = [f"This work is licensed under the GNU {_title} Public License"]
    for _version in _versions:
        TEMPLATES[f"{_name}-{_version if '.' in _version else _version + '.0'}"] = [
            f"This work is licensed under the GNU {_title} Public License, version {_version}",
            f"it under the terms of the GNU {_title} Public License as published by the Free "
            f"Software Foundation, either version {_version} of the License"]


def shingles(said: Column, length: Column) -> Column:
    """A hash for each run of ``SHINGLE`` words; fewer words are one run, none have none."""
    last = F.greatest(length - SHINGLE, F.lit(0))
    return F.when(length > 0, F.transform(F.sequence(F.lit(1), last + 1),
                                          lambda i: F.xxhash64(F.slice(said, i, SHINGLE)))
                  ).otherwise(F.array().cast("array<long>"))


def hash_function(band: int):
    return lambda shingle: F.xxhash64(shingle, F.lit(band))


def minima(hashes: Column) -> Column:
    """For each band, the smallest value of its hash function over the shingles."""
    return F.array(*[F.array_min(F.transform(hashes, hash_function(k))) for k in range(BANDS)])


TEMPLATE = "license string, h array<bigint>, minima array<bigint>, least array<bigint>, rivals array<array<bigint>>"


def _prepared(spark, templates: dict[str, list[str]]) -> list[dict]:
    """Each template as in ``TEMPLATE``; as small as the templates.

    ``minima`` are the bands, ``least`` the shingles that they come from, and ``rivals`` the shingles of
    templates of other licenses that share some with it.
    """
    texts = [(name, text) for name, several in templates.items() for text in several]
    if not texts:
        return []
    said = words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC)
    rows = (spark.createDataFrame(texts, "license string, text string").withColumn("said", said)
            .withColumn("h", F.array_distinct(shingles(F.col("said"), F.size("said"))))
            .where(F.size("h") > 0)
            .withColumn("minima", minima(F.col("h"))))
    least = F.filter("h", lambda h: F.exists(F.array(*[hash_function(k)(h) for k in range(BANDS)]),
                                             lambda value: F.array_contains("minima", value)))
    known = [r.asDict() for r in rows.withColumn("least", least).drop("text", "said").collect()]
    holders = defaultdict(set)
    for i, t in enumerate(known):
        for shingle in t["h"]:
            holders[shingle].add(i)
    for t in known:
        sharing = sorted(set().union(*[holders[shingle] for shingle in t["h"]]))
        t["rivals"] = [known[i]["h"] for i in sharing if known[i]["license"] != t["license"]]
    return known


def _constant(value, schema: str) -> Column:
    """``value`` as one constant of the plan, however large it is; Spark reads the text once, when it plans."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """All rows of ``docs`` with ``licenses``, the sorted names of the licenses they give notice of.

    A notice is found if a window of the text holds at least the share ``containment`` of the
    template's different five-word shingles. Where templates of several licenses share wording, only
    the one found most completely counts, and of equally complete ones the longest. Case and punctuation
    do not count. Null and empty texts have no license. ``licenses`` replaces an input column of that name.
    The job has no shuffle, and its plan is the same for any number of templates.
    """
    known = _prepared(docs.sparkSession, TEMPLATES if templates is None else templates)
    table = _constant(known, f"array<struct<{TEMPLATE.replace(' ', ':').replace(',:', ',')}>>")
    least = _constant(sorted({v for t in known for v in t["least"]}), "array<bigint>")
    said = words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC)
    # A window can share a band only if it holds a shingle that is minimal in the template.
    rows = (packed(docs, text=F.col(text)).withColumn("said", said)
            .withColumn("h", shingles(F.col("said"), F.size("said")))
            .withColumn("minimal", F.array_intersect("h", least)))

    def held(part: Column, template: Column) -> Column:
        n = F.size(F.array_intersect(part, template))
        return F.struct((n / F.size(template)).alias("share"), n.alias("n"))

    def given(t: Column) -> Column:
        size = F.size(t["h"])
        # A window may cut off what its template can miss, which may be what a rival has.
        margin = F.floor((1 - containment) * size).cast("int") + SHINGLE

        def similar(i: Column) -> Column:
            return F.exists(F.zip_with(minima(F.slice("h", i, 2 * size)), t["minima"], lambda a, b: a == b),
                            lambda same: same)

        def best(i: Column) -> Column:
            first = F.greatest(i - margin, F.lit(1))
            around = F.slice("h", first, i + 2 * size + margin - first)
            enough = F.size(F.array_intersect(F.slice("h", i, 2 * size), t["h"])) >= containment * size
            return enough & F.forall(t["rivals"], lambda r: held(around, r) <= held(around, t["h"]))

        return F.exists(F.sequence(F.lit(1), F.size("h"), size), lambda i: similar(i) & best(i))

    found = F.filter(table, lambda t: F.arrays_overlap("minimal", t["least"]) & given(t))
    names = F.array_sort(F.array_distinct(F.transform(found, lambda t: t["license"])))
    return unpacked(rows, docs.columns, licenses=F.when(F.size("minimal") > 0, names).otherwise(
        F.array().cast("array<string>")))
