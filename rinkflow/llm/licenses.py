"""License notices found in documents by MinHash bands over text windows.

Texts and license templates are cut into five-word shingles, and these into
overlapping windows of four. A window has one minimum per band; a document
window that shares a minimum with a template window proposes the template, and
the share of the template's shingles found in the document decides.

A template of one shingle lies in two windows, each with a similarity of at
least 1/4 to it; with 12 bands of one row the chance that no band agrees is
(3/4)^24, one in a thousand. Longer templates share whole windows.

A template of fewer than five words is one shingle of its own length, looked up
among the document's shingles of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW = 4
STEP = 2
CONTAINMENT = 0.9

# License notices: short wordings, then file headers and the fixed parts of full texts.
# GPL headers begin with "This program", "This library" and others, so their templates
# start after it.
TEMPLATES: dict[str, str] = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "proprietary": "All rights reserved.",
    "proprietary-copying": "Unauthorized copying of this file, via any medium is strictly prohibited",
    "GPL-3.0-header": "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                      "either version 3 of the License",
    "GPL-2.0-header": "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                      "either version 2 of the License",
    "GPL-2.0-only-header": "under the terms of the GNU General Public License version 2 as published by the "
                           "Free Software Foundation",
    "LGPL-3.0-header": "under the terms of the GNU Lesser General Public License as published by the "
                       "Free Software Foundation, either version 3 of the License",
    "LGPL-2.1-header": "under the terms of the GNU Lesser General Public License as published by the "
                       "Free Software Foundation; either version 2.1 of the License",
    "AGPL-3.0-header": "under the terms of the GNU Affero General Public License as published by the "
                       "Free Software Foundation, either version 3 of the License",
    "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "AGPL-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004",
    "MPL-2.0-text": "Mozilla Public License Version 2.0",
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, "
                          "are permitted provided that the following conditions are met",
    "BSD-3-Clause-endorsement": "may be used to endorse or promote products derived from this software without "
                                "specific prior written permission",
    "ISC-permission": "distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib-permission": "Permission is granted to anyone to use this software for any purpose, including commercial "
                       "applications, and to alter it and redistribute it freely",
    "BSL-1.0": "Boost Software License - Version 1.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "MIT-licensed": "Licensed under the MIT License.",
    "Apache-2.0-name": "Apache License 2.0",
    "EPL-2.0": "Eclipse Public License 2.0",
    "EPL-2.0-text": "Eclipse Public License - v 2.0",
}

# Licenses whose machine-readable tags are found; a tag may go on, as in GPL-2.0-or-later.
TAGGED = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "BSD-2-Clause",
          "BSD-3-Clause", "ISC", "EPL-2.0", "Unlicense", "Zlib", "BSL-1.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")
TEMPLATES |= {f"{name}-tag": f"SPDX-License-Identifier: {name}" for name in TAGGED}

# One random mask per band; the smallest masked hash of a window is its minimum.
BANDS = [(k * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64) - (1 << 63) for k in range(12)]


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Add __words, lower-cased letters or digits, and __shingles, the hashes of all five-word shingles."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    held = texts.withColumn("__words", F.coalesce(words, F.array().cast("array<string>")))
    return held.withColumn("__shingles", _shingles(SHINGLE_WORDS))


def _shingles(size: int) -> Column:
    """Hashes of all runs of `size` words."""
    starts = F.when(F.size("__words") >= size, F.sequence(F.lit(0), F.size("__words") - size)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(size)]))


def _minima(start: Column) -> list[Column]:
    """The minimum of each band over the window of shingles that begins at start."""
    window = [F.get("__shingles", start + k) for k in range(WINDOW)]
    return [F.least(*[item.bitwiseXOR(F.lit(band)) for item in window]) for band in BANDS]


def _window_starts(step: int) -> Column:
    return F.when(F.size("__shingles") > 0,
                  F.sequence(F.lit(0), F.size("__shingles") - 1, F.lit(step))).otherwise(
                      F.array().cast("array<int>"))


def prepared(spark: SparkSession, templates: dict[str, str]) -> list[tuple]:
    """(name, shingles, band minima) of every template with at least five words."""
    texts = spark.createDataFrame(sorted(templates.items()), "name string, text string")
    windows = _with_shingles(texts).withColumn("__starts", _window_starts(1))
    minima = F.array_distinct(F.flatten(F.transform("__starts", lambda s: F.array(*_minima(s)))))
    rows = windows.select("name", F.array_distinct("__shingles").alias("shingles"),
                          minima.alias("minima")).where("size(shingles) > 0").orderBy("name")
    return [tuple(row) for row in rows.collect()]


def _short(spark: SparkSession, templates: dict[str, str]) -> dict[int, dict[int, list[str]]]:
    """Names of the templates under five words, by their number of words and their one shingle."""
    texts = _with_shingles(spark.createDataFrame(sorted(templates.items()), "name string, text string"))
    whole = F.coalesce(*[F.when(F.size("__words") == size, F.get(_shingles(size), F.lit(0)))
                         for size in range(1, SHINGLE_WORDS)])
    found: dict[int, dict[int, list[str]]] = {}
    for name, size, shingle in texts.select("name", F.size("__words"), whole).orderBy("name").collect():
        if shingle is not None:
            found.setdefault(size, {}).setdefault(shingle, []).append(name)
    return found


def with_licenses(documents: DataFrame, templates: dict[str, str] | None = None,
                  containment: float = CONTAINMENT, column: str = "licenses") -> DataFrame:
    """Add an array of (name, containment) of the license notices in the whole text.

    A notice is reported when at least `containment` of its distinct shingles
    occur in the document. The templates (some hundreds at most) become constants
    of the query; one without any word is never found. Null and empty texts have
    none. All other columns stay; an existing column of that name is replaced.
    """
    templates = TEMPLATES if templates is None else templates
    kind = "array<struct<name:string,containment:double>>"
    shingled, found = _with_shingles(documents), [F.array().cast(kind)]
    if known := prepared(documents.sparkSession, templates):
        shingled = _with_long_notices(shingled, known, containment, kind)
        found.append(F.col("__long"))
    for size, names in _short(documents.sparkSession, templates).items():
        notices = F.create_map(*[item for shingle, held in names.items() for item in (
            F.lit(shingle), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(1.0).alias("containment"))
                                      for name in held]))])
        shared = F.array_intersect(_shingles(size), F.array(*map(F.lit, names)))
        found.append(F.flatten(F.transform(shared, lambda shingle: notices[shingle])).cast(kind))
    return shingled.withColumn(column, F.sort_array(F.concat(*found))).drop("__words", "__shingles", "__long")


def _constants(values: list[int]) -> Column:
    """An array of numbers written as one string, which is planned faster than thousands of literals."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _with_long_notices(shingled: DataFrame, known: list[tuple], containment: float, kind: str) -> DataFrame:
    """Add __long: the notices of the templates with at least five words."""
    values = sorted({value for _, _, minima in known for value in minima})
    listed = F.array(*[F.struct(
        F.lit(name).alias("name"), _constants(items).alias("shingles"),
        _constants(minima).alias("minima")) for name, items, minima in known])

    def proposes(start: Column) -> Column:
        return F.exists(F.array(*_minima(start)), lambda minimum: minimum.isin(values))

    # A window can only share a template's minimum if it holds a shingle that gives
    # this minimum, so texts without any such shingle skip their windows.
    givers = _constants(sorted({item for _, items, _ in known for item in items}))
    hits = shingled.withColumn("__hits", F.when(
        F.arrays_overlap("__shingles", givers), F.filter(_window_starts(STEP), proposes)))
    found = hits.withColumn("__minima", F.when(F.size("__hits") > 0, F.flatten(
        F.transform("__hits", lambda start: F.array(*_minima(start))))))
    share = lambda t: F.size(F.array_intersect(t["shingles"], "__shingles")) / F.size(t["shingles"])
    matched = F.filter(
        F.transform(F.filter(listed, lambda t: F.arrays_overlap(t["minima"], "__minima")),
                    lambda t: F.struct(t["name"].alias("name"), share(t).alias("containment"))),
        lambda t: t["containment"] >= containment)
    none = F.array().cast(kind)
    return found.withColumn("__long", F.coalesce(F.when(F.size("__hits") > 0, matched), none)).drop(
        "__hits", "__minima")
