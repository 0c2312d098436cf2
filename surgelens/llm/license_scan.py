"""Finding licence notices in texts, with DataFrame functions only.

Texts and templates are cut into overlapping windows of eight words, four
words apart, so that each five-word shingle lies in exactly one window.  A
window's MinHash has 32 bands of one row: two windows that share one of their
at most four shingles collide with a probability above 0.98, two that share
half of them above 0.9999.  Windows retrieve templates by band; a template is
reported if the text holds at least 80 % of its shingles, among them all that
end in a version number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.llm.storage import stored

SHINGLE = 5
STEP = 4
BANDS = 32
CONTAINED = 0.8

_GNU = "This work is licensed under the GNU {} License, version {}"
_GNU_PROGRAM = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the "
    "Free Software Foundation"
)
_CC = "This work is licensed under a Creative Commons {} {} License"

# Common licence notices, by SPDX-like name.
NOTICES = {
    "AGPL-3.0": _GNU.format("Affero General Public", 3),
    "AGPL program": _GNU_PROGRAM.format("program", "Affero General Public"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at"
    ),
    "Artistic-2.0": "This program is distributed under the terms of the Artistic License 2.0",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY": _CC.format("Attribution", "4.0 International"),
    "CC-BY-3.0": _CC.format("Attribution", "3.0 Unported"),
    "CC-BY-4.0 short": "Licensed under CC BY 4.0",
    "CC-BY-NC": _CC.format("Attribution-NonCommercial", "4.0 International"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-ND": _CC.format("Attribution-NonCommercial-NoDerivatives", "4.0 International"),
    "CC-BY-NC-SA": _CC.format("Attribution-NonCommercial-ShareAlike", "4.0 International"),
    "CC-BY-ND": _CC.format("Attribution-NoDerivatives", "4.0 International"),
    "CC-BY-SA": _CC.format("Attribution-ShareAlike", "4.0 International"),
    "CC-BY-SA-3.0": _CC.format("Attribution-ShareAlike", "3.0 Unported"),
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Licensed under CC0 1.0 Universal",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "GFDL-1.3": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3"
    ),
    "GPL-2.0": _GNU.format("General Public", 2),
    "GPL-3.0": _GNU.format("General Public", 3),
    "GPL program": _GNU_PROGRAM.format("program", "General Public"),
    "GPL-2.0 program": _GNU_PROGRAM.format("program", "General Public") + "; either version 2 of the License",
    "GPL-3.0 program": _GNU_PROGRAM.format("program", "General Public") + ", either version 3 of the License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-2.1": _GNU.format("Lesser General Public", 2.1),
    "LGPL-3.0": _GNU.format("Lesser General Public", 3),
    "LGPL library": _GNU_PROGRAM.format("library", "Lesser General Public"),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    ),
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}


def _band(shingles: Column, band: int) -> Column:
    """The window's smallest shingle under the band's own hash."""
    return F.xxhash64(F.lit(band), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band)))))


def _windows(hits: DataFrame, *keys: str) -> DataFrame:
    """(keys, band): bands of every window, from ``hits``, an array of
    (at, shingle)."""
    rows = hits.select(*keys, F.explode("hits").alias("hit")).groupBy(*keys, F.floor(F.col("hit.at") / STEP).alias("window"))
    return rows.agg(F.collect_set("hit.shingle").alias("shingles")).select(*keys, F.explode(F.array(*(_band(F.col("shingles"), b) for b in range(BANDS)))).alias("band"))


def _shingled(rows: DataFrame, *keys: str, only: list[int] | None = None) -> DataFrame:
    """(keys, hits): the texts' shingles, or the ones in ``only``, with their
    word positions and whether they end in a number."""

    def shingles(words: Column) -> Column:
        hashed = F.transform(
            F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(
                i.alias("at"),
                F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))).alias("shingle"),
                F.get(words, i + SHINGLE - 1).rlike("^v?[0-9]").alias("version"),
            ),
        )
        return hashed if only is None else F.filter(hashed, lambda h: h["shingle"].isin(only))

    words = F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != "")
    # The outer transform names the words, so that they are split only once.
    return rows.where("text IS NOT NULL").select(*keys, F.get(F.transform(F.array(words), shingles), F.lit(0)).alias("hits"))


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, license, contained, first_word): notices found in each text.

    ``contained`` is the share of the notice's shingles that the text holds,
    ``first_word`` the word at which the first of them starts.  Case and
    punctuation do not matter, version numbers do.  NULL texts and texts without
    a notice give no row; repeated documents give one row for each notice, as do
    texts that hold several and all texts without a doc_id together.  Notices
    need five words or more.

    Shingles that no notice has cannot bring a window and a notice together,
    so they are dropped before windows are formed.
    """
    spark = docs.sparkSession
    notices = notices or NOTICES
    if short := [n for n, text in notices.items() if len(re.findall("[a-z0-9]+", text.lower())) < SHINGLE]:
        raise ValueError(f"notices of under {SHINGLE} words: {short}")
    templates = _shingled(spark.createDataFrame(list(notices.items()), "license string, text string"), "license")
    known = sorted({hit.shingle for row in templates.collect() for hit in row.hits})
    hits = stored(_shingled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", only=known), "notices").where(F.size("hits") > 0)
    retrieved = _windows(hits, "doc_id").join(F.broadcast(_windows(templates, "license")), "band").select(F.col("doc_id").alias("_id"), "license").distinct()
    known_of = F.array_distinct("hits.shingle").alias("notice"), F.filter("hits", lambda h: h["version"])["shingle"].alias("versions")
    shared = F.filter("hits", lambda h: F.array_contains("notice", h["shingle"]))
    found = hits.join(retrieved, F.col("doc_id").eqNullSafe(F.col("_id"))).join(F.broadcast(templates.select("license", *known_of)), "license")
    return (
        found.select("doc_id", "license", "notice", "versions", shared.alias("shared"))
        .where(F.size(F.array_except("versions", "shared.shingle")) == 0)
        .select("doc_id", "license", (F.size(F.array_distinct("shared.shingle")) / F.size("notice")).alias("contained"), F.array_min("shared.at").alias("first_word"))
        .where(F.col("contained") >= CONTAINED)
        .groupBy("doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
    )
