"""Licences of files, from their own notices or from the nearest directory above.

What a file says about licensing is compared with known notices by the cosine of sparse
TF-IDF vectors, line by line and paragraph by paragraph, as notices wrap over several lines.
A notice that names a version only matches text that names the same one.  An SPDX tag counts
as it stands.  A file without a notice inherits from the closest licence file above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyproof.session import checkpoint_root

_GPL = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
#: SPDX identifiers and usual notices: titles, opening paragraphs and headers.  A file must hold all texts of an entry.
NOTICES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "The MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD, "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                           "or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    *((f"GPL-{v}.0", f"This work is licensed under the GNU General Public License, version {v}") for v in (1, 2, 3)),
    *((f"GPL-{v}.0", _GPL.format("This program", "General Public License", v)) for v in (1, 2, 3)),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    *((f"LGPL-{v}", f"Licensed under the GNU Lesser General Public License, version {v}") for v in ("2.1", "3.0")),
    *((f"LGPL-{v}", _GPL.format("This library", "Lesser General Public License", v)) for v in ("2.1", "3.0")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _GPL.format("This program", "Affero General Public License", 3)),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC")),
    ("LicenseRef-proprietary", "All rights reserved"),
]

_CUE = r"(?i)licen[cs]e|copyright|rights reserved|public domain|permission is hereby|redistribut|endorse|without fee|spdx|\bcc0\b"
_PARAGRAPH = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?: (?:OR|AND|WITH) [\w.+-]+)*)"
#: Also one of several in a folder, such as LICENSE-MIT or LICENSE-2.txt.
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+|-[a-z0-9]+(\.(txt|md|rst))?)?$"


def _normal(text: Column) -> Column:
    """Lower-cased, with every number of a version after the word ``version``, and 2 for 2.0."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"v(?:ersion|\.)?\s*(?=[0-9])", " version "),
                            r"(?<=[0-9])(?:\.0)+(?![.0-9]*[0-9])", "")


def _terms(text: Column) -> Column:
    return F.filter(F.transform(F.split(_normal(text), r"[^a-z0-9.]+"), lambda t: F.trim(t, F.lit("."))), lambda t: t != "")


def _versions(text: Column) -> Column:
    return F.regexp_extract_all(_normal(text), F.lit(r"(?<=version )[0-9]+(?:\.[0-9]+)*|[0-9]+(?:\.[0-9]+)+|(?<=cc0 |by |sa |nc )[0-9]+"), 0)


def _key(text: str = "text") -> Column:
    """Texts travel by this digest, as a paragraph may be long."""
    return F.unhex(F.md5(text)).alias("key")


def match_notices(texts: DataFrame, notices: list[tuple[str, ...]] = NOTICES, threshold: float = 0.6) -> DataFrame:
    """Notices that each distinct ``text`` matches: its ``key``, ``notice`` (the number), ``part`` and ``score``."""
    known = texts.sparkSession.createDataFrame(
        [(n, k, text) for n, (_, *parts) in enumerate(notices) for k, text in enumerate(parts)], "notice int, part int, text string")
    own = texts.select(_key(), "text").dropDuplicates(["key"])
    every = own.unionByName(known.select(_key(), "text"))
    counts = (every.select("key", F.explode(_terms(F.col("text"))).alias("term")).groupBy("key", "term").count().checkpoint())

    # Unit-length TF-IDF vectors as rows of key, term and weight.
    total = counts.agg(F.count_distinct("key")).first()[0]
    rarity = counts.groupBy("term").agg((1 + F.log((1 + F.lit(total)) / (1 + F.count(F.lit(1))))).alias("idf"))
    weights = counts.join(rarity, "term").select("key", "term", (F.col("count") * F.col("idf")).alias("w"))
    norms = weights.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    weights = weights.join(norms, "key").select("key", "term", (F.col("w") / F.col("norm")).alias("weight"))

    names = F.broadcast(known.select("notice", "part", _key().alias("known"), _versions(F.col("text")).alias("wanted")))
    sent = F.broadcast(weights.toDF("known", "term", "other").join(names, "known", "left_semi"))
    scores = (weights.join(sent, "term").groupBy("key", "known")
              .agg(F.round(F.sum(F.col("weight") * F.col("other")), 6).alias("score")).where(F.col("score") >= threshold).checkpoint())
    named = own.join(scores.select("key").distinct(), "key", "left_semi").select("key", _versions(F.col("text")).alias("named"))
    return (scores.join(names, "known").join(named, "key")
            .where(F.size(F.array_except("wanted", "named")) == 0).select("key", "notice", "part", "score"))


def stated_licenses(files: DataFrame, threshold: float = 0.6) -> DataFrame:
    """The licence that each of ``files`` (path, text) states itself: ``path``, ``license``, ``score``.

    The entry of ``NOTICES`` with the best matches wins, one with several texts over one with fewer, and any other
    licence over all rights reserved.  Where two licences match equally well, ``license`` is null.
    """
    spark = files.sparkSession
    checkpoint_root(spark)

    def telling(parts: Column) -> Column:
        return F.filter(parts, lambda x: x.rlike(_CUE))

    tags = F.regexp_extract_all("text", F.lit(_SPDX), 1)
    blocks = F.array_distinct(F.concat(telling(F.split("text", r"[\r\n]+")), telling(F.split("text", _PARAGRAPH))))
    said = files.where(F.col("text").rlike(_CUE)).select("path", tags.alias("tags"), blocks.alias("blocks")).checkpoint()
    said_texts = said.select("path", F.explode("blocks").alias("text"))
    licences = spark.createDataFrame([(n, name, len(parts)) for n, (name, *parts) in enumerate(NOTICES)],
                                     "notice int, license string, parts int")
    matched = (said_texts.select("path", _key()).join(match_notices(said_texts.select("text"), threshold=threshold), "key")
               .groupBy("path", "notice", "part").agg(F.max("score").alias("score"))
               .groupBy("path", "notice").agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("found"))
               .join(F.broadcast(licences), "notice").where("found = parts")
               .select("path", "license", F.when(F.col("license") == "LicenseRef-proprietary", F.col("sum") - 1)
                       .otherwise(F.col("sum")).alias("weight"), (F.col("sum") / F.col("parts")).alias("score")))
    tagged = said.select("path", F.explode("tags").alias("license"), F.lit(100.0).alias("weight"), F.lit(1.0).alias("score"))
    best = (matched.unionByName(tagged).groupBy("path", "license").agg(F.max(F.struct("weight", "score")).alias("m"))
            .groupBy("path").agg(F.max("m").alias("top"), F.collect_list(F.struct("m", "license")).alias("all")))
    winners = F.filter("all", lambda x: F.round(x["m"]["weight"], 6) == F.round(F.col("top.weight"), 6))
    return best.select("path", F.when(F.size(winners) == 1, winners[0]["license"]).alias("license"),
                       F.round("top.score", 6).alias("score"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text", licence_file_column: str | None = None,
                  threshold: float = 0.6) -> DataFrame:
    """One row per path: ``path``, ``license`` and ``score`` from the file itself, and ``inherited`` and ``origin`` from above.

    A file that states no licence inherits that of the licence file in the deepest directory above it, ``origin``;
    of several in one directory the best match counts, then the later name.  Licence files are known by their names,
    or marked by the boolean ``licence_file_column``.  Missing and empty texts state nothing.  Rows that share a path
    count as one file; rows without a path are left out.  Other columns are ignored.
    """
    marked = F.col(licence_file_column) if licence_file_column else F.col(path_column).rlike(_LICENCE_FILE)
    rows = files.select(F.col(path_column).alias("path"), F.col(text_column).cast("string").alias("text"),
                        marked.alias("speaks")).where("path is not null")
    own = stated_licenses(rows.select("path", "text"), threshold).checkpoint()
    speaking = rows.where("speaks").select("path").distinct()
    directories = (own.where("license is not null").join(speaking, "path", "left_semi").withColumn("directory", _directory(F.col("path")))
                   .groupBy("directory").agg(F.max(F.struct("score", "path", "license")).alias("above")))
    parts = F.split(_directory(F.col("path")), "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("directory"))))
    paths = rows.select("path").distinct()
    inherited = (paths.join(own, "path", "left_anti").select("path", above.alias("d")).select("path", "d.*")
                 .join(directories, "directory").groupBy("path").agg(F.max(F.struct("depth", "above")).alias("near")))
    return paths.join(own, "path", "left").join(inherited, "path", "left").select(
        "path", "license", "score", F.col("near.above.license").alias("inherited"), F.col("near.above.path").alias("origin"))
