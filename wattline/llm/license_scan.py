"""License scans: notices by TF-IDF cosine, then inheritance down the folder tree.

Passages that speak of a license are compared with templates as sparse TF-IDF
vectors: whole license files and comment blocks with full texts and headers, and
single sentences with short notices.  An SPDX tag is taken at its word.  A file
without a notice of its own takes the license of the nearest folder above it that
has a license file.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.texts import constant_table, materialize

# Short notices as they stand in file headers, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide.",
    ),
)
# Headers of several sentences, by what a file says first and what follows.
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License.",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
    'or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License.",
)
MOZILLA_1 = (
    'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this '
    "file except in compliance with the License.",
    "You may obtain a copy of the License at https://www.mozilla.org/MPL/ Software distributed under the License is "
    'distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the '
    "specific language governing rights and limitations under the License.",
)
MOZILLA_2 = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
)
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published "
    "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have "
    "received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.",
)
GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
# The sentence that opens the full text of these licenses.
CREATIVE_COMMONS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
    'this Creative Commons {} 4.0 International Public License ("Public License").'
)
CREATIVE_COMMONS_LICENSES = (
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
)
FULL_TEXTS = Path(__file__).with_name("license_texts")
CUE = (
    r"(?i)licen[sc]e|copyright|spdx|permission is hereby|is\s+hereby\s+granted|public\s+domain|redistribution and use"
    r"|free\s+software"
)
SPDX_ID = r"\(*+[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?+\)*+"
SPDX_TAG = (
    r"SPDX-License-Identifier:[\x20\t]*+(?!NONE\b|NOASSERTION\b)"
    rf"({SPDX_ID}(?:\x20++(?:AND|OR|WITH)\x20++{SPDX_ID})*+)"
)
# Templates do not tell "this version only" from "or later", so tags do not either.
SPDX_RANGE = r"(?:-only|-or-later|\+)(?![A-Za-z0-9.-])"
COMMENT_BLOCK = (
    r"(?s)/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}"
    r"|(?m:(?:^[\x20\t]*+(?://|#|;|--|%|\*|dnl\b)[^\n]*+(?:\n|\z))++)"
)
COMMENT_MARKS = r"(?m)^[\x20\t]*+(?:/{2,}+|/?\*++/?|#++|;++|--++|%++|<!--|dnl\b)"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense|notice)(\.[a-z]{1,4})?$"
LEAST_COSINE = 0.6
# Long English texts share many common words, so whole blocks have to agree more closely.
LEAST_BLOCK_COSINE = 0.8


def tokens(text: Column) -> Column:
    """Lower-case words and version numbers; every word counts once more with its neighbour."""
    # The possessive group runs as a loop; a plain one recurses for each part of a very long word.
    single = F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*+"), F.lit(0))
    pairs = F.zip_with(single, F.slice(single, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(single, pairs)


def weighted_terms(passages: DataFrame, idf: DataFrame, unseen: float, keys: list[str]) -> DataFrame:
    """``(keys, term, weight)`` rows of unit length per passage."""
    counted = passages.select(*keys, F.explode(tokens(F.col("passage"))).alias("term")).groupBy(*keys, "term").count()
    weighted = counted.join(F.broadcast(idf), "term", "left").withColumn(
        "weight", F.col("count") * F.coalesce("idf", F.lit(unseen))
    )
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*keys)))
    return weighted.select(*keys, "term", (F.col("weight") / norm).alias("weight"))


def template_vectors(templates: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Unit vectors of the templates, the term weights behind them, and that of unseen terms."""
    numbered = templates.withColumn("template", F.xxhash64("license", "passage"))
    total = numbered.count()
    idf = (
        numbered.select("template", F.explode(F.array_distinct(tokens(F.col("passage")))).alias("term"))
        .groupBy("term")
        .agg((F.log((1 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    )
    unseen = math.log(1 + total) + 1
    vectors = weighted_terms(numbered, idf, unseen, ["license", "template"])
    return materialize(vectors.withColumnRenamed("weight", "template_weight"), "templates"), materialize(idf, "idf"), unseen


def passages_of(path: Column, text: Column) -> Column:
    """What is compared of a text, as ``(passage, block)``.

    Blocks are comments and, of a license file, the whole text.  Other passages are
    sentences, both line by line and read on over line ends.
    """
    speaking = lambda parts: F.filter(parts, lambda part: part.rlike(CUE))
    plain = lambda part: F.trim(F.regexp_replace(part, COMMENT_MARKS, " "))
    marked = lambda parts, block: F.transform(
        F.array_distinct(parts), lambda part: F.struct(part.alias("passage"), F.lit(block).alias("block"))
    )
    lines = F.split(text, r"[\r\n]+|(?<=[.!?;])\s+(?=[A-Z])")
    wrapped = F.split(plain(text), r"\n\s*\n|(?<=[.!?;:])\s+(?=[A-Z])")
    comments = F.transform(speaking(F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), F.lit(0))), plain)
    whole = F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.concat(
        marked(speaking(F.concat(lines, wrapped)), False), marked(F.concat(comments, whole), True)
    )


def notices(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``(path, license, score)``: the best match of any passage of each file.

    An SPDX tag goes before a matching block, and that before a sentence, which may
    be common to several licenses.  Only passages with a word that license notices
    use are compared, so the work after the scan follows the number of notices and
    not of texts.  Ties go to the license that comes first in the alphabet.
    """
    speaking = files.where(F.col("text").rlike(CUE) & F.col("path").isNotNull())
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), SPDX_RANGE, "")
    # A bracket that only closes belongs to the sentence around the tag.
    tag = F.when(tag.contains("("), tag).otherwise(F.rtrim(tag, F.lit(")")))
    passages = speaking.select(
        "path", tag.alias("tag"), F.inline(passages_of(F.col("path"), F.col("text")))
    ).withColumn("sentence", F.xxhash64("passage"))
    # Equal passages are compared once, however many files carry them.
    passages = materialize(passages, "notices")
    vectors, idf, unseen = template_vectors(templates)
    distinct = passages.where("tag = ''").select("sentence", "passage").dropDuplicates(["sentence"])
    scored = (
        weighted_terms(distinct, idf, unseen, ["sentence"])
        .join(F.broadcast(vectors), "term")
        .groupBy("sentence", "license", "template")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("score"))
        .where(F.col("score") >= LEAST_COSINE)
        .groupBy("sentence")
        .agg(F.min(F.struct((-F.round("score", 9)).alias("minus"), "license")).alias("best"))
    )
    least = F.when(F.col("block"), LEAST_BLOCK_COSINE).otherwise(LEAST_COSINE)
    ranked = lambda rank, minus, license: F.struct(rank.alias("rank"), minus.alias("minus"), license.alias("license"))
    matched = (
        passages.where("tag = ''")
        .join(scored, "sentence")
        .where(-F.col("best.minus") >= least)
        .select("path", ranked(F.when(F.col("block"), 1).otherwise(2), F.col("best.minus"), F.col("best.license")).alias("best"))
    )
    tagged = passages.where("tag <> ''").select("path", ranked(F.lit(0), F.lit(-1.0), F.col("tag")).alias("best"))
    return (
        matched.unionByName(tagged)
        .groupBy("path")
        .agg(F.min("best").alias("best"))
        .select("path", F.col("best.license").alias("license"), (-F.col("best.minus")).alias("score"))
    )


def folder_of(path: Column) -> Column:
    """The folder that holds a path; the top folder is the empty string."""
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), "/$", "")


def folders_above(folder: Column) -> Column:
    """A folder and all folders above it, each with its depth."""
    parts = F.filter(F.split(folder, "/"), lambda p: p != "")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, F.lit(1), depth), "/").alias("above")),
    )


def scan_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``(path, license, score, origin, from_path)`` for every row of ``files(path, text)``.

    ``origin`` is ``notice`` for a license named in the file itself, ``inherited``
    for one from the nearest license file above it, and null where there is
    neither.  Null texts have no notice and rows with a null path no folder;
    repeated rows get the same answer.
    """
    own = materialize(notices(files, templates), "own-licenses")
    granted = (
        own.where(F.col("path").rlike(LICENSE_FILE))
        .withColumn("above", folder_of(F.col("path")))
        .groupBy("above")
        .agg(F.min(F.struct("path", "license", "score")).alias("grant"))
    )
    folders = files.select(folder_of(F.col("path")).alias("folder")).where("folder is not null").distinct()
    nearest = (
        folders.select("folder", F.inline(folders_above(F.col("folder"))))
        .join(granted, "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "grant")).alias("found"))
        .select("folder", "found.grant")
    )
    paths = files.select("path", folder_of(F.col("path")).alias("folder"))
    own = own.select("path", "license", "score")
    joined = paths.join(own, "path", "left").join(nearest, "folder", "left")
    origin = F.when(F.col("license").isNotNull(), "notice").when(F.col("grant").isNotNull(), "inherited")
    return joined.select(
        "path",
        F.coalesce("license", "grant.license").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("score")).otherwise(F.col("grant.score")).alias("score"),
        origin.alias("origin"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("grant.path")).alias("from_path"),
    )


def template_table(spark: SparkSession) -> DataFrame:
    """The built-in templates as ``(license, passage)``: short notices, headers and full texts."""
    headers = [("Apache-2.0", APACHE), ("MPL-1.1", MOZILLA_1), ("MPL-2.0", MOZILLA_2)]
    headers += [(license, [part.format(name, version) for part in GNU]) for license, name, version in GNU_LICENSES]
    texts = {file.stem: file.read_text("utf-8") for file in sorted(FULL_TEXTS.glob("*.txt"))}
    # The Affero license differs from this text by its name and one section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace(
        "GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC"
    )
    rows = [*TEMPLATES, *texts.items()]
    rows += [(license, CREATIVE_COMMONS.format(name)) for license, name in CREATIVE_COMMONS_LICENSES]
    for license, (first, rest) in headers:
        rows += [(license, first), (license, f"{first} {rest}")]
    return constant_table(spark, sorted(set(rows)), ["license", "passage"])
