"""Licence notices in text by a trained sentence classifier.

Every sentence or line is cut to the stretches whose word pairs stand in
known notices, so that words around a notice don't matter.  The stretches go
through a sparse multinomial logistic regression over licence families and a
class for everything else.  A family is reported when a notice is likelier
than in nearly all ordinary sentences, and when most of the sentence, or
enough of one notice, confirms it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize

# What the ordinary sentences weigh together in training, at most; a notice weighs 50.
BACKGROUND_WEIGHT = 4_000
# Share of a sentence that must stand in notices, or of a notice that must stand in a sentence.
CONFIRMING_SHARE = 0.6
# Word pairs of one notice that confirm it inside a longer sentence: at least, and enough for a notice of any length.
LEAST_PAIRS, ENOUGH_PAIRS = 3, 8

# Common notices of each licence family.  The GNU licences share most of their words, so they are
# learned together and then told apart by name.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        "See the License for the specific language governing permissions and limitations under the License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
        "Released under the BSD License", "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0", "Released under the Boost Software License",
        "See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0",
        "This article is distributed under the terms of the Creative Commons Attribution License",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        "Licensed under the Eclipse Public License", "Released under the Eclipse Public License", "Released under the EPL",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
        "You should have received a copy of the GNU General Public License along with this program", "Released under the GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "Licensed under the GNU Affero General Public License, version 3", "Released under the AGPL", "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
        "Licensed under the GNU Lesser General Public License, version 3", "Released under the LGPL", "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Released under the ISC License", "Licensed under the ISC License", "ISC License", "SPDX-License-Identifier: ISC",
    ],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        "SPDX-License-Identifier: MIT", "MIT License", "The MIT License (MIT)",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain", "This work has been dedicated to the public domain",
        "Released under the CC0 1.0 Universal Public Domain Dedication",
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty",
        "In no event will the authors be held liable for any damages arising from the use of this software",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software",
        "This notice may not be removed or altered from any source distribution",
        "Released under the zlib License", "Licensed under the zlib License", "SPDX-License-Identifier: Zlib",
    ],
}
# Sentences with the same words that grant nothing.
OTHER_USES = [
    "She renewed her driver's license last week", "The city licensed the restaurant to sell beer",
    "The bar lost its liquor license after the second complaint", "Permission is granted by the parents of the child",
    "The warranty on this machine is limited to two years", "He works for the public and lives in general under modest conditions",
    "A new version of the program was released under the old name", "The software was distributed to all schools of the state",
]


def sentences(text: Column) -> Column:
    """Lines, cut after closing punctuation; null texts have none."""
    return F.split(text, r"\n|(?<=[.!?;])\s+")


def word_pairs(sentence: Column) -> Column:
    """Lower-case words in pairs, with marks for the start and the end."""
    words = F.array_remove(F.split(F.lower(sentence), r"[^\p{L}\p{N}]+"), "")
    return F.zip_with(F.array_insert(words, 1, F.lit("^")), F.array_append(words, F.lit("$")), lambda a, b: F.concat_ws(" ", a, b))


def stretches(rows: DataFrame, known: list[str]) -> DataFrame:
    """One row for every stretch of ``pairs`` that stands in notices.

    Pairs that aren't ``known`` are blank.  One strange word makes two of
    them; three in a row end a stretch.  A sentence mostly known is a
    stretch itself, too, and marked as ``whole``.
    """
    marked = rows.withColumn("pairs", F.transform("pairs", lambda p: F.when(p.isin(known), p).otherwise("")))
    found, joined = F.size(F.array_remove("pairs", "")), F.array_join("pairs", "|")
    parts = F.transform(F.split(F.btrim(joined, F.lit("|")), r"\|{4,}"), lambda x: F.struct(x.alias("pairs"), F.lit(False).alias("whole")))
    entire = F.when(found >= CONFIRMING_SHARE * F.size("pairs"), F.array(F.struct(joined.alias("pairs"), F.lit(True).alias("whole"))))
    parts = marked.where(found > 1).withColumn("part", F.explode(F.concat(parts, F.coalesce(entire, F.array()))))
    parts = parts.where("part.pairs LIKE '%|%'").withColumn("pairs", F.split("part.pairs", r"\|"))
    return parts.withColumn("whole", F.col("part.whole")).drop("part")


def holds_notice(pairs: Column, notices: Column) -> Column:
    """Whether enough of any one of the notices, given as arrays of word pairs, stands in ``pairs``."""
    enough = lambda n: F.greatest(F.lit(LEAST_PAIRS), F.least(F.lit(ENOUGH_PAIRS), F.ceil(CONFIRMING_SHARE * F.size(n))))
    return F.exists(notices, lambda n: F.size(F.array_intersect(n, pairs)) >= enough(n))


def _inner(pairs: list[str]) -> list[str]:
    """Distinct pairs without those at the start and the end of the sentence."""
    return sorted(set(pairs[1:-1]))


def _arrays(lists: list[list[str]]) -> Column:
    return F.array(*[F.array(*map(F.lit, x)) for x in lists])


def gnu_licence(text: Column) -> Column:
    """The GNU licence that ``text`` names first, or null."""
    name = F.lower(F.regexp_extract(text, r"(?i)(affero|agpl|lesser\s+general|library\s+general|lgpl|gnu\s+general|gpl)", 1))
    return F.when(name.startswith("a"), "AGPL").when(name.startswith("l"), "LGPL").when(name.startswith("g"), "GPL")


def gnu_version(text: Column) -> Column:
    """The version that follows the first GNU licence named with one, such as 2, 2.1 or 3, or null."""
    name, version = r"(?:gpl|general\s+public\s+licen[sc]e)", r"([1-3](?:\.[1-9])?)"
    return F.nullif(F.regexp_extract(text, rf"(?is){name}(?:[-\s,(]*v?\.?\s*|.{{0,120}}?\bversion\s+){version}", 1), F.lit(""))


def _own_version(sentence: Column) -> Column:
    """A version that a line names without its licence, as wrapped notices do, or null."""
    return F.nullif(F.regexp_extract(sentence, r"(?i)\bversion\s+([1-3](?:\.[1-9])?)", 1), F.lit(""))


@dataclass
class LicenceModel:
    families: list[str]
    stages: PipelineModel
    least: float  # probability that a notice needs
    templates: dict[str, list[list[str]]]  # word pairs of each family's notices

    def known(self) -> list[str]:
        return sorted({p for own in self.templates.values() for pairs in own for p in pairs})

    def telling(self) -> list[str]:
        """Pairs that at most two families use; the others, such as "released under", name none."""
        uses = Counter(p for own in self.templates.values() for p in {p for pairs in own for p in pairs})
        return sorted(p for p, n in uses.items() if n <= 2)

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``licence``, the likeliest family, and the ``probability`` of any notice to rows with ``pairs``."""
        scored = self.stages.transform(rows).withColumn("_p", vector_to_array("probability"))
        own = F.slice("_p", 2, len(self.families))
        likeliest = F.array_position(own, F.array_max(own)).cast("int")
        return scored.select(
            *rows.columns, F.element_at(F.array(*map(F.lit, self.families)), likeliest).alias("licence"), (1 - F.col("_p")[0]).alias("probability")
        )

    def notices(self, rows: DataFrame) -> DataFrame:
        """Stretches of the rows that are licence notices, with the share of them that stands in the family's own."""
        per_family = lambda value: F.create_map(*[x for n, own in self.templates.items() for x in (F.lit(n), value(own))])[F.col("licence")]
        likely = self.classify(stretches(rows, self.known())).where(F.col("probability") >= self.least)
        pairs = per_family(lambda own: F.array(*map(F.lit, sorted({p for n in own for p in n}))))
        share = F.size(F.array_intersect("pairs", pairs)) / F.size(F.array_distinct("pairs"))
        embedded = holds_notice(F.col("pairs"), per_family(lambda own: _arrays([_inner(n) for n in own])))
        told = F.exists(F.array_intersect("pairs", pairs), lambda p: p.isin(self.telling()))
        confirmed = (F.col("whole") & (F.col("template_share") >= CONFIRMING_SHARE)) | embedded
        return likely.withColumn("template_share", share).where(confirmed & told)


def ordinary_sentences(docs: DataFrame, notices: list[list[str]]) -> DataFrame:
    """(half, pairs, n): how many sentences hold which word pairs of ``notices``, without the notices themselves.

    All texts count, copies of a text once.  A model over these pairs sees
    no others, so a few thousand rows stand for the sentences of any table.
    ``half`` splits the sentences by their words.
    """
    known = sorted({p for n in notices for p in n})
    rows = docs.where("text != ''").select(F.xxhash64("text").alias("text_hash"), F.posexplode(sentences(F.col("text"))).alias("no", "sentence"))
    # Exploded, since the optimizer would copy a plain column into each of its uses below and work it out again for every notice.
    once = lambda column: F.explode_outer(F.array(column))
    rows = rows.select("text_hash", "no", once(word_pairs(F.col("sentence"))).alias("all"))
    found = F.sort_array(F.array_distinct(F.filter("all", lambda p: p.isin(known))))
    rows = rows.select("text_hash", "no", F.size("all").alias("size"), (F.pmod(F.xxhash64("all"), F.lit(2)) == 0).alias("half"), once(found).alias("pairs"))
    # Notices among them would teach the wrong class.
    notice = (2 * F.size("pairs") >= F.col("size")) | ((F.size("pairs") >= LEAST_PAIRS) & holds_notice(F.col("pairs"), _arrays([_inner(n) for n in notices])))
    different = rows.where(~notice).select("text_hash", "no", "half", "pairs").distinct()
    return different.groupBy("half", "pairs").agg(F.count("*").alias("n"))


def fit_licences(docs: DataFrame) -> LicenceModel:
    """Learn the families from their notices, and the rest from all other sentences of ``docs``.

    Half of those sentences train the unknown class.  The other half sets
    the probability that a notice must pass: what 999 in 1,000 of them
    stay below, but at least one half.
    """
    spark = docs.sparkSession
    families = list(NOTICES)
    written = [(1.0 + families.index(n), s) for n, all_of in NOTICES.items() for s in all_of] + [(0.0, s) for s in OTHER_USES]
    templates = materialize(spark.createDataFrame(written, "label double, sentence string").select("label", word_pairs(F.col("sentence")).alias("pairs")))
    own = {n: [] for n in families}
    for r in templates.where("label > 0").collect():
        own[families[int(r["label"]) - 1]].append(r["pairs"])
    model = LicenceModel(families, None, 0.5, own)
    # Parts of notices, as wrapped lines and longer sentences hold them, are examples too.
    parts = [(1.0 + i, n[a : a + ENOUGH_PAIRS]) for i, all_of in enumerate(own.values()) for n in all_of for a in range(1, max(2, len(n) - ENOUGH_PAIRS), 3)]
    parts = spark.createDataFrame(parts, templates.schema)
    ordinary = materialize(ordinary_sentences(docs, [n for all_of in own.values() for n in all_of]))
    total = ordinary.where("half").agg(F.sum("n")).first()[0] or 1
    # Each notice counts as often as balances the classes.
    weight = F.col("n") * min(1.0, BACKGROUND_WEIGHT / total)
    others = ordinary.where("half").select(F.lit(0.0).alias("label"), "pairs", weight.alias("weight"))
    examples = templates.union(parts).withColumn("weight", F.lit(50.0)).union(others).repartition(2)
    counts = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(templates)
    regression = LogisticRegression(family="multinomial", weightCol="weight", elasticNetParam=0.5, regParam=1e-4, standardization=False, maxIter=60)
    model.stages = PipelineModel([counts, regression.fit(counts.transform(materialize(examples)))])
    reached = model.classify(ordinary.where("NOT half")).select(F.percentile("probability", F.lit(0.999), F.col("n"))).first()[0]
    model.least = max(0.5, reached or 0.0)
    return model


def licence_notices(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """(doc_id, sentence_no, sentence, licence, probability, template_share, version) of every notice found.

    Sentences count from 0; one that holds notices of several families has
    a row for each, but notices fewer than three words apart count as one.
    ``version`` is that of a GNU licence, as its sentence or else its
    document names it, and null for others.  Null and empty texts have no
    notices; rows that repeat are reported as often as they occur, null ids
    as null.  Extra columns are ignored and an empty table gives no rows.
    """
    model = model or fit_licences(docs)
    lower = F.lower("text")
    named = lower.contains("gnu") | lower.contains("gpl")
    gnu = [F.when(named, gnu_licence(F.col("text"))).alias("gnu"), F.when(named, gnu_version(F.col("text"))).alias("gnu_version")]
    # Before the sentences are split, so that each text is searched once.
    rows = docs.select("doc_id", "text", *gnu, F.monotonically_increasing_id().alias("row"))
    rows = rows.select("doc_id", "gnu", "gnu_version", "row", F.posexplode(sentences(F.col("text"))).alias("sentence_no", "sentence"))
    found = model.notices(rows.withColumn("pairs", word_pairs(F.col("sentence"))))
    # A line that names no GNU licence belongs to the one that its document names.
    named = F.coalesce(gnu_licence(F.array_join("pairs", " ")), gnu_licence(F.col("sentence")), "gnu", F.lit("GPL"))
    version = F.coalesce(gnu_version(F.col("sentence")), _own_version(F.col("sentence")), "gnu_version")
    found = found.withColumn("version", F.when(F.col("licence") == "GPL", version))
    found = found.withColumn("licence", F.when(F.col("licence") == "GPL", named).otherwise(F.col("licence")))
    # Several stretches of a sentence can hold the same family.
    best = found.groupBy("row", "sentence_no", "licence").agg(F.max(F.struct("probability", "template_share", "doc_id", "sentence", "version")).alias("n"))
    return best.select("n.doc_id", "sentence_no", "n.sentence", "licence", "n.probability", "n.template_share", "n.version")
