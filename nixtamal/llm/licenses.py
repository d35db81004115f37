"""Find license phrases and notices in texts by diagonal voting.

Every place of a text whose next words also stand in a license template votes
for the difference between the two positions, its diagonal.  A copied passage
gathers its votes on one diagonal; a copy with words added or left out spreads
them over neighbouring ones, which are merged.  A span counts when enough
different places of the template voted for it: most of a short notice, or a long
enough part of a license text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.llm.storage import stored
from nixtamal.llm.word_seeds import build_filter, hash_words, seed_hashes, seed_hits

# Phrases that name a license; they count only word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# License texts and notices; they also count with changes, and of the long ones any larger part does.
NOTICES = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
    OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE.""": "mit",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
    IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
    IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.""": "isc",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior written
    permission.""": "bsd",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at""": "apache",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""": "apache",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation""": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution License": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
}

SEEDS = ((0, 1), (0, 1, 2, 3))
SHIFT, GAP = 5, 15
LEAST_COVERAGE = 0.6
# Places of a license text that are enough whatever its length.
ENOUGH_PLACES = 30


def template_places(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Hash of every word pair of the phrases and every four words of the notices, with their place."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        seed = 0 if exact else 1
        for number, (text, label) in enumerate(templates.items()):
            hashes = seed_hashes(hash_words([text.encode()])[0], SEEDS[seed], seed)
            if not len(hashes):
                raise ValueError(f"a template needs {len(SEEDS[seed])} words or more: {text!r}")
            rows += [(int(h), at, exact, number, label, len(hashes)) for at, h in enumerate(hashes.view("int64"))]
    return spark.createDataFrame(
        rows, "hash long, template_at int, exact boolean, template int, label string, n_places int"
    )


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """License phrases and notices of every text.

    Returns one row per input row: the key, n_words, n_base (places of exact
    phrases), first_word and last_word (smallest and largest start of those, else
    null), base_labels and labels (distinct, sorted, comma-joined) and score, the
    best covered share of a template found.  A null or empty text has no words.
    """
    places = template_places(docs.sparkSession, phrases, notices)
    scanned = seed_hits(docs, text, [key], SEEDS, build_filter(places.select("hash")))
    texts = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "license-hits")
    # The templates are constants or arguments, a few hundred places at most.
    votes = (
        texts.select("row", F.explode("hits").alias("hit"))
        .select("row", F.col("hit.hash").alias("hash"), F.col("hit.at").alias("at"))
        .join(F.broadcast(places), "hash")
    )
    span = ["row", "exact", "template", "label", "n_places"]
    diagonals = votes.groupBy(*span, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.collect_set("template_at").alias("voted"), F.min("at").alias("begin"), F.max("at").alias("end")
    )
    whole = F.col("exact") & (F.size("voted") == F.col("n_places"))
    # By diagonal, so that repeated phrases of a template don't stand between the pieces of one copy.
    in_order = Window.partitionBy(*span).orderBy("diagonal")
    apart = (
        F.col("exact")
        | (F.col("diagonal") - F.lag("diagonal").over(in_order) > SHIFT)
        | (F.col("begin") - F.lag("end").over(in_order) > GAP)
        | (F.lag("begin").over(in_order) - F.col("end") > GAP)
    )
    merged = (
        diagonals.where(whole | ~F.col("exact"))
        .withColumn("passage", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
        .groupBy(*span, "passage")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("voted")))).alias("places"), F.min("begin").alias("begin"))
        .withColumn("coverage", F.col("places") / F.col("n_places"))
        .where((F.col("coverage") >= LEAST_COVERAGE) | (F.col("places") >= ENOUGH_PLACES))
    )
    found = merged.groupBy("row").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("begin"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("begin"))).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("every"),
        F.max("coverage").alias("score"),
    )

    def joined(labels: str):
        return F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))

    return texts.select("row", key, "n_words").join(found, "row", "left").select(
        key, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base").alias("base_labels"), joined("every").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, see :func:`scan_licenses`."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
