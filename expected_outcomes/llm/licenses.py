"""License passages by diagonal voting against license texts.

All word k-grams of a document are looked up among the places at which the
license texts hold them. A copied passage puts its matches on one diagonal,
document place minus license place; an inserted or missing word moves the rest
to a diagonal nearby. Votes are counted per diagonal, neighbouring diagonals
are merged into spans, and a span counts if it covers enough of the license's
own k-grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expected_outcomes.llm.text import lower_ascii
from expected_outcomes.sources.storage import materialize

#: Words are runs of letters, digits and anything beyond ASCII, in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 4
#: Diagonals this close belong to one passage.
SLACK = 3
#: Share of a license text's k-grams that a span must hold.
LEAST_COVER = 0.6

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Creative Commons licenses: short names and the ways to write them out.
CREATIVE_COMMONS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike"], "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]}

#: Passages and usual notices of common licenses, by label. Each is verified by
#: itself, so a text that holds only the conditions or the disclaimer is found.
LICENSE_TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met: Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at"),
    ("mit", "subject to the following conditions: The above copyright notice and this permission notice shall be included "
            "in all copies or substantial portions of the Software"),
    ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
            "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
            "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
            "DEALINGS IN THE SOFTWARE"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission"),
    ("bsd", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED"),
    ("bsd", "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
            "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
            "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
            "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
            "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"),
    ("isc", "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
            "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"),
    ("isc", "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
            "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
            "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"),
    *((f"cc-{short.lower()}", notice.format(version)) for short, names in CREATIVE_COMMONS.items()
      for version in ("4.0", "3.0", "2.5", "2.0")
      for notice in (f"CC {short} {{}}", f"licenses/{short}/{{}}", *(f"Creative Commons {name} {{}}" for name in names))),
]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _starts(words: Column, length: int, fits) -> Column:
    """Places, from 1, at which `length` consecutive words fit."""
    last = F.size(words) - length + 1
    places = F.filter(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: fits(F.slice(words, i, F.lit(length))))
    return F.when(last >= 1, places).otherwise(F.array().cast("array<int>"))


def license_grams(spark: SparkSession, texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """(license, label, grams, gram, place): where each license text holds each k-gram."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "license int, label string, text string")
    words = rows.select("license", "label", words_of(F.col("text")).alias("words"))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - GRAM + 1), lambda i: F.slice("words", i, F.lit(GRAM)))
    return words.select("license", "label", (F.size("words") - GRAM + 1).alias("grams"),
                        F.posexplode(grams).alias("place", "gram"))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         texts: list[tuple[str, str]] = LICENSE_TEXTS) -> tuple[DataFrame, DataFrame]:
    """Scan whole texts. Returns two tables.

    Documents, one row per input row: row, id, n_words and phrases, an array of
    (label, start) for every place of a phrase. Spans: row, label, start, words
    and cover for every verified passage. `row` connects them. License texts
    need at least as many words as a k-gram. Null texts count as empty.
    """
    spark = docs.sparkSession
    grams = license_grams(spark, texts)
    # As many as the given license texts have words.
    hashes = [r[0] for r in grams.select(F.xxhash64("gram")).distinct().collect()]

    def places(words: Column, phrase: str, label: str) -> Column:
        parts = F.array(*map(F.lit, phrase.split()))
        return F.transform(_starts(words, len(phrase.split()), lambda w: w == parts),
                           lambda i: F.struct(F.lit(label).alias("label"), (i - 1).alias("start")))

    def found(words: Column) -> Column:
        # Only k-grams that some license text holds leave the document's row.
        at = _starts(words, GRAM, lambda gram: F.xxhash64(gram).isin(hashes))
        named = F.when(F.array_contains(words, "license"), F.concat(*(places(words, *p) for p in PHRASES.items())))
        return F.struct(F.size(words).alias("n_words"), named.alias("phrases"), F.transform(
            at, lambda i: F.struct((i - 1).alias("start"), F.slice(words, i, F.lit(GRAM)).alias("gram"))).alias("hits"))

    # The array of one holds the words, so that they are cut once per text.
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.transform(F.array(words_of(F.col(text_column))), found)[0].alias("found")
    ).select("row", "id", "found.*"), "license-words")

    hits = rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.start", "hit.gram")
    votes = hits.join(F.broadcast(grams), "gram").withColumn("diagonal", F.col("start") - F.col("place"))
    diagonals = votes.groupBy("row", "license", "label", "grams", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("start").alias("start"), F.max("start").alias("last"))
    along = Window.partitionBy("row", "license").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True))
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along)).groupBy(
        "row", "license", "label", "grams", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
        F.min("start").alias("start"), (F.max("last") + GRAM - F.min("start")).alias("words"))
    verified = spans.withColumn("cover", F.col("held") / F.col("grams")).where(F.col("cover") >= LEAST_COVER)
    return rows.select("row", "id", "n_words", F.coalesce("phrases", F.array().cast(rows.schema["phrases"].dataType)).alias("phrases")), verified.select(
        "row", "label", "start", "words", "cover")


def summary(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document: counts and labels of phrases and of verified spans."""
    best = spans.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("cover").alias("cover"))
    starts, labels = F.col("phrases.start"), F.array_sort(F.array_distinct(F.col("phrases.label")))
    every = F.array_sort(F.array_union(labels, F.coalesce("more", F.array().cast("array<string>"))))
    return documents.join(best, "row", "left").select(
        "id", F.col("n_words").cast("long").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"))
