"""Find licence notices in documents: a trained classifier, and templates that name the family.

Texts are cut into sentences, which may run over wrapped lines. A sentence is a bag of the word
pairs that the templates hold. A multinomial logistic regression learns the licence families from the
templates, whole and with words left out, and the class of other text from every sentence of the
corpus, equal bags counted first. A sentence above the probability that other text reaches is a notice. It names each family
of which it contains a template, whatever else it says; if it contains none, it is ``unknown``. The
words that tell licences, versions and variants apart must agree in full. Only DataFrame functions
and Spark ML run, no Python on executors.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import materialize

OTHER, UNKNOWN = "other", "unknown"
#: Sentences of notices, headers, titles and full texts, and SPDX lines, by SPDX family.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License.", "BSD 3-Clause", "3-Clause BSD License", "SPDX-License-Identifier: BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.", "CC BY 4.0", "Creative Commons Attribution 4.0",
        "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License, version 3", "GNU General Public License 3", "GPL version 3", "GPL 3.0",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.", "MIT License", "MIT licensed", "Licensed under MIT", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0",
        "SPDX-License-Identifier: MPL-2.0"],
    # The texts of several BSD licences begin so.
    UNKNOWN: ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
}
FEATURES = 1 << 12
#: What all ordinary sentences together weigh at most beside the templates, each of which weighs 1, so that a large corpus doesn't drown them.
OTHER_WEIGHT = 2_500
#: A family that the model gives less than this chance isn't named, whatever the templates say.
POSSIBLE = 0.1
#: Share of a template's word pairs that a notice must contain.
CONFIRMED = 0.8
#: Words that name a licence; the word after them tells its kind (GNU General, GNU Lesser).
NAMES = {"apache", "bsd", "cc", "commons", "gnu", "gpl", "mit", "mozilla", "mpl"}
#: Endings that make another licence of MIT and BSD-3-Clause, as in MIT-0.
_ENDINGS = r"\b(mit|clause)[- ](?:0|no|clear|lbnl|attribution|modification)\b"
#: Control characters that part sentences and enclose line numbers while a text is cut.
_CUT, _MARK = "\x01", "\x02"
_LINE = r"\x02\d+\x02[^\p{L}\p{N}\n]*"


def _words(text: Column) -> Column:
    """Words and numbers in lower case; licence is license, and version is v."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"\x02\d+\x02", " "), "licence", "license")
    plain = F.regexp_replace(plain, _ENDINGS, "$1x")
    return F.regexp_extract_all(F.regexp_replace(plain, r"\bversion\b|(?<=gpl)v(?=\d)", " v "), F.lit(r"\p{L}+|\p{N}+"), F.lit(0))


def _terms(words: Column) -> Column:
    """Pairs of neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _pairs(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _telling(words: list[str]) -> list[str]:
    """Phrases that tell a template's licence from others: names with the next word, versions with all from a name up to five words before, or else with the two words before."""
    found = {f" {a} {b} " for a, b in zip(words, words[1:]) if a in NAMES}
    for i, word in enumerate(words):
        if word.isdigit() and not (i and words[i - 1].isdigit()):
            start = max((k for k in range(max(i - 5, 0), i) if words[k] in NAMES), default=max(i - 2, 0))
            found.add(f" {' '.join(words[start : max(i + 1, 2)])} ")
    return sorted(found)


def _contained(terms: Column, template: Column) -> Column:
    """Share of a template's word pairs among the terms."""
    return F.size(F.array_intersect(terms, template)) / F.size(template)


def _key_words(templates: dict[str, list[str]]) -> str:
    """Pattern of which every notice holds a match: the word licence, or the longest word of a template without it."""
    keys = {"licen[cs]"}
    for text in (t for texts in templates.values() for t in texts):
        if not re.search("licen[cs]", text, re.I):
            keys.add(max(re.findall(r"[^\W\d_]+", text), key=len).lower())
    return "(?i)" + "|".join(sorted(keys))


def sentences(documents: DataFrame) -> DataFrame:
    """The sentences of each text: doc_id, marked (with the number of each line, from 0, before it), words.

    A sentence ends before a blank line, and at a full stop, question or exclamation mark before a capital.
    """

    def numbered(line: Column, number: Column) -> Column:
        mark = F.concat(F.lit(_MARK), number.cast("string"), F.lit(_MARK))
        return F.concat(mark, F.regexp_replace(line, F.lit(r"(?<=[.!?])[ \t]+(?=\p{Lu})"), F.concat(F.lit(_CUT), mark)))

    lines = F.transform(F.split(F.translate("text", _CUT + _MARK, "  "), "\n"), numbered)
    ends = rf"(?<=[.!?])\s*\n(?={_LINE}\p{{Lu}})|\n(?={_LINE}(?:\n|$))"
    cut = F.split(F.regexp_replace(F.array_join(lines, "\n"), ends, _CUT), _CUT)
    return documents.where("text is not null").select("doc_id", F.explode(cut).alias("marked")).withColumn("words", _words(F.col("marked")))


def count_bags(worded: DataFrame) -> DataFrame:
    """Sentences with equal ``terms`` in one row: terms in order, and how many of them are learnt and how many stay unseen.

    Half of the different sentences are learnt; the copies of a sentence stay together.
    """
    unseen = F.pmod(F.xxhash64("words"), F.lit(2)) == 0
    split = worded.select(F.array_sort("terms").alias("terms"), unseen.alias("unseen"))
    return split.groupBy("terms").agg(F.count_if(~F.col("unseen")).alias("learnt"), F.count_if("unseen").alias("unseen"))


def licence_notices(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licence notices in documents: doc_id, paragraph, family, probability, likeness, content.

    paragraph is the line, from 0, on which the notice begins, content its sentence, and likeness the
    share of the family's nearest template that it contains. A sentence that names several families
    gives a row for each; a longer notice may give rows for several sentences. Null and empty texts
    have no notices; repeated rows give repeated notices; other columns are ignored.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame([(f, t) for f, texts in templates.items() for t in texts], "family string, content string").withColumn("words", _words(F.col("content")))
    # Each template whole and with any one word left out.
    gaps = known.withColumn("gap", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
    learnt = gaps.select("family", F.filter("words", lambda w, i: i != F.col("gap")).alias("words"))
    held = known.collect()
    vocabulary = sorted({pair for row in held for pair in _pairs(row["words"])})

    def with_terms(texts: DataFrame) -> DataFrame:
        # isin looks each pair up in one set, where array_intersect would build a set of the vocabulary for every sentence.
        return texts.withColumn("terms", F.array_distinct(F.filter(_terms(F.col("words")), lambda pair: pair.isin(vocabulary))))

    alike = F.array_max(F.array(*[_contained(F.col("terms"), F.lit(_pairs(row["words"]))) for row in held]))
    # Written first, so that the few bags are compared with the templates and not every sentence.
    ordinary = materialize(count_bags(with_terms(sentences(documents))), "licence-bags").where(alike < 0.5).cache()
    weight = OTHER_WEIGHT / max(ordinary.agg(F.sum("learnt")).first()[0] or 0, OTHER_WEIGHT)

    families = [OTHER, *sorted(templates)]
    label = F.array_position(F.lit(families), F.col("family")).cast("double") - 1
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    other = ordinary.where("learnt > 0").select(F.lit(OTHER).alias("family"), "terms", (F.col("learnt") * weight).alias("weight"))
    training = hashing.transform(with_terms(learnt).select("family", "terms", F.lit(1.0).alias("weight")).union(other).select(label.alias("label"), "terms", "weight"))
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.0005, maxIter=60, probabilityCol="chances", predictionCol="predicted").fit(training)

    def classified(texts: DataFrame) -> DataFrame:
        return model.transform(hashing.transform(texts)).withColumn("chances", vector_to_array("chances")).withColumn("probability", 1 - F.col("chances")[0])

    # The probability of a licence that one in a thousand ordinary sentences reaches, by half of them that weren't learnt.
    least = classified(ordinary.where("unseen > 0")).agg(F.percentile("probability", F.lit(0.999), F.col("unseen"))).first()[0] or 0.0
    ordinary.unpersist()
    least = min(max(least, 0.5), 0.95)
    worded = with_terms(sentences(documents.where(F.col("text").rlike(_key_words(templates))))).where(F.size("terms") > 0)
    found = classified(materialize(worded, "licence-candidates")).where(F.col("probability") >= least)

    said = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))

    def nearest(family: str) -> Column:
        """Whether the model finds the family possible and one of its templates confirms it, likeness to the nearest, the family, and that template's word pairs."""
        possible = F.col("chances")[families.index(family)] >= POSSIBLE

        def compare(row) -> Column:
            likeness = _contained(F.col("terms"), F.lit(_pairs(row["words"])))
            agrees = reduce(and_, (said.contains(phrase) for phrase in _telling(row["words"])), possible & (likeness >= CONFIRMED))
            return F.struct(agrees.alias("confirmed"), likeness.alias("likeness"), F.lit(family).alias("family"), F.lit(_pairs(row["words"])).alias("pairs"))

        return F.array_max(F.array(*[compare(row) for row in held if row["family"] == family]))

    compared = found.withColumn("nearest", F.array(*map(nearest, sorted(templates))))
    named = F.filter("nearest", lambda n: n["confirmed"])
    closest = F.array_max("nearest")
    unnamed = F.array(F.struct(F.lit(False).alias("confirmed"), closest["likeness"].alias("likeness"), F.lit(UNKNOWN).alias("family"), F.col("terms").alias("pairs")))
    notices = compared.withColumn("notice", F.explode(F.when(F.size(named) > 0, named).otherwise(unnamed)))
    lines = F.split("marked", "\n")
    first = F.coalesce(F.get(F.filter(lines, lambda line: F.arrays_overlap(_terms(_words(line)), F.col("notice.pairs"))), F.lit(0)), F.get(lines, F.lit(0)))
    return notices.select("doc_id", F.regexp_extract(first, r"\x02(\d+)\x02", 1).cast("int").alias("paragraph"), "notice.family", "probability", "notice.likeness",
                          F.trim(F.regexp_replace("marked", r"\x02\d+\x02", "")).alias("content"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
