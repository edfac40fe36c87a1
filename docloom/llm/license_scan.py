"""Finding licence notices in documents.

A paragraph is the text between blank lines. It is classified by its words and word pairs
with a logistic regression trained on short notices of each licence family and on ordinary
paragraphs of the corpus. A notice that no family claims with enough probability is unknown,
and a claim stands only if the paragraph holds most of the word pairs of one of the family's
notices. Training uses a bounded sample; scanning classifies every paragraph of every
document with built-in expressions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written

#: Notices by family, as projects and pages word them.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License, Version 2.0.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This project is licensed under the MIT License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU General Public License, version 2 or later.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.",
        "This project is licensed under the 3-Clause BSD License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "all-rights-reserved": ["All rights reserved."],
}
#: Paragraphs of the corpus that the classifier learns as no notice or is calibrated on, at most.
BACKGROUND = 2000
#: A term in more than this part of ordinary paragraphs tells nothing of licences.
COMMON = 0.01
#: Part of the ordinary paragraphs kept from training that must stay below the probability a claim needs.
CALIBRATED = 0.99
#: Share of a notice's word pairs that a paragraph must hold.
LEAST_SHARE = 0.8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(notice: str) -> list[str]:
    words = re.findall(r"[^\W_]+", notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


NOTICE_PAIRS = [(family, _pairs(notice)) for family, notices in NOTICES.items() for notice in notices]
#: The words and word pairs of all notices: no other term of a paragraph matters.
TERMS = sorted({term for _, pairs in NOTICE_PAIRS for pair in pairs for term in (pair, *pair.split())})


def _terms(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words that notices have; pairs hold a space."""
    words = _words(text)
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_intersect(F.concat(words, pairs), F.lit(TERMS))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that later filters read; added plainly, the optimizer would work it out again in each of them."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _notice_share(family: Column | None = None) -> Column:
    """The most word pairs of one notice, of ``family`` if given, that ``terms`` hold."""
    held = lambda pairs: F.size(F.array_intersect("terms", F.lit(pairs))) / F.lit(float(len(pairs)))
    return F.greatest(F.lit(0.0), *(held(pairs) if family is None else F.when(family == own, held(pairs)) for own, pairs in NOTICE_PAIRS))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its number from 0) and its text, for all runs of lines that are not blank."""
    runs = F.filter(F.split(F.col("text").cast("string"), r"\n\s*\n"), lambda run: run.rlike(r"\S"))
    return docs.select("doc_id", F.posexplode(runs).alias("paragraph", "line"))


@dataclass
class Classifier:
    """Weights of each term for no notice and for every family, and the probability that a claim needs."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    needed: float = 0.5

    def scored(self, lines: DataFrame) -> DataFrame:
        """Adds to rows with ``terms`` the likeliest family, its probability and that of any notice."""
        table = F.map_from_arrays(F.lit(list(self.weights)), F.array(*(F.lit(w) for w in self.weights.values())))
        found = F.transform(F.array_intersect("terms", F.lit(list(self.weights))), lambda term: F.try_element_at(table, term))
        of_class = lambda k: lambda total, weights: total + weights[k]
        sums = F.array(*(F.aggregate("found", F.lit(b), of_class(k)) for k, b in enumerate(self.intercepts)))
        rated = _once(_once(lines, "found", found), "sums", sums)
        whole = F.aggregate("sums", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("sums")))
        best = F.array_max(F.slice("sums", 2, len(NOTICES)))
        return rated.withColumns({
            "probability": F.exp(best - F.array_max("sums")) / whole,
            "notice": 1 - F.exp(F.col("sums")[0] - F.array_max("sums")) / whole,
            "family": F.element_at(F.lit(list(NOTICES)), F.array_position(F.slice("sums", 2, len(NOTICES)), best).cast("int")),
        }).drop("found", "sums")


def train(background: DataFrame) -> Classifier:
    """Learns from NOTICES against ``background``, paragraphs (``line``) of the corpus.

    Those that hold a notice are left out. Half of the others are kept from training; a
    claim needs more probability than nearly all of them give to a family.
    """
    spark = background.sparkSession
    examples = [(float(k + 1), line) for k, lines in enumerate(NOTICES.values()) for line in lines]
    notices = spark.createDataFrame(examples, "label double, line string").select("label", F.lit(100.0).alias("weight"), _terms(F.col("line")).alias("terms"), F.lit(False).alias("kept_out"))
    ordinary = background.select(F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"), _terms(F.col("line")).alias("terms"), (F.crc32("line") % 2 == 1).alias("kept_out"))
    rows = written(notices.unionByName(ordinary.where(_notice_share() < LEAST_SHARE)), "notice-examples")
    learnt = rows.where("not kept_out")
    # a row per term of the notices at most
    counts = learnt.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count_if(F.col("label") == 0).alias("n")).collect()
    most = COMMON * learnt.where("label = 0").count()
    terms = sorted(r.term for r in counts if r.n <= most)
    features = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features").setBinary(True).transform(learnt)
    fitted = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, maxIter=60).fit(features.select("features", "label", "weight"))
    weights = fitted.coefficientMatrix.toArray()
    model = Classifier({t: weights[:, k].tolist() for k, t in enumerate(terms)}, fitted.interceptVector.toArray().tolist())
    usual = model.scored(rows.where("kept_out")).agg(F.percentile("probability", CALIBRATED)).first()[0]
    model.needed = max(model.needed, usual or 0.0)
    return model


def find_licenses(docs: DataFrame, model: Classifier | None = None, background: int = BACKGROUND) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text), one row per paragraph that is more likely one than not.

    Returns doc_id, paragraph (number from 0 of the run of lines without a blank one), family,
    probability and notice_share (the most word pairs of one of the family's notices that the
    paragraph holds). The family is ``unknown`` for notices that no family claims. Without a
    ``model`` one is trained against ``background`` paragraphs of the documents at most,
    chosen by a hash of their text.

    Null and empty texts have no paragraphs; repeated rows are scanned each; other columns
    are ignored. No rows give no rows.
    """
    if model is None:
        chosen = paragraphs(docs).select("line").orderBy(F.xxhash64("line"), "line").limit(background)
        model = train(written(chosen, "background"))
    rated = model.scored(_once(paragraphs(docs), "terms", _terms(F.col("line"))).drop("line").where(F.size("terms") > 0))
    claimed = rated.where("notice > 0.5").withColumn("notice_share", _notice_share(F.col("family")))
    sure = (F.col("probability") > model.needed) & (F.col("notice_share") >= LEAST_SHARE)
    return claimed.select("doc_id", "paragraph", F.when(sure, F.col("family")).otherwise("unknown").alias("family"), "probability", "notice_share")
