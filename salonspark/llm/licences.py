"""Finding licence notices: a trained paragraph classifier, confirmed by the notices it was trained on.

The words and word pairs that a paragraph shares with the examples are hashed into a sparse vector. Logistic
regression names the licence family or `unknown`. A named family counts only if its chance is above what ordinary
paragraphs reach, and if enough of the paragraph's word pairs stand in a notice of that family. Both the regression
and that limit are learnt from all paragraphs: those with the same shared words are one weighted example.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import saved
from salonspark.llm.words import let

#: Common wordings of licence notices by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Released under the GNU GPL version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the 3-Clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "AGPL-3.0": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "BSD-2-Clause": [
        "Released under the 2-Clause BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
}
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]

#: Paragraphs about licences that name none of the families, as examples of `unknown`.
OTHER_PARAGRAPHS = ["All rights reserved.", "See the license agreement for the terms of use.", "The driver's license was issued in 2004.", "This document is confidential and released under no license.", "The work was released under great pressure.", "The permission is granted by the owner of the building."]

#: Wordings that grant a licence, whichever it is, in lower-case words.
GRANT = r"\blicen[sc]ed under (?!no )|\b(?:released|distributed|available|published|provided) under (?!no )(?:\S+ ){0,8}licen[sc]e\b|\bspdx-license-identifier\b"

#: Hashed n-grams, and the least share of a notice's or paragraph's word pairs that both have.
N_GRAMS, LEAST_SHARED = 1 << 12, 0.6


def word_list(paragraph: Column) -> Column:
    """Lower-case words, with dots and dashes inside them (2.0, gpl-3.0) but no marks around them."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `paragraph` (its line number from 0) and `words` of every line with a word."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike(r"\p{L}")).select("doc_id", "paragraph", word_list(F.col("line")).alias("words"))


def example_words(text: str) -> list[str]:
    """The words of an example, as `word_list` gives them."""
    return re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", text.lower())


def example_pairs(text: str) -> set[str]:
    """The different word pairs of an example."""
    return {f"{a} {b}" for a, b in pairwise(example_words(text))}


#: Every word and word pair of the examples, and the word pairs of the longest notice.
EXAMPLES = [*OTHER_PARAGRAPHS, *(text for texts in NOTICES.values() for text in texts)]
EXAMPLE_WORDS = frozenset(word for text in EXAMPLES for word in example_words(text))
EXAMPLE_PAIRS = frozenset(pair for text in EXAMPLES for pair in example_pairs(text))
MOST_PAIRS = max(len(example_pairs(text)) for text in EXAMPLES)


def evidence(words: Column) -> Column:
    """What a paragraph's family is judged by: `terms`, its words and word pairs that examples have too, in order, and
    `n_pairs`, the number of its different word pairs, up to that of the longest notice."""

    # Made here, as Spark reads the result type with the running session.
    @F.pandas_udf("terms array<string>, n_pairs int")
    def judged_by(joined: pd.Series) -> pd.DataFrame:
        rows = []
        for text in joined:
            words = text.split(" ")
            pairs = set(map(" ".join, pairwise(words)))
            rows.append((sorted(EXAMPLE_WORDS.intersection(words) | (EXAMPLE_PAIRS & pairs)), min(len(pairs), MOST_PAIRS)))
        return pd.DataFrame(rows, columns=["terms", "n_pairs"])

    return judged_by(F.concat_ws(" ", words))


def notice_pairs() -> Column:
    """The distinct word pairs of every known notice, as one constant."""
    known = [{"family": family, "pairs": sorted(example_pairs(text))} for family, texts in NOTICES.items() for text in texts]
    return F.from_json(F.lit(json.dumps(known)), "array<struct<family:string,pairs:array<string>>>")


def shared_pairs(found: Column, family: Column | None = None) -> Column:
    """Greatest share of word pairs that a paragraph, given by its evidence, has in common with a notice, of the family if one is given.

    The share is of the shorter of the two, so a notice inside a long paragraph and a part of a long notice count.
    """

    def share(notice: Column, of: Column) -> Column:
        common = F.size(F.array_intersect(notice["pairs"], of["terms"])) / F.greatest(F.least(F.size(notice["pairs"]), of["n_pairs"]), F.lit(1))
        return common if family is None else F.when(notice["family"] == family, common).otherwise(0.0)

    return let(found, lambda of: F.array_max(F.transform(notice_pairs(), lambda notice: share(notice, of))))


def classified(found: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds the likeliest named `family` of each paragraph and its `chance`, judged by the column `evidence`."""
    chances = F.slice(vector_to_array("probability"), 2, len(NOTICES))
    scored = model.transform(found.withColumn("terms", F.col("evidence.terms"))).select(*found.columns, chances.alias("chances"))
    best = F.array_max("chances")
    return scored.select(*found.columns, F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position("chances", best).cast("int")).alias("family"), best.alias("chance"))


def ordinary_paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The `evidence` of all paragraphs that are no known notice, with `n`, the number of paragraphs that have it."""
    found = paragraphs(docs, doc_id, text).select(evidence(F.col("words")).alias("evidence"))
    return found.groupBy("evidence").agg(F.count(F.lit(1)).alias("n")).where(shared_pairs(F.col("evidence")) < LEAST_SHARED)


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[PipelineModel, float]:
    """The classifier and the least chance of a named family, both learnt from every paragraph of the documents.

    That chance is what one in a thousand ordinary paragraphs reaches, and at least 0.5.
    """
    ordinary = saved(ordinary_paragraphs(docs, doc_id, text))
    n = ordinary.agg(F.sum("n")).first()[0] or 1
    written = [(float(k), t) for k, name in enumerate(FAMILIES) for t in NOTICES.get(name, OTHER_PARAGRAPHS)]
    notices = docs.sparkSession.createDataFrame(written, "label double, line string").select(evidence(word_list(F.col("line")))["terms"].alias("terms"), "label", F.lit(1.0).alias("weight"))
    # All ordinary paragraphs together weigh as much as the examples, however many documents there are.
    weight = F.col("n") * F.lit(len(written) / n)
    examples = ordinary.select("evidence.terms", F.lit(0.0).alias("label"), weight.alias("weight")).unionByName(notices)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=N_GRAMS, binary=True),
        LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-3, maxIter=15),
    ]
    model = Pipeline(stages=stages).fit(examples)
    # Chances are rounded up to four digits, so that their counts stay few.
    reached = classified(ordinary, model).groupBy(F.ceil("chance", F.lit(4)).cast("double").alias("chance")).agg(F.sum("n").alias("n"))
    usual = reached.agg(F.percentile("chance", 0.999, F.col("n"))).first()[0]
    return model, max(0.5, usual or 0.0)


def licence_notices(docs: DataFrame, model: PipelineModel, least_chance: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice: `doc_id`, `paragraph`, `family`, `chance` and `shared` (with a known notice).

    A paragraph that grants a licence of no known family has the family `unknown`, with the values of the likeliest one.
    Documents without a notice, and null or empty texts, have no row. Repeated documents repeat their rows; other
    columns are left out.
    """
    grants, likely = F.concat_ws(" ", "words").rlike(GRANT), F.col("chance") >= least_chance
    judged = classified(paragraphs(docs, doc_id, text).withColumn("evidence", evidence(F.col("words"))), model).where(likely | grants)
    found = judged.withColumn("shared", shared_pairs(F.col("evidence"), F.col("family")))
    family = F.when(likely & (F.col("shared") >= LEAST_SHARED), F.col("family")).when(grants, UNKNOWN)
    return found.withColumn("family", family).where("family is not null").drop("words", "evidence")
