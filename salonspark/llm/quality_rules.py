"""Quality rules: fixed base rules, then a comparison of trusted text with the whole corpus.

Word n-grams are hashed into buckets. A document's verdict is the mean, over its n-grams, of the log ratio of
the bucket's share in trusted documents to its share in all documents. Counting adds up small tables made by
each task, so no n-gram is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import saved, small_or_shuffled
from salonspark.llm.statistics import counts, word_codes

BUCKETS = 1 << 16

#: Shares are smoothed as if every bucket had been seen this often.
PRIOR = 3.0

#: Mean log ratio from which a document passes.
LEAST_RATIO = -0.1

RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double, base_failed boolean, kept boolean"


def buckets(codes: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and word pairs, as far as it has them."""
    words = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[codes]
    pairs = (words[:-1] * np.uint64(0x9E3779B1) + words[1:]) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([words % np.uint64(BUCKETS), pairs >> np.uint64(48)]).astype(np.int64)


def bucket_counts(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """N-grams by bucket: in all documents (`corpus`) and in the trusted ones (`target`).

    `trusted` holds the ids of all trusted documents, of which each counts. Only a very long list makes Spark shuffle the texts.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for content, target in zip(batch["text"], batch["trusted"], strict=True):
                if content:
                    found = np.bincount(buckets(*word_codes(content)), minlength=BUCKETS)
                    total[0] += found
                    if target:
                        total[1] += found
        seen = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": seen, "corpus": total[0][seen], "target": total[1][seen]})

    ids = saved(trusted.select(F.col(doc_id).alias("doc_id"), F.lit(True).alias("trusted")).dropna().distinct())
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(small_or_shuffled(ids), "doc_id", "left")
    by_task = marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")).mapInPandas(run, "bucket long, corpus long, target long")
    return by_task.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def log_ratios(counted: pd.DataFrame) -> np.ndarray:
    """Log of trusted share to corpus share by bucket; 0 everywhere without trusted text."""
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[counted["bucket"]], target[counted["bucket"]] = counted["corpus"], counted["target"]
    if not target.sum():
        return np.zeros(BUCKETS)
    shares = corpus / corpus.sum()
    smoothed = (target + PRIOR * BUCKETS * shares) / (target.sum() + PRIOR * BUCKETS)
    return np.log(np.divide(smoothed, shares, out=np.ones(BUCKETS), where=shares > 0))


def with_quality_rules(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO, text: str = "text", into: str = "rules") -> DataFrame:
    """Adds a struct with the base counts, `log_ratio`, `base_failed` and `kept` of every whole text.

    A text fails the base rules with fewer than 50 words, or if over half of its words lie in three-word windows
    that it repeats. A null text counts as an empty one, which fails. A column named `into` is replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            codes, distinct = word_codes(content or "")
            n = len(codes)
            found = counts(content or "", codes)
            ratio = float(table.value[buckets(codes, distinct)].mean()) if n else 0.0
            failed = n < 50 or 100 * found[3] > 50 * n
            rows.append((n, *found, ratio, failed, not failed and ratio >= least_ratio))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in RESULT.split(", ")])

    return docs.withColumn(into, judge(F.col(text)))
