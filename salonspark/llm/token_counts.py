"""Token counts of documents by a two-tier lookup in the tasks that read them.

The lengths of the corpus's most frequent pre-tokens travel to every worker in a small broadcast table;
whatever is not in it is encoded once and kept in the worker's own cache. No pre-token is shuffled: the
frequent ones are found with a mergeable sketch of fixed size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import saved
from salonspark.llm.tokens import load, pretoken_lengths, shipped_tokenizer

#: Pre-tokens in the broadcast table, and those the sketch follows to find them.
FREQUENT, TRACKED = 8_192, 32_768

#: Groups in which the sketches of all tasks are merged before the last step.
MERGERS = 32


def frequent_pretokens(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent pre-tokens of all documents, about FREQUENT of them."""
    runs = docs.select(F.explode(F.split(F.col(text), r"(?<=\S)(?=[ \n]\S)")).alias("run"))
    # Sketches of the tasks meet in MERGERS groups first, so that no task receives all of them.
    grouped = runs.where("length(run) between 1 and 32").withColumn("merger", F.spark_partition_id() % MERGERS)
    merged = saved(grouped.groupBy("merger").agg(F.expr(f"approx_top_k_accumulate(run, {TRACKED})").alias("sketch")))
    if merged.isEmpty():
        return []
    # A named group, as the sketch of a partition without rows knows no item type and cannot be written.
    top = merged.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")).select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top"))
    return [item["item"] for item in top.first()["top"] or [] if item["item"]]


def with_token_count(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of every whole text, exactly as the tokenizer gives it.

    Strings of special tokens inside a text count as the tokenizer's default treats them; none are added.
    Null and empty texts have 0 tokens. A column that is already named `into` is replaced, others stay.
    """
    definition = shipped_tokenizer(docs.sparkSession, tokenizer_file)
    tokenizer = load(definition.value)
    frequent = {run: len(tokenizer.encode(run, add_special_tokens=False)) for run in frequent_pretokens(docs, text)}
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        lengths = pretoken_lengths(definition, table)
        return pd.Series([lengths.of_text(t) for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text)))
