"""From raw documents to packed training sequences.

Low-quality documents go first, then near-duplicates. Personal data is replaced in what is left, the sources are
mixed to their target weights, and the mix is packed into sequences of 4096 tokens. Every stage is written as
Parquet and read again by the next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonspark.llm import mixing, near_duplicates, packing, quality_classifier, surrogates
from salonspark.llm.runs import SURROGATE_KEY, table, tokenizer
from salonspark.llm.samples import labelled_sample, saved, small_or_shuffled, without_ids
from salonspark.llm.words import word_count
from salonspark.session import work_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely of good quality than not; all of them if there are no labels to learn from."""
    model = quality_classifier.fit(docs, labelled_sample(table(spark, folder, "labels"), "quality"))
    return quality_classifier.with_quality(docs, model, into="_quality").where("_quality >= 0.5").drop("_quality")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, and one row of it; rows without an id stay."""
    found = saved(near_duplicates.near_duplicates(docs).select("doc_id", "kept"))
    left = without_ids(docs, found.where("not kept").select("doc_id"))
    repeated = saved(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    single = left.join(small_or_shuffled(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without_ids(left, repeated).unionByName(single)


def private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced and `n_chars` counted anew."""
    changed = surrogates.with_surrogates(docs, SURROGATE_KEY, count="_entities").drop("_entities")
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else changed


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    copies = mixing.with_copies(docs, word_count(F.col("text")), into="_mix").where("_mix.copies > 0")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))).drop("_mix", "_copy")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=2)


STAGES = [("quality", good_quality), ("near duplicates", one_of_each), ("personal data", private), ("source mix", mixed), ("packing", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the documents of a folder and returns the packed sequences."""
    docs, results = table(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
