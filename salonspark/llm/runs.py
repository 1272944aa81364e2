"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonspark.llm import best_fit, licences, mixing, near_duplicates, packing, quality_classifier, quality_rules, surrogates, token_counts, toxicity, vector_codes, vector_search
from salonspark.llm.samples import labelled_sample, saved, small_or_shuffled
from salonspark.llm.words import word_count

#: Key of the surrogates; set SURROGATE_KEY to a secret of your own where results leave the house.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "surrogates")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it is too long for a 1024-token context."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_count(docs, tokenizer("byte_bpe_50k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of at most 4096 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of good quality for every document; a third of the ids is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    sample = labelled_sample(table(spark, folder, "labels").where(~held_out), "quality")
    scored = quality_classifier.with_quality(docs, quality_classifier.fit(docs, sample), into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, with all well-rated documents as the trusted text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    trusted = table(spark, folder, "labels").where("quality = 1")
    ratios = quality_rules.log_ratios(quality_rules.bucket_counts(docs, trusted).toPandas())
    return quality_rules.with_quality_rules(docs, ratios).select("doc_id", "rules.*")


def document_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = labelled_sample(table(spark, folder, "labels").where(~held_out), "toxic", toxicity.LABELLED_ROWS)
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, sample))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.size("toxicity.passages").alias("n_passages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix to target weights takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("n")), F.col("n"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with e-mail addresses, numbers, network addresses, names and secrets replaced by surrogates."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key=SURROGATE_KEY)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licences.licence_notices(docs, *licences.fit(docs))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in as few sequences of at most 1024 tokens as possible."""
    pieces = best_fit.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 2, best_fit.Limits(1024))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, with its error, that of all vectors with its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    codebooks = vector_codes.fit(vectors)
    coded = saved(vector_codes.vector_codes(vectors, codebooks, "label"))
    errors = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(small_or_shuffled(errors), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
