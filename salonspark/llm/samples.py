"""Bounded samples and small results that the fitting steps share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.session import checkpoint_root

#: Ids up to which a list of documents is sent to every task instead of shuffling the texts (8 bytes each).
BROADCAST_IDS = 4_000_000

#: Labelled documents that a model is fitted on at most (about; the sample is drawn by hash).
LABELLED_ROWS = 60_000


def labelled_sample(labels: DataFrame, label: str, rows: int = LABELLED_ROWS, doc_id: str = "doc_id") -> DataFrame:
    """`doc_id` and `label` of about `rows` labelled documents at most, the same ones in every run.

    Rows without an id or a label are left out. The size is bounded, so the sample may be broadcast.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    n = known.count()
    steps = 1 << 20
    return known if n <= rows else known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < int(steps * rows / n))


def labelled_texts(docs: DataFrame, sample: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `text` and `label` of the sampled documents; the texts are not shuffled."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")


def saved(df: DataFrame) -> DataFrame:
    """The rows, written to the session's shared checkpoint folder: later steps read them instead of making them anew."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_or_shuffled(ids: DataFrame) -> DataFrame:
    """A saved list of ids, marked for broadcasting if it has no more than BROADCAST_IDS."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is not in the list; rows without an id stay."""
    return docs.join(small_or_shuffled(saved(ids)), "doc_id", "left_anti").select(docs.columns)
