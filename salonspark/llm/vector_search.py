"""Exact nearest vectors by inner product, with bounds that spare most multiplications.

Queries and candidates are dealt into shards of bounded size; each pair of shards meets in one task. There the
candidates come in order of falling length. Both sides are rotated so that the first coordinates hold most of the
vectors' length; the inner product over these, plus the Cauchy-Schwarz bound of the rest, rules candidates out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a shard, about, and candidates compared at once.
QUERIES, CANDIDATES, CHUNK = 2_048, 8_192, 1_024

#: Vectors that the rotation is fitted on, about, and the coordinates of the first comparison.
ROTATION_ROWS, HEAD = 10_000, 16


def whole_vectors(vectors: DataFrame, scale: int, vec_id: str, vector: str) -> DataFrame:
    """`vec_id` and `parts`, each component times `scale` rounded down; vectors with a component that is no number are left out."""
    sound = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(sound & F.col(vec_id).isNotNull()).select(F.col(vec_id).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("parts"))


def matrix(parts: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(parts), width), np.int64)
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out


def rotation(whole: DataFrame, rows: int, width: int) -> np.ndarray:
    """Orthogonal matrix whose first columns hold most of the length of a bounded sample of the vectors."""
    steps = 1 << 20
    drawn = whole.where(F.pmod(F.xxhash64("vec_id"), F.lit(steps)) < int(min(1.0, ROTATION_ROWS / max(rows, 1)) * steps))
    sample = matrix(drawn.select("parts").toPandas()["parts"], width).astype(float)
    return np.linalg.svd(sample.T @ sample)[0]


def best_of_shard(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, turn: np.ndarray) -> pd.DataFrame:
    """The k best candidates of each query as (query_id, vec_id, score), ties to the smaller id."""
    width = len(turn)
    q, c = matrix(queries["parts"], width), matrix(candidates["parts"], width)
    q_ids, c_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    lengths = np.linalg.norm(c.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    c, c_ids, lengths = c[order], c_ids[order], lengths[order]
    q_turned, q_lengths = q @ turn, np.linalg.norm(q.astype(float), axis=1)
    q_rest = np.linalg.norm(q_turned[:, HEAD:], axis=1)
    slack = 1 + 1e-9 * q_lengths * (lengths[0] if len(lengths) else 0)
    floor = np.full(len(q), -np.inf)  # the k-th best score so far
    found = np.zeros((0, 3), np.int64)  # query, candidate, score
    for start in range(0, len(c), CHUNK):
        if np.all(q_lengths * lengths[start] + slack < floor):
            break
        part = c[start : start + CHUNK]
        turned = part @ turn
        bound = q_turned[:, :HEAD] @ turned[:, :HEAD].T + np.outer(q_rest, np.linalg.norm(turned[:, HEAD:], axis=1))
        one, other = np.nonzero(bound + slack[:, None] >= floor[:, None])
        apart = q_ids[one] != c_ids[start + other]
        one, other = one[apart], other[apart]
        for at in range(0, len(one), 1 << 18):  # bounds the memory of the exact products
            i, j = one[at : at + (1 << 18)], other[at : at + (1 << 18)]
            scores = np.einsum("ij,ij->i", q[i], part[j])
            good = scores >= floor[i]
            found = np.vstack([found, np.column_stack([i[good], start + j[good], scores[good]])])
        found = found[np.lexsort((c_ids[found[:, 1]], -found[:, 2], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - first
        last = place == k - 1
        floor[found[last, 0]] = found[last, 2]
        found = found[place < k]
    return pd.DataFrame({"query_id": q_ids[found[:, 0]], "vec_id": c_ids[found[:, 1]], "score": found[:, 2]})


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the greatest inner product for each query: `query_id`, `rank` from 1, `vec_id`, `score`.

    `is_query` tells from `vec_id` which rows are queries; every other row is a candidate for them. Scores are exact
    integer products of components times `scale`, rounded down; ties go to the smaller id. Vectors that are null,
    empty or hold a component that is no finite number take no part. Shorter vectors count as filled up with
    zeros, and repeated rows count once. Other columns are left out.
    """
    whole = whole_vectors(vectors, scale, vec_id, vector)
    rows, width = whole.agg(F.count("*"), F.max(F.size("parts"))).first()
    kind = whole.schema["vec_id"].dataType
    schema = T.StructType([T.StructField("query_id", kind), T.StructField("vec_id", kind), T.StructField("score", T.LongType())])
    turn = rotation(whole, rows, width or 1)
    whole = whole.distinct()  # before the shards: copies of a near vector would take the places of others
    asked = whole.where(is_query)
    query_shards, shards = -(-asked.count() // QUERIES) or 1, -(-rows // CANDIDATES) or 1

    def dealt(side: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    queries = dealt(asked, "query_shard", query_shards, "shard", shards).groupBy("query_shard", "shard")
    candidates = dealt(whole, "shard", shards, "query_shard", query_shards).groupBy("query_shard", "shard")
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame] = lambda q, c: best_of_shard(q, c, k, turn)
    best = queries.cogroup(candidates).applyInPandas(compare, schema).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
