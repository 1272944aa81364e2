"""Sliced running sums against the plain per-key window they replace."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from salonspark.operators.running import earlier_sums
from salonspark.sources.parquet import read_tables


def _plain_window(df, key, order, values):
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    for name, value in values.items():
        df = df.withColumn(name, F.coalesce(F.sum(value.cast("bigint")).over(w), F.lit(0)))
    return df


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sliced_sums_equal_plain_window_on_built_rows(spark):
    start = dt.datetime(2024, 3, 1, 9, 0, 0)
    rows = []
    # One busy key with many rows per hour, including rows at the same instant (ties broken by id).
    for i in range(400):
        rows.append((i, 1, start + dt.timedelta(minutes=7 * (i // 3)), i % 4 == 0))
    # A few quiet keys, a key with a null flag, a null key and a null instant.
    rows += [
        (1000, 2, start, True),
        (1001, 2, start + dt.timedelta(days=40), None),
        (1002, 2, start + dt.timedelta(days=40, seconds=1), True),
        (1003, 3, start, None),
        (1004, None, start, True),
        (1005, None, start + dt.timedelta(hours=5), True),
        (1006, 4, None, True),
        (1007, 4, start, True),
    ]
    df = spark.createDataFrame(rows, "id long, k long, at timestamp, flag boolean")
    values = {"earlier_flags": F.col("flag").cast("int"), "earlier_rows": F.lit(1)}
    got = earlier_sums(df, "k", F.date_trunc("hour", "at"), ["at", "id"], values)
    want = _plain_window(df, "k", ["at", "id"], values)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_sliced_sums_equal_plain_window_on_odd_claims(spark, odd):
    claims = read_tables(spark, odd).claims.select("claim_id", "client_id", "created_at", "outcome")
    values = {
        "prior_no_shows": (F.col("outcome") == "no_show").cast("int"),
        "prior_closed": F.col("outcome").isNotNull().cast("int"),
    }
    # Copies share a claim id, so the order is completed by the remaining columns for the check.
    order = ["created_at", "claim_id", "outcome"]
    got = earlier_sums(claims, "client_id", F.date_trunc("hour", "created_at"), order, values)
    want = _plain_window(claims, "client_id", order, values)
    assert got.count() == claims.count()
    assert _rows(got) == _rows(want)


def test_sliced_sums_dealt_over_named_tasks(spark):
    """The rows of a large input go to as many tasks as are named, with the same sums."""
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 600)
    df = spark.range(3_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 7 % 3).alias("k"), at.alias("at"))
    values = {"earlier_rows": F.lit(1)}
    got = earlier_sums(df, "k", F.date_trunc("hour", "at"), ["at", "id"], values, tasks=23)
    assert _rows(got) == _rows(_plain_window(df, "k", ["at", "id"], values))
    assert got.rdd.getNumPartitions() == 23
