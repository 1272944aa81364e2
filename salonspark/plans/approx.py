"""Approximate reports for very large histories: distinct clients per month, heavy-hitter
procedures and daily-revenue quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.functions.dates import month_key
from salonspark.operators.joins import priced_rows
from salonspark.tables import SalonTables

# Ids the frequency sketches follow: counts are then off by less than 0.05% of all rows.
TRACKED_IDS = 10_000

# Groups in which the sketches of all tasks meet before the last merge.
MERGE_GROUPS = 64


def approx_unique_clients_monthly(t: SalonTables) -> DataFrame:
    """Distinct clients per month from a theta sketch, and the exact count of procedures.

    The sketch counts up to 16,384 clients exactly; above, its standard error is 0.8%.
    """
    sessions = t.sessions.select("session_id", "client_id", "procedure_id", "date")
    rows = priced_rows(sessions, t.procedures, ()).withColumn("month_year", month_key("date"))
    return (
        rows.groupBy("month_year")
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("client_id", 14)).alias("approx_unique_clients"),
            F.count("session_id").alias("total_procedures"),
        )
        .orderBy(F.col("month_year").asc_nulls_first())
    )


def approx_top_procedures(t: SalonTables, min_share: float = 0.01) -> DataFrame:
    """Procedure ids holding at least `min_share` of all session rows (copies included), found in one
    pass with frequency sketches of fixed size; rows without procedure id are ignored."""
    ids = t.sessions.select("procedure_id").filter(F.col("procedure_id").isNotNull())
    grouped = ids.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy("merge_group")
    sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(procedure_id, {TRACKED_IDS})").alias("sketch"), F.count("*").alias("n")
    )
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_IDS})").alias("sketch"), F.sum("n").alias("n"))
    found = merged.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")))
    return (
        found.filter(F.col("count") >= min_share * F.col("n"))
        .select(
            F.col("item").alias("procedure_id"),
            F.col("count").alias("approx_count"),
            (F.col("count") / F.col("n")).alias("share"),
        )
        .orderBy(F.col("approx_count").desc(), "procedure_id")
    )


def approx_daily_revenue_quantiles(t: SalonTables, accuracy: int = 10000) -> DataFrame:
    """Per month: the number of days with revenue and approximate median and 90th percentile of daily
    revenue (rank error about 1/`accuracy` of the days)."""
    sessions = t.sessions.select("procedure_id", "date")
    per_day = (
        priced_rows(sessions, t.procedures, ("price",))
        .groupBy("date")
        .agg(F.sum("price").cast("double").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (
        per_day.groupBy(month_key("date").alias("month_year"))
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select(
            "month_year",
            "days",
            F.col("q")[0].alias("p50_daily_revenue"),
            F.col("q")[1].alias("p90_daily_revenue"),
        )
        .orderBy(F.col("month_year").asc_nulls_first())
    )
