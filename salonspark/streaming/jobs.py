"""Streaming reports over session and claim rows as they are entered.

Two patterns are used:

* Reports that need exact distinct counts over unbounded lateness (daily revenue, the monthly
  summary) run `foreachBatch`: each micro-batch is added to a store partitioned by
  (month key, batch id) and the months it touches are recomputed and overwritten in the result
  table.  Both writes replace exactly what the batch id owns, so a batch replayed after a crash
  never counts twice; the streaming checkpoint makes every batch run at least once.
* Reports Spark can keep in its own state run as stateful streaming queries: hourly entries
  (watermarked windows, append mode, exact distinct sessions through a set for each hour) and
  claim outcomes (global de-duplication of claim ids, then counts).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salonspark.functions.dates import calendar_month, instant_wall_clock, lenient_day, month_key, strict_day, wall_clock_instant
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans import daily
from salonspark.plans.jobs import append_to_month_store, read_month_store, refresh_summary_months, stored_month, touched_months
from salonspark.tables import SESSIONS_SCHEMA, SalonTables


def _run(writer, trigger_once: bool, wait: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------------------------
# Month-refreshed results (daily revenue, monthly summary)


def refresh_daily_revenue_months(
    spark: SparkSession, store: str, procedures: DataFrame, result_path: str, months: list
) -> None:
    """Recomputes daily revenue for every date of the given month keys and overwrites only those
    months in the result table (partitioned by month key)."""
    if not months:
        return
    sessions = read_month_store(spark, store, months).select(*SESSIONS_SCHEMA.names)
    empty_clients = spark.createDataFrame([], "client_id bigint, client_name string")
    rows = daily.daily_total_revenue(SalonTables(sessions, procedures, empty_clients))
    (
        rows.withColumn("month_partition", stored_month(month_key("date")))
        .repartition(spark.sparkContext.defaultParallelism, "month_partition")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_partition")
        .parquet(result_path)
    )


def _month_refresh_batch(
    store: str, refresh: Callable[[SparkSession, list], None]
) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*SESSIONS_SCHEMA.names).persist()
        try:
            months = touched_months(batch)
            append_to_month_store(batch, store, batch_id)
            refresh(spark, months)
        finally:
            batch.unpersist()

    return process


def stream_daily_revenue(
    sessions: DataFrame,
    procedures: DataFrame,
    store: str,
    result_path: str,
    checkpoint: str,
    trigger_once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keeps daily revenue, distinct clients and procedure counts per date text up to date.

    `sessions` is a streaming DataFrame of session rows (any lateness); the result table at
    `result_path` always holds exactly the daily totals of the rows seen so far.
    """
    refresh = lambda spark, months: refresh_daily_revenue_months(spark, store, procedures, result_path, months)
    writer = (
        sessions.writeStream.foreachBatch(_month_refresh_batch(store, refresh))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger_once, wait)


def read_daily_revenue_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The streamed daily revenue table in date-text order."""
    return (
        spark.read.parquet(result_path)
        .select("date", "total_daily_revenue", "unique_clients", "total_procedures")
        .orderBy(F.col("date").asc_nulls_first())
    )


def stream_monthly_summary(
    sessions: DataFrame,
    procedures: DataFrame,
    clients: DataFrame,
    store: str,
    summary_path: str,
    checkpoint: str,
    trigger_once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Maintains the flagship monthly summary while session rows arrive; late rows update their month."""
    refresh = lambda spark, months: refresh_summary_months(spark, store, procedures, clients, summary_path, months)
    writer = sessions.writeStream.foreachBatch(_month_refresh_batch(store, refresh)).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, trigger_once, wait)


# ---------------------------------------------------------------------------------------------
# Hourly entries with a watermark

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("entries", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def _listed_prices(procedures: DataFrame) -> DataFrame:
    """Price per procedure_id summed over its listings (every listing counts, as in the reports)."""
    prices = procedures.groupBy("procedure_id").agg(F.sum("price").alias("listed_price"))
    return bounded_broadcast(prices, PRICE_LIST_BROADCAST_ROWS)


def hourly_entries(rows: DataFrame, procedures: DataFrame, delay: str | None) -> DataFrame:
    """Entries, distinct session ids and revenue per wall-clock hour of recorded_at.

    Works on a stream (with a watermark `delay`) or on a table (`delay=None`).  An hour is one row of a
    streaming query's state, with the set of its session ids, which counts them exactly and takes less
    than a row of state for each session.
    """
    priced = rows.select("session_id", "procedure_id", "recorded_at").join(
        _listed_prices(procedures), "procedure_id", "left"
    )
    timed = priced.withColumn("event_time", wall_clock_instant("recorded_at"))
    if delay is not None:
        timed = timed.withWatermark("event_time", delay)
    per_hour = timed.groupBy(F.window("event_time", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.size(F.collect_set("session_id")).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("listed_price"), F.lit(0)).alias("revenue"),
    )
    return per_hour.select(
        instant_wall_clock(F.col("hour.start")).alias("window_start"),
        "entries",
        "sessions",
        F.col("revenue").cast("double").alias("revenue"),
    )


def stream_hourly_entries(
    sessions: DataFrame,
    procedures: DataFrame,
    sink_path: str,
    checkpoint: str,
    delay: str = "1 hour",
    trigger_once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Appends one row per hour of entry time to a Parquet sink once the hour is closed, i.e. once
    entries `delay` past its end have been seen.  The file sink commits exactly once per batch."""
    writer = (
        hourly_entries(sessions, procedures, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger_once, wait)


def flush_open_hours(spark: SparkSession, all_rows: DataFrame, procedures: DataFrame, sink_path: str, tail_path: str) -> None:
    """At the end of a bounded input, writes the hours the stream has not closed yet to `tail_path`.

    Hours are aligned, so every row at or after the end of the last emitted hour belongs to an hour
    that was not emitted; only those rows are aggregated.
    """
    emitted = spark.read.schema(HOURLY_SCHEMA).parquet(sink_path)
    # The boundary stays inside Spark: as a wall-clock time it must not pass through any time zone.
    closed_until = emitted.agg((F.max("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("closed_until"))
    is_open = F.col("closed_until").isNull() | (F.col("recorded_at") >= F.col("closed_until"))
    rest = all_rows.join(F.broadcast(closed_until), is_open).drop("closed_until")
    hourly_entries(rest, procedures, None).write.mode("overwrite").parquet(tail_path)


def read_hourly_result(spark: SparkSession, sink_path: str, tail_path: str | None = None) -> DataFrame:
    """Closed hours from the streaming sink, plus the flushed tail when given."""
    df = spark.read.schema(HOURLY_SCHEMA).parquet(sink_path)
    if tail_path is not None:
        df = df.unionByName(spark.read.schema(HOURLY_SCHEMA).parquet(tail_path))
    return df.orderBy("window_start")


# ---------------------------------------------------------------------------------------------
# Claim outcomes with global de-duplication


def claim_outcome_counts(claims: DataFrame) -> DataFrame:
    """Claims counted once per claim_id, by requested calendar month: requests and outcomes."""
    deduped = claims.dropDuplicates(["claim_id"])
    o = F.col("outcome")
    return deduped.groupBy(calendar_month(lenient_day("requested_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(o == "done").alias("done"),
        F.count_if(o == "cancelled").alias("cancelled"),
        F.count_if(o == "no_show").alias("no_show"),
        F.count_if(o.isNull()).alias("open"),
    )


def stream_claim_outcomes(
    claims: DataFrame, result_path: str, checkpoint: str, trigger_once: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keeps monthly request-outcome counts current; a claim id seen again, however much later,
    counts once.  Each batch rewrites the (month-sized) result table with the complete counts."""

    def write_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        claim_outcome_counts(claims)
        .writeStream.outputMode("complete")
        .foreachBatch(write_result)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger_once, wait)


# ---------------------------------------------------------------------------------------------
# Daily revenue by visit day with a lateness cut-off

VISIT_DAY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("procedures", T.LongType()),
        T.StructField("unique_clients", T.LongType()),
    ]
)


def visit_to_come() -> Column:
    """Whether a row was entered more than a day before its visit day, which a performed procedure cannot be."""
    return F.coalesce(strict_day("date") > F.date_add(F.to_date("recorded_at"), 1), F.lit(False))


def visit_day_revenue(rows: DataFrame, procedures: DataFrame, allowance: str | None) -> DataFrame:
    """Revenue, procedures and distinct clients per visit day (date text read strictly).

    On a stream, the visit day is the event time: a day is closed once visit days `allowance`
    past it have been seen, and rows for a closed day are dropped.  `allowance=None` computes the
    same figures over a table.  Rows entered before their visit day (`visits_to_come`) take no part: one mistyped
    year would close every real day.
    """
    from salonspark.operators.joins import priced_rows

    performed = rows.filter(~visit_to_come()).select("session_id", "client_id", "procedure_id", "date")
    priced = priced_rows(performed, procedures, ("price",))
    dated = priced.withColumn("day", strict_day("date")).filter(F.col("day").isNotNull())
    timed = dated.withColumn("event_time", wall_clock_instant(F.col("day").cast("timestamp_ntz")))
    if allowance is not None:
        timed = timed.withWatermark("event_time", allowance)
    per_client = timed.groupBy(F.window("event_time", "1 day").alias("d"), "client_id").agg(
        F.sum("price").alias("revenue"), F.count("session_id").alias("procedures")
    )
    per_day = per_client.groupBy("d").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("procedures").alias("procedures"),
        F.count("client_id").alias("unique_clients"),
    )
    return per_day.select(
        F.to_date(instant_wall_clock(F.col("d.start"))).alias("day"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("procedures").cast("bigint").alias("procedures"),
        "unique_clients",
    )


def stream_visit_day_revenue(
    sessions: DataFrame,
    procedures: DataFrame,
    sink_path: str,
    checkpoint: str,
    allowance: str = "30 days",
    trigger_once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Appends each visit day's revenue once the day is closed; entries later than the allowance are
    dropped.  The file sink commits each batch exactly once.  Rows whose visit day had not come when they were
    entered are written to `<sink_path>_rejected` by a second query."""
    rejected = (
        sessions.filter(visit_to_come())
        .writeStream.format("parquet")
        .option("path", f"{sink_path}_rejected")
        .option("checkpointLocation", f"{checkpoint}_rejected")
    )
    _run(rejected, trigger_once, wait)
    writer = (
        visit_day_revenue(sessions, procedures, allowance)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger_once, wait)


def read_visit_day_result(spark: SparkSession, sink_path: str) -> DataFrame:
    """The closed visit days written by the stream."""
    return spark.read.schema(VISIT_DAY_SCHEMA).parquet(sink_path).orderBy("day")
