"""Streaming reports end to end over files arriving in waves, with restarts from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F
from salonspark.plans.jobs import read_stored_summary
from salonspark.streaming import ingest
from salonspark.streaming import jobs as streams
from salonspark.tables import CLAIMS_SCHEMA, SESSIONS_SCHEMA, SalonTables
from salonspark.sources.parquet import read_tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def drop_waves(rows, landing: str, time_col: str, cuts: list[str]):
    """Appends rows to `landing` in waves split at the given times, yielding after each wave."""
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        wave = rows
        if lo is not None:
            wave = wave.filter(F.col(time_col) >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            wave = wave.filter(F.col(time_col) < F.lit(hi).cast("timestamp_ntz"))
        wave.repartition(4).write.mode("append").parquet(landing)
        yield


def test_hourly_entries_with_flush_equal_batch_counts(spark, tiny, scratch_dir):
    t = read_tables(spark, tiny, with_claims=False)
    landing = f"{scratch_dir}/landing"
    # Each wave is one micro-batch, so entries arrive in entry-time order across batches.
    for _ in drop_waves(t.sessions, landing, "recorded_at", ["2022-01-01", "2024-01-01"]):
        stream = spark.readStream.schema(SESSIONS_SCHEMA).option("maxFilesPerTrigger", 100).parquet(landing)
        streams.stream_hourly_entries(stream, t.procedures, f"{scratch_dir}/closed", f"{scratch_dir}/ck")
    streams.flush_open_hours(spark, t.sessions, t.procedures, f"{scratch_dir}/closed", f"{scratch_dir}/tail")
    result = streams.read_hourly_result(spark, f"{scratch_dir}/closed", f"{scratch_dir}/tail")
    assert same_rows(result, streams.hourly_entries(t.sessions, t.procedures, None))
    assert result.agg(F.sum("entries")).first()[0] == t.sessions.count()


def test_hourly_entries_keep_one_row_of_state_for_an_hour(spark, tiny, scratch_dir):
    at = F.timestamp_seconds(F.lit(1_700_002_800) + F.col("id") * 60).cast("timestamp_ntz")
    rows = spark.range(600).select((F.col("id") % 500).alias("session_id"), F.lit(1).cast("bigint").alias("procedure_id"), at.alias("recorded_at"))
    rows.write.parquet(f"{scratch_dir}/landing")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 100).parquet(f"{scratch_dir}/landing")
    prices = read_tables(spark, tiny, with_claims=False).procedures
    query = streams.stream_hourly_entries(stream, prices, f"{scratch_dir}/closed", f"{scratch_dir}/ck")
    assert [state.numRowsUpdated for state in query.recentProgress[0].stateOperators] == [10]


def test_claim_outcomes_count_copies_once_across_batches(spark, tiny, scratch_dir):
    claims = spark.read.parquet(f"{tiny}/claims.parquet")
    landing = f"{scratch_dir}/landing"
    # The whole table arrives twice, far apart: every claim is seen again later as a copy.
    for _ in drop_waves(claims.unionByName(claims), landing, "created_at", ["2023-06-01"]):
        stream = spark.readStream.schema(CLAIMS_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
        streams.stream_claim_outcomes(stream, f"{scratch_dir}/outcomes", f"{scratch_dir}/ck")
    result = spark.read.parquet(f"{scratch_dir}/outcomes")
    assert same_rows(result, streams.claim_outcome_counts(claims))
    assert result.agg(F.sum("claims")).first()[0] == claims.select("claim_id").distinct().count()


def test_ingest_takes_every_file_once_across_restarts(spark, tiny, scratch_dir):
    sessions = spark.read.parquet(f"{tiny}/sessions.parquet")
    landing = f"{scratch_dir}/landing"
    target, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    for _ in drop_waves(sessions, landing, "recorded_at", ["2022-06-01", "2024-06-01"]):
        ingest.ingest_session_files(spark, landing, target, checkpoint, files_per_batch=3)
        ingest.ingest_session_files(spark, landing, target, checkpoint, files_per_batch=3)
    table = ingest.read_ingested(spark, target)
    assert same_rows(table.select(*SESSIONS_SCHEMA.names), sessions)
    assert table.filter(~F.col("source_file").startswith("part-")).count() == 0


def test_visit_day_cutoff_keeps_everything_with_a_long_allowance(spark, tiny, scratch_dir):
    t = read_tables(spark, tiny, with_claims=False)
    landing = f"{scratch_dir}/landing"
    for _ in drop_waves(t.sessions, landing, "recorded_at", ["2023-01-01"]):
        stream = spark.readStream.schema(SESSIONS_SCHEMA).option("maxFilesPerTrigger", 100).parquet(landing)
        streams.stream_visit_day_revenue(stream, t.procedures, f"{scratch_dir}/short", f"{scratch_dir}/ck1", "1 day")
    closed_short = streams.read_visit_day_result(spark, f"{scratch_dir}/short")
    full = streams.visit_day_revenue(t.sessions, t.procedures, None)
    # Every emitted day is a real day of the data, and no day gains revenue from the cut-off.
    joined = closed_short.alias("s").join(full.alias("f"), "day")
    assert joined.count() == closed_short.count()
    assert joined.filter(F.col("s.procedures") > F.col("f.procedures")).count() == 0
