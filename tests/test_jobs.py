"""Jobs that write tables: archive round trip, validation against a plain Python check, keyed
upsert independent of batch order, incremental refresh equal to a full run, the full report run."""

from __future__ import annotations

import datetime as dt
import os
import re
from pathlib import Path

from pyspark.sql import functions as F

from salonspark.plans import jobs
from salonspark.sources.parquet import read_tables
from salonspark.tables import SESSIONS_SCHEMA


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_round_trip(spark, odd, scratch_dir):
    sessions = spark.read.parquet(f"{odd}/sessions.parquet")
    stats = jobs.sessions_monthly_archive(spark, sessions, f"{scratch_dir}/archive")
    assert stats.agg(F.sum("rows")).first()[0] == sessions.count()
    back = jobs.read_monthly_archive(spark, f"{scratch_dir}/archive").select(*SESSIONS_SCHEMA.names)
    assert same_rows(back, sessions)
    parts = {r.partition for r in stats.select("partition").collect()}
    assert "unparsed" in parts and all(p == "unparsed" or re.fullmatch(r"\d\d\.\d{4}", p) for p in parts)
    one_month = jobs.read_monthly_archive(spark, f"{scratch_dir}/archive", ["01.2021"])
    assert one_month.filter(F.col("partition") != "01.2021").count() == 0


def _python_reasons(sessions, cards, procs):
    seen = set()
    out = []
    for r in sessions:
        sid, cid, pid, date, rec = r
        if sid is None:
            reason = "null_session_id"
        elif cid is None:
            reason = "null_client_id"
        elif pid is None:
            reason = "null_procedure_id"
        elif not (date and re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", date) and _real_day(date)):
            reason = "bad_date"
        elif cid not in cards:
            reason = "unknown_client"
        elif pid not in procs:
            reason = "unknown_procedure"
        elif r in seen:
            reason = "duplicate"
        else:
            seen.add(r)
            reason = None
        out.append(reason)
    return out


def _real_day(text: str) -> bool:
    d, m, y = (int(x) for x in text.split("."))
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


def test_validation_matches_plain_python(spark, odd, scratch_dir):
    t = read_tables(spark, odd, with_claims=False)
    labelled = jobs.validate_sessions(t)
    jobs.write_validated_sessions(labelled, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    stored = jobs.read_validated_sessions(spark, f"{scratch_dir}/quarantine")
    sessions = [tuple(r) for r in t.sessions.collect()]
    cards = {r[0] for r in t.clients.select("client_id").collect()}
    procs = {r[0] for r in t.procedures.select("procedure_id").collect()}
    expected = {}
    for reason in _python_reasons(sessions, cards, procs):
        expected[reason] = expected.get(reason, 0) + 1
    counted = {r.reason: r.rows for r in jobs.reason_counts(stored).collect()}
    assert counted == expected
    assert spark.read.parquet(f"{scratch_dir}/clean").count() == expected[None]
    assert spark.read.parquet(f"{scratch_dir}/quarantine/rows").count() == len(sessions) - expected[None]


def test_upsert_is_independent_of_batch_order(spark, odd, scratch_dir):
    sessions = spark.read.parquet(f"{odd}/sessions.parquet")
    years = sorted(r[0] for r in sessions.select(F.year("recorded_at")).distinct().collect())
    batches = [sessions.filter(F.year("recorded_at") == y) for y in years]
    forward = jobs.merge_batches(spark, batches, f"{scratch_dir}/fwd", f"{scratch_dir}/fwd_rejects")
    backward = jobs.merge_batches(spark, batches[::-1], f"{scratch_dir}/bwd", f"{scratch_dir}/bwd_rejects")
    at_once = jobs.latest_versions(sessions.filter(F.col("session_id").isNotNull()))
    assert same_rows(forward, backward)
    assert same_rows(forward, at_once)
    assert forward.count() == sessions.select("session_id").distinct().filter("session_id IS NOT NULL").count()
    rejected = sessions.filter(F.col("session_id").isNull()).count()
    assert spark.read.parquet(f"{scratch_dir}/fwd_rejects").count() == rejected
    # Merging a batch again changes neither the table nor the rejects.
    jobs.merge_sessions_batch(spark, batches[0], f"{scratch_dir}/fwd", f"{scratch_dir}/fwd_rejects/batch=1")
    assert same_rows(jobs.read_keyed_sessions(spark, f"{scratch_dir}/fwd"), at_once)
    assert spark.read.parquet(f"{scratch_dir}/fwd_rejects").count() == rejected


def test_upsert_replaces_only_the_ranges_it_reaches(spark, scratch_dir):
    def batch(*ids, day):
        return spark.createDataFrame([(i, 1, 1, "01.01.2025", dt.datetime(2025, 1, day)) for i in ids], SESSIONS_SCHEMA)

    def files(part):
        return {p.name for p in Path(scratch_dir, "table", part).glob("*.parquet")}

    table, rejects = f"{scratch_dir}/table", f"{scratch_dir}/rejects"
    jobs.merge_sessions_batch(spark, batch(1, 2, 15, 31, day=1), table, rejects, ids_per_range=10)
    before = {part: files(part) for part in ("id_range=0", "id_range=1", "id_range=3")}
    jobs.merge_sessions_batch(spark, batch(15, 16, day=2), table, rejects, ids_per_range=10)
    assert [files(part) == names for part, names in before.items()] == [True, False, True]
    days = {r.session_id: r.recorded_at.day for r in jobs.read_keyed_sessions(spark, table).collect()}
    assert days == {1: 1, 2: 1, 15: 2, 16: 2, 31: 1}


def test_small_batches_do_not_rewrite_a_large_range(spark, scratch_dir):
    def batch(ids, day):
        return spark.createDataFrame([(i, 1, 1, "01.01.2025", dt.datetime(2025, 1, day)) for i in ids], SESSIONS_SCHEMA)

    table, rejects = f"{scratch_dir}/table", f"{scratch_dir}/rejects"
    files = lambda: {p.name for p in Path(table, "id_range=0").glob("*.parquet")}
    jobs.merge_sessions_batch(spark, batch(range(100), day=5), table, rejects)
    large = files()
    jobs.merge_sessions_batch(spark, batch([1, 2, 100], day=9), table, rejects)
    jobs.merge_sessions_batch(spark, batch([2, 3], day=3), table, rejects)
    assert large < files()
    days = {r.session_id: r.recorded_at.day for r in jobs.read_keyed_sessions(spark, table).collect()}
    assert days == {i: 9 if i in (1, 2, 100) else 5 for i in range(101)}
    jobs.merge_sessions_batch(spark, batch(range(50, 150), day=7), table, rejects)
    assert not large & files()
    assert jobs.read_keyed_sessions(spark, table).count() == spark.read.parquet(table).count() == 150


def test_oddly_written_dates_share_a_folder_of_the_month_store(spark, scratch_dir):
    # Dates made up for the test.
    dates = ["03.05.2024", "2024-05-03", "2024-05-04", "1.5.2024", "", None]
    rows = spark.createDataFrame([(k, 1, 1, d, None) for k, d in enumerate(dates)], SESSIONS_SCHEMA)
    store = f"{scratch_dir}/month-store"
    jobs.append_to_month_store(rows, store, 0)
    assert sorted(name for name in os.listdir(store) if "=" in name) == ["month_year=m05.2024", "month_year=unparsed"]
    read = lambda *months: {r["date"] for r in jobs.read_month_store(spark, store, list(months)).collect()}
    assert read("05.2024") == {"03.05.2024"} and read("4-05-04", None) == {"2024-05-04", None} and read("") == {""}
    assert {r["date"] for r in jobs.read_month_store(spark, store).collect()} == set(dates)
