"""Rows that arrive late, early or mistyped must neither vanish nor change other rows. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from salonspark.plans import jobs
from salonspark.plans.sql import sql_over_tables
from salonspark.sources.parquet import read_tables
from salonspark.streaming import ingest
from salonspark.streaming import jobs as streams
from salonspark.tables import SESSIONS_SCHEMA, SalonTables
from tests.fixture import fixture_tables
from tests.test_jobs import same_rows


def session_rows(spark, dates, entered=None):
    rows = [(k, 7, 3, day, (entered or {}).get(day, dt.datetime(2024, 3, 1, 12) + dt.timedelta(days=k))) for k, day in enumerate(dates, 1)]
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)


@pytest.fixture
def salon(spark, tiny):
    return read_tables(spark, tiny, with_claims=False)


def test_a_file_dated_long_ago_is_ingested(spark, scratch_dir):
    seen = set()
    landing, target = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    for k, age in enumerate((0, 400)):
        session_rows(spark, [f"0{k + 1}.03.2024"]).coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            if name.endswith(".parquet") and age and os.path.getmtime(f"{landing}/{name}") > dt.datetime.now().timestamp() - 3600 and name not in seen:
                long_ago = dt.datetime.now().timestamp() - age * 86400
                os.utime(f"{landing}/{name}", (long_ago, long_ago))
        seen = set(os.listdir(landing))
        ingest.ingest_session_files(spark, landing, target, f"{scratch_dir}/checkpoint")
    assert ingest.read_ingested(spark, target).count() == 2


def test_a_mistyped_year_closes_no_other_day(spark, salon, scratch_dir):
    waves = [["01.03.2024", "01.01.2125"], ["02.03.2024"], ["03.03.2024"], ["25.04.2024"], ["26.04.2024"]]
    for k, dates in enumerate(waves):
        entered = {day: dt.datetime(2024, 4, 27) if day[3:5] == "04" else dt.datetime(2024, 3, 4) for day in dates}
        session_rows(spark, dates, entered).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = spark.readStream.schema(SESSIONS_SCHEMA).parquet(f"{scratch_dir}/landing")
        streams.stream_visit_day_revenue(stream, salon.procedures, f"{scratch_dir}/days", f"{scratch_dir}/checkpoint", "30 days")
    days = [r.day for r in streams.read_visit_day_result(spark, f"{scratch_dir}/days").collect()]
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]
    assert [r.date for r in spark.read.parquet(f"{scratch_dir}/days_rejected").collect()] == ["01.01.2125"]


def test_validation_gives_the_same_rows_however_they_are_spread(spark, odd):
    t = read_tables(spark, odd, with_claims=False)
    spread = SalonTables(t.sessions.repartition(7), t.procedures, t.clients)
    assert same_rows(jobs.validate_sessions(t), jobs.validate_sessions(spread))


def test_sql_names_tables_and_may_hold_braces(spark, salon):
    spark.createDataFrame([(1,)], "own long").createOrReplaceTempView("sessions")
    counted = sql_over_tables(spark, salon, "WITH d AS (SELECT date FROM sessions WHERE date RLIKE '[0-9]{2}') SELECT count(*) AS n FROM d")
    assert counted.first().n == salon.sessions.where(F.col("date").rlike("[0-9]{2}")).count()
    assert spark.table("sessions").columns == ["own"]
    spark.catalog.dropTempView("sessions")


@pytest.mark.parametrize(
    "statement",
    [
        "-- all rows\nWITH s AS (SELECT * FROM sessions) SELECT count(*) AS n FROM s",
        "/* with\n a note */ SELECT count(*) AS n FROM sessions -- end",
        "with /* steps */ recursive t(k) AS (SELECT 1 UNION ALL SELECT k + 1 FROM t WHERE k < (SELECT 16)) SELECT max(k) AS n FROM t, (SELECT count(*) FROM sessions)",
    ],
)
def test_statements_with_comments_and_recursion(spark, statement):
    assert sql_over_tables(spark, fixture_tables(spark), statement).first().n == 16
