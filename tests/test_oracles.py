"""Every report that can be stated in SQL, against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from salonspark.plans import clients, quality
from salonspark.sources.parquet import read_tables
from salonspark.tables import SESSIONS_SCHEMA, SalonTables


def test_exact_copies_law(spark, odd):
    t = read_tables(spark, odd)
    copies = quality.session_exact_copies(t)
    surplus = copies.selectExpr("COALESCE(SUM(copies - 1), 0) AS s").first().s
    assert t.sessions.count() - surplus == t.sessions.distinct().count()


def test_corrections_pick_latest_version_at_tied_times(spark, odd):
    t = read_tables(spark, odd)
    # Made-up rows: session 1 has two versions entered at the same time, one without a procedure.
    rows = [
        (1, 5, None, "01.02.2024", dt.datetime(2024, 2, 1, 10)),
        (1, 5, 7, "01.02.2024", dt.datetime(2024, 2, 1, 10)),
        (1, 5, 3, "02.02.2024", dt.datetime(2024, 2, 3, 9)),
        (1, 5, 3, "02.02.2024", dt.datetime(2024, 2, 3, 9)),
        (2, 6, 4, "05.02.2024", dt.datetime(2024, 2, 5, 9)),
        (2, 6, 4, "05.02.2024", dt.datetime(2024, 2, 5, 9)),
        (None, 6, 4, "05.02.2024", dt.datetime(2024, 2, 5, 9)),
        (None, 6, 5, "05.02.2024", dt.datetime(2024, 2, 5, 9)),
    ]
    got = quality.session_corrections(t.with_sessions(spark.createDataFrame(rows, SESSIONS_SCHEMA))).collect()
    assert [tuple(r) for r in got] == [
        (1, 3, dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 3, 9), 7, 3)
    ]


def test_favourite_service_ties_and_uncounted_rows(spark, odd):
    t = read_tables(spark, odd)
    procedures = spark.createDataFrame(
        [(i, label, decimal.Decimal("100.00"), 30) for i, label in [(1, "B"), (2, "A"), (3, "C"), (4, None)]],
        "procedure_id bigint, type_procedure string, price decimal(18,2), duration bigint",
    )
    # Made-up rows: client 7 takes B and A twice each (tie to "A"); client 8's only C row has no
    # session id, so C counts zero procedures; unlabelled and client-less rows are left out.
    rows = [
        (1, 7, 1, "01.02.2024", dt.datetime(2024, 2, 1, 10)),
        (2, 7, 1, "02.02.2024", dt.datetime(2024, 2, 2, 10)),
        (3, 7, 2, "03.02.2024", dt.datetime(2024, 2, 3, 10)),
        (4, 7, 2, "03.02.2024", dt.datetime(2024, 2, 3, 10)),
        (5, 7, 4, "03.02.2024", dt.datetime(2024, 2, 3, 10)),
        (None, 8, 3, "04.02.2024", dt.datetime(2024, 2, 4, 10)),
        (6, None, 3, "04.02.2024", dt.datetime(2024, 2, 4, 10)),
    ]
    t = SalonTables(spark.createDataFrame(rows, SESSIONS_SCHEMA), procedures, t.clients)
    got = sorted(tuple(r) for r in clients.client_favourite_service(t).collect())
    assert got == [(7, "A", 2, 4, 0.5), (8, "C", 0, 0, None)]


def test_acquisition_services_reads_only_the_first_visit_day(spark, odd):
    t = read_tables(spark, odd)
    procedures = spark.createDataFrame(
        [(i, label, decimal.Decimal("100.00"), 30) for i, label in [(1, "A"), (2, "B"), (3, "C"), (4, None)]],
        "procedure_id bigint, type_procedure string, price decimal(18,2), duration bigint",
    )
    # Made-up rows: client 7's first day holds A and B (an earlier malformed date does not count);
    # client 8's first day has only an unlabelled service; client 9 has no readable day at all.
    rows = [
        (1, 7, 1, "01.02.2024", dt.datetime(2024, 2, 1, 10)),
        (2, 7, 2, "01.02.2024", dt.datetime(2024, 2, 1, 10)),
        (3, 7, 3, "05.02.2024", dt.datetime(2024, 2, 5, 10)),
        (4, 7, 3, "1.1.2024", dt.datetime(2024, 1, 1, 10)),
        (5, 8, 4, "03.02.2024", dt.datetime(2024, 2, 3, 10)),
        (6, 8, 1, "04.02.2024", dt.datetime(2024, 2, 4, 10)),
        (7, 9, 1, "xx.02.2024", dt.datetime(2024, 2, 4, 10)),
    ]
    t = SalonTables(spark.createDataFrame(rows, SESSIONS_SCHEMA), procedures, t.clients)
    got = [tuple(r) for r in clients.acquisition_services(t).collect()]
    assert got == [("A", 1, 0.5), ("B", 1, 0.5)]
