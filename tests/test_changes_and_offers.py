"""Reports on corrections, bookings and offers, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import sqrt

import pytest
from pyspark.sql import functions as F

from salonspark.plans import bookings, corrections, offers
from salonspark.sources.parquet import read_table, read_tables
from salonspark.tables import CLAIMS_SCHEMA, CLIENTS_SCHEMA, PROCEDURES_SCHEMA, SESSIONS_SCHEMA, SalonTables
from tests.oracle import assert_same_rows

CASES = [
    (corrections.revenue_correction_bridge, corrections.REVENUE_CORRECTION_BRIDGE_SQL),
    (corrections.monthly_summary_changes, corrections.MONTHLY_SUMMARY_CHANGES_SQL),
    (bookings.missed_bookings_recovery, bookings.MISSED_BOOKINGS_RECOVERY_SQL),
    (offers.service_recommendations, offers.SERVICE_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd, report, sql):
    assert assert_same_rows(report(read_tables(spark, odd)), odd, sql) > 0


def test_reminder_effect_matches_sql(spark, odd):
    report = bookings.reminder_effect(read_table(spark, odd, "claims"), read_table(spark, odd, "reminders"))
    assert assert_same_rows(report, odd, bookings.REMINDER_EFFECT_SQL) > 0


def tables(spark, sessions=(), prices=(), claims=()):
    at = dt.datetime(2025, 2, 1)
    full = [row if len(row) == 5 else (*row, at) for row in sessions]
    return SalonTables(
        spark.createDataFrame(full, SESSIONS_SCHEMA),
        spark.createDataFrame([(p, label, None if price is None else Decimal(price), 60) for p, label, price in prices], PROCEDURES_SCHEMA),
        spark.createDataFrame([], CLIENTS_SCHEMA),
        spark.createDataFrame([(c, client, p, day, at, None, None, None, outcome) for c, client, p, day, outcome in claims], CLAIMS_SCHEMA),
    )


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_bridge_splits_the_difference(spark):
    later = dt.datetime(2025, 3, 1)
    sessions = [
        (1, 1, 10, "05.01.2025"), (1, 1, 10, "05.01.2025"),  # a copy: -100 - 30
        (2, 1, 11, "05.01.2025"), (2, 1, 12, "05.01.2025", later),  # corrected from 50 to an unlisted entry
        (3, 1, 11, "7.1.2025"),  # counts in month '.2025' until its date is read
        (None, 1, 11, "08.01.2025"), (None, 2, 11, "08.01.2025"),
        (4, 1, 13, "01.02.2025"),  # without a price
    ]
    t = tables(spark, sessions, [(10, "a", 100), (10, "a", 30), (11, "b", 50), (13, "c", None)])
    assert rows_of(corrections.revenue_correction_bridge(t)) == [
        (".2025", 50.0, 0.0, 0.0, 0.0, -50.0, 0.0),
        ("01.2025", 410.0, -130.0, -50.0, -100.0, 50.0, 180.0),
        ("02.2025", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_summary_changes_list_only_what_differs(spark):
    late = dt.datetime(2025, 10, 1)
    t = tables(spark, [(1, 1, 10, "05.01.2025"), (2, 1, 10, "05.02.2025"), (3, 1, 11, "05.01.2025", late)], [(10, "a", 100), (11, "a", 0)])
    found = {(r.month_year, r.metric): (r.old_number, r.new_number) for r in corrections.monthly_summary_changes(t).collect()}
    assert found == {
        ("01.2025", "revenue_per_hour"): (100.0, 50.0),
        ("01.2025", "total_minutes"): (60.0, 120.0),
        ("01.2025", "total_hours"): (1.0, 2.0),
        ("01.2025", "total_procedures"): (1.0, 2.0),
        ("01.2025", "avg_procedures_per_client"): (1.0, 2.0),
    }
    assert corrections.monthly_summary_changes(t, "2026-01-01").isEmpty()


@pytest.mark.parametrize("gap,back", [(-1, False), (0, True), (1, True), (30, True), (31, False)])
def test_missed_booking_is_recovered_within_the_span(spark, gap, back):
    # 35 days in a row, so that spans begin at every place of a block
    start = dt.date(2025, 1, 1)
    text = lambda day: f"{day:%d.%m.%Y}"
    claims = [(k, k, 10, f" {text(start + dt.timedelta(k))}", "no_show") for k in range(35)]
    visits = [(k, k, 99, text(start + dt.timedelta(k + gap))) for k in range(35)]
    found = bookings.missed_bookings_recovery(tables(spark, visits, [(10, "a", 70), (10, "a", 50)], claims))
    total = found.agg(F.sum("missed"), F.sum("recovered"), F.sum("missed_value"), F.sum("lost_value")).first()
    assert tuple(total) == (35, 35 * back, 1750.0, 0.0 if back else 1750.0)


def test_missed_bookings_without_client_day_or_price(spark):
    claims = [(1, None, 10, "05.01.2025", "cancelled"), (2, 5, None, "05.01.2025", "cancelled"), (2, 5, None, "05.01.2025", "cancelled"), (3, 5, 10, "31.02.2025", "cancelled"), (4, 5, 10, "05.01.2025", "done")]
    t = tables(spark, [(1, None, 10, "05.01.2025"), (2, 5, 10, "06.01.2025")], [(10, "a", 70)], claims)
    assert rows_of(bookings.missed_bookings_recovery(t)) == [("2025-01", "cancelled", 2, 1, 70.0, 70.0)]


def test_recommendations_follow_likeness(spark):
    # a: clients 2, 3, 4; b: 2, 3; c: 4, 5. The walk-in card 1 does not count; labels differ in case and spaces.
    prices = [(10, "A ", 1), (11, "b", 1), (12, "c", 1), (13, None, 1), (14, " ", 1), (15, "a", 1)]
    visits = [(2, 10), (2, 11), (2, 15), (3, 10), (3, 11), (4, 15), (4, 12), (5, 12), (5, 13), (5, 14), (1, 11), (1, 12), (None, 11)]
    t = tables(spark, [(k, c, p, "05.01.2025") for k, (c, p) in enumerate(visits)], prices)
    ac, ab = round(1 / sqrt(6), 6), round(2 / sqrt(6), 6)
    assert rows_of(offers.service_recommendations(t)) == [(2, 1, "c", ac), (3, 1, "c", ac), (4, 1, "b", ab), (5, 1, "a", ac)]


def test_reply_meaning(spark):
    replies = {None: "silent", " \n": "silent", "ДА!": "yes", "Да, но не  смогу": "no", "дальше": "unclear", "?": "unclear", "ок.": "yes", "Перенесите, буду завтра": "no"}
    found = spark.createDataFrame([(r,) for r in replies], "reply string").select("reply", bookings.reply_meaning(F.col("reply")).alias("m"))
    assert {r.reply: r.m for r in found.collect()} == replies


def test_last_reminder_before_the_day_counts(spark):
    day = "05.01.2025"
    claims = tables(spark, claims=[(1, 1, 1, day, "done"), (1, 1, 1, day, "done"), (2, 1, 1, day, "no_show"), (3, 1, 1, day, None), (4, 1, 1, day, "done")]).claims
    at = lambda d, h=12: dt.datetime(2025, 1, d, h)
    sent = [(1, 1, at(2), "нет"), (2, 1, at(4), "да"), (3, 1, at(5, 0), "нет"), (4, 2, at(4), None), (5, 2, at(4), "приду"), (6, None, at(4), "да")]
    reminders = spark.createDataFrame(sent, "reminder_id long, claim_id long, sent_at timestamp_ntz, reply string")
    assert rows_of(bookings.reminder_effect(claims, reminders)) == [
        ("none sent", None, 1, 1, 0, 0, 1.0),
        ("yes", 1, 2, 1, 0, 1, 0.5),
    ]
