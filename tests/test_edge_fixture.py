"""The classic reports on the hand-made salon, against values worked out by hand."""

from __future__ import annotations

import pytest

from salonspark.plans import monthly, rankings
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_analysis_text_order_and_zero_minutes(t):
    assert rows(monthly.monthly_analysis(t)) == [
        ("01.2025", 19500.0, 435, 4, 7, 2689.66),
        ("02.2025", 9000.0, 240, 3, 4, 2250.0),
        ("12.2024", 1000.0, 0, 2, 2, None),
    ]


def test_work_time_analysis(t):
    assert rows(monthly.work_time_analysis(t)) == [
        ("01.2025", 435, 7.25, 7, 62.14, 19500.0, 2689.66),
        ("02.2025", 240, 4.0, 4, 48.0, 9000.0, 2250.0),
        ("12.2024", 0, 0.0, 2, 0.0, 1000.0, None),
    ]


def test_top_procedures_by_count_and_revenue(t):
    assert rows(rankings.top_procedure_monthly(t)) == [
        ("01.2025", 12, "Спортивный", 3, 7500.0),
        ("02.2025", 10, "Классический", 2, 4000.0),
        ("12.2024", 13, "Консультация", 2, 1000.0),
    ]
    assert rows(rankings.top_procedure_by_revenue(t)) == [
        ("01.2025", 11, "Классический", 2, 8000.0),
        ("02.2025", 12, "Спортивный", 2, 5000.0),
        ("12.2024", 13, "Консультация", 2, 1000.0),
    ]


def test_top_client_cards(t):
    assert rows(rankings.top_client_monthly(t)) == [
        ("01.2025", 2, "Борис", 2, 5000.0),
        ("02.2025", 2, "Борис", 1, 2000.0),
        ("12.2024", 2, "Борис", 1, 500.0),
    ]
    assert rows(rankings.top_client_by_spending(t)) == [
        ("01.2025", 1, "Анна", 1, 8500.0),
        ("02.2025", 3, "Вера", 1, 2500.0),
        ("12.2024", 2, "Борис", 1, 500.0),
    ]


def test_tied_names_merge_namesakes(t):
    assert rows(rankings.top_clients_by_procedures(t)) == [
        ("01.2025", "Анна", 4),
        ("02.2025", "Вера", 2),
        ("03.2025", "Анна", 1),
        ("12.2024", "Борис, Вера", 1),
    ]
    assert rows(rankings.top_clients_by_days(t)) == [
        ("01.2025", "Анна, Борис", 2),
        ("02.2025", "Вера", 2),
        ("03.2025", "Анна", 1),
        ("12.2024", "Борис, Вера", 1),
    ]
    per_name = rows(rankings.monthly_top_client_names(t))
    assert ("12.2024", "Борис", 1) in per_name and ("12.2024", "Вера", 1) in per_name
