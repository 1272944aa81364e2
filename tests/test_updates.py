"""Jobs that keep several stored tables in step, on made-up rows, with runs that stop between their steps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from salonspark.plans import clean_tables
from salonspark.plans.jobs import latest_versions
from salonspark.tables import SESSIONS_SCHEMA, SalonTables


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def entries(*rows):
    """(session_id, client_id, procedure_id, date, day of entry in 2025's March)."""
    return [(s, c, p, d, dt.datetime(2025, 3, day, 9, 30)) for s, c, p, d, day in rows]


# Exports as the salon might send them: late entries, a correction that moves a session to another month, one that comes
# before the row it corrects, copies, a row without id, an id in another range and a null date.
EXPORTS = {
    "a.csv": entries((1, 1, 10, "05.01.2025", 1), (2, 2, 12, "05.01.2025", 1), (2, 2, 12, "05.01.2025", 1), (None, 2, 12, "05.01.2025", 1)),
    "b c.csv": entries((1, 1, 11, "01.02.2025", 5), (3, 3, 12, "20.01.2025", 4), (105, 1, 10, None, 4)),
    "d.csv": entries((3, 3, 10, "20.01.2025", 2), (106, 2, 11, "01.02.2025", 2), (7, 4, 12, "3.2", 2)),
}


@pytest.fixture()
def landing(scratch_dir):
    Path(f"{scratch_dir}/new").mkdir()
    return scratch_dir


def test_clean_sessions_take_one_price_name_and_day(spark, scratch_dir):
    sessions = entries((1, 1, 10, " 5.1.2025 ", 1), (1, 1, 10, "2025-01-06", 2), (2, 9, 99, "31.02.2025", 1), (2, 9, 99, "31.02.2025", 1))
    prices = [(10, "b", Decimal("7"), None), (10, " a ", None, 60), (10, "  ", Decimal("5"), 30)]
    names = [(1, " Вера"), (1, "  "), (1, "Анна "), (1, None)]
    t = SalonTables(
        spark.createDataFrame(sessions, SESSIONS_SCHEMA),
        spark.createDataFrame(prices, "procedure_id long, type_procedure string, price decimal(18,2), duration long"),
        spark.createDataFrame(names, "client_id long, client_name string"),
    )
    assert rows_of(clean_tables.load_clean_tables(spark, t, scratch_dir)) == [
        (1, 1, "Анна", 10, "a", Decimal("5.00"), 30, dt.date(2025, 1, 6)),
        (2, 9, None, 99, None, None, None, None),
    ]
