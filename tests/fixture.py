"""A small hand-made salon with every awkward case the reports must handle.

The rows are made up for the tests: namesakes on different cards, a service label shared by two
price-list ids, a zero-minute consultation, a null price, an unknown client and procedure, a row
without session id, a date that sorts before an earlier month, and ties everywhere.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from salonspark.tables import CLIENTS_SCHEMA, PROCEDURES_SCHEMA, SESSIONS_SCHEMA, SalonTables

CLIENTS = [(1, "Анна"), (2, "Борис"), (3, "Вера"), (4, "Анна"), (5, "Глеб")]

PROCEDURES = [
    (10, "Классический", Decimal("2000"), 60),
    (11, "Классический", Decimal("4000"), 90),
    (12, "Спортивный", Decimal("2500"), 45),
    (13, "Консультация", Decimal("500"), 0),
    (14, "Пробный", None, 30),
]

SESSIONS = [
    (1, 1, 10, "05.01.2025"),
    (2, 1, 11, "05.01.2025"),
    (3, 1, 12, "05.01.2025"),
    (4, 2, 12, "05.01.2025"),
    (5, 2, 12, "20.01.2025"),
    (6, 3, 10, "20.01.2025"),
    (7, 4, 11, "21.01.2025"),
    (8, 2, 10, "01.02.2025"),
    (9, 3, 12, "01.02.2025"),
    (10, 99, 12, "02.02.2025"),
    (11, 3, 77, "03.02.2025"),
    (None, 2, 14, "01.02.2025"),
    (13, 1, 77, "10.03.2025"),
    (14, 3, 13, "30.12.2024"),
    (15, 2, 13, "30.12.2024"),
    (16, 99, 10, "02.02.2025"),
]


def fixture_tables(spark: SparkSession) -> SalonTables:
    import datetime as dt

    entered = dt.datetime(2025, 3, 31, 12, 0)
    sessions = spark.createDataFrame([(*row, entered) for row in SESSIONS], SESSIONS_SCHEMA)
    return SalonTables(
        sessions=sessions,
        procedures=spark.createDataFrame(PROCEDURES, PROCEDURES_SCHEMA),
        clients=spark.createDataFrame(CLIENTS, CLIENTS_SCHEMA),
    )
