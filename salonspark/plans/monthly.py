"""Month-level revenue and working-time reports.

The month is characters 4 to 10 of the date text (`MM.YYYY`), grouped and sorted as text.  All
three monthly reports share one aggregate over the priced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.functions.dates import month_key, month_order
from salonspark.functions.metrics import hours, money, revenue_per_hour
from salonspark.operators.joins import priced_rows, tasks_for
from salonspark.tables import SalonTables


def priced_month_rows(t: SalonTables, columns: tuple[str, ...] = ("type_procedure", "price", "duration")) -> DataFrame:
    """Priced session rows with their month key."""
    sessions = t.sessions.select("session_id", "client_id", "procedure_id", "date")
    return priced_rows(sessions, t.procedures, columns).withColumn("month_year", month_key("date"))


def priced_client_months(t: SalonTables, columns: tuple[str, ...]) -> DataFrame:
    """Priced session rows with their month key, dealt out by month and client over as many tasks as the history needs.

    Groupings by month and client need no other shuffle, and a task's groups stay few.
    """
    sessions = t.sessions.select("session_id", "client_id", "procedure_id", "date").withColumn("month_year", month_key("date"))
    return priced_rows(sessions.repartition(tasks_for(t.sessions), "month_year", "client_id"), t.procedures, columns)


def monthly_base(t: SalonTables) -> DataFrame:
    """One row per month of priced rows with the exact totals the monthly reports derive from.

    revenue (exact decimal), total_minutes, unique_clients (distinct non-null client_id),
    total_procedures (non-null session_id) and avg_duration (mean of non-null durations).
    """
    rows = priced_client_months(t, ("price", "duration"))
    return rows.groupBy("month_year").agg(
        F.sum("price").alias("revenue"),
        F.sum("duration").alias("total_minutes"),
        F.count_distinct("client_id").alias("unique_clients"),
        F.count("session_id").alias("total_procedures"),
        F.avg("duration").alias("avg_duration"),
    )


def monthly_analysis(t: SalonTables, chronological: bool = False) -> DataFrame:
    """Monthly revenue, minutes worked, distinct clients, procedures and revenue per hour."""
    base = monthly_base(t)
    return base.select(
        "month_year",
        money("revenue").alias("monthly_revenue"),
        "total_minutes",
        "unique_clients",
        "total_procedures",
        revenue_per_hour("revenue", "total_minutes").alias("revenue_per_hour"),
    ).orderBy(*month_order("month_year", chronological))


def work_time_analysis(t: SalonTables, chronological: bool = False) -> DataFrame:
    """Monthly minutes, hours, procedures, mean procedure length, revenue and revenue per hour."""
    base = monthly_base(t)
    return base.select(
        "month_year",
        "total_minutes",
        hours("total_minutes").alias("total_hours"),
        "total_procedures",
        F.round("avg_duration", 2).alias("avg_procedure_minutes"),
        money("revenue").alias("total_revenue"),
        revenue_per_hour("revenue", "total_minutes").alias("revenue_per_hour"),
    ).orderBy(*month_order("month_year", chronological))


PRICED_MONTH_ROWS_SQL = """
SELECT s.session_id, s.client_id, s.procedure_id, s.date, substr(s.date, 4, 7) AS month_year,
       p.type_procedure, p.price, p.duration
FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id
"""

MONTHLY_BASE_SQL = f"""
SELECT month_year, SUM(price) AS revenue, SUM(duration)::BIGINT AS total_minutes,
       COUNT(DISTINCT client_id)::BIGINT AS unique_clients, COUNT(session_id)::BIGINT AS total_procedures,
       AVG(duration) AS avg_duration
FROM ({PRICED_MONTH_ROWS_SQL}) r
GROUP BY month_year
"""

MONTHLY_ANALYSIS_SQL = f"""
SELECT month_year, revenue::DOUBLE AS monthly_revenue, total_minutes, unique_clients, total_procedures,
       round(revenue::DOUBLE / (NULLIF(total_minutes, 0)::DOUBLE / 60.0), 2) AS revenue_per_hour
FROM ({MONTHLY_BASE_SQL}) b
"""

WORK_TIME_ANALYSIS_SQL = f"""
SELECT month_year, total_minutes, round(total_minutes::DOUBLE / 60.0, 2) AS total_hours, total_procedures,
       round(avg_duration, 2) AS avg_procedure_minutes, revenue::DOUBLE AS total_revenue,
       round(revenue::DOUBLE / (NULLIF(total_minutes, 0)::DOUBLE / 60.0), 2) AS revenue_per_hour
FROM ({MONTHLY_BASE_SQL}) b
"""
