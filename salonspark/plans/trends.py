"""Revenue over the calendar: running total, month-over-month growth and the daily-to-monthly
reconciliation check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonspark.functions.dates import calendar_month, month_key, strict_day
from salonspark.functions.metrics import money, ratio
from salonspark.operators.joins import priced_rows
from salonspark.tables import SalonTables


def calendar_month_revenue(t: SalonTables) -> DataFrame:
    """Exact revenue (0 when every price is null) per calendar month of strictly read priced days."""
    sessions = t.sessions.select("procedure_id", "date")
    rows = priced_rows(sessions, t.procedures, ("price",)).withColumn("month", calendar_month(strict_day("date")))
    return (
        rows.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("revenue_exact"))
    )


def revenue_running_total(t: SalonTables) -> DataFrame:
    """Revenue per calendar month and the running total since the first month.

    The running window spans the monthly table, one row per month of history.
    """
    per_month = calendar_month_revenue(t)
    running = F.sum("revenue_exact").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return per_month.select(
        "month", money("revenue_exact").alias("revenue"), money(running).alias("running_revenue")
    ).orderBy("month")


def revenue_month_over_month(t: SalonTables) -> DataFrame:
    """Revenue of each calendar month, the revenue of the month just before it, and the growth."""
    per_month = calendar_month_revenue(t)
    previous = per_month.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("revenue_exact").alias("previous_exact"),
    )
    joined = per_month.join(previous, "month", "left")
    return joined.select(
        "month",
        money("revenue_exact").alias("revenue"),
        money("previous_exact").alias("previous_revenue"),
        ratio(F.col("revenue_exact") - F.col("previous_exact"), "previous_exact").alias("growth"),
    ).orderBy("month")


def revenue_reconciliation(t: SalonTables) -> DataFrame:
    """Per month key: monthly revenue, the sum of its days' revenue, and whether they agree exactly."""
    sessions = t.sessions.select("procedure_id", "date")
    rows = priced_rows(sessions, t.procedures, ("price",))
    monthly = rows.groupBy(month_key("date").alias("month_year")).agg(F.sum("price").alias("monthly_exact"))
    daily = rows.groupBy("date").agg(F.sum("price").alias("day_revenue"))
    daily_sum = daily.groupBy(month_key("date").alias("daily_month")).agg(F.sum("day_revenue").alias("daily_exact"))
    joined = monthly.join(daily_sum, monthly["month_year"].eqNullSafe(daily_sum["daily_month"]), "full")
    return joined.select(
        F.coalesce("month_year", "daily_month").alias("month_year"),
        money("monthly_exact").alias("monthly_revenue"),
        money("daily_exact").alias("daily_sum"),
        F.col("monthly_exact").eqNullSafe(F.col("daily_exact")).alias("agrees"),
    ).orderBy(F.col("month_year").asc_nulls_first())


_CAL_MONTH_SQL = """
SELECT month, COALESCE(SUM(price), 0) AS revenue
FROM (SELECT p.price,
             strftime(CASE WHEN regexp_full_match(s.date, '\\d{2}\\.\\d{2}\\.\\d{4}')
                           THEN try_strptime(s.date, '%d.%m.%Y')::DATE END, '%Y-%m') AS month
      FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id) r
WHERE month IS NOT NULL GROUP BY month
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT month, revenue::DOUBLE AS revenue,
       (SUM(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
           AS running_revenue
FROM ({_CAL_MONTH_SQL}) m
"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({_CAL_MONTH_SQL})
SELECT a.month, a.revenue::DOUBLE AS revenue, b.revenue::DOUBLE AS previous_revenue,
       ((a.revenue - b.revenue) / NULLIF(b.revenue, 0))::DOUBLE AS growth
FROM m a LEFT JOIN m b
  ON b.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""

REVENUE_RECONCILIATION_SQL = """
WITH r AS (SELECT s.date, p.price FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id),
m AS (SELECT substr(date, 4, 7) AS month_year, SUM(price) AS monthly FROM r GROUP BY month_year),
d AS (SELECT substr(date, 4, 7) AS month_year, SUM(rev) AS daily
      FROM (SELECT date, SUM(price) AS rev FROM r GROUP BY date) x GROUP BY month_year)
SELECT m.month_year, m.monthly::DOUBLE AS monthly_revenue, d.daily::DOUBLE AS daily_sum,
       m.monthly IS NOT DISTINCT FROM d.daily AS agrees
FROM m JOIN d ON m.month_year IS NOT DISTINCT FROM d.month_year
"""
