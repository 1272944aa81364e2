"""Service and visit insights: weekday load, visit sizes, services taken together, service mix and
yield, yearly totals, all-time top clients and busiest days, new versus returning clients and the
average check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonspark.functions.dates import calendar_month, month_key, strict_day, year_key
from salonspark.functions.metrics import money, ratio, revenue_per_hour
from salonspark.operators.joins import priced_rows, with_client_cards
from salonspark.tables import SalonTables


def _priced(t: SalonTables, columns: tuple[str, ...]) -> DataFrame:
    sessions = t.sessions.select("session_id", "client_id", "procedure_id", "date")
    return priced_rows(sessions, t.procedures, columns)


def weekday_load(t: SalonTables) -> DataFrame:
    """Procedures, revenue, minutes and distinct days per ISO weekday (1 = Monday) of strictly read days."""
    rows = _priced(t, ("price", "duration")).withColumn("day", strict_day("date")).filter(F.col("day").isNotNull())
    return (
        rows.groupBy((F.weekday("day") + 1).alias("weekday"))
        .agg(
            F.count("session_id").alias("procedures"),
            money(F.coalesce(F.sum("price"), F.lit(0))).alias("revenue"),
            F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("minutes"),
            F.count_distinct("day").alias("days"),
        )
        .orderBy("weekday")
    )


def visit_size_distribution(t: SalonTables) -> DataFrame:
    """Number of visits (client, date text) holding 1, 2, 3, ... session rows."""
    visits = (
        t.sessions.filter(F.col("client_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("client_id", "date")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    return visits.groupBy("size").agg(F.count(F.lit(1)).alias("visits")).orderBy("size")


def procedure_pair_cooccurrence(t: SalonTables) -> DataFrame:
    """Pairs of different service labels taken in the same visit: visits holding both, and support.

    Each visit is reduced to its sorted set of distinct labels, and identical sets are counted
    together first, so pairs are generated once per distinct basket (bounded by the label
    vocabulary) rather than once per visit.
    """
    rows = _priced(t, ("type_procedure",)).filter(
        F.col("client_id").isNotNull() & F.col("date").isNotNull() & F.col("type_procedure").isNotNull()
    )
    baskets = rows.groupBy("client_id", "date").agg(F.array_sort(F.collect_set("type_procedure")).alias("labels"))
    weighted = baskets.groupBy("labels").agg(F.count(F.lit(1)).alias("n"))
    total_visits = weighted.agg(F.sum("n")).scalar()
    # The second label is spread out after the first, so no row ever holds all pairs of a basket.
    first = weighted.select("n", "labels", F.posexplode("labels").alias("at", "label_a"))
    following = F.slice("labels", F.col("at") + 2, F.size("labels"))
    exploded = first.select("n", "label_a", F.explode(following).alias("label_b"))
    return (
        exploded.groupBy("label_a", "label_b")
        .agg(F.sum("n").alias("visits"))
        .withColumn("support", ratio("visits", total_visits))
        .orderBy(F.col("visits").desc(), "label_a", "label_b")
    )


def service_mix_monthly(t: SalonTables) -> DataFrame:
    """Every (month, label): procedures, revenue and its share of the month's revenue."""
    rows = _priced(t, ("type_procedure", "price")).withColumn("month_year", month_key("date"))
    per_label = rows.groupBy("month_year", "type_procedure").agg(
        F.count("session_id").alias("procedures"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("revenue_exact"),
    )
    month_total = F.sum("revenue_exact").over(Window.partitionBy("month_year"))
    return per_label.select(
        "month_year",
        "type_procedure",
        "procedures",
        money("revenue_exact").alias("revenue"),
        ratio("revenue_exact", month_total).alias("revenue_share"),
    ).orderBy(F.col("month_year").asc_nulls_first(), F.col("type_procedure").asc_nulls_first())


def service_yield(t: SalonTables) -> DataFrame:
    """Per label over the whole history: procedures, revenue, minutes and revenue per working hour."""
    rows = _priced(t, ("type_procedure", "price", "duration"))
    per_label = rows.groupBy("type_procedure").agg(
        F.count("session_id").alias("procedures"),
        F.sum("price").alias("revenue_exact"),
        F.sum("duration").alias("minutes"),
    )
    return per_label.select(
        "type_procedure",
        "procedures",
        money("revenue_exact").alias("revenue"),
        "minutes",
        revenue_per_hour("revenue_exact", "minutes").alias("revenue_per_hour"),
    ).orderBy(F.col("type_procedure").asc_nulls_first())


def yearly_summary(t: SalonTables) -> DataFrame:
    """Per year (last four digits of the date text): revenue, minutes, clients, procedures, yield."""
    rows = _priced(t, ("price", "duration")).withColumn("year", year_key("date"))
    per_year = rows.groupBy("year").agg(
        F.sum("price").alias("revenue_exact"),
        F.sum("duration").alias("minutes"),
        F.count_distinct("client_id").alias("unique_clients"),
        F.count("session_id").alias("procedures"),
    )
    return per_year.select(
        "year",
        money("revenue_exact").alias("revenue"),
        "minutes",
        "unique_clients",
        "procedures",
        revenue_per_hour("revenue_exact", "minutes").alias("revenue_per_hour"),
    ).orderBy(F.col("year").asc_nulls_first())


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in `order` (a top-k sort, partial per partition) numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_clients_by_spend(t: SalonTables, k: int = 100) -> DataFrame:
    """The k (client_id, client_name) groups with the highest spending over the whole history."""
    per_day = _priced(t, ("price",)).groupBy("client_id", "date").agg(F.sum("price").alias("spent"))
    totals = per_day.groupBy("client_id").agg(F.sum("spent").alias("spent"), F.count("date").alias("visit_days"))
    per_client = with_client_cards(totals, t.clients).withColumn("spent", F.col("spent") * F.col("cards"))
    order = [
        F.col("spent").desc_nulls_last(),
        F.col("client_id").asc_nulls_first(),
        F.col("client_name").asc_nulls_first(),
    ]
    return _ranked_top(per_client, order, k).select(
        "rank", "client_id", "client_name", money("spent").alias("total_spent"), "visit_days"
    )


def busiest_days(t: SalonTables, k: int = 10) -> DataFrame:
    """The k date texts with the highest revenue; ties to the smaller date text."""
    per_day = (
        _priced(t, ("price",))
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.sum("price").alias("revenue_exact"),
            F.count("session_id").alias("procedures"),
            F.count_distinct("client_id").alias("unique_clients"),
        )
    )
    order = [F.col("revenue_exact").desc_nulls_last(), F.col("date").asc()]
    return _ranked_top(per_day, order, k).select(
        "rank", "date", money("revenue_exact").alias("revenue"), "procedures", "unique_clients"
    )


def client_months(sessions: DataFrame) -> DataFrame:
    """Distinct (client_id, calendar month) pairs of rows with a client and a strictly read day."""
    return (
        sessions.select("client_id", calendar_month(strict_day("date")).alias("month"))
        .filter(F.col("client_id").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )


def new_vs_returning_monthly(t: SalonTables) -> DataFrame:
    """Per calendar month: clients seen for the first time, and clients seen before who came again."""
    cm = client_months(t.sessions)
    first = F.min("month").over(Window.partitionBy("client_id"))
    flagged = cm.withColumn("is_new", F.col("month") == first)
    return (
        flagged.groupBy("month")
        .agg(F.count_if("is_new").alias("new_clients"), F.count_if(~F.col("is_new")).alias("returning_clients"))
        .orderBy("month")
    )


def average_check_monthly(t: SalonTables) -> DataFrame:
    """Per month key: distinct visits among priced rows, their revenue and revenue per visit."""
    rows = _priced(t, ("price",)).filter(F.col("client_id").isNotNull() & F.col("date").isNotNull())
    per_visit = rows.groupBy(month_key("date").alias("month_year"), "client_id", "date").agg(
        F.sum("price").alias("spent")
    )
    per_month = per_visit.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("spent").alias("revenue_exact")
    )
    return per_month.select(
        "month_year",
        "visits",
        money("revenue_exact").alias("revenue"),
        ratio(money("revenue_exact"), "visits").alias("average_check"),
    ).orderBy(F.col("month_year").asc_nulls_first())


_PRICED_SQL = "FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id"
_STRICT_DAY_SQL = (
    "CASE WHEN regexp_full_match(s.date, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(s.date, '%d.%m.%Y')::DATE END"
)

WEEKDAY_LOAD_SQL = f"""
SELECT isodow(day)::INTEGER AS weekday, COUNT(session_id)::BIGINT AS procedures,
       COALESCE(SUM(price), 0)::DOUBLE AS revenue, COALESCE(SUM(duration), 0)::BIGINT AS minutes,
       COUNT(DISTINCT day)::BIGINT AS days
FROM (SELECT s.session_id, p.price, p.duration, {_STRICT_DAY_SQL} AS day {_PRICED_SQL}) r
WHERE day IS NOT NULL
GROUP BY weekday
"""

VISIT_SIZE_DISTRIBUTION_SQL = """
SELECT size, COUNT(*)::BIGINT AS visits
FROM (SELECT client_id, date, COUNT(*)::BIGINT AS size FROM sessions
      WHERE client_id IS NOT NULL AND date IS NOT NULL GROUP BY client_id, date) v
GROUP BY size
"""

PROCEDURE_PAIR_COOCCURRENCE_SQL = f"""
WITH labels AS (
    SELECT DISTINCT s.client_id, s.date, p.type_procedure AS label {_PRICED_SQL}
    WHERE s.client_id IS NOT NULL AND s.date IS NOT NULL AND p.type_procedure IS NOT NULL),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT client_id, date FROM labels) v)
SELECT a.label AS label_a, b.label AS label_b, COUNT(*)::BIGINT AS visits,
       COUNT(*)::DOUBLE / (SELECT n FROM total) AS support
FROM labels a JOIN labels b ON a.client_id = b.client_id AND a.date = b.date AND a.label < b.label
GROUP BY a.label, b.label
"""

SERVICE_MIX_MONTHLY_SQL = f"""
WITH g AS (
    SELECT substr(s.date, 4, 7) AS month_year, p.type_procedure, COUNT(s.session_id)::BIGINT AS procedures,
           COALESCE(SUM(p.price), 0) AS revenue {_PRICED_SQL}
    GROUP BY month_year, p.type_procedure)
SELECT month_year, type_procedure, procedures, revenue::DOUBLE AS revenue,
       (revenue / NULLIF(SUM(revenue) OVER (PARTITION BY month_year), 0))::DOUBLE AS revenue_share
FROM g
"""

SERVICE_YIELD_SQL = f"""
SELECT p.type_procedure, COUNT(s.session_id)::BIGINT AS procedures, SUM(p.price)::DOUBLE AS revenue,
       SUM(p.duration)::BIGINT AS minutes,
       round(SUM(p.price)::DOUBLE / (NULLIF(SUM(p.duration), 0)::DOUBLE / 60.0), 2) AS revenue_per_hour
{_PRICED_SQL}
GROUP BY p.type_procedure
"""

YEARLY_SUMMARY_SQL = f"""
SELECT year, SUM(price)::DOUBLE AS revenue, SUM(duration)::BIGINT AS minutes,
       COUNT(DISTINCT client_id)::BIGINT AS unique_clients, COUNT(session_id)::BIGINT AS procedures,
       round(SUM(price)::DOUBLE / (NULLIF(SUM(duration), 0)::DOUBLE / 60.0), 2) AS revenue_per_hour
FROM (SELECT s.*, p.price, p.duration,
             CASE WHEN regexp_full_match(right(trim(s.date), 4), '\\d{{4}}') THEN right(trim(s.date), 4) END AS year
      {_PRICED_SQL}) r
GROUP BY year
"""

TOP_CLIENTS_BY_SPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY spent DESC NULLS LAST, client_id, client_name NULLS FIRST)::INTEGER AS rank,
       client_id, client_name, spent::DOUBLE AS total_spent, visit_days
FROM (SELECT s.client_id, c.client_name, SUM(p.price) AS spent, COUNT(DISTINCT s.date)::BIGINT AS visit_days
      {_PRICED_SQL} JOIN client_cards c ON s.client_id = c.client_id
      GROUP BY s.client_id, c.client_name) g
ORDER BY rank LIMIT 100
"""

BUSIEST_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, date)::INTEGER AS rank, date,
       revenue::DOUBLE AS revenue, procedures, unique_clients
FROM (SELECT s.date, SUM(p.price) AS revenue, COUNT(s.session_id)::BIGINT AS procedures,
             COUNT(DISTINCT s.client_id)::BIGINT AS unique_clients
      {_PRICED_SQL} WHERE s.date IS NOT NULL GROUP BY s.date) g
ORDER BY rank LIMIT 10
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH cm AS (
    SELECT DISTINCT s.client_id, strftime({_STRICT_DAY_SQL}, '%Y-%m') AS month
    FROM sessions s WHERE s.client_id IS NOT NULL),
f AS (SELECT client_id, month, MIN(month) OVER (PARTITION BY client_id) AS first_month
      FROM cm WHERE month IS NOT NULL)
SELECT month, COUNT(*) FILTER (WHERE month = first_month)::BIGINT AS new_clients,
       COUNT(*) FILTER (WHERE month <> first_month)::BIGINT AS returning_clients
FROM f GROUP BY month
"""

AVERAGE_CHECK_MONTHLY_SQL = f"""
SELECT month_year, COUNT(*)::BIGINT AS visits, SUM(spent)::DOUBLE AS revenue,
       SUM(spent)::DOUBLE / COUNT(*) AS average_check
FROM (SELECT substr(s.date, 4, 7) AS month_year, s.client_id, s.date, SUM(p.price) AS spent
      {_PRICED_SQL} WHERE s.client_id IS NOT NULL AND s.date IS NOT NULL
      GROUP BY month_year, s.client_id, s.date) v
GROUP BY month_year
"""
