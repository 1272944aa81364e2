"""Monthly winners: best-selling price-list entries and labels, top client cards and tied top names.

Every ranking runs over rows already aggregated to one per candidate and month.  Single-winner
rankings break ties deterministically (lowest id, then smallest text, null first); tie-aware
rankings keep every tied name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.functions.dates import month_key, month_order
from salonspark.functions.metrics import money
from salonspark.operators.joins import priced_rows, tasks_for, with_client_cards
from salonspark.operators.ranking import positions, sorted_text_list, top_one, top_ties
from salonspark.plans.monthly import PRICED_MONTH_ROWS_SQL, priced_month_rows
from salonspark.tables import SalonTables

# --- price-list entries ---------------------------------------------------------------------

def procedure_order(by: str) -> list:
    """Ranking order of price-list entries within a month: by count or revenue (descending, nulls
    last), then lowest procedure_id, then smallest label (null first)."""
    score = "procedure_count" if by == "count" else "revenue"
    return [
        F.col(score).desc_nulls_last(),
        F.col("procedure_id").asc_nulls_first(),
        F.col("type_procedure").asc_nulls_first(),
    ]


def procedure_month_stats(t: SalonTables) -> DataFrame:
    """One row per (month, procedure_id, type_procedure): count of procedures and exact revenue."""
    rows = priced_month_rows(t, ("type_procedure", "price"))
    return rows.groupBy("month_year", "procedure_id", "type_procedure").agg(
        F.count("session_id").alias("procedure_count"),
        F.sum("price").alias("revenue"),
    )


def _procedure_output(df: DataFrame) -> DataFrame:
    return df.select(
        "month_year",
        "procedure_id",
        "type_procedure",
        "procedure_count",
        money("revenue").alias("procedure_revenue"),
    )


def top_procedure_monthly(t: SalonTables, by: str = "count", chronological: bool = False) -> DataFrame:
    """The price-list entry of each month with the highest count (`by='count'`) or revenue."""
    winners = top_one(procedure_month_stats(t), ["month_year"], procedure_order(by))
    return _procedure_output(winners).orderBy(*month_order("month_year", chronological))


def top_procedure_by_revenue(t: SalonTables) -> DataFrame:
    """The highest-earning price-list entry of each month (null revenue lowest)."""
    return top_procedure_monthly(t, by="revenue")


def procedure_month_ranking(t: SalonTables) -> DataFrame:
    """Every price-list entry of every month with its count, revenue and unique ranks by both."""
    stats = procedure_month_stats(t)
    ranked = positions(stats, ["month_year"], procedure_order("count"), "rank_by_count")
    ranked = positions(ranked, ["month_year"], procedure_order("revenue"), "rank_by_revenue")
    return ranked.select(
        "month_year",
        "procedure_id",
        "type_procedure",
        "procedure_count",
        money("revenue").alias("procedure_revenue"),
        "rank_by_count",
        "rank_by_revenue",
    )


def popular_procedure_type(t: SalonTables, chronological: bool = False) -> DataFrame:
    """The service label (exact text) with the most procedures in each month; ties to the smallest."""
    rows = priced_month_rows(t, ("type_procedure",))
    per_label = rows.groupBy("month_year", "type_procedure").agg(F.count("session_id").alias("procedure_count"))
    order = [F.col("procedure_count").desc(), F.col("type_procedure").asc_nulls_first()]
    return (
        top_one(per_label, ["month_year"], order)
        .select("month_year", "type_procedure")
        .orderBy(*month_order("month_year", chronological))
    )


# --- client cards ---------------------------------------------------------------------------

def _client_tiebreak() -> list:
    return [F.col("client_id").asc_nulls_first(), F.col("client_name").asc_nulls_first()]


def client_month_activity(t: SalonTables) -> DataFrame:
    """For every (month, client_id, client_name): visit days, procedures and spending.

    Built from the three-way join of sessions, price list and cards, but priced rows are first
    reduced to one per (client_id, date) and then per (month, client_id), so the card join sees
    client-months rather than procedures; duplicate card rows still multiply procedures and spending.
    Both steps work on sessions dealt out once by client and month, over as many tasks as the history needs.
    """
    sessions = t.sessions.select("session_id", "client_id", "procedure_id", "date").where("client_id is not null")
    tasks = tasks_for(t.sessions)
    dealt = sessions.withColumn("month_year", month_key("date")).repartition(tasks, "month_year", "client_id")
    per_day = priced_rows(dealt, t.procedures, ("price",)).groupBy("month_year", "client_id", "date").agg(
        F.count("session_id").alias("procedures"),
        F.sum("price").alias("spent"),
    )
    per_month = per_day.groupBy("month_year", "client_id").agg(
        F.count("date").alias("visit_days"),
        F.sum("procedures").alias("procedures"),
        F.sum("spent").alias("spent"),
    )
    return with_client_cards(per_month, t.clients, tasks).select(
        "month_year",
        "client_id",
        "client_name",
        "visit_days",
        (F.col("procedures") * F.col("cards")).alias("procedures"),
        (F.col("spent") * F.col("cards")).alias("spent"),
    )


def client_month_activity_report(t: SalonTables) -> DataFrame:
    """Client-month activity with spending as double."""
    act = client_month_activity(t)
    return act.select(
        "month_year", "client_id", "client_name", "visit_days", "procedures", money("spent").alias("total_spent")
    )


def top_client_monthly(t: SalonTables, by: str = "visits", chronological: bool = False) -> DataFrame:
    """The client card of each month with the most visit days (`by='visits'`) or the highest spend."""
    score = "visit_days" if by == "visits" else "spent"
    order = [F.col(score).desc_nulls_last(), *_client_tiebreak()]
    winners = top_one(client_month_activity(t), ["month_year"], order)
    return winners.select(
        "month_year",
        "client_id",
        "client_name",
        F.col("visit_days").alias("visit_count"),
        money("spent").alias("total_spent"),
    ).orderBy(*month_order("month_year", chronological))


def top_client_by_spending(t: SalonTables) -> DataFrame:
    """The biggest-spending client card of each month (null spending lowest)."""
    return top_client_monthly(t, by="spending")


# --- client names (namesakes merged) --------------------------------------------------------


def name_month_stats(t: SalonTables) -> DataFrame:
    """One row per (month, client_name) of named rows: procedure_count and visit_days.

    Named rows join sessions to client cards only, so unknown procedures still count.  Sessions
    are reduced to (client_id, date) counts before the card join.  Each step deals its rows out over
    as many tasks as the history needs.
    """
    sessions, tasks = t.sessions.select("session_id", "client_id", "date").where("client_id is not null"), tasks_for(t.sessions)
    per_day = sessions.repartition(tasks, "client_id", "date").groupBy("client_id", "date").agg(F.count("session_id").alias("n"))
    named = with_client_cards(per_day, t.clients, tasks).withColumn("month_year", month_key("date"))
    return named.repartition(tasks, "month_year", "client_name").groupBy("month_year", "client_name").agg(
        F.sum(F.col("n") * F.col("cards")).alias("procedure_count"),
        F.count_distinct("date").alias("visit_days"),
    )


def monthly_top_client_names(t: SalonTables) -> DataFrame:
    """Every client name tied for the most procedures in its month, one row per name (null included)."""
    leaders = top_ties(name_month_stats(t), ["month_year"], "procedure_count")
    return leaders.select("month_year", "client_name", "procedure_count").orderBy(
        F.col("month_year").asc_nulls_first(), F.col("client_name").asc_nulls_first()
    )


def tied_name_lists(stats: DataFrame) -> DataFrame:
    """Both tie-aware leader lists of every month from one pass over the name statistics.

    Each name enters twice, once with its procedures and once with its visit days, and competes for
    each score on its own.  Only the tied winners reach the final grouping, which lists them in
    ascending name order.
    """
    scores = F.array("procedure_count", "visit_days")
    scored = stats.select("month_year", "client_name", F.posexplode(scores).alias("kind", "score"))
    by_procs, by_days = F.col("kind") == 0, F.col("kind") == 1
    winners = top_ties(scored, ["month_year", "kind"], "score").select(
        "month_year",
        F.when(by_procs, F.col("client_name")).alias("procedures_leader"),
        F.when(by_procs, F.col("score")).alias("procedures"),
        F.when(by_days, F.col("client_name")).alias("days_leader"),
        F.when(by_days, F.col("score")).alias("days"),
    )
    return winners.groupBy("month_year").agg(
        sorted_text_list("procedures_leader").alias("top_clients_by_procedures"),
        F.max("procedures").alias("max_procedure_count"),
        sorted_text_list("days_leader").alias("top_clients_by_days"),
        F.max("days").alias("max_visit_days"),
    )


def top_clients_by_procedures(t: SalonTables, stats: DataFrame | None = None, chronological: bool = False) -> DataFrame:
    """Every client name tied for the most procedures in each month, as one sorted list."""
    stats = stats if stats is not None else name_month_stats(t)
    return (
        tied_name_lists(stats)
        .select("month_year", "top_clients_by_procedures", "max_procedure_count")
        .orderBy(*month_order("month_year", chronological))
    )


def top_clients_by_days(t: SalonTables, stats: DataFrame | None = None, chronological: bool = False) -> DataFrame:
    """Every client name tied for the most visit days in each month, as one sorted list."""
    stats = stats if stats is not None else name_month_stats(t)
    return (
        tied_name_lists(stats)
        .select("month_year", "top_clients_by_days", "max_visit_days")
        .orderBy(*month_order("month_year", chronological))
    )


# --- SQL statements of the same reports, for checking them on another engine -----------------

PROCEDURE_MONTH_STATS_SQL = f"""
SELECT month_year, procedure_id, type_procedure, COUNT(session_id)::BIGINT AS procedure_count,
       SUM(price) AS revenue
FROM ({PRICED_MONTH_ROWS_SQL}) r
GROUP BY month_year, procedure_id, type_procedure
"""

_PROC_TIE_SQL = "procedure_id ASC, type_procedure ASC NULLS FIRST"

TOP_PROCEDURE_MONTHLY_SQL = f"""
SELECT month_year, procedure_id, type_procedure, procedure_count, revenue::DOUBLE AS procedure_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY month_year
                                   ORDER BY procedure_count DESC, {_PROC_TIE_SQL}) AS pos
      FROM ({PROCEDURE_MONTH_STATS_SQL}) s) x
WHERE pos = 1
"""

TOP_PROCEDURE_BY_REVENUE_SQL = f"""
SELECT month_year, procedure_id, type_procedure, procedure_count, revenue::DOUBLE AS procedure_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY month_year
                                   ORDER BY revenue DESC NULLS LAST, {_PROC_TIE_SQL}) AS pos
      FROM ({PROCEDURE_MONTH_STATS_SQL}) s) x
WHERE pos = 1
"""

PROCEDURE_MONTH_RANKING_SQL = f"""
SELECT month_year, procedure_id, type_procedure, procedure_count, revenue::DOUBLE AS procedure_revenue,
       row_number() OVER (PARTITION BY month_year ORDER BY procedure_count DESC, {_PROC_TIE_SQL})::INTEGER
           AS rank_by_count,
       row_number() OVER (PARTITION BY month_year ORDER BY revenue DESC NULLS LAST, {_PROC_TIE_SQL})::INTEGER
           AS rank_by_revenue
FROM ({PROCEDURE_MONTH_STATS_SQL}) s
"""

POPULAR_PROCEDURE_TYPE_SQL = f"""
SELECT month_year, type_procedure
FROM (SELECT month_year, type_procedure,
             row_number() OVER (PARTITION BY month_year
                                ORDER BY COUNT(session_id) DESC, type_procedure ASC NULLS FIRST) AS pos
      FROM ({PRICED_MONTH_ROWS_SQL}) r
      GROUP BY month_year, type_procedure) x
WHERE pos = 1
"""

CLIENT_MONTH_ACTIVITY_SQL = f"""
SELECT r.month_year, r.client_id, c.client_name, COUNT(DISTINCT r.date)::BIGINT AS visit_days,
       COUNT(r.session_id)::BIGINT AS procedures, SUM(r.price) AS spent
FROM ({PRICED_MONTH_ROWS_SQL}) r JOIN client_cards c ON r.client_id = c.client_id
GROUP BY r.month_year, r.client_id, c.client_name
"""

CLIENT_MONTH_ACTIVITY_REPORT_SQL = f"""
SELECT month_year, client_id, client_name, visit_days, procedures, spent::DOUBLE AS total_spent
FROM ({CLIENT_MONTH_ACTIVITY_SQL}) a
"""

_CLIENT_TIE_SQL = "client_id ASC, client_name ASC NULLS FIRST"

TOP_CLIENT_MONTHLY_SQL = f"""
SELECT month_year, client_id, client_name, visit_days AS visit_count, spent::DOUBLE AS total_spent
FROM (SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY visit_days DESC, {_CLIENT_TIE_SQL}) AS pos
      FROM ({CLIENT_MONTH_ACTIVITY_SQL}) a) x
WHERE pos = 1
"""

TOP_CLIENT_BY_SPENDING_SQL = f"""
SELECT month_year, client_id, client_name, visit_days AS visit_count, spent::DOUBLE AS total_spent
FROM (SELECT *, row_number() OVER (PARTITION BY month_year
                                   ORDER BY spent DESC NULLS LAST, {_CLIENT_TIE_SQL}) AS pos
      FROM ({CLIENT_MONTH_ACTIVITY_SQL}) a) x
WHERE pos = 1
"""

NAME_MONTH_STATS_SQL = """
SELECT substr(s.date, 4, 7) AS month_year, c.client_name, COUNT(s.session_id)::BIGINT AS procedure_count,
       COUNT(DISTINCT s.date)::BIGINT AS visit_days
FROM sessions s JOIN client_cards c ON s.client_id = c.client_id
GROUP BY month_year, c.client_name
"""

MONTHLY_TOP_CLIENT_NAMES_SQL = f"""
SELECT month_year, client_name, procedure_count
FROM (SELECT *, rank() OVER (PARTITION BY month_year ORDER BY procedure_count DESC) AS rk
      FROM ({NAME_MONTH_STATS_SQL}) n) x
WHERE rk = 1
"""

TOP_CLIENTS_BY_PROCEDURES_SQL = f"""
SELECT month_year, string_agg(client_name, ', ' ORDER BY client_name) AS top_clients_by_procedures,
       MAX(procedure_count) AS max_procedure_count
FROM (SELECT *, rank() OVER (PARTITION BY month_year ORDER BY procedure_count DESC) AS rk
      FROM ({NAME_MONTH_STATS_SQL}) n) x
WHERE rk = 1
GROUP BY month_year
"""

TOP_CLIENTS_BY_DAYS_SQL = f"""
SELECT month_year, string_agg(client_name, ', ' ORDER BY client_name) AS top_clients_by_days,
       MAX(visit_days) AS max_visit_days
FROM (SELECT *, rank() OVER (PARTITION BY month_year ORDER BY visit_days DESC) AS rk
      FROM ({NAME_MONTH_STATS_SQL}) n) x
WHERE rk = 1
GROUP BY month_year
"""
