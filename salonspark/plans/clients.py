"""Client analytics over the calendar: lifetime value, retention cohorts, lapsed regulars and the
rhythm of return visits.  Days are date texts read strictly as `DD.MM.YYYY`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonspark.functions.dates import strict_day
from salonspark.functions.metrics import money
from salonspark.operators.joins import priced_rows
from salonspark.tables import SalonTables

# The shared card for walk-in guests; it stands for many people, so it is never a "regular".
WALK_IN_CARD = 1


def client_lifetime_value(t: SalonTables) -> DataFrame:
    """For every non-null client id among priced rows: first and last day, visit days, procedures, spend."""
    sessions = t.sessions.select("session_id", "client_id", "procedure_id", "date")
    rows = priced_rows(sessions, t.procedures, ("price",)).filter(F.col("client_id").isNotNull())
    rows = rows.withColumn("day", strict_day("date"))
    return rows.groupBy("client_id").agg(
        F.min("day").alias("first_visit"),
        F.max("day").alias("last_visit"),
        F.count_distinct("day").alias("visit_days"),
        F.count("session_id").alias("procedures"),
        money(F.sum("price")).alias("total_spent"),
    )


def client_days(sessions: DataFrame) -> DataFrame:
    """Distinct (client_id, day) pairs of rows with a client and a strictly read day."""
    return (
        sessions.select("client_id", strict_day("date").alias("day"))
        .filter(F.col("client_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )


def _month_index(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def client_retention_cohorts(t: SalonTables) -> DataFrame:
    """Per first-visit month (cohort) and months since: cohort size and clients active that month."""
    cm = (
        client_days(t.sessions)
        .select("client_id", _month_index("day").alias("m"))
        .distinct()
        .withColumn("cohort", F.min("m").over(Window.partitionBy("client_id")))
    )
    active = cm.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_clients")
    )
    sizes = active.filter(F.col("months_since") == 0).select("cohort", F.col("active_clients").alias("cohort_size"))
    cohort_month = F.format_string(
        "%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return (
        active.join(sizes, "cohort", "inner")
        .select(
            cohort_month.alias("cohort_month"),
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            "active_clients",
        )
        .orderBy("cohort_month", "months_since")
    )


def lapsed_regular_clients(
    t: SalonTables, as_of: str = "2025-12-31", gap_days: int = 90, min_days: int = 3
) -> DataFrame:
    """Clients (other than the walk-in card) with at least `min_days` visit days up to `as_of`, the
    last of them more than `gap_days` before `as_of`, with their smallest card name."""
    cutoff = F.lit(dt.date.fromisoformat(as_of))
    days = client_days(t.sessions).filter((F.col("day") <= cutoff) & (F.col("client_id") != WALK_IN_CARD))
    per_client = days.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("visit_days"), F.max("day").alias("last_visit")
    )
    lapsed = per_client.filter(
        (F.col("visit_days") >= min_days) & (F.datediff(cutoff, F.col("last_visit")) > gap_days)
    )
    names = t.clients.groupBy("client_id").agg(F.min("client_name").alias("client_name"))
    return lapsed.join(names, "client_id", "left").select("client_id", "client_name", "visit_days", "last_visit")


def client_visit_intervals(t: SalonTables) -> DataFrame:
    """Per client with two or more visit days: how many days, the mean and the longest gap between them.

    The window is partitioned by client over distinct days, so a partition holds at most one row
    per calendar day of the history, even for the busiest card.
    """
    days = client_days(t.sessions)
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("client_id").orderBy("day")))
    per_client = days.withColumn("gap", gap).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        F.max("gap").alias("max_gap_days"),
    )
    return per_client.filter(F.col("visit_days") >= 2).select(
        "client_id",
        "visit_days",
        (F.datediff("last", "first") / (F.col("visit_days") - 1)).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def client_favourite_service(t: SalonTables) -> DataFrame:
    """Each client id's most-taken service label, for personal offers.

    Per client id among priced rows with a label: the label with the most procedures (ties to the
    smallest label text), its procedures, all of the client's labelled procedures and the share.
    Rows are counted per (client, label) first and the winner is then picked by an ordinary
    aggregate (smallest of (-count, label)), so even a client holding a large part of all rows
    reaches the final grouping as partial results of at most one row per label and task.
    """
    sessions = t.sessions.select("session_id", "client_id", "procedure_id")
    rows = priced_rows(sessions, t.procedures, ("type_procedure",)).filter(
        F.col("client_id").isNotNull() & F.col("type_procedure").isNotNull()
    )
    per_label = rows.groupBy("client_id", "type_procedure").agg(F.count("session_id").alias("n"))
    best = per_label.groupBy("client_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("type_procedure").alias("label"))).alias("best"),
        F.sum("n").alias("procedures"),
    )
    return best.select(
        "client_id",
        F.col("best.label").alias("favourite_service"),
        (-F.col("best.neg_n")).alias("favourite_procedures"),
        "procedures",
        F.try_divide(-F.col("best.neg_n"), F.col("procedures")).cast("double").alias("favourite_share"),
    )


def acquisition_services(t: SalonTables) -> DataFrame:
    """Which service labels bring new clients: per label, the client ids whose first visit day held it.

    A client's first visit day is the earliest strictly read day among their priced rows; its labels
    are the distinct non-null labels of that day's priced rows, so a first visit with two services
    counts for both.  The share divides by every client id that has a first visit day.  Rows are
    reduced to distinct (client, day, label) before the per-client window, so even a client holding
    a large part of all rows reaches it as at most one row per day and label.
    """
    sessions = t.sessions.select("client_id", "procedure_id", "date")
    rows = priced_rows(sessions, t.procedures, ("type_procedure",))
    days = (
        rows.select("client_id", strict_day("date").alias("day"), "type_procedure")
        .filter(F.col("client_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    first_day = F.min("day").over(Window.partitionBy("client_id"))
    firsts = days.withColumn("first_day", first_day).filter(F.col("day") == F.col("first_day"))
    new_clients = days.select("client_id").distinct().count()
    return (
        firsts.filter(F.col("type_procedure").isNotNull())
        .groupBy("type_procedure")
        .agg(F.count(F.lit(1)).alias("new_clients"))
        .withColumn("new_clients_share", F.try_divide(F.col("new_clients"), F.lit(new_clients)).cast("double"))
        .orderBy(F.col("new_clients").desc(), "type_procedure")
    )


_STRICT_DAY_SQL = (
    "CASE WHEN regexp_full_match(s.date, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(s.date, '%d.%m.%Y')::DATE END"
)

CLIENT_LIFETIME_VALUE_SQL = f"""
SELECT s.client_id, MIN({_STRICT_DAY_SQL}) AS first_visit, MAX({_STRICT_DAY_SQL}) AS last_visit,
       COUNT(DISTINCT {_STRICT_DAY_SQL})::BIGINT AS visit_days, COUNT(s.session_id)::BIGINT AS procedures,
       SUM(p.price)::DOUBLE AS total_spent
FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id
WHERE s.client_id IS NOT NULL
GROUP BY s.client_id
"""

_CLIENT_DAYS_SQL = f"""
SELECT DISTINCT s.client_id, {_STRICT_DAY_SQL} AS day FROM sessions s
WHERE s.client_id IS NOT NULL AND {_STRICT_DAY_SQL} IS NOT NULL
"""

CLIENT_RETENTION_COHORTS_SQL = f"""
WITH cd AS ({_CLIENT_DAYS_SQL}),
cm AS (SELECT DISTINCT client_id, date_trunc('month', day) AS m FROM cd),
c AS (SELECT client_id, m, MIN(m) OVER (PARTITION BY client_id) AS cohort FROM cm),
a AS (SELECT cohort, date_diff('month', cohort, m) AS months_since, COUNT(*)::BIGINT AS active_clients
      FROM c GROUP BY cohort, months_since)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since::INTEGER AS months_since,
       z.active_clients AS cohort_size, a.active_clients
FROM a JOIN a z ON z.cohort = a.cohort AND z.months_since = 0
"""

LAPSED_REGULAR_CLIENTS_SQL = f"""
WITH cd AS ({_CLIENT_DAYS_SQL}),
g AS (SELECT client_id, COUNT(*)::BIGINT AS visit_days, MAX(day) AS last_visit FROM cd
      WHERE day <= DATE '2025-12-31' AND client_id <> 1 GROUP BY client_id)
SELECT g.client_id, (SELECT MIN(client_name) FROM client_cards c WHERE c.client_id = g.client_id) AS client_name,
       g.visit_days, g.last_visit
FROM g WHERE g.visit_days >= 3 AND date_diff('day', g.last_visit, DATE '2025-12-31') > 90
"""

CLIENT_VISIT_INTERVALS_SQL = f"""
WITH cd AS ({_CLIENT_DAYS_SQL}),
gaps AS (SELECT client_id, day, date_diff('day', LAG(day) OVER (PARTITION BY client_id ORDER BY day), day) AS gap
         FROM cd)
SELECT client_id, COUNT(*)::BIGINT AS visit_days,
       date_diff('day', MIN(day), MAX(day))::DOUBLE / (COUNT(*) - 1) AS mean_gap_days,
       MAX(gap)::INTEGER AS max_gap_days
FROM gaps GROUP BY client_id HAVING COUNT(*) >= 2
"""

CLIENT_FAVOURITE_SERVICE_SQL = """
WITH per_label AS (
  SELECT s.client_id, p.type_procedure, COUNT(s.session_id) AS n
  FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id
  WHERE s.client_id IS NOT NULL AND p.type_procedure IS NOT NULL
  GROUP BY s.client_id, p.type_procedure
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY n DESC, type_procedure) AS pos,
         SUM(n) OVER (PARTITION BY client_id) AS total
  FROM per_label
)
SELECT client_id, type_procedure AS favourite_service, n AS favourite_procedures,
       total::BIGINT AS procedures, CASE WHEN total = 0 THEN NULL ELSE n / total END::DOUBLE AS favourite_share
FROM ranked WHERE pos = 1
"""

ACQUISITION_SERVICES_SQL = f"""
WITH d AS (
  SELECT DISTINCT s.client_id, {_STRICT_DAY_SQL} AS day, p.type_procedure
  FROM sessions s JOIN procedures p ON s.procedure_id = p.procedure_id
  WHERE s.client_id IS NOT NULL AND {_STRICT_DAY_SQL} IS NOT NULL
),
f AS (SELECT client_id, MIN(day) AS first_day FROM d GROUP BY client_id)
SELECT d.type_procedure, COUNT(DISTINCT d.client_id)::BIGINT AS new_clients,
       (COUNT(DISTINCT d.client_id) / (SELECT COUNT(*) FROM f))::DOUBLE AS new_clients_share
FROM d JOIN f ON d.client_id = f.client_id AND d.day = f.first_day
WHERE d.type_procedure IS NOT NULL
GROUP BY d.type_procedure
"""
