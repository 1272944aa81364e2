"""Clean linked tables from the raw exports: every performed procedure once, with a real day, one price and one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonspark.functions.dates import any_day
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans.jobs import latest_versions
from salonspark.sources.releases import read_current, replace_tables
from salonspark.tables import SalonTables


def smallest_text(column: str) -> F.Column:
    """Smallest text of a group, outer spaces removed; texts then empty do not count."""
    return F.min(F.nullif(F.trim(column), F.lit("")))


def single_price_list(procedures: DataFrame) -> DataFrame:
    """Each procedure_id once, with the smallest `service`, `price` and `duration` listed for it."""
    return procedures.groupBy("procedure_id").agg(smallest_text("type_procedure").alias("service"), F.min("price").alias("price"), F.min("duration").alias("duration"))


def single_client_list(clients: DataFrame) -> DataFrame:
    """Each client_id once, with the smallest of its names."""
    return clients.groupBy("client_id").agg(smallest_text("client_name").alias("client_name"))


def clean_sessions(sessions: DataFrame, prices: DataFrame, names: DataFrame) -> DataFrame:
    """Each session once in its latest version, with its day, price-list entry and client name as far as they are known."""
    latest = latest_versions(sessions.where("session_id is not null")).withColumn("visit_day", any_day("date"))
    linked = latest.join(bounded_broadcast(prices, PRICE_LIST_BROADCAST_ROWS), "procedure_id", "left").join(names, "client_id", "left")
    return linked.select("session_id", "client_id", "client_name", "procedure_id", "service", "price", "duration", "visit_day")


def load_clean_tables(spark: SparkSession, t: SalonTables, root: str) -> DataFrame:
    """Writes the clean `sessions`, `procedures` and `clients` and the `rejected` rows without session_id under `root`.

    All four replace those of an earlier load at the same moment; `read_current` reads them. Returns the clean sessions.
    Ids that the price list or the client cards lack stay, with nulls beside them.
    """
    prices, names = single_price_list(t.procedures), single_client_list(t.clients)
    sessions = clean_sessions(t.sessions, prices, names)
    rejected = t.sessions.where("session_id is null")
    replace_tables(spark, root, {"procedures": prices, "clients": names, "rejected": rejected, "sessions": sessions})
    return read_current(spark, root, "sessions")


CLEAN_SESSIONS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (session_id) *, trim(date, ' ') AS d FROM sessions WHERE session_id IS NOT NULL
    ORDER BY session_id, recorded_at DESC, procedure_id DESC NULLS LAST, date DESC NULLS LAST, client_id DESC NULLS LAST),
prices AS (
    SELECT procedure_id, min(nullif(trim(type_procedure, ' '), '')) AS service, min(price) AS price, min(duration) AS duration
    FROM procedures GROUP BY procedure_id),
names AS (SELECT client_id, min(nullif(trim(client_name, ' '), '')) AS client_name FROM client_cards GROUP BY client_id)
SELECT l.session_id, l.client_id, n.client_name, l.procedure_id, p.service, p.price, p.duration,
       CASE WHEN regexp_full_match(d, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN try_strptime(d, '%d.%m.%Y')
            WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d') END::DATE AS visit_day
FROM latest l LEFT JOIN prices p USING (procedure_id) LEFT JOIN names n USING (client_id)
"""
