"""Erasing the personal text of clients who have not come for long, while every figure stays as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonspark.session import saved
from salonspark.sources.releases import replace_tables

#: The card that all walk-in guests share; it belongs to nobody and is never erased.
WALK_IN_CARD = 1


def expired_clients(clients: DataFrame, sessions: DataFrame, claims: DataFrame, cutoff: str) -> DataFrame:
    """Ids of client cards without a session entered or a request made at or after `cutoff`."""
    since = F.lit(cutoff).cast("timestamp_ntz")
    active = sessions.where(F.col("recorded_at") >= since).select("client_id").union(claims.where(F.col("created_at") >= since).select("client_id"))
    cards = clients.where(F.col("client_id") != WALK_IN_CARD).select("client_id").distinct()
    return cards.join(active.distinct(), "client_id", "left_anti")


def without_text(rows: DataFrame, key: str, ids: DataFrame, text: str) -> DataFrame:
    """All rows, with the text nulled where the key is among the ids.

    Only rows that have both a key and a text meet the ids, so the many without either are not sent anywhere.
    """
    looked_up = F.col(key).isNotNull() & F.col(text).isNotNull()
    marked = rows.where(looked_up).join(ids.select(key, F.lit(True).alias("_erased")), key, "left")
    kept = marked.withColumn(text, F.when(F.col("_erased").isNull(), F.col(text))).select(rows.columns)
    return kept.unionByName(rows.where(~looked_up))


def texts_of(rows: DataFrame, ids: DataFrame, text: str, name: str) -> DataFrame:
    """For each of the ids in `client_id`, the number of rows that have a text, as `name`."""
    return rows.where(F.col(text).isNotNull()).join(ids, "client_id", "left_semi").groupBy("client_id").agg(F.count("*").alias(name))


def erase_expired_clients(
    spark: SparkSession, clients: DataFrame, sessions: DataFrame, claims: DataFrame, reminders: DataFrame, root: str, cutoff: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Writes `client_cards`, `claims` and `reminders` under `root` without the names, comments and replies of expired clients.

    The three tables replace those of an earlier run at the same moment. Returns the log: each expired `client_id` with
    the number of `names`, `comments` and `replies` it lost, 0 if none. A reminder belongs to the client of the request
    it names. Only ids are stored on the way, so no erased text is left in any file that the job writes.
    """
    expired = saved(expired_clients(clients, sessions, claims, cutoff))
    requests = saved(claims.select("claim_id", "client_id").join(expired, "client_id", "left_semi").distinct())
    replaced = {
        "client_cards": without_text(clients, "client_id", expired, "client_name"),
        "claims": without_text(claims, "client_id", expired, "comment"),
        "reminders": without_text(reminders, "claim_id", requests.select("claim_id").distinct(), "reply"),
    }
    replies = reminders.select("claim_id", "reply").join(requests, "claim_id")
    log = expired
    for lost in (texts_of(clients, expired, "client_name", "names"), texts_of(claims, expired, "comment", "comments"), texts_of(replies, expired, "reply", "replies")):
        log = log.join(lost, "client_id", "left")
    log = saved(log.fillna(0))
    replace_tables(spark, root, replaced)
    return log


ERASURE_LOG_SQL = """
WITH expired AS (
    SELECT DISTINCT client_id FROM client_cards c
    WHERE client_id <> 1
      AND NOT EXISTS (FROM sessions s WHERE s.client_id = c.client_id AND recorded_at >= TIMESTAMP '2024-01-01')
      AND NOT EXISTS (FROM claims q WHERE q.client_id = c.client_id AND created_at >= TIMESTAMP '2024-01-01')),
owners AS (SELECT DISTINCT claim_id, client_id FROM claims)
SELECT e.client_id,
       (SELECT count(client_name) FROM client_cards c WHERE c.client_id = e.client_id) AS names,
       (SELECT count(comment) FROM claims q WHERE q.client_id = e.client_id) AS comments,
       (SELECT count(reply) FROM reminders r JOIN owners o USING (claim_id) WHERE o.client_id = e.client_id) AS replies
FROM expired e
"""
