"""What became of booking requests: missed visits that clients made up for, and the effect of reminders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salonspark.functions.dates import calendar_month, lenient_day
from salonspark.functions.metrics import money, ratio
from salonspark.functions.text import words
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans.claims import claims_dedup
from salonspark.tables import SalonTables

MISSED = ("cancelled", "no_show")


def visits_by_block(sessions: DataFrame, block_days: int) -> DataFrame:
    """For each client and block of days, the last visit in it and the first one in the block after it.

    This is all that is needed to tell whether a visit lies within `block_days` of a day: such a span reaches from one
    block into the next at most. So a client has two rows for each block with visits, however often they came.
    """
    block = F.floor(F.unix_date("day") / block_days)
    days = sessions.select("client_id", lenient_day("date").alias("day")).where("client_id is not null and day is not null")
    ends = days.groupBy("client_id", block.alias("block")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    none = F.lit(None).cast("date")
    sides = F.array(
        F.struct("block", F.col("last").alias("last_here"), none.alias("first_after")),
        F.struct((F.col("block") - 1).alias("block"), none.alias("last_here"), F.col("first").alias("first_after")),
    )
    return ends.select("client_id", F.inline(sides)).groupBy("client_id", "block").agg(F.max("last_here").alias("last_here"), F.min("first_after").alias("first_after"))


def missed_bookings_recovery(t: SalonTables, span: int = 30) -> DataFrame:
    """For each month and outcome, cancelled and missed bookings with their value, and what came back.

    A booking is recovered if the client visited on the requested day or up to `span` days later, for whatever
    service. Requests of one client for one day are counted together before they meet the visits.
    """
    prices = t.procedures.groupBy("procedure_id").agg(F.min("price").alias("price"))
    claims = claims_dedup(t.claims).where(F.col("outcome").isin(*MISSED)).withColumn("day", lenient_day("requested_date")).where("day is not null")
    valued = claims.join(bounded_broadcast(prices, PRICE_LIST_BROADCAST_ROWS), "procedure_id", "left")
    alike = valued.groupBy("client_id", "day", "outcome").agg(F.count("*").alias("missed"), F.coalesce(F.sum("price"), F.lit(0)).alias("value"))
    met = alike.withColumn("block", F.floor(F.unix_date("day") / (span + 1))).join(visits_by_block(t.sessions, span + 1), ["client_id", "block"], "left")
    back = F.coalesce(F.col("last_here") >= F.col("day"), F.lit(False)) | F.coalesce(F.col("first_after") <= F.date_add("day", span), F.lit(False))
    return (
        met.withColumn("back", back)
        .groupBy(calendar_month("day").alias("month"), "outcome")
        .agg(
            F.sum("missed").alias("missed"),
            F.sum(F.when(F.col("back"), F.col("missed")).otherwise(0)).alias("recovered"),
            money(F.sum("value")).alias("missed_value"),
            money(F.sum(F.when(F.col("back"), 0).otherwise(F.col("value")))).alias("lost_value"),
        )
        .orderBy("month", "outcome")
    )


#: Words and phrases by which a reply to a reminder declines or confirms the visit.
DECLINING = ["нет", "не смогу", "отмените", "перенесите"]
CONFIRMING = ["да", "приду", "буду", "ок", "подтверждаю"]


def reply_meaning(reply: Column) -> Column:
    """'silent' without a reply, 'no', 'yes' or 'unclear'; only whole words count, and declining ones come first."""
    spoken = F.concat(F.lit(" "), F.array_join(words(reply), " "), F.lit(" "))

    def says(phrases: list[str]) -> Column:
        return F.exists(F.array(*map(F.lit, phrases)), lambda phrase: F.contains(spoken, F.concat(F.lit(" "), phrase, F.lit(" "))))

    blank = reply.isNull() | ~reply.rlike(r"\S")
    return F.when(blank, "silent").when(says(DECLINING), "no").when(says(CONFIRMING), "yes").otherwise("unclear")


def reminder_effect(claims: DataFrame, reminders: DataFrame) -> DataFrame:
    """Attendance of requests by what the client replied to the last reminder and how many days ahead it was sent.

    Only requests with an outcome and a real requested day count, each once. The last reminder is the latest one sent
    before that day begins.
    """
    closed = claims_dedup(claims).where("outcome is not null").select("claim_id", "outcome", lenient_day("requested_date").alias("day")).where("day is not null")
    in_time = closed.join(reminders, "claim_id").where(F.col("sent_at") < F.col("day").cast("timestamp_ntz"))
    last = in_time.groupBy("claim_id").agg(F.max(F.struct("sent_at", "reminder_id", "reply")).alias("last"))
    answered = closed.join(last, "claim_id", "left").select(
        F.when(F.col("last").isNull(), "none sent").otherwise(reply_meaning(F.col("last.reply"))).alias("answer"),
        F.date_diff("day", F.col("last.sent_at").cast("date")).alias("days_ahead"),
        "outcome",
    )
    counts = [F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in ("done", "cancelled", "no_show")]
    grouped = answered.groupBy("answer", "days_ahead").agg(F.count("*").alias("claims"), *counts)
    return grouped.withColumn("attendance", ratio("done", "claims")).orderBy("answer", F.col("days_ahead").asc_nulls_first())


def _day_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}') THEN try_strptime(trim({text}, ' '), '%d.%m.%Y') END::DATE"


MISSED_BOOKINGS_RECOVERY_SQL = f"""
WITH requests AS (
    SELECT *, {_day_sql('requested_date')} AS day FROM (SELECT DISTINCT ON (claim_id) * FROM claims) WHERE outcome IN ('cancelled', 'no_show')),
visits AS (SELECT DISTINCT client_id, {_day_sql('date')} AS visit FROM sessions),
prices AS (SELECT procedure_id, min(price) AS price FROM procedures GROUP BY procedure_id),
found AS (
    SELECT day, outcome, coalesce(price, 0) AS value,
           EXISTS (FROM visits v WHERE v.client_id = r.client_id AND visit BETWEEN day AND day + 30) AS back
    FROM requests r LEFT JOIN prices USING (procedure_id) WHERE day IS NOT NULL)
SELECT strftime(day, '%Y-%m') AS month, outcome, count(*) AS missed, count(*) FILTER (back) AS recovered,
       sum(value)::DOUBLE AS missed_value, coalesce(sum(value) FILTER (NOT back), 0)::DOUBLE AS lost_value
FROM found GROUP BY ALL
"""

REMINDER_EFFECT_SQL = f"""
WITH requests AS (
    SELECT claim_id, outcome, {_day_sql('requested_date')} AS day FROM (SELECT DISTINCT ON (claim_id) * FROM claims) WHERE outcome IS NOT NULL),
last AS (
    SELECT DISTINCT ON (claim_id) claim_id, sent_at, coalesce(reply, '') AS reply,
           ' ' || trim(regexp_replace(lower(coalesce(reply, '')), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) || ' ' AS said
    FROM requests JOIN reminders USING (claim_id) WHERE sent_at < day ORDER BY claim_id, sent_at DESC, reminder_id DESC)
SELECT CASE WHEN sent_at IS NULL THEN 'none sent' WHEN NOT regexp_matches(reply, '\\S') THEN 'silent'
            WHEN regexp_matches(said, ' ({"|".join(DECLINING)}) ') THEN 'no'
            WHEN regexp_matches(said, ' ({"|".join(CONFIRMING)}) ') THEN 'yes' ELSE 'unclear' END AS answer,
       date_diff('day', sent_at::DATE, day)::INTEGER AS days_ahead, count(*) AS claims,
       count(*) FILTER (outcome = 'done') AS done, count(*) FILTER (outcome = 'cancelled') AS cancelled,
       count(*) FILTER (outcome = 'no_show') AS no_show, count(*) FILTER (outcome = 'done') / count(*) AS attendance
FROM requests LEFT JOIN last USING (claim_id) WHERE day IS NOT NULL GROUP BY ALL
"""
