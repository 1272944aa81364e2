"""Data-quality profiles of the raw exports: what the reports silently drop, multiply or misread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.functions.dates import (
    ISO_DAY_PATTERN,
    LENIENT_DAY_PATTERN,
    STRICT_DAY_PATTERN,
    month_key,
    strict_day,
)
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.tables import SalonTables


def orphan_sessions_monthly(t: SalonTables) -> DataFrame:
    """Per month key, session rows whose client or procedure is null or missing from its list.

    Procedure flags come from a broadcast of the distinct price-list ids (map side); rows are then
    reduced to one per (month, client_id) before the distinct card ids are joined.
    """
    proc_ids = t.procedures.select("procedure_id").distinct().withColumn("on_price_list", F.lit(True))
    card_ids = t.clients.select("client_id").distinct().withColumn("has_card", F.lit(True))
    rows = t.sessions.select("client_id", "procedure_id", month_key("date").alias("month_year"))
    flagged = rows.join(bounded_broadcast(proc_ids, PRICE_LIST_BROADCAST_ROWS), "procedure_id", "left")
    per_client = flagged.groupBy("month_year", "client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("procedure_id").isNotNull() & F.col("on_price_list").isNull()).alias("unknown_proc"),
        F.count_if(F.col("procedure_id").isNull()).alias("null_proc"),
    )
    with_cards = per_client.join(card_ids, "client_id", "left")
    return with_cards.groupBy("month_year").agg(
        F.sum("rows").alias("sessions_rows"),
        F.sum(F.when(F.col("client_id").isNotNull() & F.col("has_card").isNull(), F.col("rows")).otherwise(0))
        .cast("bigint")
        .alias("unknown_client_rows"),
        F.sum(F.when(F.col("client_id").isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("null_client_rows"),
        F.sum("unknown_proc").cast("bigint").alias("unknown_procedure_rows"),
        F.sum("null_proc").cast("bigint").alias("null_procedure_rows"),
    ).orderBy(F.col("month_year").asc_nulls_first())


def _repeated_ids(table: DataFrame, key: str, dimension: str, sessions: DataFrame) -> DataFrame:
    whole_row = F.struct(*[F.col(c) for c in table.columns])
    repeated = (
        table.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("listed"), F.count_distinct(whole_row).alias("variants"))
        .filter(F.col("listed") >= 2)
    )
    usage = sessions.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("sessions_rows"))
    return repeated.join(usage, key, "left").select(
        F.lit(dimension).alias("dimension"),
        F.col(key).alias("id"),
        "listed",
        "variants",
        F.coalesce("sessions_rows", F.lit(0)).alias("sessions_rows"),
    )


def duplicate_dimension_keys(t: SalonTables) -> DataFrame:
    """Ids listed more than once on the price list or the client list, with how often sessions use them."""
    procs = _repeated_ids(t.procedures, "procedure_id", "procedures", t.sessions.select("procedure_id"))
    cards = _repeated_ids(t.clients, "client_id", "client_cards", t.sessions.select("client_id"))
    return procs.unionByName(cards).orderBy("dimension", "id")


def date_kind(date) -> F.Column:
    """How a date text is written: null, valid, padded, iso, unpadded or other."""
    d = F.col(date) if isinstance(date, str) else date
    trimmed = F.trim(d)
    is_unpadded = (
        d.rlike(LENIENT_DAY_PATTERN)
        & ~d.rlike(STRICT_DAY_PATTERN)
        & F.try_to_date(d, "d.M.yyyy").isNotNull()
    )
    return (
        F.when(d.isNull(), "null")
        .when(strict_day(d).isNotNull(), "valid")
        .when(strict_day(trimmed).isNotNull(), "padded")
        .when(d.rlike(ISO_DAY_PATTERN) & F.try_to_date(d, "yyyy-MM-dd").isNotNull(), "iso")
        .when(is_unpadded, "unpadded")
        .otherwise("other")
    )


def date_format_profile(t: SalonTables) -> DataFrame:
    """Counts of session rows per way of writing the date, with the smallest example of each."""
    kinds = t.sessions.select("date", date_kind("date").alias("kind"))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("example")).orderBy("kind")


def namesake_clients(t: SalonTables) -> DataFrame:
    """Client names (exact text) held by two or more distinct card ids."""
    return (
        t.clients.filter(F.col("client_name").isNotNull())
        .groupBy("client_name")
        .agg(F.count_distinct("client_id").alias("cards"))
        .filter(F.col("cards") >= 2)
        .orderBy(F.col("cards").desc(), "client_name")
    )


# Issue names of a price-list row, in the order they are listed.
PRICE_LIST_ISSUES = ["null_price", "null_duration", "zero_duration", "null_label", "padded_label", "repeated_id"]


def price_list_anomalies(t: SalonTables) -> DataFrame:
    """Every price-list row (copies included) with at least one issue, and the list of its issues."""
    listed = t.procedures.filter(F.col("procedure_id").isNotNull()).groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("listed")
    )
    rows = t.procedures.join(listed, "procedure_id", "left")
    label = F.col("type_procedure")
    checks = [
        F.col("price").isNull(),
        F.col("duration").isNull(),
        F.coalesce(F.col("duration") == 0, F.lit(False)),
        label.isNull(),
        F.coalesce(label != F.trim(label), F.lit(False)),
        F.coalesce(F.col("listed") > 1, F.lit(False)),
    ]
    issues = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, PRICE_LIST_ISSUES)]), lambda x: x.isNotNull()
    )
    return (
        rows.select("procedure_id", "type_procedure", "price", "duration", issues.alias("issues"))
        .filter(F.size("issues") > 0)
        .orderBy("procedure_id")
    )


SESSION_COLUMNS = ["session_id", "client_id", "procedure_id", "date", "recorded_at"]


def session_exact_copies(t: SalonTables) -> DataFrame:
    """Groups of session rows equal in all five columns (nulls equal), with the group's row count.

    One hash aggregation on the whole row; partial counts are combined map-side, so a row copied
    millions of times shuffles one partial count per task, not its copies.
    """
    return (
        t.sessions.groupBy(*SESSION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .orderBy(*SESSION_COLUMNS)
    )


def session_corrections(t: SalonTables) -> DataFrame:
    """Session ids entered with two or more different contents: the first and the latest version.

    Exact copies are removed first; then one aggregation per session_id keeps the count of
    versions, the first and last entry times and the procedure of the first and last version.
    At equal entry time the greatest procedure_id wins (nulls lowest): `bitwise_not` reverses the
    id order exactly for the minimum side.  Both steps aggregate partially before shuffling.
    """
    versions = t.sessions.filter(F.col("session_id").isNotNull()).select(*SESSION_COLUMNS).distinct()
    proc = F.col("procedure_id")
    first_key = F.struct(F.col("recorded_at"), proc.isNull(), F.bitwise_not(proc))
    last_key = F.struct(F.col("recorded_at"), proc.isNotNull(), proc)
    return (
        versions.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
            F.min_by(proc, first_key).alias("first_procedure_id"),
            F.max_by(proc, last_key).alias("last_procedure_id"),
        )
        .filter(F.col("versions") >= 2)
        .orderBy("session_id")
    )


def late_entries_monthly(t: SalonTables) -> DataFrame:
    """Per visit month, session rows by how many days after the visit day they were entered.

    Only rows whose date reads strictly as a calendar day count (copies included).  days_late is
    the calendar-day distance from the visit day to the entry date; a month can be closed once
    its late rows have stopped arriving.
    """
    rows = t.sessions.select(strict_day("date").alias("day"), "recorded_at").filter(F.col("day").isNotNull())
    late = F.datediff(F.to_date("recorded_at"), F.col("day"))
    rows = rows.select(F.date_format("day", "yyyy-MM").alias("visit_month"), late.alias("days_late"))
    d = F.col("days_late")
    return (
        rows.groupBy("visit_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(d <= 0).alias("on_time"),
            F.count_if(d.between(1, 30)).alias("late_1_30"),
            F.count_if(d > 30).alias("late_over_30"),
            F.max(d).alias("max_days_late"),
        )
        .orderBy("visit_month")
    )


ORPHAN_SESSIONS_MONTHLY_SQL = """
SELECT substr(s.date, 4, 7) AS month_year,
       COUNT(*)::BIGINT AS sessions_rows,
       COUNT(*) FILTER (WHERE s.client_id IS NOT NULL
                        AND s.client_id NOT IN (SELECT client_id FROM client_cards))::BIGINT AS unknown_client_rows,
       COUNT(*) FILTER (WHERE s.client_id IS NULL)::BIGINT AS null_client_rows,
       COUNT(*) FILTER (WHERE s.procedure_id IS NOT NULL
                        AND s.procedure_id NOT IN (SELECT procedure_id FROM procedures))::BIGINT
           AS unknown_procedure_rows,
       COUNT(*) FILTER (WHERE s.procedure_id IS NULL)::BIGINT AS null_procedure_rows
FROM sessions s
GROUP BY month_year
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'procedures' AS dimension, p.procedure_id AS id, COUNT(*)::BIGINT AS listed,
       COUNT(DISTINCT (p.procedure_id, p.type_procedure, p.price, p.duration))::BIGINT AS variants,
       (SELECT COUNT(*) FROM sessions s WHERE s.procedure_id = p.procedure_id)::BIGINT AS sessions_rows
FROM procedures p WHERE p.procedure_id IS NOT NULL
GROUP BY p.procedure_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'client_cards', c.client_id, COUNT(*)::BIGINT,
       COUNT(DISTINCT (c.client_id, c.client_name))::BIGINT,
       (SELECT COUNT(*) FROM sessions s WHERE s.client_id = c.client_id)::BIGINT
FROM client_cards c WHERE c.client_id IS NOT NULL
GROUP BY c.client_id HAVING COUNT(*) >= 2
"""

NAMESAKE_CLIENTS_SQL = """
SELECT client_name, COUNT(DISTINCT client_id)::BIGINT AS cards
FROM client_cards WHERE client_name IS NOT NULL
GROUP BY client_name HAVING COUNT(DISTINCT client_id) >= 2
"""

SESSION_EXACT_COPIES_SQL = """
SELECT session_id, client_id, procedure_id, date, recorded_at, COUNT(*)::BIGINT AS copies
FROM sessions
GROUP BY session_id, client_id, procedure_id, date, recorded_at
HAVING COUNT(*) >= 2
"""

SESSION_CORRECTIONS_SQL = """
WITH versions AS (
  SELECT DISTINCT session_id, client_id, procedure_id, date, recorded_at FROM sessions WHERE session_id IS NOT NULL
), ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY recorded_at ASC, procedure_id DESC NULLS LAST) AS first_rank,
         ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY recorded_at DESC, procedure_id DESC NULLS LAST) AS last_rank
  FROM versions
)
SELECT session_id, COUNT(*)::BIGINT AS versions,
       MIN(recorded_at) AS first_recorded_at, MAX(recorded_at) AS last_recorded_at,
       MAX(procedure_id) FILTER (WHERE first_rank = 1) AS first_procedure_id,
       MAX(procedure_id) FILTER (WHERE last_rank = 1) AS last_procedure_id
FROM ranked
GROUP BY session_id
HAVING COUNT(*) >= 2
"""

LATE_ENTRIES_MONTHLY_SQL = """
WITH days AS (
  SELECT CASE WHEN regexp_full_match(date, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(date, '%d.%m.%Y')::DATE END AS day,
         recorded_at
  FROM sessions
), late AS (
  SELECT strftime(day, '%Y-%m') AS visit_month, date_diff('day', day, recorded_at::DATE)::INTEGER AS days_late
  FROM days WHERE day IS NOT NULL
)
SELECT visit_month, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE days_late <= 0)::BIGINT AS on_time,
       COUNT(*) FILTER (WHERE days_late BETWEEN 1 AND 30)::BIGINT AS late_1_30,
       COUNT(*) FILTER (WHERE days_late > 30)::BIGINT AS late_over_30,
       MAX(days_late) AS max_days_late
FROM late
GROUP BY visit_month
"""
