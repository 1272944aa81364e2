"""What repeated, corrected and late rows do to the reported figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salonspark.functions.dates import any_day, month_key
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans.summary import MONTHLY_SUMMARY_SQL, NUMERIC_METRICS, TEXT_METRICS, monthly_summary
from salonspark.tables import SESSIONS_SCHEMA, SalonTables

#: Corrections in the order in which they are made; each is the change from the step before.
CORRECTIONS = ["copies", "superseded", "listings", "dates"]


def counted_versions(sessions: DataFrame) -> DataFrame:
    """Different session rows with their number of `copies`, and whether each is the `latest` version of its session.

    Rows without session_id are all latest. Each is a group of its own, so that they do not meet in one task.
    """
    counted = sessions.groupBy(*SESSIONS_SCHEMA.names).agg(F.count("*").alias("copies"))
    alone = F.when(F.col("session_id").isNull(), F.struct("client_id", "procedure_id", "date", "recorded_at"))
    order = [F.col(name).desc_nulls_last() for name in ("recorded_at", "procedure_id", "date", "client_id")]
    return counted.withColumn("latest", F.row_number().over(Window.partitionBy("session_id", alone).orderBy(*order)) == 1)


def revenue_correction_bridge(t: SalonTables) -> DataFrame:
    """For each month, how the `reported` revenue becomes the `corrected` one, as changes that add up exactly.

    `copies` counts equal rows once, `superseded` keeps each session's latest version, `listings` prices each entry once
    at its smallest price, and `dates` moves rows whose date is a real day in another form to that day's month. Every
    row carries its worth after each step, so sessions are counted and priced once for all of them.
    """
    prices = t.procedures.groupBy("procedure_id").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("listed"), F.coalesce(F.min("price"), F.lit(0)).alias("least"))
    rows = counted_versions(t.sessions).join(bounded_broadcast(prices, PRICE_LIST_BROADCAST_ROWS), "procedure_id")
    day = any_day("date")
    real = F.when(day.isNotNull(), F.date_format(day, "MM.yyyy")).otherwise(month_key("date"))
    of_latest = lambda price: F.when(F.col("latest"), F.col(price)).otherwise(0).cast("decimal(38,2)")
    steps = [(F.col("listed") * F.col("copies")).cast("decimal(38,2)"), F.col("listed").cast("decimal(38,2)"), of_latest("listed"), of_latest("least")]
    nothing = F.lit(0).cast("decimal(38,2)")
    before = F.struct(month_key("date").alias("month_year"), *(step.alias(f"s{k}") for k, step in enumerate(steps)), nothing.alias("s4"))
    after = F.struct(real.alias("month_year"), *(nothing.alias(f"s{k}") for k in range(4)), of_latest("least").alias("s4"))
    both = F.when(F.col("latest"), F.array(before, after)).otherwise(F.array(before))
    months = rows.select(F.inline(both)).groupBy("month_year").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(5)))
    changes = [(F.col(f"s{k}") - F.col(f"s{k - 1}")).cast("double").alias(name) for k, name in enumerate(CORRECTIONS, 1)]
    return months.select("month_year", F.col("s0").cast("double").alias("reported"), *changes, F.col("s4").cast("double").alias("corrected"))


def metric_values(summary: DataFrame, state: str) -> DataFrame:
    """`month_year`, `metric`, `number` or `text`, and the given `state`, for every value of a monthly summary."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("number"), text.alias("text")) for m in NUMERIC_METRICS]
    values += [F.struct(F.lit(m).alias("metric"), number.alias("number"), F.col(m).alias("text")) for m in TEXT_METRICS]
    return summary.select("month_year", F.inline(F.array(*values))).withColumn("state", F.lit(state))


def monthly_summary_changes(t: SalonTables, known_at: str = "2025-10-01 00:00:00") -> DataFrame:
    """The figures of the monthly summary that rows entered at or after `known_at` have changed.

    One row per month and metric, with the old and the new number or text. A month that one of the states lacks has
    nulls there. Only months that such rows belong to can differ, so only these are computed.
    """
    late = F.col("recorded_at") >= F.lit(known_at).cast("timestamp_ntz")
    months = t.sessions.where(late).select(month_key("date").alias("changed")).distinct()
    sessions = t.sessions.join(months, month_key("date").eqNullSafe(F.col("changed")), "left_semi")
    states = [metric_values(monthly_summary(t.with_sessions(rows)), name) for rows, name in ((sessions.where(~late), "old"), (sessions, "new"))]

    def value(state: str, column: str) -> Column:
        return F.max(F.when(F.col("state") == state, F.col(column))).alias(f"{state}_{column}")

    both = states[0].unionByName(states[1]).groupBy("month_year", "metric").agg(*(value(s, c) for c in ("number", "text") for s in ("old", "new")))
    return both.where(~F.col("old_number").eqNullSafe(F.col("new_number")) | ~F.col("old_text").eqNullSafe(F.col("new_text")))


REVENUE_CORRECTION_BRIDGE_SQL = """
WITH listed AS (SELECT procedure_id, min(price) AS least FROM procedures GROUP BY procedure_id),
different AS (SELECT DISTINCT * FROM sessions),
latest AS (
    SELECT * FROM different
    QUALIFY session_id IS NULL OR row_number() OVER (PARTITION BY session_id ORDER BY recorded_at DESC,
            procedure_id DESC NULLS LAST, date DESC NULLS LAST, client_id DESC NULLS LAST) = 1),
days AS (
    SELECT *, trim(date, ' ') AS d,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN try_strptime(d, '%d.%m.%Y')
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d') END AS day
    FROM latest),
steps AS (
    SELECT 0 AS step, substring(date, 4, 7) AS month_year, price FROM sessions JOIN procedures USING (procedure_id)
    UNION ALL SELECT 1, substring(date, 4, 7), price FROM different JOIN procedures USING (procedure_id)
    UNION ALL SELECT 2, substring(date, 4, 7), price FROM latest JOIN procedures USING (procedure_id)
    UNION ALL SELECT 3, substring(date, 4, 7), least FROM latest JOIN listed USING (procedure_id)
    UNION ALL SELECT 4, coalesce(strftime(day, '%m.%Y'), substring(date, 4, 7)), least FROM days JOIN listed USING (procedure_id)),
sums AS (SELECT month_year, coalesce(sum(price) FILTER (step = 0), 0) AS s0, coalesce(sum(price) FILTER (step = 1), 0) AS s1,
                coalesce(sum(price) FILTER (step = 2), 0) AS s2, coalesce(sum(price) FILTER (step = 3), 0) AS s3,
                coalesce(sum(price) FILTER (step = 4), 0) AS s4
         FROM steps GROUP BY month_year)
SELECT month_year, s0::DOUBLE AS reported, (s1 - s0)::DOUBLE AS copies, (s2 - s1)::DOUBLE AS superseded,
       (s3 - s2)::DOUBLE AS listings, (s4 - s3)::DOUBLE AS dates, s4::DOUBLE AS corrected
FROM sums
"""

_OLD_SUMMARY_SQL = MONTHLY_SUMMARY_SQL.replace("FROM sessions s", "FROM (FROM sessions WHERE recorded_at < TIMESTAMP '2025-10-01') s")


def _long_sql(summary: str) -> str:
    numbers = [f"SELECT month_year, '{m}' AS metric, {m}::DOUBLE AS number, NULL::VARCHAR AS text FROM ({summary})" for m in NUMERIC_METRICS]
    return " UNION ALL ".join(numbers + [f"SELECT month_year, '{m}', NULL, {m} FROM ({summary})" for m in TEXT_METRICS])


MONTHLY_SUMMARY_CHANGES_SQL = f"""
WITH old_summary AS ({_OLD_SUMMARY_SQL}), new_summary AS ({MONTHLY_SUMMARY_SQL}),
     old AS ({_long_sql('FROM old_summary')}), new AS ({_long_sql('FROM new_summary')})
SELECT coalesce(o.month_year, n.month_year) AS month_year, coalesce(o.metric, n.metric) AS metric,
       o.number AS old_number, n.number AS new_number, o.text AS old_text, n.text AS new_text
FROM old o FULL JOIN new n ON o.month_year IS NOT DISTINCT FROM n.month_year AND o.metric = n.metric
WHERE o.number IS DISTINCT FROM n.number OR o.text IS DISTINCT FROM n.text
"""
