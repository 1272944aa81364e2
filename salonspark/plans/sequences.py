"""Which services clients go on to after others, to plan follow-up offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salonspark.functions.dates import any_day
from salonspark.functions.metrics import ratio
from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans.erasure import WALK_IN_CARD
from salonspark.plans.offers import listed_services
from salonspark.session import saved
from salonspark.tables import SalonTables


def service_days(t: SalonTables) -> DataFrame:
    """`client_id`, `service` and the sorted `days` on which the client took it; walk-in guests are left out."""
    visits = t.sessions.select("client_id", "procedure_id", any_day("date").alias("day")).where((F.col("client_id") != WALK_IN_CARD) & F.col("day").isNotNull())
    taken = visits.distinct().join(bounded_broadcast(listed_services(t.procedures), PRICE_LIST_BROADCAST_ROWS), "procedure_id")
    return taken.groupBy("client_id", "service").agg(F.array_sort(F.collect_set("day")).alias("days"))


def service_sequences(t: SalonTables, min_share: float = 0.2) -> DataFrame:
    """Patterns of two or three services that at least `min_share` of all clients took on strictly later days each time.

    A pattern has no more followers than any part of it, so only services that are frequent themselves take part; there
    are few, as a client's services are shared out among them. A client reaches a pattern's second service on the first
    possible day, and goes on to a third if they took it on any day after, so its last day decides. Each client thus has
    one row for each pair of services, on which all third ones are counted. `next_share` tells how many of those who got
    as far as the service before went on to the last one.
    """
    taken = saved(service_days(t))
    clients = taken.select(F.count_distinct("client_id").alias("all_clients"))

    def frequent(counts: DataFrame) -> DataFrame:
        shares = counts.crossJoin(F.broadcast(clients)).withColumn("share", ratio("clients", "all_clients"))  # one row
        return shares.where(F.col("share") >= min_share).drop("all_clients")

    services = saved(frequent(taken.groupBy("service").agg(F.count("*").alias("clients"))))
    names = sorted(row["service"] for row in services.select("service").collect())
    last = {name: f"last_{k}" for k, name in enumerate(names)}

    habit = F.struct("service", "days", F.element_at("days", -1).alias("last"))
    last_days = [F.max(F.when(F.col("service") == name, F.element_at("days", -1))).alias(column) for name, column in last.items()]
    habits = taken.where(F.col("service").isin(names)).groupBy("client_id").agg(F.collect_list(habit).alias("habits"), *last_days)

    def onward(h: Column) -> Column:
        """Every service taken after the first day of `h`, with its first such day."""
        later = F.filter("habits", lambda n: n["last"] > h["days"][0])
        return F.transform(later, lambda n: F.struct(h["service"].alias("first"), n["service"].alias("second"), F.filter(n["days"], lambda d: d > h["days"][0])[0].alias("reached")))

    steps = habits.select(F.explode(F.flatten(F.transform("habits", onward))).alias("step"), *last.values()).select("step.*", *last.values())
    thirds = [F.struct(F.lit(name).alias("third"), F.count_if(F.col(column) > F.col("reached")).alias("clients")) for name, column in last.items()]
    counted = steps.groupBy("first", "second").agg(F.count("*").alias("clients"), F.array(*thirds).cast("array<struct<third:string,clients:bigint>>").alias("thirds"))
    pairs = saved(frequent(counted))
    triples = frequent(pairs.select("first", "second", F.col("clients").alias("before"), F.inline("thirds")))

    of_pairs = pairs.join(services.select(F.col("service").alias("first"), F.col("clients").alias("before")), "first").withColumn("third", F.lit(None).cast("string"))
    patterns = of_pairs.drop("thirds").unionByName(triples)
    return patterns.select("first", "second", "third", "clients", "share", ratio("clients", "before").alias("next_share"))


SERVICE_SEQUENCES_SQL = """
WITH services AS (SELECT DISTINCT procedure_id, lower(trim(type_procedure, ' ')) AS service FROM procedures),
visits AS (
    SELECT client_id, procedure_id,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN try_strptime(d, '%d.%m.%Y')
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d') END::DATE AS day
    FROM (SELECT *, trim(date, ' ') AS d FROM sessions) WHERE client_id <> 1),
taken AS (
    SELECT DISTINCT client_id AS c, service AS s, day AS d FROM visits JOIN services USING (procedure_id)
    WHERE day IS NOT NULL AND service <> ''),
pairs AS (SELECT DISTINCT x.c, x.s AS first, y.s AS second, y.d FROM taken x JOIN taken y ON x.c = y.c AND x.d < y.d),
followed AS (
    SELECT first, NULL AS second, NULL AS third, count(DISTINCT c) AS clients FROM (SELECT c, s AS first FROM taken) GROUP BY ALL
    UNION ALL SELECT first, second, NULL, count(DISTINCT c) FROM pairs GROUP BY ALL
    UNION ALL SELECT first, second, z.s, count(DISTINCT p.c) FROM pairs p JOIN taken z ON p.c = z.c AND p.d < z.d GROUP BY ALL)
SELECT f.first, f.second, f.third, f.clients, f.clients / n AS share, f.clients / b.clients AS next_share
FROM followed f CROSS JOIN (SELECT count(DISTINCT c) AS n FROM taken)
JOIN followed b ON b.first = f.first AND b.third IS NULL AND b.second IS NOT DISTINCT FROM CASE WHEN f.third IS NOT NULL THEN f.second END
WHERE f.second IS NOT NULL AND f.clients / n >= 0.2
"""
