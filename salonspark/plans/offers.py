"""What to offer clients next, from what others with the same habits take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonspark.operators.joins import PRICE_LIST_BROADCAST_ROWS, bounded_broadcast
from salonspark.plans.erasure import WALK_IN_CARD
from salonspark.session import saved
from salonspark.tables import SalonTables


def listed_services(procedures: DataFrame) -> DataFrame:
    """`procedure_id` and every `service` listed under it; case and outer spaces do not matter, empty labels are left out."""
    service = F.lower(F.trim("type_procedure"))
    return procedures.select("procedure_id", service.alias("service")).where("service <> ''").distinct()


def service_baskets(t: SalonTables) -> DataFrame:
    """Each known client with the sorted list of different services they have taken."""
    taken = t.sessions.select("client_id", "procedure_id").where(F.col("client_id") != WALK_IN_CARD).distinct()
    services = taken.join(bounded_broadcast(listed_services(t.procedures), PRICE_LIST_BROADCAST_ROWS), "procedure_id")
    return services.groupBy("client_id").agg(F.array_sort(F.collect_set("service")).alias("taken"))


def service_likeness(baskets: DataFrame) -> DataFrame:
    """`service`, `other` and their `likeness`: clients of both, over the geometric mean of the clients of each.

    `baskets` holds each list of services once, with its number of clients `n`.
    """
    one = baskets.select("n", "taken", F.explode("taken").alias("service"))
    both = one.select("n", "service", F.explode("taken").alias("other")).groupBy("service", "other").agg(F.sum("n").alias("clients"))
    of_each = both.where("service = other").select("service", F.col("clients").alias("n_service"))
    joined = both.where("service <> other").join(of_each, "service").join(of_each.toDF("other", "n_other"), "other")
    likeness = F.col("clients") / F.sqrt(F.col("n_service").cast("double") * F.col("n_other"))
    return joined.select("service", "other", likeness.cast("decimal(28,18)").alias("likeness"))


def service_recommendations(t: SalonTables, k: int = 3) -> DataFrame:
    """The `k` services that suit each client best among those not taken yet: `client_id`, `rank`, `service`, `score`.

    A service's score is the sum of its likenesses to all services that the client takes, summed exactly and rounded to
    6 decimals; ties go to the smaller text. Clients with the same services get the same offers, so these are worked out
    once for each list of services. Walk-in guests are left out.
    """
    clients = saved(service_baskets(t))
    baskets = saved(clients.groupBy("taken").agg(F.count("*").alias("n")).withColumn("basket", F.monotonically_increasing_id()))
    likeness = bounded_broadcast(saved(service_likeness(baskets)), PRICE_LIST_BROADCAST_ROWS)
    asked = baskets.select("basket", "taken", F.explode("taken").alias("service"))
    open_ones = asked.join(likeness, "service").where(~F.array_contains("taken", F.col("other"))).select("basket", "other", "likeness")
    scored = open_ones.groupBy("basket", "other").agg(F.round(F.sum("likeness"), 6).cast("double").alias("score")).where("score > 0")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("basket").orderBy(F.desc("score"), "other"))).where(F.col("rank") <= k)
    of_basket = ranked.groupBy("basket").agg(F.collect_list(F.struct("rank", F.col("other").alias("service"), "score")).alias("offers"))
    offers = baskets.select("basket", "taken").join(of_basket, "basket").drop("basket")
    return clients.join(offers, "taken").select("client_id", F.inline("offers"))


SERVICE_RECOMMENDATIONS_SQL = """
WITH services AS (SELECT DISTINCT procedure_id, lower(trim(type_procedure, ' ')) AS service FROM procedures),
taken AS (
    SELECT DISTINCT client_id, service FROM sessions JOIN services USING (procedure_id)
    WHERE client_id IS NOT NULL AND client_id <> 1 AND service <> ''),
sizes AS (SELECT service, count(*) AS n FROM taken GROUP BY service),
likeness AS (
    SELECT a.service, b.service AS other, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS likeness
    FROM taken a JOIN taken b ON a.client_id = b.client_id AND a.service <> b.service
    JOIN sizes x ON x.service = a.service JOIN sizes y ON y.service = b.service GROUP BY ALL),
scores AS (
    SELECT client_id, other AS service, round(sum(likeness), 6) AS score
    FROM taken t JOIN likeness USING (service)
    WHERE NOT EXISTS (FROM taken u WHERE u.client_id = t.client_id AND u.service = other) GROUP BY ALL)
SELECT client_id, (row_number() OVER (PARTITION BY client_id ORDER BY score DESC, service))::INTEGER AS rank, service, score
FROM scores WHERE score > 0 QUALIFY rank <= 3
"""
