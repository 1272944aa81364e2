"""Approximate reports against exact counts, and the models against held-out data."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from salonspark.plans import approx
from salonspark.sources.parquet import read_tables
from salonspark.tables import CLAIMS_SCHEMA, SalonTables


def test_top_procedures_within_their_bounds(spark, tiny):
    # Made-up ids: four frequent ones, one of them just at 1%, then a long tail of ids seen 5 times each.
    true = {1: 9000, 2: 4500, 3: 900, 4: 300}
    n = 30000
    rows = [(item,) for item, count in true.items() for _ in range(count)] + [(None,)] * 500
    rows += [(1000 + i // 5,) for i in range(n - sum(true.values()))]
    base = read_tables(spark, tiny)
    sessions = spark.createDataFrame(rows, "procedure_id long").repartition(70)
    got = {r.procedure_id: r for r in approx.approx_top_procedures(SalonTables(sessions, base.procedures, base.clients)).collect()}
    assert set(got) == set(true)
    for item, count in true.items():
        assert abs(got[item].approx_count - count) <= 0.001 * n
        assert got[item].share == got[item].approx_count / n
    nothing = SalonTables(sessions.limit(0), base.procedures, base.clients)
    assert approx.approx_top_procedures(nothing).count() == 0


def test_approx_unique_clients_exact_for_small_months(spark, odd):
    t = read_tables(spark, odd)
    got = {r.month_year: r.approx_unique_clients for r in approx.approx_unique_clients_monthly(t).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT substr(s.date, 4, 7), COUNT(DISTINCT s.client_id) FROM '{odd}/sessions.parquet' s "
            f"JOIN '{odd}/procedures.parquet' p USING (procedure_id) GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for month, count in exact.items():
        if count < 100:
            assert got[month] == count
        assert abs(got[month] - count) <= 0.05 * count


def test_daily_revenue_quantiles_are_observed_values(spark, odd):
    t = read_tables(spark, odd)
    q = approx.approx_daily_revenue_quantiles(t).filter(F.col("month_year") == "03.2024").first()
    days = duckdb.sql(
        f"SELECT SUM(p.price)::DOUBLE AS r FROM '{odd}/sessions.parquet' s JOIN '{odd}/procedures.parquet' p "
        "USING (procedure_id) WHERE substr(s.date, 4, 7) = '03.2024' GROUP BY s.date HAVING SUM(p.price) IS NOT NULL"
    ).fetchall()
    values = sorted(r[0] for r in days)
    assert q.days == len(values)
    for quantile, got in ((0.5, q.p50_daily_revenue), (0.9, q.p90_daily_revenue)):
        rank = values.index(got)
        assert abs(rank - quantile * len(values)) <= max(1, 0.01 * len(values)) + 1


def _planted_claims(spark):
    """Made-up booking requests whose no-shows follow the channel and the client's habit."""
    import datetime as dt
    import random

    rng = random.Random(11)
    rows = []
    start = dt.datetime(2024, 1, 1, 9, 0)
    for i in range(3000):
        client = rng.randrange(150)
        channel = rng.choice(["site", " Phone", "walk-in", None])
        habitual = client < 30
        p = 0.05 + (0.5 if channel == "site" else 0.0) + (0.35 if habitual else 0.0)
        outcome = "no_show" if rng.random() < p else rng.choice(["done", "cancelled"])
        created = start + dt.timedelta(hours=3 * i)
        requested = (created + dt.timedelta(days=rng.randrange(30))).strftime("%d.%m.%Y")
        rows.append((i, client, 1, requested, created, channel, "100", None, outcome))
    # Later requests stay open, to be scored.
    for i in range(3000, 3100):
        created = start + dt.timedelta(hours=3 * i)
        rows.append((i, i % 150, 1, created.strftime("%d.%m.%Y"), created, "site", None, None, None))
    return spark.createDataFrame(rows, CLAIMS_SCHEMA)
