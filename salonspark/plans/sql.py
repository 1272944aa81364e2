"""Running a user's SQL over the salon tables under their own names: sessions, procedures, client_cards, claims."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from salonspark.tables import SalonTables

# An example: how many procedures were sold in each price band of a thousand roubles, and to how many clients.
PRICE_BANDS_SQL = """
SELECT CAST(floor(p.price / 1000) AS BIGINT) * 1000 AS price_from,
       count(*) AS procedures_sold,
       count(DISTINCT s.client_id) AS clients
FROM sessions s JOIN procedures p USING (procedure_id)
WHERE p.price IS NOT NULL
GROUP BY 1
ORDER BY 1
"""


# White space and comments between words.
_GAP = r"(?:\s|--[^\n]*(?:\n|\Z)|/\*.*?\*/)"
_OWN_WITH = re.compile(rf"{_GAP}*WITH{_GAP}+(RECURSIVE{_GAP}+)?", re.IGNORECASE | re.DOTALL)


def sql_over_tables(spark: SparkSession, t: SalonTables, statement: str) -> DataFrame:
    """The result of a SELECT statement, which may begin with comments and its own WITH clause, recursive or not.

    The tables come first in the statement's WITH clause, over views whose names nobody else uses and which are
    dropped once the statement is resolved. Views of the caller stay as they are and can be used too.
    """
    frames = {"sessions": t.sessions, "procedures": t.procedures, "client_cards": t.clients}
    if t.claims is not None:
        frames["claims"] = t.claims
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in frames}
    named = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
    own = _OWN_WITH.match(statement)
    try:
        for name, view in views.items():
            frames[name].createTempView(view)
        if own:
            return spark.sql(f"WITH {'RECURSIVE ' if own[1] else ''}{named}, {statement[own.end():]}")
        return spark.sql(f"WITH {named} {statement}")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
