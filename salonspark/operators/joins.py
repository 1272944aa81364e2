"""Fact-to-dimension joins of the star schema.

Priced rows join sessions to the price list; named rows join sessions to client cards.  Both are
inner equi-joins: null or unknown keys drop out and a key listed k times yields k rows, exactly as
the reports define revenue.  The price list is broadcast only after its row count is checked; the
client list grows with the business and is left to the planner (adaptive execution turns the
join into a broadcast at run time when the shuffled side proves small, and splits skewed keys).
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest price list (rows) that is shipped whole to every task instead of shuffling sessions.
PRICE_LIST_BROADCAST_ROWS = 1_000_000

# Session rows that one task groups by client: its tables of groups then take some 200 MB.
ROWS_PER_TASK = 500_000


# Row counts of dimension DataFrames already checked, kept as long as the DataFrame object lives,
# so the several joins of one report count the price list once.
_CHECKED_ROWS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def checked_row_count(df: DataFrame) -> int:
    """The row count of a (dimension) DataFrame, counted once per DataFrame object."""
    if df not in _CHECKED_ROWS:
        _CHECKED_ROWS[df] = df.count()
    return _CHECKED_ROWS[df]


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows, else unchanged.

    The count is an action on the (small) dimension only.  Beyond the bound the join falls back
    to the planner's shuffle join.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if checked_row_count(df) <= max_rows else df


def priced_rows(
    sessions: DataFrame,
    procedures: DataFrame,
    columns: tuple[str, ...] = ("type_procedure", "price", "duration"),
    max_broadcast_rows: int = PRICE_LIST_BROADCAST_ROWS,
) -> DataFrame:
    """Sessions inner-joined to the price list on procedure_id, adding the given price-list columns."""
    price_list = procedures.select("procedure_id", *columns)
    if procedures.isStreaming or checked_row_count(procedures) > max_broadcast_rows:
        return sessions.join(price_list, "procedure_id", "inner")
    return sessions.join(F.broadcast(price_list), "procedure_id", "inner")


def tasks_for(sessions: DataFrame) -> int:
    """How many tasks the sessions are dealt out to, so that a task's share and memory stay the same as the history grows."""
    return max(-(-checked_row_count(sessions) // ROWS_PER_TASK), sessions.sparkSession.sparkContext.defaultParallelism)


def with_client_cards(rows: DataFrame, clients: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows inner-joined to each different client card of their client; `cards` tells how often it is listed.

    Totals by client and name need no second grouping after this join: they are the client's, times `cards`.
    Large inputs name the number of `tasks` for the join (`tasks_for`), which otherwise follows the session's settings.
    """
    if tasks:
        rows, clients = rows.repartition(tasks, "client_id"), clients.repartition(tasks, "client_id")
    cards = clients.groupBy("client_id", "client_name").agg(F.count(F.lit(1)).alias("cards"))
    return rows.join(cards, "client_id", "inner")
