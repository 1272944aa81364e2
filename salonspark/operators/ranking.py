"""Per-group winners and ordered text lists.

Rankings run over already aggregated rows (one per month and procedure, client or name), never
over raw sessions, so a window partition holds at most one row per candidate.  Filtering on
rank 1 lets Spark insert a partial `WindowGroupLimit` before the shuffle, so only local winners
move between executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group of `by`: the first in `order`, which must break every tie."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


def top_ties(df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Every row of a group of `by` whose `score` equals the group's highest (nulls lowest)."""
    w = Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Adds the 1-based position of each row within its group of `by` in the total `order`."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def sorted_text_list(column: str, separator: str = ", ") -> Column:
    """Aggregate: the group's non-null values in ascending text order joined by `separator`.

    Null when the group has no non-null value.
    """
    sep = separator.replace("'", "''")
    return F.expr(f"listagg(`{column}`, '{sep}') WITHIN GROUP (ORDER BY `{column}`)")


def first_in_order(value: Column, order: Sequence[Column]) -> Column:
    """Aggregate: the non-null `value` of the row that comes first in `order` (nulls first in each
    key); rows with a null `value` take no part.  `order` may be made of any orderable columns.
    """
    entry = F.struct(F.struct(*order).alias("o"), value.alias("v"))
    return F.min(F.when(value.isNotNull(), entry)).getField("v")


def last_in_order(value: Column, order: Sequence[Column]) -> Column:
    """Aggregate: `value` of the row that comes last in `order` (nulls first in each key), even when
    that value is null."""
    return F.max(F.struct(F.struct(*order).alias("o"), value.alias("v"))).getField("v")


def distinct_in_order(value: Column, order: Sequence[Column], separator: str = ", ") -> Column:
    """Aggregate: the distinct non-null values, each placed where it first appears in `order`, joined.

    Null when there is none.  Meant for report-sized inputs (one row per month).
    """
    pairs = F.collect_list(F.when(value.isNotNull(), F.struct(F.struct(*order).alias("o"), value.alias("v"))))
    labels = F.array_distinct(F.transform(F.array_sort(pairs), lambda p: p.getField("v")))
    return F.when(F.size(labels) > 0, F.array_join(labels, separator))
