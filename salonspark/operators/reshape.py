"""Turning metric columns into rows (long form) and months into columns (wide form)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics_long(
    df: DataFrame,
    key: str,
    numeric: Sequence[str],
    text: Sequence[str],
    metric_order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per input row and metric column: (key, metric, value_num, value_text).

    Numeric metrics fill value_num as double and text metrics fill value_text; nulls stay null and
    no row is dropped.  A generator (`inline`), so no shuffle is involved.
    """
    names = list(metric_order) if metric_order else [*numeric, *text]
    entries = []
    for name in names:
        if name in numeric:
            num, txt = F.col(name).cast("double"), F.lit(None).cast("string")
        else:
            num, txt = F.lit(None).cast("double"), F.col(name).cast("string")
        entries.append(
            F.struct(F.lit(name).alias("metric"), num.alias("value_num"), txt.alias("value_text"))
        )
    return df.select(F.col(key), F.inline(F.array(*entries)))


def metrics_wide(long: DataFrame, key: str, metric_order: Sequence[str]) -> DataFrame:
    """The long form pivoted: one row per metric, one text column per key value, metrics in order.

    The key values become column names, so this is for report-sized tables (a few hundred months).
    """
    value = F.coalesce(F.col("value_text"), F.col("value_num").cast("string"))
    order = F.array_position(F.array(*[F.lit(m) for m in metric_order]), F.col("metric"))
    wide = (
        long.withColumn("value", value)
        .withColumn("metric_position", order)
        .groupBy("metric_position", "metric")
        .pivot(key)
        .agg(F.first("value"))
    )
    return wide.orderBy("metric_position").drop("metric_position")
