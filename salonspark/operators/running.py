"""Running totals per key that stay balanced when one key holds a large share of the rows.

A plain window partitioned by the key sends every row of a key to one task, so one very busy
client would be sorted and scanned by a single executor.  Here the prefix is built in two levels:

1. the rows are cut into slices of (key, bucket), where the bucket is a coarse, calendar-bounded
   step of the ordering (for example the hour of a timestamp); a window inside each slice sums
   the earlier rows of that slice;
2. a partial aggregate reduces every slice to one row of totals, and a window over those totals
   (at most one row per key and bucket, bounded by the calendar rather than the data) gives the
   sum of all earlier slices of the key, which is joined back to the slice's rows.

The result is exactly the sum over the earlier rows of the key in the full order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earlier_sums(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: Sequence[str],
    values: Mapping[str, Column],
    tasks: int | None = None,
) -> DataFrame:
    """Adds one column per entry of `values`: the sum of that value over the rows of the same
    `key` that come strictly before the row in the order (`bucket`, *`order`), nulls first; 0 when
    there are none.

    `order` must break every tie within a key, and `bucket` must never decrease along `order`
    (a truncation of the leading order column does).  Rows with a null `key` are one group, as in
    a window partition.  Large inputs name the number of `tasks` that the slices are dealt out to, which
    otherwise follows the session's settings.
    """
    names = list(values)
    # Nulls inside a struct are equal, so slices can be joined by plain equality.
    staged = df.withColumn("_bucket", bucket).withColumn("_slice", F.struct(F.col(key).alias("key"), F.col("_bucket").alias("bucket")))
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", F.coalesce(value.cast("bigint"), F.lit(0)))

    def dealt(rows: DataFrame, by: str) -> DataFrame:
        return rows.repartition(tasks, by) if tasks else rows

    staged = dealt(staged, "_slice")
    slice_totals = staged.groupBy("_slice").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    in_slice = (
        Window.partitionBy("_slice", "_bucket")
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name in names:
        staged = staged.withColumn(f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(in_slice), F.lit(0)))

    before_slice = (
        Window.partitionBy("_key")
        .orderBy(F.col("_bucket").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = dealt(slice_totals.select("*", F.col("_slice.key").alias("_key"), F.col("_slice.bucket").alias("_bucket")), "_key").select(
        "_slice", *[F.coalesce(F.sum(f"_t_{n}").over(before_slice), F.lit(0)).alias(f"_off_{n}") for n in names]
    )

    out = staged.join(dealt(offsets, "_slice"), "_slice", "inner")
    for name in names:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_in_{name}"))
    return out.drop("_slice", "_bucket", *[f"_{p}_{n}" for n in names for p in ("v", "in", "off")])
