"""Mixing the sources of a corpus to target weights by systematic sampling.

Each source has a rate: the copies it expects of each of its documents. The documents of a source stand in a
fixed order, the expected copies are summed along it from one random offset, and a document is emitted once for
each whole number that the running sum passes. Similar sizes stand side by side, so what a source gives comes
near its target.

A source may hold a third of all rows. Its order is therefore cut into slices (a band of sizes and a hash of the
document); positions are counted inside slices, and the slices' own starts are summed from their row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salonspark.llm.samples import saved

#: Slices of one band of sizes in one source, and bands for each doubling of the size.
SLICES, BANDS = 256, 6

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

#: Size of the mix as a share of the corpus, and the most copies of one document.
SHARE, MOST_COPIES = 1.5, 2.0


def source_targets(sizes: DataFrame) -> DataFrame:
    """`source`, `source_size` and `target` from the total size of each source, one row each.

    The sources share SHARE of all sizes by weight. A target stops at MOST_COPIES times the source's size, and
    the excess goes to the others by weight until none is above.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources reach their limit in order of limit per weight. `level` is the share for each unit of weight if exactly
    # the sources before this one have reached theirs; the greatest level that leaves its source below decides.
    filling = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighted = sizes.withColumn("place", (F.row_number().over(named) - 1) % len(WEIGHTS)).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("place") + 1).alias("weight"), (MOST_COPIES * F.col("source_size")).alias("limit")
    )
    levels = weighted.withColumn("limit_per_weight", F.col("limit") / F.col("weight")).withColumns(
        {
            "spent": F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"),
            "left": F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
            "total": SHARE * F.sum("source_size").over(everything),
        }
    )
    level = (F.col("total") - F.col("spent")) / F.col("left")
    open_level = F.max(F.when(level <= F.col("limit_per_weight"), level)).over(everything)
    return levels.select("source", "source_size", F.least("limit", F.coalesce(open_level, F.lit(0.0)) * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id", seed: int = 0, into: str = "mix") -> DataFrame:
    """Adds a struct of the document's `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    All rows stay; those with 0 copies are not part of the mix. Null sources form one source. Repeated rows are
    separate documents. The same table and seed always give the same mix. A column named `into` is replaced.
    """
    band = F.floor(BANDS * F.log2(F.col("_mix.size") + 1)).cast("int")
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    sized = docs.drop(into).withColumn("_mix", F.struct(size.cast("long").alias("size"))).withColumn(
        "_mix", F.struct("_mix.size", F.col(source).alias("source"), band.alias("band"), F.pmod(key, F.lit(SLICES)).alias("slice"), key.alias("key"))
    )
    slice_key = ["source", "band", "slice"]
    slices = saved(sized.groupBy(*(F.col(f"_mix.{k}").alias(k) for k in slice_key)).agg(F.count("*").alias("rows"), F.sum("_mix.size").alias("words")))
    bands = slices.groupBy("source", "band").agg(F.sum("rows").alias("rows"), F.sum("words").alias("words"))

    def before(*within: str, by: str) -> Column:
        return F.coalesce(F.sum("rows").over(Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")))
    rated = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    band_starts = bands.select("source", "band", before("source", by="band").alias("band_start"))
    starts = (
        slices.select(*slice_key, before("source", "band", by="slice").alias("slice_start"))
        .join(band_starts.withColumnsRenamed({"source": "s", "band": "b"}), F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
        .join(rated.withColumnRenamed("source", "r"), F.col("source").eqNullSafe(F.col("r")))
        .select(F.struct(*slice_key, (F.col("band_start") + F.col("slice_start")).alias("start"), "source_size", "target", "rate").alias("_slice"))
    )
    placed = sized.withColumn("_place", F.row_number().over(Window.partitionBy(*(f"_mix.{k}" for k in slice_key)).orderBy("_mix.size", "_mix.key")))
    joined = placed.join(starts, F.col("_mix.source").eqNullSafe(F.col("_slice.source")) & (F.col("_mix.band") == F.col("_slice.band")) & (F.col("_mix.slice") == F.col("_slice.slice")))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("_mix.source")), F.lit(1 << 30)) / (1 << 30)
    position = F.col("_slice.start") + F.col("_place")
    passed = F.floor(offset + F.col("_slice.rate") * position) - F.floor(offset + F.col("_slice.rate") * (position - 1))
    return joined.withColumn(into, F.struct("_mix.size", "_slice.source_size", "_slice.target", F.least(passed, F.lit(int(MOST_COPIES))).alias("copies"))).select(
        *(docs.drop(into).columns), into
    )
