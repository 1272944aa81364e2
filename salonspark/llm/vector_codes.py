"""Short codes of vectors: each part of a vector is named by the nearest entry of a learned codebook.

All arithmetic is on whole numbers, so codes do not depend on how rows are dealt to tasks. Inner products still run
as fast float64 matrix products: numbers are broken into limbs so small that no sum of products passes 2^53, and the
partial products are put together again as 64-bit integers. Codebooks are small and travel to every task; only
sums for each entry come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Equal parts of a vector, entries of each part's codebook, rounds of learning, and steps for each unit of a component.
PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Components handled at once.
BLOCK = 1 << 20


def sound(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_parts(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the sound vectors, and their components times `scale`, rounded down, as (PARTS, vectors, components).

    Shorter vectors are filled up with zeros to `width`. Components are held within a limit that keeps squared
    distances below 2^62; for 64 of them that is 2^27.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    good = pc.is_valid(vectors).to_numpy(zero_copy_only=False).copy()
    good[owner[~np.isfinite(values)]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    limit = isqrt((1 << 62) // width) // 2
    whole = np.zeros((len(lengths), width), np.int64)
    used = good[owner]
    whole[owner[used], place[used]] = np.clip(np.floor(values[used] * scale), -limit, limit)
    kept = np.flatnonzero(good)
    return kept, np.ascontiguousarray(whole[kept].reshape(len(kept), PARTS, width // PARTS).transpose(1, 0, 2))


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Floats of at most `bits` bits each; those at place k count 2^(k * bits) times."""
    found = []
    while numbers.size and max(numbers.max(), -numbers.min()) >= 1 << bits:
        found.append((numbers & ((1 << bits) - 1)).astype(float))
        numbers = numbers >> bits
    return [*found, numbers.astype(float)]


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact matrix products of whole numbers, as long as the results fit 64 bits."""
    bits = (53 - one.shape[-1].bit_length()) // 2
    total = np.zeros((*one.shape[:-1], other.shape[-1]), np.int64)
    for i, left in enumerate(limbs(one, bits)):
        for j, right in enumerate(limbs(other, bits)):
            total += (left @ right).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every part of every vector, the index of the nearest entry (the first of equals) and the squared distance."""
    distances = (codebooks**2).sum(axis=2)[:, None, :] - 2 * products(parts, codebooks.transpose(0, 2, 1))
    codes = distances.argmin(axis=2)
    return codes, np.take_along_axis(distances, codes[:, :, None], 2)[:, :, 0] + (parts**2).sum(axis=2)


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of at most BLOCK components."""
    step = max(1, BLOCK // width)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def entry_sums(codebooks: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's step of learning: for each component of each entry (`cell`), the `total` and number `n` of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_n, entries, length = codebooks.shape
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in blocks(batches, parts_n * length):
            _, parts = whole_parts(batch.column(0), parts_n * length, scale)
            for k, codes in enumerate(nearest_entries(parts, codebooks)[0]):
                np.add.at(totals[k], codes, parts[k])
                counts[k] += np.bincount(codes, minlength=entries)
        n = np.repeat(counts.ravel(), length)
        cells = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells]), pa.array(n[cells])], ["cell", "total", "n"])

    return run


def fit(vectors: DataFrame, scale: int = SCALE, rounds: int = ROUNDS, vec_id: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks as whole numbers in the shape (part, entry, component).

    They start as the parts of the sound vectors with the ENTRIES smallest ids (of fewer vectors, fewer entries). In
    each round, every entry becomes the rounded-down mean of the parts nearest to it; entries without any stay.
    """
    known = vectors.where(sound(vector)).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    width = -(-max(known.agg(F.max(F.size("vector"))).first()[0] or 1, 1) // PARTS) * PARTS
    first = known.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"]
    codebooks = whole_parts(first.combine_chunks(), width, scale)[1]
    for _ in range(rounds if codebooks.size else 0):
        sums = vectors.select(vector).mapInArrow(entry_sums(codebooks, scale), "cell long, total long, n long")
        cells = sums.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
        codebooks = codebooks.copy()
        for cell in cells:  # at most one row for each component of the codebooks
            codebooks.flat[cell["cell"]] = int(cell["total"]) // cell["n"]
    return codebooks


def vector_codes(vectors: DataFrame, codebooks: np.ndarray, *others: str, scale: int = SCALE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`vec_id`, the columns named in `others`, `code` (one byte for each part) and `error`, the squared distance from the vector.

    Null vectors and those with a null or non-finite component have no row. Shorter vectors, empty ones included,
    count as filled up with zeros; repeated rows each have their row. Other columns are left out.
    """
    names = [vec_id, *others]
    schema = T.StructType([*(T.StructField(name, vectors.schema[name].dataType) for name in names), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    width = codebooks.shape[0] * codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, width):
            kept, parts = whole_parts(batch.column(len(names)), width, scale)
            if len(kept):
                codes, distances = nearest_entries(parts, codebooks)
                texts = pa.array([row.tobytes() for row in codes.T.astype(np.uint8)], pa.binary())
                columns = [batch.column(k).take(pa.array(kept)) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([*columns, texts, pa.array(distances.sum(axis=0))], schema.names)

    return vectors.select(*names, vector).mapInArrow(run, schema)
