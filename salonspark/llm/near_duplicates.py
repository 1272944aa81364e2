"""Near-duplicate documents by MinHash, with every link confirmed on the full sets of word shingles.

Texts with equal sets form one class, and only classes are compared. Each class is posted under the values of its
signature, rare values first. Two signatures that agree in enough coordinates always share one of the first few, so
the common values need no list. Inside a list, the most typical member is compared with all others, then the next one
with those not linked yet: a large group takes few comparisons. A longer sketch sorts out pairs that are only
half alike, and each document brings its best partner alone to the full comparison. Lists that still hold several groups
are gone through again, in the end pair by pair with the full sets at hand, so no link is missed that the sketches show.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.components import stars
from salonspark.llm.samples import saved, small_or_shuffled

#: Words of a shingle.
WORDS = 5

#: Coordinates that classes are posted under, and those of the sketch (a byte each) that pairs are sorted out by.
COORDINATES, SKETCH = 24, 128

#: Shingles hashed at once, so that a very long text takes no more memory than a short one.
BLOCK = 1 << 12

#: Buckets in which values are counted to tell rare from common ones.
BUCKETS = 1 << 16

#: Members of a list that meet in one task; a longer list is cut into blocks, and every two blocks meet.
TOGETHER = 8_192

#: Times that the lists are gone through with one partner for each document, before all pairs are taken.
TURNS = 2

_RANDOM = np.random.default_rng(5)
PLACES = _RANDOM.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
FACTORS = _RANDOM.integers(1, 1 << 63, SKETCH, np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, one to one."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct five-word shingles as sorted 64-bit hashes; a shorter text is one shingle, an empty one none."""
    codes, distinct = pd.factorize(np.array((text or "").encode().lower().split(), dtype=object))
    if not len(codes):
        return np.zeros(0, np.uint64)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes]
    span = min(WORDS, len(words))
    sums = sum(words[k : len(words) - span + 1 + k] * PLACES[k] for k in range(span))
    return np.unique(mixed(sums + np.uint64(span)))


def matches(coordinates: int, least_percent: int) -> int:
    """Coordinates in which two sets agree that are just similar enough, but for one pair in some 100,000."""
    share = least_percent / 100
    return max(1, int(coordinates * share - 4.3 * (coordinates * share * (1 - share)) ** 0.5))


def least_values(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of SKETCH hash functions, as numbers of 31 bits."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), BLOCK):
        values = hashes[start : start + BLOCK, None] * FACTORS
        values ^= values >> np.uint64(32)
        values *= PLACES[0]
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def summaries(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`doc_id`, `n_shingles`, `digest` of the set, `signature` and `sketch` of every document; nulls for empty ones."""

    @F.pandas_udf("n_shingles long, digest binary, signature array<int>, sketch binary")
    def summary(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            found = shingles(content)
            if len(found):
                least = least_values(found)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), least[:COORDINATES], least.astype(np.uint8).tobytes()))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "sketch"])

    return docs.select(F.col(doc_id).alias("doc_id"), summary(text).alias("s")).select("doc_id", "s.*")


def value_keys(signatures: pa.Array) -> np.ndarray:
    """One number for each coordinate and its value, a row for each signature."""
    values = signatures.flatten().to_numpy(zero_copy_only=False).astype(np.uint64).reshape(-1, COORDINATES)
    return mixed(values + (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def bucket_of(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(classes: DataFrame) -> np.ndarray:
    """How many values of all signatures fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            counts += np.bincount(bucket_of(value_keys(batch.column(0))).ravel(), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = classes.select("signature").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def posting_lists(classes: DataFrame, least_percent: int) -> DataFrame:
    """`list`, its number of `members` and their `doc_id`s, for lists of two and more; of lists with equal members, one."""
    counts = classes.sparkSession.sparkContext.broadcast(bucket_counts(classes))
    posted_under = COORDINATES - matches(COORDINATES, least_percent) + 1

    @F.arrow_udf("array<long>")
    def rarest(signatures: pa.Array) -> pa.Array:
        keys = value_keys(signatures)
        order = np.lexsort((keys, counts.value[bucket_of(keys)]))[:, :posted_under]
        first = np.take_along_axis(keys, order, 1).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * first.shape[1], pa.int32()), pa.array(first.ravel()))

    posted = classes.select("doc_id", F.explode(rarest("signature")).alias("list")).repartition("list")
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"x{k}") for k in range(2)]
    lists = posted.groupBy("list").agg(F.count("*").alias("members"), *members).where("members > 1")
    single = lists.groupBy("members", "x0", "x1").agg(F.min("list").alias("list")).select("list", "members")
    return posted.join(single, "list")


def similar(one: bytes, others: np.ndarray, least_percent: int) -> np.ndarray:
    """Whether each of the other sets is similar enough to the one; sets are sorted hashes."""
    mine, theirs = np.frombuffer(one, np.uint64), [np.frombuffer(other, np.uint64) for other in others]
    sizes, joined = np.array(list(map(len, theirs))), np.concatenate(theirs)
    found = mine[np.minimum(np.searchsorted(mine, joined), len(mine) - 1)] == joined
    common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= least_percent * (len(mine) + sizes - common)


def partners(ids: np.ndarray, roots: np.ndarray, sketches: np.ndarray, sets: np.ndarray, least_percent: int, turn: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Members of a list that are alike to another one, that one, and in how many coordinates, if no links join them yet.

    First come those that agree most with the list's commonest values: the original of many copies is one of them.
    Each `turn` begins with another one. Before the last turn, members found alike count as joined. Where full sets are at hand (not
    empty), they decide.
    """
    needed = matches(SKETCH, least_percent)
    common = np.bincount((sketches + np.arange(SKETCH) * 256).ravel(), minlength=SKETCH * 256).reshape(SKETCH, 256).argmax(axis=1)
    order = np.roll(np.lexsort((ids, -(sketches == common).sum(axis=1))), -turn)
    ids, groups, sketches, sets = ids[order], roots[order], sketches[order], sets[order]
    for at in range(len(ids) - 1):
        others = np.flatnonzero(groups[at + 1 :] != groups[at]) + at + 1
        agreed = (sketches[others] == sketches[at]).sum(axis=1)
        others, agreed = others[agreed >= needed], agreed[agreed >= needed]
        if len(others) and sets[at]:
            good = similar(sets[at], sets[others], least_percent)
            others, agreed = others[good], agreed[good]
        if len(others):
            yield ids[others], ids[at], agreed
            if turn < TURNS:
                groups = np.where(np.isin(groups, groups[others]), groups[at], groups)
        if (groups == groups[0]).all():
            break


def compare_lists(least_percent: int, turn: int, members_only: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Goes through lists whose rows come one list after another, and gives `doc_id`, `partner` and `agreed` of alike members.

    With `members_only`, each member that has a partner is named once for a list, with itself as partner.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = rest
            if batch is not None and batch.num_rows:
                sketches = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(batch.num_rows, SKETCH)
                rows = (*(batch.column(k).to_numpy() for k in range(3)), sketches, batch.column(4).to_numpy(zero_copy_only=False))
                rows = rows if rest is None else tuple(map(np.concatenate, zip(rest, rows, strict=True)))
            if rows is None:
                continue
            starts = [0, *(np.flatnonzero(np.diff(rows[0])) + 1)]
            ends = [*starts[1:], len(rows[0])]
            if batch is not None:  # the last list may go on in the next batch
                rest = tuple(column[starts[-1] :] for column in rows)
                starts, ends = starts[:-1], ends[:-1]
            found = []
            for start, end in zip(starts, ends, strict=True):
                alike = list(partners(*(column[start:end] for column in rows[1:]), least_percent, turn))
                if alike and members_only:
                    members = np.unique(np.concatenate([np.append(ids, partner) for ids, partner, _ in alike]))
                    alike = [(members, members, members)]
                found += alike
            if found:
                columns = [np.concatenate([np.broadcast_to(f[k], f[0].shape) for f in found]).astype(np.int64) for k in range(3)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "partner", "agreed"])

    return run


def alike_members(rows: DataFrame, sketches: DataFrame, least_percent: int, turn: int, members_only: bool = False) -> DataFrame:
    """`doc_id`, `partner` and `agreed` of members (`list`, `members`, `doc_id`, `root`) whose `sketch`, and `shingles` if not empty, are alike."""
    blocks = F.ceil(F.col("members") / TOGETHER)
    dealt = rows.join(sketches, "doc_id").select("*", F.pmod(F.xxhash64("doc_id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    meeting = F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")
    sides = dealt.select(meeting, F.col("doc_id").cast("long"), F.col("root").cast("long"), "sketch", "shingles").repartition("meeting").sortWithinPartitions("meeting")
    return sides.mapInArrow(compare_lists(least_percent, turn, members_only), "doc_id long, partner long, agreed long")


def candidates(texts: DataFrame, lists: DataFrame, classes: DataFrame, roots: DataFrame | None, least_percent: int, turn: int) -> DataFrame:
    """Pairs (`a`, `b`) to compare in full, from lists whose members are not all linked.

    Each document has one pair, with its best partner; in the last turn it has all that are similar enough.
    """
    rows, sketches = lists.withColumn("root", F.col("doc_id")), classes.select("doc_id", "sketch", F.lit(b"").alias("shingles"))
    if roots is not None:
        rows = saved(lists.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")))
        rows = rows.join(rows.groupBy("list").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 <> r1").select("list"), "list")
    if turn < TURNS:
        found = alike_members(rows, sketches, least_percent, turn).groupBy("doc_id").agg(F.max_by("partner", F.struct("agreed", "partner")).alias("partner"))
    else:

        @F.arrow_udf("binary")
        def full_set(batch: pa.Array) -> pa.Array:
            return pa.array((shingles(text.as_py()).tobytes() for text in batch), pa.binary())

        left = saved(alike_members(rows, sketches, least_percent, turn, members_only=True).select("doc_id").distinct())
        sets = saved(texts.join(small_or_shuffled(left), "doc_id").select("doc_id", full_set("text").alias("shingles")).dropDuplicates(["doc_id"]))
        found = alike_members(rows, sets.join(classes.select("doc_id", "sketch"), "doc_id"), least_percent, turn)
    return saved(found.select(F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")).distinct())


def full_sets(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """`doc_id` and all `shingles` of the documents in the pairs."""

    @F.pandas_udf("array<long>")
    def full_set(batch: pd.Series) -> pd.Series:
        return pd.Series([shingles(content).view(np.int64) for content in batch])

    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return saved(texts.join(small_or_shuffled(ids), "doc_id").select("doc_id", full_set("text").alias("shingles")))


def confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = pairs.select("a", "b").join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    common = F.size(F.array_intersect("one", "other"))
    return both.select("a", "b", common.alias("common"), (F.size("one") + F.size("other")).alias("sizes")).where(100 * F.col("common") >= least_percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, least_percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    Documents are linked if their shingle sets share at least `least_percent` of their union. `component_id` is the
    smallest id that links lead to; the document that bears it is kept. Null, empty and blank texts have no shingles
    and are linked with nothing. Ids are whole numbers and should be unique: rows that repeat an id are taken for
    copies of one document. Rows without an id are never linked, and kept. Other columns are left out.
    """
    known = saved(summaries(docs, doc_id, text))
    of_digest = known.where("digest is not null and doc_id is not null").groupBy("digest")
    classes = saved(of_digest.agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("c")).select("digest", "c.*"))
    lists, roots = saved(posting_lists(classes, least_percent)), None
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    for turn in range(TURNS + 1):
        pairs = candidates(texts, lists, classes, roots, least_percent, turn)
        if pairs.isEmpty():
            break
        links = saved(confirmed(pairs, full_sets(texts, pairs), least_percent))
        roots = stars(links if roots is None else links.unionByName(roots.toDF("a", "b")))
    of_class = classes.select("digest", F.col("doc_id").alias("root"))
    if roots is not None:
        of_class = of_class.withColumnRenamed("root", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    component = F.coalesce("root", "doc_id")
    return known.join(of_class, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
