"""Grouping spelling variants: a rare word that one letter parts from a much more frequent one is taken for its variant.

Words at a distance of one edit are found without comparing all of them. One edit cannot touch both of two disjoint
bigrams, so the word keeps one of them, with everything on one side of it. Each word chooses two disjoint bigrams among
its three rarest (the pivots) and looks them up among the rarest bigrams of the others. As both sides rank bigrams
alike, the word whose third bigram is the rarer one finds its pivot in the other's list.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import saved

#: Letters that words are made of, after A-Z were lower-cased.
LETTERS = "a-zÀ-ÿ"

#: Shortest word that is looked at; a word needs three bigrams at least.
SHORTEST = 6

#: Bigrams whose counts are sent to all tasks; rarer ones count as 0. The letters above make fewer than 8,000.
COUNTED_BIGRAMS = 20_000

#: Different words that a task counts before it passes them on.
COUNTED_AT_ONCE = 50_000


def word_counts(docs: DataFrame, least: int, text: str = "text") -> DataFrame:
    """`word` and `n` of all words of SHORTEST letters or more that occur at least `least` times in all texts."""
    word = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def counts(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for content in batch.column(0):
                if content.is_valid:
                    found.update(word.findall(content.as_py().encode().lower().decode()))  # bytes lower A-Z alone
                if len(found) >= COUNTED_AT_ONCE:
                    yield counts(found)
                    found.clear()
        yield counts(found)

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pivots(grams: list[tuple[int, int]]) -> list[int]:
    """Places of the two disjoint bigrams with the smallest sum of counts, from (place, count) in order of places.

    `one` and `two` hold the cheapest choices of one and of two among the bigrams before; a bigram extends the choice
    that ended at least two letters before it.
    """
    ended: list[tuple[int, tuple[int, list[int]]]] = []
    two: tuple[int, list[int]] | None = None
    for place, count in grams:
        one = min((choice for at, choice in ended if at <= place - 2), default=None)
        if one and (two is None or one[0] + count < two[0]):
            two = one[0] + count, [*one[1], place]
        ended.append((place, (count, [place])))
    return two[1] if two else []


def unchanged(word: str, place: int) -> Iterator[str]:
    """Keys of what one edit elsewhere leaves alone, if it spares the bigram at `place`.

    All letters on one side of the bigram stay, so it keeps its distance from that end of the word. Of the letters on
    the other side, one half stays too; `length`, that of the shorter word of a pair, tells both where the halves meet.
    """
    for side, kept, rest in (("<", word[: place + 2], word[place + 2 :]), (">", word[place:], word[:place])):
        for length in (len(word) - 1, len(word)):
            left = length - len(kept)
            half = left // 2
            if left >= 0:
                yield f"{side}{length}{kept}<{rest[:half]}"
            if half:
                yield f"{side}{length}{kept}>{rest[len(rest) - left + half :]}"


def lookups(word: str, counts: dict[str, int]) -> tuple[list[str], list[str]]:
    """The keys that a word looks up, from its pivots, and those under which it is found, from its three rarest bigrams and their equals."""
    ranked = sorted((counts.get(word[k : k + 2], 0), word[k : k + 2], k) for k in range(len(word) - 1))
    last = ranked[2][:2]
    prefix = sorted((k, count) for count, gram, k in ranked if (count, gram) <= last)
    return [key for k in pivots(prefix) for key in unchanged(word, k)], [key for k, _ in prefix for key in unchanged(word, k)]


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `near` and `near_n` for all pairs of words that differ by one inserted, deleted or replaced letter, both ways."""
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring("word", k, F.lit(2)))).alias("gram"))
    counts = {row["gram"]: row["count"] for row in grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(COUNTED_BIGRAMS).collect()}

    @F.arrow_udf("asked array<long>, listed array<long>")
    def keys(batch: pa.Array) -> pa.Array:
        values, ends = (array("Q"), array("Q")), ([0], [0])
        for word in batch:
            for side, found in enumerate(lookups(word.as_py(), counts)):
                values[side].extend(map(xxhash.xxh3_64_intdigest, found))
                ends[side].append(len(values[side]))
        lists = [pa.ListArray.from_arrays(pa.array(end, pa.int32()), pa.array(np.array(value, np.uint64).view(np.int64))) for value, end in zip(values, ends, strict=True)]
        return pa.StructArray.from_arrays(lists, ["asked", "listed"])

    keyed = saved(words.select("word", "n", keys("word").alias("keys")))
    asked = keyed.select(F.explode("keys.asked").alias("key"), "word", "n")
    listed = keyed.select(F.explode("keys.listed").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = asked.join(listed, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of its chain of forms, from `word` and `form`.

    Each round doubles the steps taken. A form is several times as frequent as its word, so chains are short.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = taken.select("word", "root")
        if taken.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, least: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """Every word that occurs `least` times or more, with the more frequent word that it is a variant of.

    `word` and `n` (its occurrences); `n_near`, the number of such words one letter apart; `form` and `form_n`, the most
    frequent of them (of equals the first in code-point order) if it occurs at least `times` as often as the word, else
    null; `root`, where forms lead from word to word, the word itself without a form. Words are runs of LETTERS of any
    length from SHORTEST on, with A-Z lower-cased. Null and empty texts have none, repeated rows count each time, and
    other columns are left out.
    """
    words = saved(word_counts(docs, least, text))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    known = saved(words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.order") >= times * F.col("n"), -F.col("best.order"))))
    formed = known.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    ends = roots(formed.where("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
