"""Client cards that probably belong to one person, for staff to merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salonspark.plans.erasure import WALK_IN_CARD
from salonspark.session import saved


def comparable_name(name: Column | str) -> Column:
    """The name's words in lower case, sorted, without remarks in brackets; null if it says too little.

    First names alone and initials say too little: at least two words are needed, all of two or more letters.
    """
    text = F.col(name) if isinstance(name, str) else name
    plain = F.translate(F.lower(F.regexp_replace(text, r"\([^)]*\)", "")), "ё", "е")
    words = F.array_sort(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), 0))
    return F.when((F.size(words) >= 2) & F.forall(words, lambda w: F.length(w) >= 2), F.array_join(words, " "))


def alike_names(names: DataFrame) -> DataFrame:
    """`name`, `other` and their `difference`, 0 or 1 characters, for different names in both directions and each with itself.

    Names that differ by one character become equal when that character is left out of the one, the other or both. So
    each name is posted as it is and without each of its characters, and only names that share such a form are compared.
    """
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.concat(F.substring("name", F.lit(1), at - 1), F.substring(F.col("name"), at + 1, F.length("name"))))
    forms = names.select("name", F.explode(F.array_distinct(F.concat(F.array("name"), without))).alias("form"))
    pairs = forms.join(forms.toDF("other", "form"), "form").select("name", "other").distinct()
    return pairs.withColumn("difference", F.levenshtein("name", "other", 1)).where("difference >= 0")


def same_person_cards(clients: DataFrame) -> DataFrame:
    """For each card with an alike one: how many there are, the nearest (ties: smallest id) and by how many characters it differs.

    Cards are alike if any of their names differ by one inserted, deleted or replaced character at most. Cards with the
    same names are taken together, so a name that very many cards share costs no more than a rare one. Missing names,
    repeated rows and the walk-in card make no difference.
    """
    named = clients.select("client_id", comparable_name("client_name").alias("name")).where((F.col("client_id") != WALK_IN_CARD) & F.col("name").isNotNull())
    cards = saved(named.groupBy("client_id").agg(F.array_sort(F.collect_set("name")).alias("names")))
    groups = saved(cards.groupBy("names").agg(F.count("*").alias("cards"), F.min("client_id").alias("lowest")))
    of_name = groups.select(F.explode("names").alias("name"), "names", "cards", "lowest")
    alike = saved(alike_names(saved(of_name.select("name").distinct())))
    met = of_name.select("name", "names").join(alike, "name").join(of_name.toDF("other", "other_names", "cards", "lowest"), "other").where("names <> other_names")
    others = met.groupBy("names", "other_names").agg(F.min("difference").alias("difference"), F.first("cards").alias("cards"), F.first("lowest").alias("lowest"))
    outside = others.groupBy("names").agg(F.sum("cards").alias("outside"), F.min(F.struct("difference", F.col("lowest").alias("card"))).alias("nearest"))

    # Within a group the nearest card is the lowest one, and for that one the next.
    siblings = cards.join(groups, "names")
    following = siblings.where("client_id > lowest").groupBy("names").agg(F.min("client_id").alias("following"))
    sibling = F.when(F.col("client_id") > F.col("lowest"), F.col("lowest")).otherwise(F.col("following"))
    inside = F.when(sibling.isNotNull(), F.struct(F.lit(0).alias("difference"), sibling.alias("card")))
    found = siblings.join(following, "names", "left").join(outside, "names", "left").withColumn("best", F.least(inside, F.col("nearest")))
    count = F.col("cards") - 1 + F.coalesce("outside", F.lit(0))
    return found.where("best is not null").select("client_id", count.alias("alike_cards"), F.col("best.card").alias("nearest_card"), F.col("best.difference").alias("difference"))


SAME_PERSON_CARDS_SQL = """
WITH worded AS (
    SELECT client_id, list_sort(regexp_extract_all(replace(lower(regexp_replace(client_name, '\\([^)]*\\)', '', 'g')), 'ё', 'е'), '\\p{L}+')) AS words
    FROM client_cards WHERE client_id <> 1),
names AS (
    SELECT DISTINCT client_id AS id, array_to_string(words, ' ') AS name FROM worded
    WHERE len(words) >= 2 AND len(list_filter(words, lambda w: length(w) < 2)) = 0),
pairs AS (
    SELECT a.id, b.id AS other, min((a.name <> b.name)::INTEGER) AS difference FROM names a JOIN names b
    ON a.id <> b.id AND length(b.name) - length(a.name) BETWEEN -1 AND 1 AND (a.name = b.name OR len(list_filter(
        range(greatest(length(a.name), length(b.name))),
        lambda i: a.name[:i] = b.name[:i] AND substr(a.name, i + 1 + (length(a.name) >= length(b.name))::INTEGER)
                                            = substr(b.name, i + 1 + (length(b.name) >= length(a.name))::INTEGER))) > 0)
    GROUP BY ALL)
SELECT id AS client_id, count(*) AS alike_cards, arg_min(other, (difference, other)) AS nearest_card, min(difference) AS difference
FROM pairs GROUP BY id
"""
