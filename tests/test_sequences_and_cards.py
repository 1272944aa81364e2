"""Service sequences and cards of one person, against SQL and on made-up rows worked out by hand."""

from __future__ import annotations

import pytest

from salonspark.plans import same_person, sequences
from salonspark.sources.parquet import read_tables
from salonspark.tables import CLIENTS_SCHEMA
from tests.oracle import assert_same_rows
from tests.test_changes_and_offers import rows_of, tables


def test_sequences_match_sql(spark, odd):
    assert assert_same_rows(sequences.service_sequences(read_tables(spark, odd)), odd, sequences.SERVICE_SEQUENCES_SQL) > 0


def test_same_person_cards_match_sql(spark, odd):
    assert assert_same_rows(same_person.same_person_cards(read_tables(spark, odd).clients), odd, same_person.SAME_PERSON_CARDS_SQL) > 0


PRICES = [(10, " A", 1), (11, "b", 1), (12, "c", 1), (13, None, 1), (14, "a ", 1)]


def test_sequences_need_later_days(spark):
    visits = [
        (2, 10, "01.01.2025"), (2, 11, "2025-01-02"), (2, 14, " 3.1.2025"),  # a, b, a
        (3, 10, "01.01.2025"), (3, 11, "01.01.2025"),  # one day: no order
        (4, 11, "05.01.2025"), (4, 10, "04.01.2025"), (4, 10, "04.01.2025"),  # a, b
        (5, 12, "05.01.2025"), (5, 11, "31.02.2025"), (5, 13, "06.01.2025"),
        (1, 12, "01.01.2025"), (1, 12, "02.01.2025"), (None, 12, "03.01.2025"), (6, 10, None),
    ]
    t = tables(spark, [(k, *visit) for k, visit in enumerate(visits)], PRICES)
    assert rows_of(sequences.service_sequences(t, 0.25)) == [
        ("a", "a", None, 1, 0.25, 1 / 3),
        ("a", "b", "a", 1, 0.25, 0.5),
        ("a", "b", None, 2, 0.5, 2 / 3),
        ("b", "a", None, 1, 0.25, 1 / 3),
    ]
    assert rows_of(sequences.service_sequences(t, 0.5)) == [("a", "b", None, 2, 0.5, 2 / 3)]
    assert sequences.service_sequences(tables(spark)).isEmpty()


def cards(spark, *rows):
    return spark.createDataFrame(rows, CLIENTS_SCHEMA)


def test_cards_with_typing_differences(spark):
    found = same_person.same_person_cards(cards(
        spark,
        (2, "Семёнова Анна"), (3, "анна  СЕМЕНОВА (мама Киры)"), (4, "Анна Семенов"), (4, "Анна Семенов"),
        (5, "Анна Семеноваа"), (6, "Анна"), (7, "Анна С."), (8, None), (1, "Анна Семенова"), (9, "Инна Семенов"),
    ))
    # 4 differs by one letter from 2, 3 and 9, and by two from 5
    assert rows_of(found) == [(2, 3, 3, 0), (3, 3, 2, 0), (4, 3, 2, 1), (5, 2, 2, 1), (9, 1, 4, 1)]


def test_renamed_card_counts_once(spark):
    found = same_person.same_person_cards(cards(spark, (2, "Вера Котова"), (2, "Вера Котов"), (3, "Вера Котова"), (4, "Котов Вера"), (5, "Вера Кротова")))
    assert rows_of(found) == [(2, 3, 3, 0), (3, 3, 2, 0), (4, 2, 2, 0), (5, 2, 2, 1)]


@pytest.mark.parametrize("names", [[], [None, "Анна", "()"]])
def test_no_alike_cards(spark, names):
    assert same_person.same_person_cards(cards(spark, *enumerate(names, 2))).isEmpty()


def test_name_that_many_cards_share(spark):
    many = spark.range(2, 20_002).selectExpr("id as client_id", "'Анна Котова' as client_name")
    found = same_person.same_person_cards(many)
    assert found.where("alike_cards = 19999 and difference = 0 and nearest_card = if(client_id = 2, 3, 2)").count() == 20_000
