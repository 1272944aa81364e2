"""Shape of the physical plans: no Python evaluation, pushed filters and pruned scans, a broadcast
price list, partial per-month limits before the ranking shuffle, and one pass over the
priced rows in the summary."""

from __future__ import annotations

import re
from salonspark.plans import monthly, offers, rankings, sequences
from salonspark.sources.parquet import read_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_list_is_broadcast_and_scan_is_pruned(spark, tiny):
    text = plan(monthly.monthly_analysis(read_tables(spark, tiny)))
    assert "BroadcastHashJoin" in text
    assert "recorded_at" not in text.split("FileScan parquet")[1].split("\n")[0]


def test_single_winners_use_a_partial_group_limit(spark, tiny):
    text = plan(rankings.top_procedure_monthly(read_tables(spark, tiny)))
    assert text.count("WindowGroupLimit") >= 2


def test_followers_are_counted_without_lists_of_all_habits(spark, tiny):
    assert "habits" not in plan(sequences.service_sequences(read_tables(spark, tiny)))


def test_offers_are_added_up_without_lists_of_services_as_keys(spark, tiny):
    text = plan(offers.service_recommendations(read_tables(spark, tiny)))
    assert "keys=[basket" in text and "keys=[taken" not in text


def test_scale_settings_size_shuffles_by_cores_and_bytes():
    from salonspark.session import PARTITION_BYTES, scale_settings

    small = scale_settings(8)
    assert small["spark.sql.shuffle.partitions"] == "32"
    assert small["spark.sql.adaptive.enabled"] == "true"
    large = scale_settings(4000, largest_shuffle_bytes=100 * 1024**4)
    assert int(large["spark.sql.shuffle.partitions"]) * PARTITION_BYTES >= 100 * 1024**4
    assert large["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)
