"""Targets of the source mix against plain repeated resharing, with ties and empty sources."""

import random

import pytest

from salonspark.llm import mixing


def reshared(sizes: list[int]) -> list[float]:
    """Shares by weight; what passes a limit goes to the others by weight, again and again."""
    weights = [mixing.WEIGHTS[k % 3] for k in range(len(sizes))]
    targets, left = [0.0] * len(sizes), mixing.SHARE * sum(sizes)
    open_ones = set(range(len(sizes)))
    while open_ones and left > 1e-9:
        unit = left / sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if unit * weights[k] >= 2 * sizes[k]}
        for k in full or open_ones:
            targets[k] = 2.0 * sizes[k] if full else unit * weights[k]
        left -= sum(targets[k] for k in full or open_ones)
        open_ones = open_ones - full if full else set()
    return targets


CASES = [[5_000, 10, 1_000], [100, 10, 10, 100], [0, 0], [0, 7, 0], [10, 4, 2, 10, 4, 2]]


@pytest.mark.parametrize("sizes", CASES + [[random.Random(k).choice([0, 1, 5, 5, 80]) for _ in range(k % 7 + 2)] for k in range(8)])
def test_targets_equal_repeated_resharing(spark, sizes):
    table = spark.createDataFrame([(f"s{k:02}", size) for k, size in enumerate(sizes)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert [found[f"s{k:02}"] for k in range(len(sizes))] == pytest.approx(reshared(sizes))
