"""Ranks of many rows equal those of one window over all of them."""

from __future__ import annotations

import random

from cdcmart.operators.ranking import dense_rank_by_measures, global_dense_rank


def test_ranks_by_measures_equal_one_global_window(spark):
    rng = random.Random(2)
    value = lambda: rng.choice([None, 1, 1, 2, 3, 5])
    rows = [(i, value(), value(), value()) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, a long, b long, c long").repartition(5)
    for measures in (["a", "b", "c"], ["a"]):
        expected, got = ({(r.id, r.rank) for r in rank(df, measures, "rank").collect()}
                         for rank in (global_dense_rank, dense_rank_by_measures))
        assert got == expected
    assert dense_rank_by_measures(df.limit(0), ["a", "b"], "rank").count() == 0
