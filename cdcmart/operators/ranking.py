"""Ranks and top-k selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcmart.sources.lake import shared_checkpoint_dir


def global_dense_rank(df: DataFrame, measures: list[str], name: str) -> DataFrame:
    """Dense rank of every row by ``measures`` descending, nulls last; ties share a rank.

    A global rank has no partition key, so Spark computes it in one task. Apply it only to
    groups of code tables such as aisles or departments; ``dense_rank_by_measures`` ranks
    tables that grow.
    """
    order = [F.col(m).desc_nulls_last() for m in measures]
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(*order)).cast("int"))


def dense_rank_by_measures(df: DataFrame, measures: list[str], name: str) -> DataFrame:
    """The ranks of ``global_dense_rank`` for many rows, where the first measure is a count.

    Only distinct combinations of measures are ranked: within each value of the first
    measure, plus the combinations with a greater one. One task adds those up over the
    values of the first measure. Counts that sum to n have fewer than sqrt(2n) distinct
    values, so a trillion line items give it 1.5 million small rows at most. ``df`` is
    checkpointed, as it is read for the combinations and for the result.
    """
    shared_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    first, rest = measures[0], measures[1:]
    combinations = df.select(*[F.col(m).alias(f"_r_{m}") for m in measures]).distinct()
    lead = f"_r_{first}"
    greater = Window.orderBy(F.col("_lead").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ahead = combinations.groupBy(F.col(lead).alias("_lead")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_lead", F.coalesce(F.sum("_n").over(greater), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy(lead).orderBy(*[F.col(f"_r_{m}").desc_nulls_last() for m in rest or [first]])
    ranks = (combinations.withColumn("_within", F.dense_rank().over(within))
             .join(ahead, F.col(lead).eqNullSafe(F.col("_lead")))
             .withColumn(name, (F.col("_ahead") + F.col("_within")).cast("int")).drop("_lead", "_ahead", "_within"))
    same = F.lit(True)
    for m in measures:
        same = same & F.col(m).eqNullSafe(F.col(f"_r_{m}"))
    return df.join(ranks, same).drop(*[f"_r_{m}" for m in measures])


def dense_rank_by_value(df: DataFrame, partition: list[str], measure: str, name: str,
                        max_rank: int | None = None) -> DataFrame:
    """Dense rank of ``measure`` descending (nulls last) within ``partition``, keeping ranks
    up to ``max_rank``.

    A dense rank depends only on the distinct measure values of a partition, so those are
    ranked (a few rows per partition key) and joined back on (partition, value), with nulls
    matching nulls. No task ever holds a whole partition, however many rows share one key.
    """
    values = df.select(*partition, measure).distinct()
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    ranked = values.withColumn(name, F.dense_rank().over(w).cast("int"))
    if max_rank is not None:
        ranked = ranked.filter(F.col(name) <= max_rank)
    cols = partition + [measure]
    r = ranked.select(*[F.col(c).alias(f"_r_{c}") for c in cols], name)
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return df.join(r, cond).drop(*[f"_r_{c}" for c in cols])


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows by ``order``; planned as a single take-ordered step."""
    return df.orderBy(*order).limit(k)
