"""Shared pieces of the corpus operators: reading a table and keeping an intermediate one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.sources.lake import shared_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the folder that the cluster shares."""
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files, so a lost executor costs no recomputation, rows keep
    the values they were written with, and the planner knows the size: a small table is
    broadcast only when it is under the session's threshold, a large one is shuffled.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, *taken: str) -> list[str]:
    """Columns of ``df`` whose names a result's own columns do not take."""
    names = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in names]


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, marked for broadcasting when it has at most ``rows`` rows.

    For narrow tables read from files, where counting is cheap. A larger one is shuffled.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
