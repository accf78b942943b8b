"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Results are written to the shared
folder between stages, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcmart.llm.common import materialise, read_table
from cdcmart.llm.language import recognised
from cdcmart.llm.packing import packed
from cdcmart.llm.similarity_join import one_per_class
from cdcmart.llm.toxicity import without_toxic

STAGES = [
    ("language", recognised),
    ("toxicity", without_toxic),
    ("near duplicates", one_per_class),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns where each kept document lies in the sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
