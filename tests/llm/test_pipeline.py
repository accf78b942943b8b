"""The whole pipeline: what each stage removes, and tables without rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cdcmart.llm.common import read_table


def test_pipeline_keeps_one_of_each_clean_document(spark, sf01, tmp_path):
    docs = read_table(spark, sf01, "documents")
    clean = docs.join(read_table(spark, sf01, "labels").where("toxic = 0"), "doc_id", "left_semi").where("lang = 'en' AND n_chars > 600")
    first = clean.orderBy("doc_id").limit(1)
    # Made-up additions: copies of one document and texts without a language.
    copies = first.withColumn("doc_id", F.explode(F.array(*[F.lit(10**9 + k) for k in range(5)])))
    blank = first.withColumn("doc_id", F.lit(2 * 10**9).cast("long")).withColumn("text", F.lit("12 34 -- 56"))
    docs.unionByName(copies).unionByName(blank).write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, sf01, "labels").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    same = {r.doc_id for r in docs.join(first.select("text"), "text", "left_semi").collect()} | {10**9 + k for k in range(5)}
    assert len(kept & same) == 1 and 2 * 10**9 not in kept
    assert kept <= {r.doc_id for r in read_table(spark, str(tmp_path), "documents").select("doc_id").collect()}


def test_pipeline_over_an_empty_table(spark, sf001, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sf001, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
