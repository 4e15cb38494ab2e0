from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import DOCUMENTS


def test_pipeline_keeps_clean_documents_once(spark, mid_dir):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, mid_dir).collect()
    kept = {r["doc_id"] for r in result}
    assert len(kept) == len(result) and kept <= docs.keys()
    good = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 0").collect()
    assert not kept & {r["doc_id"] for r in good}
    assert len(kept) > 0.7 * len(docs)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_columns(spark, odd, empty, small_dir, name, stage):
    def documents(rows):
        return rows.select("*", F.lit(3).cast("long").alias("n_chars"), F.lit("x").alias("a.dotted `name`"),
                           F.create_map(F.lit("k"), F.lit(1)).alias("a map"))

    result = stage(spark, documents(odd), small_dir)
    rows = result.collect()
    added = {"mix_block", "mix_slot", "mix_position"} if stage is corpus_pipeline.mix else set()
    assert set(result.columns) == set(documents(odd).columns) | added
    assert {r["doc_id"] for r in rows} <= {d[0] for d in DOCUMENTS}
    assert all(r["a.dotted `name`"] == "x" and r["a map"] == {"k": 1} for r in rows)
    if stage in (corpus_pipeline.mix, corpus_pipeline.drop_repeated_lines):
        assert len(rows) == len(DOCUMENTS)
    assert stage(spark, documents(empty), small_dir).collect() == []
