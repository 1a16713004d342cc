"""The corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm import rows


def test_every_stage_takes_effect(spark, tmp_path):
    table = rows.documents()
    longest = max((row for row in table[:40] if row[0] % 9), key=lambda row: len(row[1]))
    table.append((5000, longest[1] + " changed", "en", "s1", None))
    spark.createDataFrame(table, rows.SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    passage = " ".join(rows.by_id(table)[6].split()[:30])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(docs.count())
    assert kept[1] < kept[0] and kept[2] == kept[1] and kept[3] < kept[2] and kept[4] < kept[3]
    assert docs.where("doc_id = 6").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept[-1]
