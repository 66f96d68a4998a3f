"""The pipeline from documents to sequences, on the smallest tables."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.tokens import tokenizer_file


def test_every_stage_keeps_the_columns_and_the_last_packs(spark, small, tmp_path):
    source = docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.dtypes == source.dtypes and 0 < kept.count() <= docs.count()
            docs = kept
    assert {r.doc_id for r in kept.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
    tokenizer, ids = Tokenizer.from_file(tokenizer_file()), {}
    tokenizer.no_truncation()
    for r in kept.orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert ids == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    assert kept.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
