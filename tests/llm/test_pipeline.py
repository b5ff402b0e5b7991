from __future__ import annotations

import corpus_pipeline
from barsmith.llm import bpe


def test_stages_keep_columns_and_take_effect(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns == columns, name
        docs = docs.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert docs.where("text rlike '[0-9a-f]{24,}'").count() == 0


def test_run_ends_with_tokens(spark, data_root):
    tokens = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert tokens.columns == ["doc_id", "ids"] and tokens.where("size(ids) > 0").count() == tokens.count() > 0
    first = bpe.decode_documents(tokens.limit(1), bpe.default_rank_path()).first()
    assert bytes(first.data).decode()
