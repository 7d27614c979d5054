from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents, sentence, some_texts, with_clashes

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")


def test_stages_and_run(spark, tmp_path):
    rng = random.Random(11)
    good = [f"{sentence(rng, 60, 5000)} mail jo{i}@x.org" for i in range(30)]
    docs = with_clashes(documents(spark, some_texts(20) + good + good[:5] + ["$$$ " * 50]), "row", "doc")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    now, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, now = now, corpus_pipeline.saved(stage(spark, now, str(tmp_path)), "test")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert now.columns == columns
        if name == "near duplicates":
            assert now.count() <= before.count() - 5
        if name == "personal data":
            assert now.count() == before.count() and now.where("text like '%@%'").count() == 0
    assert now.count() > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == now.count()


def test_empty_table(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
