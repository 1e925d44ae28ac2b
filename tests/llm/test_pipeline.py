"""The whole pipeline on a small made-up corpus with one case for each stage."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import WORDS, sentence


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabularies")
def test_each_stage_drops_its_own_case_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    text = lambda n: "\n".join(sentence(rng, 14) for _ in range(n))
    clean = {i: text(8) for i in range(20)}
    question, passage = sentence(rng, 30), text(5)
    near = clean[0].split(" ")
    near[9], near[30] = rng.choice(WORDS), rng.choice(WORDS)
    cases = {
        100: "Too short.",
        101: f"{text(4)}\n{passage}\n{text(4)}",
        102: f"{text(4)}\n{passage}\n{text(4)}",
        103: " ".join(near).replace("\n", " "),
        104: f"{text(3)}\n{question}\n{text(3)}",
    }
    rows = [(i, t, "en", "web", len(t)) for i, t in (clean | cases).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    everything = set(clean) | set(cases)
    assert [everything - set(stage) for stage in left] == [{100}, {100}, {100, 103}, {100, 103, 104}]
    assert passage in left[1][101] and passage.split("\n")[2] not in left[1][102]
    assert all(left[3][i] == t for i, t in clean.items())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(left[3])
