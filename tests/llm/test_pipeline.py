"""The whole pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline
from tests.llm.conftest import make_docs, sentence


def test_pipeline_runs_from_documents_to_ids(spark, tmp_path, tokenizers_dir):
    rng = random.Random(9)
    texts = {i: sentence(rng, 80) for i in range(40)}
    texts |= {100: texts[0], 101: texts[1] + " end", 102: "too short", 103: None, 104: "spam spam spam " * 50}
    texts[2] += " write to ann@example.org"
    make_docs(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert name == "tokens" or docs.columns == columns
        if name == "personal_data":
            assert docs.where("doc_id = 2").first()["text"].endswith("write to [EMAIL]")
    assert kept["quality"] == set(range(40)) | {100, 101}
    assert kept["near_duplicates"] == kept["personal_data"] == set(range(40))
    assert kept["mixing"] == kept["tokens"] <= set(range(40)) and len(kept["mixing"]) > 20
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == kept["tokens"]
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in rows)
