"""The corpus pipeline on documents made here: whole runs, odd rows and clashing names."""

import random

import pytest

import corpus_pipeline
from scorelake.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, live string, id long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices(["the", "of", "and", "ing", "er"], k=2)) for _ in range(60))
    item = " ".join(f"asked{k}" for k in range(12)) + "? It is forty-two."
    texts = [prose() for _ in range(30)]
    # Made-up credential.
    texts += [texts[3], f"{texts[4]} again", f"{prose()} {item}", f"{prose()} password = zq8Xw2Lk9vT4", None, "", "12 345 !!", "中文" * 50]
    rows = [(k, t, "en" if k < 25 else None, f"o{k}/r" if k % 2 else None, None if t is None else len(t), f"own {k}", None, -k) for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = {r.doc_id: r for r in docs.collect()}
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        left.append({r.doc_id: r for r in docs.collect()})
    assert first.keys() - left[0].keys() == {34, 35, 36, 37}
    assert left[0].keys() - left[1].keys() == {30, 31}
    assert left[1].keys() - left[2].keys() == {32}
    assert left[2].keys() == left[3].keys()
    assert [k for k, r in left[3].items() if r != first[k]] == [33]
    assert "zq8Xw2Lk9vT4" not in left[3][33].text and left[3][33].n_chars == len(left[3][33].text)
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in sequences} == set(left[3])
    encoder = TextEncoder()
    assert sum(r.length for r in sequences) == sum(len(encoder.encode(r.text, 0)) for r in left[3].values())


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
