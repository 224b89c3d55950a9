"""The stages from raw documents to token ids, one after the other, on made-up documents."""

import os

import numpy as np
import pytest

import corpus_pipeline

KINDS = "doc_id long, text string, lang string, source string, n_chars int, old string, new int, cleaned_id long, rejected_id string, id int"
WORDS = [f"word{k}" for k in range(300)]


def sentence(start, n=60):
    return " ".join(WORDS[start:start + n])


LONG_LINE = "This made-up line stands in two documents and is longer than fifty characters."
BENCHMARK = "which made up question has exactly twelve words that nobody would ever ask"
TEXTS = {
    1: sentence(0), 2: None, 3: "", 4: f"Own start.\n{LONG_LINE}", 5: f"Other start.\n{LONG_LINE}\nOther end.", 6: LONG_LINE,
    7: sentence(100, 150), 8: sentence(100, 149) + " changed", 9: f"Before. {BENCHMARK} after.", 10: sentence(0),
}


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, labels=(), benchmark=((1, BENCHMARK),)):
        rows = [(k, t, "en", "made up", None if t is None else len(t), "a", 1, 2, "b", 3) for k, t in docs.items()]
        spark.createDataFrame(rows, KINDS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def stages(spark, folder):
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        out[name] = docs
    return out


def test_what_each_stage_keeps(spark, folder):
    found = stages(spark, folder(TEXTS))
    assert found["toxicity"].count() == len(TEXTS)
    lines = {r.doc_id: r for r in found["line_dedup"].collect()}
    assert set(lines) == {1, 2, 3, 4, 5, 7, 8, 9}  # 6 and 10 repeat an earlier document whole
    assert (lines[5].text, lines[5].n_chars) == ("Other start.\nOther end.", 23) and lines[4].text == TEXTS[4]
    assert (lines[2].text, lines[3].text, lines[5].old, lines[5].new, lines[5].cleaned_id) == (None, "", "a", 1, 2)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert found[name].schema.simpleString() == found["toxicity"].schema.simpleString()
    assert {r.doc_id for r in found["near_duplicates"].collect()} == {1, 2, 3, 4, 5, 7, 9}
    assert {r.doc_id for r in found["decontamination"].collect()} == {1, 2, 3, 4, 5, 7}


def test_token_ids_of_what_is_left(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens) for r in corpus_pipeline.run(spark, folder(TEXTS)).collect()}
    want = {k: library.encode(TEXTS[k] or "", add_special_tokens=False).ids for k in (1, 2, 3, 4, 7)}
    assert {k: got[k] for k in want} == {k: (ids, len(ids)) for k, ids in want.items()} and set(got) == {*want, 5}


def test_toxic_documents_go(spark, folder):
    docs = {k: f"{sentence(k % 97, 25)} {'vilest slur ' * (k % 2)}{sentence(200 - k % 89, 20)}" for k in range(600)}
    stage = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{(where := folder(docs, [(k, 1, k % 2) for k in docs]))}/documents.parquet"), where)
    left = {r.doc_id for r in stage.collect()}
    assert len([k for k in left if k % 2]) < 10 and len([k for k in left if not k % 2]) > 290


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder({}, benchmark=())).collect() == []
