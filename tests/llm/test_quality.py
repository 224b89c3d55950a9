"""Quality scores on held-out documents, and the parts that they are made of."""

import numpy as np
import pyarrow as pa
from helpers import data_dir

from feedloom.llm import quality
from feedloom.llm.textbytes import as_texts


def described(*texts):
    return [dict(zip(quality.STATISTICS, row)) for row in quality.statistics(as_texts(pa.array(texts, pa.string())))]


def test_statistics_of_a_text():
    null, empty, some = described(None, " \n ", "AB ab ab, c3!\nab")
    assert set(null.values()) == set(empty.values()) == {0.0}
    assert np.isclose(some["log_words"], np.log(6)) and np.isclose(some["word_bytes"], 12 / 5)
    assert np.isclose(some["capitals"], 2 / 9) and np.isclose(some["digits"], 1 / 12)
    assert np.isclose(some["marks"], 1 / 5) and np.isclose(some["symbols"], 1 / 5) and np.isclose(some["line_ends"], 1 / 5)
    assert some["word_repeats_last"] == 0 and np.isclose(some["distinct_words"], 4 / 5)
    assert some["distinct_pairs"] == 1 and np.isclose(some["commonest_word"], 2 / 5)
    assert np.isclose(described("la la la lo")[0]["word_repeats_last"], 1 / 2)


def test_isotonic_shares_never_fall():
    assert quality.isotonic(np.array([0, 1, 0, 3]), np.array([1, 1, 1, 3])).tolist() == [0, 0.5, 0.5, 1]
    assert quality.isotonic(np.array([2, 1, 0]), np.array([2, 2, 2])).tolist() == [0.5] * 3


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    rows = quality.document_quality(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert rows.count() == docs.count() == rows.join(docs, "doc_id").count()
    labelled = rows.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality IS NOT NULL").toPandas()
    assert ((labelled.score >= 0) & (labelled.score <= 1)).all()
    assert (labelled.predicted == labelled.quality).mean() > 0.95


def test_without_labels_or_documents(spark):
    kinds = "doc_id long, text string, id int, statistics string"
    docs = spark.createDataFrame([(1, "a b", 0, ""), (2, None, 0, "")], kinds)
    labels = spark.createDataFrame([(1, None), (2, None)], "doc_id long, quality int")
    assert quality.learn_quality(quality.document_statistics(docs), labels) is None
    none = quality.document_statistics(spark.createDataFrame([], kinds))
    assert none.collect() == [] and quality.learn_quality(none, labels) is None
