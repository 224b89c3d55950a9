"""Runs of repeating words against a search over every period; all texts are made up."""

import random

import pytest

from feedloom.llm.periods import collapse_runs, run_summary

KINDS = "doc_id long, text string, id string, runs int, n_words string, words int"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for k in range(len(words) - period + 1):
            same = k < len(words) - period and words[k] == words[k + period]
            if same and start is None:
                start = k
            elif not same and start is not None:
                if k + period - start >= max(24, 3 * period):
                    found.setdefault((start, k + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(rng):
    out = []
    for _ in range(rng.randrange(6)):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 12, 13, 16, 17, 24, 25, 33, 48, 60]))]
        unit = unit * 2 + ["x"] if rng.random() < 0.4 else unit
        out += (unit * 9)[:rng.randrange(5, 5 * len(unit) + 30)] if rng.random() < 0.6 else [rng.choice("abcd") for _ in range(rng.randrange(40))]
    return " ".join(out)


def test_runs_and_what_is_left(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a " * 24, "a " * 23, "é ß\n" * 30, "x" * 5000, " ".join(str(k % 7001) for k in range(30_000))]
    texts += [made_up(rng) for _ in range(400)]
    docs = spark.createDataFrame([(k, t, "x", 1, "y", None) for k, t in enumerate(texts)], KINDS).repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    found = 0
    for k, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words) if len(words) < 5000 else [(0, 30_000, 7001)]
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[k].runs] == want
        assert (got[k].n_words, got[k].text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
        found += len(want)
    assert found > 200


def test_summary_names_the_run_with_most_repeats(spark):
    text = " ".join(["a", "b"] * 13 + ["-"] + ["c"] * 25 + ["-"] + ["d"] * 25)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in run_summary(collapse_runs(docs)).collect()}
    assert rows == {1: (3, 27, 25, 1, 25_000), 2: (0, None, None, None, None)}


@pytest.mark.parametrize("operator", [collapse_runs, lambda d: run_summary(collapse_runs(d))])
def test_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], KINDS)).collect() == []
