"""Text corpus operators against brute force, other libraries and round trips, on small and odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from helpers import data_dir

from feedloom.llm import bpe, decontaminate, exact, jaccard, language, lines, packing, repeats, toxicity, warc
from feedloom.llm.textbytes import as_texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
#: Made-up text for these tests.
PASSAGE = " ".join(f"word{k} étape{k}" for k in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "One two", "one two", "é" * 150, "a" * 500, "ab" * 150, PASSAGE, PASSAGE, PASSAGE + " more",
    "x " + PASSAGE, PASSAGE[:300], "\n".join(["start", PASSAGE, "end"]), "<|endoftext|> aaa  b\r\n　c 😀", PASSAGE.replace("word3 ", "other "),
    " ".join(f"long{k % 977}" for k in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns that share their names with columns the operators use inside."""
    rows = [(k, t, "x", 1, "y", None) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, key string, lines string").repartition(3)


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for k, t in enumerate(TEXTS):
        groups[t or ""].append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert rows_of(exact.exact_duplicates(docs)) == want


def test_encoding_matches_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    got = rows_of(bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER))
    for k, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k][0], "<u4").tolist() == want
        assert got[k][1] == library.decode(want, skip_special_tokens=False) == (text or "")


def test_packing_keeps_every_id_once(docs):
    coded = bpe.encode(docs, TOKENIZER)
    pieces = defaultdict(list)
    for r in packing.pack(coded, row_ids=64).collect():
        ids, positions = (np.frombuffer(x, "<u4") for x in (r.ids, r.positions))
        assert len(ids) == 64 and r.piece_ends[-1] <= 64
        for a, b, doc, start in zip(r.piece_ends, r.piece_ends[1:], r.doc_ids, r.piece_starts):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc].append((start, ids[a:b].tobytes()))
    assert {k: b"".join(x for _, x in sorted(v)) for k, v in pieces.items()} == {k: bytes(v[0]) for k, v in rows_of(coded).items() if v[0]}


def test_best_fit_uses_the_fullest_row_that_has_room():
    assert best_sizes([5, 4, 6, 3, 2], 10) == [[6, 4], [5, 3, 2]]
    assert best_sizes([], 10) == []


def best_sizes(sizes, capacity):
    return [[sizes[k] for k in row] for row in packing.best_fit(sizes, capacity)]


def test_repeated_strings(docs):
    length, encoded = 200, [(t or "").encode() for t in TEXTS]
    seen = Counter(b[k:k + length] for b in encoded for k in range(len(b) - length + 1))
    want = {}
    for doc, b in enumerate(encoded):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(b) else 0
        want[doc] = (len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone]))
    got = {k: (n, sum(s.end - s.start for s in spans), len(spans), bytes(kept)) for k, (n, spans, kept) in rows_of(repeats.remove_repeats(docs)).items()}
    assert got == want


def brute_components(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    component = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    return {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, component))}


def test_near_duplicates(docs):
    assert rows_of(jaccard.near_duplicates(docs)) == brute_components(TEXTS)


def test_near_duplicates_in_a_chain_with_a_crowded_filter(spark):
    # Each text differs a little from the one before, and the first from the last a lot.
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join([f"new{k}" if k < 5 * n else w for k, w in enumerate(base)]) for n in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows_of(jaccard.near_duplicates(docs, filter_words=64)) == brute_components(texts)


def test_benchmark_hits(spark, docs):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(PASSAGE.split()[20:35])), (2, "TWO"), (3, None), (4, "..."), (None, "one"), (5, "not there at all")]
    windows = defaultdict(set)
    for item, text in items:
        w = pattern.findall((text or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    want = {}
    for doc, text in enumerate(TEXTS):
        w, hit, found = pattern.findall((text or "").translate(LOWER)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids - {None}
        want[doc] = (len(w), len(hit), sorted(map(str, found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):  # in one block and in several
        hits = decontaminate.benchmark_hits(docs, benchmark, block_bytes=block_bytes)
        assert rows_of(hits.select("doc_id", "n_words", decontaminate.covered("hits"), "items")) == want


def test_repeats_are_found_whatever_bits_ids_differ_in(spark):
    for other in (1 + 2**33, -2**62):
        docs = spark.createDataFrame([(1, PASSAGE), (other, PASSAGE)], "doc_id long, text string")
        assert {r.doc_id for r in repeats.repeated_spans(docs).collect()} == {1, other}


def test_repeated_lines_go_from_the_later_document(spark):
    shared = [f"A shared line that is long enough, number {k}" for k in range(3)]
    texts = ["\n".join(["first", *shared, "end"]), "\n".join(["second", shared[0], shared[1], "between", shared[2]]), None, "", "short\nline", "short\nline", shared[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(lines.remove_repeated_lines(docs))
    assert got[0] == (texts[0], 5, 0)
    assert got[1][0] == "second\nbetween\n" + shared[2]  # a single line of under 50 characters stays
    assert [got[k][0] for k in (2, 3, 4, 5, 6)] == texts[2:]


def test_passages_that_moved_or_stand_twice_go(spark):
    a, b = (f"{x} is a passage of more than fifty characters, made up for this test" for x in "AB")
    texts = ["\n".join(x) for x in (["0", a, "1", b, "2", b, "3"], ["4", b, "5", a, "6", a, "7"], ["8", b, "9"], ["x", a, "y", a, "z", b, a])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(lines.remove_repeated_lines(docs))
    assert [got[k][0] for k in range(4)] == [texts[0], "4\n5\n6\n7", "8\n9", "x\ny\nz"]


def test_blocks_of_short_lines_go_whoever_holds_their_lines_first(spark):
    one, two = "A made-up line of more than thirty chars", "Another made-up line of over thirty chars"
    verse = [f"short line {k}" for k in range(9)]
    texts = ["\n".join(x) for x in ([one, "0"], [two, "1"], ["2", one, two, *verse], ["3", one, two, "4"], ["5", *verse, "6"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = rows_of(lines.remove_repeated_lines(docs))
    assert [got[k][0] for k in range(5)] == [*texts[:3], "3\n4", "5\n6"]


def test_common_blocks_are_found_wherever_they_stand():
    rng = np.random.default_rng(1)
    for _ in range(500):
        sizes = [0, 5, 20, 30, 60]
        a, b = (rng.integers(0, 5, rng.integers(0, 9)).tolist() for _ in range(2))
        want = set()
        for i in range(len(a)):
            for j in range(i + 1, len(a) + 1):
                if sum(sizes[x] for x in a[i:j]) >= 50 and any(b[k:k + j - i] == a[i:j] for k in range(len(b))):
                    want.update(range(i, j))
        assert lines.common_blocks(a, [sizes[x] for x in a], b) == sorted(want)


def test_patience_diff_aligns_in_order():
    assert lines.patience_diff([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert lines.patience_diff([], [1]) == []


def test_archives_with_magic_inside_payloads(spark, scratch):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Type: x\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    payloads = [record * 2 + "q", None, "WARC/1.0\r\n", "a\r\n\r\n" + record, "WARC/1.0\r\nContent-Length: 99999999\r\n\r\n", "é" * 600, "é" * 600, "é" * 10, "é" * 10]
    pages = spark.createDataFrame([(k, f"http://a/{k}\n", p) for k, p in enumerate(payloads)], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, scratch + "/archives")
    got = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, scratch + "/archives", with_payload=True).collect()}
    assert sorted(got) == list(range(len(payloads)))
    for k, payload in enumerate(payloads):
        full = (payload or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(full), hashlib.sha1(full).hexdigest())
        assert bytes(got[k].payload) == (b"" if k == 5 else full)
    assert [k for k in got if got[k].record_type == "revisit"] == [5] and got[5].refers_to == "<urn:page:6>"


def test_models_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = language.document_languages(spark, folder).where("held_out").join(docs.where("lang IS NOT NULL").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    toxic, clean = scored.where("toxic = 1"), scored.where("toxic = 0")
    assert toxic.where("predicted = 1").count() >= 0.9 * toxic.count()
    assert clean.where("predicted = 1").count() <= 0.03 * clean.count()


def test_toxic_marginals_are_those_of_the_whole_text():
    rng = np.random.default_rng(2)
    model = toxicity.ToxicityModel(rng.normal(0, 2, toxicity.BUCKETS), -0.5, np.array([[1.5, -1.0], [-1.5, 1.0]]), np.zeros(3))
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 500, n)) for n in (0, 1, 32, 33, 100, 5, 0, 64, 333)]
    found, features = toxicity.word_features(as_texts(pa.array(texts)))
    score, step, want = np.exp(model.weights[features].sum(0) + model.bias), np.exp(model.moves), []
    for a, b in zip(found.first[:-1], found.first[1:]):
        here = np.stack([np.ones(b - a), score[a:b]], 1)
        ahead, back = here.copy(), np.ones_like(here)
        for t in range(1, b - a):
            ahead[t] = ahead[t - 1] / ahead[t - 1].sum() @ step * here[t]
        for t in range(b - a - 2, -1, -1):
            back[t] = step @ (back[t + 1] * here[t + 1])
            back[t] /= back[t].sum()
        want += ((ahead * back)[:, 1] / (ahead * back).sum(1)).tolist()
    assert np.allclose(model.marginals(found, features), want)


def test_models_on_odd_texts(docs):
    model = language.fit_languages(["the cat and the dog", "der Hund und die Katze"] * 4, ["en", "de"] * 4)
    found = rows_of(language.identify_languages(docs, model))
    assert len(found) == len(TEXTS) and all(found[k][:2] == ("und", 0.0) for k in (0, 1, 2))
    tagger = toxicity.fit_toxicity(["a fine day", "an awful day", None, ""] * 5, [False, True, False, False] * 5)
    assert all(0 <= score <= 1 for score, _ in rows_of(toxicity.score_toxicity(docs, tagger)).values())


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact.exact_duplicates(none), bpe.encode(none, TOKENIZER), packing.pack(bpe.encode(none, TOKENIZER)), repeats.remove_repeats(none),
        jaccard.near_duplicates(none), lines.remove_repeated_lines(none), decontaminate.benchmark_hits(none, benchmark),
    ):
        assert result.collect() == []
    assert decontaminate.benchmark_hits(docs, benchmark).where("size(hits) > 0").count() == 0


def test_signatures_differ_in_no_more_bits_than_sets_in_tokens():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.r_[a[size // 5:], rng.integers(0, 2**63, size // 5 + 1).astype(np.uint64)])
        bits = sum(int(x).bit_count() for x in (jaccard.signature(a) ^ jaccard.signature(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_both_matchers_split_alike():
    """Made-up text: every character up to U+FFFF by itself, after a blank and in a row, and one character beyond."""
    splitter, low = bpe.Splitter(), [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    for text in ("".join(low), " ".join(low), "a".join(low), "1  ".join(low), "it's we'll  do\n\n it"):
        assert splitter.words(text) == splitter.low.findall(text) == splitter.any.findall(text)
    assert splitter.words("so \U00020000\U0001F600 it") == ["so", " \U00020000", "\U0001F600", " it"]
