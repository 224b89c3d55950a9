"""Near-duplicate texts: an exact Jaccard join over sets of word shingles.

Documents are partitioned into groups of similar texts. For each shingle it is
known whether more than one group holds it, which bounds how much a document
can overlap all groups but its own. Only documents whose bound still allows a
link are opened and compared. The bound is applied three times, each time to
fewer documents and more of their shingles:

1. every distinct set is its own group, and documents show only their lowest
   shingles, of which any similar pair must share a tenth of its size;
2. the documents left show all their shingles;
3. the documents still left are grouped by comparing each with the leaders of
   texts that share a lowest hash, and the bound between those groups decides
   which documents are compared one by one: first with two documents for each
   shingle, which joins most groups that belong together, then with the
   documents of all groups that are still apart. Signatures of the sets rule
   out nearly all pairs below the threshold before any set is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.clusters import components
from feedloom.llm.shared import FILTER_WORDS, SharedTokens
from feedloom.llm.textbytes import LOWER, NON_SPACE, PrefixHash, Texts, as_texts, mix, run_hashes, steps, words
from feedloom.session import cut_lineage, ship_package

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Per cent of the union that the intersection of linked sets takes up at least.
SIMILARITY = 80
#: Ways in which documents are grouped by their lowest hash.
GROUPINGS = 3
#: 64-bit words of a set's signature.
SIGNATURE_WORDS = 8


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, one without words has none."""
    data = LOWER[texts.data]
    found = words(Texts(data, texts.offsets), NON_SPACE)
    hashes = PrefixHash(data).of(found.start, found.end)
    runs = run_hashes(hashes, size)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        out.append(np.unique(runs[a:b - size + 1]) if b - a >= size else run_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def prefix_length(n: int, similarity: int = SIMILARITY) -> int:
    """So many shingles of a set of ``n``, lowest first, share one with those of any similar set."""
    return n - -(-n * similarity // 100) + 1 if n else 0


def shown_length(n: int, similarity: int = SIMILARITY) -> int:
    """Shingles that a set of ``n`` shows at first: a tenth more than the prefix, to have a tenth in common with similar sets."""
    return min(n, prefix_length(n, similarity) - 1 + max(1, n // 10))


def common_length(n: int, similarity: int = SIMILARITY) -> int:
    """So many of the shingles that a set of ``n`` shows are also shown by any similar set, even by the smallest one."""
    return max(1, -(-n * similarity // 100) // 10)


def linked(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Whether two sorted sets are similar; sizes too far apart are told without a look inside."""
    small, large = sorted((a, b), key=len)
    if 100 * len(small) < similarity * len(large) or not len(small):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[at] == small).sum())
    return 100 * both >= similarity * (len(a) + len(b) - both)


def signature(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each bit: two sets differ in at least as many tokens as their signatures in bits."""
    places = (mix(tokens ^ np.uint64(0x2545F491)) % np.uint64(64 * SIGNATURE_WORDS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * SIGNATURE_WORDS) & 1).astype(np.uint8)).view(np.int64)


def _set_key(tokens: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return np.array([mix(tokens).sum(dtype=np.uint64), mix(tokens ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)], np.uint64).tobytes()


def _tokens(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _token_rows(sets: list[np.ndarray], held_by: list[int]) -> pa.RecordBatch:
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), pa.array(np.repeat(np.array(held_by, np.int64), [len(s) for s in sets]))], ["token", "held_by"])


def _holder(tokens: np.ndarray) -> int:
    """40 bits of the set's key, which take up less of a shuffle than all."""
    return int(np.frombuffer(_set_key(tokens)[:8], np.uint64)[0] >> np.uint64(24))


def _candidates(docs: DataFrame, similarity: int, filter_words: int) -> DataFrame:
    """Every document's set size and key; its tokens too where it may resemble another set."""
    spark = docs.sparkSession

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets = shingle_sets(as_texts(batch.column(1)))
            yield _token_rows([s[:shown_length(len(s), similarity)] for s in sets], [_holder(s) for s in sets])

    in_prefix = spark.sparkContext.broadcast(SharedTokens(docs.mapInArrow(prefixes, "token long, held_by long"), filter_words))

    def is_open(tokens: np.ndarray) -> bool:
        return int(in_prefix.value.shared(tokens[:shown_length(len(tokens), similarity)]).sum()) >= common_length(len(tokens), similarity)

    def all_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets = [s for s in shingle_sets(as_texts(batch.column(1))) if is_open(s)]
            yield _token_rows(sets, [_holder(s) for s in sets])

    anywhere = spark.sparkContext.broadcast(SharedTokens(docs.mapInArrow(all_tokens, "token long, held_by long"), filter_words))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets = shingle_sets(as_texts(batch.column(1)))
            kept = [is_open(s) and 100 * int(anywhere.value.shared(s).sum()) >= similarity * len(s) for s in sets]
            lowest = [[int((mix(s ^ np.uint64(7919 * k)).min() if k else s[0]).view(np.int64)) for k in range(GROUPINGS)] if keep else None for s, keep in zip(sets, kept)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.binary()),
                pa.array([s.tobytes() if keep else None for s, keep in zip(sets, kept)], pa.binary()), pa.array(lowest, pa.list_(pa.int64())),
            ], ["id", "n", "key", "tokens", "lowest"])

    return docs.mapInArrow(left, f"id {docs.schema['id'].dataType.simpleString()}, n long, key binary, tokens binary, lowest array<long>")


def _link_to_leaders(nodes: DataFrame, grouping: int, split: bool, similarity: int) -> DataFrame:
    """Compare each node with the leaders of its bucket; ``leader`` is the node itself if none is similar.

    With ``split``, ranges of (bucket, node) are dealt out evenly, so a large
    bucket lies in several tasks with leaders of their own. Without, the few
    nodes left of a bucket meet in one task.
    """
    kind = nodes.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders = None, []
        for batch in batches:
            found = []
            for at, node, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _tokens(batch.column(2))):
                if at != bucket:
                    bucket, leaders = at, []
                leader = next((k for k, other in leaders if linked(tokens, other, similarity)), None)
                if leader is None:
                    leaders.append((node, tokens))
                found.append(node if leader is None else leader)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, batch.column(1).type)], ["node", "leader"])

    rows = nodes.select(F.col("lowest")[grouping].alias("bucket"), "node", "tokens")
    rows = rows.repartitionByRange("bucket", "node") if split else rows.repartition("bucket")
    return rows.sortWithinPartitions("bucket", "node").mapInArrow(run, f"node {kind}, leader {kind}")


def _links_between_groups(nodes: DataFrame, groups: DataFrame, similarity: int, filter_words: int) -> DataFrame:
    """Links that cross groups: ``a`` and ``b``. Only nodes that overlap other groups enough are compared."""
    spark = nodes.sparkSession
    kind = nodes.schema["node"].dataType.simpleString()
    rows = cut_lineage(nodes.join(groups, "node", "left").select("node", "tokens", F.xxhash64(F.coalesce("component", "node")).alias("held_by")))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _token_rows(_tokens(batch.column(1)), batch.column(2).to_pylist())

    crossing = spark.sparkContext.broadcast(SharedTokens(rows.mapInArrow(explode, "token long, held_by long"), filter_words))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shown, most, sizes, bits = [], [], [], [], []
            for k, tokens in enumerate(_tokens(batch.column(1))):
                across = crossing.value.shared(tokens)
                # Tokens that no other group holds come first in the prefix and need no look-up.
                room = prefix_length(len(tokens), similarity) - int((~across).sum())
                if room > 0:
                    crossing_tokens = tokens[across]
                    shown.append(crossing_tokens[:room].view(np.int64))
                    most.append(len(crossing_tokens) - np.arange(len(shown[-1])))
                    at.append(k)
                    sizes.append(len(tokens))
                    bits.append(signature(tokens))
            if not at:
                continue
            times = [len(x) for x in shown]
            of = pa.array(np.repeat(at, times))
            flat = np.repeat(np.stack(bits), times, axis=0).reshape(-1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(shown)), batch.column(0).take(of), batch.column(2).take(of), pa.array(np.repeat(sizes, times)), pa.array(np.concatenate(most)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SIGNATURE_WORDS, dtype=np.int32)), pa.array(flat)),
            ], ["token", "node", "held_by", "n", "most", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [linked(x, y, similarity) for x, y in zip(_tokens(batch.column(4)), _tokens(batch.column(5)))]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(similar, pa.bool_())) for c in batch.columns[:4]], ["a", "b", "a_group", "b_group"])

    def links_among(left: DataFrame, right: DataFrame) -> DataFrame:
        """Similar pairs of different groups with a common token in ``left`` and ``right``."""
        a, b = (side.select("token", *(F.col(c).alias(f"{x}_{c}") for c in ("node", "held_by", "n", "most", "bits"))) for x, side in (("a", left), ("b", right)))
        both = F.col("a_n") + F.col("b_n")
        # From a pair's first common token on, enough tokens must be left in both for the sets to be similar.
        enough = F.least("a_most", "b_most") * (100 + similarity) >= similarity * both
        apart = sum(F.bit_count(F.col("a_bits")[k].bitwiseXOR(F.col("b_bits")[k])) for k in range(SIGNATURE_WORDS))
        close = apart * (100 + similarity) <= (100 - similarity) * both
        once = F.col("a_node") < F.col("b_node") if left is right else F.lit(True)
        pairs = a.join(b, "token").where((F.col("a_held_by") != F.col("b_held_by")) & once & enough & close)
        pairs = pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), F.col("a_held_by").alias("a_group"), F.col("b_held_by").alias("b_group")).distinct()
        for x in "ab":
            pairs = pairs.join(rows.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")), x)
        return pairs.select("a", "b", "a_group", "b_group", "a_tokens", "b_tokens").mapInArrow(compare, f"a {kind}, b {kind}, a_group long, b_group long")

    shown = cut_lineage(rows.mapInArrow(probes, f"token long, node {kind}, held_by long, n long, most long, bits array<long>"))
    # The same order for every token, so that similar documents meet the same few centres.
    row, order = F.struct(*shown.columns), F.xxhash64("node")
    centres = shown.groupBy("token").agg(F.array(F.min_by(row, order), F.max_by(row, order)).alias("ends")).select(F.explode(F.array_distinct("ends")).alias("end")).select("end.*")
    found = cut_lineage(links_among(shown, centres))
    joined = components(found.select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))).withColumnRenamed("node", "group")
    apart = cut_lineage(shown.join(joined, F.col("held_by") == F.col("group"), "left").withColumn("held_by", F.coalesce("component", "held_by")).select(shown.columns))
    return found.union(links_among(apart, apart)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for every document.

    Words are runs without white space, A-Z in lower case. Two documents are
    linked if their sets of shingles are similar; equal texts always are.
    Null texts and texts without words have no shingles and no links.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = cut_lineage(_candidates(rows, similarity, filter_words))
    # Equal sets are one node, named by its smallest id.
    classes = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("node"))
    nodes = cut_lineage(sets.where("tokens IS NOT NULL").groupBy("key").agg(F.min("id").alias("node"), F.first("tokens").alias("tokens"), F.first("lowest").alias("lowest")).drop("key"))
    links, leading = None, nodes
    for grouping, split in [(0, True), *((k, False) for k in range(GROUPINGS))]:
        found = cut_lineage(_link_to_leaders(leading, grouping, split, similarity))
        own = found.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
        links = own if links is None else links.union(own)
        leading = leading.join(found.where("node = leader").select("node"), "node", "left_semi")
    links = links.union(_links_between_groups(nodes, components(links), similarity, filter_words))
    named = classes.join(components(links), "node", "left").select("key", F.coalesce("component", "node").alias("component_id"))
    return sets.select("id", "n", "key").join(named, "key", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near duplicates of each other, directly or over others."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
