"""Token ids of many documents, packed into rows of one length for training.

Documents longer than a row are cut into full rows and a rest. Each task then
packs pieces, longest first, into the row with the least room that still holds
them; a segment tree over the possible amounts of room finds that row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.bpe import encode
from feedloom.session import ship_package

#: Ids in a row.
ROW_IDS = 2048
#: Ids that a task packs together.
BLOCK_IDS = 4 << 20
#: Fills the end of rows that are not full.
PADDING = 0


class RoomTree:
    """Rows by the room they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Room and row with the least room of at least ``size``, removed; None if there is none."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # up, until there is a neighbour to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pieces of each row: longest pieces first, each into the fullest row that holds it."""
    rows, tree = [], RoomTree(capacity)
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        room, row = tree.take(sizes[piece]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.add(room - sizes[piece], row)
    return rows


def pack(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", row_ids: int = ROW_IDS, padding: int = PADDING) -> DataFrame:
    """Rows of ``row_ids`` ids each; together they hold every id of every document once.

    ``ids`` and ``positions`` are rows of little-endian unsigned 32-bit matrices;
    positions start again at 0 with every piece and in the padding.
    ``piece_ends`` has 0 and the cumulative lengths of the pieces, ``doc_ids``
    and ``piece_starts`` say which document each piece is of and where in that
    document's ids it begins. Documents without ids have no piece.
    """
    ship_package(encoded.sparkSession)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()

    def packed(held: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        pieces = [(doc, start, ids[start:start + row_ids]) for doc, ids in held for start in range(0, len(ids), row_ids)]
        layout = best_fit([len(p[2]) for p in pieces], row_ids)
        for part in (layout[k:k + 1000] for k in range(0, len(layout), 1000)):
            ids = np.full((len(part), row_ids), padding, "<u4")
            positions = np.zeros((len(part), row_ids), "<u4")
            ends = []
            for row, own in enumerate(part):
                ends.append([0])
                for k in own:
                    low, high = ends[-1][-1], ends[-1][-1] + len(pieces[k][2])
                    ids[row, low:high], positions[row, low:high] = pieces[k][2], np.arange(high - low)
                    ends[-1].append(high)
                positions[row, ends[-1][-1]:] = np.arange(row_ids - ends[-1][-1])
            yield pa.RecordBatch.from_arrays([
                pa.array([r.tobytes() for r in ids], pa.binary()), pa.array([r.tobytes() for r in positions], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
                pa.array([[pieces[k][0] for k in own] for own in part], pa.list_(id_type)), pa.array([[pieces[k][1] for k in own] for own in part], pa.list_(pa.int64())),
            ], ["ids", "positions", "piece_ends", "doc_ids", "piece_starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, id_type = [], 0, pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((doc, np.frombuffer(ids or b"", "<u4")))
                total += len(held[-1][1])
                if total >= BLOCK_IDS:
                    yield from packed(held, id_type)
                    held, total = [], 0
        yield from packed(held, id_type)

    return rows.mapInArrow(run, f"ids binary, positions binary, piece_ends array<int>, doc_ids array<{kind}>, piece_starts array<long>")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of token ids, ready for training."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer))
