"""Packing of tokenised documents into training sequences of a fixed length.

Each partition packs its documents in one pass with a fixed number of open windows. A
piece goes into the open window that it fills best. If none has room, the fullest one is
emitted and a new one opened. The windows still open at the end of the partitions are
merged, a bounded number at a time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.byte_bpe import encoder
from starload.llm.tables import stored

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
_TYPES = [pa.int64()] * 6 + [pa.binary()]
_END = b"\0\0\0\0"
MERGED = 8  # partitions whose open windows are merged together
Piece = tuple[int | None, int, int, int, bytes]  # doc_id, start, length, doc_tokens, ids


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


class OpenWindows:
    """At most ``most`` windows with room left, the fullest first."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.room: list[tuple[int, int]] = []
        self.pieces: dict[int, list[Piece]] = {}
        self.made = 0

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a window; the window that this closes, if any."""
        closed, size = None, piece[2]
        at = bisect_left(self.room, (size, -1))
        if at < len(self.room):
            room, window = self.room.pop(at)
        else:
            if len(self.room) >= self.most:
                closed = self.pieces.pop(self.room.pop(0)[1])
            room, window = self.length, self.made
            self.made += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        if room == size:
            return self.pieces.pop(window)
        insort(self.room, (room - size, window))
        return closed

    def left(self) -> Iterator[list[Piece]]:
        for _, window in self.room:
            yield self.pieces[window]


def _laid(pieces: list[Piece], sequence: int) -> Iterator[tuple]:
    """Rows of a sequence's pieces, end to end."""
    offset = 0
    for doc_id, start, length, doc_tokens, ids in pieces:
        yield doc_id, start, length, doc_tokens, sequence, offset, ids
        offset += length


def _pack(vocabulary: str, length: int, windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(vocabulary).encode_all
        partition = TaskContext.get().partitionId()
        sequence = partition << 33  # the lower half of a partition's numbers
        open_windows = OpenWindows(length, windows)
        names, types = [*_NAMES, "merge_group"], [*_TYPES, pa.int64()]
        rows: list[tuple] = []
        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(batch.column(1)), strict=True):
                ids += _END
                n = len(ids) // 4
                for start in range(0, n, length):
                    piece = (doc_id, start, min(length, n - start), n, ids[4 * start : 4 * (start + length)])
                    closed = [piece] if piece[2] == length else open_windows.add(piece)
                    if closed:
                        rows += (row + (None,) for row in _laid(closed, sequence))
                        sequence += 1
                waiting += len(ids)
                if waiting > 4_000_000:
                    yield _batch(rows, names, types)
                    rows, waiting = [], 0
        for pieces in open_windows.left():
            rows += (row + (partition // MERGED,) for row in _laid(pieces, sequence))
            sequence += 1
        yield _batch(rows, names, types)

    return pack


def _merge(length: int):
    def merge(table: pa.Table) -> pa.Table:
        """Lay the open windows end to end and cut every ``length`` ids."""
        group = table.column("merge_group")[0].as_py()
        sequence, offset, rows = ((group * MERGED) << 33) + (1 << 32), 0, []
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        for doc_id, start, size, doc_tokens, ids in zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "length", "doc_tokens", "ids")), strict=True):
            done = 0
            while done < size:
                taken = min(size - done, length - offset)
                rows.append((doc_id, start + done, taken, doc_tokens, sequence, offset, ids[4 * done : 4 * (done + taken)]))
                done, offset = done + taken, offset + taken
                if offset == length:
                    sequence, offset = sequence + 1, 0
        return pa.Table.from_batches([_batch(rows, _NAMES, _TYPES)])

    return merge


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, windows: int = 64) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` ids.

    Each document is its ids and an end id, 0; a null text counts as empty. ``vocabulary``
    is the content of the tokenizer's file. Only documents longer than a sequence and
    those in windows still open at the end are cut. One row per piece: doc_id, start (ids
    of its document before it), length, doc_tokens, sequence_id, offset in the sequence
    and ids (little-endian unsigned 32-bit). Sequence ids are unique but have gaps.
    """
    packed = stored(
        docs.select("doc_id", "text").mapInArrow(_pack(vocabulary, length, windows), PIECES + ", merge_group long"), "packed"
    )
    closed = packed.where(F.col("merge_group").isNull()).select(*_NAMES)
    # A group holds the open windows of eight partitions: 2 MB of ids with the defaults.
    merged = packed.where(F.col("merge_group").isNotNull()).groupBy("merge_group").applyInArrow(_merge(length), PIECES)
    return closed.unionByName(merged)


def sequence_ids(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """One row per sequence with its ids in order, padded with id 0 to ``length``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return pieces.groupBy("sequence_id").agg(F.rpad(joined, F.lit(4 * length), F.lit(b"\0")).alias("ids"))
