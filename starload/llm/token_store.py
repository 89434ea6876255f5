"""Compressed storage of token ids with random access.

Documents lie in ascending doc_id order, cut into blocks of whole documents. Each block
is compressed with a grammar (Re-Pair, Larsson and Moffat, 1999): frequent pairs of
neighbouring ids become new symbols, again and again. The block keeps its rules and how
many ids each symbol stands for, so a document is decoded without its neighbours.

The files are Parquet, with one row per block:

- shard, block: the block's place in the order of all documents
- shard_start: ids in the shard before the block
- doc_ids, doc_starts: the documents and where each starts in the block
- n_ids: ids in the block
- rules: pairs of symbols, one pair per new symbol; new symbols are numbered from FIRST_SYMBOL
- lengths: ids that each new symbol stands for
- symbols: the compressed sequence

The last three hold little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.byte_bpe import encoder

FIRST_SYMBOL = 1 << 20  # above every id of the supported vocabularies
_END = b"\0\0\0\0"
_U4 = np.dtype("<u4")
_FIELDS = [
    ("shard", "int", pa.int32()), ("block", "int", pa.int32()), ("shard_start", "long", pa.int64()),
    ("doc_ids", "array<long>", pa.list_(pa.int64())), ("doc_starts", "array<long>", pa.list_(pa.int64())),
    ("n_ids", "long", pa.int64()), ("rules", "binary", pa.binary()), ("lengths", "binary", pa.binary()),
    ("symbols", "binary", pa.binary()),
]


def compress(ids: np.ndarray, min_count: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (one row of two symbols each), the ids each stands for, and the sequence.

    A round replaces pairs that occur ``min_count`` times or more, the more frequent one
    where two overlap. Rounds end when no such pair is left. Pairs are counted in hashed
    slots, each held by one pair; a pair that finds its slot taken waits for a later round.

    A pair found to be rarer never becomes frequent again. So each round looks only at places
    still open: pairs that wait or were overlapped, and those with a new symbol."""
    symbols = ids.astype(np.uint32)
    rules, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    places = np.arange(symbols.size - 1)
    while places.size >= min_count:
        bits = max(10, min(20, int(places.size).bit_length()))  # fewer slots as fewer places are open
        holder = np.empty(1 << bits, np.uint64)
        pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
        slots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
        often = np.bincount(slots)[slots] >= min_count
        places, pairs, slots = places[often], pairs[often], slots[often]
        holder[slots] = pairs
        held = holder[slots] == pairs
        waiting, places, pairs, slots = places[~held], places[held], pairs[held], slots[held]
        counts = np.bincount(slots, minlength=1)[slots]
        often = counts >= min_count
        places, pairs, slots, counts = places[often], pairs[often], slots[often], counts[often]
        if not places.size:
            places = waiting
            continue
        # The count first, then the slot, which differs between pairs.
        weight = np.zeros(symbols.size + 1, np.int64)
        here = weight[places + 1] = counts << bits | slots
        # Of a run of one pair, as in a a a a, every second place is free.
        run = np.zeros(places.size, np.int64)
        follows = 1 + np.flatnonzero((pairs[1:] == pairs[:-1]) & (places[1:] == places[:-1] + 1))
        if follows.size:
            begins = np.concatenate(([True], np.diff(follows) > 1))
            run[follows] = follows - follows[begins][np.cumsum(begins) - 1] + 1
        chosen = (run % 2 == 0) & ((run > 0) | (here > weight[places])) & (here >= weight[np.minimum(places + 2, symbols.size)])
        at, slots = places[chosen], slots[chosen]
        used = np.zeros(holder.size, bool)
        used[slots] = True
        pairs = holder[used]
        new = np.stack((pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)), axis=1).astype(np.uint32)
        symbols[at] = FIRST_SYMBOL + len(rules) + (np.cumsum(used) - 1)[slots]
        kept = np.ones(symbols.size, bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        moved = np.cumsum(kept) - 1
        still_open = np.zeros(symbols.size, bool)
        for old in (waiting, places[~chosen], at, at[at > 0] - 1):
            still_open[moved[old]] = True
        places = np.flatnonzero(still_open[:-1])
        lengths = np.concatenate((lengths, _stand_for(new, lengths).sum(axis=1).astype(np.uint32)))
        rules = np.concatenate((rules, new))
    return rules, lengths, symbols


def _stand_for(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    if not lengths.size:
        return np.ones(symbols.shape, np.int64)
    new = symbols >= FIRST_SYMBOL
    return np.where(new, lengths[np.where(new, symbols - FIRST_SYMBOL, 0)], 1).astype(np.int64)


def _expanded(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Replace new symbols by their pairs until only ids are left."""
    while (new := symbols >= FIRST_SYMBOL).any():
        width = 1 + new
        at = np.cumsum(width) - width
        out = np.empty(int(width.sum()), np.uint32)
        pair = rules[symbols[new] - FIRST_SYMBOL]
        out[at[~new]] = symbols[~new]
        out[at[new]], out[at[new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def decompress(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, size: int | None = None) -> np.ndarray:
    """``size`` ids from position ``start`` on (all by default), expanding only the symbols
    that hold them."""
    wide = _stand_for(symbols, lengths)
    ends = np.cumsum(wide)
    total = int(ends[-1]) if ends.size else 0
    stop = total if size is None else min(total, start + size)
    if stop <= start:
        return np.empty(0, np.uint32)
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    skipped = int(ends[first - 1]) if first else 0
    part, wide = symbols[first : last + 1], wide[first : last + 1]
    if part.size < 4 * len(rules):
        return _expanded(rules, part)[start - skipped : stop - skipped]
    # For a long part, expand each rule once and copy: ids first, then the rules' ids.
    table = _expanded(rules, np.arange(FIRST_SYMBOL, FIRST_SYMBOL + len(rules), dtype=np.uint32))
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    new = part >= FIRST_SYMBOL
    begins = np.cumsum(wide) - wide
    out = np.empty(int(wide.sum()), np.uint32)
    out[begins[~new]] = part[~new]
    wide, begins, rule = wide[new], begins[new], part[new] - FIRST_SYMBOL
    within = np.arange(int(wide.sum())) - np.repeat(np.cumsum(wide) - wide, wide)
    out[np.repeat(begins, wide) + within] = table[np.repeat(starts[rule], wide) + within]
    return out[start - skipped : stop - skipped]


def _write(vocabulary: str, block_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(vocabulary).encode_all
        shard = TaskContext.get().partitionId()
        block, shard_start = 0, 0
        doc_ids, doc_starts, parts, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            rules, lengths, symbols = compress(np.frombuffer(b"".join(parts), _U4))
            values = [shard, block, shard_start, doc_ids, doc_starts, size, *(x.astype(_U4).tobytes() for x in (rules, lengths, symbols))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, _, t) in zip(values, _FIELDS, strict=True)], names=[f[0] for f in _FIELDS])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(batch.column(1)), strict=True):
                ids += _END
                doc_ids.append(doc_id)
                doc_starts.append(size)
                parts.append(ids)
                size += len(ids) // 4
                if size >= block_ids:
                    yield row()
                    block, shard_start = block + 1, shard_start + size
                    doc_ids, doc_starts, parts, size = [], [], [], 0
        if doc_ids:
            yield row()

    return write


def write_ids(docs: DataFrame, vocabulary: str, path: str, block_ids: int = 1 << 18) -> None:
    """Encode every document, add an end id, 0, to each, and write all to ``path`` in
    ascending doc_id order. Null texts count as empty, null doc_ids come first, and rows
    that share a doc_id stay next to each other in any order."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = ", ".join(f"{name} {kind}" for name, kind, _ in _FIELDS)
    ordered.mapInArrow(_write(vocabulary, block_ids), schema).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids"]
    for batch in batches:
        for row in batch.to_pylist():
            rules, lengths, symbols = (np.frombuffer(row[k], _U4) for k in ("rules", "lengths", "symbols"))
            ids = decompress(rules.reshape(-1, 2), lengths, symbols).astype(_U4).tobytes()
            starts = np.array(row["doc_starts"], np.int64)
            sizes = np.diff(np.append(starts, row["n_ids"]))
            columns = [
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["block_start"]), pa.array(sizes),
                pa.array([ids[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document."""
    blocks = spark.read.parquet(path)
    # One row per shard, as many as the tasks that wrote them.
    totals = sorted(tuple(r) for r in blocks.groupBy("shard").agg(F.sum("n_ids")).collect())
    before, starts = 0, []
    for shard, n in totals:
        starts.append((shard, before))
        before += n
    known = F.broadcast(spark.createDataFrame(starts, "shard int, before long"))
    blocks = blocks.join(known, "shard").withColumn("block_start", F.col("before") + F.col("shard_start"))
    blocks = blocks.select("doc_ids", "doc_starts", "n_ids", "rules", "lengths", "symbols", "block_start")
    return blocks.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document, decoding nothing else of its block."""
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    row = spark.read.parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id))).withColumn("at", at).first()
    if row is None:
        raise KeyError(doc_id)
    starts = [*row["doc_starts"], row["n_ids"]]
    start, stop = starts[row["at"] - 1], starts[row["at"]]
    rules, lengths, symbols = (np.frombuffer(bytes(row[k]), _U4) for k in ("rules", "lengths", "symbols"))
    return decompress(rules.reshape(-1, 2), lengths, symbols, start, stop - start).tolist()
