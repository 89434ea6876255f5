"""Compression of vectors to short codes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in its position's codebook. The codebooks are trained by Lloyd's rounds over all
vectors. Each block of vectors keeps a cover tree per part position, built once, so a round
assigns whole subtrees where the triangle inequality allows it and adds up their stored sums.
A task sends only counts and sums per entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from starload.llm import cover_tree
from starload.llm.tables import stored

BLOCK = 8192  # vectors that share their cover trees
SCALE = 256
LARGEST = 1 << 28  # scaled components are held within this, so that squares add up exactly
_FINITE = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _plant(parts: int, kept: list[str]):
    """Blocks of vectors as the columns ``kept`` and, per part position, a cover tree."""

    def grown(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        vectors = _scaled(pa.concat_arrays(table.column("embedding").chunks).flatten().to_numpy().reshape(len(table), -1))
        trees = []
        for points in np.split(vectors, parts, axis=1):
            nodes, order = cover_tree.build(points)
            trees += [nodes.tobytes(), points[order].astype(np.int32).tobytes(), order.astype(np.int32).tobytes()]
        lists = [pa.ListArray.from_arrays([0, len(table)], pa.concat_arrays(table.column(c).chunks)) for c in kept]
        return pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(pa.binary()))], names=[*kept, "trees"])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK - size)
                held.append(part)
                size, batch = size + part.num_rows, batch.slice(part.num_rows)
                if size == BLOCK:
                    yield grown(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield grown(pa.Table.from_batches(held))

    return plant


def _trees(block: list[bytes], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, points in tree order and their places in the block, per part position."""
    for nodes, points, order in zip(block[::3], block[1::3], block[2::3], strict=True):
        yield (
            np.frombuffer(nodes, np.int64).reshape(-1, cover_tree.CENTRE + 2 * dims),
            np.frombuffer(points, np.int32).reshape(-1, dims).astype(np.int64),
            np.frombuffer(order, np.int32),
        )


def _gather(codebooks: np.ndarray):
    """Counts and sums of the parts nearest to each entry, one row per entry and task."""
    parts, entries, dims = codebooks.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + dims), np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for total, codebook, (nodes, points, _) in zip(totals, codebooks, _trees(block.as_py(), dims), strict=True):
                    whole, shared, others, own = cover_tree.nearest(nodes, points, codebook)
                    np.add.at(total[:, 0], shared, nodes[whole, cover_tree.END] - nodes[whole, cover_tree.FIRST])
                    np.add.at(total[:, 1:], shared, nodes[whole, cover_tree.CENTRE + dims :])
                    np.add.at(total[:, 0], own, 1)
                    np.add.at(total[:, 1:], own, points[others])
        rows = totals.reshape(parts * entries, -1)
        columns = [pa.array(np.arange(len(rows)))] + [pa.array(c) for c in rows.T]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", "n", *(f"s{i}" for i in range(dims))])

    return gather


def _encode(codebooks: np.ndarray, kept: list[str]):
    parts, _, dims = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("trees")):
                codes, errors = [], 0
                for codebook, (nodes, points, order) in zip(codebooks, _trees(block.as_py(), dims), strict=True):
                    whole, shared, others, own = cover_tree.nearest(nodes, points, codebook)
                    code, error = np.empty(len(order), np.uint8), np.empty(len(order), np.int64)
                    sizes = nodes[whole, cover_tree.END] - nodes[whole, cover_tree.FIRST]
                    found = np.empty(len(order), np.int64)
                    found[cover_tree.ranges(nodes[whole, cover_tree.FIRST], nodes[whole, cover_tree.END])] = np.repeat(shared, sizes)
                    found[others] = own
                    code[order], error[order] = found, ((points - codebook[found]) ** 2).sum(axis=1)
                    codes.append(code)
                    errors = errors + error
                digits = np.column_stack(codes).tobytes().hex()
                texts = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                columns = [batch.column(c)[i].values for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts), pa.array(errors)], names=[*kept, "code", "error"])

    return encode


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """A code for each row of ``vectors`` (``vec_id``, ``embedding``), and the codebooks.

    Rows come back with vec_id, the columns named in ``keep``, ``code`` (two hex digits per
    part) and ``error`` (its squared distance). The codebooks are an array by part, entry and
    position; components are in units of 1/256, rounded down. They start as the parts of the
    vectors with the smallest vec_ids. An entry that attracts no part stays as it is.

    Left out are null vectors, those with a null or non-finite component, and those whose
    length differs from that of the first vector. That length must be a multiple of ``parts``.
    Null vec_ids come last, and repeated rows get a code each. Without any vector left, there
    are no codes and no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits per part, so there may be 1 to 256 entries")
    kept = ["vec_id", *keep]
    usable = vectors.select(*kept, "embedding").where(_FINITE)
    start = usable.where("size(embedding) > 0").orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    start = [r.embedding for r in start if len(r.embedding) == len(start[0].embedding)]
    fields = [usable.schema[c] for c in kept]
    result = StructType([*fields]).add("code", "string").add("error", "long")
    if not start:
        return vectors.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    length = len(start[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    codebooks = np.stack(np.split(_scaled(np.array(start)), parts, axis=1))
    schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in fields] + [StructField("trees", ArrayType(BinaryType()))])
    blocks = stored(usable.where(F.size("embedding") == length).mapInArrow(_plant(parts, kept), schema), "vector-trees")
    dims = length // parts
    sums = ", ".join(f"s{i} long" for i in range(dims))
    for _ in range(rounds):
        gathered = blocks.select("trees").mapInArrow(_gather(codebooks), f"entry long, n long, {sums}")
        # One row per part position and entry.
        total = gathered.groupBy("entry").agg(*(F.sum(c).alias(c) for c in gathered.columns[1:])).where("n > 0").collect()
        codebooks = codebooks.copy()
        for row in total:
            codebooks[divmod(row.entry, codebooks.shape[1])] = [s // row.n for s in row[2:]]
    return blocks.mapInArrow(_encode(codebooks, kept), result), codebooks
