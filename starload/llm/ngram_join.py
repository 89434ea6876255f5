"""Near-duplicate documents: a self-join on the Jaccard similarity of word shingles.

The overlaps of all pairs are the product of the document-by-shingle matrix with its own
transpose. It is never computed whole. For a pair at or above the threshold, sizes bound
the overlap from below. So such a pair also overlaps in the rarest part of either set (a
fifth and one more, at 0.8), and only that part's columns are multiplied. Pairs whose
count there plus all that the rest could add stays below the bound are dropped, and so
are those whose sketches, small bitmaps of each set, differ too much. The others are
counted exactly.

Documents with equal sets stand as one throughout. A large group of near copies shares
many columns, and all its pairs would be many. So each column first links its members to
one of them, its anchor. Only pairs that these links leave apart are multiplied out,
which loses no link between components.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.shingles import shingle_sets
from starload.llm.tables import stored


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for all equal sets; none for the empty one."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if shingles.size else None


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of about 4 MB of text, so that little is hashed at a time."""
    texts = batch.column("text")
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + 4_000_000, side="right")))
        yield batch.slice(start, end - start)
        start = end


_COUNTERS = 1 << 23  # counters that shingles share by their hashes
_CHUNK = 1 << 17


def _survey(width: int):
    """Each document's set, and how often the shingles behind each counter occur in the task."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_id", "chunk", "found"]
        counters = np.zeros(_COUNTERS, np.uint16)
        for batch in (part for whole in batches for part in _parts(whole)):
            sets = shingle_sets(batch.column(1), width)
            ids = [_set_id(s) for s in sets]
            sizes = pa.array([s.size for s in sets], pa.int64())
            columns = [batch.column(0).cast(pa.int64()), sizes, pa.array(ids, pa.int64()), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            different = np.concatenate([*dict(zip(ids, sets, strict=True)).values(), np.empty(0, np.uint64)])
            slots, counts = np.unique(_slots(different), return_counts=True)
            counters[slots] = np.minimum(counters[slots] + counts, 65535)
        chunks = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(counters, _COUNTERS // _CHUNK)) if part.any()]
        none = pa.nulls(len(chunks), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array([i for i, _ in chunks], pa.int64()), pa.array([x for _, x in chunks], pa.binary())], names=names)

    return survey


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters of several tasks, added up chunk by chunk."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, found in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts = np.frombuffer(zlib.decompress(found.as_py()), np.uint16)
            total[chunk] = np.minimum(total.get(chunk, 0) + counts.astype(np.uint32), 65535)
    packed = [zlib.compress(counts.astype(np.uint16).tobytes(), 1) for counts in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(packed, pa.binary())], names=["chunk", "found"])


def _frequencies(surveyed: DataFrame) -> np.ndarray:
    """How often the shingles behind each counter occur in all documents. The counters' number
    is fixed, so a larger corpus doesn't send more to the driver."""
    found = surveyed.where("chunk IS NOT NULL").select("chunk", "found").repartition("chunk").mapInArrow(_added, "chunk long, found binary")
    counters = np.zeros(_COUNTERS, np.uint16)
    for chunk, counts in found.collect():
        counters[chunk * _CHUNK : (chunk + 1) * _CHUNK] = np.frombuffer(zlib.decompress(bytes(counts)), np.uint16)
    return counters


_SKETCH = 8  # 64-bit words of a sketch


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls into each of 512 bins. Every bin in
    which two sets differ takes a shingle that only one of them has."""
    odd = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * _SKETCH) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether two sets, by their sizes and sketches, could reach the threshold. Those with
    the prefixes ``x`` and ``y`` that differ in too many bins can't."""
    bins = sum((F.bit_count(F.col(f"{x}sketch")[i].bitwiseXOR(F.col(f"{y}sketch")[i])) for i in range(_SKETCH)), F.lit(0))
    return (100 + percent) * bins <= (100 - percent) * (F.col(f"{x}size") + F.col(f"{y}size"))


def _rarest(width: int, percent: int, frequencies: np.ndarray):
    """Each set's sketch and its rarest shingles, enough to meet those of any set similar to it.
    Any one order of all shingles gives whole results; their frequencies make it a cheap one."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            sets = {_set_id(s): s for s in shingle_sets(batch.column(0), width) if s.size}
            columns: list[np.ndarray] = []
            for one in sets.values():
                order = np.argsort(frequencies[_slots(one)], kind="stable")
                columns.append(one[order[: one.size - math.ceil(percent * one.size / 100) + 1]].view(np.int64))
            ends = np.cumsum([0, *(c.size for c in columns)])
            flat = pa.array(np.concatenate([*columns, np.empty(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array([s.size for s in sets.values()], pa.int64()),
                 pa.array([_sketch(s) for s in sets.values()], pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                names=["set_id", "size", "sketch", "shingles"],
            )

    return rarest


_MARKS = 1 << 23  # bits of the bitmap that tells which sets may be needed


def _whole(width: int, marks: np.ndarray):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for every in batches for part in _parts(every)):
            sets = {_set_id(s): s for s in shingle_sets(batch.column(0), width) if s.size}
            sets = {i: s.view(np.int64) for i, s in sets.items() if marks[i % _MARKS]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array(list(sets.values()), pa.list_(pa.int64()))], names=["set_id", "shingles"]
            )

    return whole


def _sets_in(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """set_id and all shingles of the sets in ``pairs``.

    They are made from the texts again. A bitmap of fixed size tells tasks which sets to
    pass on; what it lets through beyond those is harmless."""
    at = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).select((F.pmod("set_id", F.lit(_MARKS)) + 1).alias("at"))
    rows = at.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    marks = np.zeros(_MARKS, bool)
    for bucket, bits in rows.collect():
        part = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little")
        marks[(bucket - 1) * part.size : bucket * part.size] = part
    sets = docs.select("text").mapInArrow(_whole(width, marks), "set_id long, shingles array<long>")
    return stored(sets.dropDuplicates(["set_id"]), "whole-sets")


def _both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The pairs with columns of both sets, named a_ and b_."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


_LONG = 700  # shingles from which a set fills its sketch too much to tell it from others


def _possible(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """The pairs that could reach the threshold by their sketches and, for long sets, by the
    rare shingles they share with all others of the larger set."""
    shared = F.size(F.array_intersect("a_columns", "b_columns"))
    most = shared + F.ceil(percent * F.greatest("a_size", "b_size") / 100) - 1
    reached = (100 + percent) * most >= percent * (F.col("a_size") + F.col("b_size"))
    counted = (F.least("a_size", "b_size") < _LONG) | reached
    pairs = _both(pairs, held, "size", "sketch", "columns")
    return pairs.where(_near("a_size", "b_size", percent) & _alike("a_", "b_", percent) & counted).select("a", "b")


def _near(x: str, y: str, percent: int) -> Column:
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def _open(other: str, percent: int) -> Column:
    """Whether a column's two entries, one named with the prefix ``other``, leave their pair
    open: what both could share before and from this shingle on reaches the least overlap.

    All sets list shingles in one order, so a shared one lies on the same side in both. A
    passage that many texts quote thus yields no pairs of texts that have little else."""
    most = F.least("before", f"{other}before") + F.least("reach", f"{other}reach")
    return _near("size", f"{other}size", percent) & ((100 + percent) * most >= percent * (F.col("size") + F.col(f"{other}size")))


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold, by an exact count of the overlap."""
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles")).cast("long")
    # 100 * overlap >= percent * union, with the union as the sum of sizes less the overlap.
    reached = (100 + percent) * overlap >= percent * (F.size("a_shingles") + F.size("b_shingles")).cast("long")
    return _both(pairs, _sets_in(pairs, docs, width), "shingles").where(reached).select("a", "b")


_FEW = 16  # pairs for each member of a column whose sketches are compared without further ado


def _mixed(members: DataFrame, parts: DataFrame) -> DataFrame:
    """The members of columns that hold more than one component, each with its own component,
    ``part``, and that of the column's anchor, ``main``. Other columns have no more to link."""
    part = parts.select(F.col("node").alias("set_id"), "component")
    placed = members.drop("part", "main").join(part, "set_id", "left")
    placed = stored(placed.withColumn("part", F.coalesce("component", "set_id")).drop("component"), "placed-members")
    main = F.max(F.when(F.col("is_anchor"), F.col("part"))).alias("main")
    mixed = placed.groupBy("shingle").agg(F.min("part").alias("least"), F.max("part").alias("most"), main)
    return placed.join(mixed.where("least != most").select("shingle", "main"), "shingle")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, set_id and component_id of every document.

    Documents link when their shingle sets' Jaccard similarity is ``percent`` / 100 or
    more. component_id is the smallest doc_id that links reach. A document without words
    links with nothing and keeps its own doc_id; its set_id is null. Rows that share a
    doc_id are separate documents. Null doc_ids are passed over when the smallest is
    chosen.
    """
    fields = "doc_id long, n_shingles long, set_id long, chunk long, found binary"
    surveyed = stored(docs.select("doc_id", "text").mapInArrow(_survey(width), fields), "shingle-sets")
    documents = surveyed.where("chunk IS NULL").select("doc_id", "n_shingles", "set_id")
    rarest = _rarest(width, percent, _frequencies(surveyed))
    rare = stored(docs.select("text").mapInArrow(rarest, "set_id long, size long, sketch array<long>, shingles array<long>"), "rare-shingles")

    # Columns with two entries or more, and the sets in them.
    entries = rare.select("set_id", "size", F.posexplode("shingles").alias("place", "shingle"))
    columns = stored(entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle"), "columns")
    shared = entries.join(columns, "shingle").distinct()
    # before: shingles ahead of this one that another set could share; reach: it and all after.
    # An edited copy has shingles of its own among its rarest, the text it was made from has
    # none. So the set with the largest part of them shared, its weight, makes the best anchor.
    of_set = Window.partitionBy("set_id")
    ahead = F.row_number().over(of_set.orderBy("place")) - 1
    weight = (F.count("*").over(of_set) / F.col("size")).cast("float")
    shared = stored(
        shared.select("shingle", "set_id", "size", ahead.alias("before"), (F.col("size") - F.col("place")).alias("reach"), weight.alias("weight")),
        "shared-columns",
    )
    long_sets = shared.where(F.col("size") >= _LONG).groupBy("set_id").agg(F.collect_list("shingle").alias("columns"))
    held = stored(rare.select("set_id", "size", "sketch").dropDuplicates(["set_id"]).join(long_sets, "set_id", "left"), "sketches")
    anchors = shared.groupBy("shingle").agg(F.max(F.struct("weight", "set_id", "size", "before", "reach")).alias("best"))
    anchors = anchors.select("shingle", F.col("best.set_id").alias("anchor"), *(F.col(f"best.{c}").alias(f"anchor_{c}") for c in ("size", "before", "reach")))
    linked = shared.drop("weight").join(anchors, "shingle").withColumn("to_anchor", _open("anchor_", percent))
    linked = stored(linked.drop("anchor_size", "anchor_before", "anchor_reach"), "members")

    anchored = linked.where(F.col("to_anchor") & (F.col("set_id") != F.col("anchor"))).select(F.col("set_id").alias("a"), F.col("anchor").alias("b")).distinct()
    anchored = stored(_possible(anchored, held, percent), "anchor-pairs")
    parts = stored(connected_components(_similar(anchored, docs, width, percent)), "anchor-components")

    # Members of a column that are still apart from its anchor's component. Comparing all of them
    # with the whole column would take many pairs in a large group of near copies, so first one
    # of them is compared, again and again, for as long as that halves the pairs that remain.
    entry = ("set_id", "size", "before", "reach")
    members = _mixed(linked.select("shingle", *entry, (F.col("set_id") == F.col("anchor")).alias("is_anchor")), parts)
    members = stored(members.join(held.select("set_id", "sketch"), "set_id"), "mixed-members")
    before = math.inf
    while True:
        outside = members.where("part != main").select("shingle", *(F.col(c).alias(f"o_{c}") for c in (*entry, "sketch", "part")))
        n, left = F.count("*").alias("n"), outside.groupBy("shingle").count()
        remain = members.groupBy("shingle").agg(n).join(left, "shingle").agg(F.sum(F.col("n") * F.col("count"))).first()[0] or 0
        if not remain:
            break
        every = remain <= _FEW * linked.count() or 2 * remain > before
        if not every:
            chosen = outside.groupBy("shingle").agg(F.max(F.struct("o_set_id", "o_size", "o_before", "o_reach", "o_sketch", "o_part")).alias("one"))
            outside = stored(chosen.select("shingle", "one.*"), "tried-members")
        apart = (F.col("part") != F.col("o_part")) & _open("o_", percent) & _alike("", "o_", percent)
        once = (F.col("part") == F.col("main")) | (F.col("set_id") > F.col("o_set_id")) if every else F.lit(True)
        pairs = members.join(outside, "shingle").where(apart & once)
        pairs = pairs.select(F.least("set_id", "o_set_id").alias("a"), F.greatest("set_id", "o_set_id").alias("b")).distinct()
        more = _similar(stored(_possible(pairs, held, percent), "pairs"), docs, width, percent)
        links = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        parts, before = stored(connected_components(links), "components"), remain
        if every:
            break
        members = stored(_mixed(members, parts), "mixed-members")

    firsts = documents.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = stored(firsts.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left"), "named-sets")
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("smallest"))
    named = stored(named.join(smallest, "component", "left").select("set_id", F.coalesce("smallest", "first").alias("component_id")), "named-sets")
    linked = documents.where("set_id IS NOT NULL").join(named, "set_id").select("doc_id", "n_shingles", "set_id", "component_id")
    alone = documents.where("set_id IS NULL").select("doc_id", "n_shingles", "set_id", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
