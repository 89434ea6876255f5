"""Exact encoding and decoding with a sentencepiece BPE model.

Encoding by merging repeats the highest-scoring merge of two neighbours until none is
left. The same result comes from one pass with backtracking: a sequence of pieces is the
encoding exactly if merging each two neighbours' text again gives these two pieces. So a
word is covered from the left with its longest pieces, taking a shorter one where
neighbours aren't compatible, and remembering positions from which no cover exists.

No piece spans the start of a word, which makes it possible to encode words apart and to
remember them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space in pieces
_UNITS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class _Unsplittable(Exception):
    """The text doesn't split into words at every space."""


class PieceModel:
    """Pieces, merges and byte ids of a BPE model given as the content of its file.
    ``remembered`` bounds the words and pairs kept."""

    def __init__(self, model: bytes, remembered: int = 350_000):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        self.end = known.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.surface: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(known.get_piece_size()):
            piece, surface = known.id_to_piece(i), b""
            if known.is_byte(i):
                surface = bytes([int(piece[3:5], 16)])
                self.byte_ids[surface[0]] = i
            elif not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, known.get_score(i)
                surface = piece.replace(SPACE, " ").encode()
            self.surface.append(surface)
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that span the start of a word")
        self.remembered = remembered
        self._compatible: dict[tuple[str, str], bool] = {}
        self._words = _Words(self)

    def merged(self, text: str) -> list[str]:
        """Encoding by its definition: merge the best pair, the leftmost of equals, until no
        two neighbours form a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces again gives these two."""
        pair = (left, right)
        if (known := self._compatible.get(pair)) is None:
            if len(self._compatible) >= self.remembered:
                self._compatible.clear()
            known = self._compatible[pair] = self.merged(left + right) == [left, right]
        return known

    def _cover(self, text: str) -> list[int]:
        """Ids of a text made of known characters only."""
        if (whole := self.ids.get(text)) is not None and self.merged(text) == [text]:
            return [whole]
        starting: list[list[str]] = [[] for _ in text]
        for end, piece in self.pieces.iter(text):
            starting[end + 1 - len(piece)].append(piece)  # in order of length
        chosen: list[str] = []
        failed, at, size = 0, 0, len(text)
        while at < size:
            for piece in reversed(starting[at]):
                if not failed >> (at + len(piece)) & 1 and (not chosen or self.compatible(chosen[-1], piece)):
                    chosen.append(piece)
                    at += len(piece)
                    break
            else:
                failed |= 1 << at
                at -= len(chosen.pop())
        return [self.ids[piece] for piece in chosen]

    def unit_ids(self, unit: str) -> list[int]:
        """Ids of a word with its leading spaces. Unknown characters become their bytes."""
        ids: list[int] = []
        known = ""
        for char in unit:
            if char in self.ids:
                known += char
                continue
            if known:
                ids += self._cover(known)
                known = ""
            ids += (self.byte_ids[b] for b in char.encode("utf-8", "surrogatepass"))
        return ids + self._cover(known) if known else ids

    def encode(self, text: str | None) -> array:
        """The text's ids and the end id; only the end id for a null or empty text."""
        ids = b""
        if text:
            try:
                ids = b"".join(map(self._words.__getitem__, text.split(" ")))
            except _Unsplittable:
                units = _UNITS.findall(SPACE + text.replace(" ", SPACE))
                ids = b"".join(array("I", self.unit_ids(unit)).tobytes() for unit in units)
        out = array("I", ids)
        out.append(self.end)
        return out

    def decode(self, ids: array | list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


class _Words(dict):
    """Ids, as bytes of an array of unsigned integers, by word without its space. When the
    model's number of words is known, they become the old ones, from which those still in
    use come back."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if not word or SPACE in word:
            raise _Unsplittable
        ids = self.old.get(word)
        if ids is None:
            ids = array("I", self.model.unit_ids(SPACE + word)).tobytes()
        if len(word) <= 40:
            if len(self) >= self.model.remembered:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model for each worker process and model file."""
    return PieceModel(model)


def read_model(path: str) -> bytes:
    """The model file's content; only the process that plans the job reads the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (with an end id) and the text decoded from them, for every document. A
    null or empty text has only the end id and decodes to an empty text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            # A thousand documents at a time bound the memory that their ids take.
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [pieces.encode(text) for text in part.column(1).to_pylist()]
                ends, flat = [0], array("I")
                for one in ids:
                    flat.extend(one)
                    ends.append(len(flat))
                listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(memoryview(flat), pa.uint32()).cast(pa.int32()))
                decoded = pa.array([pieces.decode(one) for one in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), listed, decoded], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
