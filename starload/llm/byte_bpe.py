"""Token ids of texts from a byte-level BPE vocabulary of the tokenizers library.

Natural text repeats its words, so each batch of texts is cut into its distinct words, and
each worker remembers the ids of the words it has met. A word starts at a single space
between two other characters. The vocabulary's splitting pattern always splits there, so
words can be encoded apart.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # never split from each other after a letter
_PART = 4_000_000  # bytes of text whose words are gathered at a time


class _Words(dict):
    """Ids, as little-endian unsigned 32-bit bytes, of " word" by word. None for a word that
    starts with white space or is empty: its text doesn't split at every space. When ``most``
    words are known, they become the old ones, from which those still in use come back."""

    def __init__(self, encode, encode_letters, most: int):
        self.encode, self.encode_letters, self.most = encode, encode_letters, most
        self.old: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.line_end = encode("\n")

    def __missing__(self, word: str) -> bytes | None:
        ids = self.old.get(word)
        if ids is None:
            if not word or word[0].isspace():
                return None
            ids = self._new(word)
        if len(word) <= 40:
            if len(self) >= self.most:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        if word.isalpha():
            return self.encode_letters(" " + word)
        letters = word.rstrip(_MARKS)
        if letters.isalpha():
            return self[letters] + self._run(word[len(letters) :])
        # A line end between two other characters is always a token of its own.
        line, end, rest = word.partition("\n")
        if end and rest and not line[-1].isspace() and not rest[0].isspace():
            return self[line] + self.line_end + (self.encode_letters(rest) if rest.isalpha() else self.encode(rest))
        return self.encode(" " + word)

    def _run(self, marks: str) -> bytes:
        ids = self.marks.get(marks)
        if ids is None:
            ids = self.encode(marks)
            if len(marks) <= 3:
                self.marks[marks] = ids
        return ids


def _ids(values: list[int]) -> bytes:
    ids = array("I", values)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class ByteBpe:
    """Encodes texts with a vocabulary given as the content of its JSON file.

    The string of a special token in a text gives that token's id, as the library does by
    itself; without ``special_tokens`` it counts as ordinary text. Special tokens must not
    hold spaces. ``remembered`` bounds the words kept."""

    def __init__(self, vocabulary: str, remembered: int = 200_000, special_tokens: bool = True):
        from tokenizers import Tokenizer, models, pre_tokenizers

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = not special_tokens
        self._whole = tokenizer.encode
        # For single words, the same merges without the library's own memory of words.
        model = json.loads(vocabulary)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._merge = models.BPE(model["vocab"], merges, cache_capacity=0).tokenize
        # The vocabulary writes each byte as one printable character. These characters' UTF-8
        # forms hold every byte that letters can have.
        show = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        samples = [*range(0x20, 0xC0), *range(0x80, 0x800, 0x40), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]
        self._shown = {b: c for s in samples for b, c in zip(chr(s).encode(), show(chr(s))[0][0], strict=True)}
        self._words = _Words(self._encode, self._encode_letters, remembered)

    def _encode(self, text: str) -> bytes:
        return _ids(self._whole(text, add_special_tokens=False).ids)

    def _encode_letters(self, word: str) -> bytes:
        """Letters, with or without a space before them, are never split, so the model's
        merges apply at once."""
        # Of ASCII, only the space looks different in the vocabulary.
        shown = word.replace(" ", self._shown[32]) if word.isascii() else word.encode().decode("latin-1").translate(self._shown)
        return _ids([token.id for token in self._merge(shown)])

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        first, *rest = _SINGLE_SPACE.split(text)
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """``encode`` for each text, looking each distinct word up once per part."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = (np.cumsum(sizes) - sizes) // _PART
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            yield from self._encode_part(texts[start:stop])
            pa.default_memory_pool().release_unused()

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        known = pa.array(list(map(self._words.__getitem__, distinct)), pa.large_binary())
        ids = known.take(words.indices)
        unknown = np.concatenate(([0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
        data = memoryview(ids.buffers()[2] or b"")
        # The first word has no space before it, so it is encoded by itself.
        firsts = pc.list_element(lists, 0).to_pylist()
        bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
        begins, stops = bounds[:-1] + 1, bounds[1:]
        splits = (unknown[stops] == unknown[begins]).tolist()
        for i, (start, stop) in enumerate(zip(ends[begins].tolist(), ends[stops].tolist(), strict=True)):
            if splits[i]:
                yield (self._encode(firsts[i]) if firsts[i] else b"") + data[start:stop]
            else:
                yield self.encode(texts[i].as_py())


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ByteBpe:
    """One encoder for each worker process and vocabulary."""
    return ByteBpe(vocabulary)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content; only the process that plans the job reads the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
