"""Lower-cased words of UTF-8 texts: runs of ASCII letters, digits and non-ASCII characters."""

from __future__ import annotations

from collections.abc import Iterator

_WORD_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_RUN = 1 << 20


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in order, those of about a megabyte at a time, so that a very long
    text never lies in memory as a list of all its words."""
    text = text.translate(_WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _RUN)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
