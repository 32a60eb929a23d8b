"""Words of whole texts as bytes, split fast and in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

SLICE_BYTES = 1 << 20
#: ASCII letters in lower case, digits and all bytes of other characters as they are; the rest become spaces.
_PLAIN = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def word_slices(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time: runs of ASCII letters, digits and non-ASCII characters.

    Only A-Z are lower-cased. A null text has none.
    """
    plain = (text or "").encode().translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + SLICE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
