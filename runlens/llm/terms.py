"""Terms of a text: runs of ASCII letters and digits and of all characters
beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

_FOLDED = bytes(
    ord(chr(c).lower()) if c < 0x80 and chr(c).isalnum() else c if c >= 0x80 else 0x20 for c in range(256)
)


def split_terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, as UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()
