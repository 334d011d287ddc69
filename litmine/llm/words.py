"""Words of a text for matching: ASCII letters and digits, and all non-ASCII characters."""

from __future__ import annotations

#: A-Z become lower-case, other ASCII characters part words; bytes of non-ASCII characters stay.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words in order, as UTF-8; none for null."""
    return text.encode("utf-8").translate(_TO_WORDS).split() if text else []
